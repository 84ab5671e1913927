"""Job lookup by query name, for tests."""

from vigil.plans import batch, pipeline


def job(name: str):
    fn = getattr(batch, name, None) or getattr(pipeline, name, None)
    if fn is None:
        raise KeyError(name)
    return fn
