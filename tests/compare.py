"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, Decimal)) and not isinstance(v, bool):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (date, datetime)):
        return v.isoformat()
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, repr(x)) for x in row)


def rows_equal(a, b, rel=1e-9):
    """(ok, message) for two lists of row tuples, ignoring row order."""
    if len(a) != len(b):
        return False, f"row count {len(a)} != {len(b)}"
    na = sorted((tuple(_norm(x) for x in r) for r in a), key=_key)
    nb = sorted((tuple(_norm(x) for x in r) for r in b), key=_key)
    for i, (x, y) in enumerate(zip(na, nb)):
        if len(x) != len(y):
            return False, f"width {len(x)} != {len(y)}"
        for j, (u, v) in enumerate(zip(x, y)):
            if isinstance(u, float) and isinstance(v, float):
                if not math.isclose(u, v, rel_tol=rel, abs_tol=1e-12):
                    return False, f"row {i} col {j}: {u} != {v}; {x} vs {y}"
            elif u != v:
                return False, f"row {i} col {j}: {u!r} != {v!r}; {x} vs {y}"
    return True, ""
