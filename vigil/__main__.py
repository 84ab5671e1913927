"""Command line: run one job over a table folder and write its result as Parquet.

    python -m vigil threat_scores /data/logs /data/out/threat_scores
    python -m vigil --list
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from vigil.plans import batch, pipeline


def jobs() -> dict:
    """Every public job of (spark, folder) in the batch and pipeline modules."""
    found = {}
    for module in (batch, pipeline):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found[name] = fn
    for helper in ("daily", "scores", "parsed_feed", "feed_events", "feed_start_date"):
        found.pop(helper, None)
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m vigil", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("folder", nargs="?", help="folder with one Parquet dataset per table")
    parser.add_argument("output", nargs="?", help="Parquet folder to create for the result")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    if args.job not in available or not (args.folder and args.output):
        parser.error(f"unknown job or missing folder/output; jobs: {', '.join(sorted(available))}")
    spark = SparkSession.builder.appName(f"vigil-{args.job}").getOrCreate()
    available[args.job](spark, args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
