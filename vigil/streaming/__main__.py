"""Command line: score the live collector feed as its files land.

    python -m vigil.streaming /data/logs /data/landing /data/scoring

reads access_logs under the first folder as history, watches the second for Parquet
files of feed lines, and keeps scores, alerts, left-out lines and its checkpoint under
the third. With ``--once`` it processes the files that are there and ends. Started again,
it goes on where it stopped.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from vigil.sources.tables import read_access_logs
from vigil.streaming.scorer import FeedScorer, start_feed_stream


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m vigil.streaming", description=__doc__.splitlines()[0])
    parser.add_argument("history", help="folder with the access_logs table")
    parser.add_argument("landing", help="folder where feed files land")
    parser.add_argument("output", help="folder for scores, alerts, left-out lines and state")
    parser.add_argument("--once", action="store_true", help="end when the present files are done")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("vigil-streaming").getOrCreate()
    scorer = FeedScorer(read_access_logs(spark, args.history), f"{args.output}/state")
    start_feed_stream(spark, args.landing, scorer, f"{args.output}/checkpoint", available_now=args.once).awaitTermination()


if __name__ == "__main__":
    main()
