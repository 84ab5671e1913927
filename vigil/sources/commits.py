"""Which folders of a lasting table are live, switched in one step.

A writer puts new files into folders of its own and then commits: it adds one row to the
table's list of commits, naming the folders that are live from now on and those that no
longer are. Readers go by that list alone, so work that stopped half-way is never seen, and
nothing is changed or deleted in place.

Commits are numbered. Two writers that start from the same state write the same number; the
commit stored first counts, and the other writer learns that it came too late and has to
start again from the new state.
"""

from __future__ import annotations

import time
import uuid
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SCHEMA = "version int, writer string, label string, added string, removed string"


class Commit(NamedTuple):
    version: int  # from 1, without gaps
    label: str | None
    added: tuple[str, ...]
    removed: tuple[str, ...]


def new_attempt_id() -> str:
    """A unique id that sorts by creation time."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def read_if_present(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The Parquet files at ``path``, or None if there is no such path. Other failures are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _winners(spark: SparkSession, table: str) -> dict:
    """The commit row that counts for each version. A few bytes per commit reach the driver."""
    rows = read_if_present(spark, f"{table}/commits", SCHEMA)
    rows = [] if rows is None else rows.select("*", F.col("_metadata.file_modification_time").alias("stored_at")).collect()
    first = {}
    for row in sorted(rows, key=lambda row: (row["stored_at"], row["writer"])):
        first.setdefault(row["version"], row)
    return first


def commits(spark: SparkSession, table: str) -> list[Commit]:
    """All commits of ``table`` in order; none if it does not exist yet."""
    first = _winners(spark, table)
    return [Commit(version, first[version]["label"], *(tuple(first[version][c].split("\n")) if first[version][c] else () for c in ("added", "removed")))
            for version in sorted(first)]


def commit(spark: SparkSession, table: str, after: list[Commit], added, removed=(), label: str | None = None) -> bool:
    """Make ``added`` live and ``removed`` not, unless another writer has changed the table since ``after`` was read."""
    version, writer = len(after) + 1, new_attempt_id()
    row = [F.lit(x).alias(name) for name, x in (("version", version), ("writer", writer), ("label", label),
                                                ("added", "\n".join(added)), ("removed", "\n".join(removed)))]
    spark.range(1, numPartitions=1).select(*row).to(StructType.fromDDL(SCHEMA)).write.mode("append").parquet(f"{table}/commits")
    return _winners(spark, table)[version]["writer"] == writer


def live(history: list[Commit]) -> list[str]:
    """The folders that are live after ``history``."""
    folders = dict.fromkeys(folder for entry in history for folder in entry.added)
    for entry in history:
        for folder in entry.removed:
            del folders[folder]
    return list(folders)


def append_missing(spark: SparkSession, table: str, rows: DataFrame, key: str) -> DataFrame:
    """Add the ``rows`` whose ``key`` the table does not hold, and return the whole table. Stored rows never change."""
    while True:
        history = commits(spark, table)
        stored = [f"{table}/{folder}" for folder in live(history)]
        new = rows.join(spark.read.schema(rows.schema).parquet(*stored).select(key), key, "left_anti") if stored else rows
        folder = f"rows-{new_attempt_id()}"
        new.select(*rows.columns).write.parquet(f"{table}/{folder}")
        if commit(spark, table, history, [folder]):
            return spark.read.schema(rows.schema).parquet(*stored, f"{table}/{folder}")
