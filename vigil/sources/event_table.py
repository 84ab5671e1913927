"""The stored event table: one row per log_id, Parquet partitioned by date.

Loads and merges insert only log_ids that are not stored yet, so running one again, or
restarting it after a failure, leaves the same content. Each of them writes date partitions
of its own and makes them live in one step (:mod:`vigil.sources.commits`). Two writers at once
can't store an event twice: the one that comes second checks its events again.

Beside the 17 event columns, the table keeps where an event came from: ``feed_id`` and
``received_at`` of its feed line, both null for events of the access log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions.preselection import possible_matches
from vigil.operators.activity import distinct_events
from vigil.sources.commits import Commit, commit, commits, live, new_attempt_id
from vigil.sources.schema import ACCESS_LOG_COLUMNS, ACCESS_LOG_SCHEMA

ORIGIN_COLUMNS = ("feed_id", "received_at")
STORED_SCHEMA = T.StructType([*ACCESS_LOG_SCHEMA.fields, T.StructField("feed_id", T.LongType()),
                              T.StructField("received_at", T.TimestampNTZType())])
COMPACTION = "compaction"
SMALL_FILE = 32 << 20


def read_folders(spark: SparkSession, path: str, folders) -> DataFrame:
    """The events, with their origin, of some date partitions of the table at ``path``."""
    rows = spark.read.schema(STORED_SCHEMA)
    if not folders:
        return spark.createDataFrame([], STORED_SCHEMA)
    return rows.option("basePath", f"{path}/data").parquet(*(f"{path}/data/{f}" for f in folders)).select(*STORED_SCHEMA.names)


def read_event_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored table in column order, or None if no table exists at ``path``."""
    history = commits(spark, path)
    return read_folders(spark, path, live(history)).select(*ACCESS_LOG_COLUMNS) if history else None


def _write(rows: DataFrame, path: str) -> list[str]:
    """Writes ``rows``, which lie by date, into new date partitions and returns their folders, one for each date."""
    part = f"part=p{new_attempt_id()}"
    rows.write.partitionBy("date").parquet(f"{path}/data/{part}")
    files = rows.sparkSession.read.schema(rows.schema).parquet(f"{path}/data/{part}").inputFiles()
    return sorted({file[file.index(part):].rsplit("/", 1)[0] for file in files})


def _by_date(rows: DataFrame) -> DataFrame:
    """Rebalanced, so that a date has few files, and several where it is large."""
    return rows.hint("rebalance", "date")


def insert_new_events(spark: SparkSession, events: DataFrame, path: str, label: str | None = None, unique: bool = False) -> bool:
    """Append the events whose log_id is not stored at ``path``; create the table if absent.

    Rows repeating a log_id collapse to one; ``unique`` tells that there are none, so events need not
    be moved to find them. Stored rows are never changed. ``label`` is kept with the commit. Returns
    whether there was anything to store.
    """
    origin = [F.col(c) if c in events.columns else F.lit(None).cast(STORED_SCHEMA[c].dataType).alias(c) for c in ORIGIN_COLUMNS]
    incoming = events.select(*ACCESS_LOG_COLUMNS, *origin)
    if not unique:
        incoming = distinct_events(incoming, "date")  # a first load moves events only here
    while True:
        history = commits(spark, path)
        new = unstored(incoming, read_folders(spark, path, live(history))) if history else incoming
        new = _by_date(new) if history or unique else new
        folders = _write(new.select(*STORED_SCHEMA.names), path)
        if history and not folders:
            return False
        if commit(spark, path, history, folders, label=label):
            return bool(folders)


def load_event_table(spark: SparkSession, logs: DataFrame, path: str) -> DataFrame:
    """Load raw access-log rows into the event table at ``path``."""
    insert_new_events(spark, logs, path)
    return read_event_table(spark, path)


def merge_feed_events(spark: SparkSession, feed_events: DataFrame, path: str) -> DataFrame:
    """Upsert parsed feed events by log_id: stored events stay as they are, new ones are inserted."""
    insert_new_events(spark, feed_events, path)
    return read_event_table(spark, path)


def small_partitions(spark: SparkSession, path: str, folders: list[str], small_file: int) -> list[str]:
    """Folders of small files, by their mean size, of the dates that have more than one of them."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load([f"{path}/data/{f}" for f in folders])
             .select(F.regexp_extract("path", "(part=[^/]+/date=[^/]+)/[^/]+$", 1).alias("folder"), "length"))
    small = files.groupBy("folder").agg(F.avg("length").alias("mean")).where(F.col("mean") < small_file)
    dates = small.groupBy(F.substring_index("folder", "/", -1)).agg(F.collect_list("folder").alias("folders"))
    return sorted(f for row in dates.where(F.size("folders") > 1).select("folders").collect() for f in row[0])


def compact_event_table(spark: SparkSession, path: str, small_file: int = SMALL_FILE) -> int:
    """Join the small files that many merges left in a date partition; returns how many dates were rewritten.

    Dates without at least two folders of small files stay as they are, so compacting again
    changes nothing. Readers see the old files until the new ones take their place in one step.
    """
    while True:
        history = commits(spark, path)
        folders = small_partitions(spark, path, live(history), small_file) if live(history) else []
        if not folders:
            return 0
        joined = _write(_by_date(read_folders(spark, path, folders)), path)
        if commit(spark, path, history, joined, folders, COMPACTION):
            return len(joined)


def insertions(history: list[Commit]) -> list[Commit]:
    """The commits that brought new events."""
    return [entry for entry in history if entry.added and entry.label != COMPACTION]


def stored_ids_among(stored: DataFrame, events: DataFrame) -> DataFrame:
    """log_ids of ``stored`` rows that ``events`` carry too, whatever their dates.

    The stored side is read for its ids alone and cut down to the incoming ones
    before anything else is joined to it; most other ids are dropped where they are read.
    """
    incoming = events.select("log_id")
    return possible_matches(stored.select("log_id"), incoming, "log_id").join(incoming.distinct(), "log_id", "left_semi")


def unstored(feed_events: DataFrame, stored: DataFrame) -> DataFrame:
    """Feed events whose log_id is not among ``stored`` events."""
    return feed_events.join(stored_ids_among(stored, feed_events), "log_id", "left_anti")


def declare_event_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Make the present content of the event table at ``path`` known to SQL under ``name``."""
    read_event_table(spark, path).createOrReplaceTempView(name)
    return spark.table(name)
