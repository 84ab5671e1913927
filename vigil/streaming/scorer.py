"""Streaming threat scores from the live collector feed.

The feed lands as files in a folder; a Structured Streaming query reads them in
arrival order and a ``foreachBatch`` function does the work per micro-batch:

1. parse lines; invalid ones go to the quarantine table;
2. classify valid lines (stored, repeat, late, accepted) by the arrival rules of
   :mod:`vigil.streaming.arrival` and append accepted events;
3. advance the event-time high-water mark; dates whose end is now 2 hours
   behind it are closed;
4. roll up the newly closed dates from history and accepted events, score them
   against each user's stored tail of 14 daily rows, and store scores, alerts
   and the new tail;
5. group the alerts into incidents: an alert extends the user's stored incident if
   it follows closely enough, and opens a new one otherwise.

Row windows and exact distinct counts are not available on streaming
DataFrames, so the scoring is the batch code applied to each micro-batch. All
state lives in tables under ``state_dir``, written per batch id as append-only
attempts: a replayed batch (after a failure, Structured Streaming re-runs the
same files under the same id) stores a newer attempt with the same rows and
readers take the newest, and a restarted query continues from its checkpoint.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.config import DEFAULT_CONFIG, ScoringConfig
from vigil.operators.activity import DAILY_COLUMNS, user_daily_activity
from vigil.operators.alerts import INCIDENT_COLUMNS, extend_incidents, rolling_alerts
from vigil.operators.scoring import SCORE_COLUMNS
from vigil.plans.incremental import score_new_days
from vigil.sources import feed as feedlib
from vigil.sources.attempts import read_keyed, write_keyed
from vigil.sources.commits import new_attempt_id
from vigil.sources.schema import ACCESS_LOG_COLUMNS
from vigil.streaming.arrival import ACCEPTED, classify, closed_through

FEED_SCHEMA = "feed_id bigint, received_at timestamp_ntz, collector string, line string"


def _before(spark: SparkSession, path: str, batch_id: int, keep_batch: bool = False) -> DataFrame | None:
    """Rows stored by batches before ``batch_id`` (a replay ignores its own earlier output)."""
    df = read_keyed(spark, path, "batch_id")
    if df is None:
        return None
    earlier = df.where(F.col("batch_id") < batch_id)
    return earlier if keep_batch else earlier.drop("batch_id")


def _latest_before(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """Rows stored by the latest batch before ``batch_id``."""
    df = read_keyed(spark, path, "batch_id")
    if df is None:
        return None
    earlier = df.where(F.col("batch_id") < batch_id)
    return earlier.where(F.col("batch_id") == earlier.agg(F.max("batch_id")).scalar()).drop("batch_id")


def stored_incidents(rows: DataFrame | None) -> DataFrame | None:
    """Each incident as the latest batch left it, from the rows of all batches."""
    if rows is None:
        return None
    newest = rows.groupBy("user_id", "opened_on").agg(F.max_by(F.struct(*INCIDENT_COLUMNS[2:]), "batch_id").alias("_newest"))
    return newest.select("user_id", "opened_on", "_newest.*")


def _write(df: DataFrame, path: str, batch_id: int) -> None:
    write_keyed(df, path, "batch_id", batch_id)


def wall_clock(time: datetime | None) -> Column:
    """A time without a zone as a column; passed as text, since a literal would be read in the driver's zone."""
    return F.lit(None if time is None else time.isoformat(" ")).cast("timestamp_ntz")


class FeedScorer:
    """The per-batch work of the streaming scorer, bound to its history and state folder."""

    def __init__(self, history: DataFrame, state_dir: str, delay: timedelta = timedelta(hours=2),
                 alert_days: int = 7, alert_threshold: int = 40, config: ScoringConfig = DEFAULT_CONFIG):
        self.history = history.select(*ACCESS_LOG_COLUMNS)
        self.state = state_dir
        self.delay = delay
        self.alert_days = alert_days
        self.alert_threshold = alert_threshold
        self.config = config

    def _prev_max(self, spark: SparkSession, batch_id: int):
        progress = _before(spark, f"{self.state}/progress", batch_id)
        if progress is None:
            return None
        return progress.agg(F.max("max_event_time")).first()[0]

    def _worked_out(self, rows: DataFrame, name: str) -> DataFrame:
        """The ``rows`` from a table of their own, for several uses.

        Rows kept by ``persist`` stay in as many parts as Spark makes of a large table, however few they
        are, and every use starts a task for each part. A table is written in as many parts as its size needs.
        """
        path = f"{self.state}/steps/{name}-{new_attempt_id()}"
        rows.write.parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # a file may come as one piece, so its lines are dealt to all tasks before they are parsed
        parsed = self._worked_out(feedlib.parse_feed(batch.repartition("feed_id")), "parsed")
        _write(parsed.where(F.col("reason").isNotNull())
               .select("feed_id", "received_at", "collector", "line", "reason"), f"{self.state}/quarantine", batch_id)
        valid = parsed.where(F.col("reason").isNull()).drop("reason", "line")
        prev_max = self._prev_max(spark, batch_id)
        prev_lit = wall_clock(prev_max)
        accepted_before = _before(spark, f"{self.state}/accepted", batch_id)
        if accepted_before is None:
            accepted_before = spark.createDataFrame([], "log_id bigint")
        classified = self._worked_out(classify(valid, prev_lit, self.history, accepted_before, self.delay), "classified")
        _write(classified.where(F.col("status") != ACCEPTED)
               .select("feed_id", "log_id", "user_id", "date", "received_at", F.col("status").alias("reason")),
               f"{self.state}/left_out", batch_id)
        _write(classified.where(F.col("status") == ACCEPTED).select(*ACCESS_LOG_COLUMNS),
               f"{self.state}/accepted", batch_id)
        batch_max = valid.agg(F.max("timestamp")).first()[0]
        new_max = max([t for t in (prev_max, batch_max) if t is not None], default=None)
        _write(spark.createDataFrame([(new_max,)], "max_event_time timestamp_ntz"), f"{self.state}/progress", batch_id)
        if new_max is None or (prev_max is not None and self._closed_on(new_max) == self._closed_on(prev_max)):
            return  # no further date is closed
        self._score_closed(spark, batch_id, prev_lit, wall_clock(new_max))

    def _closed_on(self, newest: datetime) -> date:
        """The last date closed by an event time, as :func:`closed_through` has it."""
        return (newest - self.delay - timedelta(days=1)).date()

    def _score_closed(self, spark: SparkSession, batch_id: int, prev_lit, new_lit) -> None:
        old_end = closed_through(prev_lit, self.delay)
        new_end = closed_through(new_lit, self.delay)
        in_new = (F.col("date") <= new_end) & (old_end.isNull() | (F.col("date") > old_end))
        accepted = _before(spark, f"{self.state}/accepted", batch_id + 1)
        events = self.history.where(in_new)
        if accepted is not None:
            events = events.unionByName(accepted.where(in_new).select(*ACCESS_LOG_COLUMNS))
        tail = _latest_before(spark, f"{self.state}/tail", batch_id)
        if tail is None:
            tail = spark.createDataFrame([], user_daily_activity(self.history).schema)
        # the first batch rolls up the whole history; do so once for both writes
        new_daily = self._worked_out(user_daily_activity(events), "daily")
        scores, _, new_tail = score_new_days(new_daily, tail.select(*DAILY_COLUMNS), self.config)
        _write(scores, f"{self.state}/scores", batch_id)
        _write(new_tail.select(*DAILY_COLUMNS), f"{self.state}/tail", batch_id)
        recent = _before(spark, f"{self.state}/scores", batch_id + 1).where(
            F.col("date") >= F.date_sub(F.coalesce(old_end, F.lit("0001-01-01").cast("date")), self.alert_days))
        alerts = rolling_alerts(recent, self.alert_days, self.alert_threshold).where(in_new)
        _write(alerts, f"{self.state}/alerts", batch_id)
        _write(extend_incidents(_before(spark, f"{self.state}/alerts", batch_id + 1).where(in_new),
                                stored_incidents(_before(spark, f"{self.state}/incidents", batch_id, keep_batch=True))),
               f"{self.state}/incidents", batch_id)

    # --- reading the results -------------------------------------------------------

    @staticmethod
    def table(spark: SparkSession, state_dir: str, name: str) -> DataFrame:
        """A state table: the newest attempt of every micro-batch."""
        return read_keyed(spark, f"{state_dir}/{name}", "batch_id").drop("batch_id")

    def incidents(self, spark: SparkSession, history_end: date, gap_days: int = 6) -> DataFrame:
        """All incidents; ``is_open`` tells whether an alert on the day after the last closed one would still extend it.

        Days up to ``history_end`` count as closed, also before the feed closes one.
        """
        newest = self.table(spark, self.state, "progress").agg(F.max("max_event_time")).first()[0]
        closed = F.greatest(closed_through(wall_clock(newest), self.delay), F.lit(history_end))
        rows = stored_incidents(read_keyed(spark, f"{self.state}/incidents", "batch_id"))
        return rows.withColumn("is_open", F.date_diff(F.date_add(closed, 1), "last_alert_on") <= gap_days)


def start_feed_stream(spark: SparkSession, landing: str, scorer: FeedScorer, checkpoint: str,
                      files_per_batch: int = 1, available_now: bool = True):
    """Start the streaming query over feed files landing in ``landing``.

    With ``available_now`` the query processes every file present and stops,
    which suits scheduled runs; otherwise it keeps running.
    """
    stream = (spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
              .parquet(landing))
    writer = stream.writeStream.foreachBatch(scorer.process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
