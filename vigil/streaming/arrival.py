"""Arrival-order rules for feed lines: watermark, late lines, repeats.

A line's watermark is the latest event timestamp among valid lines received
before it (by received_at, then feed_id), minus the allowed delay. A date is
closed once its end (the next midnight) is at or before the watermark; lines of
a closed date are late.

Within a micro-batch these rules are computed without ordering all lines in one
task: each valid line *closes* every date up to ``to_date(timestamp - delay - 1
day)``, so the first arrival position that closes a date is a grouped minimum
per closing date followed by a running minimum over the (few) dates. A line is
late when its date was closed before the batch or by an earlier line of it.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.preselection import possible_matches

ACCEPTED, STORED, REPEAT, LATE = "accepted", "stored", "repeat", "late"


def arrival(df: DataFrame) -> Column:
    """Position of a line in arrival order."""
    return F.struct(F.col("received_at"), F.col("feed_id"))


def closed_through(watermark_ts: Column, delay: timedelta) -> Column:
    """The last date closed by an event time: date + 1 day <= ts - delay."""
    seconds = int((delay + timedelta(days=1)).total_seconds())
    return F.to_date(watermark_ts - F.make_dt_interval(secs=F.lit(seconds)))


def classify(valid: DataFrame, prev_max, stored_ids: DataFrame, accepted_ids: DataFrame,
             delay: timedelta) -> DataFrame:
    """Classify the valid lines of one batch that have a timestamp and a date.

    ``prev_max`` is the latest event time of all earlier batches (a Column literal,
    possibly null); ``stored_ids`` are the stored events (with log_id) and
    ``accepted_ids`` the log_ids already accepted from the feed. Returns the lines with
    ``status`` in accepted / stored / repeat / late.
    """
    timed = valid.where(F.col("timestamp").isNotNull()).withColumn("_pos", arrival(valid))
    first_close = timed.groupBy(closed_through(F.col("timestamp"), delay).alias("_key")) \
        .agg(F.min("_pos").alias("_close_pos"))
    cand = timed.where(F.col("date").isNotNull())
    dates = cand.select(F.col("date").alias("_key")).distinct()
    # Running minimum of the closing position over closing dates, newest first:
    # a date is closed by the first line that closes it or any later date. The
    # relation holds one row per calendar date of the batch.
    points = first_close.withColumn("_query", F.lit(False)).unionByName(
        dates.select("_key", F.lit(None).cast(first_close.schema["_close_pos"].dataType).alias("_close_pos"),
                     F.lit(True).alias("_query")))
    w = Window.orderBy(F.col("_key").desc(), F.col("_query").asc()).rowsBetween(Window.unboundedPreceding, 0)
    date_close = points.select("_key", "_query", F.min("_close_pos").over(w).alias("_closed_at")) \
        .where(F.col("_query")).select(F.col("_key").alias("date"), "_closed_at")
    prev_closed = closed_through(prev_max, delay)
    lines = cand.join(F.broadcast(date_close), "date", "left").withColumn(
        "_late",
        F.coalesce(F.col("date") <= prev_closed, F.lit(False))
        | F.coalesce(F.col("_closed_at") < F.col("_pos"), F.lit(False)))
    # ids of either kind are looked up together, and only the few that lines may carry are moved
    known = stored_ids.select("log_id", F.lit(True).alias("_stored")).unionByName(
        accepted_ids.select("log_id", F.lit(False).alias("_stored")))
    known = possible_matches(known, cand, "log_id").groupBy("log_id").agg(F.max("_stored").alias("_stored"))
    lines = lines.join(known, "log_id", "left")
    first_ok = F.min(F.when(F.col("_stored").isNull() & ~F.col("_late"), F.col("_pos"))).over(Window.partitionBy("log_id"))
    lines = lines.withColumn("_first_ok", first_ok)
    status = (F.when(F.col("_stored"), F.lit(STORED))
              .when(~F.col("_stored"), F.lit(REPEAT))
              .when(F.col("_pos") == F.col("_first_ok"), F.lit(ACCEPTED))
              .when(F.col("_pos") > F.col("_first_ok"), F.lit(REPEAT))
              .otherwise(F.lit(LATE)))
    return lines.withColumn("status", status).drop("_pos", "_closed_at", "_late", "_stored", "_first_ok")
