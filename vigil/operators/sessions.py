"""Sessions that one user had open at several locations at the same time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.calendar import epoch_micros
from vigil.operators.activity import distinct_events

_JOINED = {F.sum: lambda before, here: F.coalesce(before, F.lit(0)) + here, F.max: F.greatest}


def _running(rows: DataFrame, keys: tuple[str, ...], function, **columns: Column) -> DataFrame:
    """``rows`` with each of ``columns`` aggregated over all rows of the same keys up to the row's moment.

    Rows of one hour are aggregated together; only one row per hour meets per key, so a
    busy account is spread over many tasks. ``rows`` are checkpointed, since both steps read them.
    """
    rows = rows.withColumns(columns).checkpoint()
    earlier = Window.partitionBy(*keys).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    here = Window.partitionBy(*keys, "_hour").orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    hours = rows.groupBy(*keys, "_hour").agg(*[function(c).alias(f"{c}_sofar") for c in columns]) \
        .select(*keys, "_hour", *[function(f"{c}_sofar").over(earlier).alias(f"{c}_sofar") for c in columns])
    return rows.join(hours, [*keys, "_hour"]).withColumns(
        {c: _JOINED[function](F.col(f"{c}_sofar"), function(c).over(here)) for c in columns}).drop(*[f"{c}_sofar" for c in columns])


def simultaneous_locations(events: DataFrame) -> DataFrame:
    """Per user, each longest stretch of time with sessions open at two or more locations.

    A session is open from its event's timestamp, included, until its duration later,
    excluded. Events without a timestamp, a location or a positive duration are left out.
    Stretches that touch are one. The work grows with the number of sessions, not with
    their lengths or with the pairs that overlap.
    """
    e = distinct_events(events.select("log_id", "user_id", "timestamp", "location", "session_duration_min"))
    e = e.where(F.col("timestamp").isNotNull() & F.col("location").isNotNull() & (F.col("session_duration_min") > 0))
    end = F.col("timestamp") + F.make_dt_interval(mins=F.col("session_duration_min"))
    marks = e.select("user_id", "location", F.inline(F.array(
        F.struct(F.col("timestamp").alias("_at"), F.lit(1).alias("_starts"), F.lit(0).alias("_ends")),
        F.struct(end.alias("_at"), F.lit(0).alias("_starts"), F.lit(1).alias("_ends")))))
    marks = marks.groupBy("user_id", "location", "_at").agg(F.sum("_starts").alias("_starts"), F.sum("_ends").alias("_ends")) \
        .withColumn("_hour", F.floor(epoch_micros(F.col("_at")) / 3_600_000_000))

    # a location turns on with its first open session and off with its last
    change = F.col("_starts") - F.col("_ends")
    by_place = _running(marks, ("user_id", "location"), F.sum, _open=change)
    turn = (F.col("_open") > 0).cast("int") - (F.col("_open") - change > 0).cast("int")

    by_user = _running(by_place.withColumn("_turn", turn), ("user_id",), F.sum,
                       _places=F.col("_turn"), _begun=F.col("_starts"), _over=F.col("_ends"))
    moment = Window.partitionBy("user_id", "_hour", "_at")
    by_user = by_user.withColumns({"_places_before": F.col("_places") - F.sum("_turn").over(moment),
                                   "_begun_before": F.col("_begun") - F.sum("_starts").over(moment)})
    conflict, before = F.col("_places") > 1, F.col("_places_before") > 1

    placed = _running(by_user, ("user_id",), F.max, started_at=F.when(conflict & ~before, F.col("_at"))).where(conflict | before)
    first, last = F.col("_at") == F.col("started_at"), ~conflict
    # a location that turns on in a stretch is new there unless it turned off before
    later_turn = F.when(~first & ~last & (F.col("_turn") != 0), F.col("_turn"))
    per_place = placed.groupBy("user_id", "started_at", "location").agg(
        F.min_by(later_turn, F.when(later_turn.isNotNull(), F.col("_at"))).alias("_turn"),
        F.max(F.when(last, F.col("_at"))).alias("ended_at"), F.max(F.when(last, F.col("_begun_before"))).alias("_begun"),
        F.max(F.when(first, F.col("_over"))).alias("_over"), F.max(F.when(first, F.col("_places"))).alias("_places"))
    return per_place.groupBy("user_id", "started_at").agg(
        F.max("ended_at").alias("ended_at"), (F.max("_begun") - F.max("_over")).alias("sessions"),
        (F.max("_places") + F.count_if(F.col("_turn") == 1)).alias("locations"))
