"""Daily activity rollup: one row per user, identity, date and week."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.exact import half_up, hundredths_to_decimal
from vigil.functions.preselection import with_possible_match

DAILY_KEYS = ("user_id", "employee_name", "department", "date", "week_number")

DAILY_COLUMNS = (
    "user_id", "employee_name", "department", "date", "week_number",
    "daily_events", "off_hours_events", "avg_login_hour",
    "downloads", "exports", "deletes", "failed_logins",
    "max_session_min", "unique_resources", "unique_locations", "is_insider_threat",
)

# The four scored actions. Values are compared exactly: case and spaces matter.
SCORED_ACTIONS = ("DOWNLOAD", "EXPORT", "DELETE", "FAILED_LOGIN")

ROLLUP_INPUT_COLUMNS = (
    "log_id", "user_id", "employee_name", "department", "date", "week_number",
    "hour_of_day", "is_off_hours", "action_type", "session_duration_min",
    "resource_accessed", "location", "is_insider_threat",
)


LOG_ID_SLICES = 8


def distinct_events(logs: DataFrame, *together: str) -> DataFrame:
    """One row per log_id.

    Copies of an event are identical rows, so removing repeated rows leaves one
    row per log_id. Nearly all events are unique: rows are therefore dealt to tasks
    before repeats are removed, since looking for repeats in what a task has read
    would only fill its memory with whole rows. They are dealt by log_id, which spreads
    evenly however skewed users are. With columns to keep ``together``, rows equal in
    these come to few tasks, up to ``LOG_ID_SLICES``, so a later step by the same
    columns has little left to move.

    Callers should project the columns they need first so the shuffle carries only
    those. A table written by :func:`vigil.sources.event_table.load_event_table` is
    already unique.
    """
    if not together:
        return logs.repartition("log_id").distinct()
    sliced = logs.withColumn("_log_id_slice", F.pmod("log_id", F.lit(LOG_ID_SLICES)))
    return sliced.repartition(*together, "_log_id_slice").distinct().drop("_log_id_slice")


def distinct_whole_events(logs: DataFrame) -> DataFrame:
    """One row per log_id, like :func:`distinct_events`, for rows with all their columns.

    Ids are counted first, apart from the rest, and only rows whose id may come twice are moved.
    """
    counts = logs.select("log_id").repartition("log_id").groupBy("log_id").count()
    marked = with_possible_match(logs, counts.where("count > 1"), "log_id", name="_repeated")
    return marked.where("not _repeated").union(distinct_events(marked.where("_repeated"))).drop("_repeated")


def user_daily_activity(events: DataFrame, sketched: bool = False, dedupe: bool = True) -> DataFrame:
    """Roll unique events up to one row per (user_id, employee_name, department, date, week_number).

    Nulls form groups of their own. Counts of scored actions are never null; the
    off-hours sum and the label are null when every input is null. The mean hour
    is exact: integer hundredths rounded half away from zero.

    Repeats are removed where a slice of a user's day lies, which spreads a busy account's day
    over several tasks; what these then aggregate of a day is small when it meets in one task.

    ``dedupe=False`` skips the removal of repeated log_ids for inputs known to be
    unique. ``sketched`` estimates the two distinct counts by sketches, which are exact
    for small sets and stay small for large ones.
    """
    e = events.select(*ROLLUP_INPUT_COLUMNS)
    if dedupe:
        e = distinct_events(e, "user_id", "date")
    if sketched:
        res, loc = (F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(c, 14)), F.lit(0))
                    for c in ("resource_accessed", "location"))
    else:
        res, loc = (F.size(F.collect_set(c)).cast("bigint") for c in ("resource_accessed", "location"))
    action = F.col("action_type")
    agg = e.groupBy(*DAILY_KEYS).agg(
        F.count(F.lit(1)).alias("daily_events"),
        F.sum("is_off_hours").alias("off_hours_events"),
        F.sum("hour_of_day").alias("_hour_sum"),
        F.count("hour_of_day").alias("_hour_n"),
        F.count_if(action == "DOWNLOAD").alias("downloads"),
        F.count_if(action == "EXPORT").alias("exports"),
        F.count_if(action == "DELETE").alias("deletes"),
        F.count_if(action == "FAILED_LOGIN").alias("failed_logins"),
        F.max("session_duration_min").alias("max_session_min"),
        res.alias("unique_resources"),
        loc.alias("unique_locations"),
        F.max("is_insider_threat").alias("is_insider_threat"),
    )
    hour = F.when(
        F.col("_hour_n") > 0,
        hundredths_to_decimal(half_up(F.col("_hour_sum").cast("bigint") * 100, F.col("_hour_n")), 4),
    )
    return agg.withColumn("avg_login_hour", hour).select(*DAILY_COLUMNS)
