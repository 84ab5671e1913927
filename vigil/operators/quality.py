"""Data-quality checks and profiles of the access log."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.calendar import TIME_FEATURE_COLUMNS, time_feature_columns
from vigil.operators.activity import SCORED_ACTIONS, distinct_events
from vigil.sources.schema import ACCESS_LOG_COLUMNS


def key_violations(logs: DataFrame) -> DataFrame:
    """Rows breaking the event table's key rules, one row per rule, over rows as stored.

    Repeated log_ids are found by a grouped count (partial aggregation keeps the
    shuffle to one row per log_id and map task); the null counts are one global
    aggregate.
    """
    dup = (logs.where(F.col("log_id").isNotNull()).groupBy("log_id").agg(F.count(F.lit(1)).alias("_c"))
           .where(F.col("_c") > 1)
           .agg(F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("n_rows"),
                F.count(F.lit(1)).alias("n_keys"))
           .select(F.lit("duplicate_log_id").alias("rule"), "n_rows", "n_keys"))
    nulls = logs.agg(
        F.count_if(F.col("log_id").isNull()).alias("_nl"),
        F.count_if(F.col("user_id").isNull()).alias("_nu"),
    ).selectExpr("stack(2, 'null_log_id', _nl, 'null_user_id', _nu) as (rule, n_rows)") \
        .select("rule", "n_rows", F.lit(0).cast("bigint").alias("n_keys"))
    return dup.unionByName(nulls)


def dataset_profile(events: DataFrame, approx_rsd: float | None = None, dedupe: bool = True) -> DataFrame:
    """Events, users, labelled events, labelled users and date range of the log.

    ``approx_rsd`` estimates the two distinct user counts with HyperLogLog++
    instead of exact distinct aggregation.
    """
    e = events.select("log_id", "user_id", "date", "is_insider_threat")
    if dedupe:
        e = distinct_events(e)
    labelled_user = F.when(F.col("is_insider_threat") == 1, F.col("user_id"))
    if approx_rsd is None:
        users, ins_users = F.countDistinct("user_id"), F.countDistinct(labelled_user)
    else:
        users = F.approx_count_distinct("user_id", approx_rsd)
        ins_users = F.approx_count_distinct(labelled_user, approx_rsd)
    return e.agg(
        F.count(F.lit(1)).alias("total_logs"),
        users.alias("unique_users"),
        F.sum("is_insider_threat").cast("bigint").alias("insider_threat_logs"),
        ins_users.alias("insider_threat_users"),
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
    )


def load_check(events: DataFrame, dedupe: bool = True) -> DataFrame:
    """Event count, users and first and last date after a load."""
    e = events.select("log_id", "user_id", "date")
    if dedupe:
        e = distinct_events(e)
    return e.agg(
        F.count(F.lit(1)).alias("total_logs"),
        F.countDistinct("user_id").alias("unique_users"),
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
    )


def time_features(events: DataFrame, dedupe: bool = True) -> DataFrame:
    """Calendar columns of each event derived from its timestamp alone."""
    e = events.select("log_id", "timestamp")
    if dedupe:
        e = distinct_events(e)
    feats = time_feature_columns(F.col("timestamp"))
    return e.select("log_id", *[feats[c].alias(c) for c in TIME_FEATURE_COLUMNS])


def time_feature_mismatches(events: DataFrame, dedupe: bool = True) -> DataFrame:
    """Events whose stored calendar columns disagree with the values their timestamp implies.

    One row per event and column where both values are present and differ, with
    both values as text.
    """
    e = events.select("log_id", "timestamp", *TIME_FEATURE_COLUMNS)
    if dedupe:
        e = distinct_events(e)
    feats = time_feature_columns(F.col("timestamp"))
    pairs = e.select("log_id", *[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("stored_value"),
                 feats[c].cast("string").alias("derived_value")).alias(f"_{c}")
        for c in TIME_FEATURE_COLUMNS
    ])
    long = pairs.select("log_id", F.explode(F.array(*[F.col(f"_{c}") for c in TIME_FEATURE_COLUMNS])).alias("_p"))
    return long.select("log_id", "_p.*").where(
        F.col("stored_value").isNotNull() & F.col("derived_value").isNotNull()
        & (F.col("stored_value") != F.col("derived_value")))


def null_profile(events: DataFrame, dedupe: bool = True) -> DataFrame:
    """Null count of every access-log column over unique events: one global aggregate, then unpivot.

    An event is reduced to its log_id and one number whose bits tell which columns are null,
    so that removing repeats moves and keeps no texts.
    """
    bits = [F.when(F.col(c).isNull(), F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(ACCESS_LOG_COLUMNS)]
    e = events.select("log_id", reduce(Column.__add__, bits).alias("_nulls"))
    if dedupe:
        e = distinct_events(e)
    agg = e.agg(F.count(F.lit(1)).alias("total_rows"),
                *[F.count_if(F.col("_nulls").bitwiseAND(F.lit(1 << i)) != 0).alias(f"_n{i}") for i in range(len(ACCESS_LOG_COLUMNS))])
    stack = "stack(%d, %s) as (column_name, null_rows)" % (
        len(ACCESS_LOG_COLUMNS), ", ".join(f"'{c}', _n{i}" for i, c in enumerate(ACCESS_LOG_COLUMNS)))
    return agg.selectExpr(stack, "total_rows")


# Leading and trailing Unicode white space.
_EDGE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"


def action_type_audit(events: DataFrame, dedupe: bool = True) -> DataFrame:
    """Every distinct action value with its count, whether scoring counts it, and the
    scored action a variant resembles (same after trimming white space and case)."""
    e = events.select("log_id", "action_type")
    if dedupe:
        e = distinct_events(e)
    counts = e.groupBy("action_type").agg(F.count(F.lit(1)).alias("events"))
    a = F.col("action_type")
    counted = F.coalesce(a.isin(*SCORED_ACTIONS), F.lit(False))
    folded = F.upper(F.regexp_replace(a, _EDGE_SPACE, ""))
    near = None
    for act in SCORED_ACTIONS:
        cond = folded == act
        near = F.when(cond, F.lit(act)) if near is None else near.when(cond, F.lit(act))
    return counts.select("action_type", "events", counted.alias("counted"),
                         F.when(~counted, near).alias("near_match"))


def unmatched_locations(events: DataFrame, sites: DataFrame, dedupe: bool = True) -> DataFrame:
    """Location values the site register does not know, with event and user counts.

    Events are first reduced to (location, user) pairs, so the anti join with the
    register runs on a small relation.
    """
    e = events.select("log_id", "location", "user_id")
    if dedupe:
        e = distinct_events(e)
    per_loc = e.where(F.col("location").isNotNull()).groupBy("location").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("user_id").alias("users"))
    known = sites.select("location").distinct()
    return per_loc.join(known, "location", "left_anti")


def identity_conflicts(events: DataFrame, dedupe: bool = True) -> DataFrame:
    """User-days recorded under more than one (name, department) pair, nulls counting as values."""
    e = events.select("log_id", "user_id", "date", "employee_name", "department")
    if dedupe:
        e = distinct_events(e)
    pairs = e.where(F.col("date").isNotNull()).groupBy("user_id", "date", "employee_name", "department") \
        .agg(F.count(F.lit(1)).alias("_c"))
    return pairs.groupBy("user_id", "date").agg(
        F.count(F.lit(1)).alias("identities"), F.sum("_c").cast("bigint").alias("events")
    ).where(F.col("identities") > 1)


def frequent_resources(events: DataFrame, share: float = 0.005, dedupe: bool = True) -> DataFrame:
    """Resources with at least ``share`` of all events with a resource, with their event counts.

    Counts are exact grouped counts; the threshold is a scalar subquery, so no
    value is collected to the driver.
    """
    e = events.select("log_id", "resource_accessed")
    if dedupe:
        e = distinct_events(e)
    e = e.where(F.col("resource_accessed").isNotNull())
    total = e.agg(F.count(F.lit(1))).scalar()
    counts = e.groupBy("resource_accessed").agg(F.count(F.lit(1)).alias("events"))
    return counts.where(F.col("events").cast("double") >= total.cast("double") * share)
