"""Rolling alerts and calendar suppression of scored days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.exact import decimal_to_tenths

INCIDENT_COLUMNS = ("user_id", "opened_on", "last_alert_on", "alert_days", "peak_avg_score")


def daily_score_sums(scores: DataFrame) -> DataFrame:
    """Per user and date (null dates included): score sum and count in tenths, peak, and label."""
    t = decimal_to_tenths(F.col("threat_score"))
    return scores.groupBy("user_id", "date").agg(
        F.sum(t).alias("_s"), F.count(F.lit(1)).alias("_n"), F.max(t).alias("_peak"),
        F.max("is_insider_threat").alias("_label"))


def alerts_from_sums(per_day: DataFrame, days: int = 7, threshold: int = 40) -> DataFrame:
    """Rolling alerts from :func:`daily_score_sums`: a range window over the day number."""
    w = Window.partitionBy("user_id").orderBy(F.unix_date(F.col("date"))).rangeBetween(-(days - 1), 0)
    rolled = per_day.where(F.col("date").isNotNull()).select(
        "user_id", "date", F.sum("_s").over(w).alias("_ws"), F.sum("_n").over(w).alias("_wn"))
    return rolled.where(F.col("_ws") > F.col("_wn") * (threshold * 10)).select(
        "user_id", "date",
        (F.col("_ws").cast("double") / (F.col("_wn") * 10).cast("double")).alias("rolling_avg_score"),
        F.col("_wn").cast("bigint").alias("scored_rows"),
    )


def rolling_alerts(scores: DataFrame, days: int = 7, threshold: int = 40) -> DataFrame:
    """User-days whose mean score over the last ``days`` calendar days, today included,
    is strictly above ``threshold``.

    Scores are first summed per user and date, then a range window over the
    day number adds up the user's week; the comparison is on integer tenths.
    """
    return alerts_from_sums(daily_score_sums(scores), days, threshold)


def extend_incidents(alerts: DataFrame, incidents: DataFrame | None = None, gap_days: int = 6) -> DataFrame:
    """Group a user's alerts that are at most ``gap_days`` apart into incidents.

    With ``incidents`` from earlier alerts, later ``alerts`` extend them; only new and extended
    incidents are returned. With the default gap, the 7-day windows of successive alerts overlap.
    """
    spans = alerts.select("user_id", F.col("date").alias("opened_on"), F.col("date").alias("last_alert_on"), F.lit(1).cast("bigint").alias("alert_days"),
                          F.col("rolling_avg_score").alias("peak_avg_score"), F.lit(True).alias("_new"))
    if incidents is not None:
        spans = spans.unionByName(incidents.select(*INCIDENT_COLUMNS).withColumn("_new", F.lit(False)))
    by_date = Window.partitionBy("user_id").orderBy("opened_on")
    begins = F.coalesce(F.date_diff("opened_on", F.lag("last_alert_on").over(by_date)) > gap_days, F.lit(True))
    numbered = spans.withColumn("_begins", begins.cast("int")).withColumn("_incident", F.sum("_begins").over(by_date))
    grouped = numbered.groupBy("user_id", "_incident").agg(
        F.min("opened_on").alias("opened_on"), F.max("last_alert_on").alias("last_alert_on"), F.sum("alert_days").alias("alert_days"),
        F.max("peak_avg_score").alias("peak_avg_score"), F.max("_new").alias("_new"))
    return grouped.where("_new").select(*INCIDENT_COLUMNS)


def alert_lead_time(scores: DataFrame, critical: int = 70, days: int = 7, threshold: int = 40) -> DataFrame:
    """Per alerted user: first alert date, first CRITICAL date and the days between.

    One pass: per-(user, date) sums, the rolling window partitioned by user, and
    a per-user aggregate on the same partitioning (no join, no second shuffle).
    """
    per_day = daily_score_sums(scores)
    dated = F.col("date").isNotNull()
    w = Window.partitionBy("user_id").orderBy(F.unix_date(F.col("date"))).rangeBetween(-(days - 1), 0)
    rolled = per_day.select(
        "user_id", "date", "_peak", "_label",
        F.sum(F.when(dated, F.col("_s"))).over(w).alias("_ws"),
        F.sum(F.when(dated, F.col("_n"))).over(w).alias("_wn"))
    alert = dated & (F.col("_ws") > F.col("_wn") * (threshold * 10))
    per_user = rolled.groupBy("user_id").agg(
        F.min(F.when(alert, F.col("date"))).alias("first_alert_date"),
        F.min(F.when((F.col("_peak") >= critical * 10) & dated, F.col("date"))).alias("first_critical_date"),
        F.max("_label").alias("is_insider_threat"),
    )
    return per_user.where(F.col("first_alert_date").isNotNull()).select(
        "user_id", "first_alert_date", "first_critical_date",
        F.datediff("first_critical_date", "first_alert_date").alias("lead_days"),
        "is_insider_threat",
    )


def busy_days(calendar: DataFrame) -> DataFrame:
    """One row per (department, date) inside a valid busy period.

    Periods with a missing bound or ending before they start cover nothing;
    repeated and overlapping periods give each day once. The result grows with
    the calendar, not with the log.
    """
    valid = calendar.where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
                           & (F.col("start_date") <= F.col("end_date")))
    return valid.select("department", F.explode(F.sequence("start_date", "end_date")).alias("date")).distinct()


def calendar_suppression(scores: DataFrame, calendar: DataFrame) -> DataFrame:
    """Scored days outside every scheduled busy period of their department.

    An equi anti join on (department, date) against the expanded busy days;
    rows with a null department or date never match and are kept. Scores are
    unchanged: suppressed days still feed later baselines.
    """
    return scores.join(busy_days(calendar), ["department", "date"], "left_anti").select(*scores.columns)
