"""Validation reports and dashboard datasets over the scored days.

Each report is a grouped aggregate over ``threat_scores`` (or the raw events
for the profile and the heatmap). Means of scores are exact: the decimal scores
are summed as integer tenths and rounded once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.config import DEFAULT_CONFIG, ScoringConfig
from vigil.functions import signals as sig
from vigil.functions.calendar import iso_week, iso_year
from vigil.functions.exact import decimal_to_tenths, mean_tenths, tenths_to_decimal
from vigil.operators.activity import distinct_events

INSIDER_GROUP = "Insider Threat"
NORMAL_GROUP = "Normal User"


def _t() -> Column:
    return decimal_to_tenths(F.col("threat_score"))


def _asc(*names: str) -> list[Column]:
    return [F.col(n).asc_nulls_last() for n in names]


def top_k(df: DataFrame, score: str, keys: tuple[str, ...], k: int) -> DataFrame:
    """The k rows with the highest ``score``; ties broken by the keys, nulls last."""
    return df.orderBy(F.col(score).desc(), *_asc(*keys)).limit(k)


def peak_severity(peak_score: Column, config: ScoringConfig = DEFAULT_CONFIG) -> Column:
    """The tier of a score: the true severity order, unlike a maximum over tier text."""
    return sig.tier(decimal_to_tenths(peak_score), config)


def top_users(scores: DataFrame, k: int = 10, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """The k users with the highest peak score, with the text maximum of the tier,
    the severity of the peak and the label.

    ``peak_tier`` is the largest tier text in binary order (MEDIUM > LOW > HIGH >
    CRITICAL), as a plain maximum over text gives; ``peak_severity`` is the tier
    of the peak score.
    """
    keys = ("user_id", "employee_name", "department")
    peaks = scores.groupBy(*keys).agg(
        F.max("threat_score").alias("peak_threat_score"),
        F.max("threat_tier").alias("peak_tier"),
        F.max("is_insider_threat").alias("is_insider_threat"),
    ).withColumn("peak_severity", peak_severity(F.col("peak_threat_score"), config))
    return top_k(peaks, "peak_threat_score", keys, k).select(
        *keys, "peak_threat_score", "peak_tier", "peak_severity", "is_insider_threat")


def peak_scores(scores: DataFrame, k: int = 10) -> DataFrame:
    """The load-validation ranking: top k (user, name) pairs by peak score with the tier text maximum."""
    keys = ("user_id", "employee_name")
    peaks = scores.groupBy(*keys).agg(
        F.max("threat_score").alias("peak_score"), F.max("threat_tier").alias("peak_tier"))
    return top_k(peaks, "peak_score", keys, k).select(*keys, "peak_score", "peak_tier")


def top_flagged_users(scores: DataFrame, k: int = 10) -> DataFrame:
    """Bar-chart data: top k (user, name) pairs by maximum daily score, with the label."""
    keys = ("user_id", "employee_name")
    peaks = scores.groupBy(*keys).agg(
        F.max("threat_score").alias("max_threat_score"),
        F.max("is_insider_threat").alias("is_insider_threat"))
    return top_k(peaks, "max_threat_score", keys, k).select(*keys, "max_threat_score", "is_insider_threat")


def user_group(label: Column) -> Column:
    return F.when(label == 1, F.lit(INSIDER_GROUP)).otherwise(F.lit(NORMAL_GROUP))


def population_separation(scores: DataFrame) -> DataFrame:
    """Users and mean, maximum and minimum daily score of labelled insiders and of the rest.

    The label is per day, so a user with both labels counts in both groups.
    """
    g = scores.select(user_group(F.col("is_insider_threat")).alias("user_group"), "user_id",
                      "threat_score", _t().alias("_t"))
    return g.groupBy("user_group").agg(
        F.countDistinct("user_id").alias("user_count"),
        mean_tenths(F.sum("_t"), F.count("_t")).alias("avg_daily_score"),
        F.max("threat_score").alias("max_daily_score"),
        F.min("threat_score").alias("min_daily_score"),
    )


def _label_means(label: Column) -> list[Column]:
    t = _t()
    ins = F.when(label == 1, t)
    nor = F.when(label == 0, t)
    return [
        mean_tenths(F.sum(ins), F.count(ins)).alias("avg_threat_score_insiders"),
        mean_tenths(F.sum(nor), F.count(nor)).alias("avg_threat_score_normal"),
    ]


def weekly_escalation(scores: DataFrame) -> DataFrame:
    """Mean daily score of insiders and of normal users per stored week number.

    Weeks of different years with one number merge; rows with a null label count
    in neither mean.
    """
    return (scores.groupBy("week_number").agg(*_label_means(F.col("is_insider_threat")))
            .orderBy(F.col("week_number").asc_nulls_last()))


def weekly_escalation_by_year(scores: DataFrame) -> DataFrame:
    """As :func:`weekly_escalation`, keyed by the ISO year and week of each row's date."""
    dated = scores.where(F.col("date").isNotNull()).withColumns({
        "iso_year": iso_year(F.col("date")), "iso_week": iso_week(F.col("date"))})
    return (dated.groupBy("iso_year", "iso_week").agg(*_label_means(F.col("is_insider_threat")))
            .orderBy("iso_year", "iso_week"))


def tier_distribution(scores: DataFrame, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every (user, name) with its peak score and severity, and how many share that severity.

    The per-tier counts are a separate aggregate of at most one row per tier
    (four rows, whatever the data size), broadcast and joined back on the tier; a
    window over the tier would put all users of a tier into one task.
    """
    keys = ("user_id", "employee_name")
    # One row per user, read by both branches: checkpointing it to the shared
    # checkpoint folder computes the scores once instead of once per branch.
    peaks = scores.groupBy(*keys).agg(F.max("threat_score").alias("peak_threat_score")) \
        .withColumn("peak_severity", peak_severity(F.col("peak_threat_score"), config)).checkpoint()
    per_tier = peaks.groupBy("peak_severity").agg(F.count(F.lit(1)).alias("users_in_tier"))
    return peaks.join(F.broadcast(per_tier), "peak_severity").select(
        *keys, "peak_threat_score", "peak_severity", "users_in_tier")


def score_timeline(scores: DataFrame) -> DataFrame:
    """Timeline data: mean daily score per labelled insider and date."""
    ins = scores.where(F.col("is_insider_threat") == 1)
    return ins.groupBy("user_id", "employee_name", "date").agg(
        (F.sum(_t()).cast("double") / (F.count(F.lit(1)) * 10).cast("double")).alias("avg_threat_score"))


def access_heatmap(events: DataFrame, dedupe: bool = True) -> DataFrame:
    """Heatmap data: labelled insiders' events counted by stored weekday and hour."""
    e = events.select("log_id", "day_of_week", "hour_of_day", "is_insider_threat")
    if dedupe:
        e = distinct_events(e)
    return e.where(F.col("is_insider_threat") == 1).groupBy("day_of_week", "hour_of_day") \
        .agg(F.count(F.lit(1)).alias("events"))


def off_hours_totals(scores: DataFrame) -> DataFrame:
    """Bar data: off-hours events per labelled insider over the scored days."""
    return scores.where(F.col("is_insider_threat") == 1).groupBy("user_id", "employee_name") \
        .agg(F.sum("off_hours_events").alias("off_hours_events"))


def exfil_totals(scores: DataFrame) -> DataFrame:
    """Bar data: downloads plus exports per labelled insider over the scored days."""
    return scores.where(F.col("is_insider_threat") == 1).groupBy("user_id", "employee_name") \
        .agg(F.sum(F.col("downloads") + F.col("exports")).alias("total_exfil_actions"))


def flagged_days(scores: DataFrame, threshold: int = 40) -> DataFrame:
    """Review queue: scored days at or above ``threshold`` with the signals behind them."""
    return scores.where(_t() >= threshold * 10).select(
        "user_id", "employee_name", "department", "date", "week_number", "threat_score", "threat_tier",
        "access_spike_score", "off_hours_score", "exfil_score", "time_shift_score",
        "multi_location_score", "failed_login_score", "is_insider_threat")


def score_quantiles(scores: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of daily scores per department.

    ``percentile_approx`` keeps a mergeable summary per department, so a large
    department is not sorted in one task. Its rank error is at most n / accuracy.
    """
    q = F.percentile_approx("threat_score", [0.5, 0.9, 0.99], accuracy)
    agg = scores.groupBy("department").agg(F.count(F.lit(1)).alias("scored_days"), q.alias("_q"))
    return agg.select(
        "department", "scored_days",
        *[F.col("_q")[i].cast("decimal(4,1)").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def department_weekly_risk(scores: DataFrame, flagged: int = 40) -> DataFrame:
    """Per department and ISO week: users scored, scored days, flagged days and the mean score.

    A department-level view of the same scores for managers: the department text
    is taken as recorded, rows without a date are left out, and the mean is exact.
    """
    dated = scores.where(F.col("date").isNotNull()).withColumns({
        "iso_year": iso_year(F.col("date")), "iso_week": iso_week(F.col("date")), "_t": _t()})
    return dated.groupBy("department", "iso_year", "iso_week").agg(
        F.countDistinct("user_id").alias("users"),
        F.count(F.lit(1)).alias("scored_days"),
        F.count_if(F.col("_t") >= flagged * 10).alias("flagged_days"),
        mean_tenths(F.sum("_t"), F.count("_t")).alias("avg_threat_score"),
    )


def user_risk_summary(scores: DataFrame, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per user: scored days, days per tier, mean and peak score, and the signal that adds the
    most points over the user's scored days (ties go to the earlier signal in the score's order).

    One grouped aggregate; the leading signal is chosen from six per-user sums.
    """
    from vigil.config import SIGNAL_NAMES, SIGNALS
    per_unit = config.points_per_unit()
    tier = F.col("threat_tier")
    aggs = [
        F.count(F.lit(1)).alias("scored_days"),
        *[F.count_if(tier == name).alias(f"{name.lower()}_days") for name in ("LOW", "MEDIUM", "HIGH", "CRITICAL")],
        mean_tenths(F.sum(_t()), F.count(F.lit(1))).alias("avg_threat_score"),
        F.max("threat_score").alias("peak_threat_score"),
        F.max("is_insider_threat").alias("is_insider_threat"),
        *[F.sum(F.col(s)).alias(f"_p{i}") for i, s in enumerate(SIGNALS)],
    ]
    per_user = scores.groupBy("user_id").agg(*aggs)
    points = [F.col(f"_p{i}").cast("double") * per_unit[i] for i in range(len(SIGNALS))]
    best = F.greatest(*points)
    lead = None
    for name, p in zip(SIGNAL_NAMES, points):
        lead = F.when(p == best, F.lit(name)) if lead is None else lead.when(p == best, F.lit(name))
    return per_user.select(
        "user_id", "scored_days", "low_days", "medium_days", "high_days", "critical_days",
        "avg_threat_score", "peak_threat_score",
        F.when(best > 0, lead).alias("leading_signal"), "is_insider_threat")
