"""Analyses of detection quality and behaviour: lead times, uplifts, separation and breadth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.config import DEFAULT_CONFIG, SIGNAL_NAMES, SIGNALS, ScoringConfig
from vigil.functions.exact import big, decimal_to_tenths, tenths_to_decimal
from vigil.operators.activity import distinct_events
from vigil.operators.reports import INSIDER_GROUP, NORMAL_GROUP, user_group


def _t() -> Column:
    return decimal_to_tenths(F.col("threat_score"))


def _hundredths(c: str) -> Column:
    return (F.col(c) * 100).cast("bigint")


def escalation_lead_time(scores: DataFrame, levels: tuple[int, int, int] = (20, 40, 70)) -> DataFrame:
    """First dates a user's score reached MEDIUM, HIGH and CRITICAL levels, and the days between."""
    medium, high, critical = (lvl * 10 for lvl in levels)
    dated = scores.where(F.col("date").isNotNull())
    per_user = dated.groupBy("user_id").agg(
        F.min(F.when(_t() >= medium, F.col("date"))).alias("first_medium_date"),
        F.min(F.when(_t() >= high, F.col("date"))).alias("first_high_date"),
        F.min(F.when(_t() >= critical, F.col("date"))).alias("first_critical_date"),
        F.max("is_insider_threat").alias("is_insider_threat"),
    )
    return per_user.select(
        "user_id", "first_medium_date", "first_high_date", "first_critical_date",
        F.datediff("first_high_date", "first_medium_date").alias("days_medium_to_high"),
        F.datediff("first_critical_date", "first_high_date").alias("days_high_to_critical"),
        "is_insider_threat",
    )


def _ratio_of_means(s_a: Column, n_a: Column, s_b: Column, n_b: Column) -> Column:
    """(s_a / n_a) / (s_b / n_b) as one rounded double; null for a missing or zero mean."""
    num = big(s_a) * big(n_b)
    den = big(n_a) * big(s_b)
    return F.when((n_a > 0) & (n_b > 0) & (s_b != 0), num.cast("double") / den.cast("double"))


def period_uplift(daily: DataFrame, days: int = 30) -> DataFrame:
    """Per user: mean off-hours and exfiltration counts of the last ``days`` days of the data
    divided by the user's earlier means.

    The split date comes from a scalar subquery over the whole input, so no row
    is pulled to the driver.
    """
    dated = daily.where(F.col("date").isNotNull())
    split = F.date_sub(dated.agg(F.max("date")).scalar(), days - 1)
    # the side of the split is computed once per row, so the subquery appears once in the plan
    dated = dated.withColumn("_after", F.col("date") >= split)
    after = F.col("_after")
    before = ~F.col("_after")
    off = F.col("off_hours_events")
    exfil = F.col("downloads") + F.col("exports")
    per_user = dated.groupBy("user_id").agg(
        F.count_if(before).alias("rows_before"),
        F.count_if(after).alias("rows_after"),
        F.sum(F.when(after, off)).alias("_oa"), F.count(F.when(after, off)).alias("_noa"),
        F.sum(F.when(before, off)).alias("_ob"), F.count(F.when(before, off)).alias("_nob"),
        F.sum(F.when(after, exfil)).alias("_xa"), F.count(F.when(after, exfil)).alias("_nxa"),
        F.sum(F.when(before, exfil)).alias("_xb"), F.count(F.when(before, exfil)).alias("_nxb"),
        F.max("is_insider_threat").alias("is_insider_threat"),
    ).where((F.col("rows_before") > 0) & (F.col("rows_after") > 0))
    c = F.col
    return per_user.select(
        "user_id", "rows_before", "rows_after",
        _ratio_of_means(c("_oa"), c("_noa"), c("_ob"), c("_nob")).alias("off_hours_uplift"),
        _ratio_of_means(c("_xa"), c("_nxa"), c("_xb"), c("_nxb")).alias("exfil_uplift"),
        "is_insider_threat",
    )


def _exact_mean(s: Column, n: Column, scale: int) -> Column:
    return F.when(n > 0, s.cast("double") / (n * scale).cast("double"))


def signal_discrimination(scores: DataFrame) -> DataFrame:
    """Mean of each signal on insider days and on normal days, and their difference.

    One global aggregate computes all twelve sums; ``stack`` turns them into one
    row per signal.
    """
    label = F.col("is_insider_threat")
    aggs = [F.count_if(label == 1).alias("_n1"), F.count_if(label == 0).alias("_n0")]
    for i, s in enumerate(SIGNALS):
        aggs.append(F.sum(F.when(label == 1, _hundredths(s))).alias(f"_a{i}"))
        aggs.append(F.sum(F.when(label == 0, _hundredths(s))).alias(f"_b{i}"))
    sums = scores.agg(*aggs)
    stack = "stack(6, " + ", ".join(f"'{name}', _a{i}, _b{i}" for i, name in enumerate(SIGNAL_NAMES)) \
        + ") as (signal, _s1, _s0)"
    rows = sums.selectExpr("_n1", "_n0", stack)
    n1, n0, s1, s0 = F.col("_n1"), F.col("_n0"), F.col("_s1"), F.col("_s0")
    diff_num = big(s1) * big(n0) - big(s0) * big(n1)
    return rows.select(
        "signal",
        _exact_mean(s1, n1, 100).alias("insider_mean"),
        _exact_mean(s0, n0, 100).alias("normal_mean"),
        F.when((n1 > 0) & (n0 > 0), diff_num.cast("double") / (big(n1) * big(n0) * 100).cast("double"))
        .alias("difference"),
    )


def user_peaks(scores: DataFrame) -> DataFrame:
    """Per user_id: peak score in tenths and whether any row is labelled 1."""
    return scores.groupBy("user_id").agg(
        F.max(_t()).alias("_peak"),
        (F.max("is_insider_threat") == 1).alias("_insider"),
    ).withColumn("_insider", F.coalesce(F.col("_insider"), F.lit(False)))


def separation_gap(scores: DataFrame, threshold: int = 70) -> DataFrame:
    """How cleanly peak scores separate insiders from normal users, and the errors at ``threshold``."""
    peaks = user_peaks(scores)
    ins, nor = F.col("_insider"), ~F.col("_insider")
    p = F.col("_peak")
    pn = F.when(nor, p)
    agg = peaks.agg(
        F.count_if(ins).alias("insiders"),
        F.count_if(nor).alias("normals"),
        F.min(F.when(ins, p)).alias("_lo"),
        F.max(pn).alias("_hi"),
        F.count(pn).alias("_n"), F.sum(pn).alias("_s"), F.sum(big(pn) * big(pn)).alias("_q"),
        F.count_if(nor & (p >= threshold * 10)).alias("false_positives"),
        F.count_if(ins & (p < threshold * 10)).alias("misses"),
    )
    n, s, q = F.col("_n"), F.col("_s"), F.col("_q")
    dev = big(n) * big(q) - big(s) * big(s)
    std = F.when(n >= 2, F.sqrt(dev.cast("double") / (n * (n - 1)).cast("double")) / 10)
    gap = F.col("_lo") - F.col("_hi")
    return agg.select(
        "insiders", "normals",
        tenths_to_decimal(F.col("_lo")).alias("lowest_insider_peak"),
        tenths_to_decimal(F.col("_hi")).alias("highest_normal_peak"),
        tenths_to_decimal(gap).alias("gap_points"),
        std.alias("normal_peak_stddev"),
        F.when(std > 0, (gap.cast("double") / 10) / std).alias("gap_in_stddevs"),
        "false_positives", "misses",
    )


def signal_cooccurrence(scores: DataFrame, flagged: int = 40, spike: int = 2) -> DataFrame:
    """Share of flagged days with an exfiltration spike and off-hours activity, overall and for insiders."""
    is_flagged = _t() >= flagged * 10
    co = is_flagged & (_hundredths("exfil_score") >= spike * 100) & (F.col("off_hours_events") >= 1)
    ins = F.col("is_insider_threat") == 1
    agg = scores.agg(
        F.count_if(is_flagged).alias("_fa"), F.count_if(co).alias("_ca"),
        F.count_if(is_flagged & ins).alias("_fi"), F.count_if(co & ins).alias("_ci"),
    )
    rows = agg.selectExpr("stack(2, 'all', _fa, _ca, 'insider', _fi, _ci) as (population, flagged_days, cooccurring_days)")
    return rows.select(
        "population", "flagged_days", "cooccurring_days",
        F.when(F.col("flagged_days") > 0,
               F.col("cooccurring_days").cast("double") / F.col("flagged_days").cast("double")).alias("share"))


def late_multi_location(daily: DataFrame, days: int = 14) -> DataFrame:
    """Per user: multi-location days among the last ``days`` days of the data."""
    daily = daily.withColumn("_last", daily.agg(F.max("date")).scalar())
    daily = daily.withColumn("_in", F.col("date").between(F.date_sub(F.col("_last"), days - 1), F.col("_last")))
    in_window = F.coalesce(F.col("_in"), F.lit(False))
    per_user = daily.groupBy("user_id").agg(
        F.count_if(in_window & (F.col("unique_locations") > 1)).alias("multi_location_days"),
        F.count_if(in_window).alias("active_rows"),
        F.max("is_insider_threat").alias("is_insider_threat"),
    )
    return per_user.where(F.col("active_rows") > 0)


def resource_breadth(events: DataFrame, dedupe: bool = True) -> DataFrame:
    """Mean number of distinct resources per user, for labelled insiders and for the rest.

    Duplicates do not change distinct sets or maxima, so repeated rows need no
    removal here; ``dedupe`` is accepted for symmetry and ignored.
    """
    per_user = events.groupBy("user_id").agg(
        F.countDistinct("resource_accessed").alias("_r"),
        F.max("is_insider_threat").alias("_label"),
    )
    g = per_user.select(user_group(F.col("_label")).alias("user_group"), "_r")
    return g.groupBy("user_group").agg(
        F.count(F.lit(1)).alias("users"),
        (F.sum("_r").cast("double") / F.count(F.lit(1)).cast("double")).alias("avg_distinct_resources"),
    )


def score_contributions(scores: DataFrame, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Points each signal adds to each scored day: signal x weight / maximum."""
    per_unit = config.points_per_unit()
    keys = ["user_id", "employee_name", "department", "date", "week_number"]
    stack = "stack(6, " + ", ".join(f"'{n}', {s}" for n, s in zip(SIGNAL_NAMES, SIGNALS)) \
        + ") as (signal, signal_score)"
    rows = scores.selectExpr(*keys, stack)
    factor = F.create_map(*[x for n, f in zip(SIGNAL_NAMES, per_unit) for x in (F.lit(n), F.lit(f))])
    return rows.select(*keys, "signal", "signal_score",
                       (F.col("signal_score").cast("double") * factor[F.col("signal")]).alias("points"))


def _label_histogram(scores: DataFrame) -> DataFrame:
    """Users per peak score (tenths): insiders and normal users. At most one row per tenth."""
    peaks = user_peaks(scores)
    return peaks.groupBy("_peak").agg(
        F.count_if(F.col("_insider")).alias("_ins"), F.count_if(~F.col("_insider")).alias("_nor"))


def threshold_sweep(scores: DataFrame, step_tenths: int = 1, max_score: int = 100) -> DataFrame:
    """For thresholds 0.0 ... 100.0, insiders and normal users at or above, and below, the threshold.

    Users are first reduced to a histogram of peak scores (at most 1001 rows), so
    the cumulative counts are a window over that histogram and never a pairing
    of users with thresholds.
    """
    spark = scores.sparkSession
    hist = _label_histogram(scores)
    grid = spark.range(0, max_score * 10 + 1, step_tenths).select(F.col("id").alias("_th"))
    # counts of users whose peak is exactly each grid value, and of peaks above
    # the top of the grid (which stay flagged at every threshold)
    top = max_score * 10
    bucketed = hist.select(
        F.least(F.col("_peak"), F.lit(top)).alias("_b"), "_ins", "_nor"
    ).groupBy("_b").agg(F.sum("_ins").alias("_ins"), F.sum("_nor").alias("_nor"))
    # the highest threshold a peak reaches is the one at or below it
    snapped = bucketed.select(
        (F.floor(F.col("_b") / step_tenths) * step_tenths).cast("bigint").alias("_th"), "_ins", "_nor"
    ).groupBy("_th").agg(F.sum("_ins").alias("_ins"), F.sum("_nor").alias("_nor"))
    joined = grid.join(snapped, "_th", "left").fillna(0, ["_ins", "_nor"])
    down = Window.orderBy(F.col("_th").desc()).rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy(F.lit(0))
    out = joined.select(
        "_th",
        F.sum("_ins").over(down).alias("flagged_insiders"),
        F.sum("_nor").over(down).alias("flagged_normals"),
        F.sum("_ins").over(total.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_ti"),
        F.sum("_nor").over(total.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_tn"),
    )
    return out.select(
        tenths_to_decimal(F.col("_th")).alias("threshold"),
        F.col("flagged_insiders").cast("bigint").alias("flagged_insiders"),
        (F.col("_ti") - F.col("flagged_insiders")).cast("bigint").alias("missed_insiders"),
        F.col("flagged_normals").cast("bigint").alias("flagged_normals"),
        (F.col("_tn") - F.col("flagged_normals")).cast("bigint").alias("clear_normals"),
    ).orderBy("threshold")


def detection_auc(scores: DataFrame) -> DataFrame:
    """Area under the ROC curve of user peak scores: the share of (insider, normal)
    pairs where the insider peaks higher, ties counting one half.

    Computed from the peak histogram with a running count of normal users below
    each score, so no pairs are formed.
    """
    hist = _label_histogram(scores)
    below = Window.orderBy("_peak").rowsBetween(Window.unboundedPreceding, -1)
    ranked = hist.select("_peak", "_ins", "_nor",
                         F.coalesce(F.sum("_nor").over(below), F.lit(0)).alias("_below"))
    agg = ranked.agg(
        F.sum("_ins").alias("insiders"), F.sum("_nor").alias("normals"),
        # twice the numerator, to stay in integers: 2 * below + ties
        F.sum(big(F.col("_ins")) * (big(F.col("_below")) * 2 + big(F.col("_nor")))).alias("_twice"),
    )
    i, n = F.coalesce(F.col("insiders"), F.lit(0)), F.coalesce(F.col("normals"), F.lit(0))
    return agg.select(
        i.cast("bigint").alias("insiders"), n.cast("bigint").alias("normals"),
        F.when((i > 0) & (n > 0), F.col("_twice").cast("double") / (big(i) * big(n) * 2).cast("double"))
        .alias("auc"),
    )
