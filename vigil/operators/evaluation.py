"""How far the scores can be relied on: time to step in, certainty of the signals, and the choice of baseline."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.config import DEFAULT_CONFIG, SIGNAL_NAMES, SIGNALS, ScoringConfig
from vigil.functions.exact import big
from vigil.operators.activity import DAILY_COLUMNS
from vigil.operators.findings import escalation_lead_time, signal_discrimination
from vigil.operators.reports import user_group
from vigil.operators.scoring import with_exact_scores

DRAWS = 2000  # puts the 2.5% bound between the 1.5th and 3.5th percentile in nearly every case


def escalation_survival(scores: DataFrame) -> DataFrame:
    """Share of insiders and of normal users still below HIGH and CRITICAL, by days since their first MEDIUM day.

    A Kaplan-Meier curve per group and level: users who never reached the level count
    until their last scored day. Only counts per day meet in one task.
    """
    last = scores.groupBy("user_id").agg(F.max("date").alias("_last"))
    users = escalation_lead_time(scores).where(F.col("first_medium_date").isNotNull()).join(last, "user_id")
    times = users.select(user_group(F.col("is_insider_threat")).alias("user_group"), "first_medium_date", "_last", F.inline(F.array(
        F.struct(F.lit("HIGH").alias("level"), F.col("first_high_date").alias("_reached")),
        F.struct(F.lit("CRITICAL").alias("level"), F.col("first_critical_date").alias("_reached")))))
    days = F.datediff(F.coalesce("_reached", "_last"), "first_medium_date").alias("days")
    counts = times.groupBy("user_group", "level", days).agg(F.count("*").alias("_users"), F.count("_reached").alias("reached"))
    curve = Window.partitionBy("user_group", "level")
    at_risk = counts.withColumn("at_risk", F.sum("_users").over(curve.orderBy(F.desc("days")))).where(F.col("reached") > 0)
    below = F.product(1 - F.col("reached") / F.col("at_risk")).over(curve.orderBy("days"))
    return at_risk.select("user_group", "level", "days", "at_risk", "reached", below.alias("share_below"))


def signal_confidence(scores: DataFrame, draws: int = DRAWS) -> DataFrame:
    """Each signal's mean difference between insider and normal days, with bounds that hold 95% of redrawn differences.

    In each draw every user counts a Poisson number of times, with all rows. The numbers
    come from a hash of the user_id, so reruns agree. Users are summed up first; each task
    then returns one row per draw. Both bounds are null if either label has no rows.
    """
    label = F.col("is_insider_threat")
    values = {"_rows": F.lit(1)} | {s: (F.col(s) * 100).cast("long") for s in SIGNALS}
    sums = [f"{name}_{side}" for side in (1, 0) for name in values]
    per_user = scores.groupBy("user_id").agg(*[
        F.coalesce(F.sum(F.when(label == side, value)), F.lit(0)).cast("long").alias(f"{name}_{side}")
        for side in (1, 0) for name, value in values.items()])

    def redrawn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((draws, len(sums)), np.int64)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                users = batch.iloc[at:at + 1000]
                times = np.stack([np.random.default_rng(seed).poisson(1, draws) for seed in users["_seed"].to_numpy().view(np.uint64)])
                total += times.T @ users[sums].to_numpy()
        yield pd.DataFrame(total, columns=sums).assign(_draw=np.arange(draws))

    schema = ", ".join(f"{c} long" for c in (*sums, "_draw"))
    drawn = per_user.select(F.xxhash64("user_id").alias("_seed"), *sums).mapInPandas(redrawn, schema) \
        .groupBy("_draw").agg(*[F.sum(c).alias(c) for c in sums]).where((F.col("_rows_1") > 0) & (F.col("_rows_0") > 0))
    differences = drawn.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("signal"), (F.col(f"{s}_1") / F.col("_rows_1") / 100 - F.col(f"{s}_0") / F.col("_rows_0") / 100).alias("_d"))
        for name, s in zip(SIGNAL_NAMES, SIGNALS)])))
    bounds = differences.groupBy("signal").agg(F.percentile("_d", F.lit(0.025)).alias("lower"), F.percentile("_d", F.lit(0.975)).alias("upper"))
    return signal_discrimination(scores).select("signal", "difference").join(bounds, "signal", "left")


def population_stats(daily: DataFrame, days: int = 14) -> DataFrame:
    """Per date with daily rows: the statistics of all users' rows of the previous ``days`` calendar days."""
    events, hour = F.col("daily_events"), (F.col("avg_login_hour") * 100).cast("long")
    off, exfil = F.col("off_hours_events"), F.col("downloads") + F.col("exports")
    stats = {"_w_n": F.count(events), "_w_se": F.sum(events), "_w_qe": F.sum(big(events) * big(events)),
             "_w_no": F.count(off), "_w_so": F.sum(off), "_w_sx": F.sum(exfil),
             "_w_nh": F.count(hour), "_w_sh": F.sum(hour), "_w_qh": F.sum(hour * hour)}
    per_date = daily.where(F.col("date").isNotNull()).groupBy("date").agg(*[s.alias(name) for name, s in stats.items()])
    frame = Window.orderBy(F.unix_date("date")).rangeBetween(-days, -1)  # a row per calendar date
    return per_date.select("date", *[F.sum(name).over(frame).alias(name) for name in stats]).where(F.col("_w_n") > 0)


def population_baseline_check(daily: DataFrame, scores: DataFrame, flagged: int = 40, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per department, how often normal users are flagged with their own baseline, and how often with one of all users.

    ``scores`` come from ``daily``. Days without any earlier activity to compare with are left out.
    """
    rows = scores.where(F.col("date").isNotNull() & (F.col("is_insider_threat") == 0)) \
        .select(*DAILY_COLUMNS, (F.col("threat_score") >= flagged).alias("_own"))
    rows = rows.join(population_stats(daily), "date").withColumn("_events", F.col("daily_events"))
    # far above the mean a signal is at its maximum anyway; the limit keeps a busy account's exact products in range
    n, mean = F.col("_w_n").cast("double"), F.col("_w_se") / F.col("_w_n")
    deviation = F.sqrt(F.greatest(F.col("_w_qe").cast("double") / n - mean * mean, F.lit(0.0)) * n / F.greatest(n - 1, F.lit(1.0)))
    limit = F.ceil(mean + 2 * config.signal_cap * deviation).cast("long") + 1
    scored = with_exact_scores(rows.withColumn("daily_events", F.least("daily_events", limit)), config)
    return scored.groupBy("department").agg(
        F.count("*").alias("scored_rows"), (F.sum("_events") / F.count("*")).alias("avg_daily_events"),
        (F.count_if("_own") / F.count("*")).alias("own_flagged_share"),
        (F.count_if(F.col("_t") >= flagged * 10) / F.count("*")).alias("population_flagged_share"))
