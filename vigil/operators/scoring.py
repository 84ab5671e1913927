"""Threat scores: six signals against the user's own baseline, a composite and a tier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.config import DEFAULT_CONFIG, SIGNALS, ScoringConfig
from vigil.functions import signals as sig
from vigil.functions.exact import hundredths_to_decimal, tenths_to_decimal
from vigil.operators.activity import DAILY_COLUMNS
from vigil.operators.baseline import BASELINE_COLUMNS, calendar_frame, with_baselines, with_frame_stats, baseline_columns

SCORE_COLUMNS = (*DAILY_COLUMNS, *BASELINE_COLUMNS, *SIGNALS, "threat_score", "threat_tier")

# Internal exact columns: the signals in hundredths and the score in tenths.
EXACT_SIGNALS = ("_s1", "_s2", "_s3", "_s4", "_s5", "_s6")


def with_exact_scores(stats: DataFrame, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add the exact signals (_s1.._s6, hundredths) and the score (_t, tenths)."""
    c = F.col
    cap = config.signal_cap
    hour = (c("avg_login_hour") * 100).cast("bigint")
    df = stats.withColumn("_hh", hour)
    df = sig.with_zscore_hundredths(df, "_s1", c("daily_events"), c("_w_n"), c("_w_se"), c("_w_qe"), cap,
                                    two_sided=False)
    df = sig.with_zscore_hundredths(df, "_s4", c("_hh"), c("_w_nh"), c("_w_sh"), c("_w_qh"), cap, two_sided=True)
    df = df.withColumns({
        "_s2": sig.ratio_hundredths(c("off_hours_events"), c("_w_no"), c("_w_so"),
                                    config.off_hours_gate, config.off_hours_slope, cap),
        "_s3": sig.ratio_hundredths(c("downloads") + c("exports"), c("_w_n"), c("_w_sx"),
                                    config.exfil_gate, config.exfil_slope, cap),
        "_s5": sig.multi_location_hundredths(c("unique_locations"), config.multi_location_points),
        "_s6": sig.failed_login_hundredths(c("failed_logins"), config.failed_login_bands),
    })
    return df.withColumn("_t", sig.composite_tenths([c(s) for s in EXACT_SIGNALS], config)).drop("_hh")


def output_score_columns(config: ScoringConfig = DEFAULT_CONFIG) -> dict:
    cols = {name: hundredths_to_decimal(F.col(s)) for name, s in zip(SIGNALS, EXACT_SIGNALS)}
    cols["threat_score"] = tenths_to_decimal(F.col("_t"))
    cols["threat_tier"] = sig.tier(F.col("_t"), config)
    return cols


def scored_with_internals(daily: DataFrame, config: ScoringConfig = DEFAULT_CONFIG,
                          with_prior: bool = False) -> DataFrame:
    """All daily rows with baselines, exact internals and output scores (first rows kept)."""
    stats = with_baselines(daily, config.lookback, with_prior=with_prior or config.min_history > 1)
    return with_exact_scores(stats, config).withColumns(output_score_columns(config))


def threat_scores(daily: DataFrame, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Score every daily row that has a baseline: all but each user's first row.

    With ``config.min_history`` above 1 a row is kept only when the user has at
    least that many earlier rows; its baseline still uses up to ``lookback`` rows.
    """
    df = scored_with_internals(daily, config)
    df = df.where(F.col("baseline_avg_events").isNotNull())
    if config.min_history > 1:
        df = df.where(F.col("_w_prior") >= config.min_history)
    return df.select(*SCORE_COLUMNS)


def calendar_window_scores(daily: DataFrame, days: int = 14, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Score each dated row against the user's rows of the previous ``days`` calendar days.

    Rows of the same date are outside the frame. Rows whose frame is empty, and
    rows without a date, are dropped.
    """
    dated = daily.where(F.col("date").isNotNull())
    stats = with_frame_stats(dated, calendar_frame(days)).withColumns(baseline_columns())
    scored = with_exact_scores(stats, config).withColumns(output_score_columns(config))
    return scored.where(F.col("_w_n") > 0).select(*SCORE_COLUMNS)


def peak_by_lookback(daily: DataFrame, lookbacks=(7, 14, 28), config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each user's peak score under several baseline lengths, from one window pass.

    The frames of all lookbacks share the partitioning and order, so Catalyst
    evaluates them in a single ``Window`` operator after one shuffle; each
    lookback is then scored by projections over the same rows. A row is scored
    when it has an earlier row, which does not depend on the lookback.
    """
    from dataclasses import replace

    from vigil.operators.baseline import STAT_COLUMNS, row_frame

    df = daily
    for lb in lookbacks:
        df = with_frame_stats(df, row_frame(lb)).withColumnsRenamed({c: f"{c}_{lb}" for c in STAT_COLUMNS})
    for lb in lookbacks:
        df = df.withColumns({c: F.col(f"{c}_{lb}") for c in STAT_COLUMNS})
        df = with_exact_scores(df, replace(config, lookback=lb)).withColumnRenamed("_t", f"_t_{lb}") \
            .drop(*EXACT_SIGNALS)
    scored = df.where(F.col(f"_w_n_{lookbacks[0]}") > 0)
    return scored.groupBy("user_id").agg(
        *[tenths_to_decimal(F.max(f"_t_{lb}")).alias(f"peak_score_{lb}") for lb in lookbacks])
