"""Incremental scoring of newly arrived days from stored per-user history.

A day's baseline is the user's 14 preceding daily rows, so scoring new days
needs only each user's last 14 dated rows (the *tail*), not the whole log. Runs
are numbered; run ``r`` reads the tail stored by the latest earlier run, scores
its new days together with that tail in one window pass, and stores its scores
and the new tail under its own number. A rerun stores a newer attempt with the
same rows and readers take only the newest attempt of each run, so retries and
repeats store nothing twice and nothing is deleted.

Rows without a date sort after all dated rows, so they never enter the baseline
of a dated day and stay out of the tail.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.config import DEFAULT_CONFIG, ScoringConfig
from vigil.operators.activity import DAILY_COLUMNS, user_daily_activity
from vigil.operators.baseline import user_order
from vigil.operators.scoring import SCORE_COLUMNS, scored_with_internals
from vigil.sources.attempts import read_keyed, write_keyed

BOOTSTRAP_RUN = 0


def history_tail(daily: DataFrame, rows: int = 14, dated_only: bool = True) -> DataFrame:
    """The last ``rows`` daily rows of each user in baseline order, with position 1 for the last.

    ``dated_only`` leaves out rows without a date (the state kept for scoring new
    days); otherwise they take part and, sorting last, come first in the tail.
    """
    d = daily.where(F.col("date").isNotNull()) if dated_only else daily
    w = Window.partitionBy("user_id").orderBy(
        F.col("date").desc_nulls_first(), F.col("employee_name").desc_nulls_first(),
        F.col("department").desc_nulls_first(), F.col("week_number").desc_nulls_first())
    return d.withColumn("position", F.row_number().over(w)).where(F.col("position") <= rows) \
        .select(*DAILY_COLUMNS, "position")


def score_new_days(new_daily: DataFrame, tail: DataFrame, config: ScoringConfig = DEFAULT_CONFIG):
    """Score new daily rows against stored tails.

    Returns ``(scores, rejected, new_tail)``. A new row is rejected when its date
    is missing or not later than the user's last stored date. Accepted rows are
    scored in one window pass over tail plus new rows; a user's first row ever
    stays unscored, as in a full run.
    """
    last = tail.groupBy("user_id").agg(F.max("date").alias("_last_date"))
    checked = new_daily.join(last, "user_id", "left")
    ok = F.col("date").isNotNull() & (F.col("_last_date").isNull() | (F.col("date") > F.col("_last_date")))
    accepted = checked.where(ok).select(*DAILY_COLUMNS)
    rejected = checked.where(~ok).select(*DAILY_COLUMNS)
    combined = tail.select(*DAILY_COLUMNS, F.lit(False).alias("_new")) \
        .unionByName(accepted.withColumn("_new", F.lit(True)))
    scored = scored_with_internals(combined, config)
    scores = scored.where(F.col("_new") & F.col("baseline_avg_events").isNotNull()).select(*SCORE_COLUMNS)
    new_tail = history_tail(combined.select(*DAILY_COLUMNS), config.lookback)
    return scores, rejected, new_tail


def _read_runs(spark: SparkSession, path: str) -> DataFrame | None:
    return read_keyed(spark, path, "run_id")


def stored_tail(spark: SparkSession, state_dir: str, before_run: int) -> DataFrame:
    """The tail stored by the latest run numbered below ``before_run``."""
    runs = _read_runs(spark, f"{state_dir}/tail")
    if runs is None:
        raise FileNotFoundError(f"no stored tail under {state_dir}; bootstrap the state first")
    earlier = runs.where(F.col("run_id") < before_run)
    latest = earlier.agg(F.max("run_id")).scalar()
    return earlier.where(F.col("run_id") == latest).select(*DAILY_COLUMNS)


def bootstrap_state(spark: SparkSession, history_daily: DataFrame, state_dir: str,
                    config: ScoringConfig = DEFAULT_CONFIG) -> None:
    """Store the tail of a full history as run 0."""
    write_keyed(history_tail(history_daily, config.lookback).select(*DAILY_COLUMNS),
                f"{state_dir}/tail", "run_id", BOOTSTRAP_RUN)


def run_incremental(spark: SparkSession, new_events: DataFrame, state_dir: str, run_id: int,
                    config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """One incremental run: score ``new_events`` from the stored tail and store the results.

    Writes ``scores``, ``rejected`` and ``tail`` under ``run_id={run_id}`` and
    returns this run's stored scores.
    """
    if run_id <= BOOTSTRAP_RUN:
        raise ValueError("run ids start after the bootstrap run 0")
    # Both inputs are small (the new days' rollup and 14 rows per user) and feed
    # three writes; keep them for the length of the run.
    tail = stored_tail(spark, state_dir, run_id).persist()
    new_daily = user_daily_activity(new_events).persist()
    scores, rejected, new_tail = score_new_days(new_daily, tail, config)
    write_keyed(scores, f"{state_dir}/scores", "run_id", run_id)
    write_keyed(rejected, f"{state_dir}/rejected", "run_id", run_id)
    write_keyed(new_tail.select(*DAILY_COLUMNS), f"{state_dir}/tail", "run_id", run_id)
    tail.unpersist()
    new_daily.unpersist()
    return _read_runs(spark, f"{state_dir}/scores").where(F.col("run_id") == run_id).select(*SCORE_COLUMNS)


def rejected_days(spark: SparkSession, state_dir: str, run_id: int) -> DataFrame:
    """New daily rows a run rejected because they were not later than the stored history."""
    return _read_runs(spark, f"{state_dir}/rejected").where(F.col("run_id") == run_id).select(*DAILY_COLUMNS)


def stored_scores(spark: SparkSession, state_dir: str) -> DataFrame:
    """Scores of every run stored under ``state_dir``."""
    runs = _read_runs(spark, f"{state_dir}/scores")
    return runs.select(*SCORE_COLUMNS)
