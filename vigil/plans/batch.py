"""Batch jobs over the stored tables.

Each function takes a Spark session and the folder holding the tables
(``access_logs``, ``log_feed``, ``resource_catalog``, ``sites``,
``dept_calendar``, one Parquet dataset each) and returns the result as a
DataFrame. The daily rollup and the scores are shared tables: the first job that
needs them for a log stores them, and all reports read what is stored.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.config import DEFAULT_CONFIG, ScoringConfig
from vigil.operators import alerts, breadth, catalog, evaluation, findings, investigations, quality, reports, sessions, travel
from vigil.operators.activity import DAILY_COLUMNS, user_daily_activity as rollup
from vigil.operators.baseline import rolling_baseline as baseline, user_order
from vigil.operators.model import label_weight_fit as fit_weights
from vigil.operators.scoring import calendar_window_scores as calendar_scores, threat_scores as score
from vigil.plans.shared_tables import input_version, shared_table
from vigil.sources import tables
from vigil.sources.schema import EXPORT_COLUMNS


def daily(spark: SparkSession, folder: str) -> DataFrame:
    """The stored daily rollup of access_logs, built on first use."""
    version = input_version(spark, tables.table_path(folder, "access_logs"))
    return shared_table(spark, "user_daily_activity", version, lambda: rollup(tables.read_access_logs(spark, folder)))


def scores(spark: SparkSession, folder: str, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Daily scores; those of the default model are stored on first use."""
    if config != DEFAULT_CONFIG:
        return score(daily(spark, folder), config)
    version = input_version(spark, tables.table_path(folder, "access_logs"))
    return shared_table(spark, "threat_scores", version, lambda: score(daily(spark, folder), config))


# --- the scoring pipeline -------------------------------------------------------------

def user_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """One activity row per user, identity, date and week."""
    return daily(spark, folder)


def approx_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """The daily rollup with sketched distinct counts: exact for small sets, within a few percent for large ones."""
    return rollup(tables.read_access_logs(spark, folder), sketched=True)


def rolling_baseline(spark: SparkSession, folder: str) -> DataFrame:
    return baseline(daily(spark, folder))


def threat_scores(spark: SparkSession, folder: str) -> DataFrame:
    return scores(spark, folder)


def min_history_scores(spark: SparkSession, folder: str) -> DataFrame:
    return scores(spark, folder, replace(DEFAULT_CONFIG, min_history=14))


def calendar_window_scores(spark: SparkSession, folder: str) -> DataFrame:
    return calendar_scores(daily(spark, folder), days=14)


def lookback_sensitivity(spark: SparkSession, folder: str, lookbacks=(7, 14, 28)) -> DataFrame:
    """Each user's peak score under baselines of 7, 14 and 28 earlier rows (one rollup, one window)."""
    from vigil.operators.scoring import peak_by_lookback
    return peak_by_lookback(daily(spark, folder), tuple(lookbacks))


def baseline_tail(spark: SparkSession, folder: str, rows: int = 14) -> DataFrame:
    from vigil.plans.incremental import history_tail
    return history_tail(daily(spark, folder), rows, dated_only=False)


def score_contributions(spark: SparkSession, folder: str) -> DataFrame:
    return findings.score_contributions(scores(spark, folder))


def flagged_days(spark: SparkSession, folder: str) -> DataFrame:
    return reports.flagged_days(scores(spark, folder))


def score_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the 27-column export as CSV with a header and return it read back, in score, user, date order."""
    from vigil.session import new_run_folder
    from vigil.sources.export import export_frame, read_export_csv, write_export_csv
    path = f"{new_run_folder(spark, 'score_export')}/export"
    write_export_csv(export_frame(scores(spark, folder)), path)
    return export_frame(read_export_csv(spark, path))


# --- reports and dashboard datasets ---------------------------------------------------

def top_users(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_users(scores(spark, folder))


def peak_scores(spark: SparkSession, folder: str) -> DataFrame:
    return reports.peak_scores(scores(spark, folder))


def population_separation(spark: SparkSession, folder: str) -> DataFrame:
    return reports.population_separation(scores(spark, folder))


def weekly_escalation(spark: SparkSession, folder: str) -> DataFrame:
    return reports.weekly_escalation(scores(spark, folder))


def weekly_escalation_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.weekly_escalation_by_year(scores(spark, folder))


def tier_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return reports.tier_distribution(scores(spark, folder))


def top_flagged_users(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_flagged_users(scores(spark, folder))


def score_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return reports.score_timeline(scores(spark, folder))


def access_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    return reports.access_heatmap(tables.read_access_logs(spark, folder))


def off_hours_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.off_hours_totals(scores(spark, folder))


def exfil_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.exfil_totals(scores(spark, folder))


def department_weekly_risk(spark: SparkSession, folder: str) -> DataFrame:
    return reports.department_weekly_risk(scores(spark, folder))


def user_risk_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.user_risk_summary(scores(spark, folder))


def score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.score_quantiles(scores(spark, folder))


# --- findings --------------------------------------------------------------------------

def escalation_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    return findings.escalation_lead_time(scores(spark, folder))


def period_uplift(spark: SparkSession, folder: str) -> DataFrame:
    return findings.period_uplift(daily(spark, folder))


def signal_discrimination(spark: SparkSession, folder: str) -> DataFrame:
    return findings.signal_discrimination(scores(spark, folder))


def separation_gap(spark: SparkSession, folder: str) -> DataFrame:
    return findings.separation_gap(scores(spark, folder))


def signal_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    return findings.signal_cooccurrence(scores(spark, folder))


def late_multi_location(spark: SparkSession, folder: str) -> DataFrame:
    return findings.late_multi_location(daily(spark, folder))


def rapid_location_change(spark: SparkSession, folder: str) -> DataFrame:
    return travel.rapid_location_change(tables.read_access_logs(spark, folder))


def impossible_travel(spark: SparkSession, folder: str) -> DataFrame:
    return travel.impossible_travel(tables.read_access_logs(spark, folder), tables.read_sites(spark, folder))


def simultaneous_locations(spark: SparkSession, folder: str) -> DataFrame:
    """When one user had sessions open at several locations at once: a sign of shared or stolen credentials."""
    return sessions.simultaneous_locations(tables.read_access_logs(spark, folder))


def rolling_resource_breadth(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and active day, resources of the last 14 days and those used for the first time."""
    return breadth.rolling_resource_breadth(tables.read_access_logs(spark, folder))


def resource_breadth(spark: SparkSession, folder: str) -> DataFrame:
    return findings.resource_breadth(tables.read_access_logs(spark, folder))


def sensitive_category_breadth(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.sensitive_category_breadth(tables.read_access_logs(spark, folder),
                                              tables.read_resource_catalog(spark, folder))


def drift_onset(spark: SparkSession, folder: str) -> DataFrame:
    """When each user's scores shifted upwards, and how long before the first HIGH day."""
    return investigations.drift_onset(scores(spark, folder))


def quarterly_access_review(spark: SparkSession, folder: str) -> DataFrame:
    """Sensitive categories per user and quarter, and how common each is in the user's role."""
    return investigations.quarterly_access_review(tables.read_access_logs(spark, folder),
                                                  tables.read_resource_catalog(spark, folder))


def escalation_survival(spark: SparkSession, folder: str) -> DataFrame:
    """How much time there is to step in after a user's first MEDIUM day."""
    return evaluation.escalation_survival(scores(spark, folder))


def signal_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """How certain each signal's difference between insider and normal days is."""
    return evaluation.signal_confidence(scores(spark, folder))


def population_baseline_check(spark: SparkSession, folder: str) -> DataFrame:
    """False alarms per department with each user's own baseline and with one of all users."""
    return evaluation.population_baseline_check(daily(spark, folder), scores(spark, folder))


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    return findings.threshold_sweep(scores(spark, folder))


def detection_auc(spark: SparkSession, folder: str) -> DataFrame:
    return findings.detection_auc(scores(spark, folder))


def label_weight_fit(spark: SparkSession, folder: str) -> DataFrame:
    return fit_weights(scores(spark, folder))


# --- alerts ----------------------------------------------------------------------------

def rolling_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return alerts.rolling_alerts(scores(spark, folder))


def alert_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    return alerts.alert_lead_time(scores(spark, folder))


def calendar_suppression(spark: SparkSession, folder: str) -> DataFrame:
    return alerts.calendar_suppression(scores(spark, folder), tables.read_dept_calendar(spark, folder))


def suppressed_alerts(spark: SparkSession, folder: str) -> DataFrame:
    kept = alerts.calendar_suppression(scores(spark, folder), tables.read_dept_calendar(spark, folder))
    return alerts.rolling_alerts(kept)


# --- data quality ----------------------------------------------------------------------

def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.key_violations(tables.read_access_logs(spark, folder))


def load_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.load_check(tables.read_access_logs(spark, folder))


def dataset_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dataset_profile(tables.read_access_logs(spark, folder))


def approx_dataset_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dataset_profile(tables.read_access_logs(spark, folder), approx_rsd=0.004)


def time_features(spark: SparkSession, folder: str) -> DataFrame:
    return quality.time_features(tables.read_access_logs(spark, folder))


def time_feature_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    return quality.time_feature_mismatches(tables.read_access_logs(spark, folder))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.null_profile(tables.read_access_logs(spark, folder))


def action_type_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.action_type_audit(tables.read_access_logs(spark, folder))


def unmatched_locations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unmatched_locations(tables.read_access_logs(spark, folder), tables.read_sites(spark, folder))


def identity_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.identity_conflicts(tables.read_access_logs(spark, folder))


def frequent_resources(spark: SparkSession, folder: str) -> DataFrame:
    return quality.frequent_resources(tables.read_access_logs(spark, folder))
