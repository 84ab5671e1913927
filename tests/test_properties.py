"""Properties of the scoring over a real table: bounds, row counts and invariances."""

import pytest
from pyspark.sql import functions as F

from vigil.operators.activity import user_daily_activity
from vigil.operators.scoring import SCORE_COLUMNS, threat_scores
from vigil.sources import tables


@pytest.fixture(scope="module")
def logs(spark, data_dir):
    return tables.read_access_logs(spark, f"{data_dir}/sf0.01")


def _score_rows(df, drop=()):
    cols = [c for c in SCORE_COLUMNS if c not in drop]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_scores_are_bounded_and_rows_add_up(logs):
    daily = user_daily_activity(logs)
    scores = threat_scores(daily)
    lo, hi = scores.agg(F.min("threat_score"), F.max("threat_score")).first()
    assert 0 <= lo and hi <= 100
    users = daily.select("user_id").distinct().count()
    assert scores.count() == daily.count() - users


def test_labels_do_not_change_scores(logs):
    relabelled = logs.withColumn("is_insider_threat", F.lit(None).cast("int"))
    a = _score_rows(threat_scores(user_daily_activity(logs)), drop=("is_insider_threat",))
    b = _score_rows(threat_scores(user_daily_activity(relabelled)), drop=("is_insider_threat",))
    assert a == b


def test_future_events_do_not_change_past_scores(logs):
    cut = "2025-03-01"
    full = threat_scores(user_daily_activity(logs)).where(F.col("date") < cut)
    past = threat_scores(user_daily_activity(logs.where(F.col("date") < cut))).where(F.col("date").isNotNull())
    assert _score_rows(full) == _score_rows(past)


def test_partitioning_does_not_change_scores(logs):
    a = _score_rows(threat_scores(user_daily_activity(logs)))
    b = _score_rows(threat_scores(user_daily_activity(logs.repartition(13, "location"))))
    assert a == b
