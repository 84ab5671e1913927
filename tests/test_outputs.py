"""Export round trip, views, approximate and model-based reports, and plan shape."""

import math
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import LogBuilder
from tests.compare import rows_equal
from vigil.config import SIGNALS
from vigil.operators.activity import distinct_events, user_daily_activity
from vigil.operators.quality import null_profile
from vigil.operators.scoring import threat_scores
from vigil.plans import batch, views
from vigil.sources import event_table, export, tables
from vigil.sources.schema import EXPORT_COLUMNS


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def test_export_csv_round_trip(spark, folder, tmp_path):
    ex = batch.score_export(spark, folder)
    path = str(tmp_path / "export")
    export.write_export_csv(ex, path)
    back = export.read_export_csv(spark, path)
    assert back.columns == list(EXPORT_COLUMNS)
    ok, msg = rows_equal([tuple(r) for r in back.collect()], [tuple(r) for r in ex.collect()])
    assert ok, msg


def test_export_order(spark, folder):
    rows = batch.score_export(spark, folder).select("threat_score", "user_id", "date").collect()
    keys = [(-r[0], r[1], (r[2] is None, r[2])) for r in rows]
    assert keys == sorted(keys)


def test_views_are_replaceable(spark, folder):
    logs = tables.read_access_logs(spark, folder)
    views.register_views(spark, logs)
    views.register_views(spark, logs)
    assert views.scores_from_view(spark).count() == batch.threat_scores(spark, folder).count()
    assert spark.table("user_daily_activity").count() == batch.user_daily_activity(spark, folder).count()


def test_approx_daily_activity_within_bounds(spark, folder):
    key = ["user_id", "employee_name", "department", "date", "week_number"]
    exact = {tuple(r[k] for k in key): r for r in batch.user_daily_activity(spark, folder).collect()}
    approx = batch.approx_daily_activity(spark, folder).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[tuple(r[k] for k in key)]
        for c in ("unique_resources", "unique_locations"):
            assert abs(r[c] - e[c]) <= max(1, 0.05 * e[c])


def test_approx_profile_within_bounds(spark, folder):
    a = batch.approx_dataset_profile(spark, folder).first()
    e = batch.dataset_profile(spark, folder).first()
    assert a["total_logs"] == e["total_logs"] and a["start_date"] == e["start_date"]
    for c in ("unique_users", "insider_threat_users"):
        assert abs(a[c] - e[c]) <= max(1, 0.02 * e[c])


def test_score_quantiles_rank_bounds(spark, folder):
    scores = batch.threat_scores(spark, folder)
    per_dept = {}
    for r in scores.select("department", "threat_score").collect():
        per_dept.setdefault(r[0], []).append(r[1])
    for row in batch.score_quantiles(spark, folder).collect():
        vals = sorted(per_dept[row["department"]])
        n = len(vals)
        assert row["scored_days"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            r = math.ceil(q * n)
            slack = math.ceil(0.01 * n)
            lo, hi = max(1, r - slack), min(n, r + slack)
            assert row[col] in vals[lo - 1:hi]


def test_frequent_resources_bounds(spark, folder):
    ev = distinct_events(tables.read_access_logs(spark, folder).select("log_id", "resource_accessed")) \
        .where("resource_accessed IS NOT NULL")
    n = ev.count()
    exact = {r[0]: r[1] for r in ev.groupBy("resource_accessed").count().collect()}
    got = {r[0]: r[1] for r in batch.frequent_resources(spark, folder).collect()}
    assert all(c >= 0.004 * n and abs(c - exact[k]) <= 0.001 * n for k, c in got.items())
    assert all(k in got for k, c in exact.items() if c >= 0.005 * n)


def test_label_weight_fit_is_the_likelihood_maximum(spark, folder):
    fit = {r["term"]: r["coefficient"] for r in batch.label_weight_fit(spark, folder).collect()}
    rows = batch.threat_scores(spark, folder).where("is_insider_threat IS NOT NULL") \
        .select(*[F.col(s).cast("double") for s in SIGNALS], F.col("is_insider_threat").cast("double")).collect()
    data = np.array([list(r) for r in rows])
    x = np.hstack([np.ones((len(data), 1)), data[:, :6]])
    y = data[:, 6]
    beta = np.zeros(7)
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ beta))
        grad = x.T @ (y - p)
        hess = x.T @ (x * (p * (1 - p))[:, None])
        step = np.linalg.solve(hess, grad)
        beta += step
        if np.max(np.abs(step)) < 1e-12:
            break
    names = ["intercept", *SIGNALS]
    for name, b in zip(names, beta):
        assert abs(fit[name] - b) <= max(0.001, 0.01 * abs(b)), (name, fit[name], b)


def plan_of_scores(spark, folder):
    return threat_scores(user_daily_activity(tables.read_access_logs(spark, folder)))


def moves_and_aggregates(result):
    """The shuffles and aggregates of a plan, the last step first."""
    plan = result._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Exchange" in line or "Aggregate" in line]


def test_a_busy_day_is_spread_and_aggregated_before_it_meets(spark):
    events = LogBuilder().add("SVC1", "2025-03-03", 9, n=4000).frame(spark)
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        tasks = distinct_events(events).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset(coalesce)
    assert len(tasks) > 2 and max(r["count"] for r in tasks) < 2000
    rollup = user_daily_activity(events)
    assert rollup.first()["daily_events"] == 4000
    plan = moves_and_aggregates(rollup)
    by_day, partly, by_event = plan[1], plan[2], plan[5]
    assert "Exchange hashpartitioning(user_id" in by_day and "ObjectHashAggregate" in partly and "Exchange" in by_event and "log_id" in by_event


def test_a_task_does_not_keep_all_events_it_reads_to_find_repeats(spark):
    events = LogBuilder().add("U1", "2025-03-03", 9, n=5).frame(spark)
    for result in (distinct_events(events), user_daily_activity(events)):
        assert "Exchange" in moves_and_aggregates(result)[-1]


def test_counting_nulls_moves_no_texts(spark):
    events = LogBuilder().add("U1", "2025-03-03", 9, n=5).frame(spark)
    assert not any("resource_accessed" in line for line in moves_and_aggregates(null_profile(events.union(events))))


def test_a_first_load_moves_events_once(spark, tmp_path, monkeypatch):
    plans, write = [], event_table._write
    monkeypatch.setattr(event_table, "_write", lambda rows, path: plans.append(moves_and_aggregates(rows)) or write(rows, path))
    events = LogBuilder().add("U1", "2025-03-03", 9, n=5).add("U1", "2025-03-04", 9, n=5).frame(spark)
    assert event_table.load_event_table(spark, events.union(events), str(tmp_path / "events")).count() == 10
    moves = [line for line in plans[0] if "Exchange" in line]
    assert len(moves) == 1 and "hashpartitioning(date" in moves[0]


def test_flagship_plan_has_one_window_and_no_python(spark, folder):
    plan = plan_of_scores(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Window [") + plan.count("Window(") >= 1
    assert "Window" in plan and "PythonUDF" not in plan and "BatchEvalPython" not in plan
    optimized = plan_of_scores(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("Window [") == 1


def test_threshold_sweep_and_auc_agree_with_peaks(spark, folder):
    scores = batch.threat_scores(spark, folder)
    peaks = scores.groupBy("user_id").agg(F.max("threat_score").alias("p"),
                                          F.max("is_insider_threat").alias("l")).collect()
    ins = [r["p"] for r in peaks if r["l"] == 1]
    nor = [r["p"] for r in peaks if r["l"] != 1]
    sweep = {r["threshold"]: r for r in batch.threshold_sweep(spark, folder).collect()}
    for t in (Decimal("0.0"), Decimal("20.0"), Decimal("40.5"), Decimal("100.0")):
        assert sweep[t]["flagged_insiders"] == sum(p >= t for p in ins)
        assert sweep[t]["clear_normals"] == sum(p < t for p in nor)
    auc = batch.detection_auc(spark, folder).first()["auc"]
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in ins for b in nor)
    assert auc == pytest.approx(wins / (len(ins) * len(nor)))


def test_access_log_csv_bulk_load_round_trip(spark, data_dir, tmp_path):
    logs = tables.read_access_logs(spark, f"{data_dir}/sf0.001")
    path = str(tmp_path / "logs_csv")
    (logs.write.option("header", True).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", "").option("emptyValue", '""').csv(path))
    back = tables.read_access_log_csv(spark, path)
    # empty text loads as null
    original = [tuple(None if v == "" else v for v in r) for r in logs.collect()]
    loaded = [tuple(r) for r in back.collect()]
    ok, msg = rows_equal(loaded, original)
    assert ok, msg


def test_declared_event_table_reads_back_loaded_rows(spark, data_dir, tmp_path):
    from vigil.sources.event_table import declare_event_table, load_event_table
    logs = tables.read_access_logs(spark, f"{data_dir}/sf0.001")
    path = str(tmp_path / "events")
    load_event_table(spark, logs, path)
    table = declare_event_table(spark, "access_events_test", path)
    assert table.count() == logs.select("log_id").distinct().count()


def test_lookback_sensitivity_equals_separate_scorings(spark, folder):
    from dataclasses import replace

    from vigil.config import DEFAULT_CONFIG
    got = {r[0]: tuple(r[1:]) for r in batch.lookback_sensitivity(spark, folder).collect()}
    daily = batch.daily(spark, folder)
    expected = {}
    for i, lb in enumerate((7, 14, 28)):
        peaks = threat_scores(daily, replace(DEFAULT_CONFIG, lookback=lb)).groupBy("user_id").agg(F.max("threat_score"))
        for user, peak in peaks.collect():
            expected.setdefault(user, [None] * 3)[i] = peak
    assert got == {k: tuple(v) for k, v in expected.items()}
    plan = batch.lookback_sensitivity(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
