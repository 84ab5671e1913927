"""The scoring model on hand-built logs: the golden case and the semantic edge cases."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.builders import LogBuilder, golden
from vigil.config import DEFAULT_CONFIG
from vigil.functions import signals as sig
from vigil.operators.activity import user_daily_activity
from vigil.operators.baseline import rolling_baseline
from vigil.operators.findings import separation_gap
from vigil.operators.quality import time_features
from vigil.operators.reports import top_users
from vigil.operators.scoring import threat_scores

D = Decimal


def scores_of(spark, builder, config=DEFAULT_CONFIG):
    return threat_scores(user_daily_activity(builder.frame(spark)), config)


def by_date(df, *cols):
    return {str(r["date"]): tuple(r[c] for c in cols) for r in df.collect()}


def test_golden_daily_and_baselines(spark):
    daily = user_daily_activity(golden().frame(spark))
    base = by_date(rolling_baseline(daily), "daily_events", "off_hours_events", "avg_login_hour",
                   "baseline_avg_events", "baseline_off_hours", "baseline_exfil", "stddev_events",
                   "baseline_avg_hour", "stddev_hour")
    assert base["2024-10-01"][:3] == (2, 0, D("10.00"))
    assert base["2024-10-01"][3:] == (None,) * 6
    assert base["2024-10-02"][3:6] == (2.0, 0.0, 0.0) and base["2024-10-02"][6] is None
    assert base["2024-10-07"][:6] == (10, 10, D("22.00"), 3.0, pytest.approx(1 / 3), pytest.approx(2 / 3))
    w = base["2024-10-08"]
    assert w[3:6] == (4.75, 2.75, 1.75)
    assert w[6] == pytest.approx(3.5940, abs=1e-4) and w[8] == pytest.approx(5.5603, abs=1e-4)


def test_golden_scores(spark):
    s = by_date(scores_of(spark, golden()), "access_spike_score", "off_hours_score", "exfil_score",
                "time_shift_score", "multi_location_score", "failed_login_score", "threat_score", "threat_tier")
    assert set(s) == {"2024-10-02", "2024-10-03", "2024-10-07", "2024-10-08"}
    assert s["2024-10-02"] == (D("0"), D("0"), D("0.60"), D("0"), D("0"), D("0"), D("3.6"), "LOW")
    assert s["2024-10-03"] == (D("0"), D("0.80"), D("2.00"), D("2.12"), D("0"), D("0.80"), D("24.4"), "MEDIUM")
    assert s["2024-10-07"] == (D("5"), D("5"), D("5"), D("5"), D("1.5"), D("2"), D("100.0"), "CRITICAL")
    assert s["2024-10-08"] == (D("0"), D("0"), D("0"), D("0.85"), D("0"), D("0"), D("2.6"), "LOW")


def test_golden_peak_tier_text_and_severity(spark):
    row = top_users(scores_of(spark, golden())).collect()[0]
    assert (row["peak_threat_score"], row["peak_tier"], row["peak_severity"]) == (D("100.0"), "MEDIUM", "CRITICAL")


def test_off_hours_flag_boundaries(spark):
    b = LogBuilder()
    for h in (6, 7, 19, 20):
        b.add("U1", "2024-10-01", h)
    flags = sorted((r["hour_of_day"], r["is_off_hours"]) for r in time_features(b.frame(spark)).collect())
    assert flags == [(6, 1), (7, 0), (19, 0), (20, 1)]


def test_baseline_counts_active_rows_not_days(spark):
    b = LogBuilder().daily_series("U1", "2024-10-01", [100] + [2] * 15)
    base = by_date(rolling_baseline(user_daily_activity(b.frame(spark))), "baseline_avg_events")
    assert base["2024-10-15"] == (9.0,) and base["2024-10-16"] == (2.0,)


def test_single_day_user_is_not_scored(spark):
    assert scores_of(spark, LogBuilder().add("U1", "2024-10-01", 10, n=5)).count() == 0


def test_flat_history_gives_no_spike(spark):
    b = LogBuilder().daily_series("U1", "2024-10-01", [3, 3, 3, 300])
    assert by_date(scores_of(spark, b), "access_spike_score")["2024-10-04"] == (D("0"),)


@pytest.mark.parametrize("history,today,expected", [
    ([1, 0, 0, 0, 0], 1, D("0.80")),
    ([1, 1, 1] + [0] * 11, 1, D("4.67")),
    ([3, 3, 2], 1, D("0.38")),
])
def test_off_hours_gate_and_exact_ties(spark, history, today, expected):
    b = LogBuilder()
    for i, off in enumerate(history + [today]):
        day = f"2024-10-{i + 1:02d}"
        b.add("U1", day, 10)
        if off:
            b.add("U1", day, 22, n=off)
    last = f"2024-10-{len(history) + 1:02d}"
    assert by_date(scores_of(spark, b), "off_hours_score")[last] == (expected,)


def test_exfil_gate_is_strict(spark):
    b = LogBuilder()
    hist = [1, 1, 1] + [0] * 7
    for i, x in enumerate(hist + [1]):
        day = f"2024-10-{i + 1:02d}"
        b.add("U1", day, 10)
        if x:
            b.add("U1", day, 10, action="DOWNLOAD")
    assert by_date(scores_of(spark, b), "exfil_score")["2024-10-11"] == (D("0.60"),)


def test_repeated_off_hours_download_scores_eleven(spark):
    b = LogBuilder()
    for i in range(6):
        b.add("U1", f"2024-10-{i + 1:02d}", 22, action="DOWNLOAD")
    got = by_date(scores_of(spark, b), "threat_score", "threat_tier")
    assert set(got.values()) == {(D("11.0"), "LOW")} and "2024-10-01" not in got


def test_all_null_off_hours_flags_give_the_cap(spark):
    b = LogBuilder().add("U1", "2024-10-01", 10).add("U1", "2024-10-02", 10, off_hours=None)
    assert by_date(scores_of(spark, b), "off_hours_score")["2024-10-02"] == (D("5"),)


def test_failed_login_bands(spark):
    b = LogBuilder().add("U1", "2024-09-30", 10).add("U1", "2024-10-01", 10)
    for i, n in enumerate(range(6)):
        day = f"2024-10-{i + 2:02d}"
        b.add("U1", day, 10)
        if n:
            b.add("U1", day, 10, action="FAILED_LOGIN", n=n)
    got = by_date(scores_of(spark, b), "failed_login_score")
    assert [got[f"2024-10-{i + 2:02d}"][0] for i in range(6)] == [D(x) for x in ("0", "0.80", "0.80", "1.50", "1.50", "2.00")]


def test_mean_hour_is_linear(spark):
    b = LogBuilder().add("U1", "2024-10-01", 23).add("U1", "2024-10-01", 1)
    assert user_daily_activity(b.frame(spark)).first()["avg_login_hour"] == D("12.00")


def test_same_day_identity_change_orders_rows(spark):
    b = LogBuilder().add("U1", "2024-10-01", 10, dept="Alpha").add("U1", "2024-10-01", 10, dept="Beta", n=3)
    rows = rolling_baseline(user_daily_activity(b.frame(spark))).orderBy("department").collect()
    assert len(rows) == 2 and rows[0]["baseline_avg_events"] is None and rows[1]["baseline_avg_events"] == 1.0


def test_null_date_sorts_last_and_is_scored(spark):
    b = LogBuilder().add("U1", "2024-10-01", 10).add("U1", "2024-10-02", 10)
    b.rows.append((99, "U1", "Test Person", "Sales", "Analyst", None, None, None, None, None, "/x", "VIEW",
                   "HQ", 1, None, None, 0))
    rows = {r["date"]: r["baseline_avg_events"] for r in scores_of(spark, b).collect()}
    assert rows[None] == 1.0


def test_scored_action_match_is_exact_and_null_location_ignored(spark):
    b = LogBuilder().add("U1", "2024-10-01", 10, action="download").add("U1", "2024-10-01", 10, location=None)
    row = user_daily_activity(b.frame(spark)).first()
    assert row["downloads"] == 0 and row["unique_locations"] == 1


@pytest.mark.parametrize("signals,tenths,tier", [
    ((500, 399, 500, 0, 0, 0), 700, "CRITICAL"),
    ((0, 199, 500, 0, 0, 0), 400, "HIGH"),
    ((0, 399, 0, 0, 0, 0), 200, "MEDIUM"),
])
def test_composite_rounds_before_the_tier(spark, signals, tenths, tier):
    df = spark.createDataFrame([signals], "a long, b long, c long, d long, e long, f long")
    t = sig.composite_tenths([F.col(c) for c in "abcdef"], DEFAULT_CONFIG)
    row = df.select(t.alias("t"), sig.tier(t, DEFAULT_CONFIG).alias("tier")).first()
    assert (row["t"], row["tier"]) == (tenths, tier)


def test_detection_on_planted_user(spark):
    b = golden()
    for u in range(5):
        for d in range(1, 9):
            b.add(f"N{u}", f"2024-10-{d:02d}", 10, label=0)
    s = scores_of(spark, b)
    assert top_users(s).first()["user_id"] == "U001"
    gap = separation_gap(s).first()
    assert gap["gap_points"] == D("100.0") and gap["misses"] == 0 and gap["false_positives"] == 0


def test_scores_do_not_depend_on_input_order(spark):
    df = golden().frame(spark)
    a = sorted(map(tuple, threat_scores(user_daily_activity(df)).collect()), key=str)
    b = sorted(map(tuple, threat_scores(user_daily_activity(df.orderBy(F.rand(7)).repartition(5))).collect()), key=str)
    assert a == b


def test_key_rule_violations_are_counted(spark):
    from vigil.operators.quality import key_violations
    b = LogBuilder().add("U1", "2024-10-01", 10)
    b.rows.append(b.rows[0])
    b.rows.append(b.rows[0])
    b.rows.append((None,) + b.rows[0][1:])
    b.rows.append((500,) + (None,) + b.rows[0][2:])
    from pyspark.sql import types as T

    from vigil.sources.schema import ACCESS_LOG_FIELDS
    nullable = T.StructType([T.StructField(n, t, True) for n, t in ACCESS_LOG_FIELDS])
    df = spark.createDataFrame(b.rows, nullable)
    got = {r["rule"]: (r["n_rows"], r["n_keys"]) for r in key_violations(df).collect()}
    assert got == {"duplicate_log_id": (3, 1), "null_log_id": (1, 0), "null_user_id": (1, 0)}


def test_null_label_is_normal_in_separation_and_absent_from_weekly_means(spark):
    from vigil.operators.reports import population_separation, weekly_escalation
    b = LogBuilder().add("U1", "2024-10-01", 10, label=None).add("U1", "2024-10-02", 10, label=None)
    s = scores_of(spark, b)
    groups = {r["user_group"]: r["user_count"] for r in population_separation(s).collect()}
    assert groups == {"Normal User": 1}
    week = weekly_escalation(s).first()
    assert week["avg_threat_score_insiders"] is None and week["avg_threat_score_normal"] is None


def test_week_one_of_two_years_merges(spark):
    from vigil.operators.reports import weekly_escalation, weekly_escalation_by_year
    b = LogBuilder()
    for day in ("2024-12-30", "2024-12-31", "2026-01-01", "2026-01-02"):
        b.add("U1", day, 10)
    s = scores_of(spark, b)
    assert [r["week_number"] for r in weekly_escalation(s).collect()] == [1]
    assert sorted((r["iso_year"], r["iso_week"]) for r in weekly_escalation_by_year(s).collect()) == [(2025, 1), (2026, 1)]


def test_two_locations_half_a_day_apart(spark):
    from vigil.operators.travel import rapid_location_change
    b = LogBuilder().add("U1", "2024-10-01", 8).add("U1", "2024-10-02", 8, location="HQ") \
        .add("U1", "2024-10-02", 20, location="REMOTE")
    assert by_date(scores_of(spark, b), "multi_location_score")["2024-10-02"] == (D("1.50"),)
    assert rapid_location_change(b.frame(spark)).count() == 0


def test_unscored_columns_do_not_change_scores(spark):
    a = LogBuilder()
    c = LogBuilder()
    for i, (n, off) in enumerate([(3, 0), (5, 1), (2, 0), (9, 2)]):
        day = f"2024-10-{i + 1:02d}"
        a.add("U1", day, 10, n=n).add("U1", day, 22, n=off) if off else a.add("U1", day, 10, n=n)
        c.add("U1", day, 10, n=n, session=99, resource=f"/other/{i}") \
            .add("U1", day, 22, n=off, session=1) if off else c.add("U1", day, 10, n=n, session=99, resource=f"/o/{i}")
    sa = by_date(scores_of(spark, a), "threat_score")
    sc = by_date(scores_of(spark, c), "threat_score")
    assert sa == sc
