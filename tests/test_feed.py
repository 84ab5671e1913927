"""Feed parsing against a plain-Python CSV reading of the same rules."""

from datetime import datetime

import duckdb
import pytest

from tests.feed_reference import HEADER, parse_line
from vigil.sources import feed as feedlib
from vigil.sources.schema import ACCESS_LOG_COLUMNS

GOOD = ('7,U0000001,"Doe, Jane ""JJ""",Sales,Analyst,2025-04-21 10:00:00.123456,2025-04-21,10,Monday,17,'
        '/a/b.txt,VIEW,HQ,5,0,0,0')
# Made-up lines for the test, each breaking one rule.
ODD_LINES = [
    HEADER,
    "",
    GOOD,
    GOOD.replace(",0,0,0", ",0,0"),
    GOOD + ",extra",
    GOOD.replace(",10,Monday", ",N/A,Monday"),
    GOOD.replace("2025-04-21,10", "2025-02-30,10"),
    GOOD.replace("2025-04-21 10:00:00.123456", "21/04/2025 10:00"),
    GOOD.replace("7,U0000001", "7,"),
    GOOD.replace("7,U0000001", "99999999999999999999,U0000001"),
    GOOD.replace(",5,0,0,0", ", 5,0,0,0"),
    GOOD.replace(",5,0,0,0", ",+5,0,0,0"),
    GOOD.replace('"Doe, Jane ""JJ""",', '"Doe, Jane,'),
    GOOD.replace(",HQ,", ",,"),
    GOOD.replace("2025-04-21 10:00:00.123456", "2025-04-21 10:00:00"),
]


def test_odd_lines_follow_the_rules(spark):
    rows = [(i, datetime(2025, 4, 21, 0, 0, i), "collector-a", line) for i, line in enumerate(ODD_LINES)]
    feed = spark.createDataFrame(rows, "feed_id bigint, received_at timestamp_ntz, collector string, line string")
    got = {r["feed_id"]: r for r in feedlib.parse_feed(feed).collect()}
    for i, line in enumerate(ODD_LINES):
        reason, rec = parse_line(line)
        assert got[i]["reason"] == reason, (i, line)
        if rec is not None:
            assert {c: got[i][c] for c in ACCESS_LOG_COLUMNS} == rec, (i, line)
    assert got[2]["employee_name"] == 'Doe, Jane "JJ"' and got[13]["location"] is None


def test_feed_parse_matches_reference(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    lines = duckdb.sql(f"SELECT feed_id, line FROM '{folder}/log_feed.parquet'").fetchall()
    expected = {fid: parse_line(line) for fid, line in lines}
    feed = spark.read.parquet(f"{folder}/log_feed.parquet")
    got = {r["feed_id"]: r for r in feedlib.parse_feed(feed).collect()}
    assert set(got) == set(expected)
    for fid, (reason, rec) in expected.items():
        assert got[fid]["reason"] == reason, fid
        if rec is not None:
            assert {c: got[fid][c] for c in ACCESS_LOG_COLUMNS} == rec, fid


def test_ingest_keeps_first_arrival_and_quarantine_covers_the_rest(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    feed = spark.read.parquet(f"{folder}/log_feed.parquet")
    parsed = feedlib.parse_feed(feed)
    valid = parsed.where("reason IS NULL")
    ingested = feedlib.csv_ingest(feed)
    assert ingested.count() == valid.select("log_id").distinct().count()
    assert feedlib.ingest_quarantine(feed).count() + valid.count() == feed.count()
    first = {r["log_id"]: r["received_at"] for r in valid.groupBy("log_id").agg({"received_at": "min"})
             .withColumnRenamed("min(received_at)", "received_at").collect()}
    assert all(first[r["log_id"]] == r["received_at"] for r in ingested.collect())


def test_feed_quality_summary_adds_up(spark, data_dir):
    feed = spark.read.parquet(f"{data_dir}/sf0.001/log_feed.parquet")
    rows = feedlib.feed_quality_summary(feed).collect()
    assert all(r["lines"] == r["valid"] + r["header"] + r["field_count"] + r["bad_value"] for r in rows)
    total_repeats = sum(r["repeated"] for r in rows)
    valid = feedlib.valid_lines(feed)
    assert total_repeats == valid.count() - valid.select("log_id").distinct().count()


def test_feed_lag_quantiles_rank_bounds(spark, data_dir):
    import math
    folder = f"{data_dir}/sf0.01"
    feed = spark.read.parquet(f"{folder}/log_feed.parquet")
    lags = {}
    for r in duckdb.sql(f"SELECT collector, received_at, line FROM '{folder}/log_feed.parquet'").fetchall():
        reason, rec = parse_line(r[2])
        if reason is None and rec["timestamp"] is not None:
            lags.setdefault(r[0], []).append((r[1] - rec["timestamp"]).total_seconds())
    rows = feedlib.feed_lag_quantiles(feed).collect()
    assert {r["collector"] for r in rows} == set(lags)
    for r in rows:
        vals = sorted(lags[r["collector"]])
        n = len(vals)
        assert r["lines"] == n and r["max_lag_s"] == pytest.approx(vals[-1], abs=1e-6)
        for q, col in ((0.5, "p50_lag_s"), (0.95, "p95_lag_s"), (0.99, "p99_lag_s")):
            lo = max(1, math.ceil(q * n) - math.ceil(0.01 * n))
            hi = min(n, math.ceil(q * n) + math.ceil(0.01 * n))
            assert any(abs(r[col] - v) < 1e-6 for v in vals[lo - 1:hi]), (r["collector"], col)
