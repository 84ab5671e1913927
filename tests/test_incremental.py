"""Incremental and stored-state jobs give what a full rerun gives."""

from datetime import date

import duckdb
from pyspark.sql import functions as F

from tests.compare import rows_equal
from tests.feed_reference import COLUMNS, fed_events, full_scores, parse_line
from vigil.operators.activity import user_daily_activity
from vigil.operators.scoring import SCORE_COLUMNS, threat_scores
from vigil.plans import pipeline
from vigil.sources import tables

FEED_START = date(2025, 4, 21)


def _rows(df):
    return [tuple(r) for r in df.select(*SCORE_COLUMNS).collect()]


def test_incremental_runs_equal_a_full_rerun_and_store_nothing_twice(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    new = [e for _, e in fed_events(folder) if e["date"] >= FEED_START]
    expected = [r for r in full_scores(folder, new) if r[3] is not None and r[3] >= FEED_START]
    for job in (pipeline.incremental_scores, pipeline.daily_replay):
        for _ in range(2):
            ok, msg = rows_equal(_rows(job(spark, folder)), expected)
            assert ok, msg


def test_stored_scores_equal_a_full_rerun(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    events = [e for _, e in fed_events(folder)]
    expected = full_scores(folder, events)
    ok, msg = rows_equal(_rows(pipeline.score_store_upsert(spark, folder)), expected)
    assert ok, msg
    late_users = {e["user_id"] for e in events if e["date"] < FEED_START}
    ok, msg = rows_equal(_rows(pipeline.late_event_rescore(spark, folder)), [r for r in expected if r[0] in late_users])
    assert ok, msg


def test_log_merge_keeps_stored_rows_and_adds_feed_rows(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    merged = pipeline.log_merge(spark, folder)
    logs = duckdb.sql(f"SELECT DISTINCT * FROM '{folder}/access_logs.parquet'").fetchall()
    stored = {r[0] for r in logs}
    feed = duckdb.sql(f"SELECT feed_id, received_at, line FROM '{folder}/log_feed.parquet'").fetchall()
    first = {}
    for fid, rec_at, line in sorted(feed, key=lambda r: (r[1], r[0])):
        reason, rec = parse_line(line)
        if reason is None and rec["log_id"] not in stored and rec["log_id"] not in first:
            first[rec["log_id"]] = tuple(rec[c] for c in COLUMNS)
    ok, msg = rows_equal([tuple(r) for r in merged.collect()], logs + list(first.values()))
    assert ok, msg


def test_event_table_load_is_idempotent(spark, data_dir, tmp_path):
    from vigil.sources.event_table import load_event_table
    folder = f"{data_dir}/sf0.001"
    logs = tables.read_access_logs(spark, folder)
    path = str(tmp_path / "events")
    first = sorted(map(tuple, load_event_table(spark, logs, path).collect()), key=str)
    again = sorted(map(tuple, load_event_table(spark, logs, path).collect()), key=str)
    assert first == again and len(first) == logs.select("log_id").distinct().count()


def test_rerunning_a_run_stores_nothing_twice(spark, data_dir, tmp_path):
    from vigil.plans import incremental
    folder = f"{data_dir}/sf0.001"
    logs = tables.read_access_logs(spark, folder)
    history = logs.where(F.col("date") < "2025-04-14")
    new = logs.where(F.col("date") >= "2025-04-14")
    state = str(tmp_path / "state")
    incremental.bootstrap_state(spark, user_daily_activity(history), state)
    first = _rows(incremental.run_incremental(spark, new, state, run_id=1))
    again = _rows(incremental.run_incremental(spark, new, state, run_id=1))
    later = _rows(incremental.run_incremental(spark, new, state, run_id=2))
    stored = _rows(incremental.stored_scores(spark, state))
    assert sorted(first, key=str) == sorted(again, key=str) and later == []
    assert len(stored) == len(first)
    full = threat_scores(user_daily_activity(logs)).where(F.col("date") >= "2025-04-14")
    ok, msg = rows_equal(stored, _rows(full))
    assert ok, msg


def test_nightly_batch_exports_scores_of_the_merged_table(spark, data_dir):
    from vigil.sources import feed as feedlib
    from vigil.sources.event_table import unstored
    from vigil.sources.export import export_frame
    folder = f"{data_dir}/sf0.001"
    logs = tables.read_access_logs(spark, folder)
    extra = unstored(feedlib.csv_ingest(tables.read_log_feed(spark, folder)).drop("received_at"), logs)
    expected = export_frame(threat_scores(user_daily_activity(logs.unionByName(extra))))
    got = pipeline.nightly_batch(spark, folder)
    ok, msg = rows_equal([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()])
    assert ok, msg
    keys = [(-r["threat_score"], r["user_id"], (r["date"] is None, r["date"])) for r in got.collect()]
    assert keys == sorted(keys)
