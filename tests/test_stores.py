"""Lasting tables: what they hold, what a rerun adds, and what a stop or a second writer can do to them."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.builders import LogBuilder
from tests.compare import rows_equal
from tests.feed_reference import fed_events, full_scores
from vigil.operators.activity import DAILY_COLUMNS, user_daily_activity
from vigil.operators.baseline import rolling_baseline
from vigil.operators.investigations import event_digest
from vigil.operators.scoring import SCORE_COLUMNS, threat_scores
from vigil.plans import pipeline
from vigil.plans.incremental import history_tail
from vigil.plans.stores import LogStores
from vigil.sources import event_table
from vigil.sources.commits import commits, live
from vigil.sources.schema import ACCESS_LOG_COLUMNS

FEED = "feed_id long, received_at timestamp_ntz, collector string, line string"


def rows(df, columns=None):
    return sorted(map(tuple, df.select(*(columns or df.columns)).collect()), key=str)


def test_history_tells_what_was_known_on_each_day(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    arrivals = fed_events(folder)
    versions, known = [], {}
    for day in [None, *sorted({arrived for arrived, _ in arrivals})]:
        scores = full_scores(folder, [event for arrived, event in arrivals if day and arrived <= day])
        for row in scores:
            key, judged = row[:5], list(row[22:30])
            assert len(row) == len(SCORE_COLUMNS)
            if key not in known or known[key][5:13] != judged:
                if key in known:
                    known[key][14] = day
                known[key] = [*key, *judged, day, None]
                versions.append(known[key])
    found = [tuple(r) for r in pipeline.score_history(spark, folder).collect()]
    ok, message = rows_equal(found, versions)
    assert ok, message
    assert len(found) > len(known)
    order = [(r[0], r[3] is None, str(r[3])) for r in found]
    assert order == sorted(order)
    assert pipeline.score_history(spark, folder).count() == len(found)


def test_baselines_and_tails_need_no_shuffle(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    daily = pipeline.user_history_bucketing(spark, folder)
    events = pipeline.log_merge(spark, folder)
    assert rows(daily) == rows(user_daily_activity(events).select(*DAILY_COLUMNS))
    for result in (rolling_baseline(daily), history_tail(daily)):
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert "Window" in plan and "Bucketed: true" in plan and "Exchange" not in plan


def write_log(spark, folder, first, last, mode="append"):
    """Three made-up users' events of some days of March, as one more file of the access log."""
    log = LogBuilder()
    log.next_id = first * 1000
    for day in range(first, last):
        for user in ("U1", "U2", "U3")[: 3 if day % 5 else 2]:
            log.add(user, f"2025-03-{day:02}", 9 + day % 7, n=1 + day * len(user + str(day)) % 5)
    log.frame(spark).coalesce(1).write.mode(mode).parquet(f"{folder}/access_logs.parquet")


def test_a_new_file_adds_only_what_it_changes(spark, tmp_path):
    folder = str(tmp_path / "log")
    write_log(spark, folder, 1, 20)
    spark.createDataFrame([], FEED).write.parquet(f"{folder}/log_feed.parquet")
    stores = LogStores(spark, folder).follow()
    assert LogStores(spark, folder).follow().scores.runs() == stores.scores.runs()
    write_log(spark, folder, 20, 22)
    grown = LogStores(spark, folder).follow()
    assert grown.root == stores.root and list(grown.daily.runs()) == [1, 2]
    dates = {r[0] for r in grown.daily.rows().where("run = 2").select("date").collect()}
    assert dates == {date(2025, 3, 20), date(2025, 3, 21)}
    logs = spark.read.parquet(f"{folder}/access_logs.parquet")
    assert rows(grown.current_scores(), SCORE_COLUMNS) == rows(threat_scores(user_daily_activity(logs)), SCORE_COLUMNS)


def test_a_rewritten_log_starts_anew(spark, tmp_path):
    folder = str(tmp_path / "log")
    write_log(spark, folder, 1, 9)
    spark.createDataFrame([], FEED).write.parquet(f"{folder}/log_feed.parquet")
    before = LogStores(spark, folder).follow()
    write_log(spark, folder, 3, 6, mode="overwrite")
    after = LogStores(spark, folder).follow()
    assert after.root != before.root
    assert {r[0] for r in after.all_events().select(F.dayofmonth("date")).collect()} == {3, 4, 5}


@pytest.fixture
def merged(spark, data_dir, tmp_path):
    """An event table after a load and four merges that reach into the same dates."""
    path = str(tmp_path / "events")
    logs = spark.read.parquet(f"{data_dir}/sf0.001/access_logs.parquet").where("date >= '2025-04-10' or date is null").distinct()
    for part in range(5):
        event_table.insert_new_events(spark, logs.where(F.col("log_id") % 5 <= part), path)
    return path, rows(logs, ACCESS_LOG_COLUMNS)


def test_compaction_joins_small_files_and_keeps_every_event(spark, merged):
    path, events = merged
    history = commits(spark, path)
    dates = {folder.rsplit("/", 1)[1] for folder in live(history)}
    assert len(live(history)) > 2 * len(dates)
    # a run that stopped before its commit leaves files, but no rows
    event_table._write(event_table.read_folders(spark, path, live(history)[:9]), path)
    assert rows(event_table.read_event_table(spark, path)) == events
    assert event_table.compact_event_table(spark, path) > 0
    compacted = live(commits(spark, path))
    assert len(compacted) == len(dates)
    assert rows(event_table.read_event_table(spark, path)) == events
    assert event_table.compact_event_table(spark, path) == 0
    assert not event_table.insert_new_events(spark, event_table.read_event_table(spark, path), path)
    assert live(commits(spark, path)) == compacted


def test_compaction_leaves_dates_with_large_files_alone(spark, merged):
    path, events = merged
    before = live(commits(spark, path))
    assert event_table.compact_event_table(spark, path, small_file=1) == 0
    assert live(commits(spark, path)) == before


def test_two_writers_at_once_store_an_event_once(spark, merged, monkeypatch):
    path, events = merged
    new = spark.createDataFrame([(-i, *r[1:]) for i, r in enumerate(events[:30], 1)], event_table.read_event_table(spark, path).schema)
    write, calls = event_table._write, []

    def interrupted(frame, table):
        folders = write(frame, table)
        calls.append(1)
        if len(calls) == 1:  # another writer is faster
            event_table.insert_new_events(spark, new.where("log_id > -20"), table)
        return folders

    monkeypatch.setattr(event_table, "_write", interrupted)
    assert event_table.insert_new_events(spark, new, path)
    assert len(calls) == 3
    ids = [r[0] for r in rows(event_table.read_event_table(spark, path))]
    assert len(ids) == len(set(ids)) == len(events) + 30


def test_digests_are_the_same_in_any_session_zone(spark, data_dir):
    log = LogBuilder().add("U1", "2025-03-09", 2, minute=30)  # an hour that New York skipped
    zone, found = spark.conf.get("spark.sql.session.timeZone"), set()
    try:
        for name in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", name)
            found.add(log.frame(spark).select(event_digest()).first()[0])
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert len(found) == 1


def test_evidence_stays_when_the_log_grows(spark, tmp_path):
    folder = str(tmp_path / "log")
    log = LogBuilder().daily_series("U1", "2025-03-01", [2, 3] * 8)
    log.add("U1", "2025-03-20", 23, action="EXPORT", n=40).add("U1", "2025-03-20", 3, action="FAILED_LOGIN", n=9)
    log.frame(spark).coalesce(1).write.parquet(f"{folder}/access_logs.parquet")
    spark.createDataFrame([], FEED).write.parquet(f"{folder}/log_feed.parquet")
    before = rows(pipeline.evidence_package(spark, folder))
    assert len(before) == len(log.rows)
    more = LogBuilder()
    more.next_id = 9000
    more.add("U1", "2025-03-21", 10).frame(spark).coalesce(1).write.mode("append").parquet(f"{folder}/access_logs.parquet")
    after = rows(pipeline.evidence_package(spark, folder))
    assert set(before) < set(after) and len(after) == len(before) + 1
