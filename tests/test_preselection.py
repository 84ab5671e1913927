"""Large tables are cut down where they lie before their rows are moved."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.builders import LogBuilder
from vigil.functions.preselection import possible_matches
from vigil.operators.activity import DAILY_KEYS
from vigil.operators.release import shareable_log
from vigil.operators.resends import resent_events
from vigil.plans.stores import LogStores, of_keys
from vigil.sources import event_table
from vigil.sources.event_table import stored_ids_among
from vigil.sources.feed import parse_feed
from vigil.streaming import scorer


@pytest.fixture
def as_if_large(spark):
    """Joins and shuffles as Spark plans them for tables too large to broadcast or to bring to few tasks."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def cut_before_moved(result) -> bool:
    """Whether the large side, which is joined exactly at last, is first joined with bits that every task has."""
    plan = result._jdf.queryExecution().executedPlan().toString()
    return "SortMergeJoin" in plan and "BroadcastHashJoin" in plan[plan.index("SortMergeJoin"):]


def test_all_matches_and_few_others_are_kept(spark):
    rows = spark.range(100_000).withColumn("name", F.when(F.col("id") % 2 == 0, F.col("id").cast("string")))
    others = rows.where("id % 1000 = 0 or id % 1000 = 1")
    kept = possible_matches(rows, others, "id", "name")
    assert kept.columns == rows.columns
    assert kept.intersect(others).count() == others.count() == 200
    assert kept.count() < 300
    assert possible_matches(rows, others.where("false"), "id").count() == 0


def test_stored_ids_are_cut_down_before_they_are_moved(spark, as_if_large):
    stored = spark.range(0, 1000).withColumnRenamed("id", "log_id")
    found = stored_ids_among(stored, spark.range(990, 1010).withColumnRenamed("id", "log_id"))
    assert sorted(r[0] for r in found.collect()) == list(range(990, 1000))
    assert cut_before_moved(found)


def test_only_events_of_changed_days_are_moved(spark, as_if_large):
    events = LogBuilder().add("U1", "2025-03-03", 9, n=3).add("U1", "2025-03-04", 9).add("U2", "2025-03-03", 9, name=None, n=2).frame(spark)
    changed = events.where("log_id in (1, 5)").select(*DAILY_KEYS).distinct()
    found = of_keys(events, changed)
    assert sorted(r["log_id"] for r in found.collect()) == [1, 2, 3, 5, 6]
    assert cut_before_moved(found)


def test_events_that_come_once_stay_in_their_task(spark, as_if_large):
    events = LogBuilder().add("U1", "2025-03-03", 9, n=400).frame(spark)
    copied = events.union(events.where("log_id <= 3")).coalesce(1)
    shared = shareable_log(copied, F.lit(b"made up for the test"))
    assert sorted(r["log_id"] for r in shared.collect()) == list(range(1, 401))
    assert max(r["count"] for r in shared.groupBy(F.spark_partition_id()).count().collect()) == 397


def test_only_events_that_were_sent_again_are_moved(spark, as_if_large):
    logs = LogBuilder().add("U1", "2025-03-03", 9, n=50).frame(spark)
    line = "7,U1,Test Person,Sales,Analyst,2025-03-03 09:00:00,2025-03-03,9,Monday,10,/shared/doc.txt,EDIT,HQ,10,0,0,0"  # made up
    feed = spark.createDataFrame([(1, datetime(2025, 3, 4), "collector-a", line)], scorer.FEED_SCHEMA)
    found = resent_events(feed, logs)
    assert [(r["log_id"], r["already_stored"], r["changed_columns"]) for r in found.collect()] == [(7, True, "action_type")]
    assert cut_before_moved(found)


def test_lines_of_one_file_are_parsed_by_several_tasks(spark, as_if_large, tmp_path, monkeypatch):
    tasks = []

    def parse(lines):
        tasks.append(lines.select(F.spark_partition_id()).distinct().count())
        return parse_feed(lines)

    monkeypatch.setattr(scorer.feedlib, "parse_feed", parse)
    rows = [(i, datetime(2025, 3, 4), "collector-a", "not an event, made up for the test") for i in range(40)]
    batch = spark.createDataFrame(rows, scorer.FEED_SCHEMA).coalesce(1)
    scorer.FeedScorer(LogBuilder().add("U1", "2025-03-03", 9).frame(spark), str(tmp_path)).process(batch, 0)
    assert tasks[0] > 2
    assert scorer.FeedScorer.table(spark, str(tmp_path), "quarantine").count() == 40


def test_a_stream_looks_up_the_ids_of_its_lines_in_one_join(spark, as_if_large, tmp_path, monkeypatch):
    seen, classify = [], scorer.classify

    def classified(valid, *others):
        lines = classify(valid, *others)
        seen.append(lines._jdf.queryExecution().executedPlan().toString().count("SortMergeJoin"))
        return lines

    monkeypatch.setattr(scorer, "classify", classified)
    line = "900,U1,Test Person,Sales,Analyst,2025-03-04 09:00:00,2025-03-04,9,Tuesday,10,/shared/doc.txt,VIEW,HQ,10,0,0,0"  # made up
    feed = spark.createDataFrame([(1, datetime(2025, 3, 4, 10), "collector-a", line), (2, datetime(2025, 3, 4, 11), "collector-b", line)], scorer.FEED_SCHEMA)
    feed.coalesce(1).write.parquet(str(tmp_path / "landing"))
    history = LogBuilder().add("U1", "2025-03-03", 9).frame(spark)
    state = str(tmp_path / "state")
    scorer.start_feed_stream(spark, str(tmp_path / "landing"), scorer.FeedScorer(history, state), str(tmp_path / "checkpoint")).awaitTermination()
    assert seen == [1]
    assert [(r["feed_id"], r["reason"]) for r in scorer.FeedScorer.table(spark, state, "left_out").collect()] == [(2, "repeat")]


def test_merged_feed_events_are_not_moved_to_find_repeats_again(spark, as_if_large, tmp_path, monkeypatch):
    plans, write = [], event_table._write
    monkeypatch.setattr(event_table, "_write", lambda rows, path: plans.append(rows._jdf.queryExecution().executedPlan().toString()) or write(rows, path))
    LogBuilder().add("U1", "2025-03-03", 9, n=5).frame(spark).write.parquet(str(tmp_path / "access_logs.parquet"))
    line = "900,U1,Test Person,Sales,Analyst,2025-03-04 09:00:00,2025-03-04,9,Tuesday,10,/shared/doc.txt,VIEW,HQ,10,0,0,0"  # made up
    feed = spark.createDataFrame([(i, datetime(2025, 3, 4, 10 + i), "collector-a", line) for i in range(2)], scorer.FEED_SCHEMA)
    feed.write.parquet(str(tmp_path / "log_feed.parquet"))
    stores = LogStores(spark, str(tmp_path))
    stores.take_files()
    assert sorted(r["log_id"] for r in stores.all_events().collect()) == [1, 2, 3, 4, 5, 900]
    assert ["_log_id_slice" in plan for plan in plans] == [True, False]


def test_few_lines_do_not_start_a_task_for_each_part_of_a_large_table(spark, tmp_path, monkeypatch):
    parts, write, score = {}, scorer._write, scorer.score_new_days

    def written(rows, path, batch_id):
        parts[path.rsplit("/", 1)[1]] = rows.rdd.getNumPartitions()
        write(rows, path, batch_id)

    def scored(daily, *others):
        parts["daily"] = daily.rdd.getNumPartitions()
        return score(daily, *others)

    monkeypatch.setattr(scorer, "_write", written)
    monkeypatch.setattr(scorer, "score_new_days", scored)
    line = "900,U1,Test Person,Sales,Analyst,2025-03-05 09:00:00,2025-03-05,9,Wednesday,10,/shared/doc.txt,VIEW,HQ,10,0,0,0"  # made up
    batch = spark.createDataFrame([(i, datetime(2025, 3, 5, 10 + i), "collector-a", line) for i in range(3)], scorer.FEED_SCHEMA)
    scorer.FeedScorer(LogBuilder().add("U1", "2025-03-03", 9).frame(spark), str(tmp_path)).process(batch, 0)
    assert [parts[name] for name in ("quarantine", "left_out", "accepted", "daily")] == [1, 1, 1, 1]
    assert scorer.FeedScorer.table(spark, str(tmp_path), "accepted").count() == 1
