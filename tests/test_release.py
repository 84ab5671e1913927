"""The shared copy of the log: who is who stays hidden, and scores stay the same."""

from collections import defaultdict

from pyspark.sql import functions as F

from vigil.operators.activity import user_daily_activity
from vigil.operators.release import HIDDEN_COLUMNS, user_pseudonyms
from vigil.operators.scoring import threat_scores
from vigil.plans import pipeline
from vigil.sources import tables
from vigil.sources.schema import ACCESS_LOG_COLUMNS

KEY = b"made up for this test"


def test_only_hidden_columns_change_and_one_to_one(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    logs = {r["log_id"]: r for r in tables.read_access_logs(spark, folder).collect()}
    shared = pipeline.shareable_log(spark, folder, KEY)
    assert shared.columns == list(ACCESS_LOG_COLUMNS)
    rows = shared.collect()
    assert len(rows) == len(logs) == len({r["log_id"] for r in rows})
    names = defaultdict(set)
    for r in rows:
        for c in ACCESS_LOG_COLUMNS:
            if c in HIDDEN_COLUMNS:
                names[c].add((logs[r["log_id"]][c], r[c]))
            else:
                assert r[c] == logs[r["log_id"]][c]
    for pairs in names.values():
        assert len({a for a, _ in pairs}) == len({b for _, b in pairs}) == len(pairs)
        assert all((a is None) == (b is None) and a != b or a is None for a, b in pairs)


def test_pseudonyms_follow_the_key(spark, data_dir):
    folder = f"{data_dir}/sf0.001"

    def users(key=None):
        return {r[0] for r in pipeline.shareable_log(spark, folder, key).select("user_id").distinct().collect()}

    assert users(KEY) == users(KEY) and users() == users()
    assert not users(KEY) & users(KEY + b"!") and not users(KEY) & users()


def test_same_scores_under_pseudonyms(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    logs = tables.read_access_logs(spark, folder)
    renamed = logs.where("employee_name is not null").groupBy("user_id", "date").agg(F.countDistinct("employee_name").alias("n")) \
        .where("n > 1").select("user_id").distinct()
    who = user_pseudonyms(logs, F.lit(KEY))

    def scores(events):
        return threat_scores(user_daily_activity(events)).drop("employee_name")

    expected = scores(logs).join(renamed, "user_id", "left_anti")
    found = scores(pipeline.shareable_log(spark, folder, KEY)).withColumnRenamed("user_id", "pseudonym").join(who, "pseudonym") \
        .join(renamed, "user_id", "left_anti").select(*expected.columns)
    assert expected.count() > 100 and found.exceptAll(expected).count() == expected.exceptAll(found).count() == 0
