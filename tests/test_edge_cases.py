"""Events, fields and reruns that are rare but must not change a result."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from vigil.config import SIGNALS
from vigil.operators.alerts import extend_incidents
from vigil.operators.findings import threshold_sweep
from vigil.operators.model import SeparableDataError, label_weight_fit
from vigil.operators.travel import rapid_location_change
from vigil.plans import batch
from vigil.plans.shared_tables import shared_table
from vigil.sources import tables
from vigil.sources.attempts import read_keyed, write_keyed
from vigil.sources.event_table import load_event_table, merge_feed_events
from vigil.sources.export import export_frame, read_export_csv, write_export_csv
from vigil.sources.feed import parse_feed
from vigil.streaming.scorer import wall_clock


@pytest.fixture(scope="module")
def logs(spark, data_dir):
    return tables.read_access_logs(spark, f"{data_dir}/sf0.001")


def test_an_event_resent_with_another_date_is_stored_once(spark, logs, tmp_path):
    path = str(tmp_path / "events")
    before = load_event_table(spark, logs, path).count()
    resent = logs.limit(20).withColumn("date", F.lit(date(2031, 1, 1)))
    assert merge_feed_events(spark, resent, path).count() == before


def test_long_quoted_fields_and_carriage_returns(spark):
    start = "7,U1,\"{}\",IT,Dev,2025-04-21 08:00:00,2025-04-21,8,Monday,17,/a,VIEW,HQ,5,0,0,0"
    lines = [start.format('x""y,' * 50_000), start.format("a") + "\r", start.format("a") + "\n", start.format("a\rb")]
    feed = spark.createDataFrame([(i, datetime(2025, 4, 21), "c", line) for i, line in enumerate(lines)],
                                 "feed_id long, received_at timestamp_ntz, collector string, line string")
    rows = sorted(parse_feed(feed).collect(), key=lambda r: r["feed_id"])
    assert [r["reason"] for r in rows] == [None, "bad_value", "bad_value", None]
    assert rows[0]["employee_name"] == 'x"y,' * 50_000 and rows[3]["employee_name"] == "a\rb"


def test_a_watermark_is_the_same_in_any_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    moment = datetime(2025, 4, 21, 23, 30, 0, 5)
    try:
        for name in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", name)
            assert spark.range(1).select(wall_clock(moment)).first()[0] == moment
        assert spark.range(1).select(wall_clock(None)).first()[0] is None
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_neighbouring_events_go_by_time_whatever_their_ids(spark):
    events = [(9, datetime(2025, 3, 1, 8, 50), "A"), (2, datetime(2025, 3, 1, 8, 55), "B"), (5, datetime(2025, 3, 1, 9, 5), "B"),
              (1, datetime(2025, 3, 1, 9, 20), "A"), (4, datetime(2025, 3, 1, 12, 0), "A"), (3, datetime(2025, 3, 1, 12, 30), "C")]
    table = spark.createDataFrame([(i, "U1", t, place) for i, t, place in events],
                                  "log_id long, user_id string, timestamp timestamp_ntz, location string")
    found = sorted((r["prev_log_id"], r["log_id"], r["seconds_apart"]) for r in rapid_location_change(table).collect())
    assert found == [(4, 3, 1800), (5, 1, 900), (9, 2, 300)]


def test_export_keeps_every_text(spark, data_dir, tmp_path):
    scores = batch.threat_scores(spark, f"{data_dir}/sf0.001").limit(9)
    names = ["a\nb", "a\r\nb", "\r", "\\N", "", None, ' " ', '\\"', "a,\"b\""]
    export = export_frame(scores).collect()
    rows = [{**r.asDict(), "employee_name": name} for r, name in zip(export, names)]
    table = spark.createDataFrame(rows, export_frame(scores).schema)
    write_export_csv(table, str(tmp_path / "csv"))
    back = read_export_csv(spark, str(tmp_path / "csv"))
    assert sorted(map(str, back.collect())) == sorted(map(str, table.collect()))


def test_separable_labels_have_no_fit(spark):
    rows = [(float(i), *[float(i % 3)] * 5, int(i > 10)) for i in range(20)]
    table = spark.createDataFrame(rows, ", ".join(f"{s} double" for s in SIGNALS) + ", is_insider_threat int")
    with pytest.raises(SeparableDataError):
        label_weight_fit(table)


def test_a_rerun_without_rows_replaces_earlier_rows(spark, tmp_path):
    base = str(tmp_path / "runs")
    write_keyed(spark.range(3), base, "run_id", 1)
    write_keyed(spark.range(3), base, "run_id", 2)
    write_keyed(spark.range(0), base, "run_id", 1)
    assert {r["run_id"] for r in read_keyed(spark, base, "run_id").collect()} == {2}


def test_a_peak_between_thresholds_reaches_the_lower_one(spark):
    scores = spark.createDataFrame([("U1", 45.0, 1)], "user_id string, s double, is_insider_threat int") \
        .withColumn("threat_score", F.col("s").cast("decimal(5,1)"))
    flagged = {int(r["threshold"]): r["flagged_insiders"] for r in threshold_sweep(scores, step_tenths=100).collect()}
    assert flagged[40] == 1 and flagged[50] == 0


def test_shared_tables_are_built_once(spark):
    calls = []

    def build():
        calls.append(1)
        return spark.range(4)

    version = datetime.now().isoformat().replace(":", "")
    assert [shared_table(spark, "test", version, build).count() for _ in range(2)] == [4, 4]
    assert len(calls) == 1


def test_incidents_grow_the_same_day_by_day_as_at_once(spark):
    # made-up alerts of two users: gaps of 1, 6 and 7 days
    days = {"U1": [1, 2, 8, 15, 16], "U2": [3, 9, 15, 21, 28]}
    alerts = spark.createDataFrame([(u, date(2025, 3, d), 40.0 + d % 9) for u, ds in days.items() for d in ds],
                                   "user_id string, date date, rolling_avg_score double")
    once = sorted(map(tuple, extend_incidents(alerts).collect()))
    assert once == [("U1", date(2025, 3, 1), date(2025, 3, 8), 3, 48.0), ("U1", date(2025, 3, 15), date(2025, 3, 16), 2, 47.0),
                    ("U2", date(2025, 3, 3), date(2025, 3, 21), 4, 46.0), ("U2", date(2025, 3, 28), date(2025, 3, 28), 1, 41.0)]
    stored = {}
    for first, last in ((1, 8), (9, 9), (10, 20), (21, 28)):
        known = spark.createDataFrame(list(stored.values()), extend_incidents(alerts).schema)
        new = extend_incidents(alerts.where(F.dayofmonth("date").between(first, last)), known).collect()
        stored |= {(r["user_id"], r["opened_on"]): tuple(r) for r in new}
    assert sorted(stored.values()) == once
