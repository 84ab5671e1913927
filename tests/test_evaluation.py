"""Resent events, certainty of signals and simultaneous sessions against plain loops."""

import os
import random
from datetime import timedelta

import duckdb
import numpy as np
import pytest

from tests.builders import LogBuilder
from tests.feed_reference import parse_line
from vigil.config import SIGNAL_NAMES, SIGNALS
from vigil.operators.evaluation import signal_confidence
from vigil.operators.sessions import simultaneous_locations
from vigil.plans import batch, pipeline
from vigil.sources.schema import ACCESS_LOG_COLUMNS


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(data_dir, request):
    path = f"{data_dir}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip("no such tables")
    return path


def test_resent_events(spark, folder):
    con = duckdb.connect()
    kept = {r[0]: r for r in con.sql(f"select {', '.join(ACCESS_LOG_COLUMNS)} from '{folder}/access_logs.parquet'").fetchall()}
    stored, expected = set(kept), []
    for feed_id, collector, at, line in con.sql(f"select feed_id, collector, received_at, line from '{folder}/log_feed.parquet' "
                                                "order by received_at, feed_id").fetchall():
        reason, event = parse_line(line)
        if reason:
            continue
        values = [event[c] for c in ACCESS_LOG_COLUMNS]
        first = kept.setdefault(values[0], values)
        if first is not values:
            changed = [c for c, a, b in zip(ACCESS_LOG_COLUMNS, first, values) if (None if a == "" else a) != (None if b == "" else b)]
            expected.append((feed_id, collector, at, values[0], values[0] in stored, ",".join(changed)))
    found = sorted(tuple(r) for r in pipeline.resent_events(spark, folder).collect())
    assert found and found == sorted(expected)


def test_signal_bounds_hold_the_middle_of_redrawn_differences(spark, data_dir):
    scores = batch.scores(spark, f"{data_dir}/sf0.01")
    rows = scores.select("user_id", "is_insider_threat", *SIGNALS).where("is_insider_threat is not null").toPandas()
    rows[list(SIGNALS)] = rows[list(SIGNALS)].astype(float)
    rows["n"] = 1.0
    columns = [*SIGNALS, "n"]
    users = sorted(set(rows["user_id"]))
    sums = [rows[rows["is_insider_threat"] == side].groupby("user_id")[columns].sum().reindex(users, fill_value=0).to_numpy() for side in (1, 0)]
    times = np.random.default_rng(5).poisson(1, (20_000, len(users)))
    inside, normal = (times @ s for s in sums)
    kept = (inside[:, -1] > 0) & (normal[:, -1] > 0)
    drawn = inside[kept, :-1] / inside[kept, -1:] - normal[kept, :-1] / normal[kept, -1:]
    found = {r["signal"]: r for r in signal_confidence(scores).collect()}
    assert found == {r["signal"]: r for r in signal_confidence(scores.repartition(7, "date")).collect()}
    for i, name in enumerate(SIGNAL_NAMES):
        low, low_end, high, high_end = np.percentile(drawn[:, i], [1, 5, 95, 99])
        assert low <= found[name]["lower"] <= low_end and high <= found[name]["upper"] <= high_end
        assert found[name]["lower"] <= found[name]["difference"] <= found[name]["upper"]


def test_no_bounds_without_insiders(spark, data_dir):
    scores = batch.scores(spark, f"{data_dir}/sf0.001")
    for rows in (scores.where("is_insider_threat = 0"), scores.limit(0)):
        found = signal_confidence(rows, draws=10).collect()
        assert len(found) == 6 and all(r["difference"] is r["lower"] is r["upper"] is None for r in found)


def test_simultaneous_sessions_minute_by_minute(spark):
    rng, log = random.Random(8), LogBuilder()
    for _ in range(160):  # made-up sessions; some last for days, many start or end together
        log.add(rng.choice("UVW"), f"2025-01-0{rng.randint(1, 6)}", rng.choice([0, 9, 10, 23]), location=rng.choice(["A", "B", "C", ""]),
                minute=rng.choice([0, 15, 30]), session=rng.choice([-1, 0, 1, 15, 15, 30, 45, 60, 600, 3000]))
    expected = []
    for user in "UVW":
        sessions = [(r[5], r[5] + timedelta(minutes=r[13]), r[12]) for r in log.rows if r[1] == user and r[13] > 0]
        moment, end, began = min(s[0] for s in sessions), max(s[1] for s in sessions), None
        while moment <= end:
            conflict = len({place for a, b, place in sessions if a <= moment < b}) > 1
            if conflict and began is None:
                began = moment
            if not conflict and began is not None:
                shared = [place for a, b, place in sessions if a < moment and b > began]
                expected.append((user, began, moment, len(shared), len(set(shared))))
                began = None
            moment += timedelta(minutes=1)
    found = simultaneous_locations(log.frame(spark).union(log.frame(spark))).collect()
    assert sorted(map(tuple, found)) == sorted(expected) and len(expected) > 5
