"""Follow-up views against plain loops and SQL."""

import csv
import hashlib
import io
from collections import defaultdict
from fractions import Fraction

import duckdb
import pytest

from tests.compare import rows_equal
from vigil.plans import batch, pipeline
from vigil.sources.schema import ACCESS_LOG_COLUMNS

REVIEW_SQL = """
with e as (select distinct log_id, user_id, date, role, resource_accessed, date_trunc('quarter', date)::date q
           from access_logs where date is not null),
r as (select q, user_id, arg_max(role, (date, log_id)) filter (role is not null) as role from e group by all),
c as (select distinct resource_path, category from resource_catalog
      where sensitivity in ('confidential', 'restricted') and category is not null),
a as (select q, user_id, category, count(*) n, max(date) last from e join c on resource_accessed = resource_path group by all),
f as (select * from a join r using (q, user_id))
select q, user_id, category, role, n, last,
       (select count(*) from r where r.q = f.q and r.role is not distinct from f.role),
       (select count(*) from f g where g.q = f.q and g.category = f.category and g.role is not distinct from f.role)
from f
"""


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def plain_onset(days):
    """(onset, rows before, rows after) by trying every split."""
    best = None
    for split in sorted({d for d, _ in days})[1:]:
        low, high = [s for d, s in days if d < split], [s for d, s in days if d >= split]
        means = Fraction(sum(low), len(low)), Fraction(sum(high), len(high))
        if means[1] > means[0]:
            cost = sum((s - m) ** 2 for side, m in zip((low, high), means) for s in side)
            if best is None or cost < best[0]:
                best = cost, split, len(low), len(high), means
    return best


def test_onset_is_the_best_split(spark, folder):
    days = defaultdict(list)
    for r in batch.threat_scores(spark, folder).where("date is not null").collect():
        days[r["user_id"]].append((r["date"], Fraction(r["threat_score"])))
    found = {r["user_id"]: r for r in batch.drift_onset(spark, folder).collect()}
    expected = {u: best for u, d in days.items() if (best := plain_onset(d))}
    assert found.keys() == expected.keys()
    for user, (_, onset, before, after, means) in expected.items():
        r = found[user]
        high = min((d for d, s in days[user] if d >= onset and s >= 40), default=None)
        assert (r["onset_date"], r["rows_before"], r["rows_after"], r["first_high_date"]) == (onset, before, after, high)
        assert (r["mean_before"], r["mean_after"]) == pytest.approx(tuple(map(float, means)))
        assert r["lead_days"] == (None if high is None else (high - onset).days)


def test_access_review(spark, folder):
    con = duckdb.connect()
    for name in ("access_logs", "resource_catalog"):
        con.sql(f"create view {name} as select * from '{folder}/{name}.parquet'")
    ok, message = rows_equal([tuple(r) for r in batch.quarterly_access_review(spark, folder).collect()], con.sql(REVIEW_SQL).fetchall())
    assert ok, message


def digest(row):
    values = [row[c] for c in ACCESS_LOG_COLUMNS]
    values[ACCESS_LOG_COLUMNS.index("timestamp")] = row["timestamp"] and row["timestamp"].strftime("%Y-%m-%d %H:%M:%S.%f")
    out = io.StringIO()
    csv.writer(out, lineterminator="").writerow(values)
    return hashlib.sha256(out.getvalue().encode()).hexdigest()


def test_evidence_is_kept_once(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    first = pipeline.evidence_package(spark, folder).collect()
    again = pipeline.evidence_package(spark, folder).collect()
    assert sorted(map(str, first)) == sorted(map(str, again))
    merged = {r["log_id"]: r for r in pipeline.log_merge(spark, folder).collect()}
    users = {r["user_id"] for r in first}
    assert users and {r["log_id"] for r in first} == {i for i, r in merged.items() if r["user_id"] in users}
    for r in first:
        assert all(r[c] == merged[r["log_id"]][c] for c in ACCESS_LOG_COLUMNS)
        assert r["digest"] == digest(r)
