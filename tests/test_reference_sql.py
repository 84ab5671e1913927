"""Every job with reference SQL returns the same rows as the SQL run by DuckDB."""

import os

import duckdb
import pytest

from tests.compare import rows_equal
from tests.jobs import job
from vigil.operators.reference_sql import reference_queries

TABLES = ("access_logs", "log_feed", "resource_catalog", "sites", "dept_calendar")
NAMES = sorted(reference_queries())


def _folders(data_dir):
    out = [f"{data_dir}/sf0.001"]
    odd = os.path.join(os.path.dirname(data_dir), "odd") if not os.path.isdir(f"{data_dir}/odd") else f"{data_dir}/odd"
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.fixture(scope="module")
def duck(data_dir):
    cons = {}
    for folder in _folders(data_dir):
        con = duckdb.connect()
        for t in TABLES:
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
        cons[folder] = con
    return cons


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, duck, name):
    sql = reference_queries()[name]
    for folder, con in duck.items():
        expected = con.sql(sql).fetchall()
        got = [tuple(r) for r in job(name)(spark, folder).collect()]
        ok, msg = rows_equal(got, expected)
        assert ok, f"{name} on {folder}: {msg}"
