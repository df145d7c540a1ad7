"""Each job with a DuckDB statement returns the same rows as that statement."""

import math
import os

import duckdb
import pytest

from slaframe import duckdb_sql, jobs

TABLES = ("export_files", "export_rows", "period_overrides", "header_aliases", "customer_rules", "filter_presets")


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "isoformat"):
        return str(v)[:19]
    return v


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} not present")
    return path


@pytest.mark.parametrize("name", duckdb_sql.available())
def test_job_matches_statement(spark, folder, name):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    expected = sorted(repr(tuple(_norm(v) for v in r)) for r in con.execute(duckdb_sql.statement(name)).fetchall())
    got = sorted(repr(tuple(_norm(v) for v in r)) for r in getattr(jobs, name)(spark, folder).collect())
    assert got == expected
