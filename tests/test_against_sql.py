"""Each exact job equals its DuckDB statement on the sf0.01 tables."""

from __future__ import annotations

import pytest

from gondola import jobs
from gondola.operators import sql
from tests.compare import duckdb_for, same_rows


@pytest.fixture(scope="module")
def con(sf001):
    return duckdb_for(sf001)


@pytest.mark.parametrize("name", sql.available())
def test_job_matches_sql(spark, sf001, con, name):
    expected = con.execute(sql.statement(name)).fetchall()
    actual = [tuple(r) for r in getattr(jobs, name)(spark, sf001).collect()]
    ok, why = same_rows(actual, expected)
    assert ok, f"{name}: {why}"
