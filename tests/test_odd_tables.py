"""Exact jobs on the odd tables (NULLs, repeated rows, repeated keys) still equal their SQL."""

from __future__ import annotations

import os

import pytest

from gondola import jobs
from gondola.operators import sql
from tests.compare import duckdb_for, same_rows


@pytest.fixture(scope="module")
def odd_dir(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


@pytest.fixture(scope="module")
def con(odd_dir):
    return duckdb_for(odd_dir)


@pytest.mark.parametrize("name", sql.available())
def test_odd_job_matches_sql(spark, odd_dir, con, name):
    expected = con.execute(sql.statement(name)).fetchall()
    actual = [tuple(r) for r in getattr(jobs, name)(spark, odd_dir).collect()]
    ok, why = same_rows(actual, expected)
    assert ok, f"{name}: {why}"
