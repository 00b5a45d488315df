"""Every batch job that has a DuckDB statement of its result must match it on the sample tables.

Statements of streaming-only results are checked in ``test_streaming``."""

from __future__ import annotations

import pytest

from tatlens import jobs
from tatlens.plans import expected_sql, expected_sql_names
from tests.compare import assert_same, duck_connection


@pytest.fixture(scope="module")
def duck(sf001):
    return duck_connection(sf001)


@pytest.mark.parametrize("name", [n for n in expected_sql_names() if hasattr(jobs, n)])
def test_matches_expected_sql(name, spark, sf001, duck):
    job = getattr(jobs, name)
    assert_same(job(spark, sf001), duck, expected_sql(name))
