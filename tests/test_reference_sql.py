"""Every query that SQL can state is compared, row for row, with its DuckDB reference SQL."""

from __future__ import annotations

import pytest

from frames import compare, duckdb_result
from tidemark.plans import queries as Q
from tidemark.plans.reference_sql import ORACLE_SQL

NAMES = sorted(ORACLE_SQL)


@pytest.mark.parametrize("name", NAMES)
def test_small_tables_match_reference_sql(spark, small_dir, name):
    got = getattr(Q, name)(spark, small_dir).toPandas()
    want = duckdb_result(ORACLE_SQL[name], small_dir)
    assert compare(got, want) == []


@pytest.mark.parametrize("name", NAMES)
def test_odd_tables_match_reference_sql(spark, odd_dir, name):
    got = getattr(Q, name)(spark, odd_dir).toPandas()
    want = duckdb_result(ORACLE_SQL[name], odd_dir)
    assert compare(got, want) == []
