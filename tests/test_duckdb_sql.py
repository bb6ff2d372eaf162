"""Every query with DuckDB SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from tests.compare import duck, first_difference, normalise, same_multiset
from tests.conftest import data_dir
from wardstat.plans import catalog
from wardstat.plans.duckdb_sql import duckdb_sql

SQL = duckdb_sql()

# Queries whose rows come in a stated order; the order is checked too.
ORDERED = {
    "ranked_totals",
    "ranked_totals_all_groups",
    "top_daily_average",
    "top_daily_average_report",
    "sort_desc",
    "sort_multi_key",
    "ranked_totals_per_category",
    "top_daily_average_per_category",
    "ranked_totals_after_revisions",
    "top_daily_average_after_revisions",
    "revision_audit_by_area",
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_duckdb_sql(spark, name, scale):
    tables = data_dir(scale)
    got = getattr(catalog, name)(spark, tables).collect()
    con = duck(tables)
    expected = con.execute(SQL[name]).fetchall()
    assert same_multiset(got, expected), first_difference(got, expected)
    if name in ORDERED:
        assert normalise(got) == normalise(expected)


def test_every_sql_names_a_query():
    for name in SQL:
        assert callable(getattr(catalog, name, None)), name
