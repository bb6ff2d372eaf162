"""Laws that tie the queries together, checked on stored tables with nulls and repeats."""

from __future__ import annotations

import re

import pytest

from tests.conftest import data_dir
from wardstat.plans import catalog

SCALES = ["sf0.01", "odd"]


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("scale", SCALES)
def test_all_groups_extends_ranking(spark, scale):
    t = data_dir(scale)
    ranked = {a: v for a, v in rows(catalog.ranked_totals(spark, t))}
    all_groups = {a: v for v, a in rows(catalog.ranked_totals_all_groups(spark, t))}
    for area, total in all_groups.items():
        if ranked.get(area) is not None:
            assert total == ranked[area]
        else:
            assert total == 0
    disagreements = rows(catalog.reconcile_ranking_versions(spark, t))
    assert {a for a, _, _ in disagreements} == {a for a in all_groups if ranked.get(a) is None}
    assert all(g == 0 for _, _, g in disagreements)


@pytest.mark.parametrize("scale", SCALES)
def test_report_leaders_are_among_tied_winners(spark, scale):
    t = data_dir(scale)
    winners = {}
    for year, area, avg in rows(catalog.top_daily_average(spark, t)):
        winners.setdefault(year, {})[area] = avg
    for year, leaders in rows(catalog.top_daily_average_report(spark, t)):
        names = re.findall(r"\((.*?), [-0-9.E]+\)", leaders)
        assert 1 <= len(names) <= 3
        for name in names:
            assert (None if name == "null" else name) in winners[year]
    for year, area, avg in rows(catalog.reconcile_top_area_versions(spark, t)):
        assert avg == min(winners[year].values())


@pytest.mark.parametrize("scale", SCALES)
def test_exact_top_k_is_subset_of_tied(spark, scale):
    t = data_dir(scale)
    exact = rows(catalog.top_k_exact(spark, t))
    tied = set(rows(catalog.top_k_with_ties(spark, t)))
    assert set(exact) <= tied
    per_year = {}
    for year, _, _ in exact:
        per_year[year] = per_year.get(year, 0) + 1
    assert max(per_year.values()) <= 3


@pytest.mark.parametrize("scale", SCALES)
def test_yearly_sums_add_up_to_area_sums(spark, scale):
    t = data_dir(scale)
    by_area = dict(rows(catalog.group_sum(spark, t)))
    summed = {}
    for _, area, total in rows(catalog.group_sum_multi_key(spark, t)):
        summed[area] = summed.get(area, 0) + (total or 0)
    for area, total in by_area.items():
        if total is not None:
            assert summed[area] == total


@pytest.mark.parametrize("scale", SCALES)
def test_quarantine_equals_invalid_lines(spark, scale):
    t = data_dir(scale)
    rejected = {(f, n) for f, n, _, _ in rows(catalog.validate_incident_lines(spark, t))}
    invalid = {(r.file_name, r.line_no) for r in catalog.scan_text_delimited(spark, t).where("NOT valid").collect()}
    assert rejected == invalid


def test_cached_report_equals_uncached(spark):
    t = data_dir("sf0.01")
    assert rows(catalog.cache_table(spark, t)) == rows(catalog.top_daily_average(spark, t))
