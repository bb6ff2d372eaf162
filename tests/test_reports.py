"""The four reports on hand-made rows: zero groups, ties, case, year bound, leap year, NULLs."""

from __future__ import annotations

import pytest

from tests.fixtures import GOLDEN_ROWS, NULL_ROWS, counts
from wardstat.plans import reports


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_ranked_totals_drops_areas_without_match(spark):
    got = rows(reports.ranked_totals(counts(spark, GOLDEN_ROWS), "Robbery", 2013))
    assert got == [("Alder", 730), ("Birch", 730), ("Cedar", 365), ("Elm", 0)]


def test_ranked_totals_all_groups_keeps_every_area(spark):
    got = rows(reports.ranked_totals_all_groups(counts(spark, GOLDEN_ROWS), "Robbery", 2013))
    assert got == [
        (730, "Alder"),
        (730, "Birch"),
        (365, "Cedar"),
        (0, "Dale End"),
        (0, "Elm"),
        (0, "Fern"),
        (0, "Grove"),
    ]


def test_top_daily_average_keeps_ties(spark):
    got = rows(reports.top_daily_average(counts(spark, GOLDEN_ROWS), 3, 365))
    assert got == [
        (2012, "Birch", 4.0),
        (2012, "Grove", 100 / 365),
        (2013, "Alder", 3.0),
        (2013, "Birch", 2.0),
        (2013, "Cedar", 1.0),
        (2013, "Dale End", 1.0),
        (2016, "Alder", 1.0),
    ]


def test_top_daily_average_report_cuts_at_k(spark):
    got = rows(reports.top_daily_average_report(counts(spark, GOLDEN_ROWS), 3, 365))
    assert got == [
        (2012, "(Birch, 4.0) (Grove, 0.2739726)"),
        (2013, "(Alder, 3.0) (Birch, 2.0) (Cedar, 1.0)"),
        (2016, "(Alder, 1.0)"),
    ]


def test_reconcile_versions(spark):
    df = counts(spark, GOLDEN_ROWS)
    ranking = rows(reports.reconcile_ranking_versions(df, "Robbery", 2013))
    assert ranking == [("Dale End", None, 0), ("Fern", None, 0), ("Grove", None, 0)]
    top = rows(reports.reconcile_top_area_versions(df, 3, 365))
    assert top == [(2013, "Dale End", 1.0)]


def test_nulls_form_groups_and_sums_widen(spark):
    df = counts(spark, NULL_ROWS)
    ranked = rows(reports.ranked_totals(df, "Robbery", 2013))
    # Holm matches once with a NULL count: present with a NULL total, sorted last.
    assert ranked == [("Juniper", 3_999_999_998), (None, 5), ("Holm", None)]
    all_groups = rows(reports.ranked_totals_all_groups(df, "Robbery", 2013))
    assert all_groups == [(3_999_999_998, "Juniper"), (5, None), (0, "Holm"), (0, "Ivy")]
    top = rows(reports.top_daily_average_report(df, 3, 365))
    assert top == [
        (2014, "(Holm, 0.024657534) (null, 0.01369863)"),
        (2015, "(Juniper, 1.0958904E7)"),
        (None, "(Ivy, 5479452.0)"),
    ]


def test_rejects_bad_parameters(spark):
    df = counts(spark, GOLDEN_ROWS)
    with pytest.raises(ValueError):
        reports.top_daily_average(df, 0, 365)
    with pytest.raises(ValueError):
        reports.top_daily_average_report(df, 3, 0)


def test_result_does_not_depend_on_partitioning(spark):
    df = counts(spark, GOLDEN_ROWS + NULL_ROWS)
    base = rows(reports.top_daily_average(df, 3, 365))
    for n in (1, 3, 7):
        assert rows(reports.top_daily_average(df.repartition(n), 3, 365)) == base


def test_per_category_law(spark):
    df = counts(spark, GOLDEN_ROWS + NULL_ROWS)
    per_category = reports.ranked_totals_per_category(df, 2013)
    robbery = {(r.area, r.total) for r in per_category.where("category = 'Robbery'").collect()}
    assert robbery == set(rows(reports.ranked_totals(df, "Robbery", 2013)))


def test_empty_input_keeps_schemas(spark):
    empty = counts(spark, [])
    for build in (
        lambda df: reports.ranked_totals(df, "Robbery", 2013),
        lambda df: reports.ranked_totals_all_groups(df, "Robbery", 2013),
        lambda df: reports.top_daily_average(df, 3, 365),
        lambda df: reports.top_daily_average_report(df, 3, 365),
    ):
        out = build(empty)
        assert out.count() == 0
        assert out.schema == build(counts(spark, GOLDEN_ROWS)).schema


def test_totals_pass_32_bits(spark):
    big = [("Z1", "Zed", "Robbery", "P", 2_000_000_000, 2014, 1)] * 2
    assert rows(reports.ranked_totals(counts(spark, big), "Robbery", 2013)) == [("Zed", 4_000_000_000)]
    assert rows(reports.top_daily_average_report(counts(spark, big), 3, 365)) == [
        (2014, "(Zed, 1.0958904E7)")
    ]


def test_several_reports_share_one_held_copy(spark):
    df = counts(spark, GOLDEN_ROWS + NULL_ROWS)
    held = reports.reports_on_held_copy(
        df,
        {
            "ranking": lambda d: reports.ranked_totals(d, "Robbery", 2013),
            "top": lambda d: reports.top_daily_average(d, 3, 365),
        },
    )
    assert rows(held["ranking"]) == rows(reports.ranked_totals(df, "Robbery", 2013))
    assert rows(held["top"]) == rows(reports.top_daily_average(df, 3, 365))
    assert not df.is_cached
