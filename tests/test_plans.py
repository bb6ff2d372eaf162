"""The plans Spark runs: filters reach the scan, windows are trimmed early, no Python."""

from __future__ import annotations

from tests.conftest import data_dir
from wardstat.plans import catalog


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ranking_pushes_both_tests_into_scan(spark):
    plan = plan_text(catalog.ranked_totals(spark, data_dir("sf0.01")))
    assert "EqualTo(category,Robbery)" in plan
    assert "GreaterThanOrEqual(year,2013)" in plan
    assert "partial_sum" in plan
    assert "ReadSchema: struct<area:string,category:string,occurrences:bigint,year:int>" in plan


def test_all_groups_ranking_pushes_no_filter(spark):
    plan = plan_text(catalog.ranked_totals_all_groups(spark, data_dir("sf0.01")))
    assert "PushedFilters: []" in plan


def test_top_reports_trim_windows_before_shuffle(spark):
    for query in (catalog.top_daily_average, catalog.top_daily_average_report):
        plan = plan_text(query(spark, data_dir("sf0.01")))
        assert "WindowGroupLimit" in plan
        assert "ReadSchema: struct<area:string,occurrences:bigint,year:int>" in plan


def test_no_python_evaluation(spark):
    for query in (
        catalog.ranked_totals,
        catalog.top_daily_average_report,
        catalog.scan_csv_typed,
        catalog.scan_text_delimited,
        catalog.format_pair,
    ):
        plan = plan_text(query(spark, data_dir("sf0.01")))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
