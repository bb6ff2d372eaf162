"""The request batch equals running each valid request's report on its own."""

from __future__ import annotations

from tests.compare import normalise
from tests.conftest import data_dir
from wardstat.plans import reports
from wardstat.plans.requests import rejected_requests, run_requested_reports
from wardstat.session import read_table


def single_report(counts, req):
    if req.report == "ranked_totals":
        df = reports.ranked_totals(counts, req.category, req.min_year)
        return [(None, r.area, r.total, None, None) for r in df.collect()]
    if req.report == "ranked_totals_all_groups":
        df = reports.ranked_totals_all_groups(counts, req.category, req.min_year)
        return [(None, r.area, r.total, None, None) for r in df.collect()]
    if req.report == "top_daily_average":
        df = reports.top_daily_average(counts, req.k, req.days)
        return [(r.year, r.area, None, r.daily_avg, None) for r in df.collect()]
    df = reports.top_daily_average_report(counts, req.k, req.days)
    return [(r.year, None, None, None, r.leaders) for r in df.collect()]


def test_batch_equals_single_reports(spark):
    tables = data_dir("sf0.01")
    counts = read_table(spark, tables, "incident_counts")
    requests = read_table(spark, tables, "report_requests")
    got = run_requested_reports(requests, counts).collect()
    rejected = {r.request_id for r in rejected_requests(requests).collect()}
    assert rejected  # the stored requests include unusable ones
    by_request = {}
    for r in got:
        by_request.setdefault(r.request_id, []).append(r)
    for req in requests.collect():
        rows = sorted(by_request.get(req.request_id, []), key=lambda r: r.pos)
        if req.request_id in rejected:
            assert rows == []
            continue
        assert [r.pos for r in rows] == list(range(1, len(rows) + 1))
        expected = single_report(counts, req)
        actual = [(r.year, r.area, r.total, r.daily_avg, r.leaders) for r in rows]
        assert normalise(actual) == normalise(expected), req.request_id


def test_large_k_stays_one_request_row(spark):
    counts = spark.createDataFrame(
        [("c", area, "Robbery", "s", n, 2015, 1) for n, area in enumerate("abcd", 1)],
        "code string, area string, category string, subcategory string, occurrences long, year int, month int",
    )
    requests = spark.createDataFrame(
        [(1, "top_daily_average", None, None, 2_000_000_000, 365), (2, "top_daily_average_report", None, None, 2, 1)],
        "request_id long, report string, category string, min_year int, k int, days int",
    )
    answered = run_requested_reports(requests, counts)
    rows = answered.collect()
    assert [r.area for r in rows if r.request_id == 1] == ["d", "c", "b", "a"]
    assert [r.leaders for r in rows if r.request_id == 2] and len(rows) == 5
    assert "explode" not in answered._jdf.queryExecution().optimizedPlan().toString().lower()


def test_reasons(spark):
    tables = data_dir("sf0.01")
    requests = read_table(spark, tables, "report_requests")
    reasons = {r.problem for r in rejected_requests(requests).collect()}
    assert {"k is below 1", "days is below 1", "min_year is missing"} <= reasons


def test_one_scan_of_counts(spark):
    tables = data_dir("sf0.01")
    counts = read_table(spark, tables, "incident_counts")
    requests = read_table(spark, tables, "report_requests")
    df = run_requested_reports(requests, counts)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    final = plan.split("== Initial Plan ==")[0]
    # Every report reads the checkpointed aggregate, never the fact table again.
    assert final.count("incident_counts.parquet") == 0
