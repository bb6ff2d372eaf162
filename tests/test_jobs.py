"""Whole jobs over delivered lines: quarantine, strict failure, delivery and refresh."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from wardstat.plans import jobs, reports
from wardstat.schema import LINE_SCHEMA
from wardstat.sources.lines import parse_lenient, parse_strict

ARRIVED = dt.datetime(2016, 2, 1)

# Made-up delivered lines, all valid under the strict rules.
CLEAN = [
    "A,Alder,Robbery,P,5,2013,1",
    "B,Birch,Robbery,P,5,2014,2",
    "C,Oak_Hill,Robbery,P,7,2015,3",
    "D,Dale,Burglary,P,9,2013,1",
    "E,,Robbery,P,1,2016,1",
]
# Made-up invalid lines appended to the clean ones.
BROKEN = ["", "code,area,category,subcategory,occurrences,year,month", "F,Fern,Robbery", "G,Grove,Robbery,P,2,n/a,1"]


def lines_df(spark, texts):
    return spark.createDataFrame(
        [("incoming/2016/01/batch-1.csv", i + 1, ARRIVED, t) for i, t in enumerate(texts)], LINE_SCHEMA
    )


def test_validate_quarantines_with_reasons(spark, scratch):
    validated = jobs.validate_lines(lines_df(spark, CLEAN + BROKEN), os.path.join(scratch, "v"))
    bad = {r.line_no: r.reason for r in jobs.quarantined_lines(validated).collect()}
    assert bad == {6: "blank", 7: "bad_occurrences", 8: "too_few_fields", 9: "bad_year"}
    counts = {r.outcome: r["count"] for r in jobs.reason_counts(validated).collect()}
    assert counts == {"accepted": 5, "bad_occurrences": 1, "bad_year": 1, "blank": 1, "too_few_fields": 1}
    strict = parse_strict(lines_df(spark, CLEAN + BROKEN))
    flagged = {r.line_no for r in strict.where("NOT valid").collect()}
    assert flagged == set(bad)


def test_strict_job_fails_and_writes_nothing(spark, scratch):
    out = os.path.join(scratch, "strict")
    with pytest.raises(Exception):
        jobs.crime_ranking_all_areas_job(lines_df(spark, CLEAN + BROKEN), out)
    written = [f for f in os.listdir(out) if not f.startswith((".", "_"))] if os.path.exists(out) else []
    assert written == []


def test_strict_job_delivers_one_ordered_file(spark, scratch):
    out = os.path.join(scratch, "strict")
    got = [r.line for r in jobs.crime_ranking_all_areas_job(lines_df(spark, CLEAN), out).collect()]
    assert got == ["7\tOak_Hill", "5\tAlder", "5\tBirch", "1\t", "0\tDale"]
    # A rerun replaces the file.
    jobs.crime_ranking_all_areas_job(lines_df(spark, CLEAN[:2]), out)
    data = [f for f in os.listdir(out) if not f.startswith((".", "_"))]
    assert len(data) == 1
    report = [r.line for r in jobs.yearly_top_areas_report_job(lines_df(spark, CLEAN), os.path.join(scratch, "r")).collect()]
    assert report == [
        "2013\t(Dale, 0.024657534) (Alder, 0.01369863)",
        "2014\t(Birch, 0.01369863)",
        "2015\t(Oak_Hill, 0.019178081)",
        "2016\t(, 0.002739726)",
    ]


def test_lenient_jobs_refuse_existing_output(spark, scratch):
    lines = lines_df(spark, CLEAN + BROKEN)
    out = os.path.join(scratch, "lenient")
    got = jobs.crime_ranking_csv_job(lines, out)
    expected = reports.ranked_totals(parse_lenient(lines), "Robbery", 2013)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
    with pytest.raises(Exception):
        jobs.crime_ranking_csv_job(lines, out)


def test_refresh_reports_each_job(spark, scratch):
    root = os.path.join(scratch, "reports")
    status = {r.job: (r.status, r.lines) for r in jobs.refresh_all_reports(spark, lines_df(spark, CLEAN + BROKEN), root).collect()}
    assert status["crime_ranking_all_areas_job"] == ("failed", None)
    assert status["yearly_top_areas_report_job"] == ("failed", None)
    assert status["crime_ranking_csv_job"][0] == "ok"
    assert status["yearly_top_areas_csv_job"][0] == "ok"
    again = {r.job: (r.status, r.lines) for r in jobs.refresh_all_reports(spark, lines_df(spark, CLEAN + BROKEN), root).collect()}
    assert again == status
    clean = {r.job: (r.status, r.lines) for r in jobs.refresh_all_reports(spark, lines_df(spark, CLEAN), root).collect()}
    assert clean["crime_ranking_all_areas_job"] == ("ok", 5)
    assert clean["yearly_top_areas_report_job"] == ("ok", 4)


def test_named_strict_jobs_deliver_nothing_on_stored_lines(spark):
    from tests.conftest import data_dir
    from wardstat.plans import catalog

    ranking = catalog.crime_ranking_all_areas_job(spark, data_dir("sf0.01"))
    assert ranking.collect() == [] and ranking.columns == ["total", "area"]
    report = catalog.yearly_top_areas_report_job(spark, data_dir("sf0.01"))
    assert report.collect() == [] and report.columns == ["year", "leaders"]
