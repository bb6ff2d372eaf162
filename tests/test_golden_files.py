"""The four whole jobs on the hand-made rows, compared byte for byte with the expected files."""

from __future__ import annotations

import datetime as dt
import os

from tests.fixtures import GOLDEN_ROWS
from wardstat.plans import jobs
from wardstat.schema import LINE_SCHEMA


def golden_lines(spark):
    texts = [",".join(str(v) for v in row) for row in GOLDEN_ROWS]
    arrived = dt.datetime(2017, 1, 2)
    return spark.createDataFrame(
        [("incoming/2016/12/batch-1.csv", i + 1, arrived, t) for i, t in enumerate(texts)], LINE_SCHEMA
    )


def folder_text(path: str) -> str:
    parts = sorted(f for f in os.listdir(path) if f.startswith("part-"))
    text = ""
    for part in parts:
        with open(os.path.join(path, part), encoding="utf-8", newline="") as fh:
            text += fh.read()
    return text


def test_ranking_csv(spark, scratch):
    out = os.path.join(scratch, "q1")
    jobs.crime_ranking_csv_job(golden_lines(spark), out)
    assert folder_text(out) == "Alder,730\nBirch,730\nCedar,365\nElm,0\n"


def test_all_areas_file(spark, scratch):
    out = os.path.join(scratch, "q2")
    jobs.crime_ranking_all_areas_job(golden_lines(spark), out)
    assert folder_text(out) == (
        "730\tAlder\n730\tBirch\n365\tCedar\n0\tDale End\n0\tElm\n0\tFern\n0\tGrove\n"
    )


def test_daily_average_csv(spark, scratch):
    out = os.path.join(scratch, "q3")
    jobs.yearly_top_areas_csv_job(golden_lines(spark), out)
    assert folder_text(out) == (
        "2012,Birch,4.0\n2012,Grove,0.273972602739726\n2013,Alder,3.0\n2013,Birch,2.0\n"
        "2013,Cedar,1.0\n2013,Dale End,1.0\n2016,Alder,1.0\n"
    )


def test_leaders_file(spark, scratch):
    out = os.path.join(scratch, "q4")
    jobs.yearly_top_areas_report_job(golden_lines(spark), out)
    assert folder_text(out) == (
        "2012\t(Birch, 4.0) (Grove, 0.2739726)\n"
        "2013\t(Alder, 3.0) (Birch, 2.0) (Cedar, 1.0)\n"
        "2016\t(Alder, 1.0)\n"
    )
