"""Delivery quality: re-sent copies and late rows, checked by brute force."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from tests.conftest import data_dir
from tests.test_lenient_brute_force import expected_row
from wardstat.plans import deliveries
from wardstat.schema import LINE_SCHEMA
from wardstat.session import read_table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_late_rows_match_python(spark, scale):
    tables = data_dir(scale)
    stored = duckdb.sql(
        f"SELECT file_name, line FROM read_parquet('{tables}/incident_lines.parquet')"
    ).fetchall()
    expected = {}
    for file_name, line in stored:
        row = expected_row(line)
        if row is None:
            continue
        year_p, month_p = file_name.split("/")[-3:-1]
        period = int(year_p) * 12 + int(month_p)
        lines, late, worst = expected.get(file_name, (0, 0, None))
        year, month = row[5], row[6]
        lag = None if year is None or month is None else period - (year * 12 + month)
        if lag is not None and lag > 0:
            late += 1
            worst = lag if worst is None else max(worst, lag)
        expected[file_name] = (lines + 1, late, worst)
    got = {
        r.file_name: (r.lines, r.late_lines, r.max_months_late)
        for r in deliveries.late_rows_by_file(read_table(spark, tables, "incident_lines")).collect()
    }
    assert got == expected


def test_resent_copy_found_and_near_copy_ignored(spark):
    t0 = dt.datetime(2014, 3, 1)
    # Made-up files: b is an exact copy of a, c differs from a in one line, d is a
    # copy of a arriving later still.
    files = {
        "incoming/2014/02/a.csv": (t0, ["A,Alder,Robbery,P,1,2014,2", "B,Birch,Robbery,P,2,2014,2"]),
        "incoming/2014/02/b-resend.csv": (t0 + dt.timedelta(days=10), ["A,Alder,Robbery,P,1,2014,2", "B,Birch,Robbery,P,2,2014,2"]),
        "incoming/2014/02/c.csv": (t0 + dt.timedelta(days=3), ["A,Alder,Robbery,P,1,2014,2", "B,Birch,Robbery,P,3,2014,2"]),
        "incoming/2014/02/d-resend.csv": (t0 + dt.timedelta(days=40), ["A,Alder,Robbery,P,1,2014,2", "B,Birch,Robbery,P,2,2014,2"]),
    }
    rows = [(name, i + 1, at, text) for name, (at, texts) in files.items() for i, text in enumerate(texts)]
    got = [tuple(r) for r in deliveries.resent_files(spark.createDataFrame(rows, LINE_SCHEMA)).collect()]
    assert got == [
        ("incoming/2014/02/b-resend.csv", "incoming/2014/02/a.csv", 2, 10),
        ("incoming/2014/02/d-resend.csv", "incoming/2014/02/a.csv", 2, 40),
    ]


def test_file_without_period(spark):
    # Made-up file name that names no reporting period.
    rows = [("adhoc.csv", 1, dt.datetime(2014, 1, 1), "A,Alder,Robbery,P,1,2013,5")]
    got = deliveries.late_rows_by_file(spark.createDataFrame(rows, LINE_SCHEMA)).collect()
    assert [tuple(r) for r in got] == [("adhoc.csv", None, 1, 0, None)]
