"""The lenient whole jobs against plain Python over the stored delivered lines."""

from __future__ import annotations

import csv
import re

import duckdb

from tests.compare import normalise
from tests.conftest import data_dir
from tests.test_lenient_brute_force import expected_row
from wardstat.plans import catalog

DECIMAL = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def stored_lines(scale):
    return duckdb.sql(
        f"SELECT line FROM read_parquet('{data_dir(scale)}/incident_lines.parquet')"
    ).fetchall()


def double_measure(line):
    text = line[:-1] if line.endswith("\r") else line
    if text.strip() == "":
        return None
    fields = (next(csv.reader([text])) + [None] * 7)[:7]
    field = fields[4]
    if field is None or not DECIMAL.match(field.strip()):
        return None
    return float(field.strip())


def test_ranking_job(spark):
    totals = {}
    for (line,) in stored_lines("sf0.01"):
        row = expected_row(line)
        if row is None or row[2] != "Robbery" or row[5] is None or row[5] < 2013:
            continue
        area, occ = row[1], row[4]
        current = totals.get(area, "none")
        if occ is None:
            totals[area] = None if current in ("none", None) else current
        else:
            totals[area] = occ if current in ("none", None) else current + occ
    expected = sorted(totals.items(), key=lambda r: (r[1] is None, -(r[1] or 0), r[0] is None, r[0] or ""))
    got = [tuple(r) for r in catalog.crime_ranking_csv_job(spark, data_dir("sf0.01")).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_daily_average_job(spark):
    totals = {}
    for (line,) in stored_lines("sf0.01"):
        row = expected_row(line)
        if row is None:
            continue
        value = double_measure(line)
        key = (row[5], row[1])
        if value is not None:
            totals[key] = totals.get(key, 0.0) + value
    by_year = {}
    for (year, area), total in totals.items():
        by_year.setdefault(year, []).append((area, total))
    expected = []
    for year, groups in by_year.items():
        for area, total in groups:
            place = 1 + sum(1 for _, other in groups if other > total)
            if place <= 3:
                expected.append((year, area, total / 365))
    got = [tuple(r) for r in catalog.yearly_top_areas_csv_job(spark, data_dir("sf0.01")).collect()]
    assert sorted(normalise(got), key=repr) == sorted(normalise(expected), key=repr)
