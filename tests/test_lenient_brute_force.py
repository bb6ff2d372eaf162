"""The lenient line parser against Python's csv module, line by line, over stored lines."""

from __future__ import annotations

import csv
import re

import duckdb
import pytest

from tests.conftest import data_dir
from wardstat.session import read_table
from wardstat.sources.lines import parse_lenient

INTEGER = re.compile(r"^[+-]?[0-9]+$")


def as_int(text, bits):
    if text is None or not INTEGER.match(text):
        return None
    value = int(text)
    limit = 1 << (bits - 1)
    return value if -limit <= value < limit else None


def expected_row(line: str):
    text = line[:-1] if line.endswith("\r") else line
    if text == "":
        return None
    fields = next(csv.reader([text], quotechar='"', doublequote=True))
    fields = (fields + [None] * 7)[:7]
    fields = [None if f == "" else f for f in fields]
    code, area, category, subcategory, occ, year, month = fields
    return (code, area, category, subcategory, as_int(occ, 64), as_int(year, 32), as_int(month, 32))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parse_lenient_matches_python_csv(spark, scale):
    tables = data_dir(scale)
    stored = duckdb.sql(
        f"SELECT file_name, line_no, line FROM read_parquet('{tables}/incident_lines.parquet')"
    ).fetchall()
    expected = {}
    for file_name, line_no, line in stored:
        row = expected_row(line)
        if row is not None:
            expected[(file_name, line_no)] = row
    got = {
        (r.file_name, r.line_no): tuple(r)[2:]
        for r in parse_lenient(read_table(spark, tables, "incident_lines")).collect()
    }
    assert got.keys() == expected.keys()
    wrong = [(k, got[k], expected[k]) for k in expected if got[k] != expected[k]]
    assert wrong == [], wrong[:3]
