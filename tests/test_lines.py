"""Lenient and strict reading of delivered lines, including malformed ones."""

from __future__ import annotations

import datetime as dt

import pytest

from wardstat.schema import LINE_SCHEMA
from wardstat.sources.lines import parse_lenient, parse_strict, require_valid

ARRIVED = dt.datetime(2014, 3, 5, 10, 0, 0)

# Made-up delivered lines covering each way a line can be malformed.
LINES = [
    "code,area,category,subcategory,occurrences,year,month",
    "X1,Alder,Robbery,Personal,abc,2014,1",
    "X3,Alder,Robbery,Personal,1.5,2014,1",
    "X4,Alder,Robbery,Personal,2,n/a,1",
    "X5,Alder,Robbery,Personal,2,2014",
    "X6,Alder,Robbery",
    "X7,Alder,Robbery,Personal,2,2014,1,extra",
    'X8,"Alder, North",Robbery,Personal,2,2014,1',
    "X9,,Robbery,Personal,2,2014,1",
    "",
    "XA,Alder,Robbery,Personal, 2,2014,1",
    "XB,Oak_Hill,Robbery,Personal,2,2014,1\r",
    "XC,Alder,Robbery,Personal,-2,2014,1",
    "XD,Alder,Robbery,Personal,,2014,1",
    "\r",
    'XE,"He said ""hi""",Robbery,Personal,+3,2014,1',
    "XF,Alder,Robbery,Personal,99999999999999999999,2014,1",
    "XG,Alder,Robbery,Personal,5,2014,1,,",
    ",,,\r",
]


@pytest.fixture
def lines(spark):
    data = [("incoming/2014/02/batch-0000001.csv", i + 1, ARRIVED, text) for i, text in enumerate(LINES)]
    return spark.createDataFrame(data, LINE_SCHEMA)


def by_line(df):
    return {r.line_no: r for r in df.collect()}


def test_lenient(lines):
    got = by_line(parse_lenient(lines))
    assert 10 not in got and 15 not in got  # blank after dropping the line end
    assert len(got) == len(LINES) - 2
    assert (got[19].code, got[19].area) == (None, None)  # a line of commas is all-empty fields
    header = got[1]
    assert (header.code, header.area, header.occurrences, header.year) == ("code", "area", None, None)
    assert got[2].occurrences is None and got[2].year == 2014
    assert got[3].occurrences is None
    assert got[4].occurrences == 2 and got[4].year is None
    assert got[5].month is None and got[5].year == 2014
    assert (got[6].area, got[6].subcategory, got[6].occurrences) == ("Alder", None, None)
    assert (got[7].occurrences, got[7].month) == (2, 1)
    assert got[8].area == "Alder, North" and got[8].occurrences == 2
    assert got[9].area is None
    assert got[11].occurrences is None  # a leading space is not a number here
    assert got[12].area == "Oak_Hill" and got[12].month == 1
    assert got[13].occurrences == -2
    assert got[14].occurrences is None
    assert got[16].area == 'He said "hi"' and got[16].occurrences == 3
    assert got[17].occurrences is None


def test_lenient_floating_measure(lines):
    got = by_line(parse_lenient(lines, floating_measure=True))
    assert got[3].occurrences == 1.5
    assert got[11].occurrences == 2.0
    assert got[2].occurrences is None


def test_strict(lines):
    got = by_line(parse_strict(lines))
    assert len(got) == len(LINES)
    reasons = {n: r.reason for n, r in got.items()}
    assert reasons[1] == "bad_occurrences"
    assert reasons[2] == "bad_occurrences"
    assert reasons[3] == "bad_occurrences"
    assert reasons[4] == "bad_year"
    assert reasons[5] is None and got[5].year == 2014
    assert reasons[6] == "too_few_fields"
    assert reasons[7] is None
    assert reasons[8] == "bad_occurrences"  # the quoted comma shifts the fields
    assert got[8].area == '"Alder'
    assert reasons[9] is None and got[9].area == ""
    assert reasons[10] == "blank" and reasons[15] == "blank"
    assert reasons[11] is None and got[11].occurrences == 2
    assert reasons[12] is None and got[12].area == "Oak_Hill"
    assert reasons[13] is None and got[13].occurrences == -2
    assert reasons[14] == "bad_occurrences"
    assert reasons[16] is None and got[16].occurrences == 3
    assert reasons[17] == "bad_occurrences"
    assert reasons[18] is None  # trailing empty fields are dropped
    assert reasons[19] == "blank"  # commas only: no field is left
    assert all(r.valid == (r.reason is None) for r in got.values())


def test_strict_guard_fails_on_bad_line(lines):
    with pytest.raises(Exception, match="strict rules"):
        require_valid(parse_strict(lines)).select("area").collect()


def test_strict_guard_passes_clean_lines(spark):
    clean = spark.createDataFrame(
        [("f.csv", 1, ARRIVED, "A,Alder,Robbery,P,2,2014,1")], LINE_SCHEMA
    )
    assert require_valid(parse_strict(clean)).count() == 1
