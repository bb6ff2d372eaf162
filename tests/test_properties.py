"""Property tests of the column functions against plain Python."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.test_float_text import java_float_text
from wardstat.functions import composite_label, float32_text, split_field, strict_integer

INTEGER = re.compile(r"^[+-]?[0-9]+$")

texts = st.one_of(
    st.integers(min_value=-(2**70), max_value=2**70).map(str),
    st.from_regex(r"\A[ +\-0-9.ea]{0,12}\Z"),
    st.text(max_size=8),
)


def python_integer(text, bits, trim):
    if text is None:
        return None
    value = text.strip(" ") if trim else text
    if not INTEGER.match(value):
        return None
    number = int(value)
    limit = 1 << (bits - 1)
    return number if -limit <= number < limit else None


@settings(max_examples=25, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_strict_integer(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t STRING")
    got = df.select(
        strict_integer(F.col("t"), 64).alias("a"),
        strict_integer(F.col("t"), 32, trim_spaces=True).alias("b"),
    ).collect()
    assert [r.a for r in got] == [python_integer(v, 64, False) for v in values]
    assert [r.b for r in got] == [python_integer(v, 32, True) for v in values]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False, width=32), min_size=1, max_size=40))
def test_float_text(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "v DOUBLE")
    got = [r.t for r in df.select(float32_text(F.col("v")).alias("t")).collect()]
    assert got == [java_float_text(v) for v in values]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="ab_ ,", max_size=8)), min_size=1, max_size=30))
def test_split_and_label(spark, values):
    df = spark.createDataFrame([(v, 2014) for v in values], "a STRING, y INT")
    got = df.select(
        split_field(F.col("a"), "_", 0).alias("p"),
        split_field(F.col("a"), "_", 1).alias("s"),
        composite_label(F.col("a"), F.col("y")).alias("l"),
    ).collect()
    for v, r in zip(values, got):
        parts = None if v is None else v.split("_")
        assert r.p == (None if parts is None else parts[0])
        assert r.s == (None if parts is None or len(parts) < 2 else parts[1])
        assert r.l == ("2014" if v is None else f"{v}_2014")


def python_strict(line: str):
    """The strict rules read literally: fields by position, first broken rule."""
    text = line[:-1] if line.endswith("\r") else line
    fields = text.split(",")
    while fields and fields[-1] == "":
        fields.pop()
    if not fields:
        return ("blank", None, None, None, None)
    area = fields[1] if len(fields) > 1 else None
    category = fields[2] if len(fields) > 2 else None
    occ = python_integer(fields[4], 64, True) if len(fields) > 4 else None
    year = python_integer(fields[5], 32, True) if len(fields) > 5 else None
    if len(fields) < 6:
        reason = "too_few_fields"
    elif occ is None:
        reason = "bad_occurrences"
    elif year is None:
        reason = "bad_year"
    else:
        reason = None
    return (reason, area, category, occ, year)


line_parts = st.lists(
    st.one_of(
        st.sampled_from(["", "", " ", "7", "-3", "+2", "2014", " 2", "1.5", "abc", '"x', 'y"', "Oak_Hill", "99999999999999999999"]),
        st.text(alphabet="ab ,\"0-9", max_size=4),
    ),
    max_size=9,
)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(line_parts, st.booleans()), min_size=1, max_size=30))
def test_strict_parser(spark, samples):
    import datetime as dt

    from wardstat.schema import LINE_SCHEMA
    from wardstat.sources.lines import parse_strict

    lines = [",".join(parts) + ("\r" if cr else "") for parts, cr in samples]
    df = spark.createDataFrame(
        [("f.csv", i + 1, dt.datetime(2014, 1, 1), text) for i, text in enumerate(lines)], LINE_SCHEMA
    )
    got = {
        r.line_no: (r.reason, r.area, r.category, r.occurrences, r.year)
        for r in parse_strict(df).collect()
    }
    for i, text in enumerate(lines):
        expected = python_strict(text)
        if expected[0] == "blank":
            assert got[i + 1][0] == "blank"
        else:
            assert got[i + 1] == expected, text
