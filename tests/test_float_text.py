"""Java-style 32-bit float text, checked against a shortest-digits renderer."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from wardstat.functions import float32_text


def java_float_text(x: float) -> str:
    """Shortest digits naming the float, laid out the way Java prints floats."""
    f = np.float32(x)
    if f == 0:
        return "-0.0" if np.signbit(f) else "0.0"
    mantissa, exponent = np.format_float_scientific(f, unique=True, exp_digits=1).split("e")
    exponent = int(exponent)
    sign = "-" if mantissa.startswith("-") else ""
    digits = mantissa.lstrip("-").replace(".", "").rstrip("0") or "0"
    if 0 <= exponent <= 6:
        whole = digits[: exponent + 1].ljust(exponent + 1, "0")
        return f"{sign}{whole}.{digits[exponent + 1:] or '0'}"
    if -3 <= exponent < 0:
        return f"{sign}0.{'0' * (-exponent - 1)}{digits}"
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{exponent}"


def test_examples(spark):
    values = [0.0, 3.0, 100 / 365, 1e-4, 0.001, 9999999.0, 1e7, 4e9 / 365, -2 / 365, 1.5e12]
    df = spark.createDataFrame([(v,) for v in values], "v DOUBLE")
    got = [r.t for r in df.select(float32_text(F.col("v")).alias("t")).collect()]
    assert got == [
        "0.0",
        "3.0",
        "0.2739726",
        "1.0E-4",
        "0.001",
        "9999999.0",
        "1.0E7",
        "1.0958904E7",
        "-0.005479452",
        "1.5E12",
    ]


def test_ties_go_to_the_even_digit(spark):
    # Both neighbours name the float and are equally close; Java keeps the even one.
    df = spark.createDataFrame([(512313.625,), (2929621.25,), (-4152897.25,)], "v DOUBLE")
    got = [r.t for r in df.select(float32_text(F.col("v")).alias("t")).collect()]
    assert got == ["512313.62", "2929621.2", "-4152897.2"]


def test_matches_shortest_digits(spark):
    # Totals around and far past 2^24 divided by small day counts, where older
    # JVMs print more digits than needed.
    ids = spark.range(-50, 20000).union(spark.range(0, 3000).select((F.col("id") * 700_001 + 2_000_000_000).alias("id")))
    for days in (365, 30, 7):
        rows = ids.select("id", float32_text(F.col("id") / F.lit(days)).alias("t")).collect()
        bad = [(r.id, r.t) for r in rows if r.t != java_float_text(r.id / days)]
        assert bad == [], bad[:5]


def test_null_stays_null(spark):
    df = spark.createDataFrame([(None,)], "v DOUBLE")
    assert df.select(float32_text(F.col("v")).alias("t")).first().t is None
