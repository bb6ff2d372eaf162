"""Number parsing and number formatting as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits and nothing else.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

_TYPE_FOR_BITS = {32: "int", 64: "bigint"}


def strict_integer(text: Column, bits: int = 64, trim_spaces: bool = False) -> Column:
    """Parse text as an integer only when it is an optional sign and digits.

    Anything else (a decimal point, letters, an empty field, a value outside the
    signed ``bits`` range) gives NULL instead of failing the task.  With
    ``trim_spaces`` surrounding blanks are removed first.
    """
    value = F.trim(text) if trim_spaces else text
    target = _TYPE_FOR_BITS[bits]
    return F.when(value.rlike(INTEGER_PATTERN), value.try_cast(target)).cast(target)


def _bind(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body``; keeps large expressions from repeating."""
    return F.get(F.transform(F.array(value), body), 0)


def _java_layout(digits: Column, exponent: Column) -> Column:
    """Place significant ``digits`` with decimal ``exponent`` the way Java prints a float."""
    n = F.length(digits)
    whole_len = exponent + 1
    positional_big = F.concat(
        F.when(n > whole_len, F.substring(digits, F.lit(1), whole_len)).otherwise(
            F.rpad(digits, whole_len, "0")
        ),
        F.lit("."),
        F.when(n > whole_len, F.substring(digits, whole_len + 1, n)).otherwise(F.lit("0")),
    )
    positional_small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    scientific = F.concat(
        F.substring(digits, 1, 1),
        F.lit("."),
        F.when(n > 1, F.substring(digits, F.lit(2), n)).otherwise(F.lit("0")),
        F.lit("E"),
        exponent.cast("string"),
    )
    return (
        F.when(exponent.between(0, 6), positional_big)
        .when(exponent.between(-3, -1), positional_small)
        .otherwise(scientific)
    )


def _rounded_digits(digits: Column, exponent: Column, p: Column) -> Column:
    """The first ``p`` of 18 significant digits, rounded half to even: (digits, exponent).

    The leading digit is never 0, so the rounded head keeps ``p`` digits unless it
    carries into a new one, which moves the exponent instead.
    """
    head = F.substring(digits, F.lit(1), p)
    tail = F.substring(digits, p + 1, 18 - p)
    half = F.concat(F.lit("5"), F.repeat(F.lit("0"), 17 - p))
    odd = F.substring(head, p, F.lit(1)).cast("int") % 2 == 1
    up = (tail > half) | ((tail == half) & odd)
    value = head.cast("bigint") + F.when(up, F.lit(1)).otherwise(F.lit(0))
    carried = value == F.pow(F.lit(10), p).cast("bigint")
    return F.struct(
        F.when(carried, F.pow(F.lit(10), p - 1).cast("bigint")).otherwise(value).cast("string").alias("digits"),
        F.when(carried, exponent + 1).otherwise(exponent).alias("exponent"),
    )


def _shortest_digits(magnitude: Column) -> Column:
    """(digits, exponent) of the shortest decimal that reads back as the positive float.

    Eighteen significant digits of the value are enough to round it exactly at
    every precision up to nine, which always suffices for a 32-bit float.  The
    first precision whose rounding (half to even, as Java breaks ties) parses
    back to the same float wins.
    """
    expansion = F.format_string("%.17e", magnitude.cast("double"))
    digits = F.regexp_replace(F.regexp_extract(expansion, r"^([0-9]\.[0-9]+)e", 1), r"\.", "")
    exponent = F.regexp_extract(expansion, r"e([+-][0-9]+)$", 1).cast("int")

    def reads_back(c: Column) -> Column:
        text = F.concat(
            F.substring(c["digits"], 1, 1),
            F.lit("."),
            F.substring(c["digits"], 2, 9),
            F.lit("0e"),
            c["exponent"].cast("string"),
        )
        return text.cast("float") == magnitude

    def search(x: Column) -> Column:
        candidates = F.transform(
            F.sequence(F.lit(1), F.lit(9)), lambda p: _rounded_digits(x["digits"], x["exponent"], p)
        )
        return F.get(F.filter(candidates, reads_back), 0)

    parts = F.struct(digits.alias("digits"), exponent.alias("exponent"))
    return _bind(parts, search)


def float32_text(value: Column) -> Column:
    """Round a number to the nearest 32-bit float and print it the way Java prints floats.

    The digits are the shortest that name the float.  Values from 10^-3 up to,
    but excluding, 10^7 are written positionally with at least one digit after
    the point (``3.0``, ``0.2739726``); others use ``d.dddE<exp>`` notation
    (``1.0E-4``, ``1.0958904E7``).
    """

    def render(f: Column) -> Column:
        return (
            F.when(f.isNull(), F.lit(None).cast("string"))
            .when(F.isnan(f), F.lit("NaN"))
            .when(f == float("inf"), F.lit("Infinity"))
            .when(f == float("-inf"), F.lit("-Infinity"))
            .when(f == 0, F.when(f.cast("string").startswith("-"), "-0.0").otherwise("0.0"))
            .otherwise(
                F.concat(
                    F.when(f < 0, F.lit("-")).otherwise(F.lit("")),
                    _bind(
                        _shortest_digits(F.abs(f)),
                        lambda d: _java_layout(
                            F.coalesce(F.nullif(F.regexp_replace(d["digits"], "0+$", ""), F.lit("")), F.lit("0")),
                            d["exponent"],
                        ),
                    ),
                )
            )
        )

    return _bind(value.cast("float"), render)
