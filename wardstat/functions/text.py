"""Text expressions: positional fields, composite labels and rendered pairs."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardstat.functions.numbers import float32_text


def split_field(text: Column, separator: str, index: int) -> Column:
    """Field ``index`` (0-based) of ``text`` cut at every literal ``separator``.

    Empty fields are kept; a field past the end is NULL.
    """
    parts = F.split(text, re.escape(separator), -1)
    return F.get(parts, index)


def composite_label(first: Column, second: Column, separator: str = "_") -> Column:
    """``first<sep>second``; a NULL part is left out together with its separator."""
    return F.concat_ws(separator, first.cast("string"), second.cast("string"))


def pair_label(name: Column, value: Column) -> Column:
    """``(name, value)`` with the value as 32-bit float text and a NULL name as ``null``."""
    return F.concat(
        F.lit("("), F.coalesce(name, F.lit("null")), F.lit(", "), float32_text(value), F.lit(")")
    )
