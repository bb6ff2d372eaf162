"""Grouped sums, averages over a fixed day count and ordered concatenation.

Every sum here is decomposable, so Spark computes a partial sum inside each
scan task and shuffles one row per group and task, whatever the skew of the
grouping key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def group_sum(
    df: DataFrame, keys: Sequence[str], measure: str = "occurrences", name: str = "total"
) -> DataFrame:
    """Sum of the non-NULL measure per key; NULL when a group has only NULLs.

    Integer measures are summed as 64-bit values, so totals never wrap.
    """
    return df.groupBy(*keys).agg(F.sum(measure).alias(name))


def group_sum_conditional(
    df: DataFrame, key: str, predicate: Column, measure: str = "occurrences", name: str = "total"
) -> DataFrame:
    """Sum of the measure over matching rows per key, keeping every key with 0 if none matches."""
    matched = F.sum(F.when(predicate, F.col(measure)))
    return df.groupBy(key).agg(F.coalesce(matched, F.lit(0).cast("bigint")).alias(name))


def per_day(total: Column, days: int) -> Column:
    """A total spread over a fixed number of days, as an unrounded double.

    This is not a row average: the number of rows plays no part, and leap or
    partial years still use ``days``.
    """
    if days < 1:
        raise ValueError(f"days must be at least 1, got {days}")
    return total.cast("double") / F.lit(days).cast("double")


def group_daily_average(
    df: DataFrame, keys: Sequence[str], days: int, measure: str = "occurrences"
) -> DataFrame:
    """Per group, the sum of the measure divided by ``days``."""
    return df.groupBy(*keys).agg(per_day(F.sum(measure), days).alias("daily_avg"))


def ordered_concat(
    df: DataFrame, keys: Sequence[str], label: Column, order: Column, separator: str = " "
) -> DataFrame:
    """Join each group's labels in ascending ``order`` with ``separator``.

    Meant for groups already cut to a few rows (the top places of a year); the
    labels are sorted inside the aggregate because ``collect_list`` alone has
    no defined order.
    """
    pairs = F.collect_list(F.struct(order.alias("o"), label.alias("label")))
    ordered = F.transform(F.array_sort(pairs), lambda p: p["label"])
    return df.groupBy(*keys).agg(F.array_join(ordered, separator).alias("text"))
