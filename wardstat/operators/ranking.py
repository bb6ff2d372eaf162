"""Places within groups, per-group top k and the report orders.

All windows here run over already aggregated rows (one per year and area), so
they sort a few rows per group.  For ``rank`` and ``row_number`` followed by a
``<= k`` filter Spark inserts a partial WindowGroupLimit before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def total_desc(column: str = "total") -> Column:
    return F.col(column).desc_nulls_last()


def name_asc(column: str = "area") -> Column:
    return F.col(column).asc_nulls_last()


def add_rank(
    df: DataFrame, partition: Sequence[str], order: Sequence[Column], name: str = "pos"
) -> DataFrame:
    """Competition rank (1, 2, 2, 4) within each partition; equal values share a place."""
    window = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.rank().over(window))


def add_row_number(
    df: DataFrame, partition: Sequence[str], order: Sequence[Column], name: str = "pos"
) -> DataFrame:
    """Consecutive places 1..n within each partition; ``order`` must break every tie."""
    window = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.row_number().over(window))


def _check_k(k: int) -> None:
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")


def top_k_with_ties(
    df: DataFrame, partition: Sequence[str], value: str, k: int, name: str = "pos"
) -> DataFrame:
    """Rows placed 1..k by descending ``value``; every row tied at place k is kept."""
    _check_k(k)
    ranked = add_rank(df, partition, [total_desc(value)], name)
    return ranked.where(F.col(name) <= k)


def top_k_exact(
    df: DataFrame,
    partition: Sequence[str],
    value: str,
    tiebreak: str,
    k: int,
    name: str = "pos",
) -> DataFrame:
    """The first k rows by descending ``value``, ties broken by ascending ``tiebreak``."""
    _check_k(k)
    numbered = add_row_number(df, partition, [total_desc(value), name_asc(tiebreak)], name)
    return numbered.where(F.col(name) <= k)
