"""Row filters and the matching predicate of the ranking reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def category_from_year(category: str, min_year: int) -> Column:
    """True when the category equals ``category`` exactly and the year is at least ``min_year``.

    The comparison is case- and space-sensitive.  A NULL category or year makes
    the predicate NULL, which filters treat as false.
    """
    return (F.col("category") == F.lit(category)) & (F.col("year") >= F.lit(min_year))


def filter_min_year(df: DataFrame, min_year: int, column: str = "year") -> DataFrame:
    """Rows whose year is at least ``min_year``; no upper bound, NULL years dropped."""
    return df.where(F.col(column) >= F.lit(min_year))


def filter_category(df: DataFrame, category: str, min_year: int) -> DataFrame:
    """Rows of exactly ``category`` from ``min_year`` on; both tests reach the Parquet scan."""
    return df.where(category_from_year(category, min_year))


def filter_sql(df: DataFrame, predicate: str) -> DataFrame:
    """Rows for which a SQL predicate over the table's columns is true (not false or unknown)."""
    return df.where(F.expr(predicate))


def conditional_measure(df: DataFrame, category: str, min_year: int) -> DataFrame:
    """Every row with its count where it matches, else 0; no row is dropped."""
    measure = F.when(category_from_year(category, min_year), F.col("occurrences")).otherwise(
        F.lit(0).cast("bigint")
    )
    return df.select("area", "category", "year", measure.alias("measure"))
