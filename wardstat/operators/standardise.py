"""One spelling for every area, category and subcategory of the count table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstat.schema import INCIDENT_COLUMNS
from wardstat.session import materialize

NAMES = ["area", "category", "subcategory"]


def _folded(text: Column) -> Column:
    """Equal for texts that differ only in case, letters outside ASCII included (ẞ, ß and SS are one)."""
    # Spark keeps only the outer one of two nested case conversions, so something must stand between them.
    apart = lambda value: F.concat(value, F.lit(""))
    return F.lower(apart(F.upper(apart(F.lower(text)))))


def _most(rows: str, value: str) -> Column:
    """Sorts first for the value with most rows, then for the smallest by code point."""
    return F.struct((-F.col(rows)).alias("rows"), F.col(value).alias("value"))


def spellings(counts: DataFrame) -> DataFrame:
    """(column, written, spelling): how every name in the table is to be written.

    One row for each different text of a column, whatever the number of rows.
    """
    combinations = counts.groupBy(*NAMES).agg(F.count(F.lit(1)).alias("_rows"))
    each = F.array(*(F.struct(F.lit(name).alias("column"), F.col(name).alias("written")) for name in NAMES))
    written = combinations.select("_rows", F.inline(each)).where("written is not null").groupBy("column", "written").agg(
        F.sum("_rows").alias("_rows")
    )
    trimmed = written.withColumn("_text", F.btrim("written", F.lit(" \t\n\r")))
    summed = trimmed.withColumn("_total", F.sum("_rows").over(Window.partitionBy("column", "_text")))
    same = Window.partitionBy("column", _folded(F.col("_text")))
    return summed.select("column", "written", F.min(_most("_total", "_text")).over(same)["value"].alias("spelling"))


def standardise_counts(counts: DataFrame) -> DataFrame:
    """Every row of the count table with names in one spelling and missing areas filled.

    Names lose blanks and line ends around them.  Those that then differ only in
    case are one value, written as most rows write it.  A missing area becomes
    the one that most rows of its code have; it stays missing if the code has
    none.  Ties go to the smaller text.  No row is dropped, and a second run
    changes nothing.

    The list of spellings is made once, from the different combinations of names.
    The table itself is only joined with that short list, and codes are looked up
    for rows without an area alone.
    """
    known = materialize(spellings(counts))
    spelling = lambda name: known.where(F.col("column") == name).select(F.col("written").alias(name), F.col("spelling").alias(f"_{name}"))

    places = counts.groupBy("code", "area").agg(F.count(F.lit(1)).alias("_rows")).join(spelling("area"), "area", "left")
    usual = (
        places.groupBy("code", "_area").agg(F.sum("_rows").alias("_rows"))
        .groupBy("code").agg(
            F.min(F.when(F.col("_area").isNotNull(), _most("_rows", "_area")))["value"].alias("_area"),
            F.bool_or(F.col("_area").isNull()).alias("_missing"),
        ).where("_missing").drop("_missing")
    )
    named = counts.where("area is not null").join(spelling("area"), "area", "left")
    filled = counts.where("area is null").join(usual, "code", "left")
    whole = named.unionByName(filled)
    for name in NAMES[1:]:
        whole = whole.join(spelling(name), name, "left")
    return whole.select(*(F.col(f"_{c}").alias(c) if c in NAMES else c for c in INCIDENT_COLUMNS))
