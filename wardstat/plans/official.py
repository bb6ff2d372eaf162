"""The official counts: built from deliveries, published by year and compared with what was published."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from wardstat.operators.revisions import latest_revisions
from wardstat.plans.deliveries import resent_files
from wardstat.schema import GRAIN, INCIDENT_COLUMNS, INCIDENT_SCHEMA
from wardstat.sources import versions
from wardstat.sources.files import CSV_WRITE_OPTIONS, read_csv, write_csv
from wardstat.sources.lines import parse_lenient

OFFICIAL_SCHEMA = StructType([
    *(INCIDENT_SCHEMA[name] for name in [*GRAIN, "area", "occurrences"]), StructField("revised", BooleanType())
])
# Rows that one task adds up; a task's memory follows from it, however many rows there are.
ROWS_PER_TASK = 1_000_000
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
YEARLY_SCHEMA = (
    "code string, area string, category string, subcategory string, " + ", ".join(f"{m} long" for m in MONTHS) + ", total long, year int"
)


def _missing(names: list[str]) -> Column:
    return reduce(lambda a, b: a | b, (F.col(name).isNull() for name in names))


def _parse_once(lines: DataFrame, folder: str) -> DataFrame:
    """The typed rows of ``lines``, parsed into ``folder`` in place of earlier ones and read from there."""
    rows = parse_lenient(lines)
    rows.write.mode("overwrite").parquet(folder)
    return lines.sparkSession.read.schema(rows.schema).parquet(folder)


def _dealt(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` dealt by ``keys`` to as many tasks as their number calls for."""
    return rows.repartition(rows.count() // ROWS_PER_TASK + 1, *keys)


def merged_counts(rows: DataFrame, revisions: DataFrame) -> DataFrame:
    """One row per grain: the sum of its complete ``rows`` or the count of its latest revision.

    A code's area is the smallest one that its rows or revisions name.
    """
    delivered = _dealt(rows, GRAIN).groupBy(*GRAIN).agg(F.sum("occurrences").alias("_sum"))
    winners = latest_revisions(revisions).select(*GRAIN, F.col("occurrences").alias("_revision"), F.lit(True).alias("_revised"))
    areas = rows.select("code", "area").unionByName(revisions.select("code", "area")).groupBy("code").agg(F.min("area").alias("area"))
    revised = F.coalesce("_revised", F.lit(False))
    return delivered.join(winners, GRAIN, "full").join(areas, "code", "left").select(
        *GRAIN, "area", F.when(revised, F.col("_revision")).otherwise(F.col("_sum")).alias("occurrences"), revised.alias("revised")
    )


def official_counts_job(lines: DataFrame, revisions: DataFrame, output: str) -> DataFrame:
    """Build the official count table from delivered lines and revisions.

    Below ``output``: ``copies`` lists re-sent files with the file they repeat,
    whose rows count once; ``incomplete`` holds rows that lack a value, with file
    name and line number; ``rows`` holds all parsed rows of the files that count;
    ``counts`` is the official table, which changes from
    the previous run's to this one's in a single step.  Returns that table.
    """
    spark = lines.sparkSession
    write_csv(resent_files(lines), f"{output}/copies", replace=True)
    copies = read_csv(spark, f"{output}/copies", "file_name string, original_file string, lines long, days_later int")
    rows = _parse_once(lines.join(copies.select("file_name"), "file_name", "left_anti"), f"{output}/rows")
    incomplete = _missing([*GRAIN, "occurrences"])
    write_csv(rows.where(incomplete).select("file_name", "line_no", *INCIDENT_COLUMNS), f"{output}/incomplete", replace=True)
    table = f"{output}/counts"
    version, _ = versions.listed_files(spark, table)
    written = versions.write_years(merged_counts(rows.where(~incomplete), revisions), table)
    versions.publish(spark, table, version + 1, written)
    return versions.read_current(spark, table, OFFICIAL_SCHEMA)


def publish_yearly_tables(official: DataFrame, output: str) -> DataFrame:
    """Write the official counts as CSV files by year with a column per month; returns them read back.

    A month without a row, or with a withdrawn count, is empty.  Every file holds
    one year, ordered by code, category and subcategory; a run replaces all files
    of the one before.
    """
    grain = ["year", "code", "category", "subcategory"]
    months = [F.max(F.when(F.col("month") == i, F.col("occurrences"))).alias(name) for i, name in enumerate(MONTHS, 1)]
    wide = _dealt(official.where("month between 1 and 12"), grain).groupBy(*grain).agg(
        F.min("area").alias("area"), *months, F.sum("occurrences").alias("total")
    ).select("code", "area", "category", "subcategory", *MONTHS, "total", "year")
    ordered = wide.repartitionByRange(*grain).sortWithinPartitions(*grain)
    ordered.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).partitionBy("year").csv(output)
    return read_csv(official.sparkSession, output, YEARLY_SCHEMA).select("year", *[c for c in wide.columns if c != "year"])


def reconcile_published_counts(official: DataFrame, published: DataFrame, output: str) -> DataFrame:
    """Codes, categories and years whose published sum differs from the official one.

    ``published`` holds the lines of published extracts.  Those without a code,
    category, count or year are listed below ``output`` in ``incomplete``, with file
    name and line number, and not compared; the differences are written to
    ``differences`` and all parsed rows to ``rows``.  All replace the previous run's.
    """
    rows = _parse_once(published, f"{output}/rows")
    incomplete = _missing(["code", "category", "occurrences", "year"])
    write_csv(rows.where(incomplete).select("file_name", "line_no", *INCIDENT_COLUMNS), f"{output}/incomplete", replace=True)
    keys = ["code", "category", "year"]

    def sums(side: DataFrame, name: str) -> DataFrame:
        category = F.lower(F.btrim(F.col("category"), F.lit(" \t\n\r"))).alias("category")
        return side.groupBy("code", category, "year").agg(F.sum("occurrences").alias(name))

    both = sums(official, "delivered").join(sums(rows.where(~incomplete), "published"), keys, "full")
    different = both.where(~F.col("delivered").eqNullSafe(F.col("published"))).select(
        *keys, "delivered", "published",
        (F.coalesce("published", F.lit(0)) - F.coalesce("delivered", F.lit(0))).alias("difference"),
    )
    write_csv(different, f"{output}/differences", replace=True)
    return read_csv(
        official.sparkSession, f"{output}/differences",
        "code string, category string, year int, delivered long, published long, difference long",
    )
