"""Parsing delivered comma-separated lines, leniently or strictly.

Delivered files are kept as one row per physical line (file name, line number,
arrival time, text).  Both parsers are column expressions over that table, so
they run inside the scan stage and keep each line's file and line number.

* The lenient parser reads the line as CSV with the declared seven-column
  schema: quotes are honoured and a field that does not fit its type becomes
  NULL.
* The strict parser cuts the line at every comma, ignores quoting, and flags a
  line that lacks six fields or whose count or year is not an integer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.functions.numbers import strict_integer
from wardstat.schema import INCIDENT_COLUMNS, INCIDENT_DDL, INCIDENT_DDL_TEXT

# CSV options of the delivered files: double quotes, and a doubled quote inside
# a quoted field stands for one quote.
CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}

# A plain decimal number; Java would also read NaN, Infinity, 5d and 0x1p3 as doubles.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

STRICT_FAILURE = "line breaks the strict rules"

# Reasons a line breaks the strict rules, in the order they are checked.
REJECT_REASONS = ["blank", "too_few_fields", "bad_occurrences", "bad_year"]


def lines_of_files(spark: SparkSession, path: str) -> DataFrame:
    """The lines of delivered CSV files: one file, a folder with all its subfolders or a glob.

    Columns ``file_name``, ``line_no`` and ``line``, as all jobs take them.
    ``line_no`` grows along a file but doesn't count from 1, as a large file is
    read in several pieces at once.
    """
    return spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line"),
    )


def without_line_end(line: Column) -> Column:
    """The line without a trailing carriage return (files written with CRLF endings)."""
    return F.regexp_replace(line, r"\r\z", "")


def parse_lenient(
    lines: DataFrame, floating_measure: bool = False, skip_whitespace_only: bool = False
) -> DataFrame:
    """Typed rows of the non-blank delivered lines, read as CSV with the declared schema.

    Fields after the seventh are ignored; missing or empty fields and numbers
    that do not parse (``abc``, ``1.5``, `` 2``) are NULL.  With
    ``floating_measure`` the count is read as a double, which accepts ``1.5``
    and surrounding blanks.  A header line yields a row of column names with
    NULL numbers.
    """
    text = without_line_end(F.col("line"))
    ddl = INCIDENT_DDL_TEXT if floating_measure else INCIDENT_DDL
    keep = ~text.rlike(r"^\s*$") if skip_whitespace_only else text != ""
    parsed = lines.where(keep).select(
        "file_name", "line_no", F.from_csv(text, ddl, CSV_OPTIONS).alias("r")
    )
    typed = parsed.select("file_name", "line_no", *[F.col(f"r.{c}").alias(c) for c in INCIDENT_COLUMNS])
    if floating_measure:
        measure = F.trim("occurrences")
        typed = typed.withColumn("occurrences", F.when(measure.rlike(DECIMAL_PATTERN), measure.try_cast("double")))
    return typed


def positional_fields(line: Column) -> Column:
    """The fields of a line cut at every comma, trailing empty fields dropped."""
    text = F.regexp_replace(without_line_end(line), ",+$", "")
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, ",", -1))


def parse_strict(lines: DataFrame) -> DataFrame:
    """Every delivered line cut by position, with its first broken rule or NULL.

    A line is blank when no field is left once the line end and trailing empty
    fields are dropped (an empty line, or one of commas only).

    Columns: file_name, line_no, area, category, occurrences, year, reason,
    valid, line.  ``area`` and ``category`` are fields 1 and 2 as written (NULL
    only when absent).  ``occurrences`` and ``year`` are fields 4 and 5 with
    surrounding spaces removed, when they are an optional sign and digits
    within 64 and 32 bits.
    """
    fields = positional_fields(F.col("line"))
    staged = lines.select(
        "file_name",
        "line_no",
        "line",
        F.size(fields).alias("_n"),
        F.get(fields, 1).alias("area"),
        F.get(fields, 2).alias("category"),
        strict_integer(F.get(fields, 4), 64, trim_spaces=True).alias("occurrences"),
        strict_integer(F.get(fields, 5), 32, trim_spaces=True).alias("year"),
    )
    reason = (
        F.when(F.col("_n") == 0, F.lit("blank"))
        .when(F.col("_n") < 6, F.lit("too_few_fields"))
        .when(F.col("occurrences").isNull(), F.lit("bad_occurrences"))
        .when(F.col("year").isNull(), F.lit("bad_year"))
    )
    return staged.select(
        "file_name",
        "line_no",
        "area",
        "category",
        "occurrences",
        "year",
        reason.alias("reason"),
        reason.isNull().alias("valid"),
        "line",
    )


def require_valid(strict: DataFrame) -> DataFrame:
    """Fail the job on the first line that breaks the strict rules.

    The check sits in ``area``, so it runs wherever that column is read and each
    line is parsed once; every report groups all lines by area.
    """
    message = F.concat(
        F.lit(f"{STRICT_FAILURE} ("),
        F.coalesce(F.col("reason"), F.lit("")),
        F.lit("): "),
        F.col("file_name"),
        F.lit(":"),
        F.col("line_no").cast("string"),
    )
    return strict.withColumn("area", F.when(F.assert_true(F.col("valid"), message).isNull(), F.col("area")))


def breaks_strict_rules(error: Exception) -> bool:
    """Whether a job failed because of a line that breaks the strict rules."""
    return STRICT_FAILURE in str(error)
