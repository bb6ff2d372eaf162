"""Report files: headerless CSV folders, unquoted tab-separated lines and single files.

Writers never trim or quote text they do not have to, so a report read back
equals the report written: commas, quotes and surrounding spaces survive, and a
NULL stays distinct from an empty string in CSV.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Headerless CSV as the reports are delivered: quotes doubled, text untrimmed.
CSV_WRITE_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# The writer leaves a NULL as an empty field and quotes an empty string ("").  The
# reader maps an empty field to its null marker, so the marker is a character that
# never appears in report text; a quoted "" then reads back as an empty string.
CSV_READ_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "nullValue": "\u0000",
}


def write_csv(df: DataFrame, path: str, replace: bool = False) -> None:
    """Write a folder of headerless CSV part files, in the frame's order.

    Without ``replace`` the write fails when the folder exists; with it the
    previous contents are replaced.
    """
    df.write.mode("overwrite" if replace else "errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)


def write_csv_single_file(df: DataFrame, path: str, order: Sequence[Column]) -> None:
    """Deliver a CSV report as exactly one file in ``order``, replacing the folder.

    For aggregated reports only: the rows meet in one task.
    """
    single = df.repartition(1).sortWithinPartitions(*order)
    single.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a folder of headerless CSV files with a declared schema."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def tab_line(columns: Sequence[str | Column]) -> Column:
    """One unquoted ``a<TAB>b`` line; a NULL value becomes an empty field."""
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    return F.concat_ws("\t", *[F.coalesce(c.cast("string"), F.lit("")) for c in cols])


def write_tab_lines(
    df: DataFrame, path: str, columns: Sequence[str | Column], replace: bool = False
) -> None:
    """Write each row as one unquoted tab-separated text line."""
    mode = "overwrite" if replace else "errorifexists"
    df.select(tab_line(columns).alias("value")).write.mode(mode).text(path)


def write_single_file(
    df: DataFrame,
    path: str,
    columns: Sequence[str | Column],
    order: Sequence[Column],
    replace: bool = True,
) -> None:
    """Deliver a report as exactly one file of tab-separated lines in ``order``.

    The rows meet in one task, so this is for aggregated reports (one row per
    area or year), never for fact tables.
    """
    lines = df.repartition(1).sortWithinPartitions(*order).select(tab_line(columns).alias("value"))
    lines.write.mode("overwrite" if replace else "errorifexists").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The raw text lines of every file in a folder, without their newlines."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per file in a folder with its full text in ``content``."""
    return spark.read.text(path, wholetext=True).withColumnRenamed("value", "content")


def read_tab_pairs(spark: SparkSession, path: str, key: str, value: str, value_type: str) -> DataFrame:
    """Read ``key<TAB>value`` lines with no quoting; an empty field reads as NULL.

    The key is kept exactly as written: commas, quotes and surrounding spaces
    are ordinary characters.
    """
    raw = spark.read.text(path)
    parts = F.split(F.col("value"), "\t", 2)
    key_text = F.get(parts, 0)
    value_text = F.get(parts, 1)
    return raw.select(
        F.when(key_text != "", key_text).alias(key),
        F.when(value_text != "", value_text).cast(value_type).alias(value),
    )


def read_tab_fields(
    spark: SparkSession, path: str, fields: Sequence[tuple[str, str]], empty_is_null: bool = True
) -> DataFrame:
    """Read unquoted tab-separated lines into typed columns by position.

    The last field takes the rest of the line.  With ``empty_is_null`` an
    empty text field reads as NULL; numbers are NULL when empty either way.
    """
    raw = spark.read.text(path)
    parts = F.split(F.col("value"), "\t", len(fields))
    columns = []
    for i, (name, data_type) in enumerate(fields):
        text = F.get(parts, i)
        if data_type == "string":
            value = F.when(text != "", text) if empty_is_null else F.coalesce(text, F.lit(""))
        else:
            value = F.when(text != "", text).cast(data_type)
        columns.append(value.alias(name))
    return raw.select(*columns)
