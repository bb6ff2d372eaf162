"""Quality of the delivered files: re-sent copies and rows that arrive late.

Files are re-sent as exact copies under a new name, and a file may report
months before its own period.  Both are normal for this feed and both change
what a rerun or an incremental load sees, so they are worth watching.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstat.sources.lines import parse_lenient

# The reporting period a delivered file covers, from its path: .../YYYY/MM/<name>.
PERIOD_PATTERN = r"([0-9]{4})/([0-9]{2})/[^/]*$"


def file_fingerprints(lines: DataFrame) -> DataFrame:
    """One row per delivered file: line count, arrival and an order-free content fingerprint.

    The fingerprint combines two independent hashes of every (line number,
    text) pair, so files with the same lines in the same places share it.  It is
    a plain aggregate: partial per task, one shuffled row per file and task.
    """
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.bit_xor(F.xxhash64("line_no", "line")).alias("xor_hash"),
        F.sum(F.crc32(F.concat_ws("\n", F.col("line_no").cast("string"), F.col("line")))).alias("crc_sum"),
        F.max("file_modified").alias("arrived"),
    )


def resent_files(lines: DataFrame) -> DataFrame:
    """(file_name, original_file, lines, days_later) for every file that repeats an earlier one.

    Files with equal fingerprints are candidates; each is compared with the
    earliest file of its fingerprint (one candidate per file, never all pairs),
    and kept only when every line matches by number and text.
    """
    prints = file_fingerprints(lines)
    key = ["lines", "xor_hash", "crc_sum"]
    earliest = Window.partitionBy(*key).orderBy("arrived", "file_name")
    ranked = prints.select(
        "file_name",
        "lines",
        "arrived",
        F.first("file_name").over(earliest).alias("original_file"),
        F.first("arrived").over(earliest).alias("original_arrived"),
    )
    candidates = ranked.where(F.col("file_name") != F.col("original_file"))

    copy_lines = lines.select("file_name", "line_no", "line").join(
        candidates.select("file_name", "original_file"), "file_name"
    )
    # Only the lines of files that some candidate copies take part in the check.
    originals = candidates.select(F.col("original_file").alias("file_name")).distinct()
    original_lines = lines.join(originals, "file_name", "left_semi").select(
        F.col("file_name").alias("original_file"), "line_no", "line"
    )
    matched = copy_lines.join(original_lines, ["original_file", "line_no", "line"]).groupBy(
        "file_name"
    ).agg(F.count(F.lit(1)).alias("matched"))

    confirmed = candidates.join(matched, "file_name").where(F.col("matched") == F.col("lines"))
    return confirmed.select(
        "file_name",
        "original_file",
        "lines",
        F.datediff(F.col("arrived"), F.col("original_arrived")).alias("days_later"),
    ).orderBy("file_name")


def late_rows_by_file(lines: DataFrame) -> DataFrame:
    """Per delivered file: its period, parsed rows, rows for earlier months and the largest lag.

    A row is late when its year and month come before the period named in the
    file's path; rows with an unknown year or month are not counted as late, and
    a file whose path names no period has none.
    """
    parsed = parse_lenient(lines)
    period_year = F.regexp_extract("file_name", PERIOD_PATTERN, 1).try_cast("int")
    period_month = F.regexp_extract("file_name", PERIOD_PATTERN, 2).try_cast("int")
    lag = (period_year * 12 + period_month) - (F.col("year") * 12 + F.col("month"))
    return (
        parsed.groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(lag > 0, True)).alias("late_lines"),
            F.max(F.when(lag > 0, lag)).alias("max_months_late"),
        )
        .select(
            "file_name",
            F.when(
                period_year.isNotNull(), F.format_string("%04d-%02d", period_year, period_month)
            ).alias("period"),
            "lines",
            "late_lines",
            "max_months_late",
        )
        .orderBy("file_name")
    )
