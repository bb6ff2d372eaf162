"""Exactly-once loading of delivered files into the typed count table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardstat.schema import INCIDENT_COLUMNS, LINE_SCHEMA
from wardstat.sources.lines import parse_lenient

# Spark's file source skips files much older than the newest one it has seen unless told otherwise.
ANY_AGE = "36500d"

TYPED_COLUMNS = ["file_name", "line_no", *INCIDENT_COLUMNS]


def delivered_lines(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the line records of files as they land, oldest file first.

    ``landing`` is a folder or a glob such as ``/landing/*/*`` for nested
    delivery folders; each record carries its delivered file name.

    ``files_per_batch`` bounds how many files one micro-batch takes, which keeps
    a backlog (a first run, or a restart after a long stop) from becoming one
    huge batch.  A file is read whatever its modification time, also when it
    lands long after newer ones.
    """
    reader = spark.readStream.schema(LINE_SCHEMA).option("maxFileAge", ANY_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def start_ingest(
    lines: DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Append the leniently parsed lines to a Parquet table partitioned by year.

    The file sink commits each micro-batch in its own log and the source
    records which files each batch read, both under ``checkpoint`` and the
    table folder, so a restart neither repeats nor skips a file.  With
    ``available_now`` the query loads everything that has landed and stops:
    a rerun of a batch load picks up only files it has not loaded yet.
    """
    parsed = parse_lenient(lines)
    writer = (
        parsed.writeStream.format("parquet")
        .partitionBy("year")
        .option("checkpointLocation", checkpoint)
        .option("path", table)
        .outputMode("append")
    )
    return _trigger(writer, available_now, interval).start()


def load_new_files(
    spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Batch load: ingest every landed file not loaded before, then return the table."""
    query = start_ingest(delivered_lines(spark, landing, files_per_batch), table, checkpoint, available_now=True)
    query.awaitTermination()
    return read_ingested(spark, table)


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """The typed table as committed by the ingest; uncommitted files are never read."""
    return spark.read.parquet(table).select(*TYPED_COLUMNS)


def loaded_files(spark: SparkSession, table: str) -> DataFrame:
    """The record of loaded files: each delivered file in the typed table, with its row count.

    Every row carries its file name and is committed together with its batch
    through the sink's log, so this record can never disagree with the rows
    that were loaded.  The source's own log of read files sits in the
    checkpoint folder and is what stops a rerun from reading a file again.
    """
    return read_ingested(spark, table).groupBy("file_name").count().withColumnRenamed("count", "lines")
