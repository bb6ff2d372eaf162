"""Tables stored as versions: a change is written beside the old files and takes over at once.

A table folder holds ``data``, with Parquet files that are never changed, and
``versions``, with one small file for each version that lists the data files it
is made of, by year.  Spark's writer moves that file into place as the last step,
so a run that stops before it leaves the previous version as it was, and readers
see one version or the other.  Files of untouched years are listed again, not
written again.

A table takes one writer at a time.  Old versions stay readable until someone
deletes the files that only they list.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LISTED = "version long, year int, file string, covered boolean"
FILE_BYTES = 128 << 20
# A task writes to the files of so many years at once, each with a buffer of so many bytes.
OPEN_YEARS = 24
BUFFER_BYTES = 32 << 20
REST = "rest"


def _versions(table: str) -> str:
    return f"{table}/versions"


def listed_files(spark: SparkSession, table: str) -> tuple[int, list[tuple[int | None, str, bool]]]:
    """(number of the current version, its files as (year, file, covered)); 0 for a table without one."""
    try:
        listed = spark.read.schema(LISTED).json(_versions(table))
        newest = listed.agg(F.max("version")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        newest = None
    if newest is None:
        return 0, []
    rows = listed.where((F.col("version") == newest) & F.col("file").isNotNull()).collect()
    return newest, [(r["year"], r["file"], r["covered"]) for r in rows]


def data_files(df: DataFrame) -> list[str]:
    """The files behind a scan, as paths that Spark reads again."""
    return [unquote(file) for file in df.inputFiles()]


def write_years(rows: DataFrame, table: str, files_per_year: dict[int | None, int] | None = None) -> list[tuple[int | None, str, bool]]:
    """Write ``rows`` to new data files, each with the rows of one year; they belong to no version yet.

    ``files_per_year`` says in how many files to spread a year.
    """
    named = rows.withColumn("_year", _year_name())
    if files_per_year is not None:
        spread = F.lit(1)
        for year, files in files_per_year.items():
            spread = F.when(F.col("year").eqNullSafe(F.lit(year)), F.lit(files)).otherwise(spread)
        named = named.repartition("_year", F.pmod(F.xxhash64(*rows.columns), spread))
    return [(_year_of(file), file, False) for file in _write_folders(named, table)]


def write_years_and_rest(rows: DataFrame, rest: str, table: str) -> tuple[list[tuple[int | None, str, bool]], list[str]]:
    """Write ``rows`` in one pass like ``write_years``, but those with a true column ``rest`` to files of their own.

    Returns the files by year and the names of the others, which are for the
    caller to read and belong in no version.
    """
    named = rows.withColumn("_year", F.when(F.col(rest), F.lit(REST)).otherwise(_year_name())).drop(rest)
    written = _write_folders(named, table)
    is_rest = lambda file: f"/_year={REST}/" in file
    return [(_year_of(file), file, False) for file in written if not is_rest(file)], [*filter(is_rest, written)]


def _year_name() -> Column:
    # A copy of the year names the folders, so that the files keep the column itself.
    return F.coalesce(F.col("year").cast("string"), F.lit("none"))


def _write_folders(named: DataFrame, table: str) -> list[str]:
    """Write the rows to a new folder for each ``_year``; the names of the files."""
    folder = f"{table}/data/{uuid.uuid4().hex}"
    with _open_years(named.sparkSession):
        named.write.option("parquet.block.size", BUFFER_BYTES).partitionBy("_year").parquet(folder)
    return data_files(named.sparkSession.read.schema(named.drop("_year").schema).parquet(folder))


@contextmanager
def _open_years(spark: SparkSession) -> Iterator[None]:
    """Let tasks keep the files of several years open, instead of sorting their rows by year first.

    With more years than ``OPEN_YEARS`` Spark sorts the rows of the others.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, OPEN_YEARS)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _year_of(file: str) -> int | None:
    """The year in the name of a data file's folder; None for rows without one."""
    year = re.search(r"year=(\d*)[^/]*/[^/]*$", file)[1]
    return int(year) if year else None


def publish(spark: SparkSession, table: str, version: int, files: list[tuple[int | None, str, bool]]) -> None:
    """Make ``files`` the table's version number ``version``."""
    rows = [(version, *file) for file in files] or [(version, None, None, None)]
    spark.createDataFrame(rows, LISTED).coalesce(1).write.mode("append").json(_versions(table))


def read_files(spark: SparkSession, files: list[str], schema: StructType) -> DataFrame:
    """The rows of some data files; none for no files."""
    return spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)


def read_current(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The table's current version."""
    _, files = listed_files(spark, table)
    return read_files(spark, [file for _, file, covered in files if not covered], schema)


class CompactedTable:
    """A table that a stream appends to in many small files, with large copies of them in ``compacted``.

    The stream's own folder and its log stay as they are, so it goes on where it
    was.  A version of ``compacted`` lists its large files and the small ones that
    they cover; reading takes the large files and every small one not covered.
    """

    def __init__(self, spark: SparkSession, streamed: str, compacted: str):
        self.spark, self.streamed, self.compacted = spark, streamed, compacted

    def _parts(self) -> tuple[int, list[tuple[int | None, str, bool]], list[str], StructType]:
        version, listed = listed_files(self.spark, self.compacted)
        stream = self.spark.read.parquet(self.streamed)
        covered = {file for _, file, covered in listed if covered}
        return version, listed, [file for file in data_files(stream) if file not in covered], stream.schema

    def _read(self, listed: list[tuple[int | None, str, bool]], waiting: list[str], schema: StructType) -> DataFrame:
        large = read_files(self.spark, [file for _, file, covered in listed if not covered], schema)
        if not waiting:
            return large
        small = self.spark.read.option("basePath", self.streamed).schema(schema).parquet(*waiting)
        return large.unionByName(small)

    def read(self) -> DataFrame:
        """Every row loaded so far, once."""
        _, listed, waiting, schema = self._parts()
        return self._read(listed, waiting, schema)

    def files(self) -> DataFrame:
        """(year, file, bytes) of every data file that ``read`` reads."""
        own: list[Column] = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes")]
        _, listed, waiting, schema = self._parts()
        parts = []
        if large := [file for _, file, covered in listed if not covered]:
            parts.append(self.spark.read.schema(schema).parquet(*large).select("year", *own))
        if waiting:
            parts.append(self.spark.read.option("basePath", self.streamed).schema(schema).parquet(*waiting).select("year", *own))
        if not parts:
            return self.spark.createDataFrame([], "year int, file string, bytes long")
        return (parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])).distinct()

    def compact(self, file_bytes: int = FILE_BYTES) -> DataFrame:
        """Rewrite every year that has more files than its size calls for, and switch to the result.

        Returns (year, lines, occurrences, files_before, files_after) for every year.
        """
        before = self._years()
        wanted = {r["year"]: -(-r["bytes"] // file_bytes) for r in before if r["files"] > -(-r["bytes"] // file_bytes)}
        if wanted:
            self._rewrite(wanted)
        after = {r["year"]: r["files"] for r in self._years()}
        files = self.spark.createDataFrame([(r["year"], r["files"], after[r["year"]]) for r in before], "_year int, files_before long, files_after long")
        rows = self.read().groupBy("year").agg(F.count(F.lit(1)).alias("lines"), F.sum("occurrences").alias("occurrences"))
        return rows.join(files, F.col("year").eqNullSafe(F.col("_year"))).drop("_year")

    def _years(self) -> list[Row]:
        return self.files().groupBy("year").agg(F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes")).collect()

    def _rewrite(self, wanted: dict[int | None, int]) -> None:
        version, listed, waiting, schema = self._parts()
        chosen = F.lit(False)
        for year in wanted:
            chosen |= F.col("year").eqNullSafe(F.lit(year))
        written = write_years(self._read(listed, waiting, schema).where(chosen), self.compacted, wanted)
        done = [(_year_of(file), file, True) for file in waiting if _year_of(file) in wanted]
        kept = [entry for entry in listed if entry[2] or entry[0] not in wanted]
        publish(self.spark, self.compacted, version + 1, kept + done + written)
