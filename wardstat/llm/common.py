"""Helpers shared by the corpus operators: stored intermediates and dense row positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.session import fresh_dir

ROW_MASK = (1 << 33) - 1
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet on the shared scratch folder and read it back.

    Cuts the lineage with files that outlive any executor, compressed, unlike
    a checkpoint's row files.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def limit_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Let the session send at most ``rows`` rows at a time to Python.

    Whole texts are large: Spark's 10,000 of them would take hundreds of
    megabytes for each core, on both sides.  A lower setting stays.
    """
    if not 0 < int(spark.conf.get(BATCH_ROWS)) <= rows:
        spark.conf.set(BATCH_ROWS, str(rows))


def with_position(df: DataFrame, *order, name: str = "position") -> DataFrame:
    """Number the rows 0, 1, 2, ... in the given order without a single-task window.

    The rows are range-partitioned and sorted, stored with their place inside
    their partition, and shifted by the number of rows in earlier partitions.
    Only those per-partition counts reach the driver.  Rows equal in ``order``
    are numbered in an arbitrary order, fixed by the stored copy.
    """
    spark = df.sparkSession
    placed = stored(
        df.repartitionByRange(*order).sortWithinPartitions(*order).select(
            "*",
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().bitwiseAND(F.lit(ROW_MASK)).alias("_row"),
        ),
        "positions",
    )
    sizes = sorted((r["_part"], r["count"]) for r in placed.groupBy("_part").count().collect())
    before, offsets = 0, []
    for part, rows in sizes:
        offsets.append((part, before))
        before += rows
    shift = spark.createDataFrame(offsets, "_part int, _before long")
    return placed.join(F.broadcast(shift), "_part").select(
        *(F.col(f"`{c}`") for c in df.columns), (F.col("_row") + F.col("_before")).alias(name)
    )


def carried(df: DataFrame, added: list[str]) -> list[str]:
    """Columns of ``df`` that stay beside the columns an operator adds.

    An input column named like an added one (in any case) is replaced by it.
    """
    taken = {name.lower() for name in added}
    return [c for c in df.columns if c.lower() not in taken]
