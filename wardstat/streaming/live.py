"""Reports kept current while delivered files stream in.

Each report keeps its running sums in Spark's state store (one row per area,
or per year and area) and, after every micro-batch, publishes the whole
current report under a Parquet folder, alternating between two slots so that
readers always find the previous complete report while the next one is
written (``read_published``).  Publishing the full result of a batch is
idempotent, so a batch replayed after a failure rewrites the same report.
Rows that report an earlier period are added to that period whenever they
arrive; nothing is dropped for lateness, which is why no watermark is set.

The state holds one row per area (or year and area), so a few state
partitions suffice whatever the input volume: ``state_partitions`` sets their
number when a report starts for the first time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardstat.operators.filters import category_from_year
from wardstat.operators.ranking import name_asc, total_desc
from wardstat.plans import reports
from wardstat.schema import DEFAULT_CATEGORY, DEFAULT_DAYS, DEFAULT_K, DEFAULT_MIN_YEAR
from wardstat.sources.lines import parse_lenient


# Bookkeeping columns of a published report; readers never see them.
_BATCH, _ROWS, _MARKER, _SLOT = "_batch_id", "_batch_rows", "_marker", "slot"


def publish(report: DataFrame, output: str, batch_id: int) -> None:
    """Publish one batch's whole report into one of two slot folders under ``output``.

    Batches alternate between the slots, so the slot not being written always
    holds the previous complete report and a reader never depends on a folder
    that is mid-write.  Every row carries its batch id, and one marker row per
    batch carries the report's row count, so a reader can tell a complete slot
    from a partly written or replaced one; the marker also keeps an empty
    report visible.  Publishing the same batch again rewrites the same slot
    with the same rows.  Batch ids grow only within one checkpoint, so an
    output folder belongs to one checkpoint: a report started afresh needs a
    new output folder too.
    """
    report = report.persist()
    try:
        rows = report.count()
        marker = report.sparkSession.createDataFrame(
            [(batch_id, rows, True)], f"{_BATCH} BIGINT, {_ROWS} BIGINT, {_MARKER} BOOLEAN"
        )
        tagged = report.select(
            "*",
            F.lit(batch_id).cast("bigint").alias(_BATCH),
            F.lit(rows).cast("bigint").alias(_ROWS),
            F.lit(False).alias(_MARKER),
        )
        out = tagged.unionByName(marker, allowMissingColumns=True)
        out.write.mode("overwrite").parquet(f"{output}/{_SLOT}={batch_id % 2}")
    finally:
        report.unpersist()


def _publisher(output: str, shape: Callable[[DataFrame], DataFrame]):
    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        publish(shape(batch), output, batch_id)

    return publish_batch


def _start(
    state: DataFrame,
    output: str,
    checkpoint: str,
    shape: Callable[[DataFrame], DataFrame],
    available_now: bool,
    interval: str | None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    writer = (
        state.writeStream.outputMode("complete")
        .foreachBatch(_publisher(output, shape))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    if state_partitions is None:
        return writer.start()
    # The stream copies the session's settings when it starts and keeps the
    # number of state partitions in its checkpoint from the first batch on.
    spark = state.sparkSession
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)


def start_ranked_totals(
    lines: DataFrame,
    output: str,
    checkpoint: str,
    category: str = DEFAULT_CATEGORY,
    min_year: int = DEFAULT_MIN_YEAR,
    available_now: bool = False,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep (area, total) of ``category`` from ``min_year`` on, areas with a match only."""
    parsed = parse_lenient(lines)
    state = (
        parsed.where(category_from_year(category, min_year))
        .groupBy("area")
        .agg(F.sum("occurrences").alias("total"))
    )
    return _start(
        state,
        output,
        checkpoint,
        lambda b: b.select("area", "total").orderBy(total_desc(), name_asc()),
        available_now,
        interval,
        state_partitions,
    )


def start_all_areas_totals(
    lines: DataFrame,
    output: str,
    checkpoint: str,
    category: str = DEFAULT_CATEGORY,
    min_year: int = DEFAULT_MIN_YEAR,
    available_now: bool = False,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep (total, area) for every area seen so far, 0 where nothing matched."""
    parsed = parse_lenient(lines)
    predicate = category_from_year(category, min_year)
    state = parsed.groupBy("area").agg(F.sum(F.when(predicate, F.col("occurrences"))).alias("matched"))

    def shape(batch: DataFrame) -> DataFrame:
        total = F.coalesce(F.col("matched"), F.lit(0).cast("bigint")).alias("total")
        return batch.select(total, "area").orderBy(total_desc(), name_asc())

    return _start(state, output, checkpoint, shape, available_now, interval, state_partitions)


def _yearly_state(lines: DataFrame) -> DataFrame:
    return parse_lenient(lines).groupBy("year", "area").agg(F.sum("occurrences").alias("total"))


def start_yearly_top_areas(
    lines: DataFrame,
    output: str,
    checkpoint: str,
    k: int = DEFAULT_K,
    days: int = DEFAULT_DAYS,
    available_now: bool = False,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep each year's areas placed 1..k by total (ties kept) with their daily average."""
    return _start(
        _yearly_state(lines),
        output,
        checkpoint,
        lambda b: reports.top_daily_average_from_totals(b, k, days),
        available_now,
        interval,
        state_partitions,
    )


def start_yearly_report(
    lines: DataFrame,
    output: str,
    checkpoint: str,
    k: int = DEFAULT_K,
    days: int = DEFAULT_DAYS,
    available_now: bool = False,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep the one-line-per-year report of each year's first k areas."""
    return _start(
        _yearly_state(lines),
        output,
        checkpoint,
        lambda b: reports.report_from_totals(b, k, days),
        available_now,
        interval,
        state_partitions,
    )


def read_published(spark: SparkSession, output: str) -> DataFrame:
    """The report as published by the latest micro-batch whose slot is complete.

    A slot is complete when it holds its batch's marker and as many report rows
    as the marker states; files replaced while they are read count as missing,
    which leaves that slot incomplete and the other one chosen.
    """
    published = spark.read.option("ignoreMissingFiles", "true").parquet(output)
    seen = published.groupBy(_SLOT, _BATCH).agg(
        F.count(F.when(~F.col(_MARKER), True)).alias("seen"),
        F.max(F.when(F.col(_MARKER), F.col(_ROWS))).alias("stated"),
    )
    latest = seen.where(F.col("seen") == F.col("stated")).agg(F.max(_BATCH)).first()[0]
    if latest is None:
        raise RuntimeError(f"no complete report has been published under {output}")
    report = published.where((F.col(_BATCH) == F.lit(latest)) & ~F.col(_MARKER))
    return report.drop(_SLOT, _BATCH, _ROWS, _MARKER)
