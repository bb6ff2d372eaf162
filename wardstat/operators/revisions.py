"""Merging corrected monthly counts into the count table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstat.schema import GRAIN, INCIDENT_COLUMNS, INCIDENT_SCHEMA

# The digest of the revised grains: bits for each revision, at most so many in all
# (128 MB), held as rows of 64 words of 64 bits.  A revision sets up to five bits of one word.
BITS_PER_REVISION = 16
BITS_SET = 5
MOST_BITS = 1 << 30
WORDS = 64
ROW_BITS = WORDS * 64


def _winner() -> Column:
    # Ordered by time first, then id: the maximum is the winning revision.
    return F.max(
        F.struct(
            F.col("revised_at"), F.col("revision_id"), F.col("area"), F.col("occurrences")
        )
    ).alias("w")


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """The winning revision of every revised grain.

    The latest ``revised_at`` wins and the larger ``revision_id`` breaks ties;
    re-sent copies share their id, so they cannot win twice.  Taking the
    maximum of a struct is a plain aggregate, so partial aggregation trims the
    revisions before the shuffle.
    """
    return revisions.groupBy(*GRAIN).agg(_winner()).select(
        *GRAIN,
        F.col("w.area").alias("area"),
        F.col("w.occurrences").alias("occurrences"),
        F.col("w.revision_id").alias("revision_id"),
        F.col("w.revised_at").alias("revised_at"),
    )


def mark_revised(counts: DataFrame, revisions: DataFrame) -> DataFrame:
    """The count rows with ``_revised``: whether a revision may name them; without it surely none does.

    Every revised grain sets a few bits, chosen by its hash, in a digest that is sent
    to all tasks.  A row with a bit that is not set has no revision, so it needs no
    shuffle to find one.  Of the other rows a few in a thousand only share their bits
    with revised grains; the caller compares grains.  NULLs count as equal here.
    """
    rows = F.least(F.count(F.lit(1)) * BITS_PER_REVISION, F.lit(MOST_BITS)) / ROW_BITS
    digest_rows = revisions.agg(F.ceil(rows + 1).cast("long")).scalar()
    grain = [F.col(name).try_cast(INCIDENT_SCHEMA[name].dataType) for name in GRAIN]
    place = F.pmod(F.xxhash64(*grain), digest_rows * WORDS)
    chosen = F.xxhash64(F.xxhash64(*grain))
    each_bit = [F.shiftrightunsigned(chosen, 6 * i).bitwiseAND(F.lit(63)).cast("int") for i in range(BITS_SET)]
    one = F.lit(1).cast("long")
    bits = reduce(Column.bitwiseOR, [F.call_function("shiftleft", one, bit) for bit in each_bit])
    word = (F.col("_place") % WORDS).cast("int")
    row = F.floor(F.col("_place") / WORDS)

    words = (
        revisions.select(place.alias("_place"), bits.alias("_bits"))
        .groupBy(row.alias("_row"), word.alias("_word"))
        .agg(F.bit_or("_bits").alias("_bits"))
        .groupBy("_row")
        .agg(F.map_from_entries(F.collect_list(F.struct("_word", "_bits"))).alias("_words"))
    )
    every_word = F.transform(F.sequence(F.lit(0), F.lit(WORDS - 1)), lambda i: F.try_element_at("_words", i))
    digest = F.broadcast(words.select("_row", every_word.alias("_words")))
    placed = counts.select("*", place.alias("_place"), bits.alias("_bits"))
    looked_up = placed.join(digest, row == F.col("_row"), "left")
    is_set = F.coalesce(F.get("_words", word).bitwiseAND(F.col("_bits")) == F.col("_bits"), F.lit(False))
    return looked_up.select(*counts.columns, is_set.alias("_revised"))


def _split_by_revised(counts: DataFrame, revisions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The count rows that a revision may name, and those that surely none names."""
    marked = mark_revised(counts, revisions)
    return marked.where("_revised").drop("_revised"), marked.where("not _revised").drop("_revised")


def apply_revisions(counts: DataFrame, revisions: DataFrame, split: bool = True) -> DataFrame:
    """The count table with every revised grain replaced by its winning revision.

    Rows whose grain has no revision are kept as they are, repeats included.  A
    grain with a NULL column never equals anything, so such rows are never
    replaced.  Each revised grain becomes exactly one row, also when the count
    table had none; a withdrawn count stays NULL.  Applying the same revisions
    again gives the same table.

    Only rows that a revision may name are shuffled to be compared with them.
    Where ``counts`` holds hardly any others, as after ``mark_revised``, ``split``
    can be off: all rows are compared then and read only once.
    """
    winners = latest_revisions(revisions)
    candidates, others = counts.select(*INCIDENT_COLUMNS), None
    if split:
        candidates, others = _split_by_revised(candidates, revisions)
    untouched = candidates.join(winners.select(*GRAIN), on=GRAIN, how="left_anti").select(*INCIDENT_COLUMNS)
    kept = others.unionByName(untouched) if split else untouched
    return kept.unionByName(winners.select(*INCIDENT_COLUMNS))


def _period_end(year: Column, month: Column) -> Column:
    # Last day of the period month; NULL for a month outside 1-12.
    valid = month.between(1, 12) & year.isNotNull()
    return F.when(valid, F.last_day(F.make_date(year, month, F.lit(1))))


def revision_audit(counts: DataFrame, revisions: DataFrame) -> DataFrame:
    """Per revised grain: how far its winning revision moved the count and how late it came.

    ``previous_occurrences`` is the grain's total in the count table before the
    merge (NULL when the table has no row for it or only NULL counts) and
    ``revised_occurrences`` the winner's count (NULL when it withdraws the
    count).  ``change`` is what the merge adds to any total that includes the
    grain, so a withdrawn count moves it by minus the previous total.
    ``days_late`` counts days from the end of the period month to the day the
    winner was issued; ``first_days_late`` does the same for the grain's
    earliest revision.  A grain with a NULL column is never matched in the
    count table, as in the merge.

    Count rows that no revision can name are dropped where they are read.  Both
    sides reach the final join as one row per grain, so a grain repeated many
    times costs one row there; the few other grains left find no partner in it.
    """
    # Dealt by grain once, the revisions need no further shuffle to be counted, ranked and joined.
    audited = revisions.repartition(*GRAIN).groupBy(*GRAIN).agg(
        _winner(),
        F.count_distinct("revision_id").alias("revisions"),
        F.min("revised_at").alias("first_revised_at"),
    )
    candidates, _ = _split_by_revised(counts.select(*GRAIN, "occurrences"), revisions)
    before = candidates.groupBy(*GRAIN).agg(
        F.count(F.lit(1)).alias("counted_rows"),
        F.sum("occurrences").alias("previous_occurrences"),
    )
    end = _period_end(F.col("year"), F.col("month"))
    joined = audited.join(before, on=GRAIN, how="left")
    return joined.select(
        *GRAIN,
        F.col("w.area").alias("area"),
        F.col("revisions"),
        F.coalesce(F.col("counted_rows"), F.lit(0)).alias("counted_rows"),
        F.col("previous_occurrences"),
        F.col("w.occurrences").alias("revised_occurrences"),
        (
            F.coalesce(F.col("w.occurrences"), F.lit(0))
            - F.coalesce(F.col("previous_occurrences"), F.lit(0))
        ).alias("change"),
        F.col("w.revised_at").alias("revised_at"),
        F.datediff(F.to_date(F.col("w.revised_at")), end).alias("days_late"),
        F.datediff(F.to_date(F.col("first_revised_at")), end).alias("first_days_late"),
    )


def audit_by_area(audit: DataFrame) -> DataFrame:
    """The per-grain audit summed per area, the most corrected areas first.

    ``moved`` is the sum of absolute changes and ranks the areas; the area of a
    grain is the one its winning revision names.  An unknown area is a group of
    its own and sorts last among equals.
    """
    summary = audit.groupBy("area").agg(
        F.count(F.lit(1)).alias("revised_grains"),
        F.count(F.when(F.col("change") != 0, True)).alias("changed_grains"),
        F.count(F.when(F.col("revised_occurrences").isNull(), True)).alias("withdrawn_grains"),
        F.count(F.when(F.col("counted_rows") == 0, True)).alias("new_grains"),
        F.sum("change").alias("net_change"),
        F.sum(F.abs(F.col("change"))).alias("moved"),
        F.avg("days_late").alias("avg_days_late"),
        F.max("days_late").alias("max_days_late"),
    )
    return summary.orderBy(F.col("moved").desc(), F.col("area").asc_nulls_last())


def count_history(counts: DataFrame, revisions: DataFrame) -> DataFrame:
    """Every version of each monthly count with the time from and until which it was valid.

    Version 0 is the first count, summed over the grain's rows, with no start; a
    grain that only revisions name has none.  Revisions follow by time, also those
    that withdraw a count or leave it as it was; of several at one moment the one
    with the largest id counts.  The last version has no end.
    """
    no_time = F.lit(None).cast(revisions.schema["revised_at"].dataType)

    def first_counts(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*GRAIN).agg(F.sum("occurrences").alias("occurrences")).withColumn("valid_from", no_time)

    candidates, others = _split_by_revised(counts.select(*GRAIN, "occurrences"), revisions)
    revised = revisions.groupBy(*GRAIN, F.col("revised_at").alias("valid_from")).agg(
        F.max(F.struct("revision_id", "occurrences"))["occurrences"].alias("occurrences")
    ).withColumn("_revised", F.lit(1))
    order = Window.partitionBy(*GRAIN).orderBy("_revised", "valid_from")
    with_revisions = first_counts(candidates).withColumn("_revised", F.lit(0)).unionByName(revised).select(
        *GRAIN,
        F.sum("_revised").over(order).cast("int").alias("version"),
        "occurrences", "valid_from", F.lead("valid_from").over(order).alias("valid_to"),
    )
    # Without a revision the first count is the only version, so there is nothing to put in order.
    only = first_counts(others).select(
        *GRAIN, F.lit(0).alias("version"), "occurrences", "valid_from", no_time.alias("valid_to")
    )
    return with_revisions.unionByName(only)
