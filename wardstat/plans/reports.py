"""The area reports over a count table (code, area, category, subcategory, occurrences, year, month).

Two questions, each in two flavours:

* ``ranked_totals`` / ``ranked_totals_all_groups``: areas by the total of one
  category from a given year on; the first drops areas with no matching row,
  the second keeps every area with 0 and puts the total first.
* ``top_daily_average`` / ``top_daily_average_report``: each year's top areas
  by total over all categories, divided by a fixed day count; the first keeps
  every area tied at place k, the second cuts at exactly k (ties broken by
  area name) and renders one text line per year.

Ties in every reported order are broken by area name, with a NULL area last.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.functions.text import pair_label
from wardstat.operators.aggregates import group_sum, group_sum_conditional, ordered_concat, per_day
from wardstat.operators.filters import category_from_year
from wardstat.operators.ranking import (
    add_rank,
    add_row_number,
    name_asc,
    top_k_exact,
    top_k_with_ties,
    total_desc,
)
from wardstat.schema import DEFAULT_CATEGORY, DEFAULT_DAYS, DEFAULT_K, DEFAULT_MIN_YEAR
from wardstat.session import materialize


def _check_top_parameters(k: int, days: int) -> None:
    if k is None or k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    if days is None or days < 1:
        raise ValueError(f"days must be at least 1, got {days}")


def ranked_totals(
    counts: DataFrame, category: str = DEFAULT_CATEGORY, min_year: int = DEFAULT_MIN_YEAR
) -> DataFrame:
    """(area, total) for areas with a matching row, largest total first.

    Both tests of the predicate are pushed into the scan; the sum is partial
    per task before the shuffle on area.
    """
    matching = counts.where(category_from_year(category, min_year))
    return group_sum(matching, ["area"]).orderBy(total_desc(), name_asc())


def ranked_totals_all_groups(
    counts: DataFrame, category: str = DEFAULT_CATEGORY, min_year: int = DEFAULT_MIN_YEAR
) -> DataFrame:
    """(total, area) for every area in the table, 0 where nothing matches, largest first.

    No filter can be pushed down, because areas without a match must survive;
    the predicate moves into the aggregate instead.
    """
    totals = group_sum_conditional(counts, "area", category_from_year(category, min_year))
    return totals.select("total", "area").orderBy(total_desc(), name_asc())


def yearly_area_totals(counts: DataFrame) -> DataFrame:
    """(year, area, total) over all categories, leaving out groups whose counts are all NULL."""
    return group_sum(counts, ["year", "area"]).where(F.col("total").isNotNull())


def top_daily_average(counts: DataFrame, k: int = DEFAULT_K, days: int = DEFAULT_DAYS) -> DataFrame:
    """(year, area, daily_avg) for the areas placed 1..k per year by total, ties kept.

    A year may give more than k rows when areas tie at place k.  The division
    is applied to the winners only.
    """
    return top_daily_average_from_totals(yearly_area_totals(counts), k, days)


def top_daily_average_from_totals(totals: DataFrame, k: int = DEFAULT_K, days: int = DEFAULT_DAYS) -> DataFrame:
    """``top_daily_average`` over already summed (year, area, total) rows."""
    _check_top_parameters(k, days)
    present = totals.where(F.col("total").isNotNull())
    winners = top_k_with_ties(present, ["year"], "total", k, name="place")
    ordered = winners.orderBy(F.col("year").asc_nulls_last(), F.col("place"), name_asc())
    return ordered.select("year", "area", per_day(F.col("total"), days).alias("daily_avg"))


def report_leaders(counts: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """(year, area, total, place): the first k areas per year, ties broken by area name."""
    return leaders_from_totals(yearly_area_totals(counts), k)


def leaders_from_totals(totals: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The first k of already summed (year, area, total) rows per year."""
    _check_top_parameters(k, 1)
    present = totals.where(F.col("total").isNotNull())
    return top_k_exact(present, ["year"], "total", "area", k, name="place")


def render_leaders(leaders: DataFrame, days: int, keys: tuple[str, ...] = ("year",)) -> DataFrame:
    """One row per year: ``(area, avg) (area, avg) ...`` in place order."""
    label = pair_label(F.col("area"), per_day(F.col("total"), days))
    lines = ordered_concat(leaders, list(keys), label, F.col("place"))
    return lines.withColumnRenamed("text", "leaders")


def top_daily_average_report(
    counts: DataFrame, k: int = DEFAULT_K, days: int = DEFAULT_DAYS
) -> DataFrame:
    """(year, leaders): at most k areas per year as one line of ``(area, avg)`` pairs.

    The average is printed as 32-bit float text; the line holds k pairs or
    fewer when the year has fewer areas.
    """
    return report_from_totals(yearly_area_totals(counts), k, days)


def report_from_totals(totals: DataFrame, k: int = DEFAULT_K, days: int = DEFAULT_DAYS) -> DataFrame:
    """``top_daily_average_report`` over already summed (year, area, total) rows."""
    _check_top_parameters(k, days)
    lines = render_leaders(leaders_from_totals(totals, k), days)
    return lines.orderBy(F.col("year").asc_nulls_last())


def ranked_totals_per_category(counts: DataFrame, min_year: int = DEFAULT_MIN_YEAR) -> DataFrame:
    """(category, area, total, pos) for every category at once, from ``min_year`` on.

    Categories are exact texts.  ``pos`` is the competition rank within the
    category, NULL totals after all numbers.
    """
    recent = counts.where(F.col("year") >= F.lit(min_year))
    totals = group_sum(recent, ["category", "area"])
    ranked = add_rank(totals, ["category"], [total_desc()], name="pos")
    return ranked.orderBy(F.col("category").asc_nulls_last(), F.col("pos"), name_asc()).select(
        "category", "area", "total", "pos"
    )


def top_daily_average_per_category(
    counts: DataFrame, k: int = DEFAULT_K, days: int = DEFAULT_DAYS
) -> DataFrame:
    """(category, year, area, daily_avg): places 1..k per category and year, ties kept."""
    _check_top_parameters(k, days)
    totals = group_sum(counts, ["category", "year", "area"]).where(F.col("total").isNotNull())
    winners = top_k_with_ties(totals, ["category", "year"], "total", k, name="place")
    ordered = winners.orderBy(
        F.col("category").asc_nulls_last(),
        F.col("year").asc_nulls_last(),
        F.col("place"),
        name_asc(),
    )
    return ordered.select(
        "category", "year", "area", per_day(F.col("total"), days).alias("daily_avg")
    )


def reconcile_ranking_versions(
    counts: DataFrame, category: str = DEFAULT_CATEGORY, min_year: int = DEFAULT_MIN_YEAR
) -> DataFrame:
    """(area, ranked_total, all_groups_total) for every area the two rankings disagree on.

    Both rankings come from one aggregate over one scan: an area differs when
    it has no matching row (absent from the first ranking) or its matching
    counts are all NULL (NULL there, 0 in the second).
    """
    predicate = category_from_year(category, min_year)
    per_area = counts.groupBy("area").agg(
        F.sum(F.when(predicate, F.col("occurrences"))).alias("matched_sum"),
        F.max(F.coalesce(predicate, F.lit(False))).alias("has_match"),
    )
    ranked_total = F.when(F.col("has_match"), F.col("matched_sum"))
    all_groups_total = F.coalesce(F.col("matched_sum"), F.lit(0).cast("bigint"))
    differs = ~F.col("has_match") | F.col("matched_sum").isNull()
    return (
        per_area.where(differs)
        .select("area", ranked_total.alias("ranked_total"), all_groups_total.alias("all_groups_total"))
        .orderBy(name_asc())
    )


def reconcile_top_area_versions(
    counts: DataFrame, k: int = DEFAULT_K, days: int = DEFAULT_DAYS
) -> DataFrame:
    """(year, area, daily_avg) of the winners kept with ties but cut from the k-slot report.

    Both places come from the same per-year ordering, so one sort serves the
    two windows.
    """
    _check_top_parameters(k, days)
    totals = yearly_area_totals(counts)
    ranked = add_rank(totals, ["year"], [total_desc()], name="place")
    numbered = add_row_number(ranked, ["year"], [total_desc(), name_asc()], name="slot")
    dropped = numbered.where((F.col("place") <= k) & (F.col("slot") > k))
    return dropped.orderBy(F.col("year").asc_nulls_last(), name_asc()).select(
        "year", "area", per_day(F.col("total"), days).alias("daily_avg")
    )


def reports_on_held_copy(
    counts: DataFrame, builders: dict[str, Callable[[DataFrame], DataFrame]], columns: list[str] | None = None
) -> dict[str, DataFrame]:
    """Run several reports over one held copy of the count table, then release it.

    Only ``columns`` (all when omitted) are held, in memory and spilling to disk.
    Each report is checkpointed before the copy is released, so releasing it
    cannot change any answer.  For many reports over a very large table a
    shared aggregate (as the request batch uses) is cheaper than holding rows.
    """
    held = (counts.select(*columns) if columns else counts).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return {name: materialize(build(held)) for name, build in builders.items()}
    finally:
        held.unpersist()
