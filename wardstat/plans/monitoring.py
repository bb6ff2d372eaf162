"""Watching the counts: unusual months, trends, where incidents concentrate, gaps and a forecast.

All but the gaps take the count table with standardised names
(``operators.standardise``); rows without an area, category or valid period
can't be placed in a series and are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstat.session import materialize

SERIES = ["area", "category"]
YEARS_BACK = 3


def _month_number(year: str = "year", month: str = "month") -> Column:
    return F.col(year) * 12 + F.col(month) - 1


def monthly_totals(counts: DataFrame) -> DataFrame:
    """(area, category, year, month, total) over the rows that name all four."""
    placed = counts.where("area is not null and category is not null and year is not null and month between 1 and 12")
    return placed.groupBy(*SERIES, "year", "month").agg(F.coalesce(F.sum("occurrences"), F.lit(0)).alias("total"))


def _every_month(counts: DataFrame) -> tuple[DataFrame, int]:
    """((area, category, _m, total) without gaps, number of the first month).

    A month without a row has 0, from the earliest to the latest month of the whole table.
    """
    totals = materialize(monthly_totals(counts).withColumn("_m", _month_number()))
    first, last = totals.agg(F.coalesce(F.min("_m"), F.lit(0)), F.coalesce(F.max("_m"), F.lit(0))).first()
    calendar = totals.select(*SERIES).distinct().withColumn("_m", F.explode(F.sequence(F.lit(first), F.lit(last))))
    known = totals.select(*SERIES, "_m", "total")
    return calendar.join(known, [*SERIES, "_m"], "left").withColumn("total", F.coalesce("total", F.lit(0))), first


def unusual_months(counts: DataFrame, months: int = 12, deviations: int = 3) -> DataFrame:
    """Months whose total lies more than ``deviations`` standard deviations off the ``months`` before.

    A month without a row counts as 0.  The comparison is made in whole numbers: with S the sum and
    Q the sum of squares of the n earlier totals, (n*total - S)^2 > d^2 * (n*Q - S^2).
    """
    series, first = _every_month(counts)
    series = series.withColumn("total", F.col("total").cast("decimal(18,0)"))
    before = Window.partitionBy(*SERIES).orderBy("_m").rowsBetween(-months, -1)
    judged = series.withColumn("_s", F.sum("total").over(before)).withColumn(
        "_q", F.sum(F.col("total") * F.col("total")).over(before)
    ).where(F.col("_m") >= first + months)
    off = (F.col("total") * months - F.col("_s")).cast("decimal(19,0)")
    total = F.col("_s").cast("decimal(19,0)")
    spread = F.col("_q") * months - total * total
    return judged.where(off * off > spread * deviations**2).select(
        *SERIES,
        F.floor(F.col("_m") / 12).cast("int").alias("year"),
        (F.col("_m") % 12 + 1).cast("int").alias("month"),
        F.col("total").cast("long").alias("total"),
        (F.col("_s").cast("double") / months).alias("expected"),
    )


def lasting_trends(counts: DataFrame) -> DataFrame:
    """How steadily, and how fast, each area's count for a category rises or falls over the years.

    Every total is compared with those of the same month in later years, which
    leaves the seasons out.  ``trend`` is rises minus falls as a share of all pairs
    and ``yearly_change`` the median change a year, so a single enormous count
    moves neither much.  A series has a few pairs per month: one for any two years.
    """
    series, _ = _every_month(counts)
    totals = F.array_sort(F.collect_list(F.struct(F.floor(F.col("_m") / 12).alias("year"), "total")))
    years = series.groupBy(*SERIES, (F.col("_m") % 12).alias("_month")).agg(totals.alias("_years"))
    later = lambda a: F.filter("_years", lambda b: b.year > a.year)
    change = lambda a: F.transform(later(a), lambda b: (b.total - a.total) / (b.year - a.year))
    pairs = years.select(*SERIES, F.flatten(F.transform("_years", change)).alias("_pairs"))
    whole = pairs.groupBy(*SERIES).agg(F.flatten(F.collect_list("_pairs")).alias("_pairs")).where(F.size("_pairs") > 0)
    count = lambda test: F.size(F.filter("_pairs", test)).cast("long")
    return whole.select(
        *SERIES, count(lambda x: x > 0).alias("rises"), count(lambda x: x < 0).alias("falls"),
        F.size("_pairs").alias("_all"), _median(F.col("_pairs")).alias("yearly_change"),
    ).select(*SERIES, "rises", "falls", ((F.col("rises") - F.col("falls")) / F.col("_all")).alias("trend"), "yearly_change")


def hotspot_codes(counts: DataFrame) -> DataFrame:
    """For each area, the fewest codes that together hold at least half of its occurrences.

    Codes stand by falling total, then by text; those without a positive total
    count for nothing.  ``share`` is the part of the area's sum that a code and
    those before it hold.  A missing area is a group of its own.
    """
    totals = counts.groupBy("area", "code").agg(F.sum("occurrences").alias("total")).where("total > 0")
    area = Window.partitionBy("area")
    order = area.orderBy(F.desc("total"), "code")
    ranked = totals.select(
        "area", "code", F.row_number().over(order).alias("pos"), "total",
        F.sum("total").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("_run"),
        F.sum("total").over(area).alias("_sum"),
    )
    return ranked.where((F.col("_run") - F.col("total")) * 2 < F.col("_sum")).select(
        "area", "code", "pos", "total", (F.col("_run") / F.col("_sum")).alias("share")
    )


def missing_months(parsed: DataFrame) -> DataFrame:
    """Runs of months without a count for a code that has one before and after.

    ``parsed`` holds the leniently parsed delivered rows.  A count of 0 is a count.
    """
    known = parsed.where("code is not null and occurrences is not null and year is not null and month between 1 and 12")
    months = known.select("code", _month_number().alias("_m")).distinct()
    following = F.lead("_m").over(Window.partitionBy("code").orderBy("_m"))
    gaps = months.withColumn("_next", following).where("_next > _m + 1")
    year = lambda m: F.floor(m / 12).cast("int")
    month = lambda m: (m % 12 + 1).cast("int")
    start, end = F.col("_m") + 1, F.col("_next") - 1
    return gaps.select(
        "code", year(start).alias("from_year"), month(start).alias("from_month"),
        year(end).alias("to_year"), month(end).alias("to_month"), (end - start + 1).cast("long").alias("months"),
    )


def _median(values: Column) -> Column:
    """Median of an array of numbers; the mean of the middle two where their number is even."""
    ordered, size = F.array_sort(values), F.size(values)
    middle = lambda i: F.get(ordered, F.floor(i).cast("int")).cast("double")
    return (middle((size - 1) / 2) + middle(size / 2)) / 2


def _guesses(history: Column) -> list[Column]:
    """Forecasts of a month from the same month in the years before, the steadiest first."""
    recent = F.slice(history, F.greatest(F.lit(1), F.size(history) - YEARS_BACK + 1), F.lit(YEARS_BACK))
    return [_median(history), _median(recent), F.element_at(history, -1).cast("double")]


def forecast_monthly_counts(counts: DataFrame) -> DataFrame:
    """A forecast for every month of the newest year, next to what was recorded.

    A month is forecast from the same month of earlier years: by their median,
    the median of the last three, or the last one.  Each series takes the way that
    would have served it best in the last three of the earlier years, by the sum
    of absolute errors.  Medians pass over single enormous counts.  Nothing is
    learned from the newest year.
    """
    totals = materialize(monthly_totals(counts))
    first, newest = totals.agg(F.min("year"), F.max("year")).first()
    if first is None or first == newest:
        return totals.where("false").select(*SERIES, "year", "month", F.lit(0.0).alias("forecast"), F.col("total").alias("actual"))
    earlier = totals.where(F.col("year") < newest)
    by_month = earlier.groupBy(*SERIES, "month").agg(F.map_from_entries(F.collect_list(F.struct("year", "total"))).alias("_years"))
    every = earlier.select(*SERIES).distinct().withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
    history = every.join(by_month, [*SERIES, "month"], "left").withColumn(
        "_history", F.transform(F.sequence(F.lit(first), F.lit(newest - 1)), lambda y: F.coalesce(F.get(F.array(F.col("_years")[y]), F.lit(0)), F.lit(0)))
    )
    guesses = history.withColumn("_guesses", F.array(*_guesses(F.col("_history"))))
    errors = [F.lit(0.0)] * len(_guesses(F.col("_history")))
    for back in range(1, min(YEARS_BACK, newest - first - 1) + 1):
        past = F.slice("_history", F.lit(1), F.size("_history") - back)
        happened = F.element_at("_history", -back)
        errors = [error + F.abs(guess - happened) for error, guess in zip(errors, _guesses(past))]
    for i, error in enumerate(errors):
        guesses = guesses.withColumn(f"_error{i}", error)
    best = guesses.groupBy(*SERIES).agg(
        F.array_min(F.array(*(F.struct(F.sum(f"_error{i}").alias("error"), F.lit(i).alias("way")) for i in range(len(errors)))))["way"].alias("_way")
    )
    actual = totals.where(F.col("year") == newest).select(*SERIES, "month", F.col("total").alias("actual"))
    return guesses.join(best, SERIES).join(actual, [*SERIES, "month"], "left").select(
        *SERIES, F.lit(newest).alias("year"), "month",
        F.greatest(F.lit(0.0), F.get("_guesses", F.col("_way"))).alias("forecast"),
        F.coalesce("actual", F.lit(0)).alias("actual"),
    )
