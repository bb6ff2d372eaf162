"""Standardised names, unusual months, hotspots, gaps and forecasts on small made-up tables."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.fixtures import counts
from wardstat.operators.standardise import standardise_counts
from wardstat.plans import catalog, monitoring
from wardstat.session import read_table


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_standardising_twice_changes_nothing(spark):
    table = read_table(spark, data_dir("odd"), "incident_counts")
    once = standardise_counts(table)
    assert _rows(standardise_counts(once)) == _rows(once)
    assert once.count() == table.count()


def test_names_take_the_usual_spelling(spark):
    rows = [
        ("A", "Sæterby", "Robbery", "x", 1, 2014, 1), ("A", " SÆTERBY\n", "robbery", "x", 1, 2014, 1),
        ("A", "Sæterby", "ROBBERY", "X", 1, 2014, 1), ("A", None, " robbery", None, 1, 2014, 1),
        ("B", None, None, "x", None, None, None),
    ]
    names = [r[1:4] for r in map(tuple, standardise_counts(counts(spark, rows)).orderBy("code").collect())]
    assert sorted(names[:4], key=repr) == sorted([("Sæterby", "robbery", "x")] * 3 + [("Sæterby", "robbery", None)], key=repr)
    assert names[4] == (None, None, "x")


def test_case_folds_letters_outside_ascii(spark):
    rows = [(str(i), area, None, None, 1, 2014, 1) for i, area in enumerate(["Straße", "STRASSE", "STRAẞE", "Straße "])]
    assert {r["area"] for r in standardise_counts(counts(spark, rows)).collect()} == {"Straße"}


def test_exactly_three_deviations_are_usual(spark):
    # Eleven months of 0 and one of 12: mean 1, variance 11; six of 0 and six of 2: mean 1, deviation 1.
    base = [("A", "Alder", "Theft", "x", 2 * (m % 2), 2014, m) for m in range(1, 13)]
    for total, unusual in ((4, 0), (5, 1)):
        table = counts(spark, [*base, ("A", "Alder", "Theft", "x", total, 2015, 1)])
        found = monitoring.unusual_months(table).collect()
        assert len(found) == unusual
        if found:
            assert tuple(found[0]) == ("Alder", "Theft", 2015, 1, 5, 1.0)


def test_a_silent_month_after_equal_totals_is_unusual(spark):
    rows = [("A", "Alder", "Theft", "x", 7, 2014, m) for m in range(1, 13)] + [("B", "Birch", "Theft", "x", 1, 2015, 1)]
    found = monitoring.unusual_months(counts(spark, rows))
    assert _rows(found.select("area", "year", "month", "total", "expected")) == [
        ("Alder", 2015, 1, 0, 7.0), ("Birch", 2015, 1, 1, 0.0),
    ]
    assert monitoring.unusual_months(counts(spark, [])).count() == 0


def test_gaps_run_across_the_turn_of_a_year(spark):
    rows = [("A", "x", "c", "s", 0, 2014, 11), ("A", "x", "c", "s", 1, 2015, 3), ("A", "x", "c", "s", 1, 2015, 4),
            ("A", "x", "c", "s", None, 2015, 5), ("A", "x", "c", "s", 1, 2015, 6), ("B", "x", "c", "s", 1, 2015, 13)]
    found = monitoring.missing_months(counts(spark, rows))
    assert _rows(found) == [("A", 2014, 12, 2015, 2, 3), ("A", 2015, 5, 2015, 5, 1)]


@pytest.mark.parametrize("planted", [False, True])
def test_forecast_beats_the_same_month_last_year(spark, planted):
    table = standardise_counts(read_table(spark, data_dir("sf0.01"), "incident_counts"))
    if planted:
        # Made-up enormous counts in earlier years.
        rng = random.Random(1)
        some = table.select("code", "area", "category", "subcategory").limit(40).collect()
        table = table.unionByName(counts(spark, [(*r, 10**9, rng.randint(2010, 2015), rng.randint(1, 12)) for r in some]))
    found = monitoring.forecast_monthly_counts(table)
    newest = found.agg(F.max("year")).first()[0]
    before = monitoring.monthly_totals(table).where(F.col("year") == newest - 1).drop("year")
    errors = found.join(before, ["area", "category", "month"], "left").agg(
        F.sum(F.abs(F.col("forecast") - F.col("actual"))), F.sum(F.abs(F.coalesce("total", F.lit(0)) - F.col("actual"))),
        F.min("forecast"), F.count("forecast"), F.count("*"),
    ).first()
    assert errors[0] <= errors[1]
    assert errors[2] >= 0 and errors[3] == errors[4]


def test_newest_year_teaches_nothing(spark):
    rows = [("A", "Alder", "Theft", "x", m * y % 7, y, m) for y in range(2010, 2016) for m in range(1, 13)]
    changed = [(*r[:4], 10**6 if r[5] == 2015 else r[4], *r[5:]) for r in rows]
    plain, other = (monitoring.forecast_monthly_counts(counts(spark, r)).drop("actual") for r in (rows, changed))
    assert _rows(plain) == _rows(other)
    assert monitoring.forecast_monthly_counts(counts(spark, rows[:12])).count() == 0


def test_every_area_reaches_half_of_its_total(spark):
    rows = catalog.hotspot_codes(spark, data_dir("sf0.01")).collect()
    last = {}
    for row in sorted(rows, key=lambda r: r["pos"]):
        assert last.get(row["area"], 0) < 0.5
        last[row["area"]] = row["share"]
    assert min(last.values()) >= 0.5
