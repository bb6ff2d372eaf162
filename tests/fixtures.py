"""Small hand-made count tables with the cases the reports must get right."""

from __future__ import annotations

from wardstat.schema import INCIDENT_SCHEMA

# Made-up rows: a repeated row (Birch), equal totals (Alder and Birch), a matching
# zero (Elm), another category (Dale End), another case (Fern), a year below the
# bound (Grove), a tie at place 3 (2013), fewer than three areas (2012) and a leap
# year (2016).
GOLDEN_ROWS = [
    ("A01", "Alder", "Robbery", "Personal", 365, 2013, 1),
    ("A01", "Alder", "Robbery", "Business", 365, 2016, 2),
    ("A02", "Alder", "Burglary", "Dwelling", 730, 2013, 3),
    ("B01", "Birch", "Robbery", "Personal", 365, 2013, 4),
    ("B01", "Birch", "Robbery", "Personal", 365, 2013, 4),
    ("B01", "Birch", "Robbery", "Personal", 1460, 2012, 12),
    ("C01", "Cedar", "Robbery", "Personal", 365, 2013, 5),
    ("D01", "Dale End", "Burglary", "Dwelling", 365, 2013, 6),
    ("E01", "Elm", "Robbery", "Personal", 0, 2013, 7),
    ("F01", "Fern", "robbery", "Personal", 73, 2013, 8),
    ("G01", "Grove", "Robbery", "Personal", 100, 2012, 9),
]

# Made-up rows with NULLs in every nullable column and a total past 32 bits.
NULL_ROWS = [
    ("N01", None, "Robbery", "Personal", 5, 2014, 1),
    ("N02", None, "Robbery", "Personal", None, 2014, 2),
    ("N03", "Holm", "Robbery", "Personal", None, 2014, 3),
    ("N04", "Holm", None, "Personal", 9, 2014, 3),
    ("N05", "Ivy", "Robbery", "Personal", 2_000_000_000, None, 3),
    ("N06", "Juniper", "Robbery", "Personal", 2_000_000_000, 2015, 1),
    ("N07", "Juniper", "Robbery", "Personal", 2_000_000_000, 2015, 2),
    ("N08", "Juniper", "Robbery", "Personal", -2, 2015, 3),
]


def counts(spark, rows):
    return spark.createDataFrame(rows, INCIDENT_SCHEMA)
