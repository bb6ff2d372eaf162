"""Report files read back unchanged: CSV folders, tab-separated lines, single files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from wardstat.operators.ranking import name_asc, total_desc
from wardstat.sources import files

# Made-up areas with the characters a writer could damage.
AREAS = [
    ("Alder Reach, North", 10),
    ('Quote "Q" Lane', 9),
    ("  Spaced  ", 8),
    ("", 7),
    (None, 6),
    ("St. Ebbe's Quay", 5),
    ("Brûlé Fields", None),
    ("Oak_Hill", 4),
]


@pytest.fixture
def totals(spark):
    return spark.createDataFrame(AREAS, "area STRING, total BIGINT")


def as_set(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_csv_round_trip(spark, totals, scratch):
    path = os.path.join(scratch, "csv")
    files.write_csv(totals, path)
    back = files.read_csv(spark, path, "area STRING, total BIGINT")
    assert as_set(back) == as_set(totals)


def test_csv_refuses_existing_folder(spark, totals, scratch):
    path = os.path.join(scratch, "csv")
    files.write_csv(totals, path)
    with pytest.raises(Exception):
        files.write_csv(totals, path)


def test_overwrite_leaves_only_second_write(spark, totals, scratch):
    path = os.path.join(scratch, "csv")
    files.write_csv(totals, path)
    second = totals.where(F.col("total") < 6)
    files.write_csv(second, path, replace=True)
    files.write_csv(second, path, replace=True)
    assert as_set(files.read_csv(spark, path, "area STRING, total BIGINT")) == as_set(second)


def test_tab_pairs_round_trip(spark, totals, scratch):
    path = os.path.join(scratch, "tsv")
    files.write_tab_lines(totals, path, ["area", "total"])
    back = files.read_tab_pairs(spark, path, "area", "total", "bigint")
    expected = [(a if a != "" else None, t) for a, t in AREAS]
    assert as_set(back) == sorted(expected, key=repr)


def test_single_file_in_order(spark, totals, scratch):
    path = os.path.join(scratch, "single")
    files.write_single_file(totals.repartition(4), path, ["total", "area"], [total_desc(), name_asc()])
    data = [f for f in os.listdir(path) if not f.startswith((".", "_"))]
    assert len(data) == 1
    with open(os.path.join(path, data[0]), encoding="utf-8") as fh:
        text = fh.read()
    expected_order = sorted(
        AREAS, key=lambda r: (r[1] is None, -(r[1] or 0), r[0] is None, r[0] or "")
    )
    expected = "".join(f"{'' if t is None else t}\t{'' if a is None else a}\n" for a, t in expected_order)
    assert text == expected
    whole = files.read_whole_files(spark, path).collect()
    assert [r.content for r in whole] == [expected]


def test_csv_parts_in_name_order_keep_report_order(spark, scratch):
    import csv

    # Made-up totals spread over many partitions, with ties broken by area.
    data = [(f"Area {i % 37:02d}", (i * 7919) % 101) for i in range(400)]
    df = spark.createDataFrame(data, "area STRING, total BIGINT").groupBy("area").sum("total")
    ranked = df.withColumnRenamed("sum(total)", "total").orderBy(total_desc(), name_asc())
    path = os.path.join(scratch, "ranked")
    # Keep several range partitions so the order has to hold across part files.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        files.write_csv(ranked, path)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    parts = sorted(f for f in os.listdir(path) if f.startswith("part-"))
    assert len(parts) > 1
    read_back = []
    for part in parts:
        with open(os.path.join(path, part), encoding="utf-8", newline="") as fh:
            read_back.extend((a, int(t)) for a, t in csv.reader(fh))
    assert read_back == [tuple(r) for r in ranked.collect()]
    assert read_back == sorted(read_back, key=lambda r: (-r[1], r[0]))
