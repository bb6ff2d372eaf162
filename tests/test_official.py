"""The official table, yearly files, table versions and reports on plain files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from wardstat.__main__ import main
from wardstat.plans import jobs, monitoring, official
from wardstat.schema import GRAIN, LINE_SCHEMA
from wardstat.session import read_table
from wardstat.sources import versions
from wardstat.streaming import ingest
from tests.fixtures import counts


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture
def delivered(spark):
    return read_table(spark, data_dir("odd"), "incident_lines"), read_table(spark, data_dir("odd"), "count_revisions")


def test_official_counts_equal_a_merge_by_hand(spark, delivered, scratch):
    lines, revisions = delivered
    found = {tuple(r[:5]): tuple(r[5:]) for r in official.official_counts_job(lines, revisions, scratch).collect()}
    copies = {r["file_name"] for r in jobs.read_csv(spark, f"{scratch}/copies", "file_name string").collect()}
    parsed = [r for r in official.parse_lenient(lines).collect() if r["file_name"] not in copies]
    expected, areas = {}, {}
    for r in parsed:
        if None not in [r[c] for c in [*GRAIN, "occurrences"]]:
            grain = tuple(r[c] for c in GRAIN)
            expected[grain] = (expected.get(grain, (0,))[0] + r["occurrences"], False)
            areas.setdefault(r["code"], set()).add(r["area"])
    for r in sorted(revisions.collect(), key=lambda r: (r["revised_at"], r["revision_id"])):
        expected[tuple(r[c] for c in GRAIN)] = (r["occurrences"], True)
        areas.setdefault(r["code"], set()).add(r["area"])
    least = lambda code: min((a for a in areas[code] if a is not None), default=None)
    assert found == {grain: (least(grain[0]), *value) for grain, value in expected.items()}


def test_delivering_a_copy_again_changes_nothing(spark, delivered, scratch):
    lines, revisions = delivered
    before = _rows(official.official_counts_job(lines, revisions, scratch))
    name = lines.agg(F.min("file_name")).first()[0]
    copy = lines.where(F.col("file_name") == name).withColumn("file_name", F.lit("incoming/copy.csv")).withColumn(
        "file_modified", F.lit("2030-01-01").cast("timestamp_ntz")
    )
    again = official.official_counts_job(lines.unionByName(copy), revisions, scratch)
    assert _rows(again) == before
    assert versions.listed_files(spark, f"{scratch}/counts")[0] == 2


def test_yearly_files_hold_the_official_counts(spark, delivered, scratch):
    table = official.official_counts_job(*delivered, f"{scratch}/official")
    wide = official.publish_yearly_tables(table, f"{scratch}/published")
    months = F.inline(F.array(*(F.struct(F.lit(i).alias("month"), F.col(m).alias("n")) for i, m in enumerate(official.MONTHS, 1))))
    long = wide.select("code", "category", "subcategory", "year", months).where("n is not null")
    kept = table.where("month between 1 and 12 and occurrences is not null")
    assert _rows(long) == _rows(kept.select("code", "category", "subcategory", "year", "month", "occurrences"))
    assert wide.agg(F.sum("total")).first() == kept.agg(F.sum("occurrences")).first()


def test_equal_extracts_have_no_differences(spark, delivered, scratch):
    table = official.official_counts_job(*delivered, f"{scratch}/official")
    quoted = F.to_csv(F.struct("code", "area", "category", "subcategory", "occurrences", "year", "month"))
    published = table.where("occurrences is not null").select(F.lit("a.csv").alias("file_name"), F.lit(1).alias("line_no"), quoted.alias("line"))
    assert official.reconcile_published_counts(table, published, f"{scratch}/out").count() == 0
    # Made-up extra count for a code that was never delivered.
    extra = spark.createDataFrame([("a.csv", 2, "NEW,Alder, ROBBERY ,x,0,2014,")], published.schema)
    found = official.reconcile_published_counts(table, published.unionByName(extra), f"{scratch}/out")
    assert _rows(found) == [("NEW", "robbery", 2014, None, 0, 0)]


def test_a_version_takes_over_only_when_published(spark, scratch):
    table = f"{scratch}/my table"
    first, second = (counts(spark, [("A", "x", "c", "s", n, y, 1) for y in (None, 2014)]) for n in (1, 2))
    jobs.store_counts(first, table)
    # A run that stops here has written new files but no version.
    written = versions.write_years(second, table)
    assert _rows(versions.read_current(spark, table, first.schema)) == _rows(first)
    versions.publish(spark, table, 2, written)
    assert _rows(versions.read_current(spark, table, first.schema)) == _rows(second)


def test_a_table_of_many_years_has_a_file_for_each(spark, scratch):
    years = range(2000, 2000 + versions.OPEN_YEARS + 6)
    # Made-up counts in turns of the years, so that no year's rows stand together.
    rows = [("A", "x", "c", "s", i, y, 1) for i in range(3) for y in years]
    setting = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    written = versions.write_years(counts(spark, rows).coalesce(1), f"{scratch}/table")
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == setting
    assert {year for year, _, _ in written} == set(years)
    for year, file, _ in written[::7]:
        assert {r["year"] for r in spark.read.parquet(file).collect()} == {year}
    assert _rows(versions.read_files(spark, [file for _, file, _ in written], counts(spark, rows).schema)) == sorted(rows, key=repr)


def test_delivered_lines_are_parsed_once(spark, delivered, scratch, monkeypatch):
    plans = []
    merge = official.merged_counts
    monkeypatch.setattr(official, "merged_counts", lambda rows, revisions: plans.append(rows) or merge(rows, revisions))
    official.official_counts_job(*delivered, scratch)
    assert "from_csv" not in plans[0]._jdf.queryExecution().optimizedPlan().toString()


def test_rows_are_dealt_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(official, "ROWS_PER_TASK", 10)
    # Made-up counts.
    rows = counts(spark, [("A", "x", "c", "s", i, 2014, i % 12 + 1) for i in range(95)])
    dealt = official._dealt(rows, ["month"])
    assert dealt.rdd.getNumPartitions() == 10
    assert _rows(dealt) == _rows(rows)


def test_compacting_keeps_every_row_and_loading_goes_on(spark, scratch):
    lines = read_table(spark, data_dir("odd"), "incident_lines").select(*(F.col(f.name).cast(f.dataType) for f in LINE_SCHEMA))
    landing, table, checkpoint = (f"{scratch}/{name}" for name in ("landing", "table", "checkpoint"))
    half = F.pmod(F.xxhash64("file_name"), F.lit(2))
    lines.where(half == 0).repartition(3, "file_name").write.parquet(landing)
    ingest.load_new_files(spark, landing, table, checkpoint, files_per_batch=1)
    compacted = versions.CompactedTable(spark, table, f"{scratch}/compacted")
    before = _rows(compacted.read())
    report = compacted.compact().collect()
    assert all(r["files_after"] == 1 for r in report) and any(r["files_before"] > 1 for r in report)
    assert sum(r["lines"] for r in report) == len(before)
    assert _rows(compacted.read()) == before
    lines.where(half == 1).repartition(2, "file_name").write.mode("append").parquet(landing)
    ingest.load_new_files(spark, landing, table, checkpoint)
    whole = _rows(ingest.read_ingested(spark, table))
    assert len(whole) > len(before)
    assert _rows(compacted.read().select(*ingest.TYPED_COLUMNS)) == whole
    compacted.compact()
    assert _rows(compacted.read().select(*ingest.TYPED_COLUMNS)) == whole


def _write(folder: str, files: dict[str, list[str]]) -> str:
    for name, lines in files.items():
        os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
        with open(f"{folder}/{name}", "w") as file:
            file.write("".join(f"{line}\n" for line in lines))
    return folder


def test_splitting_files_changes_no_report(spark, scratch):
    # Made-up lines.
    lines = [f"R{i},{'Alder Birch Cedar Elm'.split()[i % 4]},Robbery,Personal,{i % 5},{2012 + i % 3},{i % 12 + 1}" for i in range(60)]
    one = _write(f"{scratch}/one", {"all.csv": lines})
    many = _write(f"{scratch}/many", {"2014/a.csv": lines[:20], "2014/01/b.csv": lines[20:25], "c.csv": lines[25:]})
    reports = [_rows(jobs.reports_from_csv_files(spark, path, f"{scratch}/out{i}")) for i, path in enumerate((f"{one}/all.csv", many))]
    assert reports[0] == reports[1]
    assert {r[0] for r in reports[0]} == {
        "crime_ranking_csv_job", "crime_ranking_all_areas_job", "yearly_top_areas_csv_job", "yearly_top_areas_report_job",
    }
    bad = _write(f"{scratch}/bad", {"a.csv": [*lines, "broken"]})
    assert {r[0] for r in _rows(jobs.reports_from_csv_files(spark, bad, f"{scratch}/out2"))} == {"crime_ranking_csv_job", "yearly_top_areas_csv_job"}
    main(["reports_from_csv_files", many, "--output", f"{scratch}/out3"])
    assert len(os.listdir(f"{scratch}/out3")) == 4


def test_trends_compare_the_same_month_of_all_years(spark):
    rows = [("A", "Alder", "Theft", "x", n, y, 3) for n, y in ((1, 2012), (4, 2013), (4, 2014), (100, 2015))]
    found = monitoring.lasting_trends(counts(spark, rows)).collect()
    # April 2012 to February 2015 have 0: 3 pairs a month for 9 months and January and February, 6 for March.
    changes = sorted([3, 1.5, 33, 0, 48, 96] + [0] * 33)
    assert [tuple(r) for r in found] == [("Alder", "Theft", 5, 0, 5 / len(changes), changes[len(changes) // 2])]
