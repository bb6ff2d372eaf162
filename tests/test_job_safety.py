"""Jobs lose no delivered file, leave no old report behind and hide no error."""

from __future__ import annotations

import os

import pytest

from wardstat.plans import catalog, jobs
from wardstat.schema import LINE_SCHEMA
from wardstat.sources.lines import breaks_strict_rules, lines_of_files, parse_lenient
from wardstat.streaming import ingest

GOOD = "R1,Alder,Robbery,Personal,4,2014,1"


def _lines(spark, *texts):
    return spark.createDataFrame([("f.csv", i, t) for i, t in enumerate(texts, 1)], "file_name string, line_no long, line string")


def _land(spark, landing, name, age_days):
    rows = [(name, 1, None, GOOD)]
    part = f"{landing}-{name}"
    spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.parquet(part)
    source = next(f for f in os.listdir(part) if f.endswith(".parquet"))
    os.makedirs(landing, exist_ok=True)
    target = os.path.join(landing, f"{name}.parquet")
    os.rename(os.path.join(part, source), target)
    moment = 1_700_000_000 - age_days * 86_400
    os.utime(target, (moment, moment))


def test_files_older_than_loaded_ones_are_still_loaded(spark, scratch):
    landing = f"{scratch}/landing"
    for name, age in (("new", 0), ("month_old", 31)):
        _land(spark, landing, name, age)
        table = ingest.load_new_files(spark, landing, f"{scratch}/table", f"{scratch}/checkpoint")
    assert {r["file_name"] for r in table.collect()} == {"new", "month_old"}


@pytest.mark.parametrize("job", [jobs.crime_ranking_all_areas_job, jobs.yearly_top_areas_report_job])
def test_failed_strict_job_leaves_no_old_report(spark, scratch, job):
    out = f"{scratch}/report"
    assert job(_lines(spark, GOOD), out).count() == 1
    with pytest.raises(Exception) as failure:
        job(_lines(spark, GOOD, "R1,Alder,Robbery,Personal,x,2014,1"), out)
    assert breaks_strict_rules(failure.value)
    assert [f for f in os.listdir(out) if not f.startswith(".")] == []


def test_other_errors_are_not_taken_for_bad_lines(spark, scratch):
    def broken(target):
        raise OSError("no space left")

    with pytest.raises(OSError):
        catalog._delivered_or_nothing(spark, broken, scratch, [("total", "bigint")])


def test_floating_measure_takes_decimal_numbers_only(spark):
    values = ["NaN", "Infinity", "5d", "0x1p3", "1.5", " 2"]
    lines = _lines(spark, *(f"R1,Alder,Robbery,Personal,{v},2014,1" for v in values))
    rows = parse_lenient(lines, floating_measure=True).orderBy("line_no").collect()
    assert [r["occurrences"] for r in rows] == [None] * 4 + [1.5, 2.0]


def test_counts_without_a_year_survive_a_revision_without_a_year(spark, scratch):
    counts = "code string, area string, category string, subcategory string, occurrences long, year int, month int"
    jobs.store_counts(spark.createDataFrame([("R1", "A", "C", "S", 3, None, 1)], counts), f"{scratch}/table")
    revision = spark.createDataFrame(
        [(1, "R2", "A", "C", "S", None, 1, 9, None)],
        "revision_id long, code string, area string, category string, subcategory string, year int, month int,"
        " occurrences long, revised_at timestamp",
    )
    table = jobs.upsert_revisions(spark, f"{scratch}/table", revision)
    assert sorted(r["occurrences"] for r in table.collect()) == [3, 9]


def test_jobs_run_on_plain_csv_files(spark, scratch):
    os.makedirs(f"{scratch}/in")
    for name, count in (("a.csv", 1), ("b.csv", 2)):
        with open(f"{scratch}/in/{name}", "w") as file:
            file.write(f"{GOOD}\r\n" * count)
    lines = lines_of_files(spark, f"{scratch}/in")
    assert {os.path.basename(r["file_name"]) for r in lines.collect()} == {"a.csv", "b.csv"}
    assert [tuple(r) for r in jobs.crime_ranking_csv_job(lines, f"{scratch}/out").collect()] == [("Alder", 12)]
