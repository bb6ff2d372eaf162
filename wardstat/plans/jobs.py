"""Whole jobs over delivered lines: parse, report, write.

Lenient jobs read each line as CSV with the declared schema and write a
headerless CSV folder, refusing to overwrite an existing one.  Strict jobs cut
lines by position, fail the whole run on the first line that breaks the rules
and deliver one ordered tab-separated file, replacing a previous run's file.
``validate_lines`` is the quarantining alternative to failing: it writes good
lines typed and bad lines with a reason in a single pass.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstat.operators.ranking import name_asc, total_desc
from wardstat.operators.revisions import apply_revisions, mark_revised
from wardstat.plans import reports
from wardstat.schema import (
    DEFAULT_CATEGORY,
    DEFAULT_DAYS,
    DEFAULT_K,
    DEFAULT_MIN_YEAR,
    INCIDENT_COLUMNS,
    INCIDENT_SCHEMA,
)
from wardstat.sources import versions
from wardstat.sources.files import (
    read_csv,
    read_lines,
    read_tab_fields,
    write_csv,
    write_csv_single_file,
    write_single_file,
)
from wardstat.sources.lines import breaks_strict_rules, lines_of_files, parse_lenient, parse_strict, require_valid

log = logging.getLogger(__name__)

ACCEPTED = "accepted"

RANKING_SCHEMA = "area STRING, total BIGINT"
DAILY_AVERAGE_SCHEMA = "year INT, area STRING, daily_avg DOUBLE"


# Lenient jobs ---------------------------------------------------------------


def crime_ranking_csv_job(
    lines: DataFrame,
    output: str,
    category: str = DEFAULT_CATEGORY,
    min_year: int = DEFAULT_MIN_YEAR,
    replace: bool = False,
) -> DataFrame:
    """Rank areas by the total of ``category`` from ``min_year`` on; write headerless CSV.

    Returns the written folder read back, in ranking order.
    """
    parsed = parse_lenient(lines, skip_whitespace_only=True)
    write_csv(reports.ranked_totals(parsed, category, min_year), output, replace=replace)
    return read_csv(lines.sparkSession, output, RANKING_SCHEMA).orderBy(total_desc(), name_asc())


def yearly_top_areas_csv_job(
    lines: DataFrame,
    output: str,
    k: int = DEFAULT_K,
    days: int = DEFAULT_DAYS,
    replace: bool = False,
) -> DataFrame:
    """Each year's areas placed 1..k by total (ties kept) with their daily average; write CSV.

    The count is read as a double, so ``1.5`` and `` 2`` count rather than read as NULL.
    """
    parsed = parse_lenient(lines, floating_measure=True, skip_whitespace_only=True)
    write_csv(reports.top_daily_average(parsed, k, days), output, replace=replace)
    written = read_csv(lines.sparkSession, output, DAILY_AVERAGE_SCHEMA)
    return written.orderBy(F.col("year").asc_nulls_last(), F.col("daily_avg").desc(), name_asc())


# Strict jobs ----------------------------------------------------------------


def strict_rows(lines: DataFrame) -> DataFrame:
    """Positional rows of the delivered lines; evaluating them fails on any bad line."""
    return require_valid(parse_strict(lines)).select("area", "category", "occurrences", "year")


def clear_report(spark: SparkSession, output: str) -> None:
    """Replace what an earlier run delivered by an empty folder, without a success marker.

    A partitioned write of no rows makes no file.
    """
    nothing = spark.createDataFrame([], "value string, part int").write.mode("overwrite").partitionBy("part")
    nothing.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").text(output)


def all_areas_totals(
    rows: DataFrame, category: str = DEFAULT_CATEGORY, min_year: int = DEFAULT_MIN_YEAR
) -> DataFrame:
    return reports.ranked_totals_all_groups(rows, category, min_year)


def crime_ranking_all_areas_job(
    lines: DataFrame,
    output: str,
    category: str = DEFAULT_CATEGORY,
    min_year: int = DEFAULT_MIN_YEAR,
) -> DataFrame:
    """Totals of ``category`` from ``min_year`` for every area, as one ``total<TAB>area`` file.

    Any line that breaks the strict rules fails the run.  The output of a
    previous run is emptied first, so no old report outlives a failure.
    """
    clear_report(lines.sparkSession, output)
    report = all_areas_totals(strict_rows(lines), category, min_year)
    write_single_file(report, output, ["total", "area"], [total_desc(), name_asc()])
    return read_lines(lines.sparkSession, output)


def yearly_top_areas_report_job(
    lines: DataFrame, output: str, k: int = DEFAULT_K, days: int = DEFAULT_DAYS
) -> DataFrame:
    """Per year, the first k areas by daily average as one ``year<TAB>leaders`` file.

    Fails like the ranking job, and like it leaves no old report behind.
    """
    clear_report(lines.sparkSession, output)
    report = reports.top_daily_average_report(strict_rows(lines), k, days)
    write_single_file(report, output, ["year", "leaders"], [F.col("year").asc_nulls_last()])
    return read_lines(lines.sparkSession, output)


# Validation with quarantine -------------------------------------------------


def validate_lines(lines: DataFrame, output: str) -> DataFrame:
    """Write every delivered line once, partitioned by its outcome.

    ``outcome=accepted`` holds the typed rows (area, category, occurrences,
    year); every other ``outcome=<reason>`` folder is the quarantine of that
    reason with the file, line number and text.  One scan and one write serve
    both, and a rerun replaces the previous result.  Returns the written table.
    """
    strict = parse_strict(lines)
    outcome = F.coalesce(F.col("reason"), F.lit(ACCEPTED))
    accepted_only = F.col("valid")
    rows = strict.select(
        "file_name",
        "line_no",
        F.when(accepted_only, F.col("area")).alias("area"),
        F.when(accepted_only, F.col("category")).alias("category"),
        F.when(accepted_only, F.col("occurrences")).alias("occurrences"),
        F.when(accepted_only, F.col("year")).alias("year"),
        F.when(~accepted_only, F.col("line")).alias("line"),
        outcome.alias("outcome"),
    )
    rows.write.mode("overwrite").partitionBy("outcome").parquet(output)
    return lines.sparkSession.read.parquet(output)


def deliver_reason_counts(validated: DataFrame, output: str) -> None:
    """Write the number of lines per outcome as one CSV file, next to the quarantine."""
    write_csv_single_file(reason_counts(validated), output, [F.col("outcome")])


def accepted_rows(validated: DataFrame) -> DataFrame:
    """Typed rows of the accepted lines (partition-pruned read)."""
    return validated.where(F.col("outcome") == ACCEPTED).select(
        "file_name", "line_no", "area", "category", "occurrences", "year"
    )


def quarantined_lines(validated: DataFrame) -> DataFrame:
    """(file_name, line_no, reason, line) of every rejected line."""
    return validated.where(F.col("outcome") != ACCEPTED).select(
        "file_name", "line_no", F.col("outcome").alias("reason"), "line"
    )


def reason_counts(validated: DataFrame) -> DataFrame:
    """Number of lines per outcome; reads only the partition column."""
    return validated.groupBy("outcome").count().orderBy("outcome")


def all_areas_totals_from_valid_lines(
    lines: DataFrame,
    quarantine_root: str,
    category: str = DEFAULT_CATEGORY,
    min_year: int = DEFAULT_MIN_YEAR,
) -> DataFrame:
    """The all-areas ranking over accepted lines; bad lines are quarantined, not fatal."""
    accepted = accepted_rows(validate_lines(lines, quarantine_root))
    return reports.ranked_totals_all_groups(accepted, category, min_year)


def yearly_report_from_valid_lines(
    lines: DataFrame,
    quarantine_root: str,
    output: str | None = None,
    k: int = DEFAULT_K,
    days: int = DEFAULT_DAYS,
) -> DataFrame:
    """The one-line-per-year leaders report over accepted lines.

    With ``output`` the report is also delivered as one ``year<TAB>leaders`` file.
    """
    accepted = accepted_rows(validate_lines(lines, quarantine_root))
    report = reports.top_daily_average_report(accepted, k, days)
    if output is not None:
        write_single_file(report, output, ["year", "leaders"], [F.col("year").asc_nulls_last()])
    return report


# Refresh of all four reports -----------------------------------------------


def refresh_all_reports(spark: SparkSession, lines: DataFrame, output_root: str) -> DataFrame:
    """Run the four report jobs on the delivered lines and deliver each as one merged file.

    All outputs of an earlier run are emptied before any job starts, so a job
    that fails leaves no old report.  A failing job does not stop the others.
    Returns (job, status, lines) with the line count of each delivered file.
    The four jobs run concurrently; each writes only its own folder.
    """
    ranking_order = [total_desc(), name_asc()]
    average_order = [F.col("year").asc_nulls_last()]

    def ranking_csv() -> str:
        folder = f"{output_root}/crime_ranking_csv_job/parts"
        crime_ranking_csv_job(lines, folder, replace=True)
        merged = f"{output_root}/crime_ranking_csv_job/merged"
        write_csv_single_file(read_csv(spark, folder, RANKING_SCHEMA), merged, ranking_order)
        return merged

    def yearly_csv() -> str:
        folder = f"{output_root}/yearly_top_areas_csv_job/parts"
        yearly_top_areas_csv_job(lines, folder, replace=True)
        merged = f"{output_root}/yearly_top_areas_csv_job/merged"
        # Within a year the daily average orders the places; area breaks ties.
        order = average_order + [F.col("daily_avg").desc(), name_asc()]
        write_csv_single_file(read_csv(spark, folder, DAILY_AVERAGE_SCHEMA), merged, order)
        return merged

    def ranking_strict() -> str:
        out = f"{output_root}/crime_ranking_all_areas_job/merged"
        crime_ranking_all_areas_job(lines, out)
        return out

    def report_strict() -> str:
        out = f"{output_root}/yearly_top_areas_report_job/merged"
        yearly_top_areas_report_job(lines, out)
        return out

    jobs: list[tuple[str, Callable[[], str]]] = [
        ("crime_ranking_csv_job", ranking_csv),
        ("crime_ranking_all_areas_job", ranking_strict),
        ("yearly_top_areas_csv_job", yearly_csv),
        ("yearly_top_areas_report_job", report_strict),
    ]
    def attempt(name: str, run: Callable[[], str]) -> tuple[str, str, int | None]:
        try:
            delivered = run()
            return (name, "ok", read_lines(spark, delivered).count())
        except Exception as exc:  # a failed job is reported, the others still run
            log.warning("job %s failed: %s", name, str(exc).splitlines()[0] if str(exc) else exc)
            return (name, "failed", None)

    for name, _ in jobs:
        clear_report(spark, f"{output_root}/{name}/merged")
    # The jobs share nothing, so they are submitted together and Spark schedules
    # their stages side by side.
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = [pool.submit(attempt, name, run) for name, run in jobs]
        results = [f.result() for f in futures]
    return spark.createDataFrame(results, "job STRING, status STRING, lines BIGINT")


REPORTS_SCHEMA = "job string, pos int, year int, area string, total long, daily_avg double, leaders string"


def reports_from_csv_files(spark: SparkSession, path: str, output_root: str) -> DataFrame:
    """The four reports over plain CSV files: one file, or a folder with all its subfolders.

    Every job writes its report to a folder of its own below ``output_root``, which
    must be new to the two lenient jobs.  Returns all report rows with the name of
    the job and their place in its order; columns that a report lacks are null.  A
    strict job that meets an invalid line has no rows, the others still report.
    """
    lines = lines_of_files(spark, path)
    year = F.col("year").asc_nulls_last()

    def delivered(run: Callable[[DataFrame, str], DataFrame], target: str, fields: list[tuple[str, str]]) -> DataFrame:
        try:
            run(lines, target)
        except Exception as error:
            if not breaks_strict_rules(error):
                raise
            log.warning("a strict job delivered nothing: %s", str(error).splitlines()[0])
            return spark.createDataFrame([], ", ".join(f"{name} {kind}" for name, kind in fields))
        return read_tab_fields(spark, target, fields, empty_is_null=False)

    folder = lambda job: f"{output_root}/{job}"
    reports_in_order = {
        "crime_ranking_csv_job": (
            crime_ranking_csv_job(lines, folder("crime_ranking_csv_job")), [total_desc(), name_asc()]
        ),
        "crime_ranking_all_areas_job": (
            delivered(crime_ranking_all_areas_job, folder("crime_ranking_all_areas_job"), [("total", "bigint"), ("area", "string")]),
            [total_desc(), name_asc()],
        ),
        "yearly_top_areas_csv_job": (
            yearly_top_areas_csv_job(lines, folder("yearly_top_areas_csv_job")), [year, F.col("daily_avg").desc(), name_asc()]
        ),
        "yearly_top_areas_report_job": (
            delivered(yearly_top_areas_report_job, folder("yearly_top_areas_report_job"), [("year", "int"), ("leaders", "string")]),
            [year],
        ),
    }
    every = spark.createDataFrame([], REPORTS_SCHEMA)
    for job, (report, order) in reports_in_order.items():
        # A report has one row per area or year, few enough for one task.
        placed = report.select(F.lit(job).alias("job"), F.row_number().over(Window.orderBy(*order)).alias("pos"), "*")
        every = every.unionByName(placed, allowMissingColumns=True)
    return every


# Revisions merged into a stored count table ---------------------------------


def upsert_revisions(spark: SparkSession, table: str, revisions: DataFrame) -> DataFrame:
    """Merge the latest revisions into a count table that ``store_counts`` stored.

    Only the years that some revision names are merged and written to new files.
    One pass over them writes the rows that no revision names and sets the few
    others aside, to be merged next.  The new files replace the old ones in the
    table's next version, so a run that stops midway leaves the table as it was.
    Applying the same revisions again gives the same table.  Returns the table.
    """
    version, files = versions.listed_files(spark, table)
    # A revision without a year rewrites the rows without a year, so these come along.
    years = {r["year"] for r in revisions.select("year").distinct().collect()}
    touched = versions.read_files(spark, [file for year, file, _ in files if year in years], INCIDENT_SCHEMA)
    unrevised, rest = versions.write_years_and_rest(mark_revised(touched, revisions), "_revised", table)
    merged = apply_revisions(versions.read_files(spark, rest, INCIDENT_SCHEMA), revisions, split=False)
    written = unrevised + versions.write_years(merged, table)
    versions.publish(spark, table, version + 1, [entry for entry in files if entry[0] not in years] + written)
    return versions.read_current(spark, table, INCIDENT_SCHEMA)


def store_counts(counts: DataFrame, table: str) -> None:
    """Store a count table in files by year as the next version of ``table``."""
    version, _ = versions.listed_files(counts.sparkSession, table)
    versions.publish(counts.sparkSession, table, version + 1, versions.write_years(counts.select(*INCIDENT_COLUMNS), table))
