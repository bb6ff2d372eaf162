"""Named queries over a warehouse folder of Parquet tables.

Every function takes the Spark session and the folder holding the stored
tables (``incident_counts``, ``incident_lines``, ``count_revisions``,
``report_requests``, ``published_lines``), runs one report, operator or job over the whole tables
and returns the result as a DataFrame.  Jobs that write files write them under
the shared scratch folder of the session (``spark.checkpoint.dir``) and return
what they wrote, read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.functions.numbers import strict_integer
from wardstat.functions.text import composite_label, pair_label, split_field
from wardstat.operators import aggregates, filters, ranking, revisions, similar_codes, standardise
from wardstat.operators.aggregates import ordered_concat, per_day
from wardstat.operators.ranking import add_rank, name_asc, total_desc
from wardstat.operators.revisions import apply_revisions, audit_by_area, revision_audit
from wardstat.plans import deliveries, jobs, monitoring, official, reports
from wardstat.plans.requests import rejected_requests
from wardstat.plans.requests import run_requested_reports as answer_requests
from wardstat.schema import DEFAULT_CATEGORY, DEFAULT_DAYS, DEFAULT_K, DEFAULT_MIN_YEAR
from wardstat.session import fresh_dir, read_table
from wardstat.sources import files
from wardstat.sources.lines import DECIMAL_PATTERN, breaks_strict_rules, parse_lenient, parse_strict, without_line_end

log = logging.getLogger(__name__)


def _counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "incident_counts")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "incident_lines")


# The four reports -------------------------------------------------------------


def ranked_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Robbery totals per area from 2013 on, largest first, areas without a match dropped."""
    return reports.ranked_totals(_counts(spark, tables_dir))


def ranked_totals_all_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Robbery totals from 2013 on for every area (0 without a match), total first."""
    return reports.ranked_totals_all_groups(_counts(spark, tables_dir))


def top_daily_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each year's top three areas by total / 365, ties at place three kept."""
    return reports.top_daily_average(_counts(spark, tables_dir))


def top_daily_average_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each year's first three areas as one line of (area, average) pairs."""
    return reports.top_daily_average_report(_counts(spark, tables_dir))


def ranked_totals_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area totals and places from 2013 on for every category at once."""
    return reports.ranked_totals_per_category(_counts(spark, tables_dir))


def top_daily_average_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three areas by daily average per category and year, ties kept."""
    return reports.top_daily_average_per_category(_counts(spark, tables_dir))


def reconcile_ranking_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Areas on which the dropping and the all-areas rankings disagree."""
    return reports.reconcile_ranking_versions(_counts(spark, tables_dir))


def reconcile_top_area_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tied winners that the exact-k report leaves out."""
    return reports.reconcile_top_area_versions(_counts(spark, tables_dir))


def run_requested_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid stored report request answered over one scan of the counts."""
    requests = read_table(spark, tables_dir, "report_requests")
    rejected = fresh_dir(spark, "rejected_requests")
    files.write_csv(rejected_requests(requests), rejected)
    log.info("rejected requests with their problems: %s", rejected)
    return answer_requests(requests, _counts(spark, tables_dir))


# Revisions -----------------------------------------------------------------------


def upsert_count_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The count table with the latest revisions merged in place of the old one.

    The stored counts are first written as a table of versions under the scratch
    folder; the merge then rewrites only the years the revisions name.
    """
    table = fresh_dir(spark, "incident_counts_table")
    jobs.store_counts(_counts(spark, tables_dir), table)
    return jobs.upsert_revisions(spark, table, read_table(spark, tables_dir, "count_revisions"))


def _revised_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return apply_revisions(_counts(spark, tables_dir), read_table(spark, tables_dir, "count_revisions"))


def ranked_totals_after_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Robbery ranking over counts corrected by the latest revisions."""
    return reports.ranked_totals(_revised_counts(spark, tables_dir))


def top_daily_average_after_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each year's top three areas over counts corrected by the latest revisions."""
    return reports.top_daily_average(_revised_counts(spark, tables_dir))


def late_revision_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per revised grain, how far the latest revision moved the count and how late it came."""
    return revision_audit(_counts(spark, tables_dir), read_table(spark, tables_dir, "count_revisions"))


def revision_audit_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The revision audit summed per area, the areas whose counts moved most first."""
    return audit_by_area(late_revision_audit(spark, tables_dir))


def count_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each monthly count with the time for which it was valid."""
    return revisions.count_history(_counts(spark, tables_dir), read_table(spark, tables_dir, "count_revisions"))


# Clean names and what the counts show -----------------------------------------


def standardise_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The count table with one spelling per name and missing areas filled from the code."""
    return standardise.standardise_counts(_counts(spark, tables_dir))


def unusual_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months in which an area's count for a category lies far off the twelve before."""
    return monitoring.unusual_months(standardise_counts(spark, tables_dir))


def hotspot_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fewest small-area codes that hold half of each area's occurrences."""
    return monitoring.hotspot_codes(standardise_counts(spark, tables_dir))


def group_similar_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Small-area codes in eight groups by their mix of categories."""
    return similar_codes.group_similar_codes(standardise_counts(spark, tables_dir))


def forecast_monthly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A forecast for each area, category and month of the newest year, next to its count."""
    return monitoring.forecast_monthly_counts(standardise_counts(spark, tables_dir))


def lasting_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How steadily and how fast each area's count for a category rises or falls over the years."""
    return monitoring.lasting_trends(standardise_counts(spark, tables_dir))


def missing_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months without a delivered count for a code that has one before and after."""
    return monitoring.missing_months(parse_lenient(_lines(spark, tables_dir)))


# The official table --------------------------------------------------------------


def official_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The official count table: copies counted once, incomplete rows set aside, revisions applied."""
    counts_revised = read_table(spark, tables_dir, "count_revisions")
    return official.official_counts_job(_lines(spark, tables_dir), counts_revised, fresh_dir(spark, "official"))


def publish_yearly_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The official counts as yearly CSV files with a column per month."""
    return official.publish_yearly_tables(official_counts_job(spark, tables_dir), fresh_dir(spark, "published"))


def reconcile_published_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the published yearly extracts disagree with the official counts."""
    published = read_table(spark, tables_dir, "published_lines")
    return official.reconcile_published_counts(official_counts_job(spark, tables_dir), published, fresh_dir(spark, "reconciled"))


# Scans and sinks -------------------------------------------------------------


def scan_csv_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered lines read leniently as CSV into the seven typed columns."""
    return parse_lenient(_lines(spark, tables_dir))


def scan_text_delimited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered lines cut by position, with a flag for the strict rules."""
    return parse_strict(_lines(spark, tables_dir)).select(
        "file_name", "line_no", "area", "category", "occurrences", "year", "valid"
    )


def scan_tsv_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-area totals saved as ``area<TAB>total`` lines and read back typed."""
    target = fresh_dir(spark, "area_totals_tsv")
    files.write_tab_lines(aggregates.group_sum(_counts(spark, tables_dir), ["area"]), target, ["area", "total"])
    return files.read_tab_pairs(spark, target, "area", "total", "bigint")


def sink_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The area ranking written as a headerless CSV folder and read back."""
    target = fresh_dir(spark, "ranked_totals_csv")
    files.write_csv(reports.ranked_totals(_counts(spark, tables_dir)), target)
    return files.read_csv(spark, target, jobs.RANKING_SCHEMA)


def sink_tsv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The yearly leaders report written as ``year<TAB>leaders`` lines; the raw lines."""
    target = fresh_dir(spark, "leaders_tsv")
    report = reports.top_daily_average_report(_counts(spark, tables_dir))
    files.write_tab_lines(report, target, ["year", "leaders"])
    return files.read_lines(spark, target)


def sink_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All area totals, then the ranking written to the same folder; only the ranking remains."""
    counts = _counts(spark, tables_dir)
    target = fresh_dir(spark, "replaced_report")
    files.write_csv(aggregates.group_sum(counts, ["area"]), target)
    files.write_csv(reports.ranked_totals(counts), target, replace=True)
    return files.read_csv(spark, target, jobs.RANKING_SCHEMA)


def sink_single_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The all-areas ranking delivered as one ordered ``total<TAB>area`` file; its text."""
    target = fresh_dir(spark, "all_areas_single_file")
    report = reports.ranked_totals_all_groups(_counts(spark, tables_dir))
    files.write_single_file(report, target, ["total", "area"], [total_desc(), name_asc()])
    return files.read_whole_files(spark, target).select("content")


def cache_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top areas by daily average computed over a held copy of the count table.

    Only the columns the reports read are held; the copy is released once the
    report is checkpointed.
    """
    held = reports.reports_on_held_copy(
        _counts(spark, tables_dir),
        {"top_daily_average": reports.top_daily_average},
        columns=["year", "area", "occurrences"],
    )
    return held["top_daily_average"]


# Projections, filters and measures -------------------------------------------------


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year, area and count of every row."""
    return _counts(spark, tables_dir).select("year", "area", "occurrences")


def project_rekey(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-area totals with the total first."""
    return aggregates.group_sum(_counts(spark, tables_dir), ["area"]).select("total", "area")


def filter_min_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows from 2013 on."""
    return filters.filter_min_year(_counts(spark, tables_dir), DEFAULT_MIN_YEAR)


def filter_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Robbery rows from 2013 on, category matched exactly."""
    return filters.filter_category(_counts(spark, tables_dir), DEFAULT_CATEGORY, DEFAULT_MIN_YEAR)


def filter_sql_expr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows satisfying the SQL predicate ``occurrences <= 3``."""
    return filters.filter_sql(_counts(spark, tables_dir), "occurrences <= 3")


def conditional_measure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row's count where it is a Robbery from 2013 on, else 0."""
    return filters.conditional_measure(_counts(spark, tables_dir), DEFAULT_CATEGORY, DEFAULT_MIN_YEAR)


def divide_by_constant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row's count divided by 365."""
    counts = _counts(spark, tables_dir)
    return counts.select("area", "year", per_day(F.col("occurrences"), DEFAULT_DAYS).alias("per_day"))


# Aggregates -------------------------------------------------------------------------


def group_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total count per area."""
    return aggregates.group_sum(_counts(spark, tables_dir), ["area"])


def group_sum_multi_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total count per year and area."""
    return aggregates.group_sum(_counts(spark, tables_dir), ["year", "area"])


def group_sum_conditional(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Robbery totals from 2013 on per area, every area kept."""
    predicate = filters.category_from_year(DEFAULT_CATEGORY, DEFAULT_MIN_YEAR)
    return aggregates.group_sum_conditional(_counts(spark, tables_dir), "area", predicate)


def group_daily_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total count / 365 per year and area."""
    return aggregates.group_daily_average(_counts(spark, tables_dir), ["year", "area"], DEFAULT_DAYS)


def group_ordered_concat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names of each year's first three areas, in place order."""
    leaders = reports.report_leaders(_counts(spark, tables_dir), DEFAULT_K)
    names = ordered_concat(leaders, ["year"], F.coalesce(F.col("area"), F.lit("null")), F.col("place"))
    return names.select("year", F.col("text").alias("areas"))


def format_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each yearly area average rendered as ``(area, average)`` in 32-bit float text."""
    averages = aggregates.group_daily_average(_counts(spark, tables_dir), ["year", "area"], DEFAULT_DAYS)
    present = averages.where(F.col("daily_avg").isNotNull())
    return present.select("year", "area", pair_label(F.col("area"), F.col("daily_avg")).alias("label"))


# Windows, sorts and top k -------------------------------------------------------------


def _yearly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.group_sum(_counts(spark, tables_dir), ["year", "area"])


def window_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly area totals with their competition rank within the year."""
    return add_rank(_yearly_totals(spark, tables_dir), ["year"], [total_desc()], name="pos")


def sort_desc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-area totals, largest first, ties by area."""
    return aggregates.group_sum(_counts(spark, tables_dir), ["area"]).orderBy(total_desc(), name_asc())


def sort_multi_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked yearly totals ordered by year, place and area."""
    ranked = window_rank(spark, tables_dir)
    ordered = ranked.orderBy(F.col("year").asc_nulls_last(), F.col("pos"), name_asc())
    return ordered.select("year", "pos", "area")


def top_k_with_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Areas placed 1..3 per year by total, ties at place three kept."""
    totals = _yearly_totals(spark, tables_dir).where(F.col("total").isNotNull())
    return ranking.top_k_with_ties(totals, ["year"], "total", DEFAULT_K).select("year", "area", "total")


def top_k_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first three areas per year by total, ties broken by area."""
    totals = _yearly_totals(spark, tables_dir).where(F.col("total").isNotNull())
    return ranking.top_k_exact(totals, ["year"], "total", "area", DEFAULT_K).select("year", "area", "total")


# Scalar functions --------------------------------------------------------------------


def string_split_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct area with its first two underscore-separated parts."""
    areas = _counts(spark, tables_dir).select("area").distinct()
    return areas.select(
        "area",
        split_field(F.col("area"), "_", 0).alias("prefix"),
        split_field(F.col("area"), "_", 1).alias("suffix"),
    )


def string_concat_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct (area, year) with the label ``area_year``."""
    pairs = _counts(spark, tables_dir).select("area", "year").distinct()
    return pairs.select("area", "year", composite_label(F.col("area"), F.col("year")).alias("label"))


# A plain decimal number: digits with an optional point and exponent.


def cast_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The count field of each delivered line parsed as a 32-bit integer and as a 32-bit float."""
    fields = F.split(without_line_end(F.col("line")), ",", -1)
    staged = _lines(spark, tables_dir).where(F.size(fields) >= 5).select(
        "file_name", "line_no", F.get(fields, 4).alias("field")
    )
    trimmed = F.trim(F.col("field"))
    return staged.select(
        "file_name",
        "line_no",
        "field",
        strict_integer(F.col("field"), 32, trim_spaces=True).alias("as_int"),
        F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("float")).cast("float").alias("as_float"),
    )


# Validation and whole jobs over delivered lines -------------------------------------


def validate_incident_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that break the strict rules, with the first reason; good lines are written typed.

    The number of lines per reason is delivered as a CSV file beside them.
    """
    output = fresh_dir(spark, "validated_lines")
    validated = jobs.validate_lines(_lines(spark, tables_dir), output)
    jobs.deliver_reason_counts(validated, f"{output}-counts")
    log.info("line counts per reason: %s-counts", output)
    return jobs.quarantined_lines(validated)


def all_areas_totals_from_valid_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-areas Robbery totals over the lines that pass the strict rules."""
    return jobs.all_areas_totals_from_valid_lines(
        _lines(spark, tables_dir), fresh_dir(spark, "validated_lines")
    )


def yearly_report_from_valid_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The yearly leaders report over the lines that pass the strict rules."""
    return jobs.yearly_report_from_valid_lines(
        _lines(spark, tables_dir),
        fresh_dir(spark, "validated_lines"),
        output=fresh_dir(spark, "yearly_report_from_valid_lines"),
    )


def crime_ranking_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lenient ranking job: lines to a headerless CSV folder, read back."""
    return jobs.crime_ranking_csv_job(_lines(spark, tables_dir), fresh_dir(spark, "crime_ranking_csv"))


def yearly_top_areas_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lenient daily-average job: lines to a headerless CSV folder, read back."""
    return jobs.yearly_top_areas_csv_job(_lines(spark, tables_dir), fresh_dir(spark, "yearly_top_areas_csv"))


def _delivered_or_nothing(spark: SparkSession, run, target: str, fields) -> DataFrame:
    """What a strict job delivered: its file read back, or no rows when the run failed."""
    schema = ", ".join(f"{name} {data_type}" for name, data_type in fields)
    try:
        run(target)
    except Exception as exc:
        if not breaks_strict_rules(exc):
            raise
        # The failure is the job's answer: nothing is delivered.
        log.warning("strict job delivered nothing: %s", str(exc).splitlines()[0] if str(exc) else exc)
        return spark.createDataFrame([], schema)
    return files.read_tab_fields(spark, target, fields, empty_is_null=False)


def crime_ranking_all_areas_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict all-areas ranking job delivering one ``total<TAB>area`` file.

    Any line that breaks the strict rules fails the run, which then delivers
    nothing, so the result is empty.
    """
    lines = _lines(spark, tables_dir)
    return _delivered_or_nothing(
        spark,
        lambda target: jobs.crime_ranking_all_areas_job(lines, target),
        fresh_dir(spark, "crime_ranking_all_areas"),
        [("total", "bigint"), ("area", "string")],
    )


def yearly_top_areas_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict leaders report job delivering one ``year<TAB>leaders`` file; empty when the run fails."""
    lines = _lines(spark, tables_dir)
    return _delivered_or_nothing(
        spark,
        lambda target: jobs.yearly_top_areas_report_job(lines, target),
        fresh_dir(spark, "yearly_top_areas_report"),
        [("year", "int"), ("leaders", "string")],
    )


def refresh_all_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four report jobs over the delivered lines; one status row per job."""
    return jobs.refresh_all_reports(spark, _lines(spark, tables_dir), fresh_dir(spark, "reports"))


# Delivery quality ------------------------------------------------------------------


def resent_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered files that repeat an earlier file line for line, with the file they copy."""
    return deliveries.resent_files(_lines(spark, tables_dir))


def late_rows_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file, how many rows report months before the file's own period."""
    return deliveries.late_rows_by_file(_lines(spark, tables_dir))
