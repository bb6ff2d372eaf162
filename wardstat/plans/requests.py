"""Running a table of report requests against one count table.

Each request names one of the four reports and its parameters.  The count
table is aggregated once to one row per (category, year, area) and that small
aggregate is checkpointed; every request is answered from it, so the fact
table is scanned once however many requests there are.  Ranking requests meet
the aggregate on their category, top requests on the places up to their k.  A
request stays one row until it meets its results, and Spark decides by the size
of the request table how to join it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstat.functions.text import pair_label
from wardstat.operators.aggregates import ordered_concat
from wardstat.operators.ranking import name_asc, total_desc
from wardstat.session import materialize

RANKING_REPORTS = ["ranked_totals", "ranked_totals_all_groups"]
TOP_REPORTS = ["top_daily_average", "top_daily_average_report"]
REPORTS = RANKING_REPORTS + TOP_REPORTS

OUTPUT_COLUMNS = ["request_id", "pos", "year", "area", "total", "daily_avg", "leaders"]


def request_problems(requests: DataFrame) -> DataFrame:
    """Every request with the reason it cannot run, or NULL when it can."""
    report = F.col("report")
    ranking = report.isin(RANKING_REPORTS)
    top = report.isin(TOP_REPORTS)
    reason = (
        F.when(~report.isin(REPORTS) | report.isNull(), F.lit("unknown report"))
        .when(ranking & F.col("category").isNull(), F.lit("category is missing"))
        .when(ranking & F.col("min_year").isNull(), F.lit("min_year is missing"))
        .when(top & F.col("k").isNull(), F.lit("k is missing"))
        .when(top & (F.col("k") < 1), F.lit("k is below 1"))
        .when(top & F.col("days").isNull(), F.lit("days is missing"))
        .when(top & (F.col("days") < 1), F.lit("days is below 1"))
    )
    return requests.withColumn("problem", reason)


def rejected_requests(requests: DataFrame) -> DataFrame:
    """(request_id, report, problem) of the requests that give no rows."""
    return (
        request_problems(requests)
        .where(F.col("problem").isNotNull())
        .select("request_id", "report", "problem")
        .orderBy("request_id")
    )


def _numbered(df: DataFrame, order: list) -> DataFrame:
    window = Window.partitionBy("request_id").orderBy(*order)
    return df.withColumn("pos", F.row_number().over(window))


def _shape(df: DataFrame) -> DataFrame:
    present = set(df.columns)
    types = {
        "request_id": "bigint",
        "pos": "int",
        "year": "int",
        "area": "string",
        "total": "bigint",
        "daily_avg": "double",
        "leaders": "string",
    }
    return df.select(
        *[
            (F.col(c) if c in present else F.lit(None)).cast(types[c]).alias(c)
            for c in OUTPUT_COLUMNS
        ]
    )


def run_requested_reports(requests: DataFrame, counts: DataFrame) -> DataFrame:
    """All rows of all valid requests, tagged with the request id and the row's place.

    Ranking reports fill area and total, ``top_daily_average`` fills year,
    area and daily_avg, ``top_daily_average_report`` fills year and leaders.
    """
    valid = (
        request_problems(requests)
        .where(F.col("problem").isNull())
        .select("request_id", "report", F.col("category").alias("r_category"), "min_year", "k", "days")
    )
    # One pass over the fact table.  The aggregate is bounded by categories x
    # years x areas, not by the data; it is checkpointed to shared storage so every
    # request below reads it instead of the fact table.
    cube = materialize(
        counts.groupBy("category", "year", "area").agg(F.sum("occurrences").alias("cell"))
    )

    # Ranking reports: the cells of the request's category from its year on.
    ranking_requests = valid.where(F.col("report").isin(RANKING_REPORTS))
    matched = cube.join(
        ranking_requests,
        (cube["category"] == F.col("r_category")) & (cube["year"] >= F.col("min_year")),
    )
    matched_totals = matched.groupBy("request_id", "report", "area").agg(
        F.sum("cell").alias("total")
    )
    ranked = matched_totals.where(F.col("report") == "ranked_totals").select(
        "request_id", "area", "total"
    )
    # The all-areas version lists every area of the table for each request: its
    # output is exactly that product, joined with the matched totals.
    areas = cube.select("area").distinct()
    all_area_requests = ranking_requests.where(
        F.col("report") == "ranked_totals_all_groups"
    ).select("request_id")
    every_area = areas.crossJoin(all_area_requests)
    found = matched_totals.where(F.col("report") == "ranked_totals_all_groups").select(
        "request_id", F.col("area").alias("m_area"), F.col("total").alias("m_total")
    )
    all_groups = every_area.join(
        found,
        (every_area["request_id"] == found["request_id"]) & every_area["area"].eqNullSafe(found["m_area"]),
        "left",
    ).select(
        every_area["request_id"],
        "area",
        F.coalesce(F.col("m_total"), F.lit(0).cast("bigint")).alias("total"),
    )
    ranking_rows = _numbered(ranked.unionByName(all_groups), [total_desc(), name_asc()])

    # Top reports.  Places are computed once per year; a request takes those up to its k.
    yearly = (
        cube.groupBy("year", "area")
        .agg(F.sum("cell").alias("total"))
        .where(F.col("total").isNotNull())
    )
    by_year = Window.partitionBy("year").orderBy(total_desc())
    by_year_named = Window.partitionBy("year").orderBy(total_desc(), name_asc())
    placed = yearly.select(
        "year",
        "area",
        "total",
        F.rank().over(by_year).alias("place"),
        F.row_number().over(by_year_named).alias("slot"),
    )
    daily = F.col("total").cast("double") / F.col("days").cast("double")

    average_requests = valid.where(F.col("report") == "top_daily_average")
    averages = _numbered(
        placed.join(average_requests, placed["place"] <= average_requests["k"]).select(
            "request_id", "year", "area", "place", daily.alias("daily_avg")
        ),
        [F.col("year").asc_nulls_last(), F.col("place"), name_asc()],
    )

    report_requests = valid.where(F.col("report") == "top_daily_average_report")
    report_pairs = placed.join(report_requests, placed["slot"] <= report_requests["k"])
    report_lines = ordered_concat(
        report_pairs, ["request_id", "year"], pair_label(F.col("area"), daily), F.col("slot")
    ).withColumnRenamed("text", "leaders")
    report_rows = _numbered(report_lines, [F.col("year").asc_nulls_last()])

    combined = (
        _shape(ranking_rows).unionByName(_shape(averages)).unionByName(_shape(report_rows))
    )
    return combined.orderBy("request_id", "pos")
