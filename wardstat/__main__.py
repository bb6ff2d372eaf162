"""Run one named query over a warehouse folder, or the four reports over plain CSV files.

    python -m wardstat ranked_totals /warehouse
    python -m wardstat top_daily_average_report /warehouse --output /reports/leaders --format csv
    python -m wardstat reports_from_csv_files /deliveries/2016 --output /reports/2016
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from wardstat.plans import catalog, jobs

CSV_REPORTS = "reports_from_csv_files"


def named_queries() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(catalog, inspect.isfunction)
        if fn.__module__ == catalog.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> None:
    queries = named_queries()
    parser = argparse.ArgumentParser(prog="wardstat", description=__doc__.splitlines()[0])
    parser.add_argument("query", choices=sorted([*queries, CSV_REPORTS]))
    parser.add_argument("tables_dir", help=f"folder holding <table>.parquet for each stored table; for {CSV_REPORTS}, a CSV file or a folder of them")
    parser.add_argument("--output", help="folder to write the result to; shown on screen when omitted")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--replace", action="store_true", help="replace an existing output folder")
    args = parser.parse_args(argv)
    if args.query == CSV_REPORTS and not args.output:
        parser.error(f"{CSV_REPORTS} needs --output")

    spark = SparkSession.builder.appName(f"wardstat-{args.query}").getOrCreate()
    if args.query == CSV_REPORTS:
        # Every report goes to a folder of its own below the output.
        jobs.reports_from_csv_files(spark, args.tables_dir, args.output).show(50, truncate=False)
        return
    result = queries[args.query](spark, args.tables_dir)
    if args.output:
        writer = result.write.mode("overwrite" if args.replace else "errorifexists")
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.format(args.format).save(args.output)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
