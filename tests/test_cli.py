"""The command-line entry point runs a named query and writes its result."""

from __future__ import annotations

import os

from tests.conftest import data_dir
from wardstat.__main__ import main, named_queries
from wardstat.plans import catalog


def test_writes_named_query(spark, scratch):
    out = os.path.join(scratch, "ranked")
    main(["ranked_totals", data_dir("sf0.001"), "--output", out, "--format", "parquet"])
    written = sorted((tuple(r) for r in spark.read.parquet(out).collect()), key=repr)
    expected = sorted((tuple(r) for r in catalog.ranked_totals(spark, data_dir("sf0.001")).collect()), key=repr)
    assert written == expected


def test_lists_every_catalog_query():
    assert {"ranked_totals", "top_daily_average_report", "run_requested_reports"} <= set(named_queries())
