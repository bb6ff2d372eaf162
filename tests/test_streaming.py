"""Streaming ingest and live reports: files land in two waves with a restart between."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from wardstat.plans import reports
from wardstat.schema import LINE_SCHEMA
from wardstat.sources.lines import parse_lenient
from wardstat.streaming import ingest, live

# Made-up delivered files: (name, arrival, lines).  The third reports an earlier
# period (a late row), and the last is a re-sent copy of the first.
FILES = [
    ("incoming/2013/01/batch-1.csv", dt.datetime(2013, 2, 3), [
        "A,Alder,Robbery,P,5,2013,1", "B,Birch,Robbery,P,2,2013,1", "", "C,Cedar,Burglary,D,7,2013,1",
    ]),
    ("incoming/2013/02/batch-2.csv", dt.datetime(2013, 3, 4), [
        "code,area,category,subcategory,occurrences,year,month", 'D,"Dale, End",Robbery,P,4,2013,2\r',
    ]),
    ("incoming/2014/01/batch-3.csv", dt.datetime(2014, 2, 1), [
        "A,Alder,Robbery,P,1,2012,11", "E,Elm,Robbery,P,abc,2014,1", "B,Birch,Robbery,P,3,2014,1",
    ]),
    ("incoming/2013/01/batch-1-resend.csv", dt.datetime(2014, 3, 1), [
        "A,Alder,Robbery,P,5,2013,1", "B,Birch,Robbery,P,2,2013,1", "", "C,Cedar,Burglary,D,7,2013,1",
    ]),
]


def land(landing: str, files) -> None:
    os.makedirs(landing, exist_ok=True)
    for name, arrived, lines in files:
        table = pa.table({
            "file_name": [name] * len(lines),
            "line_no": list(range(1, len(lines) + 1)),
            "file_modified": [arrived] * len(lines),
            "line": lines,
        })
        path = os.path.join(landing, name.replace("/", "__") + ".parquet")
        pq.write_table(table, path)
        os.utime(path, (arrived.timestamp(), arrived.timestamp()))


def all_lines(spark):
    rows = [(n, i + 1, t, text) for n, t, lines in FILES for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def as_set(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def run_waves(spark, scratch, start):
    landing = os.path.join(scratch, "landing")
    checkpoint = os.path.join(scratch, "checkpoint")
    for wave in (FILES[:2], FILES[2:]):
        land(landing, wave)
        query = start(ingest.delivered_lines(spark, landing, files_per_batch=1), checkpoint)
        query.awaitTermination()
        assert query.exception() is None


def test_ingest_exactly_once_across_restart(spark, scratch):
    table = os.path.join(scratch, "table")
    run_waves(spark, scratch, lambda s, cp: ingest.start_ingest(s, table, cp, available_now=True))
    expected = as_set(parse_lenient(all_lines(spark)))
    assert as_set(ingest.read_ingested(spark, table)) == expected
    # A rerun with nothing new adds nothing.
    again = ingest.load_new_files(spark, os.path.join(scratch, "landing"), table, os.path.join(scratch, "checkpoint"))
    assert as_set(again) == expected
    assert {r.file_name for r in ingest.loaded_files(spark, table).collect()} == {f[0] for f in FILES}


def test_live_ranking_and_report(spark, scratch):
    ranked_out = os.path.join(scratch, "ranked")
    run_waves(
        spark,
        os.path.join(scratch, "a"),
        lambda s, cp: live.start_ranked_totals(s, ranked_out, cp, "Robbery", 2013, available_now=True),
    )
    parsed = parse_lenient(all_lines(spark))
    assert as_set(live.read_published(spark, ranked_out)) == as_set(reports.ranked_totals(parsed, "Robbery", 2013))

    report_out = os.path.join(scratch, "report")
    run_waves(
        spark,
        os.path.join(scratch, "b"),
        lambda s, cp: live.start_yearly_report(s, report_out, cp, available_now=True),
    )
    assert as_set(live.read_published(spark, report_out)) == as_set(reports.top_daily_average_report(parsed))

    all_out = os.path.join(scratch, "all")
    run_waves(
        spark,
        os.path.join(scratch, "c"),
        lambda s, cp: live.start_all_areas_totals(s, all_out, cp, "Robbery", 2013, available_now=True),
    )
    assert as_set(live.read_published(spark, all_out)) == as_set(reports.ranked_totals_all_groups(parsed, "Robbery", 2013))


def test_reader_takes_the_latest_complete_slot(spark, scratch):
    out = os.path.join(scratch, "published")
    schema = "area STRING, total BIGINT"
    live.publish(spark.createDataFrame([("Alder", 1), ("Birch", 2)], schema), out, 0)
    live.publish(spark.createDataFrame([("Alder", 3)], schema), out, 1)
    assert as_set(live.read_published(spark, out)) == [("Alder", 3)]

    # A slot caught mid-write: batch 2 states three rows but only one is there yet.
    partial = spark.createDataFrame(
        [("Cedar", 9, 2, 3, False), (None, None, 2, 3, True)],
        schema + ", _batch_id BIGINT, _batch_rows BIGINT, _marker BOOLEAN",
    )
    partial.write.mode("overwrite").parquet(os.path.join(out, "slot=0"))
    assert as_set(live.read_published(spark, out)) == [("Alder", 3)]

    # An empty report replaces the previous one rather than leaving it visible.
    live.publish(spark.createDataFrame([], schema), out, 2)
    assert as_set(live.read_published(spark, out)) == []
    # Publishing a batch again gives the same report.
    live.publish(spark.createDataFrame([], schema), out, 2)
    assert as_set(live.read_published(spark, out)) == []
