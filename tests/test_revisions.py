"""Merging revisions, checked against a plain Python merge of the same rows."""

from __future__ import annotations

import datetime as dt

from tests.fixtures import counts
from wardstat.operators.revisions import apply_revisions

REVISION_SCHEMA = (
    "revision_id BIGINT, code STRING, area STRING, category STRING, subcategory STRING, "
    "year INT, month INT, occurrences BIGINT, revised_at TIMESTAMP_NTZ"
)
T0 = dt.datetime(2015, 1, 1)

# Made-up counts: a grain repeated twice, a grain with a NULL column, an unrevised grain.
COUNTS = [
    ("R1", "Alder", "Robbery", "Personal", 3, 2014, 1),
    ("R1", "Alder", "Robbery", "Personal", 4, 2014, 1),
    ("R2", "Birch", "Robbery", "Personal", 5, 2014, 2),
    ("R3", "Cedar", "Burglary", "Dwelling", 6, 2014, None),
    ("R4", "Dale", "Drugs", "Supply", 7, 2014, 3),
]
# Made-up revisions: out of order, a shared timestamp, an exact re-send, a withdrawn
# count, and a grain absent from the counts.
REVISIONS = [
    (10, "R1", "Alder", "Robbery", "Personal", 2014, 1, 9, T0 + dt.timedelta(days=2)),
    (11, "R1", "Alder", "Robbery", "Personal", 2014, 1, 8, T0 + dt.timedelta(days=1)),
    (12, "R2", None, "Robbery", "Personal", 2014, 2, 1, T0),
    (13, "R2", "Birch", "Robbery", "Personal", 2014, 2, 2, T0),
    (13, "R2", "Birch", "Robbery", "Personal", 2014, 2, 2, T0),
    (14, "R5", "Elm", "Robbery", "Personal", 2014, 4, None, T0),
    (15, "R3", "Cedar", "Burglary", "Dwelling", 2014, 5, 1, T0),
]


def python_merge(rows, revisions):
    def grain(r):
        return (r[0], r[2], r[3], r[5], r[6])

    latest = {}
    for rev in set(revisions):
        key = (rev[1], rev[3], rev[4], rev[5], rev[6])
        if key not in latest or (rev[8], rev[0]) > (latest[key][8], latest[key][0]):
            latest[key] = rev
    kept = [r for r in rows if grain(r) not in latest or any(v is None for v in grain(r))]
    added = [(v[1], v[2], v[3], v[4], v[7], v[5], v[6]) for v in latest.values()]
    return sorted(kept + added, key=repr)


def test_merge_matches_python(spark):
    revisions = spark.createDataFrame(REVISIONS, REVISION_SCHEMA)
    merged = apply_revisions(counts(spark, COUNTS), revisions)
    got = sorted((tuple(r) for r in merged.collect()), key=repr)
    assert got == python_merge(COUNTS, REVISIONS)


def test_merge_is_idempotent(spark):
    revisions = spark.createDataFrame(REVISIONS, REVISION_SCHEMA)
    once = apply_revisions(counts(spark, COUNTS), revisions)
    twice = apply_revisions(once, revisions)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


def test_rows_without_a_revision_are_told_apart_before_the_comparison(spark):
    from wardstat.operators.revisions import _split_by_revised

    # Made-up counts, one in fifty of them revised, and one without a month.
    rows = [(f"R{i}", "Alder", "Robbery", "Personal", i, 2014, i % 12 + 1) for i in range(5000)] + [COUNTS[3]]
    revisions = [(i, r[0], r[1], r[2], r[3], r[5], r[6], 1, T0) for i, r in enumerate(rows[::50])]
    candidates, others = _split_by_revised(counts(spark, rows), spark.createDataFrame(revisions, REVISION_SCHEMA))
    candidates, others = ({tuple(r) for r in side.collect()} for side in (candidates, others))
    assert set(rows[::50]) <= candidates and len(candidates) < 1000
    assert candidates | others == set(rows) and not candidates & others


def test_hardly_any_row_without_a_revision_is_compared(spark):
    from wardstat.operators.revisions import _split_by_revised

    # Made-up counts, one in ten of them revised.
    rows = [(f"R{i}", "Alder", "Robbery", "Personal", i, 2014, i % 12 + 1) for i in range(20000)]
    revisions = [(i, r[0], r[1], r[2], r[3], r[5], r[6], 1, T0) for i, r in enumerate(rows[::10])]
    candidates, _ = _split_by_revised(counts(spark, rows), spark.createDataFrame(revisions, REVISION_SCHEMA))
    found = {tuple(r) for r in candidates.collect()}
    assert set(rows[::10]) <= found and len(found) < 2200


def test_no_revisions_change_nothing(spark):
    merged = apply_revisions(counts(spark, COUNTS), spark.createDataFrame([], REVISION_SCHEMA))
    assert sorted(map(tuple, merged.collect()), key=repr) == sorted(COUNTS, key=repr)


def test_upsert_rewrites_only_touched_years(spark, scratch):
    import os

    from wardstat.plans.jobs import store_counts, upsert_revisions
    from wardstat.sources.versions import listed_files

    # Made-up extra year that no revision names.
    untouched_row = ("R9", "Fern", "Drugs", "Supply", 11, 2010, 6)
    table = os.path.join(scratch, "counts")
    store_counts(counts(spark, COUNTS + [untouched_row]), table)
    year_2010 = lambda: sorted(file for year, file, _ in listed_files(spark, table)[1] if year == 2010)
    before = year_2010()
    assert before
    revisions = spark.createDataFrame(REVISIONS, REVISION_SCHEMA)
    merged = upsert_revisions(spark, table, revisions)
    expected = python_merge(COUNTS + [untouched_row], REVISIONS)
    assert sorted((tuple(r) for r in merged.collect()), key=repr) == expected
    assert year_2010() == before
    again = upsert_revisions(spark, table, revisions)
    assert sorted((tuple(r) for r in again.collect()), key=repr) == expected


def test_upsert_merges_only_rows_that_a_revision_may_name(spark, scratch, monkeypatch):
    from wardstat.plans import jobs

    compared = []

    def recorded(rows, *others, **options):
        compared.extend(r["code"] for r in rows.collect())
        return apply_revisions(rows, *others, **options)

    monkeypatch.setattr(jobs, "apply_revisions", recorded)
    # Made-up rows without a year, one of them revised, and many that no revision names.
    rows = COUNTS + [("R6", "Fern", "Drugs", "Supply", 1, None, 1)] + [(f"S{i}", "Gale", "Drugs", "Supply", i, 2014, 1) for i in range(300)]
    revisions = REVISIONS + [(16, "R6", "Fern", "Drugs", "Supply", None, 1, 5, T0)]
    table = f"{scratch}/few_revised"
    jobs.store_counts(counts(spark, rows), table)
    merged = jobs.upsert_revisions(spark, table, spark.createDataFrame(revisions, REVISION_SCHEMA))
    assert sorted((tuple(r) for r in merged.collect()), key=repr) == python_merge(rows, revisions)
    assert {"R1", "R2"} <= set(compared) and len(compared) < 30


def python_audit(rows, revisions):
    def period_end(year, month):
        if year is None or month is None or not 1 <= month <= 12:
            return None
        first_next = dt.date(year + month // 12, month % 12 + 1, 1)
        return first_next - dt.timedelta(days=1)

    by_grain = {}
    for rev in set(revisions):
        by_grain.setdefault((rev[1], rev[3], rev[4], rev[5], rev[6]), []).append(rev)
    out = []
    for key, revs in by_grain.items():
        win = max(revs, key=lambda r: (r[8], r[0]))
        matched = [r for r in rows if (r[0], r[2], r[3], r[5], r[6]) == key and None not in key]
        known = [r[4] for r in matched if r[4] is not None]
        previous = sum(known) if known else None
        end = period_end(key[3], key[4])
        first = min(r[8] for r in revs)
        out.append(
            key
            + (
                win[2],
                len({r[0] for r in revs}),
                len(matched),
                previous,
                win[7],
                (win[7] or 0) - (previous or 0),
                win[8],
                None if end is None else (win[8].date() - end).days,
                None if end is None else (first.date() - end).days,
            )
        )
    return sorted(out, key=repr)


# Made-up odd revisions: a grain with no month, which never matches a count row,
# and a month outside 1-12, which has no period end.
ODD_REVISIONS = REVISIONS + [
    (16, "R3", "Cedar", "Burglary", "Dwelling", 2014, None, 2, T0),
    (17, "R4", "Dale", "Drugs", "Supply", 2014, 13, 1, T0),
]


def test_audit_matches_python(spark):
    from wardstat.operators.revisions import revision_audit

    revisions = spark.createDataFrame(ODD_REVISIONS, REVISION_SCHEMA)
    audit = revision_audit(counts(spark, COUNTS), revisions)
    got = sorted((tuple(r) for r in audit.collect()), key=repr)
    assert got == python_audit(COUNTS, ODD_REVISIONS)


def test_audit_shuffles_revisions_and_counts_once(spark, capsys):
    from wardstat.operators.revisions import revision_audit

    revisions = spark.createDataFrame(REVISIONS, REVISION_SCHEMA)
    revision_audit(counts(spark, COUNTS), revisions).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning(code") == 2


def test_audit_changes_add_up_to_the_merge(spark):
    from pyspark.sql import functions as F

    from wardstat.operators.revisions import revision_audit

    revisions = spark.createDataFrame(ODD_REVISIONS, REVISION_SCHEMA)
    before = counts(spark, COUNTS)
    after = apply_revisions(before, revisions)
    moved = revision_audit(before, revisions).agg(F.sum("change")).first()[0]

    def total(df):
        return df.agg(F.coalesce(F.sum("occurrences"), F.lit(0))).first()[0]

    assert total(after) - total(before) == moved


def test_audit_by_area_sums_the_grains(spark):
    from wardstat.operators.revisions import audit_by_area, revision_audit

    revisions = spark.createDataFrame(REVISIONS, REVISION_SCHEMA)
    grains = python_audit(COUNTS, REVISIONS)
    rows = audit_by_area(revision_audit(counts(spark, COUNTS), revisions)).collect()
    by_area = {r["area"]: r for r in rows}
    assert set(by_area) == {g[5] for g in grains}
    for area, row in by_area.items():
        mine = [g for g in grains if g[5] == area]
        assert row["revised_grains"] == len(mine)
        assert row["net_change"] == sum(g[10] for g in mine)
        assert row["moved"] == sum(abs(g[10]) for g in mine)
        assert row["withdrawn_grains"] == sum(g[9] is None for g in mine)
        assert row["new_grains"] == sum(g[7] == 0 for g in mine)
    moved = [r["moved"] for r in rows]
    assert moved == sorted(moved, reverse=True)


def _random_inputs():
    from hypothesis import strategies as st

    codes = st.sampled_from(["R1", "R2", None])
    months = st.sampled_from([1, 2, 12, 13, None])
    amounts = st.one_of(st.none(), st.integers(min_value=0, max_value=5))
    count_row = st.tuples(
        codes, st.just("Alder"), st.just("Robbery"), st.just("P"), amounts, st.just(2014), months
    )
    # Revision ids are numbered below; only the rest of each row is drawn.
    revision_body = st.tuples(
        codes,
        st.sampled_from(["Alder", "Birch", None]),
        st.just("Robbery"),
        st.just("P"),
        st.just(2014),
        months,
        amounts,
        st.sampled_from([T0, T0 + dt.timedelta(days=40), T0 + dt.timedelta(days=400)]),
    )
    return st.tuples(
        st.lists(count_row, max_size=12),
        st.lists(st.tuples(revision_body, st.booleans()), min_size=1, max_size=12),
    )


def test_audit_matches_python_on_random_rows(spark):
    from hypothesis import given, settings

    from wardstat.operators.revisions import revision_audit

    @settings(max_examples=20, deadline=None)
    @given(_random_inputs())
    def check(inputs):
        count_rows, drawn = inputs
        revisions = []
        for i, (body, resent) in enumerate(drawn):
            row = (100 + i,) + body
            revisions += [row, row] if resent else [row]
        audit = revision_audit(
            counts(spark, count_rows), spark.createDataFrame(revisions, REVISION_SCHEMA)
        )
        got = sorted((tuple(r) for r in audit.collect()), key=repr)
        assert got == python_audit(count_rows, revisions)

    check()
