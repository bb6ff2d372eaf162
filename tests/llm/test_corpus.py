"""Operators across texts, each against a brute-force version on small made-up tables."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardstat.llm import fingerprints, leaks, repeats, sharding, similarity, warc


def _texts(seed: int, count: int) -> list[tuple[int, str | None]]:
    """Random texts with copies, near copies, shared passages and empty rows."""
    rng = random.Random(seed)
    words = [f"w{i}é" for i in range(400)]
    passage = " ".join(rng.choices(words, k=45))
    texts: list[str | None] = [None, "", "  ", "one", "one", "Two words"]
    while len(texts) < count:
        kind = rng.random()
        own = rng.choices(words, k=rng.randint(5, 120))
        if kind < 0.3 and len(texts) > 8:
            own = (texts[rng.randrange(6, len(texts))] or "x").split()
            own[rng.randrange(len(own))] = rng.choice(words)
        elif kind < 0.5:
            own[3:3] = passage.split()
        texts.append(" ".join(own))
    return list(enumerate(texts))


def test_similar_groups_equal_all_pairs(documents):
    rows = _texts(1, 150)
    sets = {}
    for key, text in rows:
        words = (text or "").lower().split()
        sets[key] = {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    group = {key: key for key in sets}
    for a in sets:
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if g == old else g for k, g in group.items()}
    found = similarity.similar_groups(documents(rows), width=4, percent=80).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {k: (len(sets[k]), group[k]) for k in sets}


def test_repeats_equal_a_scan_of_all_windows(documents):
    rows = _texts(2, 80)
    seen, expected = set(), {}
    for key, text in rows:
        data = (text or "").encode()
        gone = set()
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone.update(range(i, i + 100))
            seen.add(data[i : i + 100])
        if gone:
            spans = sum(i - 1 not in gone for i in gone)
            expected[key] = (len(gone), spans, bytes(b for i, b in enumerate(data) if i not in gone))
    found = repeats.repeated_parts(documents(rows)).collect()
    assert {r["doc_id"]: (r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in found} == expected
    assert repeats.remove_repeats(documents(rows)).count() == len(rows)


def test_stretches_around_one_anchor_differ_in_all_bits():
    # One phrase in many made-up surroundings.
    phrase = b"a phrase that stands in many texts, always with others around it; " * 2
    found = [repeats.Text(b"%030d" % (i**5) + phrase[:99] + b"%030d" % (i**7)).stretches(100) for i in range(300)]
    rows = [(int(a), int(p)) for prints, anchors, *_ in found for p, a in zip(prints, anchors)]
    common = Counter(a for a, _ in rows).most_common(1)[0][0]
    prints = {p for a, p in rows if a == common}
    assert len(prints) > 100 and len({p >> 32 for p in prints}) == len({p % 2**32 for p in prints}) == len(prints)


def test_texts_that_share_a_fingerprint_by_chance_stay():
    # Made-up fingerprints, each with its check.
    rng, levels, first = random.Random(9), repeats.Levels(), {}
    for _ in range(40):
        batch = [(rng.randrange(300), rng.randrange(2)) for _ in range(rng.randrange(40))]
        expected = []
        for fingerprint, check in batch:
            expected.append(first.get(fingerprint) == check)
            first.setdefault(fingerprint, check)
        prints, checks = np.array(batch, dtype=np.uint64).reshape(-1, 2).T
        assert levels.seen(prints, checks).tolist() == expected


def test_checks_tell_colliding_windows_apart():
    # With one value for all bytes, any two made-up texts have the same fingerprint.
    texts = [b"a" * 100, b"b" * 100, b"ab" * 50, b"a" * 100]
    start, end, levels = np.array([0]), np.array([100]), repeats.Levels()
    prints = [repeats.Text(text, np.full(256, 3, np.uint64)).fingerprints(start, end) for text in texts]
    checks = [repeats.Text(text, repeats.CHECK_VALUES).fingerprints(start, end) for text in texts]
    assert len(set(map(int, np.concatenate(prints)))) == 1
    assert [bool(levels.seen(p, c)[0]) for p, c in zip(prints, checks)] == [False, False, False, True]


def test_leaks_are_found_and_clean_texts_left_alone(spark, documents):
    rng = random.Random(3)
    words = [f"v{i}" for i in range(500)]
    items = [(i, " ".join(rng.choices(words, k=60))) for i in range(5)] + [(9, None), (10, "")]
    text = lambda: " ".join(rng.choices(words, k=80))
    near = items[1][1].split()
    near[2] = "other"
    rows = [(1, f"{text()} {items[0][1].upper()}! {text()}"), (2, f"{text()} {' '.join(near)}"), (3, text()), (4, None), (5, "")]
    found = leaks.find_leaks(documents(rows), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(1, 0), (2, 1)}


def test_leaks_equal_a_comparison_of_all_windows():
    # Made-up items that stand in the texts with an edited end, cut short or among repeated words.
    rng = random.Random(5)
    cut = lambda words: Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    items = [[f"u{int(rng.paretovariate(0.5)) % 300}" for _ in range(rng.randint(13, 70))] for _ in range(40)]
    items += [["a"] * 20, ["a"] * 9 + ["b"] * 9]
    texts = [["a"] * 50, ["b"] * 30 + ["a"] * 12]
    for item in items:
        edited = item[: -(len(item) // 10)] + [f"x{i}" for i in range(len(item) // 10)]
        texts += [item[:-1], item[3:], edited, ["y"] * 9 + edited + ["z"] * 9, item + edited]
    search = leaks.Items([(i, " ".join(item)) for i, item in enumerate(items)], 0.8)
    for text in texts:
        expected = {}
        for i, item in enumerate(items):
            windows = [cut(text[s : s + len(item)]) for s in range(max(1, len(text) - len(item) + 1))]
            score = max((cut(item) & w).total() / (cut(item) | w).total() for w in windows)
            if score >= 0.8:
                expected[i] = score
        assert {i: score for i, score, _, _ in search.leaks(" ".join(text))} == expected


def test_fingerprints_estimate_weighted_similarity(documents):
    rows = [(key, text) for key, text in _texts(4, 60)]
    marks = {r["doc_id"]: r["fingerprint"] for r in fingerprints.fingerprints(documents(rows), ["doc_id"]).collect()}
    assert len(marks) == len(rows) and marks[0] == marks[1] and marks[3] == marks[4]
    error = []
    for a in range(6, 60):
        x, y = Counter((rows[a][1] or "").split()), Counter((rows[a - 1][1] or "").split())
        same = sum(marks[a][i : i + 4] == marks[a - 1][i : i + 4] for i in range(0, 256, 4)) / 64
        error.append(same - (x & y).total() / (x | y).total())
    assert abs(sum(error) / len(error)) < 0.03 and max(map(abs, error)) < 0.3


@pytest.mark.parametrize("rows", [0, 1, 101])
def test_shards_are_even_and_slots_gapless(spark, rows):
    # One key holds a third of the rows, and an input column is named like an added one.
    table = spark.range(rows).select((F.col("id") % 3 * F.col("id")).alias("key"), F.lit("x").alias("SHARD"))
    placed = sharding.assign_shards(table, "key", shards=4).collect()
    slots = {}
    for row in placed:
        slots.setdefault(row["shard"], []).append(row["slot"])
    assert len(placed) == rows and all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(slots.get(i, [])) for i in range(4)]
    assert max(sizes) - min(sizes) <= 1


def test_archives_round_trip_with_segments_and_revisits(spark, scratch):
    rows = [(1, "http://a/", "é" * 5000), (2, None, "same"), (3, "http://c/ d", "same"), (4, "x", None), (None, "y", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch}/archives", segment_bytes=1000)
    read = {r["key"]: r for r in warc.read_archives(spark, f"{scratch}/archives").collect()}
    assert read[1]["html"] == "é" * 5000 and read[3]["html"] == "same" and read[4]["html"] == ""
    assert read[2]["record_type"] == "revisit" and read[2]["refers_to_id"] == read[3]["record_id"]
    told = {r["page_id"]: r for r in warc.archived_pages(pages, f"{scratch}/again").collect()}
    assert told[2]["refers_to"] == 3 and told[2]["payload_bytes"] == 4 and len(told) == 5


def test_empty_tables(spark, documents, scratch):
    empty = documents([])
    items = spark.createDataFrame([], "item_id long, text string")
    assert similarity.similar_groups(empty).count() == 0
    assert repeats.remove_repeats(empty).count() == 0
    assert leaks.find_leaks(empty, items).count() == 0
    assert fingerprints.fingerprints(empty, ["doc_id"]).count() == 0
