"""Inputs that are broken, empty or far larger than they look; all credentials are made up."""

from __future__ import annotations

import base64
import gzip
import random
import time
import tracemalloc
from itertools import product

import pytest

from wardstat.llm import language, main_text, repeats, secrets, similarity, warc


@pytest.mark.parametrize("data", [
    "token=abcdefgh".encode("utf-16"),
    b"\xe9 token=abcdefgh",
    gzip.compress(b"nothing here") + gzip.compress(b"token=abcdefgh"),
    gzip.compress(base64.b64encode("token=abcdefgh".encode("utf-16-be"))),
])
def test_secrets_in_any_bytes_are_found(data):
    run = base64.b64encode(data).decode()
    assert ("assign", 4, 4 + len(run.rstrip("="))) in [(k, s, 4 + len(run[: e - 4].rstrip("="))) for k, s, e in secrets.findings(f"see {run} there")[1]]
    escaped = "".join(f"%{b:02x}" for b in data)
    assert any(kind == "assign" for kind, _, _ in secrets.findings(escaped)[1])


def test_huge_unpacked_texts_take_little_memory():
    data = gzip.compress(b"plain words " * 5_000_000 + b"token=abcdefgh")
    run = base64.b64encode(data).decode()
    tracemalloc.start()
    found = secrets.findings(run)[1]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert any(kind == "assign" for kind, _, _ in found)
    assert peak < 100 << 20


def test_minimum_cut_equals_trying_all_cuts():
    rng = random.Random(6)
    for _ in range(60):
        n = rng.randint(1, 8)
        terminal = [rng.choice([-8, -2.5, -1, 0.5, 1, 2, 3]) for _ in range(n)]
        edges = [(i, i + 1, 1.3) for i in range(n - 1)] + [(rng.randrange(n), rng.randrange(n), 0.7) for _ in range(3)]
        edges = [e for e in edges if e[0] != e[1]]

        def cost(side):
            cut = sum(c for a, b, c in edges if side[a] != side[b])
            return cut + sum(abs(t) for t, inside in zip(terminal, side) if (t > 0) != inside)

        assert cost(main_text.content_side(terminal, edges)) == pytest.approx(min(map(cost, product([True, False], repeat=n))))


@pytest.mark.parametrize("part", ["<a", "<script ", '<a "', "<!", "<title ", "<!--", "<p>A long enough sentence of an article.</p>"])
def test_long_pages_take_seconds(part):
    start = time.process_time()
    main_text.main_text(part * (1_000_000 // len(part)))
    assert time.process_time() - start < 5


def test_language_of_tables_without_labels_or_rows(spark):
    schema = "doc_id long, text string, lang string, SCORE int"
    unlabelled = spark.createDataFrame([(1, "some words", None, 1), (2, "½ ² ①", None, 1), (3, None, "en", 1)], schema)
    for table in (unlabelled, unlabelled.where("false")):
        found = language.identify(table, language.train(table)).orderBy("doc_id").collect()
        assert [(r["lang_pred"], r["score"], r["accepted"]) for r in found] == [("und", 0, True), ("und", 0, False), ("und", 0, False)][: len(found)]
        assert len(found) == table.count()


def test_fractions_are_no_letters():
    model = language.fit(["the dog", "der Hund"], ["en", "de"])
    assert model.predict("½ ² ①") == ("und", 0.0)
    assert model.predict("½ der")[0] == "de"


def test_archives_of_no_pages(spark, scratch):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.archived_pages(pages, f"{scratch}/none").count() == 0


def test_empty_tables_and_repeated_keys(spark, documents):
    assert similarity.similar_groups(documents([])).count() == 0
    assert repeats.repeated_parts(documents([])).count() == 0
    text = " ".join(f"w{i}" for i in range(40))
    found = similarity.similar_groups(documents([(5, text), (5, "other words"), (3, text + " x")])).collect()
    assert sorted(r["component_id"] for r in found) == [3, 3, 5] or sorted(r["component_id"] for r in found) == [3, 3, 3]


def test_links_at_exactly_the_asked_similarity(documents):
    # 20 four-word shingles each, 17 or 18 shared at one end: 17/23 is under 85 %, and 17/20 is exactly 85 %.
    words = [f"w{i}" for i in range(40)]
    whole, part, less = words[:23], words[:20], words[:19]
    found = similarity.similar_groups(documents([(1, " ".join(whole)), (2, " ".join(part))]), width=4, percent=85).collect()
    assert {r["component_id"] for r in found} == {1}
    found = similarity.similar_groups(documents([(1, " ".join(whole)), (2, " ".join(less))]), width=4, percent=85).collect()
    assert {r["component_id"] for r in found} == {1, 2}
