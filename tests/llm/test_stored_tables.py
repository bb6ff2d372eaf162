"""The jobs over stored tables and every pipeline stage, each against a brute-force version.

All texts, credentials and benchmark items are made up.
"""

from __future__ import annotations

import base64
import hashlib
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from wardstat.llm import jobs

WORDS = {"en": "the and that with from have this which there would".split(), "de": "der und nicht eine auch werden über schön größer ist".split()}
PLAIN = {
    "assign": (r"(?ai:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 6),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]+)", 24),
}
ITEM = " ".join(f"item{i}" for i in range(30))


def _documents() -> list[tuple]:
    rng = random.Random(8)
    passage = " ".join(rng.choices(WORDS["de"], k=40))
    texts = [(None, "en"), ("", None), ("½ 12 !", "de"), ("one", "en"), ("one", "en")]
    while len(texts) < 120:
        lang = rng.choice(["en", "de"])
        own = [rng.choice(WORDS[lang]) + rng.choice(["", "", f"{rng.randrange(999)}"]) for _ in range(rng.randint(8, 90))]
        kind = rng.random()
        if kind < 0.2:
            own[4:4] = ["Token = 'abc", "PASSWORD:hunter2", "AKIA" + "Q7" * 9, "0f" * 13, "api_key=x"]
        elif kind < 0.4:
            own[2:2] = passage.split()
        elif kind < 0.5:
            own = (texts[-1][0] or "x").split()
        texts.append((" ".join(own), lang))
    texts += [(texts[50][0] + " end", texts[50][1]), ("the and that " + ITEM, "en")]
    return [(key * 3, text, lang, "web", 0 if text is None else len(text)) for key, (text, lang) in enumerate(texts)]


ROWS = _documents()
TEXTS = {key: text or "" for key, text, *_ in ROWS}
PAGES = [(1, "a", "same"), (2, "b", "same"), (3, None, "é"), (4, "d", None), (5, "e", ""), (6, "f", "same")]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with made-up documents, pages and benchmark items."""
    folder = str(tmp_path_factory.mktemp("tables"))
    schemas = {
        "documents": (ROWS, "doc_id long, text string, lang string, source string, n_chars long"),
        "pages": (PAGES, "page_id long, url string, html string"),
        "benchmark": ([(1, ITEM), (2, None)], "item_id long, text string"),
    }
    for name, (rows, schema) in schemas.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _by_key(found, key: str = "doc_id") -> dict:
    rows = found.collect()
    assert len({r[key] for r in rows}) == len(rows)
    return {r[key]: r for r in rows}


def test_edited_texts_end_in_the_next_text(spark, tables):
    found = _by_key(jobs.document_fingerprints(spark, tables))
    order = sorted(TEXTS, reverse=True)
    assert set(found) == set(order)
    for key, following in zip(order, order[1:] + order[:1]):
        text, row = TEXTS[key], found[key]
        cut = len(text) // 3
        edited = text[: len(text) - cut] + TEXTS[following][:cut]
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= row["near_edited"] <= 1
        assert (row["near_next"] == 1) >= (text == TEXTS[following]) and (row["near_edited"] == 1) >= (text == edited)
    assert len({r["fingerprint"] for key, r in found.items() if TEXTS[key] == "one"}) == 1


def test_texts_are_not_read_again_for_their_digests(spark, tables):
    found = jobs.document_fingerprints(spark, tables)
    assert not [file for file in found.inputFiles() if "documents.parquet" in file]


def test_a_repeated_id_joins_with_each_of_its_rows(spark, tmp_path):
    rows = [(1, "a b c"), (2, None), (2, None), (3, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = jobs.document_fingerprints(spark, str(tmp_path)).groupBy("doc_id").count().collect()
    assert {r["doc_id"]: r["count"] for r in found} == {1: 1, 2: 12, 3: 2}


def test_plain_secrets_equal_their_patterns(spark, tables):
    for key, row in _by_key(jobs.document_secrets(spark, tables)).items():
        spans = [
            (m.start(), i, f"{kind}:{m.start()}:{m.end()}")
            for i, (kind, (pattern, least)) in enumerate(PLAIN.items())
            for m in re.finditer(pattern, TEXTS[key]) if len(m[1]) >= least
        ]
        listed = [span for *_, span in sorted(spans)]
        assert [row[f"n_{kind}"] for kind in PLAIN] == [sum(s.startswith(kind) for s in listed) for kind in PLAIN]
        assert row["base_sha256"] == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(row["spans"].split(",")) | {""}


def test_held_out_documents_teach_nothing(spark, tables, tmp_path):
    held = {key: zlib.crc32(str(key).encode()) % 4 == 2 for key in TEXTS}
    # A language that only held-out documents are labelled with can't be learnt.
    rows = [(k, t, "xx" if held[k] else lang, s, n) for k, t, lang, s, n in ROWS]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    for folder in (tables, str(tmp_path)):
        found = _by_key(jobs.document_languages(spark, folder))
        assert {key: r["held_out"] for key, r in found.items()} == held
        for key, _, lang, *_ in ROWS:
            letters = any(c.isalpha() for c in TEXTS[key])
            assert found[key]["lang_pred"] in (["en", "de"] if letters else ["und"])
        judged = [(found[k]["lang_pred"], lang) for k, t, lang, *_ in ROWS if held[k] and len(t or "") > 20]
        assert sum(a == b for a, b in judged) >= 0.95 * len(judged) > 10


def test_shards_carry_sizes_and_checksums(spark, tables):
    found = _by_key(jobs.document_shards(spark, tables))
    assert {k: (r["size"], r["text_crc32"]) for k, r in found.items()} == {
        k: (len(t.encode()) + 1, zlib.crc32(t.encode())) for k, t in TEXTS.items()
    }
    counts = [sum(r["shard"] == i for r in found.values()) for i in range(8)]
    assert sum(counts) == len(TEXTS) and max(counts) - min(counts) <= 1


def test_repeated_bytes_are_cut(spark, tables):
    seen = set()
    found = _by_key(jobs.repeated_passages(spark, tables))
    for key in sorted(TEXTS):
        data, gone = TEXTS[key].encode(), set()
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone.update(range(i, i + 100))
            seen.add(data[i : i + 100])
        kept = bytes(b for i, b in enumerate(data) if i not in gone)
        spans = sum(i - 1 not in gone for i in gone)
        assert tuple(found[key])[1:5] == (len(data), len(gone), spans, hashlib.sha256(kept).hexdigest())


def test_archived_pages_name_the_page_they_repeat(spark, tables):
    found = _by_key(jobs.page_archives(spark, tables), "page_id")
    last = {html or "": key for key, _, html in PAGES}
    for key, _, html in PAGES:
        data, first = (html or "").encode(), last[html or ""]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        expected = (len(data), digest) + (("response", None) if first == key else ("revisit", first))
        assert tuple(found[key][c] for c in ("payload_bytes", "payload_digest", "record_type", "refers_to")) == expected


# Extra columns are named like those that the operators add.
CLASHING = {"score": "7", "accepted": "'mine'", "Secrets": "'mine'", "component_id": "5"}


def _stage(spark, tables, name: str, rows: str = "true"):
    documents = jobs.read_table(spark, tables, "documents").where(rows).withColumns({c: F.expr(v) for c, v in CLASHING.items()})
    kept = dict(corpus_pipeline.STAGES)[name](spark, documents, tables)
    assert kept.columns[: len(documents.columns)] == documents.columns
    found = _by_key(kept)
    for row in found.values():
        assert [row[c] for c in CLASHING] == [7, "mine", "mine", 5]
    return found


def test_stage_language_drops_texts_without_letters(spark, tables):
    kept = _stage(spark, tables, "language")
    assert not any(not re.search("[a-z]", TEXTS[key]) for key in kept)
    long = {key for key, text in TEXTS.items() if len(text) > 100 and ITEM not in text}
    assert len(long & set(kept)) >= 0.95 * len(long)


def test_stage_near_copies_keeps_one_of_each_group(spark, tables):
    sets = {}
    for key, text in TEXTS.items():
        words = text.lower().split()
        sets[key] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {key: key for key in sets}
    for a in sets:
        for b in sets:
            if b < a and sets[a] and 10 * len(sets[a] & sets[b]) >= 8 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if g == old else g for k, g in group.items()}
    assert set(_stage(spark, tables, "near copies")) == set(group.values()) != set(sets)


def test_stage_benchmarks_drops_texts_that_hold_an_item(spark, tables):
    assert set(TEXTS) - set(_stage(spark, tables, "benchmarks")) == {key for key, text in TEXTS.items() if ITEM in text}


def test_stage_secrets_blacks_them_out(spark, tables):
    kept = _stage(spark, tables, "secrets")
    assert set(kept) == set(TEXTS)
    for key, text, *_ in ROWS:
        found = kept[key]["text"]
        assert not re.search("hunter2|AKIA|(0f){12}", found or "")
        assert found == text or "hunter2" in text
        assert kept[key]["n_chars"] == len(found or "")


def test_stage_tokens_adds_ids(spark, tables):
    kept = _stage(spark, tables, "tokens")
    assert {key for key, row in kept.items() if row["n_tokens"]} == {key for key, text in TEXTS.items() if text}


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stages_of_an_empty_table(spark, tables, name):
    assert _stage(spark, tables, name, "false") == {}


def test_all_stages_leave_clean_documents(spark, tables):
    kept = _by_key(corpus_pipeline.run(spark, tables))
    assert 40 < len(kept) < len(TEXTS)
    assert not any(re.search(f"hunter2|{ITEM}", row["text"]) for row in kept.values())
