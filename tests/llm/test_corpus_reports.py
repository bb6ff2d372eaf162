"""Filter audit, token files and collocations against brute-force versions on small made-up tables."""

from __future__ import annotations

import itertools
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from wardstat.llm import filter_audit, phrases, token_files
from wardstat.session import fresh_dir

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _filter_rows(seed: int) -> list[tuple]:
    """Texts that fail the filters in many combinations, copies among them."""
    rng = random.Random(seed)
    texts = [None, "", "", " \x0b ", "Short $ text", "é" * 5000, "A" * 10]
    while len(texts) < 300:
        words = rng.choices([f"w{i}" for i in range(rng.choice([20, 400]))], k=rng.choice([10, 49, 50, 80]))
        if rng.random() < 0.3:
            words = [w.upper() for w in words]
        if rng.random() < 0.2:
            words[0] = "100%"
        texts.append(rng.choice(texts) if rng.random() < 0.4 else rng.choice([" ", "\n"]).join(words))
    return [(key, text, rng.choice(["a", "b", "", None])) for key, text in enumerate(texts)]


def test_filter_audit_equals_running_every_order(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "PREFIX", 3)
    rows = _filter_rows(5)
    labels = {key: (key % 3 == 0, key % 7 == 0) for key, _, _ in rows if key % 2}
    first: dict[str, int] = {}
    fails, parts = {}, {}
    for key, text, part in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        first.setdefault(text, key)
        fails[key] = {
            letter for letter, fail in {
                "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                "D": re.search(r"[#$%&*|]", text), "E": first[text] < key,
            }.items() if fail
        }
        parts.setdefault(part or "", []).append(key)
    expected, shapley = {}, Counter()
    for part, keys in parts.items():
        for order in itertools.permutations("ABCDE"):
            left = set(keys)
            for step, letter in enumerate(order, 1):
                failing = {k for k in keys if letter in fails[k]}
                gone = left & failing
                redundant = failing - left
                left -= gone
                shapley[part, letter] += len(gone)
                expected[part, "".join(order), step] = [
                    len(left), len(gone), len(redundant), sum(fails[k] == {letter} for k in keys),
                    sum(labels.get(k, (0, 0))[0] for k in gone), sum(labels.get(k, (0, 0))[1] for k in gone),
                ]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    marks = spark.createDataFrame([(k, int(g), int(t)) for k, (g, t) in labels.items()], "doc_id long, quality int, toxic int")
    found = filter_audit.filter_interactions(documents, marks).collect()
    assert len(found) == len(expected) == 600 * len(parts)
    for row in found:
        assert list(row[3:9]) == expected[row["part"], row["filter_order"], row["step"]]
        assert row["shapley"] == shapley[row["part"], row["filter_order"][row["step"] - 1]]


def test_filter_masks_of_odd_rows(spark):
    rows = [(None, "x", "s"), (2, "x", "s"), (2, "x", "s"), (3, "x", "s"), (None, None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumnRenamed("source", "part")
    found = filter_audit.failed_filters(documents, part="part").collect()
    assert Counter(map(tuple, found)) == Counter([(None, "s", 1), (2, "s", 1), (2, "s", 1), (3, "s", 17), (None, "", 1)])
    assert filter_audit.failed_filters(documents.where("false"), part="part").count() == 0


def test_trie_parts_and_joins_texts():
    trie, rng = filter_audit.Trie(), random.Random(3)
    texts = [bytes(rng.choices(b"ab", k=rng.randint(0, 9))) for _ in range(2000)]
    ends = [trie.insert(text, key) for key, text in enumerate(texts)]
    assert [end.least for end in ends] == [texts.index(text) for text in texts]


@pytest.mark.parametrize("values", [[], [0], [7], [0, 0, 0], [5] * 600, list(range(1000)), "random", "steep"])
def test_rising_sequences_come_back(values):
    rng = np.random.default_rng(1)
    if isinstance(values, str):
        values = np.cumsum(rng.integers(0, 1000 if values == "random" else 2, 3000) ** 3)
    values = np.array(values, dtype=np.int64)
    data = b"head" + token_files.Rising.encode(values)
    read = token_files.Rising(data, 4)
    assert read.end == len(data)
    assert read.all().tolist() == values.tolist()
    assert [read[i] for i in range(len(values))] == values.tolist()


def test_token_files_hold_the_ids_of_every_text(spark, documents, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_IDS", 300)
    rng = random.Random(2)
    alphabet = ["a", "The", " ", "  ", "\n", "\t", "é", "don't", "42", " ,", " ", " ", "\x1c", "<|endoftext|>", "日本", "😀"]
    texts = [None, "", " ", "  x", "x  ", "x  <|endoftext|>  y"] + ["".join(rng.choices(alphabet, k=rng.randint(1, 60))) for _ in range(200)]
    rows = [(rng.randrange(-(1 << 40), 1 << 40), text) for text in texts] + [(None, "no key")]
    path = fresh_dir(spark, "token-files")
    token_files.write_token_files(documents(rows).repartition(3), path, TOKENIZER)
    found = {r["key"]: r for r in token_files.read_token_files(spark, path).collect()}
    plain, start = Tokenizer.from_file(TOKENIZER), 0
    assert len(found) == len(rows)
    for key, text in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [0]
        assert found[key]["ids"] == ids
        assert tuple(found[key])[1:4] == (start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes()))
        start += len(ids)


def test_token_files_of_an_empty_table(spark, documents):
    path = fresh_dir(spark, "token-files")
    token_files.write_token_files(documents([]), path, TOKENIZER)
    assert token_files.read_token_files(spark, path).count() == 0


def test_one_document_is_read_by_its_boundaries():
    ids = [np.arange(n) for n in (1, 5, 0, 300)]
    file = token_files.TokenFile(token_files.pack_file([None, 3, 3, 9], ids, 0, 2))
    assert file.keys() == [None, 3, 3, 9]
    assert [file.document(i).tolist() for i in range(4)] == [x.tolist() for x in ids]


def _expected_collocations(rows: list[tuple], least: int, percent: int, top: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    for text, lang in rows:
        found = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            found.update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, found in counts.items():
        n = sum(f for phrase, f in found.items() if len(phrase) == 1)
        often = {phrase: a for phrase, a in found.items() if len(phrase) > 1 and a >= least}
        inside = {}
        for phrase, a in often.items():
            for k in range(2, len(phrase)):
                for i in range(len(phrase) - k + 1):
                    inside[phrase[i : i + k]] = max(a, inside.get(phrase[i : i + k], 0))
        scored = []
        for phrase, a in often.items():
            if 100 * inside.get(phrase, 0) >= percent * a and phrase in inside:
                continue
            cuts = [(1000 * a * n // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            scored.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return out


@pytest.mark.parametrize(("percent", "corner"), [(100, 1024), (60, 2)])
def test_collocations_equal_counting_all_phrases(spark, monkeypatch, percent, corner):
    monkeypatch.setattr(phrases, "CORNER", corner)
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(phrases, "TILE_BYTES", 3000)
    rng = random.Random(4)
    words = ["the", "The", "of", "é", "É", "na", "x-y", "new", "york", "city", "😀"]
    rows: list[tuple] = [(None, "en"), ("", None), ("na " * 400, "en"), ("\t\x0b . ,", "de")]
    for _ in range(300):
        own = rng.choices(words, weights=range(1, 12), k=rng.randint(1, 40))
        own[2:2] = rng.choice([["new", "york", "city", "hall", "park"], ["one,", "two"], []])
        rows.append((rng.choice([" ", "  ", "\t"]).join(own), rng.choice(["en", "é", None])))
    table = spark.createDataFrame(rows, "text string, lang string").repartition(4)
    found = phrases.collocations(table, least=10, inside_percent=percent, top=150)
    assert sorted(map(tuple, found.collect())) == sorted(_expected_collocations(rows, 10, percent, 150))


def test_collocations_of_an_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
