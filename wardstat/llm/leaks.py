"""Benchmark passages inside documents.

A window of as many words as a benchmark item slides over the document; a
document shorter than the item is one window.  Windows and items are compared by
the weighted Jaccard similarity of their five-word shingles, exactly.

A window can only be similar to an item if it holds most of the item's shingles,
so it holds at least one of any few of them that outnumber those it may lack.
Each item is looked up by that many of its shingles, the ones found in the fewest
items.  Around every hit the common shingles of all windows are counted at once.

The benchmark is taken in blocks of items of a fixed size, each block searched
in all documents, so neither side has to fit into memory as a whole.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.llm.common import limit_batches, with_position
from wardstat.llm.shingles import rolled, word_hashes

WIDTH = 5
ITEMS_PER_BLOCK = 20_000
PUNCTUATION = string.punctuation.encode()


def shingles(hashes: np.ndarray) -> np.ndarray:
    """Five-word shingles in order; a shorter sequence is one shingle."""
    return rolled(hashes, min(WIDTH, len(hashes)))


class Items:
    """Benchmark items, searchable by their rarest shingles."""

    def __init__(self, items: list[tuple[int, str]], least: float):
        words = [(item, word_hashes(text, PUNCTUATION)) for item, text in items]
        words = [(item, found) for item, found in words if len(found)]
        self.least = least
        self.ids = [item for item, _ in words]
        self.sizes = [len(found) for _, found in words]
        runs = [shingles(found) for _, found in words]
        self.lengths = np.array([len(r) for r in runs], dtype=np.int64)
        self.known, codes = np.unique(np.concatenate([*runs, np.empty(0, np.uint64)]), return_inverse=True)
        own = np.split(codes, np.cumsum(self.lengths)[:-1]) if runs else []
        # Of every item: its different shingles (as places in ``known``) and how often it has each.
        self.parts = [np.unique(o, return_counts=True) for o in own]
        spread = np.bincount(np.concatenate([*(kinds for kinds, _ in self.parts), np.empty(0, np.int64)]), minlength=len(self.known))
        rare = [np.unique(o[np.argsort(spread[o], kind="stable")][: len(o) - self.needed(len(o)) + 1]) for o in own]
        # Items by shingle: those of shingle i are owners[offsets[i]:offsets[i + 1]].
        keys = np.concatenate([*rare, np.empty(0, np.int64)])
        self.owners = np.repeat(np.arange(len(rare)), [len(r) for r in rare])[np.argsort(keys, kind="stable")]
        self.offsets = np.concatenate(([0], np.cumsum(np.bincount(keys, minlength=len(self.known)))))

    def needed(self, length: int) -> int:
        """Common shingles without which nothing is similar to an item of ``length`` shingles."""
        return min(length, max(1, math.ceil(self.least * length - 1e-9)))

    def leaks(self, text: str | None) -> list[tuple[int, float, int, int]]:
        """(item id, similarity, first word, words) of the best window for every item found."""
        hashes = word_hashes(text, PUNCTUATION)
        best: dict[int, tuple[float, int]] = {}
        for width in {min(WIDTH, size) for size in self.sizes}:
            if len(hashes) >= width:
                self.search(rolled(hashes, width), best)
        return [(self.ids[i], score, start, min(self.sizes[i], len(hashes))) for i, (score, start) in sorted(best.items())]

    def search(self, runs: np.ndarray, best: dict[int, tuple[float, int]]) -> None:
        """Compare the windows around every shingle by which an item is looked up."""
        codes = np.minimum(np.searchsorted(self.known, runs), len(self.known) - 1)
        hits = np.flatnonzero(self.known[codes] == runs)
        codes = codes[hits]
        first, counts = self.offsets[codes], self.offsets[codes + 1] - self.offsets[codes]
        if not counts.any():
            return
        items = self.owners[np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]
        order = np.argsort(items, kind="stable")
        items, places = items[order], np.repeat(hits, counts)[order]
        # Places of one item that no window holds together are searched apart.
        apart = (items[1:] != items[:-1]) | (places[1:] - places[:-1] >= self.lengths[items[1:]])
        heads = np.concatenate(([0], np.flatnonzero(apart) + 1))
        tails = np.concatenate((heads[1:], [len(items)])) - 1
        for item, low, high in zip(items[heads].tolist(), places[heads].tolist(), places[tails].tolist()):
            length = int(self.lengths[item])
            size = min(length, len(runs))
            near = slice(*np.searchsorted(hits, (low - size + 1, high + size)))
            if near.stop - near.start < self.needed(length):
                continue
            start = max(0, low - size + 1)
            common = self.common(item, hits[near], codes[near], size, start, min(high, len(runs) - size) + 1)
            window = int(common.argmax())
            score = int(common[window]) / (length + size - int(common[window]))
            if score >= self.least and score > best.get(item, (0.0, 0))[0]:
                best[item] = score, start + window

    def common(self, item: int, places: np.ndarray, codes: np.ndarray, size: int, start: int, stop: int) -> np.ndarray:
        """Shingles that an item shares with each window of ``size`` shingles from ``start`` to before ``stop``."""
        kinds, copies = self.parts[item]
        which = np.minimum(np.searchsorted(kinds, codes), len(kinds) - 1)
        own = kinds[which] == codes
        order = np.argsort(which[own], kind="stable")
        which, places = which[own][order], places[own][order]
        # A shingle that the item has n times counts in a window unless n equal ones stand before it there.
        earlier = np.arange(len(which)) - copies[which]
        full = earlier >= 0
        earlier = np.maximum(earlier, 0)
        full &= which[earlier] == which
        begin = np.maximum(places - size + 1, np.where(full, places[earlier] + 1, 0))
        edges = np.bincount(np.clip(begin, start, stop) - start, minlength=stop - start + 1)
        edges -= np.bincount(np.clip(places + 1, start, stop) - start, minlength=stop - start + 1)
        return np.cumsum(edges[:-1])


def find_leaks(
    df: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
    item_text: str = "text", least: float = 0.8,
) -> DataFrame:
    """(``key``, ``item_id``, ``similarity``, ``first_word``, ``n_words``) of every item in every row.

    A row appears once for each item that one of its windows resembles by at
    least ``least``, with the most similar window; a row shorter than the item is
    compared as a whole.  Case and punctuation don't
    count.  Null or empty texts and items match nothing, an item of fewer than
    five words only its exact words.  Repeated rows are reported as often as
    they occur.  Keys are integers.
    """
    spark = df.sparkSession
    limit_batches(spark)
    rows = df.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    schema = "key long, item_id long, similarity double, first_word long, n_words long"
    columns = [c.split()[0] for c in schema.split(", ")]
    numbered = with_position(
        benchmark.select(F.col(item).alias("item"), F.col(item_text).alias("text")).where("text is not null"), "item", "text"
    )
    found = None
    for block in range(0, max(1, numbered.count()), ITEMS_PER_BLOCK):
        part = numbered.where((F.col("position") >= block) & (F.col("position") < block + ITEMS_PER_BLOCK))
        items = spark.sparkContext.broadcast(Items([(r["item"], r["text"]) for r in part.collect()], least))

        def search(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaks = [
                    dict(zip(columns, (k.as_py(), *leak)))
                    for k, t in zip(*batch.columns) for leak in items.value.leaks(t.as_py())
                ]
                if leaks:
                    yield pa.RecordBatch.from_pylist(leaks)

        leaks = rows.mapInArrow(search, schema)
        found = leaks if found is None else found.unionByName(leaks)
    return found.withColumnRenamed("key", key)
