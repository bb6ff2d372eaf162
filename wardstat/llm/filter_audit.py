"""How quality filters overlap: what each removes in every order in which they may run.

Five filters judge every text:

    A  fewer than 50 words
    B  fewer than 65 different words in 100
    C  more than 5 capital letters A-Z in 100 characters
    D  one of the characters # $ % & * |
    E  a copy of a text with a smaller key, anywhere in the table

Copies are found with radix tries that hold the smallest key at the end of each
text.  A task first inserts its own texts, so that of many copies only the one
with its smallest key goes on.  Those are dealt by ranges of their beginnings; texts
that share a long beginning are told apart by a hash of the whole.

The filters that a text fails form a mask of five bits.  Texts are counted by
part and mask, at most 32 rows a part, and everything else follows from these counts.
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstat.llm.common import limit_batches, stored

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SIGNS = b"#$%&*|"
TRIE_BYTES = 64 << 20
# Texts are dealt by so many of their first bytes, then by hash.
PREFIX = 256


class Node:
    """The place in a trie where some texts part or end."""

    __slots__ = ("edges", "least")

    def __init__(self) -> None:
        self.edges: dict[int, tuple[bytes, Node]] = {}
        self.least: int | None = None


def _common(a: bytes, b: bytes) -> int:
    """Length of the beginning that two different strings share."""
    size = min(len(a), len(b))
    one, two = (np.frombuffer(x, dtype=np.uint8, count=size) for x in (a, b))
    apart = np.flatnonzero(one != two)
    return int(apart[0]) if len(apart) else size


class Trie:
    """A compressed trie of whole texts with the smallest key at the end of each."""

    def __init__(self) -> None:
        self.root = Node()
        self.size = 0

    def insert(self, text: bytes, key: int | None) -> Node:
        """The node at which ``text`` ends, with its smallest key brought up to date."""
        node, at = self.root, 0
        while at < len(text):
            if text[at] not in node.edges:
                leaf = Node()
                node.edges[text[at]] = (text[at:], leaf)
                self.size += len(text) - at
                node, at = leaf, len(text)
                continue
            label, child = node.edges[text[at]]
            if not text.startswith(label, at):
                shared = _common(label, text[at : at + len(label)])
                middle = Node()
                middle.edges[label[shared]] = (label[shared:], child)
                node.edges[text[at]] = (label[:shared], middle)
                label, child = label[:shared], middle
            node, at = child, at + len(label)
        if key is not None and (node.least is None or key < node.least):
            node.least = key
        return node


def failed_alone(text: bytes) -> int:
    """Mask of the filters A to D that a text in UTF-8 fails."""
    words = text.split()
    characters = int(np.count_nonzero((np.frombuffer(text, dtype=np.uint8) & 0xC0) != 0x80))
    fails = (
        len(words) < 50,
        100 * len(set(words)) < 65 * len(words),
        100 * (len(text) - len(text.translate(None, CAPITALS))) > 5 * characters,
        len(text) != len(text.translate(None, SIGNS)),
    )
    return sum(fail << i for i, fail in enumerate(fails))


def _judged(rows: DataFrame) -> DataFrame:
    """(row, key, part, failed, text): text only where the task has no copy with a smaller key."""
    schema = pa.schema([("row", pa.int64()), ("key", pa.int64()), ("part", pa.string()), ("failed", pa.int32()), ("text", pa.binary())])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, waiting = Trie(), []

        def told() -> Iterator[pa.RecordBatch]:
            for start in range(0, len(waiting), 1024):
                out = []
                for row, key, part, failed, text, end in waiting[start : start + 1024]:
                    copy = key is not None and key > end.least
                    out.append((row, key, part, failed | COPY * copy, None if copy or key is None else text))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)

        for batch in batches:
            for row, key, part, text in zip(*(c.to_pylist() for c in batch.columns)):
                end = trie.insert(text, key)
                # A text is kept for its smallest key so far; one that isn't is a copy already.
                first = key is not None and key == end.least
                waiting.append((row, key, part, failed_alone(text), text if first else None, end))
            if trie.size > TRIE_BYTES or len(waiting) > 1 << 18:
                yield from told()
                trie, waiting = Trie(), []
        yield from told()

    return rows.mapInArrow(apply, "row long, key long, part string, failed int, text binary")


def _copies(firsts: DataFrame) -> DataFrame:
    """(row): the rows of (row, key, text) whose text also has a smaller key."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, waiting, before = Trie(), [], None

        def told() -> pa.RecordBatch:
            found = [row for row, key, end in waiting if key > end.least]
            return pa.record_batch([pa.array(found, pa.int64())], ["row"])

        for batch in batches:
            for row, key, text in zip(*(batch.column(i) for i in range(3))):
                text = text.as_py()
                # Equal texts follow each other, so a full trie may go when a new text begins.
                if trie.size > TRIE_BYTES and text != before:
                    yield told()
                    trie, waiting = Trie(), []
                key, before = key.as_py(), text
                waiting.append((row.as_py(), key, trie.insert(text, key)))
        yield told()

    places = [F.substring("text", 1, PREFIX), F.xxhash64("text")]
    return firsts.repartitionByRange(*places).sortWithinPartitions(*places).mapInArrow(apply, "row long")


def failed_filters(df: DataFrame, key: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """(``key``, part, failed) of every row; ``failed`` is the mask of its filters, A the lowest bit.

    A null text or part is empty.  Rows that share a key and a text are no copies
    of each other; a row with a null key neither is nor has a copy.
    """
    limit_batches(df.sparkSession)
    rows = df.select(
        F.monotonically_increasing_id().alias("row"), F.col(key).cast("long").alias("key"),
        F.coalesce(F.col(part), F.lit("")).alias("part"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"),
    )
    judged = stored(_judged(rows), "judged")
    copies = _copies(judged.where("text is not null").select("row", "key", "text")).withColumn("_copy", F.lit(COPY))
    return judged.select("row", "key", "part", "failed").join(copies, "row", "left").select(
        F.col("key").alias(key), "part", F.col("failed").bitwiseOR(F.coalesce("_copy", F.lit(0))).alias("failed")
    )


def _orders() -> Column:
    """Every step of every order of the filters, with the masks of this filter and of those before it."""
    steps = [
        {"filter_order": "".join(order), "step": i + 1, "own": 1 << FILTERS.index(letter),
         "before": sum(1 << FILTERS.index(x) for x in order[:i])}
        for order in itertools.permutations(FILTERS) for i, letter in enumerate(order)
    ]
    return F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order string, step int, own int, before int>>")


def _total(condition: str, value: str = "n") -> Column:
    """Sum of a value over the masks ``c.failed`` that satisfy a condition."""
    return F.expr(f"aggregate(filter(cells, c -> {condition}), 0L, (s, c) -> s + {value})")


def filter_interactions(
    df: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "source"
) -> DataFrame:
    """What every filter does at every step of all 120 orders, for each part of the table.

    Per (part, filter_order, step), counted in rows of the part: ``kept`` after the
    step, ``removed`` by it, ``redundant`` (it fails them, but an earlier step
    removed them), ``unique_fails`` (no other filter fails them), ``good_lost`` and
    ``toxic_lost`` (removed, with ``quality`` or ``toxic`` 1 in ``labels``) and
    ``shapley``, what the filter removes summed over all orders.

    Rows without a label count as neither; a key labelled more than once is good
    or toxic if one of its labels says so.  An empty table gives no rows.
    """
    marks = labels.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    one = lambda name: F.sum(F.coalesce(name, F.lit(0))).cast("long").alias(name)
    cells = failed_filters(df, key, text, part).join(marks, key, "left").groupBy("part", "failed").agg(
        F.count("*").alias("n"), one("good"), one("toxic")
    )
    steps = cells.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("cells")).select(
        "part", "cells", F.inline(_orders())
    )
    here = "c.failed & own <> 0 and c.failed & before = 0"
    return steps.select(
        "part", "filter_order", "step",
        _total("c.failed & (own | before) = 0", "c.n").alias("kept"),
        _total(here, "c.n").alias("removed"),
        _total("c.failed & own <> 0 and c.failed & before <> 0", "c.n").alias("redundant"),
        _total("c.failed = own", "c.n").alias("unique_fails"),
        _total(here, "c.good").alias("good_lost"),
        _total(here, "c.toxic").alias("toxic_lost"),
        # Of the filters that a text fails, each comes first in equally many orders.
        _total("c.failed & own <> 0", "c.n * 120 div bit_count(c.failed)").alias("shapley"),
    )
