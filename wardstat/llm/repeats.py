"""Removal of long passages that stood earlier in the corpus.

Every ``span`` bytes of text that also start earlier (in a text with a smaller
key, or further left in the same one) are removed.  The index holds 64-bit
fingerprints of windows in sorted arrays, without their text or places, each with
32 bits of another fingerprint.  Only where both agree are two windows equal, so
texts that meet in the first by chance stay.  A new batch is sorted, looked up in
the existing levels and becomes a level itself; levels of like size are merged,
so their number grows with the logarithm of the text.

Indexing every position would multiply the text.  Instead each window of
``span`` bytes elects an anchor, the run of ``GRAM`` bytes in it with the least
hash; equal windows elect equal anchors.  Neighbouring windows with one anchor
form a stretch.  Those whose anchor stands only once in the corpus are left out
before anything is moved; of the others, first whole stretches are looked up.  Only where different
stretches have the same anchor are their windows looked up one by one.

The index is split by fingerprint over the executors, so that a phrase in many
surroundings is spread too.  A task sends on only the first
of equal stretches that it meets, so a passage repeated in any share of the
corpus arrives once from each task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.llm.common import limit_batches, stored
from wardstat.llm.packing import packed, unpacked
from wardstat.llm.shingles import BYTE_VALUES, HALF, _powers, mixed

GRAM = 48
# Anchors are first counted by so many bits; a chance meeting only lets a stretch through to the lookup.
ANCHOR_BITS = 48
BLOCK_BYTES = 3 << 20
TILE_BYTES = 8 << 20
# Values of the bytes in the fingerprint that checks a window.
CHECK_VALUES = mixed(BYTE_VALUES) | np.uint64(1)
# Low bits of an anchor's value hold its place, which makes the leftmost of equal anchors win.
PLACE = np.uint64((1 << 24) - 1)


class Levels:
    """Sorted arrays of fingerprints, with a check for each, whose sizes shrink geometrically."""

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def seen(self, batch: np.ndarray, checks: np.ndarray) -> np.ndarray:
        """Which entries equal an entry of an earlier batch or one before them, check included; adds the rest.

        Of different entries with one fingerprint the first alone is remembered.
        """
        checks = checks.astype(np.uint32)
        fresh, first, entry = np.unique(batch, return_index=True, return_inverse=True)
        known = np.zeros(len(fresh), dtype=bool)
        wanted = checks[first]
        for level, marks in self.levels:
            places = np.minimum(np.searchsorted(level, fresh), len(level) - 1)
            held = level[places] == fresh
            wanted[held] = marks[places[held]]
            known |= held
        again = checks == wanted[entry]
        again[first[~known]] = False
        self.add(fresh[~known], wanted[~known])
        return again

    def add(self, level: np.ndarray, marks: np.ndarray) -> None:
        while self.levels and len(self.levels[-1][0]) <= 2 * len(level):
            level, marks = (np.concatenate(both) for both in zip(self.levels.pop(), (level, marks)))
            # Two sorted runs: the stable sort merges them in one pass.
            order = np.argsort(level, kind="stable")
            level, marks = level[order], marks[order]
        if len(level):
            self.levels.append((level, marks))


class Text:
    """Fingerprints of any stretch of one text, from sums over the ``values`` of its bytes."""

    def __init__(self, data: bytes, values: np.ndarray = BYTE_VALUES):
        codes = np.frombuffer(data, dtype=np.uint8)
        powers, self.inverse = _powers(1 << max(16, len(codes).bit_length()))
        self.sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(values[codes] * powers[: len(codes)], out=self.sums[1:])

    def fingerprints(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def anchors(self, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(fingerprint, place, first, last window start) of the anchor of every stretch of windows that share one."""
        windows = len(self.sums) - span
        if windows < 1:
            return np.empty(0, np.uint64), *(np.empty(0, np.int64),) * 3
        starts = np.arange(len(self.sums) - GRAM)
        grams = self.fingerprints(starts, starts + GRAM)
        least = (grams & ~PLACE) | (starts.astype(np.uint64) & PLACE)
        wide, reach = 1, span - GRAM + 1
        while 2 * wide <= reach:
            least = np.minimum(least[:-wide], least[wide:])
            wide *= 2
        least = np.minimum(least[:windows], least[reach - wide : reach - wide + windows])
        first = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
        last = np.concatenate((first[1:], [windows])) - 1
        anchors = first + ((least[first] - first.astype(np.uint64)) & PLACE).astype(np.int64)
        return grams[anchors], anchors, first, last

    def stretches(self, span: int, places: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(fingerprint, its anchor's, first, last window start) of every stretch, or of those with an anchor at one of ``places``."""
        grams, anchors, first, last = self.anchors(span)
        held = np.ones(len(anchors), dtype=bool) if places is None else np.isin(anchors, places)
        first, last = first[held], last[held]
        return self.fingerprints(first, last + span), grams[held], first, last


def _repeated_anchors(documents: DataFrame, span: int, tiles: int) -> DataFrame:
    """(id, anchors): the places in every text of anchors that stand more than once in the corpus.

    Blocks of texts send their anchors, sorted and packed, to tiles of the range
    of fingerprints.  A stretch of text whose anchor stands alone is never moved.
    """
    schema = pa.schema([("tile", pa.int32())] + [(name, pa.binary()) for name in ("grams", "ids", "places")])

    def finish(found: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        ids = np.repeat([key for key, _, _ in found], [len(grams) for _, grams, _ in found])
        grams = np.concatenate([grams for _, grams, _ in found]) >> np.uint64(64 - ANCHOR_BITS)
        places = np.concatenate([places for _, _, places in found])
        order = np.argsort(grams)
        grams, ids, places = grams[order].astype(np.int64), ids[order], places[order]
        ends = np.searchsorted(grams, [-(-(i << ANCHOR_BITS) // tiles) for i in range(tiles + 1)])
        rows = [
            {"tile": tile, "grams": packed(np.diff(grams[a:b], prepend=0)), "ids": packed(ids[a:b]), "places": packed(places[a:b])}
            for tile, (a, b) in enumerate(zip(ends[:-1], ends[1:])) if a < b
        ]
        return pa.RecordBatch.from_pylist(rows, schema)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            for key, text in zip(batch.column(0), batch.column(1)):
                data = text.as_py().encode("utf-8", "replace")
                grams, places, _, _ = Text(data).anchors(span)
                # A text may come back to an anchor after another one.
                places, first = np.unique(places, return_index=True)
                found.append((key.as_py(), grams[first], places))
                size += len(data)
                if size > BLOCK_BYTES:
                    yield finish(found)
                    found, size = [], 0
        if found:
            yield finish(found)

    def answer(group: pa.Table) -> pa.Table:
        grams = np.concatenate([np.cumsum(unpacked(x.as_py()), dtype=np.int64) for x in group["grams"]])
        ids, places = (np.concatenate([unpacked(x.as_py()) for x in group[name]]) for name in ("ids", "places"))
        _, entry, counts = np.unique(grams, return_inverse=True, return_counts=True)
        held = counts[entry] > 1
        return pa.table({"id": pa.array(ids[held], pa.int64()), "place": pa.array(places[held], pa.int32())})

    sent = documents.mapInArrow(send, "tile int, grams binary, ids binary, places binary")
    repeated = sent.groupBy("tile").applyInArrow(answer, "id long, place int")
    return repeated.groupBy("id").agg(F.collect_list("place").alias("anchors"))


# ``more`` is the number of window starts after the first.
FOUND = "print long, anchor long, id long, first int, more int, known boolean"
FIELDS = ["print", "anchor", "id", "first", "more", "known"]


def _routed(
    prints: np.ndarray, anchors: np.ndarray, ids: np.ndarray, first: np.ndarray, last: np.ndarray, levels: Levels
) -> pa.RecordBatch:
    """Rows for the index; a stretch is checked by its anchor.  Neighbours that this task has met before need no lookup and become one row."""
    known = levels.seen(prints, anchors)
    joined = known[1:] & known[:-1] & (ids[1:] == ids[:-1]) & (first[1:] == last[:-1] + 1)
    heads = np.concatenate((np.ones(len(known[:1]), bool), ~joined))
    more = last[np.concatenate((~joined, np.ones(len(known[:1]), bool)))] - first[heads]
    columns = [prints[heads].view(np.int64), anchors[heads].view(np.int64), ids[heads], first[heads].astype(np.int32), more.astype(np.int32), known[heads]]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], FIELDS)


def _stretches(documents: DataFrame, span: int) -> DataFrame:
    """The stretches around the given anchors of all texts."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = Levels()
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                found = [
                    Text(text.as_py().encode("utf-8", "replace")).stretches(span, places.values.to_numpy())
                    for text, places in zip(part.column(1), part.column(2))
                ]
                ids = np.repeat(part.column(0).to_numpy(), [len(f[0]) for f in found])
                prints, anchors, first, last = (np.concatenate(column) for column in zip(*found))
                yield _routed(prints, anchors, ids, first, last, levels)

    return documents.sortWithinPartitions("id").mapInArrow(apply, FOUND)


def _windows(texts: DataFrame, span: int) -> DataFrame:
    """The single windows of the stretches that are open (struct array ``runs`` with first, last, open), each with its check as anchor."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = Levels()
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256).to_pydict()
                prints, checks = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
                ids, places = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
                for key, data, runs in zip(part["id"], part["data"], part["runs"]):
                    at = [np.arange(r["first"], r["last"] + 1) for r in runs if r["open"]]
                    if at:
                        at = np.sort(np.concatenate(at))
                        prints.append(Text(data).fingerprints(at, at + span))
                        checks.append(Text(data, CHECK_VALUES).fingerprints(at, at + span) >> HALF)
                        ids.append(np.full(len(at), key))
                        places.append(at)
                where = np.concatenate(places)
                yield _routed(*map(np.concatenate, (prints, checks, ids)), where, where, levels)

    return texts.sortWithinPartitions("id").mapInArrow(apply, FOUND)


def _looked_up(found: DataFrame, firsts: bool) -> DataFrame:
    """(anchor, id, first, last, open): windows that stood earlier (open false).

    With ``firsts``, also those that did not (open true).
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = Levels()
        for batch in batches:
            prints, anchors, ids, first, more, known = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(6))
            again = known.astype(bool)
            again[~again] = levels.seen(prints.view(np.uint64)[~again], anchors[~again])
            told = again | firsts
            columns = [column[told] for column in (anchors, ids, first, first + more, ~again)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "id", "first", "last", "open"])

    # What was met before needs no lookup and is spread by its text.
    route = F.when(F.col("known"), F.col("id")).otherwise(F.col("print"))
    placed = found.repartition(route).sortWithinPartitions("id", "first")
    return placed.mapInArrow(apply, "anchor long, id long, first int, last int, open boolean")


def _runs(rows: DataFrame, span: int) -> DataFrame:
    """(id, first, last, open): stretches that stood earlier, and first ones whose anchor has others (open true)."""
    found = _looked_up(_stretches(rows, span), True)
    # Each different stretch is first once, so an anchor with several firsts has different stretches.
    firsts = found.where("open")
    several = firsts.groupBy("anchor").count().where("count > 1").select("anchor")
    return found.where("not open").unionByName(firsts.join(several, "anchor", "left_semi")).drop("anchor")


def repeated_parts(df: DataFrame, key: str = "doc_id", text: str = "text", span: int = 100) -> DataFrame:
    """(``key``, ``n_removed``, ``n_spans``, ``kept``) of every row that loses bytes.

    ``kept`` holds the text's UTF-8 bytes without those covered by ``span`` bytes
    that start earlier; overlaps count, and passages are judged on the input.  It
    is binary, as a cut may fall inside a character.  ``n_spans`` counts the
    removed runs.  Null texts and texts shorter than ``span`` lose nothing.  Keys
    are distinct integers that set the order of texts.
    """
    if span < 2 * GRAM:
        raise ValueError(f"span must be at least {2 * GRAM} bytes")
    rows = df.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null and text is not null")
    limit_batches(df.sparkSession)
    size = rows.agg(F.sum(F.octet_length("text").cast("decimal(38,0)"))).first()[0] or 0
    anchors = _repeated_anchors(rows, span, int(size) // TILE_BYTES + 1)
    rows = stored(rows.join(anchors, "id").select("id", "text", "anchors"), "repeated")
    runs = stored(_runs(rows, span), "stretches")
    by_text = runs.groupBy("id").agg(F.collect_list(F.struct("first", "last", "open")).alias("runs"))
    # Read twice below, but moved once: Spark finds the second exchange to be the same.
    touched = rows.join(by_text, "id").select("id", F.col("text").cast("binary").alias("data"), "runs")
    again = _looked_up(_windows(touched, span), False).groupBy("id").agg(
        F.collect_list(F.struct("first", "last")).alias("windows")
    )

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(
                [(k, *without(d, r, w, span)) for k, d, r, w in zip(batch["id"], batch["data"], batch["runs"], batch["windows"])],
                columns=["id", "n_removed", "n_spans", "kept"],
            )

    changed = touched.join(again, "id", "left").mapInPandas(cut, "id long, n_removed long, n_spans long, kept binary")
    return changed.where("n_removed > 0").withColumnRenamed("id", key)


def remove_repeats(df: DataFrame, key: str = "doc_id", text: str = "text", span: int = 100) -> DataFrame:
    """``df`` with every repeated passage cut out of its texts; see ``repeated_parts``.

    A character that was cut in two comes back as replacement characters.
    """
    cut = repeated_parts(df, key, text, span).select(key, F.col("kept").cast("string").alias("_kept"))
    kept = F.coalesce(F.try_validate_utf8("_kept"), F.make_valid_utf8("_kept"), F.col(text))
    return df.join(cut, key, "left").withColumn(text, kept).select(df.columns)


def without(data: bytes, runs: list, windows: list | None, span: int) -> tuple[int, int, bytes]:
    """(bytes removed, runs removed, bytes kept) once every covered byte is gone."""
    edges = np.zeros(len(data) + 1, dtype=np.int64)
    covered = [(r["first"], r["last"] + span) for r in runs if not r["open"]]
    covered += [(w["first"], w["last"] + span) for w in (windows if windows is not None else [])]
    for start, end in covered:
        edges[start] += 1
        edges[end] -= 1
    gone = np.cumsum(edges[:-1]) > 0
    spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
    return int(gone.sum()), spans, np.frombuffer(data, dtype=np.uint8)[~gone].tobytes()
