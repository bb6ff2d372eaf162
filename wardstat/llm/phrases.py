"""Collocations: phrases of two to five words that stand together more often than chance.

Texts are cut into blocks whose words are numbered locally.  A block learns
which of its words are frequent in the whole corpus and ranks them by frequency,
so that neighbouring words are cells of a square: the corner of the most frequent
words is counted by direct address, the rest as sorted coordinates.  Each block
sends its counts to tiles of the square of all words.  A tile adds them up and
answers every block with the places of its frequent pairs.  Those are ranked and
paired again: two frequent phrases that start at neighbouring words make a phrase
that is one word longer.

No dictionary of the corpus is sent to all tasks: a block gets only the entries
that it holds.  Each tile covers about ``TILE_BYTES`` of text, so tiles
become more, not larger, as the corpus grows.
"""

from __future__ import annotations

import itertools
import math
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstat.llm.common import limit_batches, stored
from wardstat.llm.packing import packed, unpacked
from wardstat.llm.shingles import mixed

LONGEST = 5
BLOCK_BYTES = 6 << 20
TILE_BYTES = 12 << 20
# Pairs of the so many most frequent entries of a block are counted by direct address.
CORNER = 1024
# Ends a piece or an entry; no byte of a text in UTF-8 has these values.
CUT, NEXT = b"\xff", b"\xfe"
TO_WORDS = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + 10 * CUT
)


# A block's part of a tile: its entries there and how often each stands.  Words are numbered from ``first``
# on and stand where ``codes`` says, in a row of its own; pairs come with their ``places``.
FIELDS = ["codes", "left", "right", "n", "places"]
SHARES = "tile int, block long, first long, " + ", ".join(f"{name} binary" for name in FIELDS)
SHARE_SCHEMA = pa.schema(
    [("tile", pa.int32()), ("block", pa.int64()), ("first", pa.int64())] + [(name, pa.binary()) for name in FIELDS]
)


def _tiled(tiles: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(tile, start, end) of every run in a sorted array of tiles."""
    starts = np.flatnonzero(np.diff(tiles, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(tiles)]):
        yield int(tiles[start]), start, end


def _blocks(texts: DataFrame, edge: int) -> DataFrame:
    """Texts as local word numbers, -1 between pieces, and each tile's share of the word counts."""

    def finish(block: int, numbers: dict, codes: list[np.ndarray]) -> pa.RecordBatch:
        found = np.concatenate(codes)
        entries = [b""] * sum(map(len, numbers.values()))
        for lang, words in numbers.items():
            for word, number in words.items():
                entries[number] = lang + CUT + word
        counts = np.bincount(found[found >= 0], minlength=len(entries))
        tiles = np.fromiter(map(zlib.crc32, entries), np.int64, len(entries)) % (edge * edge)
        order = np.argsort(tiles, kind="stable")
        numbers = np.full(len(order) + 1, -1, dtype=np.int32)
        numbers[order] = np.arange(len(order), dtype=np.int32)
        rows = [{"block": block, "codes": packed(numbers[found])}]
        for tile, start, end in _tiled(tiles[order]):
            part = order[start:end]
            rows.append({
                "tile": tile, "block": block, "first": start,
                "left": zstandard.compress(NEXT.join([entries[i] for i in part]), 1), "n": packed(counts[part]),
            })
        return pa.RecordBatch.from_pylist(rows, SHARE_SCHEMA)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = itertools.count(TaskContext.get().partitionId() << 32)

        def empty() -> tuple[dict, list[np.ndarray], int]:
            number = itertools.count().__next__
            return defaultdict(lambda: defaultdict(number)), [], 0

        numbers, codes, size = empty()
        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1)):
                data = text.as_py()
                words = data.translate(TO_WORDS).replace(CUT, b" \xff ").split()
                known = numbers[lang.as_py()]
                known[CUT] = -1
                codes.append(np.fromiter(map(known.__getitem__, [*words, CUT]), np.int32, len(words) + 1))
                del known[CUT]
                size += len(data)
                if size > BLOCK_BYTES:
                    yield finish(next(blocks), numbers, codes)
                    numbers, codes, size = empty()
        if codes:
            yield finish(next(blocks), numbers, codes)

    return texts.mapInArrow(apply, SHARES)


def local_pairs(ranked: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(pair number at every place or -1, left * size + right of every pair, count of every pair).

    ``ranked`` has 0 .. size - 1 by falling frequency for the entry at a place, -1 for none.
    """
    left, right = ranked[:-1], ranked[1:]
    numbers = np.full(len(ranked), -1, dtype=np.int32)
    both = (left >= 0) & (right >= 0)
    dense = both & (left < CORNER) & (right < CORNER)
    cells = left[dense] * CORNER + right[dense]
    tile = np.bincount(cells, minlength=CORNER * CORNER)
    filled = np.flatnonzero(tile)
    places = np.zeros(CORNER * CORNER, dtype=np.int64)
    places[filled] = np.arange(len(filled))
    numbers[:-1][dense] = places[cells]
    sparse = both & ~dense
    keys, inverse, counts = np.unique(left[sparse] * np.int64(size) + right[sparse], return_inverse=True, return_counts=True)
    numbers[:-1][sparse] = inverse + len(filled)
    return (
        numbers,
        np.concatenate(((filled // CORNER) * size + filled % CORNER, keys)),
        np.concatenate((tile[filled], counts)),
    )


def _paired(known: DataFrame, edge: int) -> DataFrame:
    """From (block, codes, known) to each tile's share of the pairs of neighbours."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, codes, answers in zip(*(batch.column(i) for i in range(3))):
                # One answer for each tile with frequent entries of this block.
                places, sizes, ids, counts = (
                    np.concatenate([unpacked(x.as_py()) for x in column]) for column in answers.values.flatten()
                )
                order = np.lexsort((ids, -counts))
                rank = np.empty(len(order), dtype=np.int32)
                rank[order] = np.arange(len(order), dtype=np.int32)
                ranks = np.full(places.max() + 2, -1, dtype=np.int32)
                ranks[places] = np.repeat(rank, sizes)
                if codes.is_valid:
                    # Words that no tile named are rare, as is the end of a piece (-1).
                    ranks = ranks[np.minimum(unpacked(codes.as_py()), len(ranks) - 1)]
                ids = ids[order]
                numbers, keys, counts = local_pairs(ranks, len(ids))
                left, right = (ids[x] for x in np.divmod(keys, len(ids)))
                tiles = _strip(left, edge) * edge + _strip(right, edge)
                order = np.lexsort((right, left, tiles))
                rank = np.empty(len(order), dtype=np.int32)
                rank[order] = np.arange(len(order), dtype=np.int32)
                places = np.flatnonzero(numbers >= 0)
                places = places[np.argsort(rank[numbers[places]], kind="stable")]
                left, right, counts = left[order], right[order], counts[order]
                ends = np.concatenate(([0], np.cumsum(counts)))
                rows = [
                    {"tile": tile, "block": block.as_py(), "left": packed(left[a:b]), "right": packed(right[a:b]),
                     "n": packed(counts[a:b]), "places": packed(places[ends[a] : ends[b]])}
                    for tile, a, b in _tiled(tiles[order])
                ]
                yield pa.RecordBatch.from_pylist(rows, SHARE_SCHEMA)

    return known.mapInArrow(apply, SHARES)


def _strip(ids: np.ndarray, edge: int) -> np.ndarray:
    return (mixed(ids.astype(np.uint64)) % np.uint64(edge)).astype(np.int64)


def summed(left: np.ndarray, right: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
    """(left, right, total, pair of each entry): equal pairs added up in whole numbers."""
    lefts, i = np.unique(left, return_inverse=True)
    rights, j = np.unique(right, return_inverse=True)
    cells = i * len(rights) + j
    if len(lefts) * len(rights) <= 4 * len(cells):
        # A dense tile is counted by direct address, a sparse one by its sorted cells.
        keys = np.flatnonzero(np.bincount(cells))
        entry = np.searchsorted(keys, cells)
    else:
        keys, entry = np.unique(cells, return_inverse=True)
    return lefts[keys // len(rights)], rights[keys % len(rights)], _totals(entry, n), entry


def _totals(entry: np.ndarray, n: np.ndarray) -> np.ndarray:
    totals = np.zeros(entry.max() + 1, dtype=np.int64)
    np.add.at(totals, entry, n)
    return totals


def _frequent(shares: DataFrame, least: int, edge: int) -> DataFrame:
    """What the tiles find: their frequent entries (block null), and for every block the ones that it holds.

    Entries are pairs (``left``, ``right``) or, where there is no right part,
    ``words`` of a language; a null word has the count of all words of its language.
    """
    texts, numbers, answers = ["langs", "words"], ["left", "right", "id", "n"], ["places", "sizes", "ids", "counts"]
    schema = pa.schema(
        [("block", pa.int64())] + [(name, pa.list_(pa.string())) for name in texts]
        + [(name, pa.list_(pa.int64())) for name in numbers] + [(name, pa.binary()) for name in answers]
    )

    def apply(group: pa.Table) -> pa.Table:
        tile, rows = group["tile"][0].as_py(), []
        counts = [unpacked(x.as_py()) for x in group["n"]]
        n = np.concatenate(counts)
        if group["right"].null_count:
            number = defaultdict(itertools.count().__next__)
            entries = itertools.chain.from_iterable(zstandard.decompress(x.as_py()).split(NEXT) for x in group["left"])
            entry = np.fromiter(map(number.__getitem__, entries), np.int64, len(n))
            totals, names = _totals(entry, n), list(number)
            langs = Counter()
            for name, total in zip(names, totals.tolist()):
                langs[name[: name.index(CUT)]] += total
            nothing = [None] * len(langs)
            rows.append({"langs": list(langs), "words": nothing, "id": nothing, "n": list(langs.values())})
            labels = lambda often: dict(zip(("langs", "words"), zip(*(names[i].split(CUT) for i in often))))
        else:
            left, right, totals, entry = summed(
                *(np.concatenate([unpacked(x.as_py()) for x in group[name]]) for name in ("left", "right")), n
            )
            labels = lambda often: {"left": left[often], "right": right[often]}
        often = np.flatnonzero(totals >= least)
        often = often[np.argsort(-totals[often], kind="stable")]
        ids = np.full(len(totals), -1, dtype=np.int64)
        # Small, frequent numbers fill bytes of their own, which keeps the packed ids short.
        ids[often] = np.arange(len(often)) * 256 ** ((edge * edge).bit_length() // 8 + 1) + tile
        rows.append({"id": ids[often], "n": totals[often]} | labels(often))
        at = 0
        for block, first, part, places in zip(group["block"], group["first"], counts, group["places"]):
            own = entry[at : at + len(part)]
            at += len(part)
            held = ids[own] >= 0
            if held.any():
                if places.is_valid:
                    sizes, places = part[held], unpacked(places.as_py())[np.repeat(held, part)]
                else:
                    places = np.flatnonzero(held) + first.as_py()
                    sizes = np.ones(len(places), dtype=np.int32)
                own = own[held]
                found = map(packed, (places, sizes, ids[own], totals[own]))
                rows.append({"block": block.as_py()} | dict(zip(answers, found)))
        return pa.Table.from_pylist(rows, schema)

    columns = [f"{n} array<string>" for n in texts] + [f"{n} array<long>" for n in numbers] + [f"{n} binary" for n in answers]
    return shares.drop("codes").groupBy("tile").applyInArrow(apply, "block long, " + ", ".join(columns))


def _known(answers: DataFrame) -> DataFrame:
    """(block, known): what the tiles know of a block's entries."""
    known = F.collect_list(F.struct("places", "sizes", "ids", "counts")).alias("known")
    return answers.where("block is not null").groupBy("block").agg(known)


def frequent_phrases(texts: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """((lang, phrase, size, f), (lang, n)): phrases of up to five words that stand ``least`` times, and words per lang."""
    size = texts.agg(F.sum(F.octet_length("data").cast("decimal(38,0)"))).first()[0] or 0
    edge = math.isqrt(int(size) // TILE_BYTES) + 1
    shares = stored(_blocks(texts, edge), "words")
    answers = stored(_frequent(shares.where("tile is not null"), least, edge), "frequent")
    known = shares.where("tile is null").select("block", "codes").join(_known(answers), "block")
    words = answers.where("block is null").select(F.inline(F.arrays_zip("langs", "words", "id", "n"))).withColumnRenamed("langs", "lang")
    langs = words.where("words is null").groupBy("lang").agg(F.sum("n").alias("n"))
    phrases = words.where("words is not null").select(
        "id", "lang", F.col("words").alias("phrase"), F.col("words").alias("last"), F.lit(1).alias("size"), F.col("n").alias("f")
    )
    found = phrases
    for length in range(2, LONGEST + 1):
        answers = stored(_frequent(_paired(known, edge), least, edge), "frequent")
        known = _known(answers).select("block", F.lit(None).cast("binary").alias("codes"), "known")
        longer = answers.where("block is null").select(F.inline(F.arrays_zip("left", "right", "id", "n")))
        ends = phrases.select(F.col("id").alias("right"), F.col("last").alias("_last"))
        phrases = stored(
            longer.join(phrases.select(F.col("id").alias("left"), "lang", "phrase"), "left").join(ends, "right").select(
                "id", "lang", F.concat_ws(" ", "phrase", "_last").alias("phrase"), F.col("_last").alias("last"),
                F.lit(length).alias("size"), F.col("n").alias("f"),
            ),
            "phrases",
        )
        found = found.unionByName(phrases)
    return found.select("lang", "phrase", "size", "f"), langs


def _run(start: Column, length: Column) -> Column:
    return F.array_join(F.slice("words", start, length), " ")


def collocations(
    df: DataFrame, text: str = "text", lang: str = "lang", least: int = 100, inside_percent: int = 100, top: int = 2000
) -> DataFrame:
    """The ``top`` phrases of every language: (lang, rank, phrase, a, l, r, n, score).

    Words stand between spaces and tabs, A-Z in lower case; phrases don't cross
    ``. , ; : ! ?`` or line ends.  ``a`` counts a phrase, overlaps included, and
    must reach ``least``; ``n`` counts the words of the language.  Cut in two
    parts that stand ``l`` and ``r`` times, a phrase scores 1000 * a * n / (l * r),
    rounded down; its lowest cut counts, the first of equal ones.  Phrases are
    dropped where a longer one around them stands ``inside_percent`` % as often.
    Ties go to larger ``a``, then to the smaller phrase by UTF-8 bytes.

    A null text is empty and a null language ``und``.  Repeated rows count as
    often as they occur.  An empty table gives no rows.
    """
    limit_batches(df.sparkSession)
    texts = df.select(F.coalesce(F.col(lang), F.lit("und")).cast("binary").alias("lang"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("data"))
    found, langs = frequent_phrases(texts, least)
    found = stored(found, "phrases")
    whole = found.where("size > 1").withColumn("words", F.split("phrase", " "))

    lengths = F.explode(F.sequence(F.lit(2), F.col("size") - 1))
    inner = whole.where("size > 2").select("*", lengths.alias("length"))
    inner = inner.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("start"))
    around = inner.select("lang", _run(F.col("start"), F.col("length")).alias("phrase"), F.col("f").alias("_f"))
    around = around.groupBy("lang", "phrase").agg(F.max("_f").alias("_f"))
    kept = whole.join(around, ["lang", "phrase"], "left").where(
        F.col("_f").isNull() | (F.col("_f") * 100 < F.col("f") * inside_percent)
    )

    cuts = kept.select("lang", "phrase", "words", "size", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _run(F.lit(1), F.col("k")).alias("_first"), _run(F.col("k") + 1, F.col("size") - F.col("k")).alias("_rest"))
    parts = found.select("lang", "phrase", "f")
    scored = (
        cuts.join(parts.toDF("lang", "_first", "l"), ["lang", "_first"])
        .join(parts.toDF("lang", "_rest", "r"), ["lang", "_rest"])
        .join(langs, "lang")
    )
    wide = lambda name: F.col(name).cast("decimal(18,0)")
    scored = scored.withColumn("_above", F.lit(1000) * wide("a") * wide("n")).withColumn("_below", wide("l") * wide("r"))
    best = scored.withColumn("score", F.expr("_above div _below")).groupBy("lang", "phrase", "a", "n").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return best.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )
