"""Groups of texts linked by the Jaccard similarity of their word n-grams.

Every text is a set of n-grams.  Two similar sets must share one of the first
n-grams of each in a common order, rare ones first, so only these prefixes are
joined.  How many sets hold an n-gram is counted exactly: blocks of texts send
their n-grams to tiles of the range of hashes, which answer with those that other
sets have too.  Pairs then pass a length filter, a positional filter and a filter
on the rest of the sets (the parity of the n-grams in each of 512 classes, which
bounds the difference from below) before all they share is compared, once.

Exact copies are one node.  In a large group of near copies each text is first
compared with one hub per shared n-gram.  Only texts that still belong to
different groups are joined with each other, so a group of any size costs a few
comparisons per text, and no link between groups is lost.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstat.llm.common import limit_batches, stored
from wardstat.llm.components import components
from wardstat.llm.packing import packed, unpacked
from wardstat.llm.shingles import shingle_set

CLASSES = 512
PARITY = [f"parity{i}" for i in range(CLASSES // 64)]
# N-grams are shared out and compared by so many first bits of their hashes, or by 12 more than it takes
# to number the bytes of a larger corpus, so that few different ones meet at any size.
GRAM_BITS = 42
BLOCK_BYTES = 4 << 20
TILE_BYTES = 16 << 20

SKETCH = ["id", "mark", "mark2", "n", *PARITY]
SHARE = ["marks", "sizes", "grams", "owners"]
COUNTED = pa.schema(
    [(name, pa.int64()) for name in ("tile", "block", *SKETCH)] + [(name, pa.binary()) for name in SHARE]
)


def _counted(documents: DataFrame, width: int, tiles: int, bits: int) -> DataFrame:
    """Three kinds of rows.

    A sketch of every text (block null): a 128-bit hash of its set (mark, mark2),
    its size and class parities.  The marks and sizes of the different sets of a
    block of texts (tile null).  A tile's share of a block: n-grams in order, and
    the numbers of the sets that own them.
    """

    def finish(block: int, sets: dict[int, np.ndarray]) -> pa.RecordBatch:
        rows = [{
            "block": block, "marks": np.array(list(sets), dtype=np.int64).tobytes(),
            "sizes": packed(np.array([len(grams) for grams in sets.values()])),
        }]
        owners = np.repeat(np.arange(len(sets), dtype=np.int32), [len(grams) for grams in sets.values()])
        grams = np.concatenate(list(sets.values())) >> np.uint64(64 - bits)
        order = np.argsort(grams)
        grams, owners = grams[order].astype(np.int64), owners[order]
        ends = np.searchsorted(grams, [-(-(i << bits) // tiles) for i in range(tiles + 1)])
        for tile, (start, end) in enumerate(zip(ends[:-1], ends[1:])):
            if start < end:
                steps = np.diff(grams[start:end], prepend=0)
                rows.append({"tile": tile, "block": block, "grams": packed(steps), "owners": packed(owners[start:end])})
        return pa.RecordBatch.from_pylist(rows, COUNTED)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = itertools.count(TaskContext.get().partitionId() << 32)
        sets: dict[int, np.ndarray] = {}
        size = 0
        for batch in batches:
            rows = []
            for key, text in zip(batch.column(0), batch.column(1)):
                grams = shingle_set(text.as_py(), width)
                mark, mark2 = np.frombuffer(xxhash.xxh3_128_digest(grams.tobytes()), dtype=np.int64).tolist()
                odd = np.bincount((grams % CLASSES).astype(np.int64), minlength=CLASSES) & 1
                rows.append((key.as_py(), mark, mark2, len(grams), *np.packbits(odd.astype(bool)).view(np.int64).tolist()))
                if len(grams) and key.is_valid and mark not in sets:
                    sets[mark] = grams
                    size += 8 * len(grams)
            nothing = {name: pa.nulls(len(rows), COUNTED.field(name).type) for name in ("tile", "block", *SHARE)}
            sketch = {name: pa.array(column, pa.int64()) for name, column in zip(SKETCH, zip(*rows))}
            yield pa.RecordBatch.from_arrays([(nothing | sketch)[name] for name in COUNTED.names], schema=COUNTED)
            if size > BLOCK_BYTES:
                yield finish(next(blocks), sets)
                sets, size = {}, 0
        if sets:
            yield finish(next(blocks), sets)

    columns = [f"{name} long" for name in ("tile", "block", *SKETCH)] + [f"{name} binary" for name in SHARE]
    return documents.mapInArrow(apply, ", ".join(columns))


def _shared(shares: DataFrame) -> DataFrame:
    """(block, owners, grams, totals): the n-grams of a block that stand in other sets too, and in how many."""
    names = ["owners", "grams", "totals"]

    def apply(group: pa.Table) -> pa.Table:
        parts = [np.cumsum(unpacked(x.as_py()), dtype=np.int64) for x in group["grams"]]
        _, entry, counts = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
        rows, at = [], 0
        for block, owners, part in zip(group["block"], group["owners"], parts):
            totals = counts[entry[at : at + len(part)]]
            at += len(part)
            held = totals > 1
            if held.any():
                found = (unpacked(owners.as_py())[held], np.diff(part[held], prepend=0), totals[held])
                rows.append({"block": block.as_py()} | dict(zip(names, map(packed, found))))
        return pa.Table.from_pylist(rows, pa.schema([("block", pa.int64())] + [(name, pa.binary()) for name in names]))

    return shares.groupBy("tile").applyInArrow(apply, "block long, " + ", ".join(f"{name} binary" for name in names))


def _prefixes(blocks: DataFrame, percent: int) -> DataFrame:
    """(mark, n, prefix, places, shared) of every set that may be similar to another.

    ``prefix`` has the n-grams that such a set must share one of, rare ones first,
    and ``places`` their places in that order; ``shared`` all that stand elsewhere
    too, packed.  N-grams of this set alone come first in the order, but lead nowhere.
    """
    schema = pa.schema([
        ("mark", pa.int64()), ("n", pa.int64()), ("prefix", pa.list_(pa.int64())), ("places", pa.list_(pa.int64())),
        ("shared", pa.binary()),
    ])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for marks, sizes, answers in zip(*(batch.column(i) for i in range(3))):
                marks, sizes = np.frombuffer(marks.as_py(), dtype=np.int64), unpacked(sizes.as_py()).astype(np.int64)
                answers = answers.as_py()
                owners, totals = (np.concatenate([unpacked(a[name]) for a in answers]) for name in ("owners", "totals"))
                grams = np.concatenate([np.cumsum(unpacked(a["grams"]), dtype=np.int64) for a in answers])
                order = np.lexsort((grams, totals, owners))
                owners, grams = owners[order], grams[order]
                ends = np.searchsorted(owners, np.arange(len(marks) + 1))
                alone = sizes - np.diff(ends)
                wanted = sizes - -(-percent * sizes // 100) + 1 - alone
                rows = []
                for i in np.flatnonzero((wanted > 0) & (np.diff(ends) > 0)).tolist():
                    own = grams[ends[i] : ends[i + 1]]
                    prefix = own[: wanted[i]]
                    rows.append({
                        "mark": marks[i], "n": sizes[i], "prefix": prefix, "places": alone[i] + np.arange(len(prefix)),
                        "shared": packed(np.diff(np.sort(own), prepend=0)),
                    })
                yield pa.RecordBatch.from_pylist(rows, schema)

    return blocks.mapInArrow(apply, "mark long, n long, prefix array<long>, places array<long>, shared binary")


def _may_link(percent: int, places: bool) -> Column:
    """Bounds that every similar pair (columns of ``a`` and ``b``) keeps."""
    both = F.col("a.n") + F.col("b.n")
    # Intersection 100 * i >= percent * (both - i), so the sets differ in at most both - 2 * i n-grams.
    needed = F.ceil(F.lit(percent) * both / (100 + percent))
    differing = sum((F.bit_count(F.col(f"a.{p}").bitwiseXOR(F.col(f"b.{p}"))) for p in PARITY), F.lit(0))
    kept = (F.least("a.n", "b.n") * 100 >= F.greatest("a.n", "b.n") * percent) & (differing <= both - 2 * needed)
    if places:
        # All n-grams before the shared one are spent, but for those that came in both prefixes.
        left = F.least(F.col("a.n") - F.col("a.place"), F.col("b.n") - F.col("b.place"))
        kept &= left + F.least("a.place", "b.place") >= needed
    return kept


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of set ids that are similar.

    Two sets have only shared n-grams in common, so the others aren't looked at.
    """

    @F.arrow_udf("boolean")
    def linked(left: pa.Array, right: pa.Array, both: pa.Array) -> pa.Array:
        def test(a: pa.Scalar, b: pa.Scalar, n: pa.Scalar) -> bool:
            one, two = (np.cumsum(unpacked(x.as_py()), dtype=np.int64) for x in (a, b))
            common = len(np.intersect1d(one, two, assume_unique=True))
            return 100 * common >= percent * (n.as_py() - common)

        return pa.array(map(test, left, right, both), pa.bool_())

    sets = sets.select("id", "n", "shared")
    full = pairs.distinct().join(sets.toDF("a", "_na", "_a"), "a").join(sets.toDF("b", "_nb", "_b"), "b")
    return full.where(linked("_a", "_b", F.col("_na") + F.col("_nb"))).select("a", "b")


def similar_groups(
    df: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """(``key``, ``n_shingles``, ``component_id``) of every row of ``df``.

    Rows are linked when the Jaccard similarity of their sets of ``width``-word
    n-grams is ``percent`` / 100 or more; ``component_id`` is the smallest key
    reachable by links.  Words stand between white space, A-Z in lower case.  A
    text with fewer words is one n-gram; a null text or one without words has an
    empty set and is linked with nothing.  Keys are integers; rows with a null
    key form no links and are their own component (null).  Rows that repeat a
    key are linked like any others.
    """
    limit_batches(df.sparkSession)
    documents = df.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    size = int(documents.agg(F.sum(F.octet_length("text").cast("decimal(38,0)"))).first()[0] or 0)
    bits = max(GRAM_BITS, min(63, size.bit_length() + 12))
    counted = stored(_counted(documents, width, size // TILE_BYTES + 1, bits), "counted")
    sketches = counted.where("block is null").select(SKETCH)
    nodes = sketches.where("n > 0 and id is not null").groupBy("mark", "mark2", "n", *PARITY).agg(F.min("id").alias("id"))
    nodes = stored(nodes, "nodes")

    shared = _shared(counted.where("tile is not null").select("tile", "block", "grams", "owners"))
    answers = shared.groupBy("block").agg(F.collect_list(F.struct("owners", "grams", "totals")).alias("answers"))
    blocks = counted.where("block is not null and tile is null").select("block", "marks", "sizes")
    # Sets that stand in several blocks come from each of them, all alike.
    found = _prefixes(blocks.join(answers, "block").drop("block"), percent).dropDuplicates(["mark"])
    sets = stored(found.drop("n").join(nodes.drop("mark2"), "mark").drop("mark"), "sets")
    entries = sets.select("id", "n", *PARITY, F.inline(F.arrays_zip("prefix", "places"))).withColumnsRenamed({"prefix": "gram", "places": "place"})
    several = entries.groupBy("gram").agg(F.min("id").alias("hub"), F.max("id").alias("_last")).where("hub <> _last").drop("_last")
    entries = stored(entries.join(several, "gram"), "entries")

    near = entries.where("id <> hub").select("id", "hub").distinct()
    near = near.join(nodes.alias("a"), F.col("hub") == F.col("a.id")).join(nodes.alias("b"), near["id"] == F.col("b.id"))
    near = near.where(_may_link(percent, False)).select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))
    links = stored(_similar(near, sets, percent), "links")
    links = stored(links.unionByName(_links_between(entries.drop("hub"), components(links), sets, percent)), "links")

    groups = components(links).withColumnRenamed("node", "id")
    named = nodes.join(groups, "id", "left").select("mark", "mark2", F.coalesce("component", "id").alias("component"))
    return sketches.join(named, ["mark", "mark2"], "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"),
        F.when((F.col("n") > 0) & F.col("id").isNotNull(), F.col("component")).otherwise(F.col("id")).alias("component_id"),
    )


def _links_between(entries: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Similar pairs that lie in different groups so far.

    For every n-gram, texts outside its largest group meet all others; members
    of that group never meet each other.
    """
    grouped = entries.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn(
        "component", F.coalesce("component", "id")
    )
    sizes = grouped.groupBy("gram", "component").agg(F.count("*").alias("size"))
    largest = sizes.groupBy("gram").agg(F.max_by("component", F.struct("size", "component")).alias("main"), F.count("*").alias("groups"))
    open_grams = largest.where("groups > 1").drop("groups")
    every = stored(grouped.join(open_grams, "gram"), "open")
    few = every.where("component <> main")
    found = few.alias("a").join(
        every.alias("b"),
        (F.col("a.gram") == F.col("b.gram")) & (F.col("a.component") != F.col("b.component"))
        & ((F.col("b.component") == F.col("b.main")) | (F.col("a.id") < F.col("b.id"))) & _may_link(percent, True),
    )
    return _similar(found.select(F.col("a.id").alias("a"), F.col("b.id").alias("b")), sets, percent)
