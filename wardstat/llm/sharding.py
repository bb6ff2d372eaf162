"""Consistent hashing of rows to shards with virtual nodes and bounded loads.

Every shard owns many points (virtual nodes) on a ring of 64-bit hashes.  A row
belongs to the first point clockwise from the hash of its key.  A shard takes
rows up to its capacity only; the rows beyond it continue clockwise to the next
point whose shard has room.  Loads are therefore bounded by construction, and
rows move between shards only near the arcs that overflow.
"""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.llm.common import carried, with_position

BLOCKS = 4096


def ring_points(shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """The (signed 64-bit ring position, shard) of every virtual node."""
    points = {}
    for shard in range(shards):
        for node in range(virtual_nodes):
            digest = hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest()
            points.setdefault(int.from_bytes(digest, "big", signed=True), shard)
    return sorted(points.items())


def capacities(rows: int, shards: int, slack: float) -> list[int]:
    """Most rows each shard may take; without slack they add up to exactly ``rows``."""
    if slack:
        return [math.ceil((1 + slack) * rows / shards)] * shards
    return [rows // shards + (shard < rows % shards) for shard in range(shards)]


def spread(arcs: list[tuple[int, int, int]], room: list[int]) -> list[tuple[int, int, int]]:
    """Cut arcs (start, rows, owner), given in ring order, into (start, rows, shard) runs.

    Owners fill up first; what exceeds an owner's room continues clockwise.
    """
    room, runs, beyond = list(room), [], []
    for i, (start, rows, owner) in enumerate(arcs):
        kept = min(rows, room[owner])
        room[owner] -= kept
        runs.append((start, kept, owner))
        beyond.append((i, start + kept, rows - kept))
    for i, start, rows in beyond:
        step = i
        while rows:
            step += 1
            owner = arcs[step % len(arcs)][2]
            taken = min(rows, room[owner])
            room[owner] -= taken
            runs.append((start, taken, owner))
            start, rows = start + taken, rows - taken
    return sorted(run for run in runs if run[1])


def assign_shards(
    df: DataFrame, key: str, shards: int = 8, virtual_nodes: int = 64, slack: float = 0.0
) -> DataFrame:
    """Add ``home_shard``, ``shard`` and ``slot`` to every row of ``df``.

    ``home_shard`` owns the row's arc of the ring, ``shard`` is where it lands
    under the load bound, ``slot`` numbers the rows of a shard from 0 without
    gaps.  With ``slack`` 0 shard sizes differ by at most one row; otherwise no
    shard holds more than (1 + slack) times its even share.

    Rows with equal keys share an arc and are told apart by their other
    columns, so one key may hold any share of the rows.  Null keys hash like
    any other value.  An empty table gives an empty result.  Only the ring's
    points and the counts between them reach the driver.  Input columns named
    like an added one are replaced.
    """
    if shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError("shards and virtual_nodes must be positive and slack not negative")
    spark = df.sparkSession
    points = ring_points(shards, virtual_nodes)
    rows = df.select(
        F.xxhash64(F.col(key)).alias("_ring"), F.lit(None).cast("int").alias("_point"),
        F.struct(*(F.col(f"`{c}`") for c in df.columns)).alias("_data"),
    )
    marks = spark.createDataFrame(
        [(at, i) for i, (at, _) in enumerate(points)], "_ring long, _point int"
    ).withColumn("_data", F.lit(None).cast(rows.schema["_data"].dataType))
    ring = with_position(
        rows.unionByName(marks),
        F.col("_ring"), F.col("_point").asc_nulls_first(), F.xxhash64("_data"), name="_position",
    )
    at = dict(ring.where("_point is not null").select("_point", "_position").collect())
    total = ring.count()
    starts = [at[i - 1] + 1 if i else 0 for i in range(len(points))]
    arcs = [(start, at[i] - start, points[i][1]) for i, start in enumerate(starts)]
    # Rows past the last point belong to the first one, as the ring closes there.
    arcs.append((at[len(points) - 1] + 1, total - at[len(points) - 1] - 1, points[0][1]))
    runs = spread(arcs, capacities(total - len(points), shards, slack))

    homes = _cut([(start, n, owner, 0) for start, n, owner in arcs if n], total)
    filled, taken = [0] * shards, []
    for start, n, shard in runs:
        taken.append((start, n, shard, filled[shard]))
        filled[shard] += n
    pieces = _cut(taken, total)
    block = _block(F.col("_position"), total)
    found = ring.where("_point is null").withColumn("_block", block)
    for table, names in ((homes, ("home_shard", "_")), (pieces, ("shard", "_first"))):
        small = spark.createDataFrame(
            table, f"_block long, _from long, _to long, {names[0]} int, {names[1]} long"
        )
        found = found.join(
            F.broadcast(small.withColumnRenamed("_from", f"_{names[0]}_from").withColumnRenamed("_to", f"_{names[0]}_to")),
            "_block",
        ).where(f"_position >= _{names[0]}_from and _position < _{names[0]}_to")
    return found.select(
        *(F.col("_data").getField(c).alias(c) for c in carried(df, ["home_shard", "shard", "slot"])),
        "home_shard", "shard", (F.col("_first") + F.col("_position") - F.col("_shard_from")).alias("slot"),
    )


def _width(total: int) -> int:
    return max(1, -(-total // BLOCKS))


def _block(position, total: int):
    return F.floor(position / F.lit(_width(total))).cast("long")


def _cut(runs: list[tuple[int, int, int, int]], total: int) -> list[tuple[int, int, int, int, int]]:
    """One entry per run and block of positions it touches, so that rows find runs by equality."""
    width = _width(total)
    return [
        (block, start, start + n, shard, first)
        for start, n, shard, first in runs
        for block in range(start // width, (start + n - 1) // width + 1)
    ]
