"""Deal documents out to shards of nearly equal size, keeping equal texts together.

Documents with equal texts form an atomic group. The groups are put in an order
whose every stretch has large and small ones, and the shards are stretches of
that order. A binary search finds the smallest capacity for which a greedy pass
fills no more than the wanted number of shards; the cuts are then made as even
as that capacity allows.

The search runs on the boundaries between groups. At first the driver reads only
the last boundary in each of ``BOUNDARIES`` equal slots. That narrows down where
any shard can end, and the boundaries there are read again in finer slots, until
none is left out. So the capacity is exactly the smallest one, however many groups
there are, and what is read at once is bounded.

A document's size is its bytes and a fixed overhead; null texts have no bytes
and form one group, as do repeated rows. An empty table gives an empty result, and
extra columns are ignored.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.llm import tables
from shelfwatch.operators.ordering import with_position
from shelfwatch.session import materialise

SHARDS = 40
OVERHEAD = 16
BOUNDARIES = 100_000
_STRETCH = 1 << 14


def _next_cut(ends: np.ndarray, start: int, most: int) -> int:
    """The last boundary that keeps a shard from ``start`` within ``most`` bytes."""
    place = int(np.searchsorted(ends, start + most, "right"))
    return int(ends[place - 1]) if place else start


def fits(ends: np.ndarray, start: int, capacity: int, shards: int) -> bool:
    """Whether the groups after ``start`` fit into ``shards`` shards of ``capacity``."""
    while start < ends[-1] and shards:
        start, before, shards = _next_cut(ends, start, capacity), start, shards - 1
        if start <= before:
            return False
    return start >= ends[-1]


def capacity(ends: np.ndarray, shards: int) -> int:
    """The smallest capacity for which the groups fit, given the cumulated sizes at their boundaries."""
    low, high = -(-int(ends[-1]) // shards), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(ends, 0, middle, shards) else (middle + 1, high)
    return low


def cut(ends: np.ndarray, shards: int) -> list[int]:
    """Where each shard ends, for the smallest capacity."""
    if not len(ends):
        return [0] * shards
    total, low = int(ends[-1]), capacity(ends, shards)
    cuts, start = [], 0
    for left in range(shards, 0, -1):
        goal = start + (total - start) / left
        place = int(np.searchsorted(ends, goal))
        near = sorted((int(e) for e in ends[max(0, place - 1) : place + 1]), key=lambda e: abs(e - goal))
        even = [e for e in near if start < e <= start + low and fits(ends, e, low, left - 1)]
        start = even[0] if even else max(start, _next_cut(ends, start, low))
        cuts.append(start)
    return cuts


def _reach(ends: np.ndarray, least: int, most: int, shards: int) -> list[tuple[int, int]]:
    """Between which sizes each shard can end when filled greedily, for capacities from ``least`` to ``most``.

    ``ends`` may lack boundaries, which only makes the stretches longer.
    """
    out, first, last = [], 0, 0
    for _ in range(shards):
        first, last = max(first, _next_cut(ends, first, least)), min(last + most, int(ends[-1]))
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], last)
        else:
            out.append((first, last))
    return out


def _last_in_slots(groups: DataFrame, stretches: list[tuple[int, int]], slots: int) -> tuple[np.ndarray, bool]:
    """The last boundary in each slot of the given stretches, and whether these are all boundaries there."""
    per_slot = 1 + sum(b - a + 1 for a, b in stretches) // slots
    slot, before = F.lit(None).cast("long"), 0
    for a, b in stretches:
        slot = F.when(F.col("end").between(a, b), before + F.floor((F.col("end") - a) / per_slot)).otherwise(slot)
        before += (b - a) // per_slot + 1
    found = groups.select("end", slot.alias("slot")).where("slot is not null").groupBy("slot")
    rows = found.agg(F.max("end").alias("last"), F.count(F.lit(1)).alias("n")).collect()
    return np.array(sorted(r["last"] for r in rows), np.int64), all(r.n == 1 for r in rows)


def boundaries(groups: DataFrame, shards: int, slots: int = BOUNDARIES) -> np.ndarray:
    """The boundaries that decide the smallest capacity, from groups with their ``end`` and ``bytes``."""
    top = groups.agg(F.max("end").alias("end"), F.max("bytes").alias("bytes")).first()
    if not top.end:
        return np.zeros(0, np.int64)
    ends, complete = _last_in_slots(groups, [(1, top.end)], slots)
    while not complete:
        least = max(-(-top.end // shards), top.bytes)
        more, complete = _last_in_slots(groups, _reach(ends, least, capacity(ends, shards), shards), slots)
        ends = np.union1d(ends, more)
        slots *= 2  # Many shards of very small groups leave more to read.
    return ends


def shard(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """doc_id, size, text_crc32, law, shard, slot and grown_shard for every row of ``docs`` (doc_id, text)."""
    data = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    docs = materialise(
        docs.select(
            F.col("doc_id").cast("long"), (F.octet_length(data) + OVERHEAD).cast("long").alias("size"),
            F.crc32(data).alias("text_crc32"), F.when(F.col("text").isNull(), "null").otherwise(F.md5(data)).alias("content"),
        ),
        "sizes",
    )
    groups = docs.groupBy("content").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    ranked = with_position(groups, [F.desc("bytes"), F.col("content")], "rank")
    # Deal the groups, largest first, to as many stretches as there are shards, back and forth.
    turn, seat = F.floor((F.col("rank") - 1) / shards), (F.col("rank") - 1) % shards
    seat = F.when(turn % 2 == 0, seat).otherwise(shards - 1 - seat)
    per_seat = groups.count() // shards + 1
    ranked = ranked.withColumn("place", seat * per_seat + turn).withColumn("stretch", F.floor(F.col("place") / _STRETCH))
    placed = materialise(_with_ends(ranked), "groups")

    cuts = cut(boundaries(placed, shards), shards)
    of_shard = sum(((F.col("end") > c).cast("int") for c in cuts), F.lit(0))
    placed = placed.select("content", "place", of_shard.alias("shard"))

    rows = docs.join(tables.small_side(placed, 60), "content")
    rows = materialise(with_position(rows, [F.col("place"), F.col("doc_id")], "at"), "placed")
    # One row for each shard.
    firsts = F.broadcast(rows.groupBy("shard").agg(F.min("at").alias("first")))
    return rows.join(firsts, "shard").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", (F.col("at") - F.col("first")).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _with_ends(groups: DataFrame) -> DataFrame:
    """Add ``end``, the bytes of all groups up to and with each one, from sums within and over stretches."""
    within = F.sum("bytes").over(Window.partitionBy("stretch").orderBy("place"))
    groups = materialise(groups.withColumn("within", within), "stretches")
    totals = groups.groupBy("stretch").agg(F.sum("bytes").alias("whole"))
    before = F.sum("whole").over(Window.orderBy("stretch")) - F.col("whole")
    offsets = materialise(totals.select("stretch", before.alias("before")), "offsets")
    return groups.join(tables.small_side(offsets, 16), "stretch").withColumn("end", F.col("before") + F.col("within"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document."""
    return shard(tables.read(spark, tables_dir, "documents"))
