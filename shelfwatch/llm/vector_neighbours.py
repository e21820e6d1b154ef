"""Near-duplicate embeddings by NN-descent.

Two vectors are linked when their cosine is at least 0.9. The links are found
with a graph in which every vector lists a few of its nearest neighbours:

1. Random hyperplanes cut the space into small cells, so many times over that the
   ends of a link are likely to share one. Cells that are still large are halved
   along further directions. The members of a cell are compared with each other
   and enter each other's lists.
2. The graph is refined: neighbours of one vector are compared with each other,
   and better ones replace worse, until a round hardly changes anything.
   Neighbours too far away to lead to a link are not listed.
   A list that is full of closer vectors drops links, so every comparison also
   notes which of its members are in one group. These notes are never dropped.
3. A recall audit compares a fixed number of vectors with all others. While too
   small a share of a vector's links lies within the groups found, on average over
   vectors with few links or over those with many, new cells are cut.
4. Where a list is full of links, there may be more than it can hold. Lists are
   therefore enlarged to the vector's whole group (its connected component):
   its members are compared in blocks, of which only the counts are kept.

Equal vectors are represented by the smallest id. Cells, neighbourhoods and
groups of any size are compared in blocks of bounded size. Null, empty and zero
vectors, vectors with null or non-finite components, and rows without an id are
linked with nothing; vectors of different lengths aren't linked either.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.llm import tables
from shelfwatch.operators.components import connected_components
from shelfwatch.session import materialise

COSINE = 0.9
NEIGHBOURS = 10
CUTS = 8
CELL = 128
BLOCK = 512
AUDITED = 1024
RECALL = 0.98
SETTLED = 0.02
ROUNDING = 1e-9
FLOOR = 0.15  # neighbours this much below the cosine of a link are not listed
EDGES = "a long, b long, cosine double, grouped boolean"


def _unit(points: pa.Array) -> np.ndarray:
    """Unit vectors, a row each, from equally long points."""
    rows = np.frombuffer(b"".join(points.to_pylist()), np.float64).reshape(len(points), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def _points(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Vectors that can be linked, as bytes."""
    keep, out = [], []
    for k, vector in enumerate(batch.column("embedding").to_pylist()):
        if vector and None not in vector:
            row = np.array(vector, np.float64) + 0.0
            if np.isfinite(row).all() and row.any():
                keep.append(k)
                out.append(row.tobytes())
    yield pa.RecordBatch.from_arrays([batch.column("vec_id").take(pa.array(keep, pa.int64())), pa.array(out, pa.binary())], ["vec_id", "point"])


def _cuts(bits: int, cosine: float, recall: float) -> int:
    """How many cuts with ``bits`` hyperplanes let the ends of a link share a cell with a chance of ``recall``."""
    shared = (1 - acos(max(-1.0, min(1.0, cosine))) / pi) ** bits
    return max(CUTS, ceil(log(1 - recall) / log(1 - shared))) if shared < 1 and recall < 1 else CUTS


def _cells(bits: int, cuts: range):
    """A row for each vector and cut, with the side of ``bits`` hyperplanes on which it lies."""

    def step(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sizes = np.array([len(p) for p in batch.column("point").to_pylist()])
        for size in np.unique(sizes):
            part = batch.take(pa.array(np.flatnonzero(sizes == size)))
            rows = _unit(part.column("point"))
            for cut in cuts:
                planes = np.random.default_rng([cut, int(size)]).normal(size=(rows.shape[1], bits))
                cell = (rows @ planes > 0) @ (1 << np.arange(bits, dtype=np.int64)) if bits else np.zeros(len(rows), np.int64)
                key = pa.array(np.full(len(rows), f"{cut}/{size}", object), pa.string())
                yield pa.RecordBatch.from_arrays([key, pa.array(cell), part.column("vec_id")], ["cut", "cell", "vec_id"])

    return step


def _along(turn: int):
    """How far each vector lies along a direction that depends on its cut and ``turn``."""

    def step(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        cuts = np.array(batch.column("cut").to_pylist())
        for cut in np.unique(cuts):
            part = batch.take(pa.array(np.flatnonzero(cuts == cut)))
            rows = _unit(part.column("point"))
            direction = np.random.default_rng([*map(int, cut.split("/")), turn]).normal(size=rows.shape[1])
            yield pa.RecordBatch.from_arrays([*part.columns[:3], pa.array(rows @ direction)], ["cut", "cell", "vec_id", "along"])

    return step


def _halved(cells: DataFrame, points: DataFrame) -> DataFrame:
    """Halve cells of more than BLOCK members at the median along one direction after the other."""
    turn = 1
    while True:
        sizes = cells.groupBy("cut", "cell").agg(F.count(F.lit(1)).alias("n"))
        large = materialise(sizes.where(F.col("n") > BLOCK).drop("n"), "large-cells")
        if large.isEmpty():
            return cells
        large = tables.small_side(large, 48)
        members = cells.join(large, ["cut", "cell"]).join(points.select("vec_id", "point"), "vec_id").select("cut", "cell", "vec_id", "point")
        members = tables.map_batches(members, _along(turn), "cut string, cell long, vec_id long, along double")
        # Members in the same direction are told apart by a hash.
        members = materialise(members.withColumn("along", F.col("along") + F.xxhash64("vec_id", "cut", F.lit(turn)) * (ROUNDING / 2**63)), "along")
        middles = materialise(members.groupBy("cut", "cell").agg(F.percentile_approx("along", 0.5).alias("middle")), "middles")
        parts = members.join(tables.small_side(middles, 56), ["cut", "cell"]).select(
            "cut", F.xxhash64("cell", F.lit(turn), F.col("along") > F.col("middle")).alias("cell"), "vec_id"
        )
        cells = materialise(cells.join(large, ["cut", "cell"], "left_anti").unionByName(parts), "cells")
        turn += 1


def _firsts(linked: np.ndarray) -> np.ndarray:
    """The first member of each member's group, from a table of which members are linked."""
    firsts, free = np.arange(len(linked)), linked.any(1)
    for k in np.flatnonzero(free):
        reached = np.array([k]) if free[k] else np.array([], int)
        while len(reached):
            free[reached], firsts[reached] = False, k
            reached = np.flatnonzero(linked[reached].any(0) & free)
    return firsts


def _nearest(floor: float, cosine: float):
    """Each member's nearest neighbours within a block, and the first member of its group there."""

    def step(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, first = np.unique(table.column("vec_id").to_numpy(), return_index=True)
        rows = _unit(table.column("point").combine_chunks().take(pa.array(first)))
        near = rows @ rows.T
        np.fill_diagonal(near, -2)
        n = min(NEIGHBOURS, len(ids) - 1)
        best = np.argpartition(-near, n - 1, axis=1)[:, :n] if n > 0 else np.zeros((len(ids), 0), int)
        a, b = np.repeat(np.arange(len(ids)), n), best.ravel()
        a, b = a[near[a, b] >= floor], b[near[a, b] >= floor]
        firsts = _firsts(near >= cosine)
        others = np.flatnonzero(firsts != np.arange(len(ids)))
        return pa.table({
            "a": np.concatenate([ids[a], ids[others]]),
            "b": np.concatenate([ids[b], ids[firsts[others]]]),
            "cosine": pa.array(np.append(near[a, b], np.zeros(len(others))), mask=np.arange(len(a) + len(others)) >= len(a)),
            "grouped": np.arange(len(a) + len(others)) >= len(a),
        })

    return step


def _in_blocks(members: DataFrame, keys: list[str]) -> DataFrame:
    """Deal the members of each group out to blocks of about BLOCK rows."""
    sizes = materialise(members.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "sizes")
    members = members.join(tables.small_side(sizes, 48), keys)
    return members.withColumn("block", F.pmod(F.xxhash64("vec_id", *keys), F.ceil(F.col("n") / BLOCK)))


def _best(edges: DataFrame) -> DataFrame:
    """The nearest neighbours of each vector among its edges, and all edges within a group, without a cosine if not listed."""
    best = edges.groupBy("a", "b").agg(F.max("cosine").alias("cosine"), F.bool_or("grouped").alias("grouped"))
    order = F.row_number().over(Window.partitionBy("a").orderBy(F.desc_nulls_last("cosine"), "b"))
    best = best.withColumn("place", order).withColumn("cosine", F.when(F.col("place") <= NEIGHBOURS, F.col("cosine")))
    return materialise(best.where("grouped or cosine is not null").drop("place"), "neighbours")


def _refined(edges: DataFrame, points: DataFrame, floor: float, cosine: float) -> DataFrame:
    """Compare the neighbours of each vector with each other."""
    listed = edges.where("cosine is not null")
    both = listed.select(F.col("a").alias("hub"), F.col("b").alias("vec_id")).unionByName(
        listed.select(F.col("b").alias("hub"), F.col("a").alias("vec_id"))
    )
    members = materialise(both.unionByName(listed.select(F.col("a").alias("hub"), F.col("a").alias("vec_id"))).distinct(), "neighbourhoods")
    blocks = _in_blocks(members, ["hub"]).join(points.select("vec_id", "point"), "vec_id")
    found = blocks.groupBy("hub", "block").applyInArrow(_nearest(floor, cosine), EDGES)
    return _best(edges.unionByName(found))


def _truth(points: DataFrame, cosine: float) -> DataFrame:
    """All links of the audited vectors, whose number is fixed, so they are sent to all executors.

    Links that another order of additions may round off are left out.
    """
    chosen = points.orderBy(F.xxhash64("vec_id"), "vec_id").limit(AUDITED).collect()
    by_size: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for size in {len(r.point) for r in chosen}:
        own = [r for r in chosen if len(r.point) == size]
        by_size[size] = np.array([r.vec_id for r in own]), _unit(pa.array([bytes(r.point) for r in own]))
    sent = points.sparkSession.sparkContext.broadcast(by_size)

    def step(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sizes = np.array([len(p) for p in batch.column("point").to_pylist()])
        for size, (ids, rows) in sent.value.items():
            if len(at := np.flatnonzero(sizes == size)):
                part = batch.take(pa.array(at))
                others = part.column("vec_id").to_numpy()
                x, y = np.nonzero(_unit(part.column("point")) @ rows.T >= cosine + ROUNDING)
                apart = others[x] != ids[y]
                yield pa.RecordBatch.from_arrays([pa.array(ids[y][apart]), pa.array(others[x][apart])], ["a", "b"])

    return materialise(tables.map_batches(points.select("vec_id", "point"), step, "a long, b long"), "audit")


def _recall(truth: DataFrame, groups: DataFrame) -> float:
    """The share of an audited vector's links whose ends are in one group.

    It is the lower of two means, over vectors with few links and over those with many.
    """
    for end in ("a", "b"):
        truth = truth.join(groups.select(F.col("node").alias(end), F.col("component").alias(f"of_{end}")), end, "left")
    same = F.coalesce("of_a", "a") == F.coalesce("of_b", "b")
    shares = truth.groupBy("a").agg(F.avg(same.cast("double")).alias("share"), (F.count(F.lit(1)) > NEIGHBOURS).alias("many"))
    return min((r.mean for r in shares.groupBy("many").agg(F.avg("share").alias("mean")).collect()), default=1.0)


def _count_links(cosine: float):
    """How many links each member of a block's first part has with the second."""

    def step(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, part, low, high, copies = (table.column(c).to_numpy() for c in ("vec_id", "part", "low", "high", "copies"))
        rows = _unit(table.column("point").combine_chunks())
        linked = rows @ rows.T >= cosine
        np.fill_diagonal(linked, False)
        if low[0] != high[0]:
            linked &= part[:, None] != part[None, :]
        return pa.table({"vec_id": ids, "links": (linked @ copies).astype(np.int64)})

    return step


def _links_in_groups(groups: DataFrame, points: DataFrame, cosine: float) -> DataFrame:
    members = groups.select(F.col("node").alias("vec_id"), "component").unionByName(
        groups.select(F.col("component").alias("vec_id"), "component").distinct()
    )
    sizes = materialise(members.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("parts")), "sizes")
    blocks = (
        members.join(tables.small_side(sizes, 32), "component")
        .withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .withColumn("low", F.least("part", "other"))
        .withColumn("high", F.greatest("part", "other"))
        .join(points, "vec_id")
    )
    counts = blocks.groupBy("component", "low", "high").applyInArrow(_count_links(cosine), "vec_id long, links long")
    return counts.groupBy("vec_id").agg(F.sum("links").alias("links"))


def link_vectors(vectors: DataFrame, cosine: float = COSINE, recall: float = RECALL) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``vectors`` (vec_id, embedding)."""
    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding")
    valid = materialise(tables.map_batches(vectors.where("vec_id is not null"), _points, "vec_id long, point binary"), "points")
    points = materialise(valid.groupBy("point").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")), "distinct-points")
    copied = materialise(valid.join(points.where("copies > 1").withColumnRenamed("vec_id", "first"), "point").select("vec_id", "first", "copies"), "copies")
    bits, floor = max(0, ceil(log2(max(1, points.count()) / CELL))), cosine - FLOOR
    truth = _truth(points, cosine)
    edges, cuts, least = None, range(0, CUTS), _cuts(bits, cosine, recall)
    while True:
        cells = materialise(tables.map_batches(points.select("vec_id", "point"), _cells(bits, cuts), "cut string, cell long, vec_id long"), "cells")
        members = _halved(cells, points).join(points.select("vec_id", "point"), "vec_id")
        found = members.groupBy("cut", "cell").applyInArrow(_nearest(floor, cosine), EDGES)
        edges = _best(found if edges is None else edges.unionByName(found))
        if cuts.stop < least:
            cuts = range(cuts.stop, min(least, cuts.stop + CUTS))
            continue
        before, n = 0.0, edges.agg(F.sum("cosine")).first()[0] or 0.0
        while n > before * (1 + SETTLED):
            edges = _refined(edges, points, floor, cosine)
            before, n = n, edges.agg(F.sum("cosine")).first()[0] or 0.0
        groups = materialise(connected_components(edges.where("grouped"), "a", "b"), "groups")
        if _recall(truth, groups) >= recall:
            break
        cuts = range(cuts.stop, cuts.stop + CUTS)
    links = materialise(_links_in_groups(groups, points, cosine), "links")
    first = F.coalesce("first", "vec_id")
    return (
        vectors.select("vec_id").join(copied.distinct(), "vec_id", "left")
        .withColumn("first", first)
        .join(links.withColumnRenamed("vec_id", "first"), "first", "left")
        .join(groups.withColumnRenamed("node", "first"), "first", "left")
        .select(
            "vec_id", (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "first").alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of all embeddings."""
    return link_vectors(tables.read(spark, tables_dir, "embeddings"))
