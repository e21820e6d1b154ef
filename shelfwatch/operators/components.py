"""Connected components of a table of links.

Links always point from the larger node to a smaller one. A round first lets
every link jump to the smallest neighbour of its lower end, then gives all
lower neighbours of a node to the smallest of them. Both halves keep the
components as they are; when a round changes nothing, every node points
straight at the smallest node of its component. A chain of n nodes takes a
number of rounds that grows with the logarithm of n. The loop has no round
limit.

A node with very many links is no bottleneck: minimums are combined before the
shuffle, and each join reads stored tables on both sides, so that adaptive
execution can split a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.session import materialise


def _lowest(links: DataFrame) -> DataFrame:
    return materialise(links.groupBy("a").agg(F.min("b").alias("low")), "lowest")


def _state(links: DataFrame) -> tuple:
    total = F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))
    return tuple(links.agg(F.count(F.lit(1)), total).first())


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node with a link to another.

    ``left`` and ``right`` name the two ends of a link, of one orderable type.
    Links with a null end, links of a node to itself and repeated links add
    nothing; without links the result is empty.
    """
    a, b = F.col(left), F.col(right)
    links = links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    links = materialise(links.distinct(), "links")
    state = _state(links)
    while state[0]:
        low = _lowest(links).select(F.col("a").alias("b"), "low")
        links = links.join(low, "b", "left").select("a", F.coalesce("low", "b").alias("b"))
        links = materialise(links.distinct(), "links")
        low = _lowest(links)
        passed = links.join(low, "a").where(F.col("b") != F.col("low")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = materialise(passed.unionByName(low.withColumnRenamed("low", "b")).distinct(), "links")
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
