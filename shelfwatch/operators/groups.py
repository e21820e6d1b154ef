"""Connected groups of products that point at the same retailer item.

A product holds the part number of its own URL and of every URL requested
for it. Products holding a common part number are linked; groups are the
connected components, labelled by their smallest product_id.

Each holder of a part number is linked with that part's smallest product, one
link per holding, so a part number shared by very many products adds no pairs
among them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.urls import part_number
from shelfwatch.operators.components import connected_components
from shelfwatch.session import materialise


def holdings(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Distinct (product_id, part_number) pairs from current and requested URLs."""
    own = products.select("product_id", part_number("url").alias("part_number"))
    requested = updates.join(products.select("product_id"), "product_id", "left_semi").select(
        "product_id", part_number("url").alias("part_number")
    )
    return own.unionByName(requested).where(F.col("part_number").isNotNull()).distinct()


def components(products: DataFrame, edges: DataFrame) -> DataFrame:
    """product_id and group_id for every product."""
    edges = materialise(edges, "holdings")
    first = materialise(edges.groupBy("part_number").agg(F.min("product_id").alias("first")), "first-holders")
    groups = connected_components(edges.join(first, "part_number"), "product_id", "first")
    every = products.select("product_id").distinct()
    return every.join(groups.withColumnRenamed("node", "product_id"), "product_id", "left").select(
        "product_id", F.coalesce(F.col("component"), F.col("product_id")).alias("group_id")
    )
