"""Table constraints re-expressed as jobs that find violations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.lookup import part_numbers

# Columns the stored tables require, per table.
REQUIRED = {
    "products": ["id", "product_id", "brand", "product", "category", "type", "active"],
    "prices": ["id", "product_id", "retailer", "price", "currency"],
}
# Keys that must be unique, per table.
UNIQUE = {"products": ["id", "product_id"], "prices": ["id"]}


def unknown_products(prices: DataFrame, products: DataFrame) -> DataFrame:
    """Price rows whose product_id names no product (inactive ones count as known)."""
    return prices.join(products.select("product_id"), "product_id", "left_anti").select(
        *prices.columns
    )


def repeated_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, column_name, value (as text), occurrences for repeated keys.

    One grouped count per key on its own type (text only for the repeated
    values); counting is partial before the shuffle, so a hot value costs
    one row per map task.
    """
    parts = []
    for table, cols in UNIQUE.items():
        for col in cols:
            counted = (
                tables[table]
                .groupBy(F.col(col).alias("key"))
                .agg(F.count(F.lit(1)).alias("occurrences"))
                .where(F.col("occurrences") > 1)
            )
            parts.append(
                counted.select(
                    F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                    F.col("key").cast("string").alias("value"), "occurrences",
                )
            )
    return reduce(DataFrame.unionByName, parts)


def null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, column_name, null_count for every required column.

    One pass per table with a single aggregate of all its columns.
    """
    parts = []
    for table, cols in REQUIRED.items():
        counts = tables[table].agg(
            *[F.count_if(F.col(c).isNull()).alias(c) for c in cols]
        )
        pairs = F.array(
            *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in cols]
        )
        parts.append(
            counts.select(F.lit(table).alias("table_name"), F.inline(pairs))
        )
    return reduce(DataFrame.unionByName, parts)


def orphan_responses(responses: DataFrame, products: DataFrame) -> DataFrame:
    """(run_ts, part_number, rows) of responses no product's part number matches."""
    known = part_numbers(products).select("part_number").where(F.col("part_number").isNotNull())
    return (
        responses.join(known.distinct(), "part_number", "left_anti")
        .groupBy("run_ts", "part_number")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def shared_part_numbers(products: DataFrame) -> DataFrame:
    """Part numbers yielded by two or more products, with their sorted ids.

    Products are counted first, so ids are only gathered for part numbers that
    are shared.
    """
    keyed = part_numbers(products).where(F.col("part_number").isNotNull())
    counts = keyed.groupBy("part_number").agg(F.count(F.lit(1)).alias("products"))
    shared = counts.where(F.col("products") >= 2)
    return keyed.join(shared, "part_number").groupBy("part_number", "products").agg(
        F.array_sort(F.collect_list("product_id")).alias("product_ids")
    )
