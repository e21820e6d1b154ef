"""Fair comparisons of prices: per unit of content, and over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.session import materialise

# A pack size: an optional multiplier, a number and its unit, as in "2x400ml".
PACK = r"(?i)(?:(?<![0-9.])([0-9]+) *x *)?([0-9]+(?:\.[0-9]+)?) *(ml|l|g|kg)(?![\p{L}\p{Nd}])"


def pack_sizes(products: DataFrame) -> DataFrame:
    """``products`` with the unit (ml or g) and size of the last pack size in their name."""
    found = F.try_element_at(F.regexp_extract_all("product", F.lit(PACK), 0), F.lit(-1))
    unit = F.lower(F.regexp_extract(found, PACK, 3))
    packs = F.coalesce(F.regexp_extract(found, PACK, 1).try_cast("decimal(10,0)"), F.lit(1).cast("decimal(10,0)"))
    amount = F.regexp_extract(found, PACK, 2).try_cast("decimal(18,6)")
    times = F.when(unit.isin("l", "kg"), 1000).otherwise(1).cast("decimal(4,0)")
    return products.withColumns({
        "unit": F.when(unit.isin("ml", "l"), "ml").otherwise("g"),
        "size": amount * packs * times,
    }).where(F.col("size") > 0)


def unit_prices(latest: DataFrame) -> DataFrame:
    """Price per 100 ml or 100 g of each current price whose product names its size.

    The rank is among equal category, currency and unit. It is found from the
    number of products at each unit price, so that a large category is never
    sorted as a whole.
    """
    price = (F.col("price") * F.lit(100).cast("decimal(3,0)") / F.col("size")).cast("decimal(18,2)")
    group = ["category", "currency", "unit"]
    priced = materialise(
        pack_sizes(latest).select("product_id", *group, F.col("size").cast("double"), price.alias("unit_price")),
        "unit-prices",
    )
    counts = priced.groupBy(*group, "unit_price").agg(F.count(F.lit(1)).alias("n"))
    cheaper = Window.partitionBy(*group).orderBy("unit_price").rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.withColumn("price_rank", F.coalesce(F.sum("n").over(cheaper), F.lit(0)) + 1).drop("n")
    return priced.join(ranks, [*group, "unit_price"]).select(
        "product_id", *group, "size", "unit_price", "price_rank"
    )


def price_index(products: DataFrame, prices: DataFrame) -> DataFrame:
    """Monthly price index per category and type, 100 in the first month.

    Each month multiplies the index by the geometric mean of the price changes
    of those series (a product at a retailer in a currency) that also had a price
    in the group's previous month, so that a changing range doesn't move it.
    """
    series, group = ["product_id", "retailer", "currency"], ["category", "type"]
    stored = prices.where(F.col("scraped_at").isNotNull() & (F.col("price") > 0))
    monthly = (
        stored.select("id", *series, "price", "scraped_at").distinct()
        .groupBy(*series, F.trunc("scraped_at", "month").alias("month"))
        .agg((F.sum("price").cast("double") / F.count(F.lit(1))).alias("mean"))
    )
    before = Window.partitionBy(*series).orderBy("month")
    steps = monthly.select(
        "product_id", "month",
        F.lag("month").over(before).alias("last_month"),
        F.ln(F.col("mean") / F.lag("mean").over(before)).alias("change"),
    ).join(products.select("product_id", *group), "product_id")
    # Per month, and the month that its series were priced in before: a few rows a group.
    sums = steps.groupBy(*group, "month", "last_month").agg(
        F.count("change").alias("series"), F.sum("change").alias("change")
    )
    in_group = Window.partitionBy(*group).orderBy("month")
    months = sums.select(*group, "month").distinct().withColumn("last_month", F.lag("month").over(in_group))
    chained = months.join(sums, [*group, "month", "last_month"], "left")
    change = F.coalesce(F.col("change") / F.col("series"), F.lit(0.0))
    return chained.select(
        *group, "month",
        F.coalesce("series", F.lit(0)).cast("bigint").alias("series"),
        (F.exp(F.sum(change).over(in_group)) * 100).alias("price_index"),
    )
