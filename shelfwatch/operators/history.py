"""Analytics over the stored price history.

Replayed copies share an id and are identical, so "one row per distinct id"
is a plain ``distinct()`` over the selected columns (id included): a hash
aggregate with map-side partial dedup, never a per-key window.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.operators import views


def dedup(prices: DataFrame) -> DataFrame:
    """One row per distinct price id."""
    return prices.distinct()


def dedup_in_order(prices: DataFrame, order: list[str]) -> DataFrame:
    """The rows without their copies, range-partitioned and sorted by ``order``.

    Copies have equal sort keys, so the sort puts them side by side, where all
    but one are dropped: the history is shuffled and sorted only once.
    """
    columns = [*order, *(c for c in prices.columns if c not in order)]
    copies = Window.partitionBy(*columns).orderBy(*order)
    numbered = prices.repartitionByRange(*order).withColumn("_copy", F.row_number().over(copies))
    return numbered.where(F.col("_copy") == 1).drop("_copy").sortWithinPartitions(*order)


def recent_rows(prices: DataFrame, as_of, cols: list[str]) -> DataFrame:
    """Recent price rows, one per id, with ``cols``."""
    dated = ["scrape_date"] if "scrape_date" in prices.columns else []
    recent = views.recent_prices(prices.select("id", *cols, *dated), as_of)
    return dedup(recent.select("id", *cols))


def of_known(grouped: DataFrame, products: DataFrame) -> DataFrame:
    """Groups of products in the catalogue.

    Applied after grouping, so that a join sees a few rows of a product that
    holds much of the history, not all of its prices.
    """
    return grouped.join(products.select("product_id"), "product_id", "left_semi")


def latest_in_group_key() -> F.Column:
    """Ordering key "latest scraped_at, then highest id" as one decimal(38,0).

    Packing both into a fixed-width decimal keeps ``max_by`` a hash
    aggregate with a map-side partial step (a struct key would force a
    sort-based aggregate).
    """
    micros = F.unix_micros("scraped_at").cast("decimal(38,0)")
    return micros * F.lit(Decimal(10**19)).cast("decimal(38,0)") + F.col("id").cast("decimal(38,0)")


def daily_price_summary(products: DataFrame, prices: DataFrame, as_of) -> DataFrame:
    """Per product, retailer and UTC day: observations, low, high and closing price."""
    rows = recent_rows(prices, as_of, ["product_id", "retailer", "price", "scraped_at"])
    grouped = (
        rows.withColumn("date", F.to_date("scraped_at"))
        .groupBy("product_id", "retailer", "date")
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.max_by("price", latest_in_group_key()).alias("last_price"),
        )
    )
    return of_known(grouped, products)


def product_price_range(products: DataFrame, prices: DataFrame, as_of) -> DataFrame:
    """Per product over the window: observations, lowest, highest and mean price."""
    rows = recent_rows(prices, as_of, ["product_id", "price", "scraped_at"])
    grouped = rows.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("observations"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg(F.col("price").cast("double")).alias("avg_price"),
    )
    return of_known(grouped, products)


def stock_availability(products: DataFrame, prices: DataFrame, as_of) -> DataFrame:
    """Per product: observations with a stock flag and the share in stock."""
    rows = recent_rows(prices, as_of, ["product_id", "in_stock", "scraped_at"])
    counted = rows.groupBy("product_id").agg(
        F.count("in_stock").alias("observations"),
        F.count_if(F.col("in_stock")).alias("in_stock_rows"),
    )
    share = F.when(
        F.col("observations") > 0, F.col("in_stock_rows") / F.col("observations")
    ).cast("double")
    shares = counted.select("product_id", "observations", share.alias("in_stock_share"))
    return of_known(shares, products)


def category_price_summary(latest: DataFrame) -> DataFrame:
    """Per category and type of the current prices: count, low, high, mean."""
    return latest.groupBy("category", "type").agg(
        F.count(F.lit(1)).alias("products"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg(F.col("price").cast("double")).alias("avg_price"),
    )


def stale_prices(products: DataFrame, prices: DataFrame, as_of, days: int) -> DataFrame:
    """Active products whose newest price is at least ``days`` days older than as_of."""
    newest = (
        prices.where(F.col("scraped_at").isNotNull())
        .groupBy("product_id")
        .agg(F.max("scraped_at").alias("last_scraped_at"))
    )
    live = products.where(F.col("active")).select("product_id")
    at = F.lit(as_of).cast("timestamp")
    limit = at - F.make_dt_interval(F.lit(days))
    age_micros = F.unix_micros(at) - F.unix_micros(F.col("last_scraped_at"))
    stale = newest.join(live, "product_id", "left_semi").where(F.col("last_scraped_at") <= limit)
    return stale.select(
        "product_id",
        "last_scraped_at",
        F.floor(age_micros / F.lit(86_400_000_000)).cast("int").alias("age_days"),
    )


def retailer_price_spread(latest_by_retailer: DataFrame) -> DataFrame:
    """Per product: cheapest and dearest current retailer price and the gap.

    Input: the newest price per product and retailer. Ties on price go to
    the retailer name first in code-point order. Groups hold one row per
    retailer, so the struct minimum and maximum stay small.
    """
    priced = latest_by_retailer.where(F.col("price").isNotNull())
    low = F.min(F.struct(F.col("price"), F.col("retailer")))
    by_product = priced.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("retailers"),
        low.alias("low"),
        F.max("price").alias("dearest_price"),
    )
    dearest = priced.join(
        by_product.select("product_id", "dearest_price"), "product_id"
    ).where(F.col("price") == F.col("dearest_price")).groupBy("product_id").agg(
        F.min("retailer").alias("dearest_retailer")
    )
    out = by_product.join(dearest, "product_id")
    return out.select(
        "product_id",
        "retailers",
        F.col("low.retailer").alias("cheapest_retailer"),
        F.col("low.price").alias("cheapest_price"),
        "dearest_retailer",
        "dearest_price",
        (F.col("dearest_price") - F.col("low.price")).cast("decimal(9,2)").alias("spread"),
    )
