"""The two published views and the product/price joins under them.

``latest_prices``: the newest stored price row of every active product.
``price_history``: every price of the last 90 days with product attributes.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HISTORY_DAYS = 90
# A join sends at most about this many price rows of one product to one task.
ROWS_TOGETHER = 1_000_000

PRODUCT_ATTRS = ["product_id", "brand", "product", "category", "type"]
LATEST_COLUMNS = [
    "product_id", "brand", "product", "category", "type",
    "price", "currency", "in_stock", "scraped_at", "url",
]
HISTORY_COLUMNS = [
    "product_id", "brand", "product", "category", "type",
    "price", "currency", "in_stock", "date", "scraped_at",
]


def active_products(products: DataFrame) -> DataFrame:
    return products.where(F.col("active"))


def cutoff(as_of, days: int = HISTORY_DAYS) -> F.Column:
    """The instant ``days`` days before ``as_of``; folds to a literal."""
    return F.lit(as_of).cast("timestamp") - F.make_dt_interval(F.lit(days))


def recent_prices(prices: DataFrame, as_of, days: int = HISTORY_DAYS) -> DataFrame:
    """Price rows strictly newer than as_of - days; NULL times drop out.

    The bound is on the stored column itself so it becomes a Parquet
    row-group filter. When the rows come from the date-partitioned history
    store (a ``scrape_date`` column), the matching bound on the folder
    date is added by hand, since Spark does not derive it from the time
    bound, so whole date folders are skipped.
    """
    bound = cutoff(as_of, days)
    recent = prices.where(F.col("scraped_at") > bound)
    if "scrape_date" in prices.columns:
        recent = recent.where(F.col("scrape_date") >= F.date_format(bound, "yyyy-MM-dd"))
    return recent


def with_products(products: DataFrame, prices: DataFrame, together: int = ROWS_TOGETHER) -> DataFrame:
    """Price rows joined to their products, those of a product with very many in several parts.

    Only the few products with more than ``together`` rows are split; their
    attributes are repeated once a part. Without any, it is a plain join.
    """
    rows = F.count(F.lit(1))
    known = prices.where(F.col("product_id").isNotNull())
    large = known.groupBy("product_id").agg(rows.alias("n")).where(F.col("n") > together).collect()
    if not large:
        return products.join(prices, "product_id", "inner")
    counts = F.create_map(*[F.lit(v) for r in large for v in (r["product_id"], -(-r["n"] // together))])
    parts = F.coalesce(F.try_element_at(counts, F.col("product_id")), F.lit(1))
    spread = F.pmod(F.xxhash64(*[c for c in prices.columns if c != "product_id"]), parts).cast("int")
    repeated = products.withColumn("_part", F.explode(F.sequence(F.lit(0), parts.cast("int") - 1)))
    return repeated.join(prices.withColumn("_part", spread), ["product_id", "_part"], "inner").drop("_part")


def product_prices(products: DataFrame, prices: DataFrame) -> DataFrame:
    """Every price row joined to its product, active or not."""
    p = products.select(*PRODUCT_ATTRS, "url", "active")
    q = prices.select(
        F.col("id").alias("price_id"), "product_id", "retailer", "price",
        "currency", "in_stock", "scraped_at",
    )
    return with_products(p, q).select(
        *PRODUCT_ATTRS, "url", "active", "price_id", "retailer", "price",
        "currency", "in_stock", "scraped_at",
    )


def moment_key() -> F.Column:
    """The order of ``newest_first`` as one fixed-width number, the newest highest."""
    ten_to_19 = F.lit(Decimal(10**19)).cast("decimal(20,0)")
    micros = F.coalesce(F.unix_micros("scraped_at"), F.lit(2**63 - 1)).cast("decimal(19,0)")
    return (micros * ten_to_19).cast("decimal(38,0)") + F.col("id").cast("decimal(38,0)")


def newest_first(*partition_cols: str) -> Window:
    """NULL scraped_at first, then the latest time, then the highest id."""
    return Window.partitionBy(*partition_cols).orderBy(
        F.col("scraped_at").desc_nulls_first(), F.col("id").desc()
    )


def newest_rows(prices: DataFrame, *keys: str) -> DataFrame:
    """The newest price row per key.

    First the newest row per key and text column (retailer or currency, which
    have few values): all else has a fixed width, so this is a hash aggregate
    that every map task begins before the shuffle. It sorts nothing and holds one row a
    group, also where one product has a large share of the history. The
    window then chooses among these few.
    """
    kinds = dict(prices.dtypes)
    texts = [c for c in prices.columns if c not in keys and kinds[c] == "string"]
    others = [c for c in prices.columns if c not in (*keys, *texts)]
    newest = prices.withColumn("_moment", moment_key()).groupBy(*keys, *texts).agg(
        *[F.max_by(c, "_moment").alias(c) for c in others]
    )
    ranked = newest.withColumn("_rank", F.row_number().over(newest_first(*keys)))
    return ranked.where(F.col("_rank") == 1).select(*prices.columns)


def latest_prices(products: DataFrame, prices: DataFrame) -> DataFrame:
    """The newest price row of each active product, with its attributes."""
    newest = newest_rows(
        prices.select("id", "product_id", "price", "currency", "in_stock", "scraped_at"),
        "product_id",
    )
    live = active_products(products).select(*PRODUCT_ATTRS, "url")
    return live.join(newest, "product_id", "inner").select(*LATEST_COLUMNS)


def latest_prices_by_retailer(products: DataFrame, prices: DataFrame) -> DataFrame:
    """The newest price row of each active product at each retailer."""
    live = active_products(products).select("product_id")
    newest = newest_rows(
        prices.select("id", "product_id", "retailer", "price", "currency", "in_stock", "scraped_at"),
        "product_id",
        "retailer",
    )
    return newest.join(live, "product_id", "left_semi").select(
        "product_id", "retailer", "price", "currency", "in_stock", "scraped_at"
    )


def price_as_of(products: DataFrame, prices: DataFrame, at) -> DataFrame:
    """Each active product's newest observation at or before ``at``."""
    earlier = prices.where(F.col("scraped_at") <= F.lit(at).cast("timestamp"))
    newest = newest_rows(
        earlier.select("id", "product_id", "retailer", "price", "currency", "in_stock", "scraped_at"),
        "product_id",
    )
    live = active_products(products).select("product_id")
    return newest.join(live, "product_id", "left_semi").select(
        "product_id", "retailer", "price", "currency", "in_stock", "scraped_at"
    )


def price_history(products: DataFrame, prices: DataFrame, as_of, days: int = HISTORY_DAYS) -> DataFrame:
    """Prices of the last ``days`` days with attributes and a UTC date."""
    cols = ["product_id", "price", "currency", "in_stock", "scraped_at"]
    if "scrape_date" in prices.columns:
        cols.append("scrape_date")
    recent = recent_prices(prices.select(*cols), as_of, days)
    attrs = products.select(*PRODUCT_ATTRS)
    joined = with_products(attrs, recent)
    return joined.select(
        *PRODUCT_ATTRS, "price", "currency", "in_stock",
        F.to_date("scraped_at").alias("date"), "scraped_at",
    )


def view_order(history: DataFrame) -> DataFrame:
    """Rows in the views' order with their 1-based position.

    Sorted globally (a range-partitioned sort, no single-partition window);
    positions come from ``zipWithIndex``-style offsets: each partition's
    count, summed over earlier partitions, plus the row's place inside its
    partition.
    """
    from shelfwatch.operators.ordering import with_position

    return with_position(
        history, [F.col("product_id").asc(), F.col("scraped_at").desc()]
    ).select("position", *HISTORY_COLUMNS)
