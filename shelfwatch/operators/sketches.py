"""Approximate answers over the whole price history.

Each one is a single aggregate whose per-group state is a small sketch
(HyperLogLog++ for distinct counts, a quantile summary for percentiles), so
map tasks combine before the shuffle and a hot group costs no more than any
other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators import views

# Relative standard deviation of the distinct-count sketch: 1%, so a 5%
# error is five standard deviations away.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summary: rank error at most n / 10,000.
QUANTILE_ACCURACY = 10_000
# A product holding this share of all rows is reported as dominant.
HEAVY_SHARE = 0.01


def daily_distinct_products(prices: DataFrame) -> DataFrame:
    """date and an estimate of distinct product_ids priced that UTC day."""
    return (
        prices.where(F.col("scraped_at").isNotNull())
        .groupBy(F.to_date("scraped_at").alias("date"))
        .agg(F.approx_count_distinct("product_id", DISTINCT_RSD).alias("products_estimate"))
    )


def category_price_quantiles(products: DataFrame, prices: DataFrame, as_of) -> DataFrame:
    """Per category over the window: exact row count, estimated median and p90."""
    recent = views.recent_prices(prices.select("id", "product_id", "price", "scraped_at"), as_of)
    rows = recent.distinct().join(products.select("product_id", "category"), "product_id", "inner")
    q = F.percentile_approx("price", [0.5, 0.9], QUANTILE_ACCURACY)
    out = rows.groupBy("category").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
    return out.select(
        "category", "rows",
        F.col("q")[0].cast("decimal(8,2)").alias("p50"),
        F.col("q")[1].cast("decimal(8,2)").alias("p90"),
    )


def heavy_products(prices: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Products holding at least ``share`` of all stored rows, with their row counts.

    Counts per product are exact: a grouped count combines in every map
    task, so its cost is one pass and one row per product and task. The
    total enters as a scalar subquery.
    """
    total = prices.select(F.count(F.lit(1))).scalar()
    counted = prices.groupBy("product_id").agg(F.count(F.lit(1)).alias("rows_estimate"))
    return counted.where(F.col("rows_estimate") >= total * F.lit(share))
