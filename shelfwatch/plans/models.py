"""Approximate answers, item groups and history models as jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.operators import groups, models, sketches
from shelfwatch.plans import defaults
from shelfwatch.sources import tables


def approx_daily_distinct_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct products priced per UTC day of the whole history."""
    return sketches.daily_distinct_products(tables.prices(spark, tables_dir))


def approx_category_price_quantiles(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Estimated median and 90th percentile price per category over the window."""
    as_of = defaults.as_of_or_latest(spark, tables_dir, as_of)
    return sketches.category_price_quantiles(
        tables.products(spark, tables_dir), tables.prices(spark, tables_dir), as_of
    )


def approx_heavy_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that hold at least 1% of the stored price rows."""
    return sketches.heavy_products(tables.prices(spark, tables_dir))


def item_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of products pointing at the same retailer item."""
    products = tables.products(spark, tables_dir)
    edges = groups.holdings(products, tables.url_updates(spark, tables_dir))
    return groups.components(products, edges)


def stock_out_forecast(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Which active products are likely out of stock at the next run."""
    as_of = defaults.as_of_or_latest(spark, tables_dir, as_of)
    return models.stock_out_forecast(
        tables.products(spark, tables_dir), tables.prices(spark, tables_dir), as_of
    )


def price_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored prices that look like scraping errors."""
    return models.price_anomalies(tables.prices(spark, tables_dir))
