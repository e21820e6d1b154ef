"""Constraint checks over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.operators import checks
from shelfwatch.sources import tables


def check_foreign_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored price rows whose product is unknown."""
    return checks.unknown_products(tables.prices(spark, tables_dir), tables.products(spark, tables_dir))


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated primary and business keys."""
    return checks.repeated_keys(
        {"products": tables.products(spark, tables_dir), "prices": tables.prices(spark, tables_dir)}
    )


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of the required columns."""
    return checks.null_counts(
        {"products": tables.products(spark, tables_dir), "prices": tables.prices(spark, tables_dir)}
    )


# Check SQL (DuckDB) over tables registered under their own names.
CHECK_FOREIGN_KEY_SQL = """
SELECT x.* FROM prices x
WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = x.product_id)
"""

CHECK_UNIQUE_SQL = """
SELECT 'products' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS value,
       count(*) AS occurrences
FROM products GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'products', 'product_id', product_id, count(*)
FROM products GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'prices', 'id', CAST(id AS VARCHAR), count(*)
FROM prices GROUP BY id HAVING count(*) > 1
"""

CHECK_NOT_NULL_SQL = """
SELECT 'products' AS table_name, c AS column_name, n AS null_count FROM (
  SELECT 'id' AS c, count(*) FILTER (WHERE id IS NULL) AS n FROM products UNION ALL
  SELECT 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM products UNION ALL
  SELECT 'brand', count(*) FILTER (WHERE brand IS NULL) FROM products UNION ALL
  SELECT 'product', count(*) FILTER (WHERE product IS NULL) FROM products UNION ALL
  SELECT 'category', count(*) FILTER (WHERE category IS NULL) FROM products UNION ALL
  SELECT 'type', count(*) FILTER (WHERE type IS NULL) FROM products UNION ALL
  SELECT 'active', count(*) FILTER (WHERE active IS NULL) FROM products)
UNION ALL
SELECT 'prices', c, n FROM (
  SELECT 'id' AS c, count(*) FILTER (WHERE id IS NULL) AS n FROM prices UNION ALL
  SELECT 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM prices UNION ALL
  SELECT 'retailer', count(*) FILTER (WHERE retailer IS NULL) FROM prices UNION ALL
  SELECT 'price', count(*) FILTER (WHERE price IS NULL) FROM prices UNION ALL
  SELECT 'currency', count(*) FILTER (WHERE currency IS NULL) FROM prices)
"""
