"""Jobs over the stored catalogue and price history.

With ``store``, the jobs read the catalogue's newest snapshot there and the
rows that runs have added to the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch import schemas
from shelfwatch.operators import views
from shelfwatch.plans import defaults
from shelfwatch.session import new_work_dir
from shelfwatch.sources import product_store, tables


def active_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All columns of every tracked product."""
    return views.active_products(tables.products(spark, tables_dir))


def recent_prices(spark: SparkSession, tables_dir: str, as_of=None, store: str | None = None) -> DataFrame:
    """Stored price rows of the 90 days before ``as_of``."""
    as_of = defaults.as_of_or_latest(spark, tables_dir, as_of)
    recent = views.recent_prices(tables.prices(spark, tables_dir, store), as_of)
    return recent.select(*schemas.PRICE_COLUMNS)


def product_prices(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Every stored price row with its product's attributes."""
    return views.product_prices(tables.products(spark, tables_dir, store), tables.prices(spark, tables_dir, store))


def latest_prices(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """The current price of each active product."""
    return views.latest_prices(tables.products(spark, tables_dir, store), tables.prices(spark, tables_dir, store))


def latest_prices_by_retailer(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """The current price of each active product at each retailer."""
    return views.latest_prices_by_retailer(
        tables.products(spark, tables_dir, store), tables.prices(spark, tables_dir, store)
    )


def price_as_of(spark: SparkSession, tables_dir: str, at=None, store: str | None = None) -> DataFrame:
    """Each active product's price at instant ``at`` (default: the oldest landed run)."""
    at = defaults.earliest_run(spark, tables_dir) if at is None else at
    return views.price_as_of(tables.products(spark, tables_dir, store), tables.prices(spark, tables_dir, store), at)


def price_history(spark: SparkSession, tables_dir: str, as_of=None, store: str | None = None) -> DataFrame:
    """Every stored price of the 90 days before ``as_of`` with product attributes."""
    as_of = defaults.as_of_or_latest(spark, tables_dir, as_of)
    return views.price_history(tables.products(spark, tables_dir, store), tables.prices(spark, tables_dir, store), as_of)


def product_history(
    spark: SparkSession, tables_dir: str, product_id: str | None = None, store: str | None = None
) -> DataFrame:
    """Every price of one product, from a copy of the history that is kept for such lookups.

    Takes newly appended rows into the copy in ``store`` first. By default, the
    history of the product with the smallest id.
    """
    store = store or new_work_dir(spark, "product-history")
    if product_id is None:
        product_id = tables.prices(spark, tables_dir).agg(F.min("product_id")).first()[0]
    product_store.merge(spark, tables_dir, store)
    return product_store.lookup(spark, tables_dir, store, product_id).drop("product_id")


def view_order(spark: SparkSession, tables_dir: str, as_of=None, store: str | None = None) -> DataFrame:
    """The price history in the views' order, with positions."""
    return views.view_order(price_history(spark, tables_dir, as_of, store))


# Check SQL (DuckDB) over tables registered under their own names. The
# clock default is the newest landed run, as in the jobs above.
AS_OF_SQL = "(SELECT max(run_ts) FROM responses)"

ACTIVE_PRODUCTS_SQL = "SELECT * FROM products WHERE active"

RECENT_PRICES_SQL = f"""
SELECT * FROM prices WHERE scraped_at > {AS_OF_SQL} - INTERVAL 90 DAY
"""

PRODUCT_HISTORY_SQL = """
SELECT DISTINCT id, retailer, price, currency, in_stock, scraped_at
FROM prices WHERE product_id = (SELECT min(product_id) FROM prices)
"""

PRODUCT_PRICES_SQL = """
SELECT p.product_id, p.brand, p.product, p.category, p.type, p.url, p.active,
       x.id AS price_id, x.retailer, x.price, x.currency, x.in_stock, x.scraped_at
FROM products p JOIN prices x ON x.product_id = p.product_id
"""

LATEST_PRICES_SQL = """
SELECT p.product_id, p.brand, p.product, p.category, p.type,
       x.price, x.currency, x.in_stock, x.scraped_at, p.url
FROM products p
JOIN (SELECT *, row_number() OVER (PARTITION BY product_id
                                   ORDER BY scraped_at DESC NULLS FIRST, id DESC) AS rn
      FROM prices) x ON x.product_id = p.product_id AND x.rn = 1
WHERE p.active
"""

LATEST_PRICES_BY_RETAILER_SQL = """
SELECT x.product_id, x.retailer, x.price, x.currency, x.in_stock, x.scraped_at
FROM (SELECT *, row_number() OVER (PARTITION BY product_id, retailer
                                   ORDER BY scraped_at DESC NULLS FIRST, id DESC) AS rn
      FROM prices) x
WHERE x.rn = 1 AND x.product_id IN (SELECT product_id FROM products WHERE active)
"""

PRICE_AS_OF_SQL = """
SELECT x.product_id, x.retailer, x.price, x.currency, x.in_stock, x.scraped_at
FROM (SELECT *, row_number() OVER (PARTITION BY product_id
                                   ORDER BY scraped_at DESC, id DESC) AS rn
      FROM prices
      WHERE scraped_at <= (SELECT min(run_ts) FROM responses)) x
WHERE x.rn = 1 AND x.product_id IN (SELECT product_id FROM products WHERE active)
"""

PRICE_HISTORY_SQL = f"""
SELECT p.product_id, p.brand, p.product, p.category, p.type,
       x.price, x.currency, x.in_stock,
       CAST(timezone('UTC', x.scraped_at) AS DATE) AS date, x.scraped_at
FROM products p JOIN prices x ON x.product_id = p.product_id
WHERE x.scraped_at > {AS_OF_SQL} - INTERVAL 90 DAY
"""
