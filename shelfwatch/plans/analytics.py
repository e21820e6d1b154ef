"""Analytics over the stored price history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.operators import changes, comparisons, history, matches, views
from shelfwatch.plans import defaults
from shelfwatch import schemas
from shelfwatch.session import materialise, new_work_dir
from shelfwatch.sources import tables


def _pp(spark: SparkSession, tables_dir: str, store: str | None = None):
    return tables.products(spark, tables_dir), tables.prices(spark, tables_dir, store)


def prices_dedup(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The price history with replayed copies removed, written as a new copy.

    The copy is range-partitioned and sorted by scrape time, so each file
    and row group covers a narrow time span and time-bounded readers skip
    the rest by Parquet statistics, without one small folder per day.
    """
    out = out or new_work_dir(spark, "prices-dedup")
    ordered = history.dedup_in_order(tables.prices(spark, tables_dir), ["scraped_at", "id"])
    ordered.write.mode("errorifexists").parquet(f"{out}/prices")
    return spark.read.schema(schemas.PRICES).parquet(f"{out}/prices")


def price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every price change per product and retailer, in scrape order."""
    return changes.price_changes(tables.prices(spark, tables_dir))


def daily_price_summary(spark: SparkSession, tables_dir: str, as_of=None, store: str | None = None) -> DataFrame:
    """Per product, retailer and day of the window: low, high and closing price."""
    as_of = defaults.as_of_or_latest(spark, tables_dir, as_of)
    return history.daily_price_summary(*_pp(spark, tables_dir, store), as_of)


def product_price_range(spark: SparkSession, tables_dir: str, as_of=None, store: str | None = None) -> DataFrame:
    """Per product over the window: lowest, highest and mean price."""
    as_of = defaults.as_of_or_latest(spark, tables_dir, as_of)
    return history.product_price_range(*_pp(spark, tables_dir, store), as_of)


def stock_availability(spark: SparkSession, tables_dir: str, as_of=None, store: str | None = None) -> DataFrame:
    """Per product: share of recent observations in stock."""
    as_of = defaults.as_of_or_latest(spark, tables_dir, as_of)
    return history.stock_availability(*_pp(spark, tables_dir, store), as_of)


def category_price_summary(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Own against competitor current prices per category."""
    return history.category_price_summary(views.latest_prices(*_pp(spark, tables_dir, store)))


def competitor_matches(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Each own product beside the most similarly named competitor product of its category."""
    products, prices = _pp(spark, tables_dir, store)
    # Read twice, for the own products and for their matches.
    latest = materialise(views.latest_prices(products, prices).select("product_id", "price"), "latest-prices")
    return matches.with_prices(matches.best_matches(products), latest)


def retailer_price_spread(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Cheapest and dearest current retailer price of each active product."""
    return history.retailer_price_spread(views.latest_prices_by_retailer(*_pp(spark, tables_dir, store)))


def unit_prices(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Current price per 100 ml or 100 g of each active product, ranked in its category."""
    return comparisons.unit_prices(views.latest_prices(*_pp(spark, tables_dir, store)))


def price_index(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Monthly price index of own and competitor products per category."""
    return comparisons.price_index(*_pp(spark, tables_dir, store))


def stale_prices(
    spark: SparkSession, tables_dir: str, as_of=None, days: int = defaults.DEFAULT_STALE_DAYS,
    store: str | None = None,
) -> DataFrame:
    """Active products whose newest price is ``days`` or more days old."""
    as_of = defaults.as_of_or_latest(spark, tables_dir, as_of)
    return history.stale_prices(*_pp(spark, tables_dir, store), as_of, int(days))


# Check SQL (DuckDB) over tables registered under their own names. The
# clock default is the newest landed run, as in the jobs above.
_AS_OF = "(SELECT max(run_ts) FROM responses)"
_RECENT_KNOWN = f"""
(SELECT DISTINCT x.* FROM prices x
 WHERE x.scraped_at > {_AS_OF} - INTERVAL 90 DAY
   AND x.product_id IN (SELECT product_id FROM products))
"""

PRICES_DEDUP_SQL = "SELECT DISTINCT * FROM prices"

PRICE_CHANGES_SQL = """
SELECT id, product_id, retailer, scraped_at, old_price, new_price FROM (
  SELECT id, product_id, retailer, scraped_at, price AS new_price,
         lag(price) OVER (PARTITION BY product_id, retailer ORDER BY scraped_at, id) AS old_price
  FROM (SELECT DISTINCT * FROM prices WHERE scraped_at IS NOT NULL))
WHERE old_price IS NOT NULL AND old_price <> new_price
"""

DAILY_PRICE_SUMMARY_SQL = f"""
SELECT product_id, retailer, CAST(timezone('UTC', scraped_at) AS DATE) AS date,
       count(*) AS observations, min(price) AS min_price, max(price) AS max_price,
       arg_max(price, (scraped_at, id)) AS last_price
FROM {_RECENT_KNOWN}
GROUP BY ALL
"""

PRODUCT_PRICE_RANGE_SQL = f"""
SELECT product_id, count(*) AS observations, min(price) AS min_price,
       max(price) AS max_price, avg(CAST(price AS DOUBLE)) AS avg_price
FROM {_RECENT_KNOWN}
GROUP BY ALL
"""

STOCK_AVAILABILITY_SQL = f"""
SELECT product_id, count(in_stock) AS observations,
       CASE WHEN count(in_stock) > 0
            THEN count(*) FILTER (WHERE in_stock) / count(in_stock) END AS in_stock_share
FROM {_RECENT_KNOWN}
GROUP BY ALL
"""

CATEGORY_PRICE_SUMMARY_SQL = """
SELECT p.category, p.type, count(*) AS products, min(x.price) AS min_price,
       max(x.price) AS max_price, avg(CAST(x.price AS DOUBLE)) AS avg_price
FROM products p
JOIN (SELECT *, row_number() OVER (PARTITION BY product_id
                                   ORDER BY scraped_at DESC NULLS FIRST, id DESC) AS rn
      FROM prices) x ON x.product_id = p.product_id AND x.rn = 1
WHERE p.active
GROUP BY ALL
"""

STALE_PRICES_SQL = f"""
SELECT product_id, last_scraped_at,
       CAST(floor((epoch_us({_AS_OF}) - epoch_us(last_scraped_at)) / 86400000000) AS INTEGER)
         AS age_days
FROM (SELECT product_id, max(scraped_at) AS last_scraped_at FROM prices
      WHERE scraped_at IS NOT NULL GROUP BY product_id)
WHERE product_id IN (SELECT product_id FROM products WHERE active)
  AND last_scraped_at <= {_AS_OF} - INTERVAL 7 DAY
"""

RETAILER_PRICE_SPREAD_SQL = """
WITH latest AS (
  SELECT x.product_id, x.retailer, x.price
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id, retailer
                                     ORDER BY scraped_at DESC NULLS FIRST, id DESC) AS rn
        FROM prices) x
  WHERE x.rn = 1 AND x.product_id IN (SELECT product_id FROM products WHERE active)
)
SELECT product_id, count(*) AS retailers,
       arg_min(retailer, (price, retailer)) AS cheapest_retailer, min(price) AS cheapest_price,
       min(retailer) FILTER (WHERE price = dearest) AS dearest_retailer,
       max(price) AS dearest_price,
       CAST(max(price) - min(price) AS DECIMAL(9,2)) AS spread
FROM (SELECT *, max(price) OVER (PARTITION BY product_id) AS dearest FROM latest)
GROUP BY product_id
"""

UNIT_PRICES_SQL = r"""
WITH latest AS (
  SELECT p.product_id, p.category, x.currency, x.price,
         regexp_extract_all(p.product, '(?i)(?:[0-9]+ *x *)?[0-9]+(?:\.[0-9]+)? *(?:ml|l|g|kg)(?:[^\p{L}\p{Nd}]|$)')[-1] AS pack
  FROM products p
  JOIN (SELECT *, row_number() OVER (PARTITION BY product_id
                                     ORDER BY scraped_at DESC NULLS FIRST, id DESC) AS rn
        FROM prices) x ON x.product_id = p.product_id AND x.rn = 1
  WHERE p.active
), sized AS (
  SELECT *, lower(regexp_extract(pack, '(?i)(ml|l|g|kg)[^a-z]*$', 1)) AS u,
         CAST(regexp_extract(pack, '(?i)([0-9.]+) *[a-z]+[^a-z]*$', 1) AS DECIMAL(18,6))
           * coalesce(TRY_CAST(regexp_extract(pack, '(?i)^([0-9]+) *x', 1) AS INTEGER), 1) AS n
  FROM latest WHERE pack IS NOT NULL
), priced AS (
  SELECT product_id, category, currency, CASE WHEN u IN ('ml', 'l') THEN 'ml' ELSE 'g' END AS unit,
         CAST(n * CASE WHEN u IN ('l', 'kg') THEN 1000 ELSE 1 END AS DOUBLE) AS size, price
  FROM sized WHERE n > 0
)
SELECT *, rank() OVER (PARTITION BY category, currency, unit ORDER BY unit_price) AS price_rank
FROM (SELECT * EXCLUDE (price), CAST(round(price * 100 / size + sign(price) * 1e-9, 2) AS DECIMAL(18,2)) AS unit_price
      FROM priced)
"""

PRICE_INDEX_SQL = """
WITH monthly AS (
  SELECT p.category, p.type, x.product_id, x.retailer, x.currency,
         CAST(date_trunc('month', timezone('UTC', x.scraped_at)) AS DATE) AS month, avg(x.price) AS mean
  FROM (SELECT DISTINCT * FROM prices WHERE scraped_at IS NOT NULL AND price > 0) x
  JOIN products p USING (product_id)
  GROUP BY ALL
), months AS (
  SELECT *, lag(month) OVER (PARTITION BY category, type ORDER BY month) AS last_month
  FROM (SELECT DISTINCT category, type, month FROM monthly)
), steps AS (
  SELECT m.category, m.type, m.month, count(b.mean) AS series, coalesce(avg(ln(a.mean / b.mean)), 0) AS change
  FROM months m
  JOIN monthly a ON a.category = m.category AND a.type = m.type AND a.month = m.month
  LEFT JOIN monthly b ON b.product_id = a.product_id AND b.retailer = a.retailer
    AND b.currency = a.currency AND b.month = m.last_month
  GROUP BY ALL
)
SELECT category, type, month, series,
       100 * exp(sum(change) OVER (PARTITION BY category, type ORDER BY month)) AS price_index
FROM steps
"""

COMPETITOR_MATCHES_SQL = r"""
WITH split AS (
    SELECT product_id, category, type,
           list_transform(regexp_extract_all(product, '[\p{L}\p{Nd}]+'), lambda x: lower(x)) AS name_words,
           list_transform(regexp_extract_all(brand, '[\p{L}\p{Nd}]+'), lambda x: lower(x)) AS brand_words
    FROM products WHERE active
), named AS (
    SELECT product_id, category, type,
           list_distinct(list_filter(name_words, lambda x: NOT list_contains(brand_words, x))) AS words
    FROM split
), pairs AS (
    SELECT o.product_id, c.product_id AS competitor_id, len(list_intersect(o.words, c.words)) AS shared,
           len(o.words) + len(c.words) AS total
    FROM named o JOIN named c ON c.category = o.category AND o.type = 'own' AND c.type = 'competitor'
), best AS (
    SELECT product_id, competitor_id, shared / (total - shared) AS similarity,
           row_number() OVER (PARTITION BY product_id ORDER BY shared / (total - shared) DESC, competitor_id) AS rn
    FROM pairs WHERE shared > 0
), latest AS (
    SELECT product_id, price,
           row_number() OVER (PARTITION BY product_id ORDER BY scraped_at DESC NULLS FIRST, id DESC) AS rn
    FROM prices
)
SELECT b.product_id, b.competitor_id, b.similarity, x.price, y.price AS competitor_price
FROM best b
LEFT JOIN latest x ON x.product_id = b.product_id AND x.rn = 1
LEFT JOIN latest y ON y.product_id = b.competitor_id AND y.rn = 1
WHERE b.rn = 1
"""
