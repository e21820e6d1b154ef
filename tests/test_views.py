"""The views and history joins against their check SQL."""

import pytest
from pyspark.sql import functions as F

from shelfwatch.operators import views as operators
from shelfwatch.plans import views
from shelfwatch.sources import tables
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import duck_for, tables_dir

CASES = [
    ("active_products", views.active_products, views.ACTIVE_PRODUCTS_SQL),
    ("recent_prices", views.recent_prices, views.RECENT_PRICES_SQL),
    ("product_prices", views.product_prices, views.PRODUCT_PRICES_SQL),
    ("latest_prices", views.latest_prices, views.LATEST_PRICES_SQL),
    ("latest_prices_by_retailer", views.latest_prices_by_retailer, views.LATEST_PRICES_BY_RETAILER_SQL),
    ("price_as_of", views.price_as_of, views.PRICE_AS_OF_SQL),
    ("price_history", views.price_history, views.PRICE_HISTORY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_view_matches_sql(spark, folder, name, job, sql):
    d = tables_dir(folder)
    df = job(spark, d)
    cols = df.columns
    assert_same_rows(spark_rows(df), duck_rows(duck_for(d), sql, cols))


def test_latest_prices_counts_one_row_per_active_product(spark):
    df = views.latest_prices(spark, tables_dir("sf0.01"))
    assert df.count() == df.select("product_id").distinct().count()


def test_view_order_positions_follow_the_order(spark):
    d = tables_dir("sf0.01")
    rows = views.view_order(spark, d).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r.product_id.encode("utf-8"), -r.scraped_at.timestamp()) for r in rows]
    assert keys == sorted(keys)
    assert len(rows) == views.price_history(spark, d).count()


def test_product_with_very_many_prices_is_joined_in_parts(spark):
    d = tables_dir("sf0.01")
    products, prices = tables.products(spark, d).select("product_id", "brand"), tables.prices(spark, d)
    joined = operators.with_products(products, prices, together=2_000)
    assert joined.columns == products.join(prices, "product_id").columns
    assert_same_rows(spark_rows(joined), spark_rows(products.join(prices, "product_id")))
    # The largest product has more rows than are kept together here.
    plan = joined._jdf.queryExecution().optimizedPlan().toString()
    assert "_part" in plan
    assert prices.groupBy("product_id").count().agg(F.max("count")).first()[0] > 10_000


def test_newest_rows_sort_no_price_rows(spark):
    newest = operators.newest_rows(tables.prices(spark, tables_dir("sf0.01")), "product_id", "retailer")
    plan = newest._jdf.queryExecution().sparkPlan()
    kinds = []
    while plan.children().size():
        kinds.append(plan.nodeName())
        plan = plan.children().apply(0)
    # Below the window there are only hash aggregates: map tasks hold a row a group.
    assert "HashAggregate" in kinds and "SortAggregate" not in kinds
    assert kinds.index("Window") < kinds.index("HashAggregate")
