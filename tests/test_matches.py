"""Competitor matches against all pairs, on the tables and on made-up names."""

import random

import duckdb
import pytest

from shelfwatch import schemas
from shelfwatch.operators import matches
from shelfwatch.plans import analytics
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import duck_for, tables_dir

COLUMNS = ["product_id", "competitor_id", "similarity", "price", "competitor_price"]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_matches_equal_all_pairs(spark, folder):
    d = tables_dir(folder)
    got = spark_rows(analytics.competitor_matches(spark, d), COLUMNS)
    assert got
    assert_same_rows(got, duck_rows(duck_for(d), analytics.COMPETITOR_MATCHES_SQL, COLUMNS))


@pytest.mark.parametrize("seed", range(3))
def test_matches_equal_all_pairs_on_few_words(spark, seed):
    # Made-up names from few words, so that most similarities tie and some words are in most names.
    rng = random.Random(seed)
    pool = ["Crème", "BALM", "balm", "50ml", "保湿", "night", "Ωmega", "x", "y", "z", "Brand"]
    rows = [
        (k, f"{rng.randrange(10**6)}-{k}", "Brand", rng.choice([" ", "-"]).join(rng.choices(pool, k=rng.randrange(7))),
         rng.choice("AB"), rng.choice(["own", "competitor", "Competitor"]), None, rng.random() < 0.9, None)
        for k in range(150)
    ]
    products = spark.createDataFrame(rows, schemas.PRODUCTS)
    frame = products.toPandas()
    con = duckdb.connect()
    con.register("products", frame)
    con.execute("CREATE TABLE prices (product_id VARCHAR, price DECIMAL(8, 2), scraped_at TIMESTAMP, id BIGINT)")
    expected = duck_rows(con, analytics.COMPETITOR_MATCHES_SQL, COLUMNS[:3])
    assert_same_rows(spark_rows(matches.best_matches(products), COLUMNS[:3]), expected)


def test_search_is_dealt_over_all_tasks(spark):
    # The names to search are few, but each can be compared with very many others.
    found = matches.best_matches(spark.read.schema(schemas.PRODUCTS).parquet(f"{tables_dir('sf0.01')}/products.parquet"))
    tasks = spark.conf.get("spark.sql.shuffle.partitions")
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    dealt = [line for line in plan.splitlines() if "RepartitionByExpression" in line]
    assert dealt and all(line.endswith(f", {tasks}") for line in dealt)
