"""Several writers of one price history, and lookups of single products in it."""

import glob
import tempfile
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfwatch import schemas
from shelfwatch.operators import lookup
from shelfwatch.plans import nightly, views
from shelfwatch.sources import files, price_store, product_store, tables
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import duck_for, tables_dir


def _new_store():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_writers_at_the_same_time_get_ids_of_their_own(spark):
    store = _new_store()
    base = spark.createDataFrame([(41,)], "id long")
    with ThreadPoolExecutor(6) as pool:
        tops = list(pool.map(lambda n: (price_store.reserve_ids(spark, store, base, n), n), range(1, 25)))
    taken = sorted(k for top, n in tops for k in range(top + 1, top + n + 1))
    assert taken == list(range(42, 42 + sum(range(1, 25))))
    assert not files.publish(spark, f"{store}/id_ranges/1", "again")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_parallel_backfill_equals_one_run_after_another(spark, folder, monkeypatch):
    d, store = tables_dir(folder), _new_store()
    products, landed = tables.products(spark, d), tables.retailer_responses(spark, d)
    # A made-up run whose only price doesn't fit, beside one that does.
    body = '{"catalogEntryView":[{"price":[{"usage":"Offer","value":"%s"}]}]}'
    part = lookup.part_numbers(lookup.active(products)).where("part_number is not null").first().part_number
    when = F.lit("2026-12-30 03:00:00").cast("timestamp")
    bad = spark.createDataFrame(
        [(part, 200, body % price, shop) for price, shop in (("1e9", "Broken"), ("2.5", "New shop"))],
        "part_number string, status int, body string, retailer string",
    ).withColumn("run_ts", when)
    both = landed.unionByName(bad.select(*landed.columns))
    monkeypatch.setattr(tables, "retailer_responses", lambda spark, tables_dir: both)
    found = nightly.parallel_backfill(spark, d, store=store)
    columns = [c for c in schemas.PRICE_COLUMNS if c != "id"]
    expected = []
    for run_ts, shop in both.select("run_ts", "retailer").distinct().collect():
        if shop != "Broken":
            own = both.where((F.col("run_ts") == F.lit(run_ts)) & (F.col("retailer") == shop))
            expected += spark_rows(lookup.collect_prices(products, own, run_ts, shop), columns)
    assert_same_rows(spark_rows(found, columns), expected)
    ids = [r.id for r in found.select("id").collect()]
    assert len(set(ids)) == len(ids) and min(ids) > tables.prices(spark, d).agg(F.max("id")).first()[0]
    failed = spark.read.parquet(f"{glob.glob(f'{store}/reports/*')[0]}/failed_writers").collect()
    assert [r.retailer for r in failed] == ["Broken"]
    again = nightly.parallel_backfill(spark, d, store=store)
    assert sorted(r.id for r in again.collect()) == sorted(ids)
    assert price_store.read_appended(spark, store).count() == len(ids)


def test_product_history_takes_in_appended_rows(spark, monkeypatch):
    d, store = tables_dir("sf0.01"), _new_store()
    busiest = tables.prices(spark, d).groupBy("product_id").count().orderBy(F.col("count").desc()).first().product_id

    def check(product_id):
        got = product_store.lookup(spark, d, store, product_id)
        expected = price_store.read_history(spark, tables.prices(spark, d), store).where(F.col("product_id") == product_id)
        assert_same_rows(spark_rows(got), spark_rows(expected.distinct(), got.columns))

    check(busiest)
    assert product_store.merge(spark, d, store) == 1 and product_store.merge(spark, d, store) == 0
    check(busiest)
    for shop in ("One", "Two", "Three"):
        nightly.price_run(spark, d, retailer=shop, store=store)
        check(busiest)
    with monkeypatch.context() as lost:
        lost.setattr(files, "publish", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            product_store.merge(spark, d, store)
    check(busiest)
    assert product_store.merge(spark, d, store) > 0
    assert len(product_store._listed(spark, store)[1]["parts"]) == 2
    for product_id in (busiest, busiest.lstrip("0"), " " + busiest, "nothing"):
        check(product_id)


def test_a_lookup_skips_most_row_groups(spark, monkeypatch):
    monkeypatch.setattr(product_store, "ROW_GROUP_BYTES", 50_000)
    d, store = tables_dir("sf0.01"), _new_store()
    product_store.merge(spark, d, store)
    name = tables.products(spark, d).agg(F.min("product_id")).first()[0]
    limits = []
    for path in glob.glob(f"{store}/by_product/parts/*/*.parquet"):
        meta = pq.ParquetFile(path).metadata
        limits += [meta.row_group(k).column(1).statistics for k in range(meta.num_row_groups)]
    assert len(limits) >= 4 and sum(s.min <= name <= s.max for s in limits) <= len(limits) / 4
    plan = product_store.lookup(spark, d, store, name)._jdf.queryExecution().executedPlan().toString()
    assert f"EqualTo(product_id,{name})" in plan


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_product_history_equals_its_sql(spark, folder):
    d = tables_dir(folder)
    got = views.product_history(spark, d)
    assert_same_rows(spark_rows(got), duck_rows(duck_for(d), views.PRODUCT_HISTORY_SQL, got.columns))
