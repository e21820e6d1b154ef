"""All jobs share one catalogue and one price history; lost runs leave no trace."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shelfwatch.operators import lookup
from shelfwatch.plans import catalog, nightly, views
from shelfwatch.sources import price_store, tables
from tests.conftest import tables_dir


def test_changes_of_the_catalogue_add_up_and_reach_the_views(spark):
    d = tables_dir("sf0.01")
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    removed = {r.product_id for r in tables.product_removals(spark, d).collect()}
    catalog.product_deactivate(spark, d, store=store)
    catalog.product_url_update(spark, d, store=store)
    changed = {r.product_id: r.url for r in tables.products(spark, d, store).collect()}
    catalog.seed_catalog(spark, d, store=store)
    priced = nightly.price_run(spark, d, retailer="Shop", store=store).collect()
    now = {r.product_id: r for r in tables.products(spark, d, store).collect()}
    before = {r.product_id: r for r in tables.products(spark, d).collect()}
    fed = {r.product_id for r in catalog.catalog_normalize(spark, d).collect()}
    assert all(not now[p].active for p in removed & before.keys())
    assert all(now[p].url == url for p, url in changed.items() if p not in fed)
    assert now.keys() > before.keys()
    latest = {r.product_id: r for r in views.latest_prices(spark, d, store=store).collect()}
    assert priced and all(now[r.product_id].active for r in priced)
    assert latest.keys() <= {p for p, r in now.items() if r.active}
    # A stored price without a time counts as the newest.
    times = [(latest[r.product_id].scraped_at, r.scraped_at) for r in priced]
    assert all(newest is None or newest >= at for newest, at in times)


def test_a_lost_run_shows_no_rows_and_its_ids_are_not_used_again(spark, monkeypatch):
    d = tables_dir("sf0.01")
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = nightly.price_run(spark, d, retailer="Shop", store=store).collect()
    write = price_store.append

    def lost(rows, root, cluster=True):
        os.remove(f"{write(rows, root, cluster)}/_SUCCESS")
        raise ConnectionError("the job was lost")

    monkeypatch.setattr(price_store, "append", lost)
    with pytest.raises(ConnectionError):
        nightly.price_run(spark, d, retailer="Shop", store=store)
    monkeypatch.undo()
    assert price_store.read_appended(spark, store).count() == len(first)
    again = nightly.price_run(spark, d, retailer="Shop", store=store).collect()
    assert min(r.id for r in again) > max(r.id for r in first) + len(first)
    history = views.product_prices(spark, d, store=store)
    added = history.where(F.col("retailer") == "Shop")
    assert added.select("price_id").distinct().count() == 2 * len(first)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_seed_and_price_equals_pricing_each_retailer_by_itself(spark, folder):
    d = tables_dir(folder)
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = nightly.seed_and_price(spark, d, store=store).drop("id").collect()
    products = tables.products(spark, d, store)
    landed = tables.retailer_responses(spark, d)
    run_ts = landed.agg(F.max("run_ts")).first()[0]
    expected = []
    for (name,) in landed.select("retailer").distinct().collect():
        own = landed.where(F.col("retailer") == name)
        expected += lookup.collect_prices(products, own, run_ts, name).select(*got[0].__fields__).collect()
    assert sorted(map(repr, got)) == sorted(map(repr, expected))


def test_a_feed_without_a_required_column_changes_nothing(spark, monkeypatch):
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    d = tables_dir("sf0.001")
    # Made-up feed for the test, without a brand column.
    feed = "product_id,product,category,url\np1,Cream,Skin,https://shop.example/1\n"
    row = tables.catalog_files(spark, d).limit(1).withColumn("content", F.lit(feed))
    monkeypatch.setattr(tables, "catalog_files", lambda spark, tables_dir: row)
    with pytest.raises(ValueError, match="brand"):
        nightly.seed_and_price(spark, d, store=store)
    assert os.listdir(store) == []
