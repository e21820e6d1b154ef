"""The catalogue through time, and runs priced by the catalogue of their night."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shelfwatch import schemas
from shelfwatch.operators import catalog_history as versions
from shelfwatch.plans import catalog, nightly, views
from shelfwatch.sources import catalog_store, price_store, tables
from tests import brute
from tests.compare import assert_same_rows, norm, spark_rows
from tests.conftest import tables_dir

FIELDS = "file string, batch string, record int, product_id string, brand string, product string, category string, type string, url string"


def _time(day, hour=0):
    return dt.datetime(2026, 11, day, hour)


def _replayed(products, files, feed, updates, removals):
    """The same events read to Python and applied one by one."""
    landed, batches = {}, defaultdict(list)
    for r in files.collect():
        landed[r.batch] = max(landed.get(r.batch, r.landed_at), r.landed_at)
    for r in feed.collect():
        batches[r.batch].append((r.product_id, r.brand, r.product, r.category, r.type, r.url))
    stored = {r.product_id: (r.brand, r.product, r.category, r.type, r.url, r.active) for r in products.collect()}
    return brute.catalogue_versions(
        stored,
        [(landed[batch], batch, rows) for batch, rows in batches.items()],
        [tuple(r) for r in updates.select("product_id", "url", "updated_at").collect()],
        [tuple(r) for r in removals.select("product_id", "requested_at").collect()],
    )


def _check(products, files, feed, updates, removals):
    got = versions.versions(versions.events(products, files, feed, updates, removals))
    expected = _replayed(products, files, feed, updates, removals)
    assert_same_rows(spark_rows(got, versions.VERSION_COLUMNS), [tuple(norm(v) for v in row) for row in expected])
    return expected


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_history_matches_a_replay_of_the_tables(spark, folder):
    d = tables_dir(folder)
    expected = _check(
        tables.products(spark, d), tables.catalog_files(spark, d), catalog.catalog_normalize(spark, d),
        tables.url_updates(spark, d), tables.product_removals(spark, d),
    )
    assert catalog.catalog_history(spark, d).count() == len(expected)


# Made-up events: changes to ids before and after they exist, several events at
# one time, a change that is taken back at the same time, and a rejected batch.
def _made_up(spark):
    products = spark.createDataFrame(
        [(1, "1", "A", "One", "Skin", "own", "u1", True, None), (2, "2", "B", "Two", "Skin", "own", None, False, None)],
        schemas.PRODUCTS,
    )
    files = spark.createDataFrame(
        [("a", "b1", _time(3), ""), ("b", "b1", _time(4), ""), ("c", "b2", _time(6), ""), ("d", "b3", _time(6), ""),
         ("e", "b4", _time(9), "")],
        schemas.CATALOG_FILES,
    )
    feed = spark.createDataFrame(
        [("a", "b1", 1, "3", "C", "Three", "Hair", "own", "u3"), ("b", "b1", 1, "1", "A", "One", "Skin", "own", "u1"),
         ("c", "b2", 1, "3", "C", "Three!", "Hair", "own", "u4"), ("d", "b3", 1, "3", "C", "Three", "Hair", "own", "u3"),
         ("d", "b3", 2, "2", "B", "Two", "Skin", "own", None),
         ("e", "b4", 1, "4", "D", "Four", "Hair", "own", None), ("e", "b4", 2, "4", "D", "Four", "Hair", "own", None)],
        FIELDS,
    )
    updates = spark.createDataFrame(
        [("3", "early", _time(2)), ("3", "same", _time(4)), ("1", None, _time(5)), ("1", "v", _time(5)), ("1", "w", _time(5)),
         ("4", "never", _time(10)), ("1", None, _time(7)), ("1 ", "x", _time(8))],
        schemas.URL_UPDATES,
    )
    removals = spark.createDataFrame(
        [("3", _time(1)), ("3", _time(8)), ("1", _time(7)), ("1", _time(7)), ("9", _time(7))], schemas.PRODUCT_REMOVALS
    )
    return products, files, feed, updates, removals


def test_history_matches_a_replay_of_made_up_events(spark):
    expected = _check(*_made_up(spark))
    by_id = defaultdict(list)
    for row in expected:
        by_id[row[0]].append((row[6], row[7], row[8]))
    assert by_id["1"] == [("u1", True, None), ("w", True, _time(5)), (None, False, _time(7))]
    assert by_id["3"] == [("same", True, _time(4)), ("u3", True, _time(6)), ("u3", False, _time(8))]
    assert len(by_id["2"]) == 1 and "4" not in by_id


def test_history_of_nothing_is_empty(spark):
    empty = [df.limit(0) for df in _made_up(spark)]
    assert versions.versions(versions.events(*empty)).count() == 0


def test_newest_catalogue_numbers_new_products_by_arrival(spark):
    products, *events = _made_up(spark)
    history = versions.versions(versions.events(products, *events))
    rows = {r.product_id: r for r in versions.newest_catalogue(products, history).collect()}
    assert {pid: r.id for pid, r in rows.items()} == {"1": 1, "2": 2, "3": 3}
    assert rows["3"].created_at == _time(4) and not rows["3"].active and rows["1"].url is None


def test_a_later_url_does_not_reach_back(spark):
    products, *events = _made_up(spark)
    history = versions.versions(versions.events(products, *events)).withColumn(
        "url", F.when(F.col("url") == "same", "x/1111111").when(F.col("url") == "u3", "x/2222222")
    )
    # Made-up responses of two nights for both part numbers.
    body = '{"catalogEntryView":[{"price":[{"usage":"Offer","value":"%s"}]}]}'
    landed = spark.createDataFrame(
        [(part, 200, body % price, _time(day), "Shop")
         for day in (3, 5, 6, 8) for part, price in (("1111111", "1.00"), ("2222222", "2.00"))],
        schemas.RETAILER_RESPONSES,
    )
    got = versions.priced_nights(history, landed, "GBP").select("product_id", "scraped_at", "price").collect()
    assert {(r.product_id, r.scraped_at.day, str(r.price)) for r in got} == {("3", 5, "1.00"), ("3", 6, "2.00")}
    missing = versions.unpriced_nights(history, landed.select("run_ts"), versions.priced_nights(history, landed, "GBP"))
    assert {(r.product_id, r.run_ts.day) for r in missing.collect()} == {("1", 3), ("1", 5), ("1", 6)}


def _observed(spark, folder):
    """Every night priced row by row in Python."""
    history = [tuple(r) for r in catalog.catalog_history(spark, folder).collect()]
    by_retailer = defaultdict(list)
    for r in tables.retailer_responses(spark, folder).collect():
        by_retailer[r.retailer].append((r.run_ts, r.part_number, r.status, r.body))
    live = defaultdict(list)
    for pid, _, _, _, _, _, url, active, start, end in history:
        if active and brute.part_number(url):
            live[brute.part_number(url)].append((pid, start, end))
    for retailer, rows in by_retailer.items():
        for (run, part), entry in brute.resolved(rows).items():
            offer, *_, in_stock = brute.decide(entry) if entry else (None, None)
            for pid, start, end in live[part] if offer is not None else ():
                if (start is None or start <= run) and (end is None or end > run):
                    yield pid, retailer, round(offer, 2), in_stock, run


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_replay_prices_each_night_and_adds_nothing_twice(spark, scratch_dir, folder):
    d, store = tables_dir(folder), f"{scratch_dir}/replay-{folder}"
    columns = ["product_id", "retailer", F.col("price").cast("double"), "in_stock", "scraped_at"]
    first = sorted(tuple(r) for r in nightly.replay_nights(spark, d, store=store).select(*columns).collect())
    assert first == sorted(_observed(spark, d))
    before = price_store.read_appended(spark, store).count()
    second = nightly.replay_nights(spark, d, store=store)
    assert sorted(tuple(r) for r in second.select(*columns).collect()) == first
    assert price_store.read_appended(spark, store).count() == before
    newest = catalog.catalog_history(spark, d).where("valid_to is null")
    assert catalog_store.read_latest(spark, store).count() == newest.count()
    current = newest.where("active").select("product_id")
    assert views.latest_prices(spark, d, store).join(current, "product_id", "left_anti").count() == 0
