"""The nightly run: write rules, reports and per-run laws."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shelfwatch import schemas
from shelfwatch.operators import lookup, reports
from shelfwatch.plans import catalog, lookups, nightly
from shelfwatch.sources import price_store, tables
from tests import brute
from tests.conftest import tables_dir


def _store():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/history"


def test_price_run_appends_checked_rows_with_new_ids(spark):
    d = tables_dir("sf0.01")
    store = _store()
    run_ts = tables.responses(spark, d).agg(F.max("run_ts")).first()[0]
    rows = nightly.price_run(spark, d, run_ts=run_ts, retailer="Shop", store=store).collect()
    collected = lookups.collect_prices(spark, d, run_ts=run_ts, retailer="Shop").collect()
    assert len(rows) == len(collected) > 0
    top = tables.prices(spark, d).agg(F.max("id")).first()[0]
    ids = [r.id for r in rows]
    assert len(set(ids)) == len(ids) and min(ids) > top
    assert {r.product_id for r in rows} == {r.product_id for r in collected}
    assert all(r.scraped_at == run_ts for r in rows)
    # Folders by UTC scrape date.
    (append,) = os.listdir(f"{store}/appended")
    folders = [x for x in os.listdir(f"{store}/appended/{append}") if not x.startswith(("_", "."))]
    assert folders == ["scrape_date=" + run_ts.strftime("%Y-%m-%d")]
    # A manual re-run appends again, with ids above the first run's.
    again = nightly.price_run(spark, d, run_ts=run_ts, retailer="Shop", store=store).collect()
    assert min(r.id for r in again) > max(ids)
    assert price_store.read_appended(spark, store).count() == 2 * len(rows)
    # Reports are stored next to the history.
    assert os.path.isdir(f"{store}/reports")


def test_dry_run_writes_nothing(spark):
    d = tables_dir("sf0.01")
    before = sorted(os.listdir(d))
    reported = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    summary = nightly.dry_run(spark, d, report_dir=reported).collect()
    lines = spark.read.parquet(f"{reported}/lines").count()
    assert lines == summary[0].active_products
    missing = spark.read.parquet(f"{reported}/missing_products").count()
    assert missing == summary[0].active_products - summary[0].priced_products
    assert len(summary) == 1 and summary[0].action == "dry_run"
    assert summary[0].priced_products == lookups.collect_prices(spark, d).count()
    assert sorted(os.listdir(d)) == before


def test_out_of_range_price_fails_and_writes_nothing(spark):
    store = _store()
    run = dt.datetime(2026, 12, 31, 3, 0)
    products = spark.createDataFrame(
        [(1, "p1", "b", "n", "c", "own", "https://x/12345678", True, None)], schemas.PRODUCTS
    )
    body = '{"catalogEntryView":[{"price":[{"usage":"Offer","value":"1000000"}]}]}'
    responses = spark.createDataFrame([("12345678", 200, body, run)], schemas.RESPONSES)
    history = spark.createDataFrame([], schemas.PRICES)
    with pytest.raises(Exception):
        nightly.run(spark, products, responses, history, store, run, "Shop")
    assert not os.path.exists(f"{store}/appended")


def test_no_active_products_stops_the_run(spark):
    store = _store()
    run = dt.datetime(2026, 12, 31, 3, 0)
    products = spark.createDataFrame(
        [(1, "p1", "b", "n", "c", "own", "https://x/12345678", False, None)], schemas.PRODUCTS
    )
    responses = spark.createDataFrame([], schemas.RESPONSES)
    history = spark.createDataFrame([], schemas.PRICES)
    assert nightly.run(spark, products, responses, history, store, run, "Shop") is None
    summary = reports.summary_row(spark, products.where("active"), products.limit(0), run, False)
    assert summary.count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_priced_plus_missing_equals_active(spark, folder):
    rows = lookups.run_reconciliation(spark, tables_dir(folder)).collect()
    assert rows and all(r.balanced for r in rows)


def test_missing_names_are_sorted_by_code_point_and_keep_repeats(spark):
    # Made-up product names for the test.
    df = spark.createDataFrame([("b",), ("B",), ("a",), ("b",), ("É",)], "product string")
    assert reports.missing_names(df).first().names == "B, a, b, b, É"
    assert reports.missing_names(df.limit(0)).count() == 0


def test_report_line_formats(spark):
    # Made-up outcomes for the test.
    rows = [
        ("1", "Cream", "12345678", "ok", 7.0, 8.0, 12, True),
        ("2", "Balm", "12345679", "ok", -1.0, None, None, False),
        ("3", "Gel", "12345670", "ok", 2.675, None, None, True),
        ("4", "Oil", None, "no_part_number", None, None, None, None),
        ("5", "Wash", "12345671", "no_data", None, None, None, None),
        ("6", "Soap", "12345672", "no_price", None, None, None, None),
    ]
    df = spark.createDataFrame(
        rows,
        "product_id string, product string, part_number string, outcome string, "
        "offer_price double, was_price double, discount_pct int, in_stock boolean",
    )
    got = {r.product_id: r.line for r in reports.report_lines(df).collect()}
    assert got == {
        "1": "  ✓ Cream: £7.00 (was £8.00, -12%) ✓",
        "2": "  ✓ Balm: £-1.00 [OOS]",
        "3": "  ✓ Gel: £2.68 ✓",
        "4": "  ⚠ Oil: no part number in URL",
        "5": "  ⚠ Wash: API returned no data (PN: 12345671)",
        "6": "  ⚠ Soap: no price in API response",
    }


def test_money_rounds_shortest_decimal_half_away(spark):
    from shelfwatch.functions.money import to_money

    df = spark.createDataFrame([(2.675,), (1.005,), (-0.125,), (None,)], "a double")
    got = [r.m for r in df.select(to_money(F.col("a")).alias("m")).collect()]
    assert [str(x) if x is not None else None for x in got] == ["2.68", "1.01", "-0.13", None]


def test_summary_actions(spark):
    active = spark.createDataFrame([("p1",), ("p2",)], "product_id string")
    run = dt.datetime(2026, 12, 31, 3, 0)
    priced = active.limit(1)
    none = active.limit(0)
    assert reports.summary_row(spark, active, priced, run, False).first().action == "inserted"
    assert reports.summary_row(spark, active, none, run, False).first().action == "nothing_collected"
    assert reports.summary_row(spark, active, none, run, True).first().action == "dry_run"


def test_backfill_appends_every_run(spark):
    d = tables_dir("sf0.01")
    store = _store()
    got = lookups.price_backfill(spark, d, retailer="Shop", store=store)
    expected = lookups.backfill_rows(spark, d, retailer="Shop")
    cols = ["product_id", "retailer", "price", "currency", "in_stock", "scraped_at"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, expected.select(*cols).collect()))
    stored = price_store.read_appended(spark, store)
    assert stored.count() == expected.count()
    assert stored.select("id").distinct().count() == stored.count()


def test_conflicts_and_rejected_batches_are_quarantined(spark):
    d = tables_dir("sf0.01")
    q = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pairs = lookups.response_conflicts(spark, d, quarantine=q)
    quarantined = spark.read.parquet(f"{q}/responses")
    assert quarantined.count() == pairs.agg(F.sum("rows")).first()[0]
    from shelfwatch.plans import catalog as catalog_jobs

    q2 = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rejected = {r.batch for r in catalog_jobs.feed_rejections(spark, d, quarantine=q2).collect()}
    files = {r.batch for r in spark.read.parquet(f"{q2}/catalog_files").collect()}
    assert files == rejected


def test_views_read_appended_history(spark):
    from shelfwatch.plans import views as view_jobs

    d = tables_dir("sf0.01")
    store = _store()
    run_ts = tables.responses(spark, d).agg(F.max("run_ts")).first()[0]
    appended = nightly.price_run(spark, d, run_ts=run_ts, retailer="Shop", store=store).count()
    base = view_jobs.product_prices(spark, d).count()
    assert view_jobs.product_prices(spark, d, store=store).count() == base + appended
    hist = view_jobs.price_history(spark, d, as_of=run_ts, store=store)
    assert hist.where(F.col("scraped_at") == run_ts).count() == appended
    assert hist.columns == view_jobs.price_history(spark, d, as_of=run_ts).columns
    recent = view_jobs.recent_prices(spark, d, as_of=run_ts, store=store)
    assert recent.columns == schemas.PRICE_COLUMNS


def test_out_of_range_money_fails_the_job(spark):
    from shelfwatch.functions.money import to_money

    df = spark.createDataFrame([(5.0,), (999999.99,), (999999.995,)], "a double")
    with pytest.raises(Exception):
        df.select(to_money(F.col("a"))).collect()
    ok = spark.createDataFrame([(999999.99,), (-999999.99,)], "a double")
    assert [str(r[0]) for r in ok.select(to_money(F.col("a"))).collect()] == ["999999.99", "-999999.99"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_run_changes_compare_each_run_with_the_one_before(spark, folder):
    d = tables_dir(folder)
    at = sorted(r[0] for r in tables.responses(spark, d).select("run_ts").distinct().collect())[-4:]
    fields = ["outcome", "offer_price", "was_price", "in_stock"]
    states = [
        {r.product_id: [r[f] for f in fields] for r in lookups.lookup_outcomes(spark, d, t).collect()} for t in at
    ]
    expected = {
        (t, p): [v for pair in zip(old[p], new[p]) for v in pair]
        for t, old, new in zip(at[1:], states, states[1:]) for p in new if old[p] != new[p]
    }
    found = {(r[0], r[1]): list(r[2:]) for r in lookups.run_changes(spark, d).collect() if r.run_ts > at[0]}
    assert expected and found == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_mismatched_items_match_a_row_by_row_reading(spark, folder):
    d = tables_dir(folder)
    landed = {}
    for r in tables.responses(spark, d).collect():
        landed.setdefault((r.run_ts, r.part_number), set()).add((r.status, r.body))
    names = {}
    for (run, part), rows in landed.items():
        entry = brute.entry_of(*next(iter(rows))) if len(rows) == 1 else None
        if entry and isinstance(entry.get("name"), str):
            names.setdefault(part, {}).setdefault(entry["name"], []).append(run)
    key = lambda text: " ".join(text.split()).casefold()
    expected = {
        (p.product_id, name): (len(at), max(at))
        for p in tables.products(spark, d).where("active").collect()
        for name, at in names.get(brute.part_number(p.url), {}).items() if key(name) != key(p.product)
    }
    found = {(r.product_id, r.entry_name): (r.runs, r.last_run) for r in lookups.mismatched_items(spark, d).collect()}
    assert found == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_missing_urls_are_found_by_name_and_stored(spark, folder):
    d, store = tables_dir(folder), _store()
    landed = {}
    for r in tables.retailer_responses(spark, d).collect():
        landed.setdefault((r.run_ts, r.retailer, r.part_number), set()).add((r.status, r.body))
    key = lambda text: " ".join(text.split()).casefold()
    parts = {}
    for (_, _, part), rows in landed.items():
        entry = brute.entry_of(*next(iter(rows))) if len(rows) == 1 else None
        if entry and isinstance(entry.get("name"), str):
            parts.setdefault(key(entry["name"]), set()).add(part)
    before = {p.product_id: p for p in tables.products(spark, d).collect()}
    expected = {
        p.product_id: next(iter(parts[key(p.product)])) for p in before.values()
        if p.active and brute.part_number(p.url) is None and len(parts.get(key(p.product), ())) == 1
    }
    found = {r.product_id: r for r in catalog.resolve_missing_urls(spark, d, store).collect()}
    assert {k: r.part_number for k, r in found.items()} == expected
    assert all(brute.part_number(r.url) == r.part_number for r in found.values())
    after = {p.product_id: p for p in tables.products(spark, d, store).collect()}
    assert after.keys() == before.keys()
    for k, p in before.items():
        assert after[k].asDict() == p.asDict() | ({"url": found[k].url} if k in found else {})


def test_mismatched_items_ignore_case_and_spaces_only(spark):
    # Made-up products and responses for the test.
    products = spark.createDataFrame(
        [("a", "Crème  Wash", "u/1234567", True), ("b", "Creme Wash", "u/1234567", True), ("c", "Creme", "u/1234567", False)],
        "product_id string, product string, url string, active boolean",
    )
    body = '{"catalogEntryView":[{"name":" CR\\u00c8ME wash"}]}'
    runs = [(dt.datetime(2026, 1, day), "1234567", 200, body) for day in (1, 2, 2)]
    responses = spark.createDataFrame(runs, "run_ts timestamp, part_number string, status int, body string")
    found = lookup.mismatched_items(products, responses).collect()
    assert [(r.product_id, r.entry_name, r.runs) for r in found] == [("b", " CRÈME wash", 2)]
