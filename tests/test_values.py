"""Values of a run's prices and reports, and of a batch's new rows, against row-by-row readings."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfwatch import schemas
from shelfwatch.plans import catalog, lookups, nightly
from shelfwatch.sources import tables
from tests import brute
from tests.compare import assert_same_rows, norm, spark_rows
from tests.conftest import tables_dir

FOLDERS = pytest.mark.parametrize("folder", ["sf0.01", "odd"])


def _outcomes(spark, d):
    """{run: {product_id: (outcome, offer, in_stock)}} of every active product."""
    rows = [(r.run_ts, r.part_number, r.status, r.body) for r in tables.responses(spark, d).collect()]
    entries = brute.resolved(rows)
    products = [p for p in tables.products(spark, d).collect() if p.active]
    out = {}
    for run in {row[0] for row in rows}:
        found = out[run] = {}
        for p in products:
            part = brute.part_number(p.url)
            entry = entries.get((run, part))
            offer, *_, in_stock = brute.decide(entry) if entry else (None, None)
            outcome = "no_part_number" if part is None else "no_data" if not entry else "no_price" if offer is None else "ok"
            found[p.product_id] = (outcome, offer, in_stock)
    return out


@FOLDERS
def test_a_run_s_prices_and_missing_products(spark, folder):
    d = tables_dir(folder)
    outcomes = _outcomes(spark, d)
    run = max(outcomes)
    priced = {k: v for k, v in outcomes[run].items() if v[0] == "ok"}
    expected = [(k, "Shop", norm(offer), "GBP", in_stock, norm(run)) for k, (_, offer, in_stock) in priced.items()]
    columns = ["product_id", "retailer", "price", "currency", "in_stock", "scraped_at"]
    assert_same_rows(spark_rows(lookups.price_observations(spark, d, retailer="Shop"), columns), expected)
    for job in (lookups.collect_prices, nightly.prices_append):
        money = job(spark, d, retailer="Shop").withColumn("price", F.col("price").cast("double"))
        assert_same_rows(spark_rows(money, columns), [(*e[:2], norm(round(e[2], 2)), *e[3:]) for e in expected])
    missing = outcomes[run].keys() - priced.keys()
    assert missing and sorted(r.product_id for r in lookups.missing_ids(spark, d).collect()) == sorted(missing)
    rows = tables.products(spark, d).where(F.col("product_id").isin(list(missing)))
    assert_same_rows(spark_rows(lookups.missing_products(spark, d), schemas.PRODUCT_COLUMNS), spark_rows(rows))


@FOLDERS
def test_outcome_rates_of_every_run(spark, folder):
    d = tables_dir(folder)
    expected = []
    for run, found in _outcomes(spark, d).items():
        counts = Counter(outcome for outcome, *_ in found.values())
        expected += [(norm(run), outcome, n, norm(n / len(found))) for outcome, n in counts.items()]
    got = spark_rows(lookups.outcome_rates_by_run(spark, d), ["run_ts", "outcome", "products", "share"])
    assert_same_rows([row for row in got if row[2]], expected)
    balance = {norm(r.run_ts): (r.priced, r.missing, r.balanced) for r in lookups.run_reconciliation(spark, d).collect()}
    for run, found in _outcomes(spark, d).items():
        priced = sum(v[0] == "ok" for v in found.values())
        assert balance[norm(run)] == (priced, len(found) - priced, True)


@FOLDERS
def test_new_products_of_each_batch(spark, folder):
    d = tables_dir(folder)
    stored = {p.product_id: p.id for p in tables.products(spark, d).collect()}
    feed = catalog.catalog_normalize(spark, d).collect()
    landed = {r.batch: r.landed_at for r in tables.catalog_files(spark, d).groupBy("batch").agg(F.max("landed_at").alias("landed_at")).collect()}
    for batch in sorted(landed)[-2:]:
        rows = [r for r in feed if r.batch == batch]
        new = {r.product_id: r for r in rows if r.product_id not in stored}
        if len({r.product_id for r in rows}) < len(rows):
            new = {}
        ids = {r.product_id: r.id for r in catalog.assign_ids(spark, d, batch=batch).collect()}
        assert ids == {k: max(stored.values()) + n for n, k in enumerate(sorted(new), 1)}
        expected = [(*(new[k][c] for c in schemas.FEED_FIELDS), True, norm(landed[batch])) for k in new]
        got = spark_rows(catalog.apply_defaults(spark, d, batch=batch), [*schemas.FEED_FIELDS, "active", "created_at"])
        assert_same_rows(got, expected)
