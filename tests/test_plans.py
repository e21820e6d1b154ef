"""Plan shape: no Python UDFs on the hot path, pruning and pushdown reach the scan."""

import tempfile

import pytest

from shelfwatch.operators import views
from shelfwatch.plans import analytics, catalog, checks, lookups
from shelfwatch.plans import views as view_jobs
from shelfwatch.sources import price_store, tables
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import tables_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")

JVM_ONLY = [
    view_jobs.latest_prices, view_jobs.price_history, lookups.collect_prices,
    lookups.lookup_outcomes, lookups.price_candidates, lookups.outcome_rates_by_run,
    catalog.catalog_normalize, catalog.seed_counts, checks.check_unique,
    analytics.daily_price_summary,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JVM_ONLY, ids=[j.__name__ for j in JVM_ONLY])
def test_no_python_in_plan(spark, job):
    plan = _plan(job(spark, tables_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_time_bound_reaches_the_scan(spark):
    d = tables_dir("sf0.001")
    plan = _plan(view_jobs.price_history(spark, d))
    assert "GreaterThan(scraped_at" in plan


def test_history_store_prunes_date_folders(spark):
    d = tables_dir("sf0.01")
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    price_store.append(tables.prices(spark, d).where("scraped_at is not null"), store)
    stored = price_store.read_appended(spark, store, keep_date=True)
    as_of = tables.responses(spark, d).agg({"run_ts": "max"}).first()[0]
    hist = views.price_history(tables.products(spark, d), stored, as_of)
    plan = _plan(hist)
    assert "PartitionFilters: [isnotnull(scrape_date" in plan and "scrape_date#" in plan
    assert ">= 2026-10-02" in plan
    expected = views.price_history(tables.products(spark, d), tables.prices(spark, d), as_of)
    assert_same_rows(spark_rows(hist), spark_rows(expected))


def test_latest_prices_limits_rows_before_the_shuffle(spark):
    plan = _plan(view_jobs.latest_prices(spark, tables_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan
