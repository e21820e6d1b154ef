"""Approximate answers, item groups and history models.

The approximate queries are checked against exact answers within their
error bounds, item groups against a union-find over the same links, and the
models on small made-up histories and held-out runs.
"""

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shelfwatch import schemas
from shelfwatch.operators import history, models
from shelfwatch.plans import models as model_jobs
from shelfwatch.sources import tables
from tests import brute
from tests.conftest import tables_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_distinct_within_five_percent(spark, folder):
    d = tables_dir(folder)
    exact = defaultdict(set)
    for r in tables.prices(spark, d).where("scraped_at is not null").collect():
        exact[r.scraped_at.date()].add(r.product_id)
    got = {r.date: r.products_estimate for r in model_jobs.approx_daily_distinct_products(spark, d).collect()}
    assert set(got) == set(exact)
    for day, ids in exact.items():
        assert abs(got[day] - len(ids)) <= 0.05 * len(ids)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_category_quantiles_within_rank_bound(spark, folder):
    d = tables_dir(folder)
    as_of = tables.responses(spark, d).agg(F.max("run_ts")).first()[0]
    cats = {r.product_id: r.category for r in tables.products(spark, d).collect()}
    cutoff = as_of - dt.timedelta(days=90)
    seen, per_cat = set(), defaultdict(list)
    for r in tables.prices(spark, d).collect():
        if r.scraped_at is None or r.scraped_at <= cutoff or r.product_id not in cats or r.id in seen:
            continue
        seen.add(r.id)
        per_cat[cats[r.product_id]].append(r.price)
    got = {r.category: r for r in model_jobs.approx_category_price_quantiles(spark, d, as_of).collect()}
    assert set(got) == set(per_cat)
    for cat, values in per_cat.items():
        values.sort()
        n = len(values)
        assert got[cat].rows == n
        for q, value in ((0.5, got[cat].p50), (0.9, got[cat].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_products(spark, folder):
    d = tables_dir(folder)
    counts = Counter(r.product_id for r in tables.prices(spark, d).select("product_id").collect())
    total = sum(counts.values())
    got = {r.product_id: r.rows_estimate for r in model_jobs.approx_heavy_products(spark, d).collect()}
    for pid, n in counts.items():
        if n >= 0.01 * total:
            assert pid in got and abs(got[pid] - n) <= 0.001 * total
        if n < 0.005 * total:
            assert pid not in got


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_item_groups_match_union_find(spark, folder):
    d = tables_dir(folder)
    products = tables.products(spark, d).collect()
    known = {p.product_id for p in products}
    holds = defaultdict(set)
    for p in products:
        pn = brute.part_number(p.url)
        if pn:
            holds[p.product_id].add(pn)
    for u in tables.url_updates(spark, d).collect():
        pn = brute.part_number(u.url)
        if pn and u.product_id in known:
            holds[u.product_id].add(pn)
    parent = {p: p for p in known}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_part = defaultdict(list)
    for pid, parts in holds.items():
        for pn in parts:
            by_part[pn].append(pid)
    for members in by_part.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for p in known:
        groups[find(p)].append(p)
    expected = {p: min(g, key=lambda s: s.encode()) for g in groups.values() for p in g}
    got = {r.product_id: r.group_id for r in model_jobs.item_groups(spark, d).collect()}
    assert got == expected


def _history(spark, rows):
    return spark.createDataFrame(rows, schemas.PRICES)


def test_price_anomalies_flag_planted_errors(spark):
    t0 = dt.datetime(2026, 6, 1, 3, 0)
    # Made-up history for the test: steady prices with planted scraping errors.
    rows = []
    for i in range(60):
        price = 5.00 + (i % 5) * 0.1
        rows.append((i + 1, "p1", "Shop", price, "GBP", True, t0 + dt.timedelta(days=i)))
    rows.append((100, "p1", "Shop", 99999.99, "GBP", True, t0 + dt.timedelta(days=61)))
    rows.append((101, "p1", "Shop", 0.00, "GBP", True, t0 + dt.timedelta(days=62)))
    rows.append((102, "p1", "Shop", 0.05, "GBP", True, t0 + dt.timedelta(days=63)))
    rows.append((103, "p1", "Shop", 5.9, "GBP", True, t0 + dt.timedelta(days=64)))
    rows.append((102, "p1", "Shop", 0.05, "GBP", True, t0 + dt.timedelta(days=63)))  # replayed copy
    from decimal import Decimal

    rows = [(a, b, c, Decimal(str(d)).quantize(Decimal("0.01")), e, f, g) for a, b, c, d, e, f, g in rows]
    got = {r.id: r.reason for r in models.price_anomalies(_history(spark, rows)).collect()}
    assert got == {100: "extreme_jump", 101: "not_positive", 102: "extreme_jump"}


def test_stock_forecast_finds_products_that_run_out(spark):
    # Made-up history for the test: p0 is out of stock two days of three, the others once.
    t0 = dt.datetime(2026, 3, 1, 3, 0)
    rows = []
    for p in range(20):
        for day in range(80):
            out = day % 3 != 0 if p == 0 else day == 10 + p
            rows.append((p * 100 + day, f"p{p}", "Shop", None, "GBP", not out, t0 + dt.timedelta(days=day)))
    products = spark.createDataFrame([(f"p{p}", True) for p in range(20)], "product_id string, active boolean")
    got = models.stock_out_forecast(products, _history(spark, rows), t0 + dt.timedelta(days=90)).collect()
    assert len(got) == 20 and all(r.days == 80 for r in got)
    assert {r.product_id for r in got if r.predicted_out_of_stock} == {"p0"}


def test_stock_forecast_probabilities_match_held_out_rates(spark):
    d = tables_dir("sf0.01")
    prices, products = tables.prices(spark, d), tables.products(spark, d)
    cutoff = dt.datetime(2026, 11, 1)
    forecast = {r.product_id: r for r in models.stock_out_forecast(products, prices, cutoff).collect()}
    later = prices.where((F.col("scraped_at") > cutoff) & F.col("in_stock").isNotNull()).distinct().collect()
    out = [(forecast[r.product_id].out_of_stock_probability, not r.in_stock) for r in later if r.product_id in forecast]
    expected, observed = sum(p for p, _ in out) / len(out), sum(o for _, o in out) / len(out)
    assert abs(expected - observed) < 0.02
    flagged = sum(r.predicted_out_of_stock for r in forecast.values())
    assert 0 < flagged < len(forecast) / 4


def test_grouped_history_is_joined_after_aggregation(spark):
    """Without broadcasts, no join reads single price rows."""
    d = tables_dir("sf0.001")
    at = dt.datetime(2026, 12, 31)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for job in (history.daily_price_summary, history.product_price_range, history.stock_availability):
            plan = job(tables.products(spark, d), tables.prices(spark, d), at)._jdf.queryExecution().optimizedPlan().toString()
            assert plan.index("Join LeftSemi") < plan.index("Aggregate"), plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
