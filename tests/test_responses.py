"""Response extraction: edge cases and a row-by-row check over whole tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfwatch import schemas
from shelfwatch.functions import responses as rx
from shelfwatch.operators import lookup
from shelfwatch.operators import responses as resp
from shelfwatch.plans import lookups
from shelfwatch.sources import tables
from tests import brute
from tests.compare import assert_same_rows, norm
from tests.conftest import tables_dir

RUN = dt.datetime(2026, 12, 31, 3, 0, 0)

# The response bodies below are made up for the test.


def _body(items, buyable=None, extra=""):
    return '{"catalogEntryView":[' + _entry_text(items, buyable) + extra + "]}"


def _entry_text(items, buyable):
    parts = []
    if buyable is not None:
        parts.append('"buyable":' + buyable)
    parts.append('"price":[' + ",".join(items) + "]")
    return "{" + ",".join(parts) + "}"


def _item(usage, value):
    return '{"usage":"' + usage + '","value":' + value + "}"


PRICE_CASES = [
    ([_item("Offer", '"7.00"'), _item("Display", '"8.00"')], 7.0, 8.0, 12),
    ([_item("Offer", '"5"'), _item("Display", '"8"')], 5.0, 8.0, 38),
    ([_item("Offer", '"5"'), _item("Offer", '"6"'), _item("Offer", '"x"')], 6.0, None, None),
    ([_item("Offer", '"5"'), _item("Display", '"9"'), _item("Display", '"0"')], 5.0, 9.0, 44),
    ([_item("Offer", '"5"'), _item("Display", '"5"')], 5.0, None, None),
    ([_item("Offer", '"0.00"'), _item("Display", '"8"')], 0.0, None, None),
    ([_item("Offer", '"-1"'), _item("Display", '"5"')], -1.0, 5.0, 120),
    ([_item("Offer", "4.5")], 4.5, None, None),
    ([_item("Offer", '" 1e2 "')], 100.0, None, None),
    ([_item("Offer", "0")], None, None, None),
    ([_item("Offer", '""')], None, None, None),
    ([_item("Offer", "null")], None, None, None),
    ([_item("Offer", '"£5"')], None, None, None),
    ([_item("Offer", '"5d"')], None, None, None),
    ([_item("Display", '"5"')], None, None, None),
    ([_item("offer", '"5"')], None, None, None),
]


def _frame(spark, rows):
    return spark.createDataFrame(
        [(pn, status, body, RUN) for pn, status, body in rows], schemas.RESPONSES
    )


def test_price_rules(spark):
    rows = [(f"{10000000 + i}", 200, _body(items)) for i, (items, *_rest) in enumerate(PRICE_CASES)]
    got = {r.part_number: r for r in resp.resolved(_frame(spark, rows)).collect()}
    for i, (_, offer, was, discount) in enumerate(PRICE_CASES):
        r = got[f"{10000000 + i}"]
        assert (r.offer_price, r.was_price, r.discount_pct) == (offer, was, discount), i


ENTRY_CASES = [
    (404, _body([_item("Offer", '"5"')]), False),
    (204, _body([_item("Offer", '"5"')]), False),
    (200, "<html>", False),
    (200, "[1]", False),
    (None, None, False),
    (200, '{"catalogEntryView":', False),
    (200, '{"x":1}', False),
    (200, '{"catalogEntryView":null}', False),
    (200, '{"catalogEntryView":[]}', False),
    (200, '{"catalogEntryView":[{}]}', False),
    (200, '{"catalogEntryView":[{"a":1},{"price":[{"usage":"Offer","value":"5"}]}]}', True),
]


def test_entry_rules(spark):
    rows = [(f"{20000000 + i}", s, b) for i, (s, b, _) in enumerate(ENTRY_CASES)]
    got = {r.part_number: r.has_entry for r in resp.resolved(_frame(spark, rows)).collect()}
    assert [got[f"{20000000 + i}"] for i in range(len(ENTRY_CASES))] == [c[2] for c in ENTRY_CASES]


STOCK_CASES = [(None, True), ('"true"', True), ("true", False), ('"True"', False), ('"false"', False), ("null", False)]


def test_a_body_must_be_json_as_a_whole(spark):
    # Made-up bodies: the first is whole, the others have something after or before it.
    whole = _body([_item("Offer", '"5"')])
    bodies = [whole, f" {whole}\n", whole + " <html>", whole + whole, whole + "}", whole + ",1", f'{whole}, "x"', "", "<p>" + whole]
    rows = spark.createDataFrame([(k, b) for k, b in enumerate(bodies)], "k int, body string")
    read = rx.with_entry(rows.withColumn("status", F.lit(200)))
    found = read.select("k", rx.is_entry(F.col("entry")).alias("entry")).collect()
    assert [r.k for r in sorted(found) if r.entry] == [0, 1]


@pytest.mark.parametrize("job", [lookups.display_price, lookups.price_candidates, lookups.mismatched_items])
def test_bodies_are_parsed_once(spark, job):
    plan = job(spark, tables_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString().lower()
    assert plan.count("parse_json") + plan.count("parsejson") == 1


def test_a_discount_beyond_the_integers_is_null(spark):
    rows = spark.createDataFrame([(-99999999999.0, 0.01), (3.0, 4.0)], "offer double, was double")
    assert [r[0] for r in rows.select(rx.discount_pct(F.col("offer"), F.col("was"))).collect()] == [None, 25]


def test_stock_rules(spark):
    rows = [
        (f"{30000000 + i}", 200, _body([_item("Offer", '"5"')], buyable=b))
        for i, (b, _) in enumerate(STOCK_CASES)
    ]
    # A repeated key keeps its last value.
    rows.append(("39999999", 200, '{"catalogEntryView":[{"buyable":true,"buyable":"true"}]}'))
    got = {r.part_number: r.in_stock for r in resp.resolved(_frame(spark, rows)).collect()}
    assert [got[f"{30000000 + i}"] for i in range(len(STOCK_CASES))] == [c[1] for c in STOCK_CASES]
    assert got["39999999"] is True


def test_conflicting_responses_give_no_entry(spark):
    good = _body([_item("Offer", '"5"')])
    rows = [("40000001", 200, good), ("40000001", 200, good), ("40000002", 200, good), ("40000002", 503, None)]
    got = {r.part_number: (r.responses, r.has_entry) for r in resp.resolved(_frame(spark, rows)).collect()}
    assert got == {"40000001": (1, True), "40000002": (2, False)}


@pytest.mark.parametrize("url,expected", [
    ("x-350g-12345678", "12345678"), ("x-1234567890", "12345678"),
    ("a-7654321-b-12345678", "7654321"), ("x-123456", None), ("", None), (None, None),
    ("x-١٢٣٤٥٦٧٨", None),
])
def test_part_numbers(spark, url, expected):
    df = spark.createDataFrame([("1", url)], "product_id string, url string")
    assert lookup.part_numbers(df).first().part_number == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_entries_match_row_by_row_reading(spark, folder):
    d = tables_dir(folder)
    raw = tables.responses(spark, d).collect()
    expected = []
    for (run_ts, pn), entry in brute.resolved((r.run_ts, r.part_number, r.status, r.body) for r in raw).items():
        if entry is None:
            expected.append((run_ts, pn, False, None, None, None, None, None))
        else:
            offer, display, was, discount, stock = brute.decide(entry)
            expected.append((run_ts, pn, True, offer, display, was, discount, stock))
    got = resp.resolved(tables.responses(spark, d)).select(
        "run_ts", "part_number", "has_entry", "offer_price", "display_price", "was_price",
        "discount_pct", "in_stock",
    ).collect()
    assert_same_rows([tuple(norm(v) for v in r) for r in got], [tuple(norm(v) for v in r) for r in expected])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_candidates_match_row_by_row_reading(spark, folder):
    d = tables_dir(folder)
    raw = tables.responses(spark, d).collect()
    expected = []
    for (run_ts, pn), entry in brute.resolved((r.run_ts, r.part_number, r.status, r.body) for r in raw).items():
        if entry is not None:
            for pos, usage, a in brute.items(entry):
                expected.append((run_ts, pn, pos, usage if usage is None else str(usage), a))
    got = lookups.price_candidates(spark, d).collect()
    assert_same_rows([tuple(norm(v) for v in r) for r in got], [tuple(norm(v) for v in r) for r in expected])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_outcomes_match_row_by_row_reading(spark, folder):
    d = tables_dir(folder)
    run_ts = tables.responses(spark, d).agg(F.max("run_ts")).first()[0]
    raw = tables.responses(spark, d).where(F.col("run_ts") == run_ts).collect()
    decided = brute.resolved((r.run_ts, r.part_number, r.status, r.body) for r in raw)
    expected = []
    for p in tables.products(spark, d).where("active").collect():
        pn = brute.part_number(p.url)
        if pn is None:
            expected.append((p.product_id, pn, "no_part_number", None, None, None, None))
            continue
        entry = decided.get((run_ts, pn))
        if entry is None:
            expected.append((p.product_id, pn, "no_data", None, None, None, None))
            continue
        offer, _, was, discount, stock = brute.decide(entry)
        if offer is None:
            expected.append((p.product_id, pn, "no_price", None, None, None, None))
        else:
            expected.append((p.product_id, pn, "ok", offer, was, discount, stock))
    got = lookups.lookup_outcomes(spark, d, run_ts).select(
        "product_id", "part_number", "outcome", "offer_price", "was_price", "discount_pct", "in_stock"
    ).collect()
    assert_same_rows([tuple(norm(v) for v in r) for r in got], [tuple(norm(v) for v in r) for r in expected])


def _brute_priced(spark, d):
    """{(run_ts, product_id): decision} for every run, read row by row."""
    raw = tables.responses(spark, d).collect()
    decided = brute.resolved((r.run_ts, r.part_number, r.status, r.body) for r in raw)
    runs = sorted({r.run_ts for r in raw})
    active = [p for p in tables.products(spark, d).collect() if p.active]
    out = {}
    for run in runs:
        for p in active:
            pn = brute.part_number(p.url)
            entry = decided.get((run, pn)) if pn else None
            if entry is not None:
                decision = brute.decide(entry)
                if decision[0] is not None:
                    out[(run, p.product_id)] = decision
    return runs, active, out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_promotions_and_streaks_match_row_by_row_reading(spark, folder):
    d = tables_dir(folder)
    runs, active, priced = _brute_priced(spark, d)
    expected = [
        (run, pid, offer, was, discount)
        for (run, pid), (offer, _, was, discount, _) in priced.items()
        if was is not None
    ]
    got = lookups.promotions(spark, d).collect()
    assert_same_rows([tuple(norm(v) for v in r) for r in got], [tuple(norm(v) for v in r) for r in expected])

    streaks = []
    for p in active:
        missed, last = 0, None
        for run in reversed(runs):
            if (run, p.product_id) in priced:
                last = run
                break
            missed += 1
        if missed:
            streaks.append((p.product_id, missed, last))
    got = lookups.missing_streaks(spark, d).collect()
    assert_same_rows([tuple(norm(v) for v in r) for r in got], [tuple(norm(v) for v in r) for r in streaks])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_promotion_spells_match_row_by_row_reading(spark, folder):
    d = tables_dir(folder)
    runs, active, priced = _brute_priced(spark, d)
    expected = []
    for p in active:
        spell = []
        for run in runs + [None]:
            decision = priced.get((run, p.product_id)) if run else None
            if decision is not None and decision[2] is not None:
                spell.append((run, decision[3]))
            elif spell:
                expected.append((p.product_id, spell[0][0], spell[-1][0], len(spell), max(x[1] for x in spell)))
                spell = []
    got = lookups.promotion_spells(spark, d).collect()
    assert_same_rows([tuple(norm(v) for v in r) for r in got], [tuple(norm(v) for v in r) for r in expected])
