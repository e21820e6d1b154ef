"""Property tests on small built tables with odd rows (ties, NULLs, copies, skew)."""

import datetime as dt
import json
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwatch import schemas
from shelfwatch.operators import changes, views
from shelfwatch.operators.ordering import with_position
from tests import brute

T0 = dt.datetime(2026, 1, 1)
SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))

# One product takes most rows; times repeat; prices come from a short list.
price_rows = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "hot", "a", "b"]),
        st.sampled_from(["R1", "R2"]),
        st.sampled_from(["1.00", "1.50", "2.00"]),
        st.one_of(st.none(), st.integers(0, 6)),
        st.booleans(),
    ),
    min_size=1,
    max_size=60,
)


def _table(spark, rows, copies):
    out = []
    for i, (pid, ret, price, day, stock) in enumerate(rows):
        when = None if day is None else T0 + dt.timedelta(days=day)
        out.append((i + 1, pid, ret, Decimal(price), "GBP", stock, when))
    out += [out[i % len(out)] for i in range(copies)]  # replayed copies
    return spark.createDataFrame(out, schemas.PRICES), out


@SETTINGS
@given(rows=price_rows, copies=st.integers(0, 5), parts=st.sampled_from(["1", "3", "7"]))
def test_price_changes_match_brute_force(spark, rows, copies, parts):
    df, raw = _table(spark, rows, copies)
    series = {}
    for r in {r[0]: r for r in raw}.values():
        if r[6] is not None:
            series.setdefault((r[1], r[2]), []).append(r)
    expected = set()
    for items in series.values():
        items.sort(key=lambda r: (r[6], r[0]))
        for prev, cur in zip(items, items[1:]):
            if prev[3] != cur[3]:
                expected.add((cur[0], cur[1], cur[2], cur[6], prev[3], cur[3]))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        got = {tuple(r) for r in changes.price_changes(df).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert got == expected


@SETTINGS
@given(rows=price_rows, copies=st.integers(0, 5))
def test_newest_row_per_product(spark, rows, copies):
    df, raw = _table(spark, rows, copies)
    best = {}
    for r in raw:
        key = (r[6] is None, r[6] or T0, r[0])
        if r[1] not in best or key > best[r[1]][0]:
            best[r[1]] = (key, r)
    got = {r.product_id: r.id for r in views.newest_rows(df, "product_id").collect()}
    assert got == {p: v[1][0] for p, v in best.items()}


@SETTINGS
@given(keys=st.lists(st.tuples(st.sampled_from(["a", "b", "B", "é"]), st.integers(0, 3)), min_size=0, max_size=40))
def test_positions_are_dense_and_ordered(spark, keys):
    df = spark.createDataFrame(keys or [("x", 0)], "k string, v int")
    if not keys:
        df = df.limit(0)
    rows = with_position(df, [F.col("k").asc(), F.col("v").desc()]).collect()
    pos = sorted(r.position for r in rows)
    assert pos == list(range(1, len(keys) + 1))
    ordered = [(r.k.encode(), -r.v) for r in sorted(rows, key=lambda r: r.position)]
    assert ordered == sorted(ordered)


number_text = st.one_of(
    st.from_regex(r"\A[ \t]{0,2}[+-]?[0-9]{1,4}(\.[0-9]{0,3})?([eE][+-]?[0-9]{1,2})?[ \t]{0,2}\Z"),
    st.sampled_from(["5d", "0x1p3", "£5", "nan", "inf", "1_0", "", " ", ".", "+.5", "5.", "١٢"]),
)


@SETTINGS
@given(values=st.lists(number_text, min_size=1, max_size=20))
def test_numeric_text_matches_python_float_rules(spark, values):
    items = ",".join('{"usage":"Offer","value":%s}' % json.dumps(v) for v in values)
    body = '{"catalogEntryView":[{"price":[%s]}]}' % items
    df = spark.createDataFrame([("12345678", 200, body, T0)], schemas.RESPONSES)
    from shelfwatch.operators import responses as resp

    got = resp.resolved(df).first().offer_price
    amounts = [brute.amount(v) for v in values]
    valid = [a for a in amounts if a is not None]
    expected = valid[-1] if valid else None
    assert got == expected


@SETTINGS
@given(url=st.one_of(st.none(), st.text(alphabet="ab-/٣0123456789", max_size=30)))
def test_part_number_matches_python(spark, url):
    df = spark.createDataFrame([("p", url)], "product_id string, url string")
    from shelfwatch.operators.lookup import part_numbers

    assert part_numbers(df).first().part_number == brute.part_number(url)
