"""Catalogue feeds: CSV reading, cleaning, rejection and merging."""

import csv
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from shelfwatch import schemas
from shelfwatch.operators import catalog
from shelfwatch.plans import catalog as catalog_jobs
from shelfwatch.plans import nightly
from shelfwatch.sources import catalog_csv, tables
from shelfwatch.streaming import jobs as streams
from tests.compare import assert_same_rows, norm
from tests.conftest import tables_dir

FIELDS = ["product_id", "brand", "product", "category", "type", "url"]
LANDED = dt.datetime(2026, 11, 2, 6, 0)


def _python_csv(rows):
    out = []
    for file, batch, text in rows:
        if text.startswith("﻿"):
            text = text[1:]
        reader = csv.DictReader(io.StringIO(text, newline=""))
        for i, rec in enumerate(reader, 1):
            vals = [
                None if n not in reader.fieldnames else ("" if rec.get(n) is None else rec[n])
                for n in FIELDS
            ]
            out.append((file, batch, i, *vals))
    return out


def _files(spark, contents):
    return spark.createDataFrame(
        [(f"f{i}.csv", b, LANDED, c) for i, (b, c) in enumerate(contents)], schemas.CATALOG_FILES
    )


# Made-up catalogue files for the test: CRLF, a byte-order mark, quoted
# commas, doubled quotes and line breaks, missing cells, no type column,
# an extra column, another column order and blank lines.
TRICKY = [
    ("2026-01-01", "product_id,brand,product,category,type,url\r\n"
     "1,A,\"Cream, 50ml\",Skin,own,https://x/12345678\r\n"
     "2,B,\"Say \"\"hi\"\"\",Skin,,\r\n\r\n"
     "3,C,\"two\nlines\",Hair,competitor,https://x/87654321\r\n"
     ",D,E,F,G,H\r\n"),
    ("2026-01-01", "﻿url,product_id,notes,brand,category,product\n"
     "https://x/11111111, 007 ,n,Br,Cat,Name\n"
     "https://x/22222222,8\n"),
    ("2026-01-02", "product_id,brand,product,category,type,url\n"
     "　007 ,\tBr ,Name\u001c,Cat,own, \n"
     "7,Br,Name,Cat,own,https://x/33333333"),
    # Quotes inside unquoted fields, and text after a closing quote.
    ("2026-01-03", "product_id,brand,product,category,type,url\n"
     "9,A,5\" cream,Skin,own,https://x/12345678\n"
     "10,A,\"5\"\" balm\" x\"y,Skin,own,\n"
     "11,\"\",a \"b, c\",Skin,own,u\n"),
]


def test_csv_scan_matches_python_csv_on_tricky_files(spark):
    files = _files(spark, TRICKY)
    got = [tuple(norm(v) for v in r) for r in catalog_csv.scan(files).collect()]
    expected = _python_csv([(f"f{i}.csv", b, c) for i, (b, c) in enumerate(TRICKY)])
    assert_same_rows(got, [tuple(norm(v) for v in r) for r in expected])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_csv_scan_matches_python_csv_on_landed_files(spark, folder):
    files = tables.catalog_files(spark, tables_dir(folder))
    got = [tuple(norm(v) for v in r) for r in catalog_csv.scan(files).collect()]
    expected = _python_csv([(r.file, r.batch, r.content) for r in files.collect()])
    assert_same_rows(got, [tuple(norm(v) for v in r) for r in expected])


def test_csv_scan_skips_blank_lines_before_the_header(spark):
    files = _files(spark, [
        ("2026-01-04", "\r\n\nproduct_id,brand\n\n12,A\n13,B"),
        ("2026-01-04", "product_id,brand\r\n"),
        ("2026-01-04", ""),
    ])
    got = catalog_csv.scan(files).select("file", "record", "product_id", "brand").collect()
    assert [tuple(r) for r in got] == [("f0.csv", 1, "12", "A"), ("f0.csv", 2, "13", "B")]


def test_csv_records_carry_their_header_but_not_the_whole_file(spark):
    node = catalog_csv.scan(_files(spark, TRICKY))._jdf.queryExecution().optimizedPlan()
    while node.nodeName() != "Generate":
        node = node.children().apply(0)
    carried = [node.output().apply(i).name() for i in range(node.output().size())]
    assert carried == ["file", "batch", "header", "record", "line"]


def test_csv_files_are_cut_into_parts_before_records(spark):
    # A made-up feed with blank lines, and a quoted line break in every record.
    size = catalog_csv.PART_RECORDS
    lines = [f'{i},"a\n{i}"\n' + "\r\n" * (i % 3) for i in range(1, 2 * size + 1)]
    files = _files(spark, [("2026-01-05", "\n\nproduct_id,brand\n" + "".join(lines))])
    held = [r.lines.count("a\n") for r in catalog_csv.parts(files).orderBy("part").collect()]
    assert held == [size - 1, size, 1]
    got = catalog_csv.scan(files).orderBy("record").select("record", "product_id", "brand").collect()
    assert [tuple(r) for r in got] == [(i, str(i), f"a\n{i}") for i in range(1, 2 * size + 1)]


def test_normalize_rules(spark):
    feed = catalog.normalize(catalog.drop_blank_ids(catalog_csv.scan(_files(spark, TRICKY))))
    rows = {(r.file, r.record): r for r in feed.collect()}
    assert ("f0.csv", 4) not in rows  # blank id dropped
    assert rows[("f0.csv", 2)].type == "" and rows[("f0.csv", 2)].url is None
    assert rows[("f1.csv", 1)].type == "own" and rows[("f1.csv", 1)].product_id == "007"
    assert rows[("f1.csv", 2)].brand == "" and rows[("f1.csv", 2)].url == "https://x/22222222"
    r = rows[("f2.csv", 1)]
    assert (r.product_id, r.brand, r.product, r.url) == ("007", "Br", "Name", None)


def test_rejections_compare_trimmed_ids_exactly(spark):
    feed = catalog.normalize(catalog.drop_blank_ids(catalog_csv.scan(_files(spark, TRICKY))))
    got = {(r.batch, r.product_id, r.occurrences) for r in catalog.rejections(feed).collect()}
    assert got == set()  # '007' and '7' differ; no id repeats within a batch
    repeated = feed.unionByName(feed.where("product_id = '7'"))
    got = {(r.batch, r.product_id, r.occurrences) for r in catalog.rejections(repeated).collect()}
    assert got == {("2026-01-02", "7", 2)}


def _products(spark):
    created = dt.datetime(2025, 1, 1)
    return spark.createDataFrame(
        [
            (10, "1", "A", "Old", "Skin", "own", "https://x/12345678", True, created),
            (11, "2", "B", "Gone", "Skin", "own", "https://x/12345679", False, created),
            (12, "9", "Z", "Untouched", "Skin", "own", "https://x/12345670", True, None),
        ],
        schemas.PRODUCTS,
    )


def _feed(spark, rows, batch="2026-01-01"):
    return spark.createDataFrame(
        [("f.csv", batch, i + 1, *r) for i, r in enumerate(rows)],
        "file string, batch string, record int, product_id string, brand string, product string, "
        "category string, type string, url string",
    )


def test_upsert_rules(spark):
    products = _products(spark)
    feed = _feed(spark, [
        ("1", "A2", "New name", "Skin", "own", None),
        ("2", "B", "Back", "Skin", "", "https://x/00000001"),
        ("5", "N", "Fresh", "Hair", "competitor", "https://x/00000002"),
    ])
    seeded = dt.datetime(2026, 1, 1, 6, 0)
    got = {r.product_id: r for r in catalog.upsert(products, feed, seeded).collect()}
    assert got["1"].url is None and got["1"].brand == "A2" and got["1"].id == 10
    assert got["2"].active is False and got["2"].created_at == dt.datetime(2025, 1, 1)
    assert got["9"].product == "Untouched"
    assert got["5"].id > 12 and got["5"].active is True and got["5"].created_at == seeded
    again = catalog.upsert(catalog.upsert(products, feed, seeded), feed, seeded)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, got.values()))


def test_upsert_fails_on_repeated_id(spark):
    feed = _feed(spark, [("1", "A", "x", "c", "own", None), ("1", "A", "y", "c", "own", None)])
    with pytest.raises(Exception):
        catalog.upsert(_products(spark), feed, dt.datetime(2026, 1, 1)).collect()


def test_changes_preview(spark):
    feed = _feed(spark, [
        ("1", "A", "Old", "Skin", "own", "https://x/12345678"),
        ("2", "B", "Gone", "Skin", "own", None),
        ("7", "N", "Fresh", "Hair", "own", None),
    ])
    got = {r.product_id: r.change for r in catalog.changes(_products(spark), feed).collect()}
    assert got == {"1": "unchanged", "2": "changed", "7": "new"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_seeding_all_batches_equals_applying_them_in_order(spark, folder):
    d = tables_dir(folder)
    products = tables.products(spark, d)
    feed = catalog_jobs.catalog_normalize(spark, d).cache()
    seeded = dt.datetime(2026, 12, 8)
    at_once = catalog.seed_all(products, feed, seeded)
    rejected = {r.batch for r in catalog.rejections(feed).collect()}
    current = products
    for batch in sorted({r.batch for r in feed.select("batch").distinct().collect()}):
        if batch in rejected:
            continue
        current = spark.createDataFrame(
            catalog.upsert(current, feed.where(F.col("batch") == batch), seeded).collect(),
            schemas.PRODUCTS,
        )
    # Ids of new products are open; compare everything else, and the id laws.
    cols = [c for c in schemas.PRODUCT_COLUMNS if c != "id"]
    assert_same_rows(
        [tuple(norm(r[c]) for c in cols) for r in at_once.collect()],
        [tuple(norm(r[c]) for c in cols) for r in current.collect()],
    )
    ids = [r.id for r in at_once.collect()]
    assert len(ids) == len(set(ids))
    old = {r.product_id: r.id for r in products.collect()}
    for r in at_once.collect():
        if r.product_id in old:
            assert r.id == old[r.product_id]
        else:
            assert r.id > max(old.values())
    # Seeding again with the same batches changes nothing.
    twice = catalog.seed_all(at_once, feed, seeded)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, at_once.collect()))


FEED_JOBS = ["seed_counts", "catalog_history", "feed_rejections"]


def _cuts_feeds(df):
    return "regexp_extract_all" in df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("job", FEED_JOBS)
def test_jobs_read_stored_records_instead_of_cutting_feeds_in_each_step(spark, job):
    assert not _cuts_feeds(getattr(catalog_jobs, job)(spark, tables_dir("sf0.001")))


SEEDING_JOBS = [("catalog_upsert", "upsert"), ("seed_catalog", "seed_all")]


@pytest.mark.parametrize("job, step", SEEDING_JOBS)
def test_seeding_reads_stored_records_instead_of_cutting_feeds_in_each_step(spark, monkeypatch, job, step):
    merge, fed = getattr(catalog, step), []
    monkeypatch.setattr(catalog, step, lambda products, feed, at: fed.append(feed) or merge(products, feed, at))
    getattr(catalog_jobs, job)(spark, tables_dir("sf0.001"))
    assert [_cuts_feeds(feed) for feed in fed] == [False]


@pytest.mark.parametrize("job", [
    catalog_jobs.seed_catalog, nightly.replay_nights, nightly.seed_and_price, streams.incremental_ingest,
])
def test_rejected_batches_are_found_in_stored_records(spark, monkeypatch, job):
    find, fed = catalog.rejections, []
    monkeypatch.setattr(catalog, "rejections", lambda feed: fed.append(feed) or find(feed))
    job(spark, tables_dir("sf0.001"))
    assert fed and not any(map(_cuts_feeds, fed))


def test_seed_counts_add_up(spark):
    d = tables_dir("sf0.01")
    counts = catalog_jobs.seed_counts(spark, d).collect()
    seeded = catalog_jobs.seed_catalog(spark, d).count()
    assert seeded == tables.products(spark, d).count() + sum(r.inserted for r in counts)
    assert all(r.inserted == 0 and r.updated == 0 for r in counts if r.rejected)


def test_url_update_takes_latest_request(spark):
    products = _products(spark)
    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    updates = spark.createDataFrame(
        [("1", "https://a", t1), ("1", "https://b", t2), ("1", None, t2),
         ("2", None, t1), ("2 ", "https://ignored", t2), ("8", "https://unknown", t2)],
        schemas.URL_UPDATES,
    )
    got = {r.product_id: r.url for r in catalog.url_update(products, updates).collect()}
    assert got == {"1": "https://b", "2": None, "9": "https://x/12345670"}


def test_deactivate_keeps_rows(spark):
    removals = spark.createDataFrame(
        [("1", LANDED), ("1", LANDED), ("2", LANDED), ("404", LANDED)], schemas.PRODUCT_REMOVALS
    )
    got = {r.product_id: r for r in catalog.deactivate(_products(spark), removals).collect()}
    assert {k: v.active for k, v in got.items()} == {"1": False, "2": False, "9": True}
    assert got["1"].product == "Old" and got["1"].id == 10
