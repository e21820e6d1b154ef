"""The nightly pricing run: load, collect, check, append and report.

One run prices every active product from that run's landed responses. The
outcomes are computed once and persisted, and feed both the append and the
reports; only one-row summaries reach the Spark driver. The rows are checked
(money range, known product, required columns) before anything is written,
and the append is one write job, so a run lands whole or not at all.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch import schemas
from shelfwatch.operators import catalog as feeds
from shelfwatch.operators import catalog_history, lookup, reports, runs
from shelfwatch.operators import responses as resp
from shelfwatch.plans import catalog, defaults
from shelfwatch.session import materialise, new_work_dir
from shelfwatch.sources import catalog_store, price_store, tables

REQUIRED_PRICE_COLUMNS = ["product_id", "retailer", "price", "currency", "scraped_at"]


class RunCheckFailed(RuntimeError):
    """A priced row broke a table rule; nothing was written."""


@dataclass
class RunResult:
    """What one run produced; every field is a DataFrame except ``written``."""

    rows: DataFrame
    report_lines: DataFrame
    missing_products: DataFrame
    summary: DataFrame
    written: bool


def _check(rows: DataFrame, products: DataFrame) -> int:
    """Fail before writing when a row breaks a rule; the number of rows (one aggregate pass).

    The money conversion inside ``rows`` raises on an out-of-range price.
    """
    known = products.select("product_id", F.lit(True).alias("_known"))
    checked = rows.join(known, "product_id", "left")
    counts = checked.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_known").isNull()).alias("unknown"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in REQUIRED_PRICE_COLUMNS],
    ).first()
    problems = {k: v for k, v in counts.asDict().items() if k != "rows" and v}
    if problems:
        raise RunCheckFailed(f"price batch rejected, nothing written: {problems}")
    return counts["rows"]


def append_checked(
    spark: SparkSession, products: DataFrame, base: DataFrame, rows: DataFrame, store: str, writer: str = ""
) -> DataFrame:
    """Check rows, give them new ids and append them; the appended rows, read back.

    Nothing is written when a check fails or there are no rows.
    """
    # The rows feed the check, id assignment and the write; computing them once
    # keeps the response parsing to one pass.
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        count = _check(rows, products)
        if not count:
            return spark.createDataFrame([], schemas.PRICES)
        top = price_store.reserve_ids(spark, store, base, count)
        path = price_store.append(price_store.with_new_ids(rows, top), store, writer=writer)
    finally:
        rows.unpersist()
    return price_store.read_append(spark, path)


def run(
    spark: SparkSession,
    products: DataFrame,
    responses: DataFrame,
    base: DataFrame,
    store: str,
    run_ts,
    retailer: str,
    currency: str = defaults.DEFAULT_CURRENCY,
    dry: bool = False,
) -> RunResult | None:
    """Price one run. Returns None (and does nothing) with no active products."""
    live = lookup.active(products)
    if live.isEmpty():
        return None
    outcomes = lookup.lookup_outcomes(products, responses, run_ts).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    ok = outcomes.where(F.col("outcome") == lookup.OK)
    rows = lookup.money_rows(lookup.observations(ok, retailer, currency, run_ts))
    count = _check(rows, products)
    written = bool(count) and not dry
    if written:
        top = price_store.reserve_ids(spark, store, base, count)
        path = price_store.append(price_store.with_new_ids(rows, top), store, cluster=False)
        rows = price_store.read_append(spark, path)
    elif not dry:
        rows = spark.createDataFrame([], schemas.PRICES)
    missing = reports.missing_products(products, reports.missing_ids(live, ok))
    return RunResult(
        rows=rows,
        report_lines=reports.report_lines(outcomes),
        missing_products=missing,
        summary=reports.summary_row(spark, live, ok, run_ts, dry),
        written=written,
    )


def write_reports(result: RunResult, folder: str) -> None:
    """Store the run's report lines, missing products and summary as tables."""
    result.report_lines.write.mode("overwrite").parquet(f"{folder}/lines")
    result.missing_products.write.mode("overwrite").parquet(f"{folder}/missing_products")
    result.summary.write.mode("overwrite").parquet(f"{folder}/summary")


def print_summary(summary: DataFrame) -> None:
    """Print the one-row run summary on the Spark driver."""
    shown = summary.withColumn("at", F.date_format("run_ts", "yyyy-MM-dd HH:mm:ss"))
    for row in shown.collect():
        print(
            f"run {row.at} UTC: {row.priced_products} of "
            f"{row.active_products} active products priced ({row.action})"
        )


def _report_folder(store: str, run_ts) -> str:
    stamp = f"{run_ts:%Y%m%dT%H%M%S}" if hasattr(run_ts, "strftime") else str(run_ts)
    return f"{store}/reports/run={stamp}"


def price_run(
    spark: SparkSession,
    tables_dir: str,
    run_ts=None,
    retailer: str = defaults.DEFAULT_RETAILER,
    currency: str = defaults.DEFAULT_CURRENCY,
    store: str | None = None,
) -> DataFrame:
    """Nightly entry point: the rows this run appended, read back from storage.

    Report lines, missing products and the summary are written next to the
    appended history under ``{store}/reports/run=...``; the summary is also
    printed.
    """
    run_ts = defaults.run_ts_or_latest(spark, tables_dir, run_ts)
    store = store or new_work_dir(spark, "price-history")
    products = tables.products(spark, tables_dir, store)
    result = run(
        spark, products, tables.responses(spark, tables_dir), tables.prices(spark, tables_dir),
        store, run_ts, retailer, currency,
    )
    if result is None:
        return spark.createDataFrame([], schemas.PRICES)
    write_reports(result, _report_folder(store, run_ts))
    print_summary(result.summary)
    return result.rows


def prices_append(
    spark: SparkSession,
    tables_dir: str,
    run_ts=None,
    retailer: str = defaults.DEFAULT_RETAILER,
    currency: str = defaults.DEFAULT_CURRENCY,
    store: str | None = None,
) -> DataFrame:
    """Append one run's observations; the history's rows of that run, read back."""
    run_ts = defaults.run_ts_or_latest(spark, tables_dir, run_ts)
    store = store or new_work_dir(spark, "price-history")
    products = tables.products(spark, tables_dir, store)
    base = tables.prices(spark, tables_dir)
    result = run(spark, products, tables.responses(spark, tables_dir), base, store, run_ts, retailer, currency)
    after = price_store.read_history(spark, base, store)
    if result is None or not result.written:
        return after.limit(0)
    return after.where(F.col("scraped_at") == F.lit(run_ts).cast("timestamp"))


def dry_run(
    spark: SparkSession,
    tables_dir: str,
    run_ts=None,
    retailer: str = defaults.DEFAULT_RETAILER,
    currency: str = defaults.DEFAULT_CURRENCY,
    store: str | None = None,
    report_dir: str | None = None,
) -> DataFrame:
    """Price one run without writing to the history; its summary row.

    The report lines and missing products are stored in ``report_dir``, a new
    folder outside the history by default; the summary is also printed.
    """
    run_ts = defaults.run_ts_or_latest(spark, tables_dir, run_ts)
    products = tables.products(spark, tables_dir, store)
    prices = tables.prices(spark, tables_dir)
    result = run(
        spark, products, tables.responses(spark, tables_dir), prices, "", run_ts,
        retailer, currency, dry=True,
    )
    if result is None:
        return reports.summary_row(spark, lookup.active(products), lookup.active(products), run_ts, True)
    write_reports(result, report_dir or new_work_dir(spark, "dry-run"))
    print_summary(result.summary)
    return result.summary


def seed_and_price(
    spark: SparkSession,
    tables_dir: str,
    run_ts=None,
    seeded_at=None,
    currency: str = defaults.DEFAULT_CURRENCY,
    store: str | None = None,
) -> DataFrame:
    """Seed the catalogue from all landed feeds, then price one run at every retailer.

    Each retailer's responses are decided on their own, so a product gets one
    row for each retailer that prices it. Returns the appended rows. What the
    feeds did is stored beside the catalogue's new snapshot; active products
    without a price at any retailer are stored under ``{store}/reports``.
    """
    landed = tables.retailer_responses(spark, tables_dir)
    run_ts = landed.agg(F.max("run_ts")).first()[0] if run_ts is None else run_ts
    store = store or new_work_dir(spark, "prices")
    products = catalog.seed_catalog(spark, tables_dir, seeded_at, store)
    live = lookup.active(products)
    if live.isEmpty():
        return spark.createDataFrame([], schemas.PRICES)
    ok = lookup.ok_outcomes_all_runs(products, resp.for_run(landed, run_ts), [*resp.PAIR, "retailer"])
    rows = lookup.money_rows(lookup.observations(ok, None, currency))
    appended = append_checked(spark, products, tables.prices(spark, tables_dir), rows, store)
    priced = appended.select("product_id").distinct()
    missing = reports.missing_products(products, reports.missing_ids(live, priced))
    summary = reports.summary_row(spark, live, priced, run_ts, False)
    folder = _report_folder(store, run_ts)
    missing.write.mode("overwrite").parquet(f"{folder}/missing_products")
    summary.write.mode("overwrite").parquet(f"{folder}/summary")
    print_summary(summary)
    return appended


OBSERVED = ["product_id", "retailer", "price", "currency", "in_stock", "scraped_at"]
OBSERVATION_KEY = ["product_id", "retailer", "scraped_at"]


def replay_nights(
    spark: SparkSession, tables_dir: str, currency: str = defaults.DEFAULT_CURRENCY, store: str | None = None
) -> DataFrame:
    """Rebuild catalogue and price history from everything landed, each run priced by that night's catalogue.

    Starts from the products table, never from a snapshot in ``store``. Writes
    the final catalogue as the newest snapshot there and appends the rows that
    the store doesn't hold yet, so that a second replay adds none. The price
    views read both when given the same ``store``. Rejected batches and products
    without a price are stored in a new folder under ``{store}/reports``.
    """
    store = store or new_work_dir(spark, "replay")
    products, landed = tables.products(spark, tables_dir), tables.retailer_responses(spark, tables_dir)
    feed = catalog.stored_feed(spark, tables_dir)
    history = materialise(catalog.catalog_history(spark, tables_dir, feed), "catalogue-history")
    rows = materialise(catalog_history.priced_nights(history, landed, currency), "priced-nights")
    catalog_store.write_snapshot(spark, store, catalog_history.newest_catalogue(products, history))
    stored = price_store.read_appended(spark, store)
    new = rows if stored is None else rows.join(stored.select(*OBSERVATION_KEY), OBSERVATION_KEY, "left_anti")
    append_checked(spark, catalog_store.read_latest(spark, store), tables.prices(spark, tables_dir), new, store)
    folder = new_work_dir(spark, "replay", f"{store}/reports")
    feeds.rejections(feed).write.parquet(f"{folder}/rejections")
    catalog_history.unpriced_nights(history, runs.runs(landed), rows).write.parquet(f"{folder}/missing_products")
    stored = price_store.read_appended(spark, store)
    if stored is None:
        return rows.select(*OBSERVED)
    return stored.join(rows.select(*OBSERVATION_KEY), OBSERVATION_KEY, "left_semi").select(*OBSERVED)


def parallel_backfill(
    spark: SparkSession,
    tables_dir: str,
    currency: str = defaults.DEFAULT_CURRENCY,
    store: str | None = None,
    at_once: int = 4,
) -> DataFrame:
    """Price every landed run at every retailer, each as a writer of its own.

    Up to ``at_once`` writers append to the one price history at the same time. A
    writer appends all its rows or none; one that fails a check is listed in a new
    folder under ``{store}/reports``. Writers that have finished before are skipped,
    so the job can simply be run again after a failure. Returns all writers' rows.
    """
    store = store or new_work_dir(spark, "price-history")
    products, base = tables.products(spark, tables_dir, store), tables.prices(spark, tables_dir)
    landed = tables.retailer_responses(spark, tables_dir)
    writers = [tuple(r) for r in landed.select("run_ts", "retailer").distinct().collect()]

    def name(run_ts, retailer: str) -> str:
        return hashlib.sha256(f"{run_ts.isoformat()} {currency} {retailer}".encode()).hexdigest()

    def write(run_ts, retailer: str) -> str | None:
        if price_store.finished_append(spark, store, name(run_ts, retailer)):
            return None
        own = landed.where((F.col("run_ts") == F.lit(run_ts)) & (F.col("retailer") == retailer))
        rows = lookup.collect_prices(products, own, run_ts, retailer, currency)
        try:
            append_checked(spark, products, base, rows, store, name(run_ts, retailer))
        except (RunCheckFailed, PySparkException) as error:
            return str(error).splitlines()[0]
        return None

    with ThreadPoolExecutor(at_once) as pool:
        errors = list(pool.map(lambda writer: write(*writer), writers))
    failed = [(*writer, error) for writer, error in zip(writers, errors) if error]
    report = spark.createDataFrame(failed, "run_ts timestamp, retailer string, error string")
    report.write.parquet(f"{new_work_dir(spark, 'backfill', f'{store}/reports')}/failed_writers")
    paths = [price_store.finished_append(spark, store, name(*writer)) for writer in writers]
    paths = [path for path in paths if path]
    return price_store.read_append(spark, *paths) if paths else spark.createDataFrame([], schemas.PRICES)
