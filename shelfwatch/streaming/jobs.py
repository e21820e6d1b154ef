"""Streaming jobs over landed responses and arriving price rows.

Every job reads its input with ``readStream``, keeps a checkpoint, and
processes micro-batches with ``foreachBatch`` into the replay-safe stores of
``shelfwatch.streaming.log``. The result is read back from those stores, so
it is the same whatever the arrival order, micro-batch split or number of
restarts.

* ``incremental_ingest``: price each landed run; a run whose responses keep
  arriving is re-priced as a whole, so its rows land exactly once.
* ``run_outcomes_stream``: per-run outcome counts, recomputed for the runs a
  batch touched.
* ``missing_products_stream``: per-run missing products, likewise.
* ``price_change_stream``: price changes, continued from each series' last row;
  only series with late rows are read again, to place those by scrape time.
* ``latest_prices_stream``: newest price per product, kept in streaming
  state by an update-mode aggregation; deactivation applies on read.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shelfwatch import schemas
from shelfwatch.operators import changes, lookup, reports, runs
from shelfwatch.operators import responses as resp
from shelfwatch.operators.views import LATEST_COLUMNS, PRODUCT_ATTRS, moment_key, newest_rows
from shelfwatch.plans import defaults
from shelfwatch.plans.catalog import seed_catalog
from shelfwatch.session import configure, new_work_dir
from shelfwatch.sources import files, price_store, tables
from shelfwatch.streaming.log import Landing, RecomputeLog

MISSING_SCHEMA = StructType(
    [
        StructField("run_ts", schemas.RESPONSES["run_ts"].dataType),
        StructField("product_id", StringType()),
        StructField("product", StringType()),
    ]
)
OUTCOME_SCHEMA = StructType.fromJson(
    {
        "type": "struct",
        "fields": [
            {"name": "run_ts", "type": "timestamp", "nullable": True, "metadata": {}},
            {"name": "outcome", "type": "string", "nullable": True, "metadata": {}},
            {"name": "products", "type": "long", "nullable": True, "metadata": {}},
            {"name": "share", "type": "double", "nullable": True, "metadata": {}},
        ],
    }
)
CHANGE_SCHEMA = StructType.fromJson(
    {
        "type": "struct",
        "fields": [
            {"name": "id", "type": "long", "nullable": True, "metadata": {}},
            {"name": "product_id", "type": "string", "nullable": True, "metadata": {}},
            {"name": "retailer", "type": "string", "nullable": True, "metadata": {}},
            {"name": "scraped_at", "type": "timestamp", "nullable": True, "metadata": {}},
            {"name": "old_price", "type": "decimal(8,2)", "nullable": True, "metadata": {}},
            {"name": "new_price", "type": "decimal(8,2)", "nullable": True, "metadata": {}},
        ],
    }
)
LATEST_STATE_SCHEMA = StructType(
    [
        StructField("product_id", StringType()),
        StructField("price", schemas.MONEY),
        StructField("currency", StringType()),
        StructField("in_stock", schemas.PRICES["in_stock"].dataType),
        StructField("scraped_at", schemas.PRICES["scraped_at"].dataType),
        StructField("id", schemas.PRICES["id"].dataType),
    ]
)


@dataclass
class StreamPaths:
    """Where one streaming job keeps its checkpoint and stores."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def store(self, name: str) -> str:
        return f"{self.root}/{name}"


def _paths(spark: SparkSession, state_dir: str | None, purpose: str) -> StreamPaths:
    return StreamPaths(state_dir or new_work_dir(spark, purpose))


def _run(stream: DataFrame, handler, paths: StreamPaths) -> None:
    """Process everything available now, then stop; the checkpoint allows resuming."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


@contextmanager
def _kept(rows: DataFrame) -> Iterator[DataFrame]:
    """Rows that are computed once and released after use."""
    rows = rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _responses_stream(spark, tables_dir, source, max_files):
    if source:
        return tables.stream_folder(spark, source, "responses", max_files)
    return tables.stream_table(spark, tables_dir, "responses", max_files)


def _prices_stream(spark, tables_dir, source, max_files):
    if source:
        return tables.stream_folder(spark, source, "prices", max_files)
    return tables.stream_table(spark, tables_dir, "prices", max_files)


# Number of hash buckets the landed price rows are filed under.
SERIES_BUCKETS = 64


def by_run(df: DataFrame) -> F.Column:
    """Landing bucket of a response row: its run, as epoch microseconds."""
    return F.unix_micros(df["run_ts"])


def by_series(df: DataFrame) -> F.Column:
    """Landing bucket of a price row: a hash bucket of (product_id, retailer)."""
    return F.pmod(F.xxhash64(df["product_id"], df["retailer"]), F.lit(SERIES_BUCKETS))


def _touched_runs(batch: DataFrame) -> DataFrame:
    return batch.select("run_ts").distinct()


def _landed_runs(landing: Landing, spark: SparkSession, batch: DataFrame) -> DataFrame:
    """Every landed response of the runs this batch touched.

    Each run has a bucket of its own, so the responses needn't be joined with
    the runs, which would gather the bodies of a whole run in one task.
    """
    return landing.read(spark, landing.touched_buckets(batch))


def _landed_series(landing: Landing, spark: SparkSession, touched: DataFrame) -> DataFrame:
    """Every landed price row of the given series, reading only their buckets."""
    return landing.read(spark, landing.touched_buckets(touched)).join(touched, SERIES, "left_semi")


# -- incremental ingest ------------------------------------------------------


OBSERVED = ["product_id", "retailer", "price", "currency", "in_stock", "scraped_at"]


def _with_known_ids(observed: DataFrame, known: DataFrame) -> DataFrame:
    """Observations with the id of the same row in ``known``; NULL where nothing equal was stored."""
    o, k = observed.alias("o"), known.alias("k")
    same = [F.col(f"o.{c}") == F.col(f"k.{c}") for c in ("product_id", "retailer", "scraped_at")]
    same += [F.col(f"o.{c}").eqNullSafe(F.col(f"k.{c}")) for c in ("price", "currency", "in_stock")]
    return o.join(k, same, "left").select(F.col("k.known_id").alias("id"), *(f"o.{c}" for c in OBSERVED))


def missing_log(root: str) -> RecomputeLog:
    return RecomputeLog(root, ["run_ts"], MISSING_SCHEMA)


def incremental_ingest(
    spark: SparkSession,
    tables_dir: str,
    retailer: str = defaults.DEFAULT_RETAILER,
    currency: str = defaults.DEFAULT_CURRENCY,
    state_dir: str | None = None,
    source: str | None = None,
    max_files: int | None = None,
    seed: bool = True,
    seeded_at=None,
) -> DataFrame:
    """Price every landed run exactly once, resuming from the checkpoint.

    ``state_dir`` is the store that the other jobs read and write: the runs join
    its price history and are priced against its catalogue. When a response lands
    late, its run is decided again, and rows that stay the same keep their ids. Before the first
    start the landed catalogue batches are applied to that catalogue, unless
    ``seed`` is false. Returns the history rows that the stream has appended.
    """
    configure(spark)
    paths = _paths(spark, state_dir, "ingest")
    if seed and not files.exists(spark, paths.checkpoint):
        seed_catalog(spark, tables_dir, seeded_at, store=paths.root)
    catalogue = tables.products(spark, tables_dir, paths.root)
    base = tables.prices(spark, tables_dir)
    landing = Landing(paths.store("responses"), schemas.RESPONSES, by_run)
    history = price_store.ingest_log(paths.root)
    missing = missing_log(paths.store("missing"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = landing.write(batch, batch_id)
        touched = _touched_runs(batch)
        landed = _landed_runs(landing, spark, batch)
        observed = lookup.collect_all_runs(catalogue, landed, retailer, currency)
        known = history.read(spark, batch_id).select(*OBSERVED, F.col("id").alias("known_id"))
        with _kept(_with_known_ids(observed, known)) as rows:
            new = rows.where(F.col("id").isNull())
            top = price_store.reserve_ids(spark, paths.root, base, new.count())
            rows_with_ids = rows.where(F.col("id").isNotNull()).unionByName(price_store.with_new_ids(new, top))
            dated = rows_with_ids.withColumn("scrape_date", F.date_format("scraped_at", "yyyy-MM-dd"))
            history.write(spark, batch_id, touched.withColumnRenamed("run_ts", "scraped_at"), dated)
            priced = rows.select(F.col("scraped_at").alias("run_ts"), "product_id")
            missing.write(spark, batch_id, touched, runs.missing_pairs(lookup.active(catalogue), priced, touched))

    _run(_responses_stream(spark, tables_dir, source, max_files), handle, paths)
    return history.read(spark).select(
        "id", "product_id", "retailer", "price", "currency", "in_stock", "scraped_at"
    )


def ingest_missing_report(spark: SparkSession, state_dir: str) -> DataFrame:
    """The ingest's per-run report of active products that got no price.

    (run_ts, product_id, product) for every run the stream has priced, as of
    the newest micro-batch that covered each run.
    """
    return missing_log(StreamPaths(state_dir).store("missing")).read(spark)


# -- per-run outcome counts and missing products -----------------------------


def _outcome_rates(products: DataFrame, landed: DataFrame, touched: DataFrame) -> DataFrame:
    keyed = lookup.with_part_numbers(lookup.active(products))
    matched = keyed.where(F.col("part_number").isNotNull()).join(resp.resolved(landed), "part_number")
    matched = matched.select("run_ts", "product_id", lookup.outcome_column().alias("outcome"))
    return reports.outcome_rates(reports.per_run_counts(keyed, matched, touched))


def run_outcomes_stream(
    spark: SparkSession,
    tables_dir: str,
    state_dir: str | None = None,
    source: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Per-run outcome counts, kept current as responses land."""
    configure(spark)
    paths = _paths(spark, state_dir, "run-outcomes")
    products = tables.products(spark, tables_dir)
    landing = Landing(paths.store("responses"), schemas.RESPONSES, by_run)
    log = RecomputeLog(paths.store("outcomes"), ["run_ts"], OUTCOME_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = landing.write(batch, batch_id)
        touched = _touched_runs(batch)
        landed = _landed_runs(landing, spark, batch)
        log.write(spark, batch_id, touched, _outcome_rates(products, landed, touched))

    _run(_responses_stream(spark, tables_dir, source, max_files), handle, paths)
    return log.read(spark)


def missing_products_stream(
    spark: SparkSession,
    tables_dir: str,
    retailer: str = defaults.DEFAULT_RETAILER,
    state_dir: str | None = None,
    source: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Per run, the active products without a price, as responses land."""
    configure(spark)
    paths = _paths(spark, state_dir, "missing-products")
    products = tables.products(spark, tables_dir)
    landing = Landing(paths.store("responses"), schemas.RESPONSES, by_run)
    log = missing_log(paths.store("missing"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = landing.write(batch, batch_id)
        touched = _touched_runs(batch)
        landed = _landed_runs(landing, spark, batch)
        priced = lookup.ok_outcomes_all_runs(products, landed).select("run_ts", "product_id")
        log.write(spark, batch_id, touched, runs.missing_pairs(lookup.active(products), priced, touched))

    _run(_responses_stream(spark, tables_dir, source, max_files), handle, paths)
    return log.read(spark)


# -- price changes ------------------------------------------------------------


SERIES = ["product_id", "retailer"]


def price_change_stream(
    spark: SparkSession,
    tables_dir: str,
    state_dir: str | None = None,
    source: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Price changes per product and retailer, as price rows arrive.

    The newest row of each series is kept. Rows that come after it continue the
    series from there, without reading older ones. A series with a row from
    before it is worked out anew from all its landed rows.
    """
    configure(spark)
    paths = _paths(spark, state_dir, "price-changes")
    landing = Landing(paths.store("prices"), schemas.PRICES, by_series)
    log = RecomputeLog(paths.store("changes"), SERIES, CHANGE_SCHEMA)
    newest = RecomputeLog(paths.store("newest"), SERIES, schemas.PRICES)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = landing.write(batch, batch_id)
        timed = batch.where(F.col("scraped_at").isNotNull())
        first = timed.groupBy(*SERIES).agg(F.min(moment_key()).alias("first"))
        known = newest.read(spark, batch_id).join(first, SERIES)
        with _kept(known) as known:
            late = known.where(F.col("first") <= moment_key()).select(*SERIES)
            rows = timed.unionByName(known.select(*timed.columns))
            if not late.isEmpty():
                again = _landed_series(landing, spark, late)
                rows = rows.join(late, SERIES, "left_anti").unionByName(again.select(*rows.columns))
            log.write(spark, batch_id, late, changes.price_changes(rows))
            last = newest_rows(timed.unionByName(known.select(*timed.columns)), *SERIES)
            newest.write(spark, batch_id, first, last)

    _run(_prices_stream(spark, tables_dir, source, max_files), handle, paths)
    return log.read(spark)


# -- latest prices --------------------------------------------------------------


def newest_state(prices: DataFrame) -> DataFrame:
    """Newest row per product as a streaming aggregate (NULL time first, then time, then id).

    The maximum of a struct ordered (time is NULL, time, id) keeps exactly
    one row of state per product; an older late row never wins.
    """
    key = F.struct(
        F.col("scraped_at").isNull().alias("no_time"),
        F.col("scraped_at").alias("t"),
        F.col("id").alias("i"),
        F.col("price").alias("price"),
        F.col("currency").alias("currency"),
        F.col("in_stock").alias("in_stock"),
    )
    best = prices.groupBy("product_id").agg(F.max(key).alias("best"))
    return best.select(
        "product_id", "best.price", "best.currency", "best.in_stock",
        F.col("best.t").alias("scraped_at"), F.col("best.i").alias("id"),
    )


def latest_prices_stream(
    spark: SparkSession,
    tables_dir: str,
    state_dir: str | None = None,
    source: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """The current price of each active product, kept up to date from a price stream."""
    configure(spark)
    paths = _paths(spark, state_dir, "latest-prices")
    log = RecomputeLog(paths.store("latest"), ["product_id"], LATEST_STATE_SCHEMA)

    def handle(updated: DataFrame, batch_id: int) -> None:
        log.write(spark, batch_id, None, updated)

    stream = newest_state(_prices_stream(spark, tables_dir, source, max_files))
    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    live = lookup.active(tables.products(spark, tables_dir)).select(*PRODUCT_ATTRS, "url")
    return live.join(log.read(spark), "product_id", "inner").select(*LATEST_COLUMNS)
