"""Jobs over landed catalogue feeds and catalogue maintenance requests.

Jobs that change the catalogue take a ``store``. They start from its newest
snapshot, or from the products table where it has none, and write the next one,
so that changes add up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators import catalog, catalog_history as versions, lookup
from shelfwatch.sources import catalog_csv, catalog_store, tables
from shelfwatch.session import materialise, new_work_dir

# Where a found item's page is, up to its part number.
ITEM_URL = "https://retailer.example/item/"

REQUIRED_COLUMNS = ["brand", "product", "category", "url"]


def catalog_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed catalogue record as text, by header name."""
    return catalog_csv.scan(tables.catalog_files(spark, tables_dir))


def catalog_drop_blank_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue records whose product id is not blank."""
    return catalog.drop_blank_ids(catalog_csv_scan(spark, tables_dir))


def catalog_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept catalogue records cleaned into the six product fields."""
    return catalog.normalize(catalog_drop_blank_ids(spark, tables_dir))


def stored_feed(spark: SparkSession, tables_dir: str, batch=None) -> DataFrame:
    """The cleaned records of all batches or of one, for jobs that use them in several steps.

    They are written once and read from there, as each step would otherwise hold
    and cut whole feeds again, at the same time as the others.
    """
    feed = catalog_normalize(spark, tables_dir)
    return materialise(feed if batch is None else feed.where(F.col("batch") == F.lit(batch)), "feed")


def checked_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored feed of all batches, for jobs that change the catalogue; fails if a required column is missing.

    Uncleaned records are stored too, as the check needs them, so that feeds are cut once.
    """
    records = materialise(catalog_drop_blank_ids(spark, tables_dir), "records")
    _check_columns(records)
    return materialise(catalog.normalize(records), "feed")


def feed_rejections(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Batches that repeat a product id, with the repeated ids.

    The landed files of rejected batches are copied to
    ``{quarantine}/catalog_files`` so the delivery can be fixed and resent.
    """
    found = catalog.rejections(stored_feed(spark, tables_dir))
    quarantine = quarantine or new_work_dir(spark, "quarantine")
    tables.catalog_files(spark, tables_dir).join(
        found.select("batch").distinct(), "batch", "left_semi"
    ).write.mode("append").parquet(f"{quarantine}/catalog_files")
    return found


def _batch_defaults(spark: SparkSession, tables_dir: str, batch, seeded_at):
    """Default batch: the newest delivery; default seeding time: its landing time."""
    files = tables.catalog_files(spark, tables_dir)
    if batch is None:
        batch = files.agg(F.max("batch")).first()[0]
    if seeded_at is None:
        seeded_at = files.where(F.col("batch") == batch).agg(F.max("landed_at")).first()[0]
    return batch, seeded_at


def _batch_feed(spark: SparkSession, tables_dir: str, batch) -> DataFrame:
    return catalog_normalize(spark, tables_dir).where(F.col("batch") == F.lit(batch))


def _check_columns(records: DataFrame) -> None:
    """Fail if a feed with products lacks a required column; the scan gives it as NULL."""
    lacking = [F.count_if(F.col(name).isNull()).alias(name) for name in REQUIRED_COLUMNS]
    found = catalog.drop_blank_ids(records).agg(*lacking).first().asDict()
    missing = [name for name, count in found.items() if count]
    if missing:
        raise ValueError(f"catalogue feeds lack required columns: {', '.join(missing)}; nothing written")


def apply_defaults(spark: SparkSession, tables_dir: str, batch=None, seeded_at=None) -> DataFrame:
    """Rows a batch would insert, completed with the table defaults."""
    batch, seeded_at = _batch_defaults(spark, tables_dir, batch, seeded_at)
    feed = _batch_feed(spark, tables_dir, batch)
    rows = catalog.with_defaults(catalog.new_rows(tables.products(spark, tables_dir), feed), seeded_at)
    return catalog.only_if_no_repeats(rows, feed)


def assign_ids(spark: SparkSession, tables_dir: str, batch=None) -> DataFrame:
    """New surrogate ids of the products a batch inserts."""
    batch, _ = _batch_defaults(spark, tables_dir, batch, seeded_at=0)
    products = tables.products(spark, tables_dir)
    feed = _batch_feed(spark, tables_dir, batch)
    fresh = catalog.new_rows(products, feed).select("product_id").distinct()
    placed = catalog.new_ids(products, fresh, [F.col("product_id").asc()])
    return catalog.only_if_no_repeats(placed.select("product_id", "id"), feed)


def catalog_changes(spark: SparkSession, tables_dir: str, batch=None) -> DataFrame:
    """What one batch would do to each of its product ids."""
    batch, _ = _batch_defaults(spark, tables_dir, batch, seeded_at=0)
    feed = _batch_feed(spark, tables_dir, batch)
    return catalog.changes(tables.products(spark, tables_dir), feed)


def catalog_upsert(
    spark: SparkSession, tables_dir: str, batch=None, seeded_at=None, store: str | None = None
) -> DataFrame:
    """Merge one batch into the products and write the result as a new snapshot.

    A batch that repeats an id fails before anything is written. Returns the
    snapshot as read back from storage.
    """
    batch, seeded_at = _batch_defaults(spark, tables_dir, batch, seeded_at)
    _check_columns(catalog_csv_scan(spark, tables_dir).where(F.col("batch") == F.lit(batch)))
    feed = stored_feed(spark, tables_dir, batch)
    repeated = catalog.rejections(feed).agg(F.count(F.lit(1)), F.min("product_id")).first()
    if repeated[0]:
        raise ValueError(
            f"catalogue batch {batch} repeats {repeated[0]} product ids, "
            f"{repeated[1]} among them; batch rejected"
        )
    store = store or new_work_dir(spark, "catalog")
    merged = catalog.upsert(tables.products(spark, tables_dir, store), feed, seeded_at)
    path = catalog_store.write_snapshot(spark, store, merged)
    return catalog_store.read_latest(spark, store) if path else merged


def seed_catalog(
    spark: SparkSession, tables_dir: str, seeded_at=None, store: str | None = None
) -> DataFrame:
    """Apply every landed batch in order and write the new catalogue snapshot.

    Rejected batches (a repeated id) change nothing; they are listed by
    ``feed_rejections`` and counted by ``seed_counts``.
    """
    files = tables.catalog_files(spark, tables_dir)
    if seeded_at is None:
        seeded_at = files.agg(F.max("landed_at")).first()[0]
    feed = checked_feed(spark, tables_dir)
    store = store or new_work_dir(spark, "catalog")
    products = tables.products(spark, tables_dir, store)
    merged = catalog.seed_all(products, feed, seeded_at)
    path = catalog_store.write_snapshot(spark, store, merged)
    # What each batch did, and the rejected ids, stored beside the snapshot.
    catalog.seed_counts(files, products, feed).write.mode("overwrite").parquet(f"{path}_report/batches")
    catalog.rejections(feed).write.mode("overwrite").parquet(f"{path}_report/rejections")
    return catalog_store.read_latest(spark, store)


def seed_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each batch did when seeded in order."""
    return catalog.seed_counts(
        tables.catalog_files(spark, tables_dir),
        tables.products(spark, tables_dir),
        stored_feed(spark, tables_dir),
    )


def product_url_update(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Apply requested URL changes and write a new catalogue snapshot."""
    store = store or new_work_dir(spark, "catalog")
    updated = catalog.url_update(
        tables.products(spark, tables_dir, store), tables.url_updates(spark, tables_dir)
    )
    catalog_store.write_snapshot(spark, store, updated)
    return catalog_store.read_latest(spark, store)


def product_deactivate(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Stop tracking requested products and write a new catalogue snapshot."""
    store = store or new_work_dir(spark, "catalog")
    updated = catalog.deactivate(
        tables.products(spark, tables_dir, store), tables.product_removals(spark, tables_dir)
    )
    catalog_store.write_snapshot(spark, store, updated)
    return catalog_store.read_latest(spark, store)


def catalog_history(spark: SparkSession, tables_dir: str, feed: DataFrame | None = None) -> DataFrame:
    """Every version of each product, from the stored catalogue and all landed events.

    A job that has a stored feed already passes it on.
    """
    changes = versions.events(
        tables.products(spark, tables_dir),
        tables.catalog_files(spark, tables_dir),
        stored_feed(spark, tables_dir) if feed is None else feed,
        tables.url_updates(spark, tables_dir),
        tables.product_removals(spark, tables_dir),
    )
    return versions.versions(changes).select(*versions.VERSION_COLUMNS)


def resolve_missing_urls(
    spark: SparkSession, tables_dir: str, store: str | None = None, item_url: str = ITEM_URL
) -> DataFrame:
    """Find items of products without a usable URL by name, and store the URLs in a new snapshot.

    Returns the products found, with their part numbers and new URLs.
    """
    store = store or new_work_dir(spark, "catalog")
    products = tables.products(spark, tables_dir, store)
    landed = tables.retailer_responses(spark, tables_dir)
    found = materialise(lookup.resolved_by_name(products, landed, item_url), "found-urls")
    updates = found.select("product_id", "url", F.current_timestamp().alias("updated_at"))
    catalog_store.write_snapshot(spark, store, catalog.url_update(products, updates))
    return found
