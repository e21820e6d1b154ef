"""Catalogue feeds: cleaning, checks and merging into the stored products.

Merging rules: a feed id that equals a stored product_id overwrites brand,
product, category, type and url (even with a NULL url) and keeps id,
active and created_at; a new id is inserted active, stamped with the seeding
time and given a new id above every stored one. Stored products absent from
the feed are untouched. A batch that repeats an id is rejected whole.

Applying several batches in order is done in one plan rather than a loop:
each product's fields come from the newest accepted batch that carries it,
and new products are numbered in (first batch, product_id) order, which is
exactly what applying the batches one after another produces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.text import blank_to_null, strip
from shelfwatch.operators.ordering import with_position
from shelfwatch.schemas import FEED_FIELDS, FEED_UPDATE_FIELDS, PRODUCT_COLUMNS

DEFAULT_TYPE = "own"
RECORD_KEYS = ["file", "batch", "record"]

NEW = "new"
CHANGED = "changed"
UNCHANGED = "unchanged"


def drop_blank_ids(records: DataFrame) -> DataFrame:
    """Records whose product_id is not blank after trimming white space."""
    return records.where(strip(F.col("product_id")) != "")


def normalize(records: DataFrame) -> DataFrame:
    """Trimmed fields; NULL for a blank url; 'own' when the file has no type column."""
    trimmed = {c: strip(F.col(c)) for c in FEED_FIELDS}
    return records.select(
        *RECORD_KEYS,
        trimmed["product_id"].alias("product_id"),
        trimmed["brand"].alias("brand"),
        trimmed["product"].alias("product"),
        trimmed["category"].alias("category"),
        F.when(F.col("type").isNull(), F.lit(DEFAULT_TYPE)).otherwise(trimmed["type"]).alias("type"),
        blank_to_null(trimmed["url"]).alias("url"),
    )


def rejections(feed: DataFrame) -> DataFrame:
    """(batch, product_id, occurrences) for ids that occur twice in one batch."""
    return (
        feed.groupBy("batch", "product_id")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def repeat_count(feed: DataFrame) -> Column:
    """Scalar subquery: how many ids of this feed occur more than once."""
    return rejections(feed).select(F.count(F.lit(1))).scalar()


def only_if_no_repeats(df: DataFrame, feed: DataFrame) -> DataFrame:
    """``df`` unchanged when the feed repeats no id, else no rows."""
    return df.where(repeat_count(feed) == 0)


def fail_on_repeats(df: DataFrame, feed: DataFrame) -> DataFrame:
    """``df`` unchanged when the feed repeats no id; otherwise the job fails."""
    ok = F.when(
        repeat_count(feed) > 0,
        F.raise_error(F.lit("catalogue batch repeats a product_id; batch rejected")).cast("boolean"),
    ).otherwise(F.lit(True))
    return df.where(ok)


def new_rows(products: DataFrame, feed: DataFrame) -> DataFrame:
    """Feed rows whose product_id names no stored product."""
    return feed.join(products.select("product_id"), "product_id", "left_anti")


def with_defaults(rows: DataFrame, seeded_at) -> DataFrame:
    """Complete inserted rows with the table defaults for omitted columns."""
    return rows.select(
        *FEED_FIELDS,
        F.lit(True).alias("active"),
        F.lit(seeded_at).cast("timestamp").alias("created_at"),
    )


def new_ids(products: DataFrame, fresh: DataFrame, order: list[Column]) -> DataFrame:
    """``fresh`` with ``id`` = largest stored id + 1..n in ``order``."""
    top = products.select(F.coalesce(F.max("id"), F.lit(0).cast("bigint"))).scalar()
    placed = with_position(fresh, order, "_pos")
    return placed.withColumn("id", top + F.col("_pos")).drop("_pos")


def merge(products: DataFrame, changes: DataFrame, fresh_with_ids: DataFrame) -> DataFrame:
    """Stored products with ``changes`` applied, plus the inserted products.

    ``changes`` holds product_id and the five feed fields of matched ids; a
    match flag (never ``coalesce``) picks the feed value, so a NULL url in
    the feed does overwrite.
    """
    fed = changes.select(
        "product_id", *[F.col(c).alias(f"_feed_{c}") for c in FEED_UPDATE_FIELDS],
        F.lit(True).alias("_fed"),
    )
    known = products.join(fed, "product_id", "left")
    matched = F.coalesce(F.col("_fed"), F.lit(False))
    updated = known.select(
        *[
            F.when(matched, F.col(f"_feed_{c}")).otherwise(F.col(c)).alias(c)
            if c in FEED_UPDATE_FIELDS
            else F.col(c)
            for c in PRODUCT_COLUMNS
        ]
    )
    return updated.unionByName(fresh_with_ids.select(*PRODUCT_COLUMNS))


def upsert(products: DataFrame, feed: DataFrame, seeded_at) -> DataFrame:
    """Merge one batch's normalized rows into the products; fails on a repeated id."""
    feed = fail_on_repeats(feed.select(*FEED_FIELDS), feed)
    fresh = with_defaults(new_rows(products, feed), seeded_at)
    fresh = new_ids(products, fresh, [F.col("product_id").asc()])
    return merge(products, feed, fresh)


def changes(products: DataFrame, feed: DataFrame) -> DataFrame:
    """product_id and change ('new', 'changed' or 'unchanged') per feed id."""
    ids = feed.select("product_id", *FEED_UPDATE_FIELDS)
    stored = products.select(
        "product_id", *[F.col(c).alias(f"_old_{c}") for c in FEED_UPDATE_FIELDS],
        F.lit(True).alias("_known"),
    )
    joined = ids.join(stored, "product_id", "left")
    same = F.lit(True)
    for c in FEED_UPDATE_FIELDS:
        same = same & F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    change = (
        F.when(F.col("_known").isNull(), F.lit(NEW))
        .when(same, F.lit(UNCHANGED))
        .otherwise(F.lit(CHANGED))
    )
    return only_if_no_repeats(joined.select("product_id", change.alias("change")).distinct(), feed)


def accepted(feed: DataFrame) -> DataFrame:
    """Rows of batches that repeat no id."""
    bad = rejections(feed).select("batch").distinct()
    return feed.join(bad, "batch", "left_anti")


def seed_all(products: DataFrame, feed: DataFrame, seeded_at) -> DataFrame:
    """Apply every batch in ascending batch order, in one plan.

    A product's fields come from the newest accepted batch carrying it; an
    id is new when no stored product has it and gets its id in
    (first accepted batch, product_id) order.
    """
    good = accepted(feed)
    newest = Window.partitionBy("product_id").orderBy(F.col("batch").desc())
    latest = (
        good.withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") == 1)
    )
    first_seen = good.groupBy("product_id").agg(F.min("batch").alias("_first_batch"))
    fresh = new_rows(products, latest.join(first_seen, "product_id")).select(
        *FEED_FIELDS,
        F.lit(True).alias("active"),
        F.lit(seeded_at).cast("timestamp").alias("created_at"),
        "_first_batch",
    )
    fresh = new_ids(products, fresh, [F.col("_first_batch").asc(), F.col("product_id").asc()])
    return merge(products, latest, fresh)


def seed_counts(files: DataFrame, products: DataFrame, feed: DataFrame) -> DataFrame:
    """Per batch: files, records, rejected, inserted and updated."""
    n_files = files.groupBy("batch").agg(F.count(F.lit(1)).alias("files"))
    records = feed.groupBy("batch").agg(F.count(F.lit(1)).alias("records"))
    bad = rejections(feed).select("batch").distinct().withColumn("rejected", F.lit(True))
    good = accepted(feed).select("batch", "product_id").distinct()
    first_seen = good.groupBy("product_id").agg(F.min("batch").alias("_first_batch"))
    stored = products.select("product_id", F.lit(True).alias("_stored"))
    flagged = good.join(first_seen, "product_id").join(stored, "product_id", "left")
    inserted = F.col("_stored").isNull() & (F.col("batch") == F.col("_first_batch"))
    per_batch = flagged.groupBy("batch").agg(
        F.count_if(inserted).alias("inserted"), F.count_if(~inserted).alias("updated")
    )
    out = (
        n_files.join(records, "batch", "left")
        .join(bad, "batch", "left")
        .join(per_batch, "batch", "left")
    )
    return out.select(
        "batch",
        F.col("files").cast("bigint").alias("files"),
        F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"),
        F.coalesce(F.col("rejected"), F.lit(False)).alias("rejected"),
        F.coalesce(F.col("inserted"), F.lit(0)).cast("bigint").alias("inserted"),
        F.coalesce(F.col("updated"), F.lit(0)).cast("bigint").alias("updated"),
    )


def url_update(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Products with the url of their latest requested change.

    Latest by updated_at; among ties the greatest url by code point wins,
    NULL lowest. The top-1 per id is a partial-then-final group limit.
    """
    order = Window.partitionBy("product_id").orderBy(
        F.col("updated_at").desc(), F.col("url").desc_nulls_last()
    )
    latest = (
        updates.withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") == 1)
        .select("product_id", F.col("url").alias("_new_url"), F.lit(True).alias("_hit"))
    )
    joined = products.join(latest, "product_id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return joined.select(
        *[
            F.when(hit, F.col("_new_url")).otherwise(F.col("url")).alias("url") if c == "url" else F.col(c)
            for c in PRODUCT_COLUMNS
        ]
    )


def deactivate(products: DataFrame, removals: DataFrame) -> DataFrame:
    """Products with active cleared for every requested id; nothing else changes."""
    requested = removals.select("product_id").distinct().withColumn("_hit", F.lit(True))
    joined = products.join(requested, "product_id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return joined.select(
        *[
            (F.col("active") & ~hit).alias("active") if c == "active" else F.col(c)
            for c in PRODUCT_COLUMNS
        ]
    )
