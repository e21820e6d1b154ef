"""What each product looked like at any time, from everything that changed it.

Three kinds of events change the catalogue: accepted feed batches, requested URL
changes and removals. Each becomes a row that carries only the fields it sets.
Running windows along a product's events fill in the rest, so the whole history
is one shuffle by product and needs no loop over events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.urls import part_number
from shelfwatch.operators import catalog, lookup
from shelfwatch.operators import responses as resp
from shelfwatch.schemas import PRODUCT_COLUMNS

NAMED = ["brand", "product", "category", "type"]
STATE = [*NAMED, "url", "active"]
VERSION_COLUMNS = ["product_id", "version", *STATE, "valid_from", "valid_to"]

# The order of events that carry the same time.
STORED, FED, NEW_URL, REMOVED = range(4)


def _event(rows: DataFrame, step: int, at: Column, batch=None, names=None, url=None, active=None) -> DataFrame:
    """One row per event; fields that it doesn't set are NULL, so a set URL stands in a struct."""
    named = "struct<brand:string,product:string,category:string,type:string>"
    return rows.select(
        "product_id",
        at.cast("timestamp").alias("at"),
        F.lit(step).alias("step"),
        (F.lit(None) if batch is None else batch).cast("string").alias("batch"),
        (F.lit(None).cast(named) if names is None else F.struct(*names)).alias("names"),
        (F.lit(None).cast("struct<url:string>") if url is None else F.struct(url.alias("url"))).alias("link"),
        (F.lit(None) if active is None else active).cast("boolean").alias("active"),
    )


def events(products: DataFrame, files: DataFrame, feed: DataFrame, updates: DataFrame, removals: DataFrame) -> DataFrame:
    """Every stored product and every event that may change one.

    A batch counts at the latest landing time of its files. Requests that repeat
    a product at one time are combined before rows are gathered by product.
    """
    landed = files.groupBy("batch").agg(F.max("landed_at").alias("landed_at"))
    fed = catalog.accepted(feed).join(landed, "batch")
    # max() skips NULL, which is lower than any URL.
    urls = updates.groupBy("product_id", "updated_at").agg(F.max("url").alias("url"))
    gone = removals.select("product_id", "requested_at").distinct()
    return (
        _event(products, STORED, F.lit(None), names=NAMED, url=F.col("url"), active=F.col("active"))
        .unionByName(_event(fed, FED, F.col("landed_at"), F.col("batch"), NAMED, F.col("url")))
        .unionByName(_event(urls, NEW_URL, F.col("updated_at"), url=F.col("url")))
        .unionByName(_event(gone, REMOVED, F.col("requested_at"), active=F.lit(False)))
    )


def versions(changes: DataFrame) -> DataFrame:
    """One row per product and longest period in which nothing about it changed.

    Stored products begin with a NULL ``valid_from``; others with the first
    batch that brought them. Requests for a product that isn't there yet do
    nothing. What happens at one time makes one version.
    """
    along = Window.partitionBy("product_id").orderBy(F.col("at").asc_nulls_first(), "step", "batch")
    so_far = along.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = changes.withColumn("known", F.max(F.col("step") <= FED).over(so_far)).where("known")
    states = known.select(
        "product_id",
        "at",
        F.struct(
            F.last("names", ignorenulls=True).over(so_far).alias("names"),
            F.last("link", ignorenulls=True).over(so_far).alias("link"),
            F.coalesce(F.last("active", ignorenulls=True).over(so_far), F.lit(True)).alias("active"),
        ).alias("state"),
        (F.lead("step").over(along).isNull() | ~F.lead("at").over(along).eqNullSafe(F.col("at"))).alias("settled"),
    ).where("settled")
    by_time = Window.partitionBy("product_id").orderBy(F.col("at").asc_nulls_first())
    changed = states.withColumn("before", F.lag("state").over(by_time)).where(
        ~F.col("state").eqNullSafe(F.col("before"))
    )
    return changed.select(
        "product_id",
        F.row_number().over(by_time).alias("version"),
        "state.names.*",
        "state.link.url",
        "state.active",
        F.col("at").alias("valid_from"),
        F.lead("at").over(by_time).alias("valid_to"),
    )


def valid_at(when: Column) -> Column:
    """True for the version that was valid at a time."""
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= when)
    return begun & (F.col("valid_to").isNull() | (F.col("valid_to") > when))


def newest_catalogue(products: DataFrame, history: DataFrame) -> DataFrame:
    """The catalogue after all events, with ids and creation times.

    New products are numbered above the stored ones, by the time they came and
    product_id, so that replaying the same events gives the same ids.
    """
    current = history.where(F.col("valid_to").isNull()).select("product_id", *STATE)
    stored = products.select("product_id", "id", "created_at").join(current, "product_id")
    came = history.where((F.col("version") == 1) & F.col("valid_from").isNotNull())
    fresh = current.join(came.select("product_id", F.col("valid_from").alias("created_at")), "product_id")
    fresh = catalog.new_ids(products, fresh, [F.col("created_at").asc(), F.col("product_id").asc()])
    return stored.select(*PRODUCT_COLUMNS).unionByName(fresh.select(*PRODUCT_COLUMNS))


def priced_nights(history: DataFrame, responses: DataFrame, currency: str) -> DataFrame:
    """Price observations of every run and retailer, by the catalogue of that night."""
    live = history.where("active").withColumn("part_number", part_number("url")).where(F.col("part_number").isNotNull())
    decided = resp.resolved(responses, [*resp.PAIR, "retailer"]).where(
        F.col("has_entry") & F.col("offer_price").isNotNull()
    )
    found = live.join(decided, "part_number").where(valid_at(F.col("run_ts")))
    return lookup.money_rows(lookup.observations(found, None, currency))


def unpriced_nights(history: DataFrame, run_list: DataFrame, priced: DataFrame) -> DataFrame:
    """run_ts, product_id and product of what was active on a night but got no price anywhere.

    The list of runs (one per night) enters as one value, and each version keeps
    the runs that fell into its period.
    """
    all_runs = run_list.select(F.array_sort(F.collect_set("run_ts"))).scalar()
    live = history.where("active").select(
        F.explode(all_runs).alias("run_ts"), "product_id", "product", "valid_from", "valid_to"
    ).where(valid_at(F.col("run_ts"))).select("run_ts", "product_id", "product")
    done = priced.select(F.col("scraped_at").alias("run_ts"), "product_id").distinct()
    return live.join(done, ["run_ts", "product_id"], "left_anti")
