"""From active products and landed responses to price observations.

The retailer lookup of the nightly run is a join: each active product's part
number (cut from its URL) meets the run's resolved response for that part
number. Products sharing a part number each get the same response.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.money import to_money
from shelfwatch.functions.text import same_name_key
from shelfwatch.functions.urls import part_number
from shelfwatch.operators import responses as resp

OK = "ok"
NO_PART_NUMBER = "no_part_number"
NO_DATA = "no_data"
NO_PRICE = "no_price"
OUTCOMES = [OK, NO_PART_NUMBER, NO_DATA, NO_PRICE]

ENTRY_FIELDS = ["offer_price", "was_price", "discount_pct", "in_stock"]


def active(products: DataFrame) -> DataFrame:
    """Products currently tracked; the flag filter reaches the scan."""
    return products.where(F.col("active"))


def with_part_numbers(products: DataFrame) -> DataFrame:
    """product_id, product, part_number for every given product."""
    return products.select("product_id", "product", part_number("url").alias("part_number"))


def part_numbers(products: DataFrame) -> DataFrame:
    """product_id and part_number of every product, active or not."""
    return products.select("product_id", part_number("url").alias("part_number"))


def outcome_column(part: str = "part_number") -> F.Column:
    """First failure of a looked-up product, or 'ok'."""
    return (
        F.when(F.col(part).isNull(), F.lit(NO_PART_NUMBER))
        .when(~F.coalesce(F.col("has_entry"), F.lit(False)), F.lit(NO_DATA))
        .when(F.col("offer_price").isNull(), F.lit(NO_PRICE))
        .otherwise(F.lit(OK))
    )


def lookup_outcomes(products: DataFrame, responses: DataFrame, run_ts) -> DataFrame:
    """One row per active product: outcome and, for 'ok', the entry fields."""
    keyed = with_part_numbers(active(products))
    decided = resp.resolved(resp.for_run(responses, run_ts)).drop("run_ts")
    joined = keyed.join(decided, "part_number", "left")
    outcome = outcome_column()
    is_ok = outcome == OK
    return joined.select(
        "product_id",
        "product",
        "part_number",
        outcome.alias("outcome"),
        *[F.when(is_ok, F.col(c)).alias(c) for c in ENTRY_FIELDS],
    )


def ok_outcomes_all_runs(
    products: DataFrame, responses: DataFrame, pair: list[str] = resp.PAIR
) -> DataFrame:
    """Priced (run_ts, product) pairs of every landed run.

    An inner join: a product without a part number or without a response in
    a run cannot be priced, so only matched rows are kept.
    """
    keyed = with_part_numbers(active(products)).where(F.col("part_number").isNotNull())
    decided = resp.resolved(responses, pair).where(
        F.col("has_entry") & F.col("offer_price").isNotNull()
    )
    return keyed.join(decided, "part_number", "inner").select(
        *pair, "product_id", "product", *ENTRY_FIELDS
    )


def observations(
    ok_rows: DataFrame, retailer: str | None, currency: str, run_ts=None
) -> DataFrame:
    """The six stored fields of priced rows; price stays an unrounded double.

    Without ``retailer``, the rows' own one is taken.
    """
    ts = F.col("run_ts") if run_ts is None else F.lit(run_ts).cast("timestamp")
    return ok_rows.select(
        "product_id",
        F.col("retailer") if retailer is None else F.lit(retailer).alias("retailer"),
        F.col("offer_price").alias("price"),
        F.lit(currency).alias("currency"),
        F.col("in_stock"),
        ts.alias("scraped_at"),
    )


def price_observations(
    products: DataFrame, responses: DataFrame, run_ts, retailer: str, currency: str = "GBP"
) -> DataFrame:
    outcomes = lookup_outcomes(products, responses, run_ts).where(F.col("outcome") == OK)
    return observations(outcomes, retailer, currency, run_ts)


def money_rows(observed: DataFrame) -> DataFrame:
    """Observations with the price converted to decimal(8,2)."""
    return observed.withColumn("price", to_money(F.col("price")))


def collect_prices(
    products: DataFrame, responses: DataFrame, run_ts, retailer: str, currency: str = "GBP"
) -> DataFrame:
    """Price observations of one run, price as decimal(8,2)."""
    return money_rows(price_observations(products, responses, run_ts, retailer, currency))


def collect_all_runs(
    products: DataFrame, responses: DataFrame, retailer: str, currency: str = "GBP"
) -> DataFrame:
    """Price observations of every landed run, each stamped with its run_ts."""
    return money_rows(
        observations(ok_outcomes_all_runs(products, responses), retailer, currency)
    )


def response_lookup(products: DataFrame, responses: DataFrame, run_ts) -> DataFrame:
    """Each active product with each distinct response of its part number."""
    keyed = part_numbers(active(products))
    landed = (
        resp.for_run(responses, run_ts)
        .select("part_number", "status", "body")
        .distinct()
    )
    return keyed.join(landed, "part_number", "left").select(
        "product_id", "part_number", "status", "body"
    )


def mismatched_items(products: DataFrame, responses: DataFrame) -> DataFrame:
    """Active products whose part number fetched an item of another name.

    One row per product and other name, with the number of runs and the last one.
    Runs are counted per part number before the products are joined.
    """
    names = resp.entry_names(responses).groupBy("part_number", F.col("name").alias("entry_name")).agg(
        F.count(F.lit(1)).alias("runs"), F.max("run_ts").alias("last_run")
    )
    keyed = with_part_numbers(active(products)).where(F.col("part_number").isNotNull())
    return keyed.join(names, "part_number").where(
        same_name_key("product") != same_name_key("entry_name")
    ).select("product_id", "product", "part_number", "entry_name", "runs", "last_run")


def resolved_by_name(products: DataFrame, responses: DataFrame, item_url: str) -> DataFrame:
    """product_id, part_number and url of active products found by name.

    Only products whose url has no part number are looked up, and only names that
    all runs and retailers give to one single part number count. ``item_url`` is
    the address of an item's page up to its part number.
    """
    names = resp.entry_names(responses, [*resp.PAIR, "retailer"])
    parts = names.groupBy(same_name_key("name").alias("key")).agg(
        F.min("part_number").alias("part_number"), F.max("part_number").alias("other")
    ).where(F.col("part_number") == F.col("other"))
    unknown = with_part_numbers(active(products)).where(F.col("part_number").isNull())
    return unknown.select("product_id", same_name_key("product").alias("key")).join(parts, "key").select(
        "product_id", "part_number", F.concat(F.lit(item_url), "part_number").alias("url")
    )
