"""Landed responses: one decision per run and part number.

A run's response for a part number is the set of its distinct
``(status, body)`` rows; exact repeats count once and a pair whose rows still
differ is a conflict that yields no entry. Each landed body is parsed where
it is read and stands in the shuffles only as a SHA-256 fingerprint, so
deciding a run moves a few fixed-width fields per response, never the body.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions import responses as rx

PAIR = ["run_ts", "part_number"]


def for_run(responses: DataFrame, run_ts) -> DataFrame:
    """Rows of one run; the filter reaches the Parquet scan."""
    return responses.where(F.col("run_ts") == F.lit(run_ts).cast("timestamp"))


def fingerprint(body: F.Column) -> F.Column:
    """A 32-byte SHA-256 digest standing for the body (NULL and '' kept apart)."""
    return F.when(body.isNotNull(), F.unhex(F.sha2(body, 256)))


def extracted(responses: DataFrame, with_items: bool = False, pair: list[str] = PAIR) -> DataFrame:
    """Read every landed row's entry fields, keyed by a fingerprint of its body.

    Parsing happens where the rows are read, so the shuffles that follow move
    a digest and a few fixed-width fields per response, never the body.
    """
    entry = F.col("entry")
    df = rx.with_entry(responses).withColumn("has_entry", rx.is_entry(entry)).select(
        *pair,
        "status",
        F.unhex("digest").alias("fp"),
        "has_entry",
        F.when(F.col("has_entry"), rx.price_items(entry)).alias("items"),
        F.when(F.col("has_entry"), rx.in_stock(entry)).alias("in_stock"),
    )
    df = df.select(
        "*",
        rx.offer_price(F.col("items")).alias("offer_price"),
        rx.display_price(F.col("items")).alias("display_price"),
    )
    cols = [*pair, "status", "fp", "has_entry", "in_stock", "offer_price", "display_price"]
    if with_items:
        cols.append("items")
    return df.select(*cols)


RESPONSE_KEY = ["run_ts", "part_number", "status", "fp"]


def resolved(responses: DataFrame, pair: list[str] = PAIR) -> DataFrame:
    """One row per (run_ts, part_number) with the decision of its response.

    Columns: run_ts, part_number, responses (the number of distinct
    responses), has_entry, offer_price, display_price, was_price,
    discount_pct and in_stock; a conflict has no entry and NULL fields. With
    more columns in ``pair``, such as the retailer, one row for each of them.
    Both aggregates keep only fixed-width buffers, so they run as hash
    aggregates with a map-side partial step: exact repeats collapse before
    the first shuffle, and the second shuffle carries one small row per
    distinct response.
    """
    x = extracted(responses, pair=pair)
    per_response = x.groupBy(*pair, "status", "fp").agg(
        F.max("has_entry").alias("has_entry"),
        F.max("in_stock").alias("in_stock"),
        F.max("offer_price").alias("offer_price"),
        F.max("display_price").alias("display_price"),
    )
    g = per_response.groupBy(*pair).agg(
        F.count(F.lit(1)).alias("responses"),
        F.max("has_entry").alias("has_entry"),
        F.max("in_stock").alias("in_stock"),
        F.max("offer_price").alias("offer_price"),
        F.max("display_price").alias("display_price"),
    )
    single = F.col("responses") == 1
    has_entry = single & F.col("has_entry")
    offer = F.when(has_entry, F.col("offer_price"))
    display = F.when(has_entry, F.col("display_price"))
    was = rx.was_price(offer, display)
    return g.select(
        *pair,
        "responses",
        has_entry.alias("has_entry"),
        offer.alias("offer_price"),
        display.alias("display_price"),
        was.alias("was_price"),
        rx.discount_pct(offer, was).alias("discount_pct"),
        F.when(has_entry, F.col("in_stock")).alias("in_stock"),
    )


def entry_items(responses: DataFrame) -> DataFrame:
    """Counting price items of every usable entry, one row per item.

    Repeats of a response, then the responses of a pair, are reduced to one row
    before and after each shuffle, so a pair with very many rows isn't gathered.
    """
    x = extracted(responses, with_items=True)
    kept = [F.first(c).alias(c) for c in ("has_entry", "items")]
    per_response = x.groupBy(*RESPONSE_KEY).agg(*kept)
    pairs = per_response.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("responses"), *kept)
    usable = pairs.where((F.col("responses") == 1) & F.col("has_entry"))
    return usable.select(*PAIR, F.inline("items"))


def entry_names(responses: DataFrame, pair: list[str] = PAIR) -> DataFrame:
    """The columns of ``pair`` and the name of every usable entry whose name is a JSON string."""
    entry = F.col("entry")
    landed = rx.with_entry(responses).select(
        *pair, "status", F.unhex("digest").alias("fp"),
        F.when(rx.is_entry(entry), rx.name(entry)).alias("name"),
    )
    per_response = landed.groupBy(*pair, "status", "fp").agg(F.max("name").alias("name"))
    named = per_response.groupBy(*pair).agg(F.count(F.lit(1)).alias("responses"), F.max("name").alias("name"))
    return named.where((F.col("responses") == 1) & F.col("name").isNotNull()).drop("responses")


def conflicts(responses: DataFrame) -> DataFrame:
    """Pairs with more than one distinct response: run_ts, part_number, responses, rows.

    Responses are told apart by status and body fingerprint, so no body is
    shuffled.
    """
    keyed = responses.select("run_ts", "part_number", "status", fingerprint(F.col("body")).alias("fp"))
    per_response = keyed.groupBy(*RESPONSE_KEY).agg(F.count(F.lit(1)).alias("rows"))
    counted = per_response.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("responses"), F.sum("rows").alias("rows")
    )
    return counted.where(F.col("responses") > 1)
