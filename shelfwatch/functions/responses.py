"""Reading a landed retailer API response.

A usable response has status 200 and a JSON body whose ``catalogEntryView``
is a non-empty array; its first element, when it is a non-empty object, is
the catalogue entry. The entry's ``price`` array holds ``{usage, value}``
items and its ``buyable`` key carries the stock flag.

Bodies are parsed once into a VARIANT and every field is read from it with
the ``try_`` functions, so malformed data yields NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A number written as text: optional white space, optional sign, digits with
# an optional point and digits (or a point and digits), an optional exponent,
# optional white space. The number itself is captured in group 1.
NUMERIC_TEXT = (
    r"(?U)^[\s\x1c-\x1f]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[\s\x1c-\x1f]*$"
)
# Variant type names of JSON numbers.
JSON_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def with_body_array(responses: DataFrame) -> DataFrame:
    """Add ``digest`` (SHA-256 of the body) and ``parsed``, an array of the body and its digest.

    The parser stops after the first value, so the body is put into an array
    before its own digest, which only comes second if nothing else follows.
    Each is a column of a step of its own: expressions that read it several
    times then don't parse the body several times.
    """
    hashed = responses.withColumn("digest", F.sha2("body", 256))
    array = F.concat(F.lit("["), "body", F.lit(',"'), "digest", F.lit('"]'))
    return hashed.withColumn("parsed", F.try_parse_json(array))


def is_whole(parsed: Column, digest: Column) -> Column:
    """True when all of the body is one JSON value."""
    return F.coalesce(F.try_variant_get(parsed, "$[1]", "string") == digest, F.lit(False))


def with_entry(responses: DataFrame) -> DataFrame:
    """Add ``digest`` and ``entry``: the first element of ``catalogEntryView`` as a VARIANT.

    It is NULL unless the status is exactly 200 and the body is one JSON value.
    """
    read = with_body_array(responses)
    usable = (F.col("status") == 200) & is_whole(F.col("parsed"), F.col("digest"))
    first = F.try_variant_get("parsed", "$[0].catalogEntryView[0]", "variant")
    return read.withColumn("entry", F.when(usable, first)).drop("parsed")


def is_entry(entry: Column) -> Column:
    """True when the first element is an object with at least one key."""
    as_map = F.try_variant_get(entry, "$", "map<string,variant>")
    return F.coalesce(F.size(as_map) > 0, F.lit(False))


def price_items(entry: Column) -> Column:
    """Counting price items in order: array<struct<position, usage, amount>>.

    An item counts when its value is a non-zero JSON number or numeric text;
    the amount is that number as a double. Items that do not count are
    dropped, keeping the original 0-based position of the rest.
    """
    items = F.transform(
        F.try_variant_get(entry, "$.price", "array<variant>"),
        lambda item, pos: F.struct(
            pos.cast("int").alias("position"),
            F.try_variant_get(item, "$.usage", "string").alias("usage"),
            F.try_variant_get(item, "$.value", "variant").alias("value"),
        ),
    )

    def typed(item: Column) -> Column:
        value = item["value"]
        return F.struct(
            item["position"].alias("position"),
            item["usage"].alias("usage"),
            F.schema_of_variant(value).alias("kind"),
            F.try_variant_get(value, "$", "string").alias("text"),
            F.try_variant_get(value, "$", "double").alias("number"),
        )

    def read(item: Column) -> Column:
        # regexp_extract gives '' when the text is not a number, which try_cast makes NULL.
        from_text = F.regexp_extract(item["text"], NUMERIC_TEXT, 1).try_cast("double")
        is_number = item["kind"].rlike(JSON_NUMBER_TYPES) & (item["number"] != 0)
        return F.struct(
            item["position"].alias("position"),
            item["usage"].alias("usage"),
            F.when(item["kind"] == "STRING", from_text).when(is_number, item["number"]).alias("amount"),
        )

    read_items = F.transform(F.transform(items, typed), read)
    return F.filter(read_items, lambda c: c["amount"].isNotNull())


def last_amount(items: Column, usage: str, positive_only: bool = False) -> Column:
    """Amount of the last counting item with exactly this usage, or NULL."""

    def keep(c: Column) -> Column:
        cond = c["usage"] == usage
        return cond & (c["amount"] > 0) if positive_only else cond

    return F.try_element_at(F.filter(items, keep), F.lit(-1))["amount"]


def offer_price(items: Column) -> Column:
    """Selling price: the last counting 'Offer' amount."""
    return last_amount(items, "Offer")


def display_price(items: Column) -> Column:
    """Shelf price: the last counting 'Display' amount above zero."""
    return last_amount(items, "Display", positive_only=True)


def was_price(offer: Column, display: Column) -> Column:
    """The shelf price when it is above a non-zero selling price, else NULL."""
    return F.when((offer != 0) & (display > offer), display)


def discount_pct(offer: Column, was: Column) -> Column:
    """Whole-percent saving, computed in doubles and rounded half to even; NULL beyond the integers."""
    return F.bround((F.lit(1.0) - offer / was) * 100, 0).try_cast("int")


def in_stock(entry: Column) -> Column:
    """In stock only when ``buyable`` is absent or is the JSON string "true"."""
    buyable = F.try_variant_get(entry, "$.buyable", "variant")
    return buyable.isNull() | F.coalesce(F.to_json(buyable) == '"true"', F.lit(False))


def name(entry: Column) -> Column:
    """The entry's name when it is a JSON string, else NULL."""
    value = F.try_variant_get(entry, "$.name", "variant")
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
