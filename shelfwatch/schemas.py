"""Fixed schemas of the stored and landed tables."""

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(8, 2)

PRODUCTS = StructType(
    [
        StructField("id", LongType()),
        StructField("product_id", StringType()),
        StructField("brand", StringType()),
        StructField("product", StringType()),
        StructField("category", StringType()),
        StructField("type", StringType()),
        StructField("url", StringType()),
        StructField("active", BooleanType()),
        StructField("created_at", TimestampType()),
    ]
)

PRICES = StructType(
    [
        StructField("id", LongType()),
        StructField("product_id", StringType()),
        StructField("retailer", StringType()),
        StructField("price", MONEY),
        StructField("currency", StringType()),
        StructField("in_stock", BooleanType()),
        StructField("scraped_at", TimestampType()),
    ]
)

RESPONSES = StructType(
    [
        StructField("part_number", StringType()),
        StructField("status", IntegerType()),
        StructField("body", StringType()),
        StructField("run_ts", TimestampType()),
    ]
)

CATALOG_FILES = StructType(
    [
        StructField("file", StringType()),
        StructField("batch", StringType()),
        StructField("landed_at", TimestampType()),
        StructField("content", StringType()),
    ]
)

URL_UPDATES = StructType(
    [
        StructField("product_id", StringType()),
        StructField("url", StringType()),
        StructField("updated_at", TimestampType()),
    ]
)

PRODUCT_REMOVALS = StructType(
    [
        StructField("product_id", StringType()),
        StructField("requested_at", TimestampType()),
    ]
)

# Landed responses of several retailers.
RETAILER_RESPONSES = StructType([*RESPONSES.fields, StructField("retailer", StringType())])

TABLES = {
    "products": PRODUCTS,
    "prices": PRICES,
    "responses": RESPONSES,
    "retailer_responses": RETAILER_RESPONSES,
    "catalog_files": CATALOG_FILES,
    "url_updates": URL_UPDATES,
    "product_removals": PRODUCT_REMOVALS,
}

PRODUCT_COLUMNS = PRODUCTS.fieldNames()
PRICE_COLUMNS = PRICES.fieldNames()
# The six catalogue fields a feed supplies.
FEED_FIELDS = ["product_id", "brand", "product", "category", "type", "url"]
# The fields a feed overwrites on a known product.
FEED_UPDATE_FIELDS = ["brand", "product", "category", "type", "url"]
