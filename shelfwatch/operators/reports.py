"""What a run reports: missing products, summary counts and report lines.

Totals that every run shares (active products, products without a part
number) enter per-run rows as scalar subqueries, so no product is ever
paired with every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.money import money_text
from shelfwatch.operators.lookup import NO_DATA, NO_PART_NUMBER, NO_PRICE, OK

DRY_RUN = "dry_run"
INSERTED = "inserted"
NOTHING_COLLECTED = "nothing_collected"


def missing_ids(active_products: DataFrame, priced: DataFrame) -> DataFrame:
    """Distinct active ids minus distinct priced ids."""
    return active_products.select("product_id").subtract(priced.select("product_id"))


def missing_products(products: DataFrame, missing: DataFrame) -> DataFrame:
    """Full product rows of the missing ids."""
    return products.join(missing, "product_id", "left_semi")


def missing_names(missing_rows: DataFrame) -> DataFrame:
    """Names of missing products sorted by code point and joined with ', '.

    No row when nothing is missing. The names form one report line, so they
    are gathered into one value on purpose; its size is that of the line the
    run prints.
    """
    gathered = missing_rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.array_join(F.array_sort(F.collect_list("product")), ", ").alias("names"),
    )
    return gathered.where(F.col("n") > 0).select("names")


def summary_row(
    spark: SparkSession, active_products: DataFrame, priced: DataFrame, run_ts, dry: bool
) -> DataFrame:
    """One row: run_ts, active_products, priced_products, action.

    No row when there are no active products.
    """
    n_active = active_products.select(F.count(F.lit(1))).scalar()
    n_priced = priced.select(F.count(F.lit(1))).scalar()
    counts = spark.range(1).select(
        n_active.alias("active_products"), n_priced.alias("priced_products")
    )
    if dry:
        action = F.lit(DRY_RUN)
    else:
        action = F.when(F.col("priced_products") > 0, F.lit(INSERTED)).otherwise(
            F.lit(NOTHING_COLLECTED)
        )
    return counts.where(F.col("active_products") > 0).select(
        F.lit(run_ts).cast("timestamp").alias("run_ts"),
        "active_products",
        "priced_products",
        action.alias("action"),
    )


def report_lines(outcomes: DataFrame) -> DataFrame:
    """One report line per looked-up product: price, promotion and stock, or the failure."""
    name = F.col("product")
    price = money_text(F.col("offer_price"))
    promo = F.when(
        F.col("was_price").isNotNull(),
        F.concat(
            F.lit(" (was £"), money_text(F.col("was_price")), F.lit(", -"),
            F.col("discount_pct").cast("string"), F.lit("%)"),
        ),
    ).otherwise(F.lit(""))
    stock = F.when(F.col("in_stock"), F.lit(" ✓")).otherwise(F.lit(" [OOS]"))
    warn = F.lit("  ⚠ ")
    line = (
        F.when(F.col("outcome") == OK, F.concat(F.lit("  ✓ "), name, F.lit(": £"), price, promo, stock))
        .when(F.col("outcome") == NO_PART_NUMBER, F.concat(warn, name, F.lit(": no part number in URL")))
        .when(
            F.col("outcome") == NO_DATA,
            F.concat(warn, name, F.lit(": API returned no data (PN: "), F.col("part_number"), F.lit(")")),
        )
        .when(F.col("outcome") == NO_PRICE, F.concat(warn, name, F.lit(": no price in API response")))
    )
    return outcomes.select("product_id", line.alias("line"))


def per_run_counts(keyed_active: DataFrame, matched: DataFrame, runs: DataFrame) -> DataFrame:
    """Active products per run and outcome, without pairing products with runs.

    ``keyed_active`` holds (product_id, part_number) of active products.
    ``matched`` holds (run_ts, product_id, outcome) for products whose part
    number met a response in that run. Every other product with a part number
    is ``no_data`` in that run, and products without one are
    ``no_part_number`` in every run; both follow from per-run counts.
    Columns: run_ts, active, ok, no_part_number, no_data, no_price.
    """
    n_active = keyed_active.select(F.count(F.lit(1))).scalar()
    n_no_pn = keyed_active.select(F.count_if(F.col("part_number").isNull())).scalar()
    per_run = matched.groupBy("run_ts").agg(
        F.count_if(F.col("outcome") == OK).alias("ok"),
        F.count_if(F.col("outcome") == NO_PRICE).alias("no_price"),
    )
    joined = runs.join(per_run, "run_ts", "left").select(
        "run_ts",
        n_active.alias("active"),
        n_no_pn.alias("no_part_number"),
        F.coalesce(F.col("ok"), F.lit(0)).cast("bigint").alias("ok"),
        F.coalesce(F.col("no_price"), F.lit(0)).cast("bigint").alias("no_price"),
    )
    return joined.withColumn(
        "no_data", F.col("active") - F.col("no_part_number") - F.col("ok") - F.col("no_price")
    )


def outcome_rates(counts: DataFrame) -> DataFrame:
    """One row per run and outcome with products > 0, and its share of the run."""
    long = counts.select(
        "run_ts",
        "active",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(o).alias("outcome"), F.col(o).alias("products"))
                    for o in (OK, NO_PART_NUMBER, NO_DATA, NO_PRICE)
                ]
            )
        ).alias("o"),
    ).select("run_ts", "active", "o.outcome", "o.products")
    return long.where(F.col("products") > 0).select(
        "run_ts",
        "outcome",
        F.col("products").cast("bigint").alias("products"),
        (F.col("products") / F.col("active")).cast("double").alias("share"),
    )
