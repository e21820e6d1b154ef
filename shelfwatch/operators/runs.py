"""Per-run questions over every landed run at once.

The set of runs is one row per nightly run (a few hundred a year), so it is
the only input that is ever gathered into a single value; products are
never paired with every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.operators import lookup


def runs(responses: DataFrame) -> DataFrame:
    """Distinct run_ts of the landed responses."""
    return responses.select("run_ts").distinct()


def missing_pairs(active_products: DataFrame, priced: DataFrame, run_list: DataFrame) -> DataFrame:
    """(run_ts, product_id, product) for every run an active product was not priced in.

    Each product's priced runs are gathered (at most one per run) and
    subtracted from the list of runs, which enters as a scalar subquery.
    """
    all_runs = run_list.select(F.array_sort(F.collect_list("run_ts"))).scalar()
    priced_runs = priced.groupBy("product_id").agg(F.collect_set("run_ts").alias("priced_runs"))
    per_product = active_products.select("product_id", "product").join(
        priced_runs, "product_id", "left"
    )
    missed = F.array_except(
        all_runs, F.coalesce(F.col("priced_runs"), F.array().cast("array<timestamp>"))
    )
    return per_product.select(
        F.explode(missed).alias("run_ts"), "product_id", "product"
    )


def missing_counts(active_products: DataFrame, priced: DataFrame, run_list: DataFrame) -> DataFrame:
    """(run_ts, missing): active products that each run didn't price, without listing them."""
    n_active = active_products.select(F.count_distinct("product_id")).scalar()
    known = priced.join(active_products.select("product_id"), "product_id", "left_semi")
    found = known.groupBy("run_ts").agg(F.count_distinct("product_id").alias("found"))
    return run_list.join(found, "run_ts", "left").select(
        "run_ts", (n_active - F.coalesce(F.col("found"), F.lit(0))).alias("missing")
    )


def missing_streaks(active_products: DataFrame, priced: DataFrame, run_list: DataFrame) -> DataFrame:
    """Runs in a row, back from the latest, in which each active product went unpriced.

    A product's streak is the number of runs after its last priced run, read
    from each run's rank (newest = 1); a never-priced product missed them all.
    """
    ranked = run_list.select(
        "run_ts", F.row_number().over(Window.orderBy(F.col("run_ts").desc())).alias("rank")
    )
    n_runs = run_list.select(F.count(F.lit(1))).scalar()
    last = priced.groupBy("product_id").agg(F.max("run_ts").alias("last_priced_run"))
    per_product = active_products.select("product_id").join(last, "product_id", "left")
    with_rank = per_product.join(
        ranked.withColumnRenamed("run_ts", "last_priced_run"), "last_priced_run", "left"
    )
    missed = F.when(F.col("last_priced_run").isNull(), n_runs).otherwise(F.col("rank") - 1)
    return with_rank.select(
        "product_id", missed.cast("int").alias("missed_runs"), "last_priced_run"
    ).where(F.col("missed_runs") >= 1)


def promotion_spells(promoted: DataFrame, run_list: DataFrame) -> DataFrame:
    """Spells of consecutive runs in which a product was on promotion.

    ``promoted`` holds (run_ts, product_id, discount_pct) for every run in
    which a product was priced with a shelf price above its selling price.
    Runs are numbered in time order (one row per nightly run); within a
    product, rank minus row number is constant along an unbroken spell
    ("gaps and islands"). A product has at most one row per run, so its
    window holds at most as many rows as there are runs.
    Columns: product_id, start_run, end_run, runs, deepest_discount_pct.
    """
    numbered = run_list.select(
        "run_ts", F.row_number().over(Window.orderBy("run_ts")).alias("run_no")
    )
    ranked = promoted.join(numbered, "run_ts", "inner")
    within = Window.partitionBy("product_id").orderBy("run_no")
    islands = ranked.withColumn("island", F.col("run_no") - F.row_number().over(within))
    return islands.groupBy("product_id", "island").agg(
        F.min("run_ts").alias("start_run"),
        F.max("run_ts").alias("end_run"),
        F.count(F.lit(1)).alias("runs"),
        F.max("discount_pct").alias("deepest_discount_pct"),
    ).drop("island")


def run_changes(products: DataFrame, decided: DataFrame, run_list: DataFrame) -> DataFrame:
    """What changed for each active product from one run to the next.

    ``decided`` has one row per run and part number. Each row counts as the new
    state of its run and as the old state of the following one, so runs are
    compared by one grouping, and only changed part numbers meet the products.
    """
    fields = {"outcome": "outcome", "price": "offer_price", "was_price": "was_price", "in_stock": "in_stock"}
    outcome = lookup.outcome_column()
    states = decided.select(
        "run_ts", "part_number", outcome.alias("outcome"),
        *[F.when(outcome == lookup.OK, F.col(c)).alias(c) for c in list(fields.values())[1:]],
    )
    in_order = Window.orderBy("run_ts")
    following = run_list.select(
        "run_ts", F.lead("run_ts").over(in_order).alias("next_run"),
        (F.row_number().over(in_order) == 1).alias("first"),
    )
    sides = F.array(
        F.struct(F.when(~F.col("first"), F.col("run_ts")).alias("at"), F.lit(True).alias("new")),
        F.struct(F.col("next_run").alias("at"), F.lit(False).alias("new")),
    )
    both = states.join(following, "run_ts").select(
        "part_number", *fields.values(), F.inline(sides)
    ).where(F.col("at").isNotNull())
    pairs = both.groupBy(F.col("at").alias("run_ts"), "part_number").agg(*[
        F.max(F.when(F.col("new") == side, F.col(c))).alias(f"{prefix}_{name}")
        for name, c in fields.items() for prefix, side in (("old", False), ("new", True))
    ]).fillna(lookup.NO_DATA, ["old_outcome", "new_outcome"])
    same = F.lit(True)
    for name in fields:
        same = same & F.col(f"old_{name}").eqNullSafe(F.col(f"new_{name}"))
    keyed = lookup.part_numbers(lookup.active(products)).where(F.col("part_number").isNotNull())
    return pairs.where(~same).join(keyed, "part_number").select(
        "run_ts", "product_id", *[f"{side}_{name}" for name in fields for side in ("old", "new")]
    )
