"""Jobs that read landed responses: extraction, lookup and per-run reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.money import to_money
from shelfwatch.operators import checks, lookup, reports, runs, shapes
from shelfwatch.operators import responses as resp
from shelfwatch.plans import defaults
from shelfwatch.session import new_work_dir
from shelfwatch.sources import tables


def _inputs(spark: SparkSession, tables_dir: str):
    return tables.products(spark, tables_dir), tables.responses(spark, tables_dir)


def part_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's part number, cut from its URL."""
    return lookup.part_numbers(tables.products(spark, tables_dir))


def response_scan(spark: SparkSession, tables_dir: str, run_ts=None) -> DataFrame:
    """Distinct landed responses of one run, values as landed."""
    run_ts = defaults.run_ts_or_latest(spark, tables_dir, run_ts)
    landed = resp.for_run(tables.responses(spark, tables_dir), run_ts)
    return landed.select("part_number", "status", "body").distinct()


def response_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each run's response for each part number yields an entry."""
    decided = resp.resolved(tables.responses(spark, tables_dir))
    return decided.select("run_ts", "part_number", "has_entry")


def price_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counting price items of every usable entry, in order."""
    return resp.entry_items(tables.responses(spark, tables_dir)).select(
        "run_ts", "part_number", "position", "usage", "amount"
    )


def _entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resp.resolved(tables.responses(spark, tables_dir)).where(F.col("has_entry"))


def offer_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selling price of each entry."""
    return _entries(spark, tables_dir).select("run_ts", "part_number", "offer_price")


def display_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shelf price of each entry."""
    return _entries(spark, tables_dir).select("run_ts", "part_number", "display_price")


def was_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Promotion detection of each entry."""
    return _entries(spark, tables_dir).select("run_ts", "part_number", "offer_price", "was_price")


def discount_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-percent saving of each promoted entry."""
    return (
        _entries(spark, tables_dir)
        .where(F.col("was_price").isNotNull())
        .select("run_ts", "part_number", "offer_price", "was_price", "discount_pct")
    )


def stock_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock flag of each entry."""
    return _entries(spark, tables_dir).select("run_ts", "part_number", "in_stock")


def price_to_money(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offer amounts as decimal(8,2); an out-of-range amount fails the job."""
    offers = _entries(spark, tables_dir).where(F.col("offer_price").isNotNull())
    return offers.select(
        "run_ts", "part_number", "offer_price", to_money(F.col("offer_price")).alias("price")
    )


def response_lookup(spark: SparkSession, tables_dir: str, run_ts=None) -> DataFrame:
    """Each active product with its run's distinct responses."""
    run_ts = defaults.run_ts_or_latest(spark, tables_dir, run_ts)
    products, responses = _inputs(spark, tables_dir)
    return lookup.response_lookup(products, responses, run_ts)


def lookup_outcomes(spark: SparkSession, tables_dir: str, run_ts=None) -> DataFrame:
    """Outcome and entry fields of every active product in one run."""
    run_ts = defaults.run_ts_or_latest(spark, tables_dir, run_ts)
    products, responses = _inputs(spark, tables_dir)
    return lookup.lookup_outcomes(products, responses, run_ts)


def price_observations(
    spark: SparkSession, tables_dir: str, run_ts=None,
    retailer: str = defaults.DEFAULT_RETAILER, currency: str = defaults.DEFAULT_CURRENCY,
) -> DataFrame:
    """The six stored fields of each priced product, price unrounded."""
    run_ts = defaults.run_ts_or_latest(spark, tables_dir, run_ts)
    products, responses = _inputs(spark, tables_dir)
    return lookup.price_observations(products, responses, run_ts, retailer, currency)


def collect_prices(
    spark: SparkSession, tables_dir: str, run_ts=None,
    retailer: str = defaults.DEFAULT_RETAILER, currency: str = defaults.DEFAULT_CURRENCY,
) -> DataFrame:
    """Price observations of one run with the price as stored money."""
    run_ts = defaults.run_ts_or_latest(spark, tables_dir, run_ts)
    products, responses = _inputs(spark, tables_dir)
    return lookup.collect_prices(products, responses, run_ts, retailer, currency)


def backfill_rows(
    spark: SparkSession, tables_dir: str,
    retailer: str = defaults.DEFAULT_RETAILER, currency: str = defaults.DEFAULT_CURRENCY,
    store: str | None = None,
) -> DataFrame:
    """Price observations of every landed run at once, not yet stored."""
    products, responses = tables.products(spark, tables_dir, store), tables.responses(spark, tables_dir)
    return lookup.collect_all_runs(products, responses, retailer, currency)


def price_backfill(
    spark: SparkSession, tables_dir: str,
    retailer: str = defaults.DEFAULT_RETAILER, currency: str = defaults.DEFAULT_CURRENCY,
    store: str | None = None,
) -> DataFrame:
    """Price every landed run at once and append the rows to the price history.

    Returns the appended rows, read back from the store, without their ids.
    """
    from shelfwatch.plans.nightly import append_checked

    store = store or new_work_dir(spark, "price-history")
    rows = backfill_rows(spark, tables_dir, retailer, currency, store)
    appended = append_checked(spark, tables.products(spark, tables_dir, store), tables.prices(spark, tables_dir), rows, store)
    return appended.select("product_id", "retailer", "price", "currency", "in_stock", "scraped_at")


def promotions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Promoted products of every landed run with selling and shelf price."""
    products, responses = _inputs(spark, tables_dir)
    ok = lookup.ok_outcomes_all_runs(products, responses)
    return ok.where(F.col("was_price").isNotNull()).select(
        "run_ts", "product_id", "offer_price", "was_price", "discount_pct"
    )


def promotion_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spells of consecutive landed runs in which each product was on promotion."""
    products, responses = _inputs(spark, tables_dir)
    promoted = lookup.ok_outcomes_all_runs(products, responses).where(
        F.col("was_price").isNotNull()
    ).select("run_ts", "product_id", "discount_pct")
    return runs.promotion_spells(promoted, runs.runs(responses))


def _run_outcomes(spark: SparkSession, tables_dir: str, run_ts):
    run_ts = defaults.run_ts_or_latest(spark, tables_dir, run_ts)
    products, responses = _inputs(spark, tables_dir)
    return run_ts, products, lookup.lookup_outcomes(products, responses, run_ts)


def price_report(spark: SparkSession, tables_dir: str, run_ts=None) -> DataFrame:
    """One report line per active product of a run."""
    _, _, outcomes = _run_outcomes(spark, tables_dir, run_ts)
    return reports.report_lines(outcomes)


def missing_ids(spark: SparkSession, tables_dir: str, run_ts=None) -> DataFrame:
    """Active product ids that got no price in a run."""
    _, products, outcomes = _run_outcomes(spark, tables_dir, run_ts)
    priced = outcomes.where(F.col("outcome") == lookup.OK)
    return reports.missing_ids(lookup.active(products), priced)


def missing_products(spark: SparkSession, tables_dir: str, run_ts=None) -> DataFrame:
    """Full rows of the active products that got no price in a run."""
    products = tables.products(spark, tables_dir)
    return reports.missing_products(products, missing_ids(spark, tables_dir, run_ts))


def missing_names(spark: SparkSession, tables_dir: str, run_ts=None) -> DataFrame:
    """The run summary's line of missing product names."""
    return reports.missing_names(missing_products(spark, tables_dir, run_ts))


def run_summary(spark: SparkSession, tables_dir: str, run_ts=None, dry: bool = False) -> DataFrame:
    """Active and priced counts of a run and what the run did."""
    run_ts, products, outcomes = _run_outcomes(spark, tables_dir, run_ts)
    priced = outcomes.where(F.col("outcome") == lookup.OK)
    return reports.summary_row(spark, lookup.active(products), priced, run_ts, dry)


def _per_run_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    products, responses = _inputs(spark, tables_dir)
    keyed = lookup.with_part_numbers(lookup.active(products))
    decided = resp.resolved(responses)
    matched = keyed.where(F.col("part_number").isNotNull()).join(decided, "part_number", "inner")
    matched = matched.select("run_ts", "product_id", lookup.outcome_column().alias("outcome"))
    return reports.per_run_counts(keyed, matched, runs.runs(responses))


def outcome_rates_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and outcome: active products and their share of the run."""
    return reports.outcome_rates(_per_run_counts(spark, tables_dir))


def _priced_pairs(products: DataFrame, responses: DataFrame) -> DataFrame:
    return lookup.ok_outcomes_all_runs(products, responses).select("run_ts", "product_id")


def missing_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(run_ts, product_id, product) of every active product missing from a run."""
    products, responses = _inputs(spark, tables_dir)
    return runs.missing_pairs(
        lookup.active(products), _priced_pairs(products, responses), runs.runs(responses)
    )


def run_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: priced plus missing must equal active products."""
    products, responses = _inputs(spark, tables_dir)
    live = lookup.active(products)
    priced = _priced_pairs(products, responses)
    run_list = runs.runs(responses)
    n_active = live.select(F.count(F.lit(1))).scalar()
    priced_n = priced.groupBy("run_ts").agg(F.count(F.lit(1)).alias("priced"))
    missing_n = runs.missing_counts(live, priced, run_list)
    out = run_list.join(priced_n, "run_ts", "left").join(missing_n, "run_ts", "left").select(
        "run_ts",
        n_active.alias("active_products"),
        F.coalesce(F.col("priced"), F.lit(0)).cast("bigint").alias("priced"),
        F.coalesce(F.col("missing"), F.lit(0)).cast("bigint").alias("missing"),
    )
    return out.withColumn(
        "balanced", (F.col("priced") + F.col("missing")) == F.col("active_products")
    )


def missing_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs in a row, back from the latest, each active product went unpriced."""
    products, responses = _inputs(spark, tables_dir)
    return runs.missing_streaks(
        lookup.active(products), _priced_pairs(products, responses), runs.runs(responses)
    )


def run_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price, promotion, stock and outcome changes of each active product between landed runs."""
    products, responses = _inputs(spark, tables_dir)
    return runs.run_changes(products, resp.resolved(responses), runs.runs(responses))


def mismatched_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active products that are priced from an item of another name."""
    return lookup.mismatched_items(*_inputs(spark, tables_dir))


def response_conflicts(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Run and part-number pairs whose landed responses disagree.

    The landed rows of those pairs are copied to ``{quarantine}/responses``
    for inspection; the result lists each pair with its counts.
    """
    responses = tables.responses(spark, tables_dir)
    found = resp.conflicts(responses)
    quarantine = quarantine or new_work_dir(spark, "quarantine")
    responses.join(found.select("run_ts", "part_number"), ["run_ts", "part_number"], "left_semi") \
        .write.mode("append").parquet(f"{quarantine}/responses")
    return found


def response_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON paths and kinds of values in each run's responses, and which are new."""
    return shapes.shapes_by_run(tables.responses(spark, tables_dir))


def orphan_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed responses for part numbers no product resolves to."""
    products, responses = _inputs(spark, tables_dir)
    return checks.orphan_responses(responses, products)


def shared_part_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Part numbers that several products resolve to."""
    return checks.shared_part_numbers(tables.products(spark, tables_dir))


# Check SQL (DuckDB) over tables registered under their own names. The run
# defaults to the newest landed run, as in the jobs above.
_RUN = "(SELECT max(run_ts) FROM responses)"
_PART_NUMBER = "NULLIF(regexp_extract(url, '[0-9]{7,8}'), '')"

PART_NUMBERS_SQL = f"SELECT product_id, {_PART_NUMBER} AS part_number FROM products"

RESPONSE_SCAN_SQL = f"""
SELECT DISTINCT part_number, status, body FROM responses WHERE run_ts = {_RUN}
"""

RESPONSE_LOOKUP_SQL = f"""
SELECT p.product_id, p.part_number, r.status, r.body
FROM (SELECT product_id, {_PART_NUMBER} AS part_number FROM products WHERE active) p
LEFT JOIN (SELECT DISTINCT part_number, status, body FROM responses WHERE run_ts = {_RUN}) r
  ON r.part_number = p.part_number
"""

RESPONSE_CONFLICTS_SQL = """
SELECT run_ts, part_number, count(DISTINCT (status, body)) AS responses, count(*) AS rows
FROM responses GROUP BY run_ts, part_number
HAVING count(DISTINCT (status, body)) > 1
"""

ORPHAN_RESPONSES_SQL = f"""
SELECT run_ts, part_number, count(*) AS rows FROM responses
WHERE part_number NOT IN (SELECT {_PART_NUMBER} FROM products WHERE {_PART_NUMBER} IS NOT NULL)
GROUP BY run_ts, part_number
"""

SHARED_PART_NUMBERS_SQL = f"""
SELECT part_number, count(*) AS products, list_sort(list(product_id)) AS product_ids
FROM (SELECT product_id, {_PART_NUMBER} AS part_number FROM products)
WHERE part_number IS NOT NULL
GROUP BY part_number HAVING count(*) >= 2
"""
