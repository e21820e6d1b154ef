"""Models learned from each product's stored history.

``stock_out_forecast`` scores how likely each active product is to be out of
stock on the next day it is priced, from how often that followed its last
known state before. ``price_anomalies`` flags stored prices that look like
scraping errors: a price far from the product's typical (median) price in units
of its median absolute deviation and by a large ratio, or not positive.

Both first reduce the history to one row per product and day, or per product
and price, with a map-side partial step. What follows is small even for a
product that holds a large share of the history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.operators.history import latest_in_group_key
from shelfwatch.session import materialise

# Weight of the all-products rate in each product's estimate, in days.
STOCK_PRIOR_DAYS = 50.0

# A price is anomalous when it is this many scaled MADs from the median ...
ANOMALY_MAD_LIMIT = 6.0
# ... and differs from the median by at least this factor either way.
ANOMALY_RATIO = 3.0
# MAD scale factor that makes it estimate a normal standard deviation.
MAD_SCALE = 1.4826


def daily_stock(prices: DataFrame, as_of) -> DataFrame:
    """Whether each product was out of stock on each day up to ``as_of``, by its last flag that day."""
    known = prices.where(
        (F.col("scraped_at") <= F.lit(as_of).cast("timestamp")) & F.col("in_stock").isNotNull()
    )
    return known.groupBy("product_id", F.to_date("scraped_at").alias("date")).agg(
        (~F.max_by("in_stock", latest_in_group_key())).alias("out")
    )


def stock_out_forecast(products: DataFrame, prices: DataFrame, as_of) -> DataFrame:
    """Per active product with a stock flag up to ``as_of``.

    Columns: product_id, days (with a flag), last_in_stock,
    out_of_stock_probability, predicted_out_of_stock. The probability is the
    share of days out of stock among those that followed a day in the last known
    state, drawn towards that share over all products. Products are predicted
    out of stock above a threshold found on each product's last day, which is
    forecast from the days before: there, as many products are flagged as really
    were out of stock. A product no likelier than the average is never flagged.
    """
    live = products.where(F.col("active")).select("product_id")
    days = daily_stock(prices, as_of).join(live, "product_id", "left_semi")
    in_order = Window.partitionBy("product_id").orderBy("date")
    steps = days.select(
        "product_id", "date", "out",
        F.lag("out").over(in_order).alias("before"),
        F.lead("date").over(in_order).isNull().alias("last"),
    )

    def followed(state: bool) -> list[Column]:
        after = F.col("before") == F.lit(state)
        name = "out" if state else "in"
        return [
            F.count_if(after).alias(f"after_{name}"),
            F.count_if(after & F.col("out")).alias(f"out_after_{name}"),
        ]

    per_product = materialise(
        steps.groupBy("product_id").agg(
            F.count(F.lit(1)).alias("days"),
            F.max(F.when(F.col("last"), F.col("out"))).alias("state"),
            F.max(F.when(F.col("last"), F.col("before"))).alias("state_before"),
            *followed(True),
            *followed(False),
        ),
        "stock-days",
    )

    def overall(out: str, all_days: str) -> Column:
        return per_product.select(F.coalesce(F.try_divide(F.sum(out), F.sum(all_days)), F.lit(0.0))).scalar()

    rate_after_out, rate_after_in = overall("out_after_out", "after_out"), overall("out_after_in", "after_in")

    def probability(state: Column, without_last: bool) -> Column:
        def share(name: str, rate: Column) -> Column:
            out, n = F.col(f"out_after_{name}"), F.col(f"after_{name}")
            if without_last:
                out, n = out - F.col("state").cast("int"), n - 1
            return (out + F.lit(STOCK_PRIOR_DAYS) * rate) / (n + F.lit(STOCK_PRIOR_DAYS))

        return F.when(state, share("out", rate_after_out)).otherwise(share("in", rate_after_in))

    scored = per_product.withColumn("p", probability(F.col("state"), False))
    tried = per_product.where(F.col("state_before").isNotNull()).select(
        probability(F.col("state_before"), True).alias("p"), F.col("state").cast("int").alias("out")
    )
    percentiles = F.percentile_approx("p", [i / 100 for i in range(101)], 10_000)
    place = F.lit(101) - F.ceil(F.avg("out") * 100).cast("int")
    threshold = tried.select(F.element_at(percentiles, place)).scalar()
    average = tried.select(F.avg("out")).scalar()
    return scored.select(
        "product_id",
        "days",
        (~F.col("state")).alias("last_in_stock"),
        F.col("p").alias("out_of_stock_probability"),
        F.coalesce((F.col("p") >= threshold) & (F.col("p") > average), F.lit(False)).alias(
            "predicted_out_of_stock"
        ),
    )


def price_anomalies(prices: DataFrame) -> DataFrame:
    """Stored price rows that look like scraping errors, with the reason.

    Columns: id, product_id, retailer, scraped_at, price, typical_price,
    mad_score, reason ('not_positive' or 'extreme_jump'). Medians come from how
    often each product had each price; only anomalous prices are joined back to
    the history.
    """
    stored = prices.select("id", "product_id", "price").distinct()
    counts = materialise(
        stored.groupBy("product_id", "price").agg(F.count(F.lit(1)).alias("n")), "price-counts"
    )
    amount = F.col("price").cast("double")
    typical = counts.groupBy("product_id").agg(F.percentile(amount, 0.5, F.col("n")).alias("typical"))
    deviations = counts.join(typical, "product_id").withColumn("deviation", F.abs(amount - F.col("typical")))
    mads = deviations.groupBy("product_id").agg(F.percentile("deviation", 0.5, F.col("n")).alias("mad"))
    spread = F.greatest(F.col("mad") * MAD_SCALE, F.abs(F.col("typical")) * F.lit(0.01), F.lit(0.01))
    score = F.col("deviation") / spread
    ratio = F.when(
        (amount > 0) & (F.col("typical") > 0),
        F.greatest(amount / F.col("typical"), F.col("typical") / amount),
    )
    reason = F.when(amount <= 0, F.lit("not_positive")).when(
        (score > ANOMALY_MAD_LIMIT) & (ratio >= ANOMALY_RATIO), F.lit("extreme_jump")
    )
    flagged = deviations.join(mads, "product_id").select(
        "product_id", "price", F.col("typical").alias("typical_price"),
        score.alias("mad_score"), reason.alias("reason"),
    ).where(F.col("reason").isNotNull())
    rows = prices.select("id", "product_id", "retailer", "scraped_at", "price")
    return rows.join(flagged, ["product_id", "price"]).select(
        "id", "product_id", "retailer", "scraped_at", "price", "typical_price", "mad_score", "reason"
    ).distinct()
