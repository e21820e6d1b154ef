"""Price changes along each (product, retailer) series, in scrape order.

A window partitioned by product and retailer would send a whole series to
one task; one product can hold a large share of the history, so the series
order is instead built with a range-partitioned sort on
(hash of the series, product_id, retailer, scraped_at, id), which keeps
each series contiguous and in scrape order. A range boundary may fall inside a
series: every partition reports the changes it can see, plus its first and
last row, and a small step over those per-partition rows (two per
partition) settles the changes across boundaries.

Replayed copies share all sort keys, so they sit next to each other in one
partition and are dropped there, without a separate dedup shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from shelfwatch.session import materialise

SERIES = ["product_id", "retailer"]
# The sort leads with a 64-bit hash of the series so most comparisons are on
# a long; product_id and retailer follow to keep colliding series apart.
ORDER = ["series_hash", "product_id", "retailer", "scraped_micros", "id"]

_STEP_SCHEMA = StructType(
    [
        StructField("kind", StringType()),  # change, head or tail
        StructField("part", LongType()),
        StructField("id", LongType()),
        StructField("product_id", StringType()),
        StructField("retailer", StringType()),
        StructField("scraped_micros", LongType()),
        StructField("cents", LongType()),
        StructField("old_cents", LongType()),
    ]
)

_OUT = ["id", "product_id", "retailer", "scraped_micros", "cents", "old_cents"]


def _partition_step():
    """The per-partition step, built here so it is shipped to executors by value.

    It uses only numpy and pandas, so executors need no copy of this package.
    """
    import numpy as np
    import pandas as pd

    def _changes_in_partition(batches):
        """Changes inside one sorted partition, plus its first and last row."""
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        prev = None  # last row of the previous batch: (id, product_id, retailer, cents)
        head = None
        for pdf in batches:
            if pdf.empty:
                continue
            ids = pdf["id"].to_numpy()
            pid = pdf["product_id"].to_numpy(dtype=object)
            ret = pdf["retailer"].to_numpy(dtype=object)
            cents = pdf["cents"].to_numpy()
            prev_ids = np.empty(len(pdf), dtype=object)
            prev_pid = np.empty(len(pdf), dtype=object)
            prev_ret = np.empty(len(pdf), dtype=object)
            prev_cents = np.empty(len(pdf), dtype=object)
            prev_ids[1:], prev_pid[1:], prev_ret[1:], prev_cents[1:] = ids[:-1], pid[:-1], ret[:-1], cents[:-1]
            if prev is None:
                prev_ids[0] = prev_pid[0] = prev_ret[0] = prev_cents[0] = None
            else:
                prev_ids[0], prev_pid[0], prev_ret[0], prev_cents[0] = prev
            # Replayed copies are adjacent: keep the first of each id.
            keep = prev_ids != ids
            pdf = pdf[keep]
            if pdf.empty:
                continue
            ids, pid, ret, cents = ids[keep], pid[keep], ret[keep], cents[keep]
            # Re-derive predecessors after dropping copies.
            n = len(pdf)
            p_pid = np.empty(n, dtype=object)
            p_ret = np.empty(n, dtype=object)
            p_cents = np.empty(n, dtype=object)
            p_pid[1:], p_ret[1:], p_cents[1:] = pid[:-1], ret[:-1], cents[:-1]
            if prev is None:
                p_pid[0] = p_ret[0] = p_cents[0] = None
            else:
                _, p_pid[0], p_ret[0], p_cents[0] = prev
            same = (p_pid == pid) & (p_ret == ret)
            changed = same & (p_cents != cents)
            if head is None:
                head = pdf.iloc[[0]].copy()
            if changed.any():
                out = pdf.loc[changed, ["id", "product_id", "retailer", "scraped_micros", "cents"]].copy()
                out["old_cents"] = p_cents[changed].astype("int64")
                out.insert(0, "part", part)
                out.insert(0, "kind", "change")
                yield out
            last = pdf.iloc[-1]
            prev = (int(last["id"]), last["product_id"], last["retailer"], int(last["cents"]))
            tail = pdf.iloc[[-1]].copy()
        if head is not None:
            for kind, row in (("head", head), ("tail", tail)):
                row = row[["id", "product_id", "retailer", "scraped_micros", "cents"]].copy()
                row["old_cents"] = pd.array([None], dtype="Int64")
                row.insert(0, "part", part)
                row.insert(0, "kind", kind)
                yield row

    return _changes_in_partition


def price_changes(prices: DataFrame) -> DataFrame:
    """id, product_id, retailer, scraped_at, old_price, new_price for every change."""
    rows = prices.where(F.col("scraped_at").isNotNull()).select(
        F.xxhash64("product_id", "retailer").alias("series_hash"),
        "id",
        "product_id",
        "retailer",
        F.unix_micros("scraped_at").alias("scraped_micros"),
        (F.col("price") * 100).cast("bigint").alias("cents"),
    )
    ordered = rows.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)
    # Both the in-partition changes and the boundary rows must come from the
    # same range boundaries, so the step output is materialised once (a
    # reliable checkpoint in the shared checkpoint folder) and read twice.
    steps = materialise(ordered.mapInPandas(_partition_step(), _STEP_SCHEMA))
    local = steps.where(F.col("kind") == "change").select(*_OUT)
    # Across boundaries: each partition's head follows the previous non-empty
    # partition's tail. Two rows per partition, so one small task suffices.
    edges = steps.where(F.col("kind") != "change")
    before = Window.orderBy("part", F.col("kind") == "tail")
    edges = edges.select(
        "*",
        F.lag("product_id").over(before).alias("p_pid"),
        F.lag("retailer").over(before).alias("p_ret"),
        F.lag("cents").over(before).alias("p_cents"),
        F.lag("id").over(before).alias("p_id"),
    )
    crossing = edges.where(
        (F.col("kind") == "head")
        & (F.col("p_pid") == F.col("product_id"))
        & (F.col("p_ret") == F.col("retailer"))
        & (F.col("p_id") != F.col("id"))
        & (F.col("p_cents") != F.col("cents"))
    ).select(*_OUT[:-1], F.col("p_cents").alias("old_cents"))
    both = local.unionByName(crossing)
    return both.select(
        "id",
        "product_id",
        "retailer",
        F.timestamp_micros("scraped_micros").alias("scraped_at"),
        (F.col("old_cents").cast("decimal(10,0)") / 100).cast("decimal(8,2)").alias("old_price"),
        (F.col("cents").cast("decimal(10,0)") / 100).cast("decimal(8,2)").alias("new_price"),
    )
