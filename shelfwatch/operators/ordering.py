"""Global ordering with dense 1-based positions, without a one-partition window.

A window ``row_number()`` with no partition would pull every row into one
task. Instead the rows are sorted with a range-partitioned sort, each row
gets its place inside its partition, and each partition's offset is the sum
of the sizes of the partitions before it; only those per-partition counts
(one row per partition) pass through a single small step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.session import materialise

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """``df`` sorted by ``order`` with ``name`` = 1..n following that order."""
    sorted_df = df.sort(*order).withColumn("_mid", F.monotonically_increasing_id())
    sorted_df = sorted_df.withColumn("_part", F.shiftright("_mid", _LOCAL_BITS)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    # Sizes and rows must come from the same range boundaries.
    sorted_df = materialise(sorted_df)
    sizes = sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset"),
    )
    placed = sorted_df.join(F.broadcast(offsets), "_part", "inner")
    return placed.withColumn(name, F.col("_offset") + F.col("_local") + 1).drop(
        "_mid", "_part", "_local", "_offset"
    )
