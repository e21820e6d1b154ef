"""Reading the document tables, running Arrow steps, and choosing how to join."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_BYTES = 64 << 20
BATCH_ROWS = 1000  # Spark's own 10,000 long texts at a time would fill an executor's memory


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def small_side(table: DataFrame, row_bytes: int, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Mark a stored table for broadcast if its counted rows fit ``limit``; a larger one is joined by a shuffle."""
    return F.broadcast(table) if table.count() * row_bytes <= limit else table


def map_all(table: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Run ``run`` on all Arrow batches of each task, of BATCH_ROWS texts at most."""
    table.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))

    def run_and_release(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        # The process stays for later tasks, which share its executor's memory.
        pa.default_memory_pool().release_unused()

    return table.mapInArrow(run_and_release, schema)


def map_batches(table: DataFrame, step: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Run ``step`` on each Arrow batch of ``table``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from step(batch)

    return map_all(table, run, schema)
