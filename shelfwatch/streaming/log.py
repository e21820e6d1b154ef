"""Batch-keyed stores that make ``foreachBatch`` writes replay-safe.

``foreachBatch`` may run a micro-batch again after a failure, so every write
goes to a folder named by the batch id and is overwritten on a replay:

* ``Landing`` keeps the raw rows each micro-batch delivered.
* ``RecomputeLog`` keeps results per key (a run, series or product). A batch
  writes its rows first and then the list of keys whose earlier rows they
  replace; rows of other keys are added to what is there. Only batches that
  finished both count, so a half-written one is ignored until its replay.

Every few batches the log merges the finished ones into a snapshot. Readers take
the newest complete snapshot and the batches after it, so that reading doesn't
slow down as batches pile up, and a merge that is lost changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shelfwatch.sources import files

BATCH = "batch"
BUCKET = "bucket"
MERGE_AFTER = 10  # batches that readers combine before they are merged


def _with_batch(fields) -> StructType:
    """A new schema: ``fields`` plus the batch id (never mutates ``fields``)."""
    return StructType([*fields, StructField(BATCH, LongType())])


class Landing:
    """Raw micro-batch rows, one folder per batch id, sub-folders per key bucket.

    ``bucket`` maps a row to a small integer (a run, or a hash bucket of a
    series); reads for the keys a batch touched list only those buckets'
    folders instead of scanning everything landed so far.
    """

    def __init__(self, root: str, schema: StructType, bucket=None):
        self.root = f"{root.rstrip('/')}/landed"
        self.schema = schema
        self.bucket = bucket

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Store a micro-batch's rows; the same rows, read back, so that no batch is kept in memory."""
        path = f"{self.root}/{BATCH}={batch_id}"
        if self.bucket is not None:
            rows.withColumn(BUCKET, self.bucket(rows)).write.mode("overwrite").partitionBy(BUCKET).parquet(path)
        else:
            rows.write.mode("overwrite").parquet(path)
        return rows.sparkSession.read.schema(self.schema).parquet(path).select(*self.schema.fieldNames())

    def read(self, spark: SparkSession, buckets: list[int] | None = None) -> DataFrame:
        if not files.exists(spark, self.root):
            return spark.createDataFrame([], self.schema)
        extra = [StructField(BUCKET, LongType())] if self.bucket is not None else []
        schema = _with_batch(list(self.schema.fields) + extra)
        df = spark.read.schema(schema).parquet(self.root)
        if buckets is not None and self.bucket is not None:
            df = df.where(F.col(BUCKET).isin(list(buckets)))
        return df.select(*self.schema.fieldNames())

    def touched_buckets(self, batch: DataFrame) -> list[int]:
        """The buckets a micro-batch wrote to (a short list, one value per bucket)."""
        return [r[0] for r in batch.select(self.bucket(batch).alias(BUCKET)).distinct().collect()]


class RecomputeLog:
    """Results per key, replaced or added to by micro-batches."""

    def __init__(self, root: str, keys: list[str], schema: StructType, partition_by: list[str] | None = None):
        self.root = root.rstrip("/")
        self.keys = keys
        self.schema = schema
        self.partition_by = partition_by or []

    def write(self, spark: SparkSession, batch_id: int, replaced: DataFrame | None, rows: DataFrame) -> None:
        """Store a batch's rows, and the keys whose earlier rows they replace: without any, their own.

        The stream commits a batch before it starts the next one, so all
        batches before this one can be merged.
        """
        merged, batches = self._finished(spark)
        if sum(n < batch_id for n in batches) >= MERGE_AFTER:
            upto = max(n for n in batches if n < batch_id)
            self._write_rows(self._read(spark, merged, [n for n in batches if n <= upto]), self._snapshot(upto))
        path = f"{self.root}/rows/{BATCH}={batch_id}"
        self._write_rows(rows, path)
        if replaced is None:  # Read back, so that a stream's rows are computed once.
            replaced = spark.read.schema(self.schema).parquet(path)
        replaced.select(*self.keys).distinct().write.mode("overwrite").parquet(f"{self.root}/keys/{BATCH}={batch_id}")

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The current rows, or those that a batch found when it first ran.

        A batch that reads its own log names itself in ``before``, so that a
        replay doesn't read what it is about to overwrite.
        """
        merged, batches = self._finished(spark)
        return self._read(spark, merged, [n for n in batches if before is None or n < before])

    def _snapshot(self, upto: int) -> str:
        return f"{self.root}/merged/{BATCH}={upto}"

    def _write_rows(self, rows: DataFrame, path: str) -> None:
        writer = rows.select(*self.schema.fieldNames()).write.mode("overwrite")
        (writer.partitionBy(*self.partition_by) if self.partition_by else writer).parquet(path)

    def _finished(self, spark: SparkSession) -> tuple[int | None, list[int]]:
        """The newest complete snapshot, by its last batch, and the finished batches after it."""

        def complete(folder: str, after: int) -> list[int]:
            found = (int(name.split("=")[1]) for name in files.list_dirs(spark, f"{self.root}/{folder}"))
            newer = sorted((n for n in found if n > after), reverse=True)
            return [n for n in newer if files.exists(spark, f"{self.root}/{folder}/{BATCH}={n}/_SUCCESS")]

        merged = next(iter(complete("merged", -1)), None)
        return merged, complete("keys", -1 if merged is None else merged)

    def _read(self, spark: SparkSession, merged: int | None, batches: list[int]) -> DataFrame:
        schema = _with_batch(self.schema.fields)
        found = []
        for folder, some in (("merged", [] if merged is None else [merged]), ("rows", batches)):
            if some:
                paths = [f"{self.root}/{folder}/{BATCH}={n}" for n in some]
                found.append(spark.read.schema(schema).option("basePath", f"{self.root}/{folder}").parquet(*paths))
        if not found:
            return spark.createDataFrame([], self.schema)
        if not batches:
            return found[0].select(*self.schema.fieldNames())
        key_schema = _with_batch([f for f in self.schema.fields if f.name in self.keys])
        paths = [f"{self.root}/keys/{BATCH}={n}" for n in batches]
        newest = (
            spark.read.schema(key_schema).option("basePath", f"{self.root}/keys").parquet(*paths)
            .groupBy(*self.keys)
            .agg(F.max(BATCH).alias("replaced"))
        )
        rows = found[0] if len(found) == 1 else found[0].unionByName(found[1])
        current = F.coalesce(F.col(BATCH) >= F.col("replaced"), F.lit(True))
        return rows.join(newest, self.keys, "left").where(current).select(*self.schema.fieldNames())
