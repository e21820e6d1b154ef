"""Versioned catalogue snapshots.

Parquet has no in-place update, and overwriting a table while reading it
destroys it, so every change to the catalogue is written as a new snapshot
folder ``v000001``, ``v000002``... under the store root. Readers take the
newest snapshot that finished (has ``_SUCCESS``). A single writer is
assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwatch import schemas
from shelfwatch.sources import files

_PREFIX = "v"


def _versions(spark: SparkSession, root: str) -> list[int]:
    out = []
    for name in files.list_dirs(spark, root):
        if name.startswith(_PREFIX) and name[1:].isdigit():
            out.append(int(name[1:]))
    return sorted(out)


def latest_path(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest complete snapshot, or None."""
    for v in reversed(_versions(spark, root)):
        path = f"{root}/{_PREFIX}{v:06d}"
        if files.exists(spark, f"{path}/_SUCCESS"):
            return path
    return None


def read_latest(spark: SparkSession, root: str) -> DataFrame:
    path = latest_path(spark, root)
    if path is None:
        raise FileNotFoundError(f"no complete catalogue snapshot under {root}")
    return spark.read.schema(schemas.PRODUCTS).parquet(path)


def write_snapshot(spark: SparkSession, root: str, products: DataFrame) -> str:
    """Write ``products`` as the next snapshot and return its folder.

    The write is one job; if it fails the folder has no ``_SUCCESS`` and is
    never read.
    """
    versions = _versions(spark, root)
    nxt = (versions[-1] + 1) if versions else 1
    path = f"{root}/{_PREFIX}{nxt:06d}"
    products.select(*schemas.PRODUCT_COLUMNS).write.mode("errorifexists").parquet(path)
    return path
