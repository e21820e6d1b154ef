"""A copy of the price history for looking up single products.

The copy lies in ``by_product`` below the store's root. It consists of a few sorted
parts, each clustered by product, so that a lookup skips nearly all of their row
groups by their statistics and Bloom filters. Newly appended files are merged as
a new part, together with older parts of up to twice its size, so that there are
never many parts and each row is rewritten a few times only.

Numbered lists name the parts and the files they hold. A merge counts once its
list is there; one that is interrupted leaves the previous list in force, and
rows of files that no list names are looked up where they are.
"""

from __future__ import annotations

import json
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch import schemas
from shelfwatch.session import new_work_dir
from shelfwatch.sources import files, price_store, tables

ROW_GROUP_BYTES = 16 << 20


def _folder(store: str) -> str:
    return f"{store.rstrip('/')}/by_product"


def _listed(spark: SparkSession, store: str) -> tuple[int, dict]:
    number, text = files.read_published(spark, f"{_folder(store)}/lists")
    return number, json.loads(text) if text else {"parts": [], "files": []}


def _unmerged(spark: SparkSession, tables_dir: str, store: str, merged: list[str]) -> list[str]:
    """Files of the stored history and of finished appends that aren't in the copy."""
    history = [tables.prices(spark, tables_dir), price_store.read_appended(spark, store)]
    found = {unquote(name) for rows in history if rows is not None for name in rows.inputFiles()}
    return sorted(found - set(merged))


def _read(spark: SparkSession, paths: list[str]) -> DataFrame:
    return spark.read.schema(schemas.PRICES).parquet(*paths)


def merge(spark: SparkSession, tables_dir: str, store: str) -> int:
    """Take newly appended files into the copy; returns how many there were."""
    while True:
        number, listed = _listed(spark, store)
        new = _unmerged(spark, tables_dir, store, listed["files"])
        if not new:
            return 0
        rows = _read(spark, new)
        size, parts = rows.count(), listed["parts"]
        while parts and parts[-1]["rows"] <= 2 * size:
            part = parts.pop()
            rows, size = rows.unionByName(_read(spark, [part["path"]])), size + part["rows"]
        path = new_work_dir(spark, "part", f"{_folder(store)}/parts")
        clustered = rows.repartitionByRange("product_id", "id").sortWithinPartitions("product_id", "id")
        clustered.write.options(**{
            "parquet.block.size": ROW_GROUP_BYTES, "parquet.bloom.filter.enabled#product_id": "true",
        }).parquet(path)
        listed = {"parts": [*parts, {"path": path, "rows": size}], "files": [*listed["files"], *new]}
        # If another merge was faster, this part is never listed and its files are looked at again.
        if files.publish(spark, f"{_folder(store)}/lists/{number + 1}", json.dumps(listed)):
            return len(new)


def lookup(spark: SparkSession, tables_dir: str, store: str, product_id: str) -> DataFrame:
    """Every stored observation of one product, merged or not, once per id."""
    _, listed = _listed(spark, store)
    paths = [part["path"] for part in listed["parts"]]
    sources = [_read(spark, some) for some in (paths, _unmerged(spark, tables_dir, store, listed["files"])) if some]
    if files.exists(spark, f"{store.rstrip('/')}/{price_store.INGESTED}"):
        sources.append(price_store.ingest_log(store).read(spark).select(*schemas.PRICE_COLUMNS))
    found = None
    for rows in sources:
        own = rows.where(F.col("product_id") == F.lit(product_id))
        found = own if found is None else found.unionByName(own)
    if found is None:
        return spark.createDataFrame([], schemas.PRICES)
    return found.dropDuplicates(["id"])
