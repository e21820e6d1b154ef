"""Read the stored and landed tables from a folder of Parquet files.

Each table ``name`` lives at ``{tables_dir}/{name}.parquet`` (a file or a
folder of part files). Columns are read with the fixed schemas in
``shelfwatch.schemas``; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwatch import schemas
from shelfwatch.session import configure
from shelfwatch.sources import catalog_store


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its fixed schema."""
    configure(spark)
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def products(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """The stored catalogue; with ``store``, its newest snapshot there, if it has one."""
    if store is not None and catalog_store.latest_path(spark, store) is not None:
        configure(spark)
        return catalog_store.read_latest(spark, store)
    return read_table(spark, tables_dir, "products")


def prices(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """The stored price history; with ``store``, plus the rows appended there."""
    base = read_table(spark, tables_dir, "prices")
    if store is None:
        return base
    from shelfwatch.sources import price_store

    return price_store.read_history(spark, base, store, keep_date=True)


def responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "responses")


def retailer_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "retailer_responses")


def catalog_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "catalog_files")


def url_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "url_updates")


def product_removals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "product_removals")


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read a table as a stream of landed Parquet files, with its fixed schema.

    A table stored as a folder streams every file that lands in it; a table
    stored as one file is picked out of ``tables_dir`` by name.
    """
    from shelfwatch.sources import files

    configure(spark)
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = table_path(tables_dir, name)
    if files.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def stream_folder(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files landing in ``folder`` with table ``name``'s schema."""
    configure(spark)
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)
