"""The price history: a stored base table plus appended and streamed runs.

The base table is read as it is. Below the store's root lie

* ``appended/append=.../scrape_date=...``: one folder for each append. Readers
  take only appends that finished, so a lost job never shows part of a run.
* ``ingested``: the rows of the streaming ingest, newest answer for each run.
* ``id_ranges``: numbered files, one for each range of ids that a writer took, with
  its last id. A writer takes the next number before it writes any row, so no two
  writers ever share an id, even if they append at the same time or one is lost.

Folders by UTC scrape date let readers with a time bound skip whole dates. The
catalogue's snapshots may share the same root.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shelfwatch import schemas
from shelfwatch.operators.ordering import with_position
from shelfwatch.sources import files
from shelfwatch.streaming.log import RecomputeLog

APPENDED = "appended"
INGESTED = "ingested"
ID_RANGES = "id_ranges"
DATED_PRICES = StructType([*schemas.PRICES.fields, StructField("scrape_date", StringType())])


def ingest_log(root: str) -> RecomputeLog:
    """Rows of the streaming ingest; a run's newest micro-batch replaces its earlier rows."""
    return RecomputeLog(f"{root.rstrip('/')}/{INGESTED}", ["scraped_at"], DATED_PRICES, ["scrape_date"])


def _shown(rows: DataFrame, keep_date: bool) -> DataFrame:
    return rows.select(*schemas.PRICE_COLUMNS, *(["scrape_date"] if keep_date else []))


def read_append(spark: SparkSession, *paths: str, keep_date: bool = False) -> DataFrame:
    """The rows of the given appends (folders that ``append`` returned)."""
    base = paths[0].rsplit("/", 1)[0]
    rows = spark.read.schema(DATED_PRICES).option("basePath", base).parquet(*paths)
    return _shown(rows, keep_date)


def read_appended(spark: SparkSession, root: str, keep_date: bool = False) -> DataFrame | None:
    """Every row of the finished appends, or None without any.

    With ``keep_date`` the folder date ``scrape_date`` stays as a column, so
    time-bounded readers can prune date folders.
    """
    folder = f"{root.rstrip('/')}/{APPENDED}"
    paths = [f"{folder}/{name}" for name in files.list_dirs(spark, folder)]
    done = [path for path in paths if files.exists(spark, f"{path}/_SUCCESS")]
    return read_append(spark, *done, keep_date=keep_date) if done else None


def read_history(spark: SparkSession, base: DataFrame, root: str, keep_date: bool = False) -> DataFrame:
    """Base rows plus every appended and every streamed row.

    With ``keep_date`` a ``scrape_date`` column is kept (derived for base
    rows, the folder date for others) so time-bounded readers prune folders.
    """
    history = base.withColumn("scrape_date", F.date_format("scraped_at", "yyyy-MM-dd"))
    history = _shown(history, keep_date)
    appended = read_appended(spark, root, keep_date)
    if appended is not None:
        history = history.unionByName(appended)
    if files.exists(spark, f"{root.rstrip('/')}/{INGESTED}"):
        history = history.unionByName(_shown(ingest_log(root).read(spark), keep_date))
    return history


def reserve_ids(spark: SparkSession, root: str, base: DataFrame, count: int) -> int:
    """Reserve ``count`` new price ids; returns the id just below the first.

    They lie above every id of ``base`` and every range reserved before, even
    if the job that reserved it was lost. Of several writers that try at once, one
    gets the next range and the others try again behind it.
    """
    folder = f"{root.rstrip('/')}/{ID_RANGES}"
    stored = base.agg(F.max("id")).first()[0] or 0
    while True:
        number, last = files.read_published(spark, folder)
        top = max(stored, int(last or 0))
        if files.publish(spark, f"{folder}/{number + 1}", str(top + count)):
            return top


def with_new_ids(rows: DataFrame, top: int) -> DataFrame:
    """``rows`` with ids top+1..top+n, in product order."""
    placed = with_position(rows, [F.col("product_id").asc(), F.col("scraped_at").asc()], "_pos")
    return placed.withColumn("id", F.lit(top).cast("bigint") + F.col("_pos")).drop("_pos").select(
        *schemas.PRICE_COLUMNS
    )


def by_scrape_date(rows: DataFrame) -> DataFrame:
    """Rows with their scrape_date, range-partitioned by (scrape_date, product_id).

    Each task then holds a contiguous stretch of dates, so a write makes
    about one file per task plus one per date boundary instead of one per
    task and date; one night's rows still spread over many tasks by product.
    """
    out = rows.select(*schemas.PRICE_COLUMNS).withColumn(
        "scrape_date", F.date_format(F.col("scraped_at"), "yyyy-MM-dd")
    )
    return out.repartitionByRange("scrape_date", "product_id")


def finished_append(spark: SparkSession, root: str, writer: str) -> str | None:
    """The folder that a named writer has appended, if it finished."""
    folder = f"{root.rstrip('/')}/{APPENDED}"
    own = (f"{folder}/{name}" for name in files.list_dirs(spark, folder) if name.startswith(f"append={writer}."))
    return next((path for path in own if files.exists(spark, f"{path}/_SUCCESS")), None)


def append(rows: DataFrame, root: str, cluster: bool = True, writer: str = "") -> str:
    """Append checked rows (with ids) by UTC scrape date, in one write job.

    Returns the new folder. ``cluster=False`` skips the range shuffle for rows
    that already sit in few dates and are spread over tasks, such as one run's
    rows after id assignment. ``finished_append`` finds the folder of a named writer.
    """
    if cluster:
        out = by_scrape_date(rows)
    else:
        out = rows.select(*schemas.PRICE_COLUMNS).withColumn(
            "scrape_date", F.date_format(F.col("scraped_at"), "yyyy-MM-dd")
        )
    path = f"{root.rstrip('/')}/{APPENDED}/append={writer and writer + '.'}{uuid.uuid4().hex}"
    out.write.partitionBy("scrape_date").parquet(path)
    return path
