"""Session settings every job relies on, and where jobs may write."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs need for correct results. The UTC zone fixes calendar
# dates; duplicate JSON keys keep their last value, as Python's json does.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Settings that keep plans healthy at scale; applied only when unset so a
# cluster's own tuning wins.
SCALE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to an existing session."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    for key, value in SCALE_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def job_session(cores: int | None = None, app: str = "shelfwatch") -> SparkSession:
    """The session that ``spark-submit`` set up, or with ``cores`` a local one."""
    builder = SparkSession.builder.appName(app)
    if cores:
        builder = (
            builder.master(f"local[{cores}]")
            .config("spark.ui.enabled", "false")
            .config("spark.sql.shuffle.partitions", str(cores))
            .config("spark.driver.memory", "8g")
        )
    for key, value in {**REQUIRED_CONF, **SCALE_CONF}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate and job-owned tables.

    ``spark.checkpoint.dir`` where it is set, else the context's checkpoint
    folder, else a folder in the session's warehouse. All of them are visible
    to every executor on a cluster.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (path or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_shared").rstrip("/")


def materialise(df: DataFrame, purpose: str = "step") -> DataFrame:
    """Write ``df`` to the shared folder once and read it from there.

    Cuts the plan, so that several readers see the same rows, a loop's plan
    stays short, and nothing is computed again when an executor is lost.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_work_dir(spark: SparkSession, purpose: str, parent: str | None = None) -> str:
    """A fresh folder, by default under the shared directory, owned by this run."""
    return f"{parent or shared_dir(spark) + '/shelfwatch'}/{purpose}-{uuid.uuid4().hex}"
