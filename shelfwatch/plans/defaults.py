"""Defaults for clock and retailer parameters.

The nightly run's clock is the newest landed run: ``run_ts`` and ``as_of``
default to it, so a job re-run later gives the same answer. Each default is
one small aggregate over one column.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shelfwatch.sources import tables

DEFAULT_CURRENCY = "GBP"
DEFAULT_RETAILER = "Birchfield"
DEFAULT_STALE_DAYS = 7


def latest_run(spark: SparkSession, tables_dir: str):
    """run_ts of the newest landed run."""
    return tables.responses(spark, tables_dir).agg(F.max("run_ts")).first()[0]


def earliest_run(spark: SparkSession, tables_dir: str):
    """run_ts of the oldest landed run."""
    return tables.responses(spark, tables_dir).agg(F.min("run_ts")).first()[0]


def run_ts_or_latest(spark: SparkSession, tables_dir: str, run_ts):
    return latest_run(spark, tables_dir) if run_ts is None else run_ts


def as_of_or_latest(spark: SparkSession, tables_dir: str, as_of):
    return latest_run(spark, tables_dir) if as_of is None else as_of
