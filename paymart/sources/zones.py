"""Readers of the stored zones: raw landing, lookup snapshots, enriched facts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.schemas import ENRICHED, LANDED
from paymart.sources.rewrites import read_rewritten


def read_raw_zone(spark: SparkSession, path: str) -> DataFrame:
    """Landed records with kafka_date (DATE) and kafka_hour (INT) from the folder names.

    The folder is written by a streaming file sink, so only files in the
    sink's log are read; stray files written beside them are ignored.  Files
    that a later job merged, refilled or rid of erased cards count as rewritten.
    """
    return read_rewritten(spark, path, LANDED)


def read_landed_day(spark: SparkSession, path: str, run_date: dt.date) -> DataFrame:
    """Landed records of one ingest date; only that date's folders are read."""
    return read_raw_zone(spark, path).where(F.col("kafka_date") == F.lit(run_date))


def read_snapshot(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One lookup snapshot by table name."""
    return spark.read.parquet(f"{root.rstrip('/')}/{table}")


def read_enriched(spark: SparkSession, path: str) -> DataFrame:
    """The whole enriched history, every event date, the null date included.

    transaction_date comes from the folder names; a table without data files
    reads as empty.
    """
    return read_rewritten(spark, path, ENRICHED)
