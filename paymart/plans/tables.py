"""Input tables of a folder: one Parquet file or folder per table, named after it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paymart.operators.messages import line_items, timed_line_items
from paymart.schemas import PAYMENT_TOPIC_PATTERN, PAYMENT_TOPICS
from paymart.session import configure
from paymart.sources.broker import BrokerSource, read_records

RECORDS = "payment_records"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Give a scan at least one partition per core before CPU-heavy parsing.

    A few large files with one row group each read as a handful of splits,
    which would leave most cores idle while JSON is parsed.  A scan that
    already has as many splits as the cluster has cores, as any large input
    does, is left alone, so no shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def broker(tables_dir: str) -> BrokerSource:
    """The folder's payment records, one file or a folder of files, as a broker source.

    The name is written as a pattern (in braces), since a stream refuses the plain path of a single file.
    """
    return BrokerSource(path=f"{tables_dir.rstrip('/')}/{{{RECORDS}.parquet}}")


def records(spark: SparkSession, tables_dir: str, topics=PAYMENT_TOPICS, pattern=None) -> DataFrame:
    """Payment records of the five payment topics (or a topic pattern), repeats kept."""
    configure(spark)
    chosen = {"topics": topics} if pattern is None else {"pattern": pattern}
    return read_records(spark, broker(tables_dir), min_partitions=spark.sparkContext.defaultParallelism, **chosen)


def all_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every payment record of every topic."""
    configure(spark)
    return spread(table(spark, tables_dir, RECORDS))


def payment_lines(spark: SparkSession, tables_dir: str, keep=()) -> DataFrame:
    """Line items of the five payment topics, not deduplicated."""
    return line_items(records(spark, tables_dir), keep=keep)


def pattern_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line items of every topic whose whole name matches the payment pattern."""
    return line_items(records(spark, tables_dir, pattern=PAYMENT_TOPIC_PATTERN))


def timed_pattern_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timed line items of every topic matching the payment pattern, for event-time windows."""
    return timed_line_items(records(spark, tables_dir, pattern=PAYMENT_TOPIC_PATTERN))


def lookups(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: table(spark, tables_dir, name) for name in ("banks", "organizations", "mcc")}
