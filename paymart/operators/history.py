"""Every version of each merchant's attributes over successive lookup snapshots."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paymart.schemas import ORGANIZATION_COLUMNS
from paymart.sources.filesystem import file_system, has_data


def snapshot_as_of(organizations: DataFrame, day: dt.date) -> DataFrame:
    """The merchants as a snapshot of `day` would have shown them.

    Rows opened by then, one per id: the latest opened, ties to the first in
    column order.  A closing date still to come is unknown.
    """
    columns = organizations.columns
    rest = [F.col(c).asc_nulls_last() for c in columns if c not in ("id", "date_open")]
    newest = Window.partitionBy("id").orderBy(F.col("date_open").desc(), *rest)
    known = organizations.where(F.col("date_open") <= F.lit(day)).withColumn("_rank", F.row_number().over(newest)).where("_rank = 1")
    return known.withColumn("date_close", F.when(F.col("date_close") <= F.lit(day), F.col("date_close"))).select(*columns)


def add_snapshot(history: DataFrame | None, snapshot: DataFrame, day: dt.date, key: str = "id") -> DataFrame:
    """The history with the versions that a snapshot of `day` brings.

    A new or changed row starts a version at `day` and ends the one before;
    nulls are equal.  Keys that the snapshot lacks keep their version.
    """
    columns = snapshot.columns
    fresh = snapshot.withColumn("valid_from", F.lit(day)).withColumn("valid_to", F.lit(None).cast("date"))
    if history is None:
        return fresh
    current = history.where("valid_to is null").select(F.struct(*columns).alias("old"))
    changed = fresh.join(current, [fresh[c].eqNullSafe(F.col(f"old.{c}")) for c in columns], "left_anti")
    ended = changed.select(key, F.lit(True).alias("_ended"))
    kept = history.join(ended, key, "left").withColumn("valid_to", F.when(F.col("valid_to").isNull() & F.col("_ended"), F.lit(day)).otherwise(F.col("valid_to")))
    return kept.select(*fresh.columns).unionByName(changed)


def record_merchants(spark: SparkSession, snapshot: DataFrame, root: str, day: dt.date) -> DataFrame:
    """Add the snapshot of `day` to the merchant history stored under `root`; returns the history.

    Each run writes the whole history to a new folder named after its date,
    from the newest complete folder of an earlier date.  A run that stops
    half-way leaves that one readable, and running a date again gives the same
    history.  Runs go forward in time.
    """
    found = []
    if has_data(spark, root):
        files, at = file_system(spark, root)
        found = [str(x.getPath()) for x in files.listStatus(at)]
    earlier = [x for x in found if x.rsplit("/", 1)[-1][:10] < day.isoformat() and has_data(spark, f"{x}/_SUCCESS")]
    # Of several runs for one date the last one counts.
    newest = max(earlier, key=lambda x: (x.rsplit("/", 1)[-1][:10], file_system(spark, x)[0].getFileStatus(file_system(spark, x)[1]).getModificationTime()), default=None)
    path = f"{root.rstrip('/')}/{day.isoformat()}-{uuid.uuid4().hex[:8]}"
    add_snapshot(spark.read.parquet(newest) if newest else None, snapshot, day).write.parquet(path)
    return spark.read.parquet(path)


def merchant_as_of(lines: DataFrame, history: DataFrame, day: str) -> DataFrame:
    """Lines with the merchant attributes that held on the date in column `day`.

    At most one version of a merchant holds on a day.  Lines without one (null
    or unknown merchant, null day, a day before the first version) get nulls.
    The join is on the merchant and then on the dates, so adaptive execution
    spreads the lines of a very busy merchant over several tasks.
    """
    names = dict(zip([c for c in history.columns if c not in ("id", "valid_from", "valid_to")], ORGANIZATION_COLUMNS[1:], strict=True))
    versions = history.select(
        F.col("id").alias("_id"), F.col("valid_from").alias("organization_valid_from"), F.col("valid_to").alias("_valid_to"), *[F.col(c).alias(n) for c, n in names.items()]
    )
    holds = (F.col("organization_valid_from") <= F.col(day)) & (F.col("_valid_to").isNull() | (F.col("_valid_to") > F.col(day)))
    return lines.join(versions, (F.col("organization_id") == F.col("_id")) & holds, "left").drop("_id", "_valid_to")


def append_once(spark: SparkSession, rows: DataFrame, path: str, key: Sequence[str], partition_by: str) -> DataFrame:
    """Append the rows whose key is not stored yet, partitioned by one column; returns the whole table.

    Keys compare null-safely, so running a job again doubles no row.
    """
    if has_data(spark, path):
        stored = spark.read.schema(rows.schema).parquet(path).select(*key)
        rows = rows.join(stored, [rows[c].eqNullSafe(stored[c]) for c in key], "left_anti").checkpoint()
    rows.hint("rebalance", partition_by).write.mode("append").partitionBy(partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)
