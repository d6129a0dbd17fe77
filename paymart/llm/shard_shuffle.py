"""Shuffle a table of records into shards of equal row counts.

Pass one scatters the records by a seeded hash of their key into buckets small
enough for a task's memory.  Pass two shuffles each bucket there
(Fisher-Yates, Spark's `shuffle`).  The buckets, one after the other, form a
random order of the whole table, which is cut into runs of equal length: the
shards.  A shard's files together hold its records; `slot` is the place of each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BYTES = 16 << 20


def write_shards(records: DataFrame, path: str, shards: int, key: str, payload: str, seed: int = 1, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write the records to `path`, one folder a shard, and return them as read back.

    `key` tells records apart; copies of one key share a bucket, so a key held
    by very many records makes a large one.  `payload` is the column that
    holds most of a record's bytes; buckets get about `bucket_bytes` of it.
    The result has the records' columns, `shard` (0 to shards - 1) and `slot`
    (0, 1, ... in each shard); columns of those names are replaced.  Shards
    differ by one record at most.  The same records, seed and cluster settings
    give the same order.  Nulls are kept; an empty table writes empty shards.
    """
    spark = records.sparkSession
    columns = [c for c in records.columns if c not in ("shard", "slot")]
    total = records.agg(F.count(F.lit(1)), F.sum(F.coalesce(F.octet_length(F.col(payload).cast("string")), F.lit(0)) + 8)).first()
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(parts, -(-(total[1] or 0) // bucket_bytes))
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(buckets))

    sizes = records.select(bucket.alias("_bucket")).groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = sizes.select("_bucket", (F.sum("_size").over(Window.orderBy("_bucket")) - F.col("_size")).alias("_before"))

    scattered = records.select(bucket.alias("_bucket"), F.struct(F.xxhash64(F.lit(seed + 1), F.col(key)).alias("_order"), *columns).alias("_record")).repartition(buckets, "_bucket")
    # Sorting first makes the shuffle repeatable when a task runs again.
    shuffled = scattered.groupBy("_bucket").agg(F.shuffle(F.sort_array(F.collect_list("_record")), seed).alias("_records"))
    placed = shuffled.join(before, "_bucket").select("_before", F.posexplode("_records").alias("_place", "_record"))
    place = F.col("_before") + F.col("_place")
    rows = max(total[0], 1)
    placed = placed.select("_record.*", place.alias("_place")).drop("_order")
    shard = F.expr(f"_place * {shards} div {rows}")
    placed = placed.withColumn("shard", shard.cast("int")).withColumn("slot", F.expr(f"_place - (shard * {rows}L + {shards - 1}) div {shards}")).drop("_place")
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return spark.read.schema(placed.schema).parquet(path)
