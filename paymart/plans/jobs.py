"""The end-to-end jobs: snapshots, landing, backfill, daily enrichment, marts, the batch cycle.

Each job takes a session and locations; none reads global configuration.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.functions.timefns import parse_event_time, utc_date
from paymart.operators.enrich import enrich_transactions
from paymart.operators.marts import card_activity, top_products, turnover
from paymart.operators.messages import line_items, message_struct
from paymart.schemas import LOOKUP_TABLES, PAYMENT_TOPICS
from paymart.session import configure
from paymart.sinks.catalog import publish_mart
from paymart.sinks.files import append_enriched, write_snapshot
from paymart.sources.broker import BrokerSource, read_records
from paymart.sources.zones import read_enriched, read_landed_day, read_raw_zone, read_snapshot
from paymart.streaming.landing import start_landing

MARTS_DATABASE = "marts"
MART_NAMES = ("turnover", "top_products", "card_activity")


def _counts(named: Iterable[tuple[str, DataFrame]], label: str) -> DataFrame:
    """One row per (name, row count), computed by Spark from each frame."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias(label), "row_count") for name, df in named]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def utc_today() -> dt.date:
    """Today's date in UTC, as ingest dates are, whatever the host's zone."""
    return dt.datetime.now(dt.timezone.utc).date()


def snapshot_dimensions(spark: SparkSession, tables: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Copy each lookup table whole to `root/<name>`, replacing an earlier snapshot.

    Returns table_name and the row count of each written snapshot.  Sources
    are DataFrames, so a JDBC read split over parallel connections
    (`paymart.sources.jdbc.read_table`) plugs in directly.
    """
    for name, df in tables.items():
        write_snapshot(df, f"{root.rstrip('/')}/{name}")
    return _counts(((name, read_snapshot(spark, root, name)) for name in tables), "table_name")


def backfill(
    spark: SparkSession,
    source: BrokerSource,
    snapshot: str,
    topics: Iterable[str] = PAYMENT_TOPICS,
    starting_offsets="earliest",
    ending_offsets="latest",
    min_partitions: int | None = None,
) -> DataFrame:
    """Replay retained topic history into line items and replace the line-item snapshot.

    No deduplication or lookups.  `min_partitions` (default: one for each core)
    splits large topic partitions, since parsing takes most of the time.
    Returns the snapshot read back.
    """
    configure(spark)
    min_partitions = min_partitions or spark.sparkContext.defaultParallelism
    records = read_records(spark, source, topics=topics, starting_offsets=starting_offsets, ending_offsets=ending_offsets, min_partitions=min_partitions)
    write_snapshot(line_items(records), snapshot)
    return spark.read.parquet(snapshot)


def enrich_day(
    spark: SparkSession,
    raw_zone: str,
    lookups: Mapping[str, DataFrame],
    enriched: str,
    run_date: dt.date | None = None,
) -> DataFrame:
    """Enrich the lines landed on one ingest date and append those not stored yet.

    Reads only the run date's folders of the raw zone, parses, deduplicates
    and enriches its lines, then appends rows whose (transaction_id,
    position, transaction_date) is not in the enriched table, so rerunning a
    day adds nothing.  cards and peoples may be passed and are not used.
    Returns the rows this run appended.
    """
    configure(spark)
    run_date = run_date or utc_today()
    landed = read_landed_day(spark, raw_zone, run_date)
    rows = enrich_transactions(line_items(landed), lookups["banks"], lookups["organizations"], lookups["mcc"])
    times = landed.select(parse_event_time(message_struct(F.col("value")).getField("transaction_time")).alias("time"))
    dates = [r[0] for r in times.select(utc_date(F.col("time"))).distinct().collect()]
    return append_enriched(spark, rows, enriched, dates)


def build_marts(spark: SparkSession, enriched: str, root: str, database: str = MARTS_DATABASE) -> DataFrame:
    """Rebuild the three marts from the whole enriched history and publish them.

    Each mart is written to a new version folder before its table is
    repointed.  Returns mart, group_count and line_count of each published
    table.
    """
    configure(spark)
    facts = read_enriched(spark, enriched)
    builders = {"turnover": turnover, "top_products": top_products, "card_activity": card_activity}
    for name, build in builders.items():
        publish_mart(spark, build(facts), database, name, root)
    parts = [
        spark.table(f"`{database}`.`{name}`")
        .agg(F.count(F.lit(1)).alias("group_count"), F.sum("transaction_count").alias("line_count"))
        .select(F.lit(name).alias("mart"), "group_count", F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("line_count"))
        for name in builders
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def default_run_dates(today: dt.date | None = None) -> list[dt.date]:
    """Yesterday and today, so lines landed after the previous day's last run are picked up."""
    today = today or utc_today()
    return [today - dt.timedelta(days=1), today]


def landed_dates(spark: SparkSession, raw_zone: str) -> list[dt.date]:
    """Ingest dates present in the raw zone (one value per partition folder)."""
    return sorted(r[0] for r in read_raw_zone(spark, raw_zone).select("kafka_date").distinct().collect() if r[0] is not None)


def batch_cycle(
    spark: SparkSession,
    source: BrokerSource,
    lookups: Mapping[str, DataFrame],
    root: str,
    run_dates: Iterable[dt.date] | None = None,
    topics: Iterable[str] = PAYMENT_TOPICS,
    database: str = MARTS_DATABASE,
) -> DataFrame:
    """Sources to marts in one session, as the hourly schedule does.

    Snapshots the lookups, lands every record with one bounded streaming run
    from the earliest offset (it stops when caught up), enriches each run
    date once in ascending order and rebuilds the marts.  Returns dataset and
    row_count for every written dataset.
    """
    configure(spark)
    root = root.rstrip("/")
    snapshots, raw_zone, enriched, marts_root = f"{root}/raw", f"{root}/raw/kafka_transactions", f"{root}/clean/enriched_transactions", f"{root}/marts"
    snapshot_dimensions(spark, lookups, snapshots)
    landing = start_landing(
        spark, source, raw_zone, f"{root}/checkpoints/landing", topics=topics, starting_offsets="earliest", available_now=True
    )
    landing.awaitTermination()
    snap = {name: read_snapshot(spark, snapshots, name) for name in lookups}
    for day in sorted(set(run_dates or default_run_dates())):
        enrich_day(spark, raw_zone, snap, enriched, day)
    build_marts(spark, enriched, marts_root, database)
    datasets = [(name, read_snapshot(spark, snapshots, name)) for name in LOOKUP_TABLES if name in lookups]
    datasets += [("raw_landing", read_raw_zone(spark, raw_zone)), ("enriched", read_enriched(spark, enriched))]
    datasets += [(name, spark.table(f"`{database}`.`{name}`")) for name in MART_NAMES]
    return _counts(datasets, "dataset")
