"""Streaming jobs run to completion over a folder of input tables.

The folder's payment_records file stands in for the broker: a file stream
reads it as it would read new records.  Each function runs its query until
the available input is processed, stops it and returns what the sink holds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.functions.timefns import utc_date
from paymart.operators.marts import card_activity_by_minute, flatten_window
from paymart.operators.messages import decode_envelope
from paymart.operators.quality import window_reconciliation
from paymart.plans import jobs
from paymart.plans.mart_updates import update_marts
from paymart.plans.tables import broker, lookups, table, timed_pattern_lines
from paymart.schemas import LOOKUP_TABLES, PAYMENT_TOPIC_PATTERN, PAYMENT_TOPICS
from paymart.session import configure, work_dir
from paymart.sinks.catalog import list_marts, preview_mart
from paymart.sources.broker import read_records, stream_records
from paymart.sources.zones import read_enriched, read_landed_day, read_raw_zone
from paymart.streaming.card_mart import start_card_activity, start_running_totals
from paymart.streaming.landing import start_landing

CARD_ACTIVITY_TABLE = "card_activity_streaming"


def land(spark: SparkSession, tables_dir: str, root: str, continuous: bool = False) -> str:
    """Land the folder's records into `root`; returns the raw-zone path.

    By default one bounded run processes what is there and stops.  With
    `continuous`, the query runs on its 30-second processing-time trigger
    and is stopped once the available records are committed.
    """
    raw = f"{root}/raw/kafka_transactions"
    query = start_landing(spark, broker(tables_dir), raw, f"{root}/checkpoints/landing", available_now=not continuous)
    if continuous:
        query.processAllAvailable()
        query.stop()
    else:
        query.awaitTermination()
    return raw


def job_land_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows of the five payment topics, read back from the raw zone."""
    configure(spark)
    return read_raw_zone(spark, land(spark, tables_dir, work_dir(spark, "landing"), continuous=True))


def raw_landing_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing, then a restart on the same checkpoint with nothing new: no row is written twice."""
    configure(spark)
    root = work_dir(spark, "landing")
    raw = land(spark, tables_dir, root)
    land(spark, tables_dir, root)
    return read_raw_zone(spark, raw)


def raw_zone_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed raw zone read back, ingest date and hour recovered from the folder names."""
    configure(spark)
    return read_raw_zone(spark, land(spark, tables_dir, work_dir(spark, "landing")))


def ingest_day_filter(spark: SparkSession, tables_dir: str, run_date: dt.date = dt.date(2026, 3, 4)) -> DataFrame:
    """Landed rows of one ingest date, read from that date's folders only."""
    configure(spark)
    return read_landed_day(spark, land(spark, tables_dir, work_dir(spark, "landing")), run_date)


def _stream_to_parquet(spark: SparkSession, frame: DataFrame, name: str) -> DataFrame:
    root = work_dir(spark, name)
    query = (
        frame.writeStream.format("parquet")
        .option("path", f"{root}/out")
        .option("checkpointLocation", f"{root}/checkpoint")
        .start()
    )
    query.processAllAvailable()
    query.stop()
    return spark.read.parquet(f"{root}/out")


def kafka_stream_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded records of the five payment topics, read as a stream."""
    configure(spark)
    stream = decode_envelope(stream_records(spark, broker(tables_dir), topics=PAYMENT_TOPICS))
    return _stream_to_parquet(spark, stream, "stream-topics")


def kafka_stream_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads of every topic matching the payment pattern, read as a stream."""
    configure(spark)
    stream = stream_records(spark, broker(tables_dir), pattern=PAYMENT_TOPIC_PATTERN)
    return _stream_to_parquet(spark, stream.select(F.col("value").cast("string").alias("value")), "stream-pattern")


def job_enrich_day(spark: SparkSession, tables_dir: str, run_date: dt.date = dt.date(2026, 3, 4)) -> DataFrame:
    """Rows appended by enriching one ingest day into an empty enriched table."""
    configure(spark)
    root = work_dir(spark, "enrich-day")
    raw = land(spark, tables_dir, root)
    return jobs.enrich_day(spark, raw, lookups(spark, tables_dir), f"{root}/enriched", run_date)


def job_enrich_day_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched table after enriching 2026-03-04 twice and then 2026-03-05."""
    configure(spark)
    root = work_dir(spark, "enrich-rerun")
    raw = land(spark, tables_dir, root)
    dims = lookups(spark, tables_dir)
    for day in (dt.date(2026, 3, 4), dt.date(2026, 3, 4), dt.date(2026, 3, 5)):
        jobs.enrich_day(spark, raw, dims, f"{root}/enriched", day)
    return read_enriched(spark, f"{root}/enriched")


def _enriched_history(spark: SparkSession, tables_dir: str, root: str) -> str:
    raw = land(spark, tables_dir, root)
    dims = lookups(spark, tables_dir)
    for day in jobs.landed_dates(spark, raw):
        jobs.enrich_day(spark, raw, dims, f"{root}/enriched", day)
    return f"{root}/enriched"


def enriched_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole enriched table after enriching every landed day in order."""
    configure(spark)
    return read_enriched(spark, _enriched_history(spark, tables_dir, work_dir(spark, "history")))


def job_build_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Marts built (twice, as reruns do) from the whole enriched history; one summary row each."""
    configure(spark)
    root = work_dir(spark, "build-marts")
    path = _enriched_history(spark, tables_dir, root)
    jobs.build_marts(spark, path, f"{root}/marts")
    return jobs.build_marts(spark, path, f"{root}/marts")


def job_update_marts(spark: SparkSession, tables_dir: str, first: dt.date = dt.date(2026, 3, 6)) -> DataFrame:
    """What each landed day from `first` on adds to the marts, which start from the days before."""
    configure(spark)
    root = work_dir(spark, "update-marts")
    raw, dims = land(spark, tables_dir, root), lookups(spark, tables_dir)
    days = jobs.landed_dates(spark, raw)
    for day in (d for d in days if d < first):
        jobs.enrich_day(spark, raw, dims, f"{root}/enriched", day)
    added = update_marts(spark, f"{root}/enriched", f"{root}/marts").limit(0).withColumn("kafka_date", F.lit(first))
    for day in (d for d in days if d >= first):
        jobs.enrich_day(spark, raw, dims, f"{root}/enriched", day)
        added = added.unionByName(update_marts(spark, f"{root}/enriched", f"{root}/marts").withColumn("kafka_date", F.lit(day)))
    return added.select("mart", "kafka_date", "lines_added", "groups_added", "groups_changed")


def mart_preview(spark: SparkSession, tables_dir: str, name: str = "turnover", n: int = 10) -> DataFrame:
    """The first rows of a published mart in a total order, after listing the marts."""
    configure(spark)
    root = work_dir(spark, "preview")
    jobs.build_marts(spark, _enriched_history(spark, tables_dir, root), f"{root}/marts")
    published = list_marts(spark, jobs.MARTS_DATABASE)
    if name not in published:
        raise ValueError(f"{name} is not a published mart: {published}")
    order = ["hour", "bank_name", "bank_abbr", "mcc", "mcc_desc"] if name == "turnover" else None
    if order is None:
        order = [c for c in spark.table(f"{jobs.MARTS_DATABASE}.{name}").columns]
    return preview_mart(spark, jobs.MARTS_DATABASE, name, order, n)


def job_batch_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots, bounded landing, enrichment of every ingest date present, and marts."""
    configure(spark)
    root = work_dir(spark, "batch-cycle")
    source = broker(tables_dir)
    days = sorted(
        r[0]
        for r in read_records(spark, source, topics=PAYMENT_TOPICS).select(utc_date(F.col("timestamp"))).distinct().collect()
    )
    dims = {name: table(spark, tables_dir, name) for name in LOOKUP_TABLES}
    return jobs.batch_cycle(spark, source, dims, root, run_dates=days)


def run_card_activity(spark: SparkSession, tables_dir: str, last_arrival: bool = False) -> DataFrame:
    """Run the streaming card mart once over the folder's records; returns the registered table."""
    root = work_dir(spark, "card-activity")
    query = start_card_activity(
        spark,
        broker(tables_dir),
        f"{root}/out",
        f"{root}/checkpoint",
        table=CARD_ACTIVITY_TABLE,
        available_now=True,
        last_arrival=last_arrival,
    )
    query.awaitTermination()
    spark.catalog.refreshTable(CARD_ACTIVITY_TABLE)
    return spark.table(CARD_ACTIVITY_TABLE)


def job_streaming_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed per-minute card windows emitted by the streaming mart, window flattened."""
    configure(spark)
    return flatten_window(run_card_activity(spark, tables_dir))


def streaming_mart_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The card_activity_streaming table over the mart's sink folder, read after a refresh."""
    configure(spark)
    return flatten_window(run_card_activity(spark, tables_dir))


def stream_last_arrival_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed per-minute card windows with the amount of the last line to arrive."""
    configure(spark)
    return flatten_window(run_card_activity(spark, tables_dir, last_arrival=True))


def stream_card_running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-card running totals kept by the update-mode stream, after all records arrived."""
    configure(spark)
    root = work_dir(spark, "running-totals")
    name = "card_running_totals_" + root.rsplit("-", 1)[-1]
    query = start_running_totals(spark, broker(tables_dir), f"{root}/table", f"{root}/checkpoint", table=name, available_now=True)
    query.awaitTermination()
    return spark.table(name)


def dataset_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in the raw landing zone and in the streaming mart."""
    configure(spark)
    landed = read_raw_zone(spark, land(spark, tables_dir, work_dir(spark, "landing")))
    mart = run_card_activity(spark, tables_dir)
    return jobs._counts([("raw_landing", landed), ("card_activity_streaming", mart)], "dataset")


def stream_batch_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed windows of the streaming mart against the same windows computed in batch."""
    configure(spark)
    emitted = flatten_window(run_card_activity(spark, tables_dir))
    batch = flatten_window(card_activity_by_minute(timed_pattern_lines(spark, tables_dir))).checkpoint()
    latest = batch.agg(F.max("last_transaction")).first()[0]
    if latest is None:
        return window_reconciliation(emitted, batch, dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)).limit(0)
    return window_reconciliation(emitted, batch, latest - dt.timedelta(minutes=5))
