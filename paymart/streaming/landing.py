"""Continuous archive of raw broker records."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from paymart.operators.messages import add_ingest_partitions, decode_envelope
from paymart.schemas import PAYMENT_TOPICS
from paymart.sources.broker import BrokerSource, stream_records

LANDING_TRIGGER = "30 seconds"


def landing_stream(spark: SparkSession, source: BrokerSource, topics: Iterable[str] = PAYMENT_TOPICS, starting_offsets="latest", max_per_trigger=None):
    """Decoded records with kafka_date and kafka_hour, as a stream; payloads stay unparsed."""
    records = stream_records(spark, source, topics=topics, starting_offsets=starting_offsets, max_per_trigger=max_per_trigger)
    return add_ingest_partitions(decode_envelope(records))


def start_landing(
    spark: SparkSession,
    source: BrokerSource,
    output: str,
    checkpoint: str,
    topics: Iterable[str] = PAYMENT_TOPICS,
    starting_offsets="latest",
    trigger: str = LANDING_TRIGGER,
    available_now: bool = False,
    max_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start archiving records as Parquet partitioned by kafka_date and kafka_hour.

    The checkpoint records offsets and the sink's log commits files, so a
    restart on the same checkpoint neither repeats nor skips records.  Run
    one query per checkpoint.  `available_now` processes what is there and
    stops, for bounded catch-up runs.  Returns the running query.
    """
    landed = landing_stream(spark, source, topics, starting_offsets, max_per_trigger)
    writer = (
        landed.writeStream.format("parquet")
        .outputMode("append")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .partitionBy("kafka_date", "kafka_hour")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()
