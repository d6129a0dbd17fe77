"""Alerts on cards used several times in quick succession."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paymart.functions.timefns import parse_event_time
from paymart.operators.messages import message_struct, present
from paymart.schemas import PAYMENT_TOPIC_PATTERN
from paymart.sources.broker import BrokerSource, stream_records
from paymart.streaming.card_mart import WATERMARK

GAP = "30 minutes"
MIN_PAYMENTS = 3


def card_payments(records: DataFrame) -> DataFrame:
    """Transaction, card and event time of each message that has the last two, baskets aside."""
    parsed = records.select(message_struct(F.col("value")).alias("m")).withColumn("at", parse_event_time(F.col("m.transaction_time")))
    payment = F.struct(F.col("m.card").alias("card_number"), F.col("m.transaction").alias("transaction_id"), F.col("at").alias("transaction_timestamp"))
    return parsed.select(present(F.when(F.col("m.card").isNotNull() & F.col("at").isNotNull(), payment)).alias("p")).select("p.*")


def card_bursts(payments: DataFrame, gap: str = GAP, min_payments: int = MIN_PAYMENTS, watermark: str = WATERMARK) -> DataFrame:
    """Longest runs of a card's payments with at most `gap` from each to the next.

    Repeated deliveries of a payment count once.  Works on a table and on a
    stream; a stream emits a burst once, when the watermark has passed its last
    payment by `gap`, and drops payments that arrive later than that.
    """
    known = payments.withWatermark("transaction_timestamp", watermark).dropDuplicates(["card_number", "transaction_id", "transaction_timestamp"])
    return (
        known.groupBy(F.session_window("transaction_timestamp", gap), "card_number")
        .agg(F.min("transaction_timestamp").alias("burst_start"), F.max("transaction_timestamp").alias("burst_end"), F.count(F.lit(1)).alias("payments"))
        .where(F.col("payments") >= min_payments)
        .select("card_number", "burst_start", "burst_end", "payments")
    )


def start_card_bursts(
    spark: SparkSession,
    source: BrokerSource,
    output: str,
    checkpoint: str,
    gap: str = GAP,
    min_payments: int = MIN_PAYMENTS,
    trigger: str | None = None,
) -> StreamingQuery:
    """Start the alert stream: finished bursts are appended once to the Parquet folder `output`.

    Offsets and open bursts live in `checkpoint`, so a restart neither repeats
    nor loses one.  With a `trigger`, such as "30 seconds", the query runs on;
    without, it works through what is there and ends.
    """
    bursts = card_bursts(card_payments(stream_records(spark, source, pattern=PAYMENT_TOPIC_PATTERN)), gap, min_payments)
    writer = bursts.writeStream.format("parquet").outputMode("append").option("path", output).option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=trigger) if trigger else writer.trigger(availableNow=True)).start()
