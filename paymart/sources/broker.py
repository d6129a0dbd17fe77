"""Broker records as a bounded table or as a stream.

A `BrokerSource` names either Kafka bootstrap servers or a folder of Parquet
files laid out like the Kafka connector's records.  The folder form serves
tests and replays of exported topics: topic lists, patterns and offset bounds
become filters, and a file stream picks up files as they are added.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.schemas import BROKER_RECORD

EARLIEST = -2
LATEST = -1


@dataclass(frozen=True)
class BrokerSource:
    """Where broker records come from.

    servers: Kafka bootstrap servers; when set, the Kafka connector is used.
    path: otherwise, a folder of Parquet files with the broker record layout, or a pattern of such paths.
    glob: optional file-name filter inside `path`.
    options: extra reader options (Kafka security settings and the like).
    """

    servers: str | None = None
    path: str | None = None
    glob: str | None = None
    options: dict = field(default_factory=dict)

    def __post_init__(self):
        if bool(self.servers) == bool(self.path):
            raise ValueError("a broker source needs exactly one of servers or path")


def _subscription(topics: Iterable[str] | None, pattern: str | None) -> dict:
    if (topics is None) == (pattern is None):
        raise ValueError("give either a topic list or a topic pattern")
    if topics is not None:
        return {"subscribe": ",".join(topics)}
    return {"subscribePattern": pattern}


def _offsets_text(offsets) -> str:
    return offsets if isinstance(offsets, str) else json.dumps(offsets)


def topic_filter(topics: Iterable[str] | None = None, pattern: str | None = None) -> Column:
    """Keep records of the listed topics, or of topics whose whole name matches."""
    _subscription(topics, pattern)
    if topics is not None:
        return F.col("topic").isin(list(topics))
    return F.col("topic").rlike(f"^(?:{pattern})$")


def offset_filter(starting="earliest", ending="latest") -> Column:
    """Offset bounds in the Kafka connector's notation as a filter.

    Bounds are 'earliest'/'latest' or a mapping topic -> partition -> offset,
    where -2 means earliest and -1 latest; the end offset is exclusive.
    """
    cond = F.lit(True)
    for spec, is_start in ((starting, True), (ending, False)):
        if isinstance(spec, str):
            if spec in ("earliest", "latest"):
                continue
            spec = json.loads(spec)
        for topic, parts in spec.items():
            for partition, offset in parts.items():
                offset = int(offset)
                if offset in (EARLIEST, LATEST):
                    continue
                here = (F.col("topic") == topic) & (F.col("partition") == int(partition))
                bound = F.col("offset") >= offset if is_start else F.col("offset") < offset
                cond = cond & (~here | bound)
    return cond


def read_records(
    spark: SparkSession,
    source: BrokerSource,
    topics: Iterable[str] | None = None,
    pattern: str | None = None,
    starting_offsets="earliest",
    ending_offsets="latest",
    min_partitions: int | None = None,
) -> DataFrame:
    """Bounded read of topic history between offset bounds.

    `min_partitions` asks for at least that many input partitions, so that
    parsing is spread over the cores even when a few broker partitions (or
    a few large files) hold the history; without it the source's are kept.
    """
    if source.servers:
        reader = (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", source.servers)
            .options(**_subscription(topics, pattern))
            .option("startingOffsets", _offsets_text(starting_offsets))
            .option("endingOffsets", _offsets_text(ending_offsets))
            .options(**source.options)
        )
        if min_partitions:
            reader = reader.option("minPartitions", str(min_partitions))
        return reader.load()
    reader = spark.read.schema(BROKER_RECORD)
    if source.glob:
        reader = reader.option("pathGlobFilter", source.glob)
    df = reader.parquet(source.path)
    if min_partitions and df.rdd.getNumPartitions() < min_partitions:
        df = df.repartition(min_partitions)
    return df.where(topic_filter(topics, pattern) & offset_filter(starting_offsets, ending_offsets))


def stream_records(
    spark: SparkSession,
    source: BrokerSource,
    topics: Iterable[str] | None = None,
    pattern: str | None = None,
    starting_offsets="latest",
    max_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Records as an unbounded stream.

    With Kafka, `starting_offsets` applies to the first run only; later runs
    resume from the checkpoint.  A folder source reads the files present when
    the query starts and then each new file once, so a stream started before
    the records arrive misses none, as with 'latest'.  `max_per_trigger`
    caps offsets (Kafka) or files (folder) per micro-batch; with Kafka,
    `min_partitions` splits large topic partitions within a micro-batch.
    """
    if source.servers:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", source.servers)
            .options(**_subscription(topics, pattern))
            .option("startingOffsets", _offsets_text(starting_offsets))
            .options(**source.options)
        )
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_per_trigger)
        if min_partitions:
            reader = reader.option("minPartitions", str(min_partitions))
        return reader.load()
    reader = spark.readStream.schema(BROKER_RECORD)
    if source.glob:
        reader = reader.option("pathGlobFilter", source.glob)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_per_trigger)
    return reader.parquet(source.path).where(topic_filter(topics, pattern))
