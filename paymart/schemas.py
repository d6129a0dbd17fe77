"""Column layouts shared by the jobs.

The message layout is the declared JSON schema of a payment message; it is
applied on read, so unknown fields are ignored and every field is nullable.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The five payment topics the batch jobs subscribe to.
PAYMENT_TOPICS = ("kama_topic", "oka_topic", "lena_topic", "don_topic", "ural_topic")

# The streaming mart subscribes by pattern; the whole topic name must match.
PAYMENT_TOPIC_PATTERN = ".*_topic"

# Record layout of a message broker source (the Kafka connector's schema).
BROKER_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# A landed raw-zone row: decoded envelope plus the ingest partition columns.
LANDED = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("kafka_timestamp", T.TimestampType()),
        T.StructField("kafka_date", T.DateType()),
        T.StructField("kafka_hour", T.IntegerType()),
    ]
)

PURCHASE = T.StructType(
    [
        T.StructField("position", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("cost", T.DoubleType()),
        T.StructField("barcode", T.StringType()),
        T.StructField("type", T.StringType()),
    ]
)

MARKET = T.StructType(
    [
        T.StructField("market", T.StringType()),
        T.StructField("name_market", T.StringType()),
        T.StructField("mcc", T.IntegerType()),
        T.StructField("address", T.StringType()),
    ]
)

# The ten declared fields of a payment message.
MESSAGE = T.StructType(
    [
        T.StructField("bank", T.StringType()),
        T.StructField("transaction", T.StringType()),
        T.StructField("transaction_time", T.StringType()),
        T.StructField("terminal_id", T.StringType()),
        T.StructField("terminal_imei", T.StringType()),
        T.StructField("card", T.StringType()),
        T.StructField("card_bank", T.StringType()),
        T.StructField("payment_system", T.StringType()),
        T.StructField("market_data", MARKET),
        T.StructField("orders", T.ArrayType(PURCHASE)),
    ]
)

MESSAGE_FIELDS = tuple(f.name for f in MESSAGE.fields)

# The 14 flat line-item columns, in order.
LINE_ITEM_COLUMNS = (
    "transaction_id",
    "transaction_timestamp",
    "card_number",
    "bank_name",
    "payment_system",
    "organization_id",
    "organization_name",
    "mcc",
    "address",
    "position",
    "price",
    "category",
    "barcode",
    "type",
)

# Key of a line after deduplication, and the columns that order its survivors.
LINE_KEY = ("transaction_id", "position")
LINE_SURVIVOR_ORDER = tuple(c for c in LINE_ITEM_COLUMNS if c not in LINE_KEY)

BANK_COLUMNS = (
    "bank_id",
    "bank_name",
    "bank_abbreviation",
    "bank_inn",
    "bank_ogrn",
    "bank_bik",
    "bank_phone",
    "bank_date_open",
    "bank_head_office",
)

ORGANIZATION_COLUMNS = (
    "organization_id",
    "organization_address_ref",
    "organization_name_ref",
    "organization_type_budget",
    "organization_mcc",
    "organization_date_open",
    "organization_date_close",
)

# Enriched fact columns in stored order; transaction_date is the partition column.
ENRICHED_COLUMNS = (
    ("bank_name", "organization_id")
    + tuple(c for c in LINE_ITEM_COLUMNS if c not in ("bank_name", "organization_id"))
    + ORGANIZATION_COLUMNS[1:]
    + ("mcc_description",)
    + tuple(c for c in BANK_COLUMNS if c != "bank_name")
    + ("transaction_date",)
)

# Key of a stored enriched row: reruns append nothing that matches it.
ENRICHED_KEY = ("transaction_id", "position", "transaction_date")

LOOKUP_TABLES = ("banks", "cards", "mcc", "organizations", "peoples")

_STRING = T.StringType()
_TYPES = {
    "transaction_timestamp": T.TimestampType(),
    "mcc": T.ShortType(),
    "price": T.DoubleType(),
    "organization_mcc": T.ShortType(),
    "organization_date_open": T.DateType(),
    "organization_date_close": T.DateType(),
    "bank_id": T.LongType(),
    "bank_date_open": T.DateType(),
    "transaction_date": T.DateType(),
}

# The stored enriched table, read with this schema so that an empty table
# reads as empty rather than failing schema inference.
ENRICHED = T.StructType([T.StructField(c, _TYPES.get(c, _STRING)) for c in ENRICHED_COLUMNS])
