"""Small hand-made inputs for the tests.

All messages, cards, banks and addresses below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from paymart.schemas import BROKER_RECORD

UTC = dt.timezone.utc

# Made-up payment messages: a redelivered basket with a product bought twice,
# a zone offset at the last second of an hour, misses in every lookup, an
# empty basket, text that is not JSON, and an unreadable time with no price.
GOLDEN_MESSAGES = [
    '{"transaction":"t1","transaction_time":"2026-07-14 10:00:10","card":"2200001234560001","card_bank":"North","payment_system":"MIR","market_data":{"market":"1","mcc":5411,"address":"г. Москва, ул. Мира, 1"},"orders":[{"position":"milk","cost":80.5},{"position":"bread","cost":40.25},{"position":"milk","cost":80.5}]}',
    '{"transaction":"t1","transaction_time":"2026-07-14 10:00:10","card":"2200001234560001","card_bank":"North","payment_system":"MIR","market_data":{"market":"1","mcc":5411,"address":"г. Москва, ул. Мира, 1"},"orders":[{"position":"milk","cost":80.5},{"position":"bread","cost":40.25},{"position":"milk","cost":80.5}]}',
    '{"bank":"South","terminal_id":"7","transaction":"t2","transaction_time":"2026-07-14T13:59:59+03:00","card":"2200001234560001","card_bank":"North","payment_system":"MIR","market_data":{"market":"1","mcc":5411,"address":"г.Москва"},"orders":[{"position":"tea","cost":100}]}',
    '{"transaction":"t3","transaction_time":"2026-07-14 11:00:00","card":"4000001234560002","card_bank":"Ghost","payment_system":"VISA","market_data":{"market":"99","mcc":9999,"address":"с. Луговое, 3"},"orders":[{"position":"milk","cost":10.01},{"position":"tea","cost":10.02}]}',
    '{"transaction":"t4","transaction_time":"2026-07-14 11:30:00","orders":[]}',
    "not json",
    '{"transaction":"t5","transaction_time":"14.07.2026","card":"2200009999990001","card_bank":"North","payment_system":"MIR","market_data":{"market":"1","mcc":5411},"orders":[{"position":"milk"}]}',
]


def broker_records(spark: SparkSession, payloads, topic="kama_topic", start=None):
    """Broker records carrying `payloads`, one per offset, a second apart."""
    start = start or dt.datetime(2026, 7, 14, 12, 0, tzinfo=UTC)
    rows = []
    for i, text in enumerate(payloads):
        value = None if text is None else text.encode("utf-8")
        rows.append((b"k", value, topic, i % 3, 100 + i, start + dt.timedelta(seconds=i), 0))
    return spark.createDataFrame(rows, BROKER_RECORD)


def golden_lookups(spark: SparkSession):
    banks = spark.createDataFrame(
        [(1, "North", "NRT", None, None, None, None, None, None)],
        "id bigint, name string, abbreviation string, inn string, ogrn string, bik string, phone string, date_open date, head_office string",
    )
    organizations = spark.createDataFrame(
        [("1", None, None, None, None, None, None)],
        "id string, address string, name_market string, type_budget string, mcc smallint, date_open date, date_close date",
    )
    mcc = spark.createDataFrame([(5411, "Grocery")], T.StructType([T.StructField("mcc", T.ShortType()), T.StructField("type_organization", T.StringType())]))
    return banks, organizations, mcc
