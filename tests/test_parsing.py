"""Line items against a brute-force Python reading of the same rules."""

import collections
import json
import os

from pyspark.sql import functions as F

from fixtures import broker_records
from paymart.operators.messages import explode_basket, line_items, parse_messages
from paymart.operators.quality import rejected_records
from reference_parse import event_time, line_items as reference_lines

# Made-up payloads covering the malformed shapes seen on a broker.
ODD_PAYLOADS = [
    '{"transaction":"a","market_data":{"mcc":"5411","market":10000001},"orders":[{"position":"x","cost":"12.5"},null]}',
    '{"transaction":"b","market_data":{"mcc":99999999999},"orders":[]}',
    '{"transaction":"c","orders":null}',
    "not json",
    '{"transaction":"d"',
    '[{"transaction":"e","orders":[{"position":"q"}]}]',
    "{}",
    "",
    None,
    "5",
    '"text"',
    "null",
    '{"transaction":"f","orders":[1,2]}',
    '{"Transaction":"g","orders":[{"position":"y","cost":3}]}',
    '{"transaction":"i","market_data":{"mcc":70000,"address":"г. Тверь"},"orders":[{"position":"z","cost":100}]}',
    '{"transaction":"j","transaction_time":"2026-03-04T10:15:30+03:00","orders":[{"position":"\\u0442\\u0435\\u0441\\u0442","cost":1.5,"extra":1}],"currency":"RUB"}',
    '{"transaction":"k","market_data":{"mcc":-5},"orders":[{"position":"w","cost":0}]}',
]


def _multiset(rows):
    return collections.Counter(tuple(r) for r in rows)


def test_made_up_payloads_match_reference(spark):
    recs = broker_records(spark, ODD_PAYLOADS)
    got = _multiset(line_items(recs).collect())
    want = collections.Counter()
    for p in ODD_PAYLOADS:
        want.update(reference_lines(None if p is None else p.encode("utf-8")))
    assert got == want
    assert sum(got.values()) == 6


def test_odd_tables_match_reference(spark, odd):
    recs = spark.read.parquet(os.path.join(odd, "payment_records.parquet"))
    got = _multiset(line_items(recs).collect())
    want = collections.Counter()
    for r in recs.select("value").collect():
        want.update(reference_lines(r.value))
    assert got == want


def test_explode_keeps_null_elements_and_repeats(spark):
    recs = broker_records(spark, ODD_PAYLOADS[:1] * 2)
    rows = explode_basket(parse_messages(recs)).collect()
    assert len(rows) == 4
    assert sum(r.purchase is None for r in rows) == 2


def test_parse_gives_all_null_fields_for_non_objects(spark):
    recs = broker_records(spark, ["not json", "[1]", None, '{"transaction":"x"}'])
    rows = parse_messages(recs, keep=("offset",)).orderBy("offset").collect()
    assert [r.transaction for r in rows] == [None, None, None, "x"]
    assert all(r.orders is None for r in rows)


def test_every_record_without_lines_is_rejected_with_a_reason(spark, odd):
    recs = spark.read.parquet(os.path.join(odd, "payment_records.parquet"))
    rejected = rejected_records(recs)
    reasons = {r.reason for r in rejected.select("reason").distinct().collect()}
    assert reasons <= {"null_value", "not_object", "no_basket", "empty_basket"}
    positions = recs.select("topic", "partition", "offset", F.col("value"))
    with_lines = line_items(positions, keep=("topic", "partition", "offset")).select("topic", "partition", "offset").distinct()
    total = recs.count()
    # every record either yields a line or is rejected, never both
    rejected_keys = rejected.select("topic", "partition", "offset").distinct()
    assert rejected_keys.join(with_lines, ["topic", "partition", "offset"]).count() == 0
    all_keys = recs.select("topic", "partition", "offset").distinct().count()
    assert rejected_keys.count() + with_lines.count() == all_keys
    assert rejected.count() <= total


def test_rejection_reasons(spark):
    recs = broker_records(spark, [None, "not json", '[{"orders":[]}]', '{"a":1}', '{"orders":null}', '{"orders":[]}', '{"orders":[{}]}'])
    got = [r.reason for r in rejected_records(recs).orderBy("offset").collect()]
    assert got == ["null_value", "not_object", "not_object", "no_basket", "no_basket", "empty_basket"]


def test_timed_lines_are_the_lines_with_an_event_time(spark, odd):
    from paymart.operators.messages import timed_line_items

    recs = spark.read.parquet(os.path.join(odd, "payment_records.parquet"))
    timed = timed_line_items(recs)
    want = line_items(recs).where(F.col("transaction_timestamp").isNotNull())
    assert timed.schema.names == want.schema.names
    assert timed.count() == want.count()
    assert timed.exceptAll(want).count() == 0
    plan = timed.groupBy(F.window("transaction_timestamp", "1 minute")).count()._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1


# Made-up payloads that are nearly, but not, one JSON object.
NOT_ONE_OBJECT = [
    '{"transaction":"a","orders":[{}]} {"transaction":"b"}',
    '{"transaction":"a","orders":[{}]},{"transaction":"b"}',
    '{"transaction":"a","orders":[{}]} tail',
    "{'transaction':'a','orders':[{}]}",
    '{"transaction":"a","orders":[{"cost":NaN}]}',
    '{"transaction":"a","market_data":{"mcc":54x},"orders":[{}]}',
    '{"transaction":"a","orders":[{}]}] junk',
    '{"transaction":"a","orders":[{}]}]',
    '{"transaction":"a","orders":[{}]},{"transaction":"b"}] junk',
    '{"transaction":"a","orders":[{}]},',
    '{"transaction":"a","orders":[{}]}][{"transaction":"b"}',
]


def test_text_that_is_not_exactly_one_object_gives_nulls(spark):
    recs = broker_records(spark, NOT_ONE_OBJECT)
    assert all(v is None for r in parse_messages(recs).collect() for v in r)
    assert {r.reason for r in rejected_records(recs).collect()} == {"not_object"}
    assert rejected_records(recs).count() == len(NOT_ONE_OBJECT)
    plan = rejected_records(recs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1


def test_quoted_nan_is_no_price(spark):
    (line,) = line_items(broker_records(spark, ['{"transaction":"a","orders":[{"position":"x","cost":"NaN"}]}'])).collect()
    assert line.price is None and line.position == "x"


def test_event_times_of_json_objects_only(spark, odd):
    from paymart.plans.reports import parse_event_time

    values = [r.value for r in spark.read.parquet(os.path.join(odd, "payment_records.parquet")).select("value").collect()]
    want = collections.Counter()
    for value in values:
        try:
            message = json.loads(bytes(value or b"").decode())
        except ValueError:
            continue
        if isinstance(message, dict):
            time = message.get("transaction_time")
            want[(message.get("transaction"), time, event_time(time))] += 1
    assert _multiset(parse_event_time(spark, odd).collect()) == want
