"""Golden results on a handful of made-up messages."""

import datetime as dt

from pyspark.sql import functions as F

from fixtures import GOLDEN_MESSAGES, broker_records, golden_lookups
from paymart.operators import marts
from paymart.operators.enrich import dedup_line_items, enrich_transactions
from paymart.operators.messages import line_items

def H(h, m=0, s=0):
    return dt.datetime(2026, 7, 14, h, m, s)


def _enriched(spark):
    lines = line_items(broker_records(spark, GOLDEN_MESSAGES))
    banks, orgs, mcc = golden_lookups(spark)
    return lines, enrich_transactions(lines, banks, orgs, mcc)


def test_line_counts(spark):
    lines, enriched = _enriched(spark)
    assert lines.count() == 10
    assert dedup_line_items(lines).count() == 6
    assert enriched.count() == 6


def test_turnover(spark):
    _, enriched = _enriched(spark)
    rows = [tuple(r) for r in marts.turnover(enriched).collect()]
    assert rows == [
        ("North", "NRT", 5411, "Grocery", None, 1, None, None),
        ("North", "NRT", 5411, "Grocery", H(10), 3, 220.75, 73.58),
        ("Ghost", None, 9999, None, H(11), 2, 20.03, 10.02),
    ]


def test_top_products(spark):
    _, enriched = _enriched(spark)
    rows = [tuple(r) for r in marts.top_products(enriched).collect()]
    assert rows[:3] == [("Москва", "tea", 1, 100.0), ("Москва", "milk", 1, 80.5), ("Москва", "bread", 1, 40.25)]
    assert set(rows[3:]) == {("", "tea", 1, 10.02), ("", "milk", 1, 10.01), (None, "milk", 1, None)}
    assert rows[-1] == (None, "milk", 1, None)


def test_card_activity(spark):
    _, enriched = _enriched(spark)
    rows = [tuple(r) for r in marts.card_activity(enriched).collect()]
    assert rows == [
        ("North", "MIR", "220000******0001", 4, 220.75, H(10, 0, 10), H(10, 59, 59)),
        ("Ghost", "VISA", "400000******0002", 2, 20.03, H(11), H(11)),
    ]


def test_running_totals_keep_full_numbers(spark):
    _, enriched = _enriched(spark)
    rows = {r.card_number: r for r in marts.card_running_totals(enriched).collect()}
    assert rows["2200001234560001"].transaction_count == 3
    assert rows["2200001234560001"].last_transaction_amount == 100.0
    assert rows["2200009999990001"].total_amount is None
    assert rows["2200009999990001"].first_transaction is None


def test_dedup_survivor_is_first_in_order(spark):
    rows = [
        ("t", None, None, None, None, None, None, None, None, "p", 2.0, None, None, None),
        ("t", None, None, None, None, None, None, None, None, "p", 1.0, None, None, None),
        ("t", None, None, None, None, None, None, None, None, "p", None, None, None, None),
        (None, None, None, None, None, None, None, None, None, None, 5.0, "b", None, None),
        (None, None, None, None, None, None, None, None, None, None, 5.0, "a", None, None),
    ]
    schema = (
        "transaction_id string, transaction_timestamp timestamp, card_number string, bank_name string, "
        "payment_system string, organization_id string, organization_name string, mcc smallint, address string, "
        "position string, price double, category string, barcode string, type string"
    )
    out = {(r.transaction_id, r.position): (r.price, r.category) for r in dedup_line_items(spark.createDataFrame(rows, schema)).collect()}
    assert out == {("t", "p"): (1.0, None), (None, None): (5.0, "a")}


def test_joins_keep_every_line(spark):
    lines, enriched = _enriched(spark)
    ghost = enriched.where(F.col("transaction_id") == "t3").collect()
    assert len(ghost) == 2
    assert all(r.bank_id is None and r.mcc_description is None and r.organization_address_ref is None for r in ghost)
    north = enriched.where(F.col("transaction_id") == "t2").first()
    assert north.bank_abbreviation == "NRT" and north.mcc_description == "Grocery"
    assert north.address == "г.Москва"
    assert north.transaction_date == dt.date(2026, 7, 14)
