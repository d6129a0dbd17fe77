"""Reports checked against brute-force Python and their error bounds."""

import collections
import datetime as dt
import json
import math
import os

import pytest
from pyspark.sql import functions as F

from paymart.operators import approx, marts, quality
from paymart.operators.enrich import enrich_transactions
from paymart.operators.messages import line_items
from paymart.plans.tables import lookups, payment_lines, records
from reference_parse import _text
from reference_parse import line_items as reference_lines

UTC = dt.timezone.utc
PAYMENT_TOPICS = {"kama_topic", "oka_topic", "lena_topic", "don_topic", "ural_topic"}


def _utc(ts):
    return ts.replace(tzinfo=UTC) if ts.tzinfo is None else ts.astimezone(UTC)


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_duplicate_deliveries(spark, tables):
    recs = spark.read.parquet(f"{tables}/payment_records.parquet").where(F.col("topic").isin(*PAYMENT_TOPICS)).collect()
    positions = collections.defaultdict(dict)
    for r in recs:
        try:
            obj = json.loads(bytes(r.value).decode("utf-8")) if r.value is not None else None
        except (ValueError, UnicodeDecodeError):
            obj = None
        if not isinstance(obj, dict) or obj.get("transaction") is None:
            continue
        positions[_text(obj["transaction"])][(r.topic, r.partition, r.offset)] = (bytes(r.value), _utc(r.timestamp))
    want = {}
    for txn, seen in positions.items():
        if len(seen) >= 2:
            values = {v for v, _ in seen.values()}
            times = [t for _, t in seen.values()]
            want[txn] = (len(seen), len(values) == 1, min(times), max(times))
    got = {
        r.transaction_id: (r.deliveries, r.identical_payloads, _utc(r.first_seen), _utc(r.last_seen))
        for r in quality.duplicate_deliveries(records(spark, tables)).collect()
    }
    assert got == want and len(got) > 0


def test_cross_day_arrivals(spark, tables):
    recs = spark.read.parquet(f"{tables}/payment_records.parquet").where(F.col("topic").isin(*PAYMENT_TOPICS)).collect()
    want = collections.Counter()
    for r in recs:
        kafka_date = _utc(r.timestamp).date()
        for line in reference_lines(r.value):
            event_date = line[1].date() if line[1] is not None else None
            if event_date != kafka_date:
                want[(kafka_date, event_date)] += 1
    lines = line_items(records(spark, tables), keep=("timestamp",))
    got = {(r.kafka_date, r.transaction_date): r.lines for r in quality.cross_day_arrivals(lines, "timestamp").collect()}
    assert got == dict(want) and sum(want.values()) > 0


@pytest.fixture(scope="module")
def enriched(spark, tables):
    dims = lookups(spark, tables)
    df = enrich_transactions(payment_lines(spark, tables), dims["banks"], dims["organizations"], dims["mcc"]).cache()
    yield df
    df.unpersist()


def test_distinct_card_estimates_are_within_bounds(enriched):
    exact = {
        (r.organization_id, r.transaction_date): r.n
        for r in enriched.groupBy("organization_id", "transaction_date").agg(F.countDistinct("card_number").alias("n")).collect()
    }
    rows = approx.approx_distinct_cards_by_merchant_day(enriched).collect()
    assert len(rows) == len(exact)
    for r in rows:
        n = exact[(r.organization_id, r.transaction_date)]
        assert abs(r.distinct_cards - n) <= max(1, 0.1 * n)
        assert (r.distinct_cards == 0) == (n == 0)


def test_price_quantiles_are_within_rank_bounds(enriched):
    prices = collections.defaultdict(list)
    for r in enriched.where(F.col("price").isNotNull()).select("mcc", "price").collect():
        prices[r.mcc].append(r.price)
    rows = approx.approx_price_quantiles_by_mcc(enriched).collect()
    assert {r.mcc for r in rows} == set(prices)
    for r in rows:
        values = sorted(prices[r.mcc])
        n = len(values)
        assert r.lines == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            assert got in values
            lo, hi = values.index(got) + 1, n - values[::-1].index(got)
            target = q * n
            assert min(abs(rank - target) for rank in range(lo, hi + 1)) <= max(1, math.ceil(0.01 * n))


def test_marts_reconcile(enriched):
    built = {"turnover": marts.turnover(enriched), "top_products": marts.top_products(enriched), "card_activity": marts.card_activity(enriched)}
    rows = {r.mart: r for r in quality.marts_reconciliation(enriched, built).collect()}
    lines = enriched.count()
    for name, mart in built.items():
        r = rows[name]
        assert r.line_count == r.enriched_lines == lines
        assert r.group_count == mart.count()
        assert r.amount_gap <= 0.005 * r.group_count + 1e-9


def test_arrival_delay(spark, tables):
    from reference_parse import event_time

    recs = spark.read.parquet(f"{tables}/payment_records.parquet").where(F.col("topic").isin(*PAYMENT_TOPICS)).collect()
    groups = collections.defaultdict(list)
    for r in recs:
        try:
            obj = json.loads(bytes(r.value).decode("utf-8")) if r.value is not None else None
        except (ValueError, UnicodeDecodeError):
            obj = None
        t = event_time(obj.get("transaction_time")) if isinstance(obj, dict) else None
        ts = _utc(r.timestamp)
        delay = (ts - t.replace(tzinfo=UTC)).total_seconds() if t is not None else None
        groups[(r.topic, ts.date())].append(delay)
    rows = quality.arrival_delay_by_topic(records(spark, tables)).collect()
    assert len(rows) == len(groups)
    for r in rows:
        delays = groups[(r.topic, r.kafka_date)]
        timed = sorted(d for d in delays if d is not None)
        assert r.records == len(delays) and r.timed_records == len(timed)
        if not timed:
            assert r.max_delay_seconds is None
            continue
        assert abs(r.max_delay_seconds - timed[-1]) < 1e-6
        assert r.beyond_watermark == sum(d > 300 for d in timed)
        for q, got in ((0.5, r.p50_delay_seconds), (0.9, r.p90_delay_seconds), (0.99, r.p99_delay_seconds)):
            assert min(abs(d - got) for d in timed) < 1e-6
            rank = sum(d <= got + 1e-9 for d in timed)
            assert abs(rank - q * len(timed)) <= max(1, math.ceil(0.001 * len(timed))) + 1


def test_bank_name_variants(spark, tables):
    banks = spark.read.parquet(f"{tables}/banks.parquet")
    names = [r.name for r in banks.collect() if r.name is not None]
    loose = {}
    for n in sorted(names):
        loose.setdefault(" ".join(n.strip().split()).lower(), n)
    counts = collections.Counter(r.bank_name for r in payment_lines(spark, tables).select("bank_name").collect())
    want = {
        name: (loose.get(" ".join(name.strip().split()).lower()), n)
        for name, n in counts.items()
        if name is not None and name not in set(names)
    }
    got = {r.bank_name: (r.canonical_name, r.lines) for r in quality.bank_name_variants(payment_lines(spark, tables), banks).collect()}
    assert got == want
    assert any(c is not None for c, _ in got.values())


def test_repartitioned_input_gives_the_same_marts(spark, tables):
    dims = lookups(spark, tables)
    recs = records(spark, tables)
    base = enrich_transactions(line_items(recs), dims["banks"], dims["organizations"], dims["mcc"])
    shuffled = enrich_transactions(
        line_items(recs.repartition(13, "offset").sortWithinPartitions(F.desc("timestamp"))),
        dims["banks"].repartition(3),
        dims["organizations"].repartition(5),
        dims["mcc"].repartition(2),
    )
    for build in (marts.turnover, marts.top_products, marts.card_activity, marts.card_running_totals):
        a, b = build(base), build(shuffled)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("broadcast_up_to", ["10MB", "-1"])
def test_card_issuer_mismatches(spark, tables, broadcast_up_to):
    from paymart.operators.enrich import dedup_line_items

    cards = spark.read.parquet(f"{tables}/cards.parquet")
    banks = spark.read.parquet(f"{tables}/banks.parquet")
    bank_of_card = {}
    for r in sorted(cards.collect(), key=lambda r: r.id):
        if r.card_number is not None:
            bank_of_card.setdefault(r.card_number, r.bank_id)
    names = {r.id: r.name for r in sorted(banks.collect(), key=lambda r: (r.name is None, r.name or ""), reverse=True)}
    lines = dedup_line_items(payment_lines(spark, tables))
    want = collections.Counter()
    for r in lines.select("card_number", "bank_name").collect():
        if r.card_number is None or r.card_number not in bank_of_card or bank_of_card[r.card_number] not in names:
            continue
        registered = names[bank_of_card[r.card_number]]
        if r.bank_name != registered:
            want[(r.card_number, r.bank_name, registered)] += 1
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_up_to)
    try:
        got = quality.card_issuer_mismatches(lines, cards, banks).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert {(r.card_number, r.bank_name, r.registered_bank): r.lines for r in got} == dict(want)
