"""Client, card, basket and merchant reports against brute-force Python."""

import collections
import datetime as dt
import itertools
import math
import os

import pytest
from pyspark.sql import functions as F

from fixtures import broker_records
from paymart.operators import cards, history
from paymart.plans import insights
from paymart.plans.reports import dedup_lines
from paymart.plans.tables import all_records
from paymart.streaming.card_bursts import card_bursts, card_payments

HOUR = dt.timedelta(hours=1)


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def lines(spark, tables):
    rows = dedup_lines(spark, tables).cache()
    yield rows
    rows.unpersist()


def _jumps(payments):
    """Brute force over (card, transaction, time, city)."""
    by_card = collections.defaultdict(set)
    for p in payments:
        by_card[p[0]].add(p)
    want = set()
    for own in by_card.values():
        for p in own:
            near = [(q[2], q[3]) for q in own if q[3] != p[3] and p[2] - HOUR <= q[2] <= p[2]]
            if near:
                want.add((*p, len({city for _, city in near}), max(t for t, _ in near)))
    return want


def test_card_city_jumps(spark, lines):
    cities = lines.select("card_number", "transaction_id", "transaction_timestamp", F.trim(F.regexp_extract("address", r"г\.[\s\p{Z}]*([^,]*)", 1)))
    want = _jumps({tuple(r) for r in cities.collect() if r[0] is not None and r[2] is not None and r[3]})
    got = [tuple(r) for r in cards.card_city_jumps(lines).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_card_city_jumps_at_the_edges(spark):
    start = dt.datetime(2026, 3, 2, 9, 59, 59)
    steps = [(0, "A"), (1, "A"), (1, "B"), (1801, "C"), (3600, "A"), (3601, "A"), (3601, "D"), (7201, "A"), (7202, "B"), (20000, "A"), (23600, "B"), (27201, "A")]
    made = [("c", None if i % 5 == 0 else str(i), start + dt.timedelta(seconds=s), f"г. {city}, 1") for i, (s, city) in enumerate(steps)]
    rows = spark.createDataFrame(made, "card_number string, transaction_id string, transaction_timestamp timestamp, address string")
    want = _jumps({(c, t, at, a[3:-3]) for c, t, at, a in made})
    assert {tuple(r) for r in cards.card_city_jumps(rows).collect()} == want and len(want) > 5


def test_people_registrations(spark, tables):
    rows = spark.read.parquet(f"{tables}/peoples.parquet").collect()
    fold = lambda name: None if name is None else name.strip(" ").lower()
    groups = collections.defaultdict(list)
    for r in rows:
        key = (fold(r.last_name), fold(r.first_name), fold(r.middle_name), r.birth_date)
        groups[key if None not in (key[0], key[1], key[3]) else r.id].append(r.id)
    want = sorted((i, min(ids), len(ids)) for ids in groups.values() for i in ids)
    assert sorted(tuple(r) for r in insights.people_registrations(spark, tables).collect()) == want
    assert max(n for _, _, n in want) > 1


def test_client_mart_accounts_for_all_lines(spark, tables, lines):
    mart = {r.client_id: r for r in insights.job_client_mart(spark, tables).collect()}
    people = {r.id: r.client_id for r in insights.people_registrations(spark, tables).collect()}
    owner = {}
    for r in sorted(spark.read.parquet(f"{tables}/cards.parquet").collect(), key=lambda r: r.id):
        owner.setdefault(r.card_number, r.people_id)
    own = collections.defaultdict(list)
    for r in lines.collect():
        own[people.get(owner.get(r.card_number)) if r.card_number is not None else None].append(r)
    assert mart.keys() == own.keys() and len(mart) > 1
    for client, rows in own.items():
        row = mart[client]
        assert row.transaction_count == len(rows)
        assert row.cards == len({r.card_number for r in rows} - {None})
        assert row.payments == len({r.transaction_id for r in rows} - {None})
        prices = [r.price for r in rows if r.price is not None]
        assert (row.total_amount is None) == (not prices)
        assert not prices or math.isclose(row.total_amount, sum(prices), abs_tol=0.006)
        assert row.last_transaction == max((r.transaction_timestamp for r in rows if r.transaction_timestamp), default=None)


def test_card_segments_are_close_groups(spark, lines):
    rows = cards.segment_cards(lines).collect()
    timed = {r.card_number for r in lines.collect() if r.card_number is not None and r.transaction_timestamp is not None}
    assert len(rows) == len(timed) and {r.card_number for r in rows} == timed
    latest = max(r.last_transaction for r in rows)
    points = [(math.log1p(r.payments), math.log1p(max(r.total_amount, 0)), (latest - r.last_transaction).total_seconds() / 86400) for r in rows]
    means = [sum(x) / len(rows) for x in zip(*points)]
    spread = [math.sqrt(sum((v - m) ** 2 for v in x) / len(rows)) for x, m in zip(zip(*points), means)]
    points = [tuple((v - m) / s if s > 1e-9 else 0 for v, m, s in zip(p, means, spread)) for p in points]
    groups = collections.defaultdict(list)
    for r, p in zip(rows, points):
        groups[r.segment].append(p)
    assert sorted(groups) == [0, 1, 2, 3, 4]
    centre = {k: tuple(sum(x) / len(own) for x in zip(*own)) for k, own in groups.items()}
    own = [math.dist(p, centre[r.segment]) for r, p in zip(rows, points)]
    nearest = [min(math.dist(p, c) for c in centre.values()) for p in points]
    assert sum(a <= b + 1e-9 for a, b in zip(own, nearest)) >= 0.99 * len(rows)
    assert sum(a * a for a in own) <= 0.4 * sum(math.hypot(*p) ** 2 for p in points)


def test_merchant_history(spark, tables):
    got = collections.defaultdict(list)
    for r in insights.job_merchant_history(spark, tables).collect():
        got[r.id].append(tuple(r)[1:])
    merchants = [tuple(r) for r in spark.read.parquet(f"{tables}/organizations.parquet").collect()]
    want = collections.defaultdict(list)
    last = lambda row: tuple((v is None, v) if v is not None else (True, 0) for v in (*row[1:5], row[6]))
    for day in insights.SNAPSHOT_DATES:
        best = {}
        for row in merchants:
            if row[5] is not None and row[5] <= day:
                old = best.get(row[0])
                if old is None or row[5] > old[5] or (row[5] == old[5] and last(row) < last(old)):
                    best[row[0]] = row
        for key, row in best.items():
            values = (*row[1:6], row[6] if row[6] is not None and row[6] <= day else None)
            versions = want[key]
            if versions and versions[-1][:6] == values:
                continue
            if versions:
                versions[-1] = (*versions[-1][:7], day)
            versions.append((*values, day, None))
    assert {k: sorted(v, key=lambda x: x[6]) for k, v in got.items()} == dict(want)


def test_merchant_history_survives_reruns_and_stops(spark, scratch):
    shot = lambda *rows: spark.createDataFrame(rows, "id string, name string")
    first, second = dt.date(2025, 1, 1), dt.date(2026, 1, 1)
    history.record_merchants(spark, shot(("1", "a"), ("2", None)), scratch, first)
    want = {("1", "a", first, second), ("1", "b", second, None), ("2", None, first, None), ("3", "c", second, None)}
    for _ in range(2):
        # A run that stopped half-way leaves a folder without the mark of success.
        shot(("9", "x")).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch}/2025-06-01-{_}")
        got = history.record_merchants(spark, shot(("1", "b"), ("2", None), ("3", "c")), scratch, second)
        assert {tuple(r) for r in got.collect()} == want


def _bursts(payments):
    """Brute force over distinct (card, transaction, time): finished runs of three or more."""
    by_card = collections.defaultdict(list)
    for card, _, at in sorted(set(payments), key=lambda p: p[2]):
        runs = by_card[card]
        if runs and at - runs[-1][-1] <= HOUR / 2:
            runs[-1].append(at)
        else:
            runs.append([at])
    return {(card, run[0], run[-1], len(run)) for card, runs in by_card.items() for run in runs if len(run) >= 3}


def test_card_bursts(spark, tables):
    payments = card_payments(all_records(spark, tables).where("topic like '%\\\\_topic'")).collect()
    latest = max(p[2] for p in payments)
    want = {b for b in _bursts(map(tuple, payments)) if b[2] + HOUR / 2 <= latest - dt.timedelta(minutes=5)}
    got = [tuple(r) for r in insights.job_stream_card_bursts(spark, tables).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_burst_gap_is_inclusive(spark):
    # Made-up messages: exactly 30 minutes apart, then one second more; the second is delivered twice.
    times = ["10:00:00", "10:30:00", "10:30:00", "11:00:00", "11:30:01"]
    messages = [f'{{"transaction":"{t}","card":"1","transaction_time":"2026-03-02 {t}"}}' for t in times]
    got = card_bursts(card_payments(broker_records(spark, messages))).collect()
    assert [(r.payments, r.burst_end.hour) for r in got] == [(3, 11)]
