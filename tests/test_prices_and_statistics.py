"""Price index, purchase points of blocked cards, city statistics, forecasts and mart updates against brute force.

All purchases, cards and people that the tests build are made up.
"""

import collections
import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from paymart.operators.cards import common_purchase_points
from paymart.operators.forecast import forecast_payments
from paymart.operators.prices import category_price_index
from paymart.plans import jobs
from paymart.plans.reports import dedup_lines


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def lines(spark, tables):
    rows = dedup_lines(spark, tables).cache()
    yield rows
    rows.unpersist()


def test_purchase_points(spark, tables, lines):
    cards = spark.read.parquet(f"{tables}/cards.parquet")
    blocked = {}
    for r in sorted(cards.collect(), key=lambda r: (r.id, r.status is None, r.status or "")):
        blocked.setdefault(r.card_number, r.status == "blocked")
    visits = collections.defaultdict(set)
    for r in lines.select("organization_id", "card_number").collect():
        if r[0] is not None and r[1] is not None and r[1] in blocked:
            visits[r[0]].add(r[1])
    every = set().union(*visits.values())
    share = sum(blocked[c] for c in every) / len(every)
    want = {m: (len(own), sum(blocked[c] for c in own), len(own) * share) for m, own in visits.items() if any(blocked[c] for c in own)}
    got = {r.organization_id: r for r in common_purchase_points(lines, cards).collect()}
    assert {m: tuple(r)[1:4] for m, r in got.items()} == {m: pytest.approx(w) for m, w in want.items()} and want
    for r in got.values():
        assert r.z_score == pytest.approx((r.blocked_cards - r.expected) / math.sqrt(r.expected * (1 - share)))


def test_purchase_points_when_every_card_is_blocked(spark):
    lines = spark.createDataFrame([("m", "1"), ("m", "1"), ("n", None)], "organization_id string, card_number string")
    cards = spark.createDataFrame([(1, "1", "blocked"), (2, "1", "active"), (3, None, "blocked")], "id long, card_number string, status string")
    assert [tuple(r) for r in common_purchase_points(lines, cards).collect()] == [("m", 1, 1, 1.0, None)]
    assert common_purchase_points(lines.limit(0), cards).isEmpty()


def test_price_index(lines):
    prices = collections.defaultdict(lambda: collections.defaultdict(lambda: collections.defaultdict(list)))
    for r in lines.select("category", "position", "transaction_timestamp", "price").collect():
        if None not in tuple(r) and r.price > 0:
            prices[r.category][r.transaction_timestamp.date()][r.position].append(r.price)
    want = {}
    for category, days in prices.items():
        index, before = 100.0, {}
        for day in sorted(days):
            now = days[day]
            both = now.keys() & before.keys()
            change = 1.0
            if both:
                turnover = [sum(sum(x[p]) for p in both) for x in (now, before)]
                mean = lambda x: sum(x) / len(x)
                change = math.exp(sum((sum(now[p]) / turnover[0] + sum(before[p]) / turnover[1]) / 2 * math.log(mean(now[p]) / mean(before[p])) for p in both))
            index *= change
            want[category, day] = (len(both), change, index)
            before = now
    got = {(r.category, r.day): (r.matched, r.change, r.price_index) for r in category_price_index(lines).collect()}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)


def test_forecast_weights_and_empty_hours(spark):
    at = lambda day, hour: dt.datetime(2026, 3, day, hour, 30)
    rows = [("a", at(1, 9), 5, 10.0), ("b", at(1, 9), 5, None), ("b", at(1, 9), 5, 2.0), ("c", at(8, 9), 5, 7.0), ("d", at(7, 23), None, 1.0), (None, at(7, 9), 5, 1.0), ("e", None, 5, 1.0)]
    lines = spark.createDataFrame(rows, "transaction_id string, transaction_timestamp timestamp, mcc short, price double")
    got = {(r.mcc, r.hour): r for r in forecast_payments(lines, dt.date(2026, 3, 8), half_life=1e9, same_weekday=3.0).collect()}
    assert len(got) == 48
    # Seven days, of which the first is of the same weekday and counts three times.
    nine = got[5, dt.datetime(2026, 3, 8, 9)]
    assert (nine.payments, nine.amount) == pytest.approx((2 * 3 / 9, 12 * 3 / 9))
    assert nine.payments_high == pytest.approx(2 / 3 + 2 * math.sqrt(4 / 3 - 4 / 9))
    assert got[None, dt.datetime(2026, 3, 8, 23)].payments == pytest.approx(1 / 9)
    assert sum(r.payments for r in got.values()) == pytest.approx(7 / 9)
    assert {r.hour.date() for r in forecast_payments(lines).collect()} == {dt.date(2026, 3, 9)}
    assert forecast_payments(lines.limit(0)).isEmpty()


def test_forecast_beats_the_day_before(spark, sf001):
    day = dt.date(2026, 3, 7)
    lines = dedup_lines(spark, sf001).where("transaction_id is not null").cache()
    taken = lambda d: {(r[0], r[1]): r[2] for r in lines.where(F.to_date("transaction_timestamp") == F.lit(d)).groupBy("mcc", F.hour("transaction_timestamp")).agg(F.count_distinct("transaction_id")).collect()}
    real, before = taken(day), taken(day - dt.timedelta(days=1))
    expected = {(r.mcc, r.hour.hour): r.payments for r in forecast_payments(lines, day).collect()}
    error = lambda guess: sum((real.get(k, 0) - guess.get(k, 0)) ** 2 for k in real.keys() | expected.keys())
    assert error(expected) < 0.8 * error(before)


def _marts(spark, database):
    return {m: collections.Counter(tuple(r) for r in spark.table(f"{database}.{m}").collect()) for m in jobs.MART_NAMES}
