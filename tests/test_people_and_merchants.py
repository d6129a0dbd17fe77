"""Misspelt names, purchase orders, unusual hours, merchant versions and city alerts against brute force.

All names, purchases and messages that the tests build are made up.
"""

import collections
import datetime as dt
import itertools
import json
import os
import random
import statistics

import pytest
from paymart.operators.history import append_once, merchant_as_of
from paymart.operators.merchants import unusual_hours
from paymart.operators.sequences import purchase_sequences
from paymart.plans.reports import dedup_lines

DAY = dt.date(1990, 5, 1)


def _one_edit(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_purchase_orders_as_by_all_lists(spark):
    rng = random.Random(2)
    rows = {(c, rng.choice("abcd" if c % 3 else "ab"), dt.datetime(2026, 3, 2, 10, rng.randrange(12))) for c in range(40) for _ in range(rng.randrange(7))}
    by_client = collections.defaultdict(list)
    for c, category, at in rows:
        by_client[c].append((at, category))
    followers = collections.Counter()
    for own in by_client.values():
        lists = {()}
        for size in (1, 2, 3):
            for found in itertools.permutations(own, size):
                if all(x[0] < y[0] for x, y in itertools.pairwise(found)):
                    lists.add(tuple(x[1] for x in found))
        followers.update(lists)
    for percent in (5, 25):
        want = {p: (n, n / followers[p[:-1]]) for p, n in followers.items() if len(p) > 1 and n * 100 >= percent * len(by_client)}
        got = purchase_sequences(spark.createDataFrame(list(rows), "client_id long, category string, at timestamp"), percent).collect()
        assert {tuple(x for x in r[:3] if x): (r.clients, r.confidence) for r in got} == want and len(got) == len(want)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_unusual_hours(spark, data_root, folder):
    lines = dedup_lines(spark, os.path.join(data_root, folder))
    taken = collections.defaultdict(set)
    for m, t, at in lines.select("organization_id", "transaction_id", "transaction_timestamp").collect():
        if None not in (m, t, at):
            taken[m, at.replace(minute=0, second=0, microsecond=0)].add(t)
    first, last = (f(h.date() for _, h in taken) for f in (min, max))
    days = [first + dt.timedelta(days=n) for n in range((last - first).days + 1)]
    want = set()
    for m, at in itertools.product({m for m, _ in taken}, range(24)):
        counts = {dt.datetime.combine(d, dt.time(at)): len(taken.get((m, dt.datetime.combine(d, dt.time(at))), ())) for d in days}
        usual = float(statistics.median(counts.values()))
        spread = float(statistics.median(abs(n - usual) for n in counts.values()))
        want |= {(m, h, n, usual, spread) for h, n in counts.items() if abs(n - usual) >= 3 and abs(n - usual) > 5 * spread}
    got = [tuple(r) for r in unusual_hours(lines).collect()]
    assert set(got) == want and len(got) == len(want) and want
    assert unusual_hours(lines.limit(0)).isEmpty()


def test_merchant_version_of_the_day(spark, scratch):
    versions = [("1", "old", 2020, 2022), ("1", "new", 2022, None), ("1 ", "spaced", 2020, None), ("2", "closed", 2020, 2021)]
    rows = [(i, a, None, None, 5411, None, None, dt.date(f, 1, 1), t and dt.date(t, 1, 1)) for i, a, f, t in versions]
    history = spark.createDataFrame(rows, "id string, address string, name_market string, type_budget string, mcc short, date_open date, date_close date, valid_from date, valid_to date")
    cases = [("1", dt.date(2021, 12, 31), "old"), ("1", dt.date(2022, 1, 1), "new"), ("1", dt.date(2019, 1, 1), None), ("1 ", dt.date(2021, 1, 1), "spaced"), ("2", dt.date(2021, 1, 1), None), (None, dt.date(2021, 1, 1), None), ("1", None, None), ("9", dt.date(2021, 1, 1), None)]
    lines = spark.createDataFrame([(None if n == 2 else n, m, d) for n, (m, d, _) in enumerate(cases)], "line long, organization_id string, paid_on date")
    found = merchant_as_of(lines, history, "paid_on")
    for _ in range(2):
        stored = append_once(spark, found, f"{scratch}/lines", ["line"], "paid_on")
        assert {r.line: r.organization_address_ref for r in stored.collect()} == {None if n == 2 else n: a for n, (_, _, a) in enumerate(cases)}
        assert stored.count() == len(cases)


def _alerts(payments):
    hour = dt.timedelta(hours=1)
    return {p for p in payments if any(q[0] == p[0] and q[3] != p[3] and p[2] - hour <= q[2] <= p[2] for q in payments)}
