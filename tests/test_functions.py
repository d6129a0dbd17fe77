"""Column rules: event time, UTC calendar fields, city, mask and money."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from paymart.functions import  parse_event_time, utc_date, utc_hour, utc_hour_start
from paymart.functions.money import money_mean, money_total, to_money

UTC = dt.timezone.utc

EVENT_TIMES = [
    ("2026-03-04 10:15:30", dt.datetime(2026, 3, 4, 10, 15, 30)),
    ("2026-03-04T10:15:30.123Z", dt.datetime(2026, 3, 4, 10, 15, 30, 123000)),
    ("2026-03-04T10:15:30+03:00", dt.datetime(2026, 3, 4, 7, 15, 30)),
    ("2026-03-04T10:15:30-05:00", dt.datetime(2026, 3, 4, 15, 15, 30)),
    ("2026-03-04", dt.datetime(2026, 3, 4)),
    ("2026-03-04 10:15", dt.datetime(2026, 3, 4, 10, 15)),
    ("2026-03-04T10:15Z", dt.datetime(2026, 3, 4, 10, 15)),
    ("  2026-03-04 10:15:30  ", dt.datetime(2026, 3, 4, 10, 15, 30)),
    ("2026-03-04 10:15:30.123456", dt.datetime(2026, 3, 4, 10, 15, 30, 123456)),
    ("2026-03-04 10:15:30.1234567", None),
    ("04.03.2026 10:15", None),
    ("1772600000", None),
    ("", None),
    (None, None),
    ("2026-02-30 10:00:00", None),
    ("2026-03-04 25:00:00", None),
    ("2026-03-04T10", None),
    ("2026-03-04  10:15:30", None),
]


def test_parse_event_time(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(EVENT_TIMES)], "i int, t string")
    got = {r.i: r.ts for r in df.select("i", parse_event_time(F.col("t")).alias("ts")).collect()}
    assert [got[i] for i in range(len(EVENT_TIMES))] == [want for _, want in EVENT_TIMES]


def test_parse_event_time_ignores_session_zone(spark):
    df = spark.createDataFrame([("2026-03-04 23:30:00",)], "t string")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Vladivostok")
    try:
        row = df.select(
            F.unix_seconds(parse_event_time(F.col("t"))).alias("s"),
            utc_date(parse_event_time(F.col("t"))).alias("d"),
            utc_hour(parse_event_time(F.col("t"))).alias("h"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.s == int(dt.datetime(2026, 3, 4, 23, 30, tzinfo=UTC).timestamp())
    assert row.d == dt.date(2026, 3, 4) and row.h == 23


def test_utc_fields_match_python(spark):
    rnd = random.Random(7)
    stamps = [dt.datetime(1960, 1, 1, tzinfo=UTC) + dt.timedelta(microseconds=rnd.randrange(0, 2_500_000_000_000_000)) for _ in range(300)]
    stamps += [dt.datetime(2026, 3, 5, 0, 0, tzinfo=UTC), dt.datetime(2026, 3, 4, 23, 59, 59, 999999, tzinfo=UTC)]
    df = spark.createDataFrame([(s,) for s in stamps] + [(None,)], "ts timestamp")
    rows = df.select("ts", utc_date(F.col("ts")).alias("d"), utc_hour(F.col("ts")).alias("h"), utc_hour_start(F.col("ts")).alias("hs")).collect()
    for r in rows:
        if r.ts is None:
            assert r.d is None and r.h is None and r.hs is None
            continue
        ts = r.ts.replace(tzinfo=UTC) if r.ts.tzinfo is None else r.ts
        assert r.d == ts.date()
        assert r.h == ts.hour
        assert r.hs.replace(tzinfo=UTC) == ts.replace(minute=0, second=0, microsecond=0)


def test_money_is_exact_and_half_up(spark):
    prices = [0.1] * 10 + [0.005, None]
    df = spark.createDataFrame([(p,) for p in prices], "price double")
    row = df.agg(money_total(F.col("price")).alias("t"), F.count("price").alias("n")).select(
        to_money(F.col("t")).alias("total"), money_mean(F.col("t"), F.col("n")).alias("mean")
    ).first()
    assert row.total == 1.01
    assert row.mean == 0.09
    halves = spark.createDataFrame([(10.01,), (10.02,)], "price double")
    r = halves.agg(money_total(F.col("price")).alias("t"), F.count("price").alias("n")).select(money_mean(F.col("t"), F.col("n"))).first()
    assert r[0] == 10.02
    none = spark.createDataFrame([(None,)], "price double")
    r = none.agg(money_total(F.col("price")).alias("t"), F.count("price").alias("n")).select(to_money(F.col("t")), money_mean(F.col("t"), F.col("n"))).first()
    assert tuple(r) == (None, None)
