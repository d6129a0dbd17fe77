"""Physical plans: pushdown, pruning, join strategy and no Python in the hot path."""

import datetime as dt

from pyspark.sql import functions as F

from paymart.operators import marts
from paymart.operators.enrich import enrich_transactions, lookup_join
from paymart.plans import reports
from paymart.plans.tables import lookups, payment_lines
from paymart.sources.broker import BrokerSource
from paymart.sources.zones import read_landed_day
from paymart.streaming.landing import start_landing

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_topic_filter_and_columns_reach_the_scan(spark, sf0001):
    plan = _plan(payment_lines(spark, sf0001))
    assert "PushedFilters: [In(topic" in plan
    assert "ReadSchema: struct<value:binary,topic:string>" in plan


def test_landed_day_reads_one_date(spark, scratch, sf0001):
    source = BrokerSource(path=sf0001, glob="payment_records.parquet")
    start_landing(spark, source, f"{scratch}/raw", f"{scratch}/ckpt", available_now=True).awaitTermination()
    day = read_landed_day(spark, f"{scratch}/raw", dt.date(2026, 3, 4))
    plan = _plan(day)
    assert "PartitionFilters: [isnotnull(kafka_date" in plan and "2026-03-04" in plan
    assert {r.kafka_date for r in day.select("kafka_date").distinct().collect()} == {dt.date(2026, 3, 4)}


def test_small_lookups_are_broadcast_and_large_ones_shuffle(spark, sf0001):
    dims = lookups(spark, sf0001)
    lines = payment_lines(spark, sf0001)
    enrich = lambda: enrich_transactions(lines, dims["banks"], dims["organizations"], dims["mcc"])
    small = enrich()
    small.collect()
    assert _plan(small).count("BroadcastHashJoin") >= 3
    assert not any(node in _plan(small) for node in PYTHON_NODES)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = enrich()
        assert sorted(map(tuple, big.collect()), key=str) == sorted(map(tuple, small.collect()), key=str)
        assert "SortMergeJoin" in _plan(big) and "BroadcastHashJoin" not in _plan(big)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_reports_join_only_the_lookups_they_read(spark, sf0001):
    line_only = ("mart_top_products", "mart_card_activity", "card_running_totals", "top_products_per_city", "masked_card_collisions", "approx_distinct_cards_by_merchant_day", "approx_price_quantiles_by_mcc")
    for name in line_only:
        assert "Join" not in _plan(getattr(reports, name)(spark, sf0001)), name
    plan = _plan(reports.mart_turnover(spark, sf0001))
    assert "banks.parquet" in plan and "organizations.parquet" not in plan
    assert "rangepartitioning" not in _plan(reports.top_products_per_city(spark, sf0001))


def test_marts_aggregate_partially_before_the_shuffle(spark, sf0001):
    dims = lookups(spark, sf0001)
    enriched = enrich_transactions(payment_lines(spark, sf0001), dims["banks"], dims["organizations"], dims["mcc"])
    for build in (marts.turnover, marts.top_products, marts.card_activity):
        plan = build(enriched)._jdf.queryExecution().sparkPlan().toString()
        assert "partial_sum" in plan and "partial_count" in plan
        assert not any(node in plan for node in PYTHON_NODES)


def test_json_is_parsed_once_per_record(spark, sf0001):
    plan = _plan(payment_lines(spark, sf0001))
    assert plan.count("from_json") == 1


def test_hot_keys_are_split_when_joined_by_shuffle(spark):
    # Nearly all lines lack a merchant; one merchant holds many of the others.
    lines = spark.range(200_000).select(
        F.when(F.col("id") % 10 == 0, (F.col("id") % 1000).cast("string")).alias("organization_id"), F.sha2(F.col("id").cast("string"), 256).alias("n")
    )
    merchants = spark.range(1000).select(F.col("id").cast("string").alias("organization_id"), F.col("id").alias("m"))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        joined = lookup_join(lines, merchants, "organization_id")
        assert len(joined.collect()) == 200_000
        assert "skew=true" in _plan(joined)
    finally:
        for key in settings:
            spark.conf.unset(key)


def test_group_limits_run_before_the_shuffle(spark, sf0001):
    from paymart.operators.enrich import dedup_line_items

    lines = payment_lines(spark, sf0001)
    dims = lookups(spark, sf0001)
    enriched = enrich_transactions(lines, dims["banks"], dims["organizations"], dims["mcc"])
    for df in (dedup_line_items(lines), marts.top_products_per_city(marts.top_products(enriched))):
        plan = df._jdf.queryExecution().sparkPlan().toString()
        assert plan.count("WindowGroupLimit") >= 1
        physical = df._jdf.queryExecution().executedPlan().toString()
        below_exchange = physical.split("Exchange hashpartitioning")
        assert len(below_exchange) > 1 and any("WindowGroupLimit" in part for part in below_exchange[1:])
