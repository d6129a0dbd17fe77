"""Deduplication, enrichment and marts against DuckDB statements of the same rules."""

import collections
import datetime as dt
import os

import duckdb
import pytest

from paymart.operators import marts
import reference_sql as ref
from paymart.operators.enrich import dedup_line_items, enrich_transactions
from paymart.plans.tables import lookups, pattern_lines, payment_lines

UTC = dt.timezone.utc


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.astimezone(UTC).replace(tzinfo=None) if v.tzinfo else v
    return v


def _bag(rows):
    return collections.Counter(tuple(_norm(v) for v in r) for r in rows)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def views(request, spark, data_root):
    tables = os.path.join(data_root, request.param)
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    from paymart.session import work_dir

    root = work_dir(spark, "reference-sql")
    payment_lines(spark, tables).write.parquet(f"{root}/line_items")
    pattern_lines(spark, tables).write.parquet(f"{root}/pattern_lines")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW line_items AS SELECT * FROM read_parquet('{root}/line_items/*.parquet')")
    for name in ("banks", "organizations", "mcc"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables}/{name}.parquet')")
    con.execute(f"CREATE TABLE enriched AS {ref.ENRICH_TRANSACTIONS_SQL}")
    con.execute(f"CREATE TABLE source AS SELECT '{tables}' AS tables")
    dims = lookups(spark, tables)
    lines = spark.read.parquet(f"{root}/line_items")
    enriched = enrich_transactions(lines, dims["banks"], dims["organizations"], dims["mcc"]).cache()
    yield con, lines, enriched, spark.read.parquet(f"{root}/pattern_lines"), root
    enriched.unpersist()
    con.close()


def test_dedup(views):
    con, lines, _, _, _ = views
    assert _bag(dedup_line_items(lines).collect()) == _bag(con.execute(ref.DEDUP_LINE_ITEMS_SQL).fetchall())


def test_enrich(views):
    con, _, enriched, _, _ = views
    assert _bag(enriched.collect()) == _bag(con.execute("SELECT * FROM enriched").fetchall())


@pytest.mark.parametrize(
    "build, sql",
    [
        (marts.turnover, ref.TURNOVER_SQL),
        (marts.top_products, ref.TOP_PRODUCTS_SQL),
        (marts.card_activity, ref.CARD_ACTIVITY_SQL),
        (marts.card_running_totals, ref.CARD_RUNNING_TOTALS_SQL),
    ],
)
def test_marts(views, build, sql):
    con, _, enriched, _, _ = views
    assert _bag(build(enriched).collect()) == _bag(con.execute(sql).fetchall())


def test_card_activity_by_minute(views):
    con, _, _, timed_lines, root = views
    con.execute(f"CREATE OR REPLACE VIEW line_items_all AS SELECT * FROM read_parquet('{root}/pattern_lines/*.parquet')")
    sql = ref.CARD_ACTIVITY_BY_MINUTE_SQL.replace("FROM line_items", "FROM line_items_all")
    got = marts.flatten_window(marts.card_activity_by_minute(timed_lines)).collect()
    assert _bag(got) == _bag(con.execute(sql).fetchall())


@pytest.mark.parametrize(
    "build, sql",
    [
        ("mcc_mismatches", ref.MCC_MISMATCHES_SQL),
        ("closed_merchant_payments", ref.CLOSED_MERCHANT_PAYMENTS_SQL),
        ("masked_card_collisions", ref.MASKED_CARD_COLLISIONS_SQL),
    ],
)
def test_quality_reports(views, build, sql):
    from paymart.operators import quality

    con, _, enriched, _, _ = views
    assert _bag(getattr(quality, build)(enriched).collect()) == _bag(con.execute(sql).fetchall())


def test_dimension_join_misses(views):
    from paymart.operators import quality

    con, lines, _, _, root = views
    tables = con.execute("SELECT tables FROM source").fetchone()[0]
    spark = lines.sparkSession
    banks, orgs, mcc = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("banks", "organizations", "mcc"))
    got = quality.dimension_join_misses(dedup_line_items(lines), banks, orgs, mcc)
    assert _bag(got.collect()) == _bag(con.execute(ref.DIMENSION_JOIN_MISSES_SQL).fetchall())


def test_top_products_per_city_and_profile(views):
    from paymart.operators import quality

    con, lines, enriched, _, _ = views
    assert _bag(marts.top_products_per_city(marts.top_products(enriched)).collect()) == _bag(
        con.execute(ref.TOP_PRODUCTS_PER_CITY_SQL).fetchall()
    )
    assert _bag(quality.line_quality_profile(lines).collect()) == _bag(con.execute(ref.LINE_QUALITY_PROFILE_SQL).fetchall())
