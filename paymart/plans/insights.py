"""Reports and jobs about clients, cards, baskets and merchants over a folder of input tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from paymart.operators import baskets, cards, clients, forecast, history, merchants, prices, sequences
from paymart.plans import jobs
from paymart.plans.reports import dedup_lines
from paymart.plans.tables import broker, payment_lines, table
from paymart.session import configure, work_dir
from paymart.sinks.catalog import publish_mart
from paymart.streaming.card_bursts import start_card_bursts
from paymart.streaming.city_alerts import start_city_alerts

SNAPSHOT_DATES = tuple(dt.date(year, 1, 1) for year in range(2023, 2027))


def people_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One client id for all registrations of a person."""
    configure(spark)
    return clients.people_registrations(table(spark, tables_dir, "peoples"))


def job_client_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spending per client, published as a mart."""
    lines = dedup_lines(spark, tables_dir)
    mart = clients.client_activity(lines, table(spark, tables_dir, "cards"), table(spark, tables_dir, "peoples"))
    publish_mart(spark, mart, jobs.MARTS_DATABASE, "client_activity", work_dir(spark, "client-mart"))
    return spark.table(f"{jobs.MARTS_DATABASE}.client_activity")


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products that share at least one basket in a thousand."""
    return baskets.products_bought_together(payment_lines(spark, tables_dir))


def job_recommend_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten products for each client that go with what the client buys."""
    lines = dedup_lines(spark, tables_dir).select("transaction_id", "position", "card_number").checkpoint()
    pairs = baskets.products_bought_together(lines)
    return clients.recommend_products(lines, table(spark, tables_dir, "cards"), table(spark, tables_dir, "peoples"), pairs)


def card_city_jumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments whose card paid in another city within the hour before."""
    return cards.card_city_jumps(dedup_lines(spark, tables_dir))


def job_segment_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards in five segments of similar use."""
    return cards.segment_cards(dedup_lines(spark, tables_dir))


def job_merchant_history(spark: SparkSession, tables_dir: str, days: tuple[dt.date, ...] = SNAPSHOT_DATES) -> DataFrame:
    """Versions of each merchant over the snapshots of several dates, recorded one after the other.

    The merchant table holds opening dates, from which the snapshots are taken.
    """
    configure(spark)
    merchants, root = table(spark, tables_dir, "organizations"), work_dir(spark, "merchant-history")
    for day in days:
        recorded = history.record_merchants(spark, history.snapshot_as_of(merchants, day), root, day)
    return recorded


def job_stream_card_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finished bursts of three or more payments of a card, as the alert stream wrote them."""
    configure(spark)
    root = work_dir(spark, "card-bursts")
    start_card_bursts(spark, broker(tables_dir), f"{root}/out", f"{root}/checkpoint").awaitTermination()
    schema = "card_number string, burst_start timestamp, burst_end timestamp, payments long"
    return spark.read.schema(schema).parquet(f"{root}/out")


def merchant_unusual_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours in which a merchant took far more or far fewer payments than usual."""
    return merchants.unusual_hours(dedup_lines(spark, tables_dir))


def purchase_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order in which at least one client in twenty buys from product categories."""
    purchases = sequences.client_purchases(dedup_lines(spark, tables_dir), table(spark, tables_dir, "cards"), table(spark, tables_dir, "peoples"))
    return sequences.purchase_sequences(purchases)


def job_stream_city_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments of cards that were just used in another city, as the alert stream wrote them."""
    configure(spark)
    root = work_dir(spark, "city-alerts")
    start_city_alerts(spark, broker(tables_dir), f"{root}/out", f"{root}/checkpoint").awaitTermination()
    return spark.read.schema("card_number string, transaction_id string, transaction_timestamp timestamp, city string").parquet(f"{root}/out")


def common_purchase_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchants where more blocked cards had paid than chance explains."""
    return cards.common_purchase_points(dedup_lines(spark, tables_dir), table(spark, tables_dir, "cards"))


def category_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the prices of the same products move from day to day in each category."""
    return prices.category_price_index(dedup_lines(spark, tables_dir))


def job_forecast_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments to expect per merchant category in each hour of the next day."""
    return forecast.forecast_payments(dedup_lines(spark, tables_dir))


def job_publish_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spending by category and client city for outside readers, published as a mart without small groups."""
    mart = clients.city_spending(dedup_lines(spark, tables_dir), table(spark, tables_dir, "cards"), table(spark, tables_dir, "peoples"))
    publish_mart(spark, mart, jobs.MARTS_DATABASE, "city_spending", work_dir(spark, "city-spending"))
    return spark.table(f"{jobs.MARTS_DATABASE}.city_spending")
