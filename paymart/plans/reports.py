"""Reports computed directly from a folder of input tables.

Every function takes (spark, tables_dir) and returns a lazy DataFrame over
the whole tables: payment_records (broker records) and the lookups banks,
organizations, mcc, cards and peoples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.functions.text import extract_city as city_of
from paymart.functions.text import mask_card
from paymart.operators import approx, marts, quality
from paymart.operators.enrich import dedup_line_items, enrich_transactions, join_banks, join_mcc, join_organizations
from paymart.operators.lookups import conform_banks as conform_bank_columns
from paymart.operators.lookups import conform_mcc as conform_mcc_columns
from paymart.operators.lookups import conform_organizations as conform_organization_columns
from paymart.operators.messages import (
    add_event_date,
    add_ingest_partitions,
    assign_minute_window,
    explode_basket as explode_purchases,
    line_items,
    message_struct,
    parse_messages as parse_message_fields,
    present,
    timed_line_items,
)
from paymart.operators.messages import decode_envelope as decode_records
from paymart.functions.timefns import parse_event_time as read_event_time
from paymart.plans.tables import all_records, lookups, payment_lines, records, table, timed_pattern_lines
from paymart.schemas import BANK_COLUMNS, ORGANIZATION_COLUMNS
from paymart.session import configure


# Envelope and message parsing ------------------------------------------------


def decode_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every broker record with key and value as text and the record time renamed."""
    return decode_records(all_records(spark, tables_dir))


def ingest_partition_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record's position with its UTC ingest date and hour."""
    landed = add_ingest_partitions(decode_records(all_records(spark, tables_dir)))
    return landed.select("topic", "partition", "offset", "kafka_timestamp", "kafka_date", "kafka_hour")


def parse_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record's payload parsed into the ten message fields, with its offset."""
    return parse_message_fields(all_records(spark, tables_dir), keep=("offset",))


def explode_basket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per basket element of every parsed message."""
    return explode_purchases(parse_message_fields(all_records(spark, tables_dir)))


def flatten_line_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 14 line-item columns of every record's basket."""
    return line_items(all_records(spark, tables_dir))


def event_date_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's event time and its UTC calendar date."""
    lines = add_event_date(line_items(all_records(spark, tables_dir)))
    return lines.select("transaction_id", "position", "transaction_timestamp", "transaction_date")


def parse_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event-time text of every JSON-object payload and the UTC timestamp read from it."""
    messages = all_records(spark, tables_dir).select(present(message_struct(F.col("value"))).alias("message"))
    return messages.select(
        "message.transaction", "message.transaction_time", read_event_time(F.col("message.transaction_time")).alias("transaction_timestamp")
    )


def tumbling_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each timed line with its one-minute window [start, end)."""
    lines = assign_minute_window(timed_line_items(all_records(spark, tables_dir)))
    return lines.select("transaction_id", "position", "transaction_timestamp", "window_start", "window_end")


def mask_card_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct card number of the line items and its mask."""
    cards = line_items(all_records(spark, tables_dir)).select("card_number").distinct()
    return cards.select("card_number", mask_card(F.col("card_number")).alias("masked_card"))


# Lookups -----------------------------------------------------------------------


def extract_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City of each merchant address."""
    configure(spark)
    orgs = table(spark, tables_dir, "organizations")
    return orgs.select("id", "address", city_of(F.col("address")).alias("city"))


def conform_banks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bank lookup with bank_-prefixed column names, rows and values unchanged."""
    configure(spark)
    return conform_bank_columns(table(spark, tables_dir, "banks"))


def conform_organizations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merchant lookup under its enriched column names, rows and values unchanged."""
    configure(spark)
    return conform_organization_columns(table(spark, tables_dir, "organizations"))


def conform_mcc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category lookup with type_organization renamed mcc_description."""
    configure(spark)
    return conform_mcc_columns(table(spark, tables_dir, "mcc"))


# Joins and enrichment ------------------------------------------------------------


def join_organizations_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each payment line with the attributes of its merchant."""
    joined = join_organizations(payment_lines(spark, tables_dir), table(spark, tables_dir, "organizations"))
    return joined.select("transaction_id", "position", *ORGANIZATION_COLUMNS)


def join_mcc_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each payment line with the description of its own category code."""
    joined = join_mcc(payment_lines(spark, tables_dir), table(spark, tables_dir, "mcc"))
    return joined.select("transaction_id", "position", "mcc", "mcc_description")


def join_banks_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each payment line with the attributes of its issuing bank."""
    joined = join_banks(payment_lines(spark, tables_dir), table(spark, tables_dir, "banks"))
    return joined.select("transaction_id", "position", *BANK_COLUMNS)


def dedup_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment lines, one per transaction and product."""
    return dedup_line_items(payment_lines(spark, tables_dir))


def enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated payment lines with merchant, category and bank attributes."""
    dims = lookups(spark, tables_dir)
    return enrich_transactions(payment_lines(spark, tables_dir), dims["banks"], dims["organizations"], dims["mcc"])


# Marts ---------------------------------------------------------------------------


def mart_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly turnover by issuing bank and the line's category code, sorted by hour then bank."""
    return marts.turnover(join_banks(join_mcc(dedup_lines(spark, tables_dir), table(spark, tables_dir, "mcc")), table(spark, tables_dir, "banks")))


def mart_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line count and total per city and product, every group, largest total first."""
    return marts.top_products(dedup_lines(spark, tables_dir))


def mart_card_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line count, total and first/last time per masked card, bank and payment system."""
    return marts.card_activity(dedup_lines(spark, tables_dir))


def card_running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per full card number, bank and payment system: lines, total, largest price, first and last time."""
    return marts.card_running_totals(dedup_lines(spark, tables_dir))


def top_products_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten products with the largest total in each city, ranked without gaps."""
    return marts.top_products_per_city(marts.product_totals(dedup_lines(spark, tables_dir)))


def stream_card_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The streaming mart's per-minute grouping on the bounded table, every window."""
    return marts.flatten_window(marts.card_activity_by_minute(timed_pattern_lines(spark, tables_dir)))


# Quality ---------------------------------------------------------------------------


def line_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each line-item column, how many payment lines are null there after parsing."""
    return quality.line_quality_profile(payment_lines(spark, tables_dir))


def landing_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and null payloads per payment topic, ingest date and hour."""
    return quality.landing_hourly_counts(add_ingest_partitions(decode_records(records(spark, tables_dir))))


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions delivered at two or more broker positions, with whether the payloads are identical."""
    return quality.duplicate_deliveries(records(spark, tables_dir))


def dimension_join_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated lines per lookup and key value that finds no bank, merchant or category row."""
    dims = lookups(spark, tables_dir)
    return quality.dimension_join_misses(dedup_lines(spark, tables_dir), dims["banks"], dims["organizations"], dims["mcc"])


def mcc_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchants whose lines carry a category code other than the registered one."""
    return quality.mcc_mismatches(enriched(spark, tables_dir))


def closed_merchant_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines dated after their merchant's closing date, per merchant."""
    return quality.closed_merchant_payments(enriched(spark, tables_dir))


def cross_day_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment lines whose ingest date differs from their event date, per date pair."""
    lines = line_items(records(spark, tables_dir), keep=("timestamp",))
    return quality.cross_day_arrivals(lines, record_time="timestamp")


def masked_card_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card-activity groups that merge several real card numbers under one mask."""
    return quality.masked_card_collisions(dedup_lines(spark, tables_dir))


def marts_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three marts against the enriched lines they are built from.

    The enriched lines are checkpointed once so that the four aggregates do
    not parse the payloads four times.
    """
    facts = enriched(spark, tables_dir).checkpoint()
    built = {
        "turnover": marts.turnover(facts),
        "top_products": marts.top_products(facts),
        "card_activity": marts.card_activity(facts),
    }
    return quality.marts_reconciliation(facts, built)


def arrival_delay_by_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late messages of each payment topic reach the broker, per ingest date."""
    return quality.arrival_delay_by_topic(records(spark, tables_dir))


def bank_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issuer names in payment lines that miss the bank lookup only by case or spacing."""
    return quality.bank_name_variants(payment_lines(spark, tables_dir), table(spark, tables_dir, "banks"))


def card_issuer_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated payment lines whose issuer name differs from their card's registered bank."""
    return quality.card_issuer_mismatches(
        dedup_lines(spark, tables_dir), table(spark, tables_dir, "cards"), table(spark, tables_dir, "banks")
    )


def approx_distinct_cards_by_merchant_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and an HLL estimate of distinct cards per merchant and event day."""
    return approx.approx_distinct_cards_by_merchant_day(add_event_date(dedup_lines(spark, tables_dir)))


def approx_price_quantiles_by_mcc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Priced lines and approximate median and 90th-percentile price per category code."""
    return approx.approx_price_quantiles_by_mcc(dedup_lines(spark, tables_dir))
