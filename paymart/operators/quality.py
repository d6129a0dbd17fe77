"""Data-quality reports and reconciliations over records, lines and marts.

Each report is one or two partial aggregations; none collects a group or a
table to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.functions.money import PRICE, money_total, to_money
from paymart.functions.text import mask_card
from paymart.functions.timefns import parse_event_time, utc_date
from paymart.functions.ordering import first_by
from paymart.operators.enrich import lookup_join
from paymart.operators.messages import computed_once, message_struct, present
from paymart.schemas import LINE_ITEM_COLUMNS


def line_quality_profile(lines: DataFrame) -> DataFrame:
    """For each of the 14 line-item columns, how many lines are null there.

    One pass: all counts are computed by a single aggregate and then turned
    into one row per column.  Values made null by parsing count as null;
    empty strings do not.
    """
    counts = lines.agg(
        F.count(F.lit(1)).alias("_lines"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in LINE_ITEM_COLUMNS],
    )
    pairs = ", ".join(f"'{c}', `{c}`" for c in LINE_ITEM_COLUMNS)
    return counts.selectExpr(
        f"stack({len(LINE_ITEM_COLUMNS)}, {pairs}) AS (column_name, null_lines)", "_lines AS lines"
    ).select("column_name", "lines", F.col("null_lines").cast("bigint"))


def landing_hourly_counts(landed: DataFrame) -> DataFrame:
    """Records and null payloads per topic and ingest hour."""
    return landed.groupBy("topic", "kafka_date", "kafka_hour").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
    )


def rejection_reason(value: Column) -> Column:
    """Why a payload yields no line item, or null when it yields at least one.

    null_value: no payload; not_object: the text is not one complete JSON
    object; no_basket: orders is missing, null or not a list of objects;
    empty_basket: orders is an empty list.  The payload is parsed once.
    """
    reason = lambda m: (
        F.when(value.isNull(), F.lit("null_value"))
        .when(m.isNull(), F.lit("not_object"))
        .when(m["orders"].isNull(), F.lit("no_basket"))
        .when(F.size(m["orders"]) == 0, F.lit("empty_basket"))
    )
    return computed_once(message_struct(value), reason)


def rejected_records(records: DataFrame) -> DataFrame:
    """Records that yield no line, with the reason and the raw text, repeats kept.

    The reason is emitted through `present`, so each payload is classified
    once.
    """
    judged = records.select("topic", "partition", "offset", "timestamp", "value", present(rejection_reason(F.col("value"))).alias("reason"))
    return judged.select("topic", "partition", "offset", F.col("timestamp").alias("kafka_timestamp"), F.col("value").cast("string").alias("value"), "reason")


def duplicate_deliveries(records: DataFrame) -> DataFrame:
    """Transactions found at two or more distinct broker positions.

    Exact repeated rows share a position and count once.  identical_payloads
    tells whether every delivery carries byte-identical values, by their
    SHA-256 digests, so that payloads stay out of the shuffle.
    """
    parsed = records.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.sha2("value", 256).alias("digest"),
        present(message_struct(F.col("value")).getField("transaction")).alias("transaction_id"),
    )
    per_position = parsed.groupBy("transaction_id", "topic", "partition", "offset").agg(
        F.min("digest").alias("_vmin"), F.max("digest").alias("_vmax"), F.min("timestamp").alias("_ts")
    )
    return (
        per_position.groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("_vmin").alias("_vmin"),
            F.max("_vmax").alias("_vmax"),
            F.min("_ts").alias("first_seen"),
            F.max("_ts").alias("last_seen"),
        )
        .where(F.col("deliveries") >= 2)
        .select(
            "transaction_id",
            "deliveries",
            (F.col("_vmin") == F.col("_vmax")).alias("identical_payloads"),
            "first_seen",
            "last_seen",
        )
    )


def _flag_matches(facts: DataFrame, keys: DataFrame, on: str, flag: str) -> DataFrame:
    return lookup_join(facts, keys.select(on).distinct().withColumn(flag, F.lit(True)), on)


def dimension_join_misses(
    dedup_lines: DataFrame,
    banks: DataFrame,
    organizations: DataFrame,
    mcc: DataFrame,
) -> DataFrame:
    """Deduplicated lines per lookup and key value that finds no lookup row.

    Matching is exact, as in the enrichment joins; a null key never matches.
    One pass over the lines flags all three lookups before a single aggregate.
    """
    keyed = dedup_lines.select("bank_name", "organization_id", "mcc")
    keyed = _flag_matches(keyed, banks.select(F.col("name").alias("bank_name")), "bank_name", "_bank")
    keyed = _flag_matches(
        keyed, organizations.select(F.col("id").alias("organization_id")), "organization_id", "_org"
    )
    keyed = _flag_matches(keyed, mcc.select("mcc"), "mcc", "_mcc")
    checks = F.array(
        F.struct(F.lit("banks").alias("lookup"), F.col("bank_name").alias("key_value"), F.col("_bank").alias("hit")),
        F.struct(
            F.lit("organizations").alias("lookup"),
            F.col("organization_id").alias("key_value"),
            F.col("_org").alias("hit"),
        ),
        F.struct(F.lit("mcc").alias("lookup"), F.col("mcc").cast("string").alias("key_value"), F.col("_mcc").alias("hit")),
    )
    return (
        keyed.select(F.inline(checks))
        .where(F.col("hit").isNull())
        .groupBy("lookup", "key_value")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def mcc_mismatches(enriched: DataFrame) -> DataFrame:
    """Merchants whose lines carry a category code other than the registered one."""
    return (
        enriched.where(
            F.col("mcc").isNotNull()
            & F.col("organization_mcc").isNotNull()
            & (F.col("mcc") != F.col("organization_mcc"))
        )
        .groupBy(
            "organization_id",
            F.col("mcc").alias("message_mcc"),
            F.col("organization_mcc").alias("registered_mcc"),
        )
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def closed_merchant_payments(enriched: DataFrame) -> DataFrame:
    """Lines at merchants dated after the merchant's registered closing date."""
    return (
        enriched.where(
            F.col("organization_date_close").isNotNull()
            & F.col("transaction_date").isNotNull()
            & (F.col("transaction_date") > F.col("organization_date_close"))
        )
        .groupBy("organization_id", "organization_date_close")
        .agg(F.count(F.lit(1)).alias("lines"), money_total(F.col("price")).alias("_total"))
        .select("organization_id", "organization_date_close", "lines", to_money(F.col("_total")).alias("total_amount"))
    )


def cross_day_arrivals(lines: DataFrame, record_time: str = "kafka_timestamp") -> DataFrame:
    """Lines whose ingest date differs from their event date (or have none), per date pair."""
    dated = lines.select(
        utc_date(F.col(record_time)).alias("kafka_date"),
        utc_date(F.col("transaction_timestamp")).alias("transaction_date"),
    )
    # Counted per date pair and filtered afterwards: a filter on the dates
    # themselves would be pushed below the JSON parse and parse it twice.
    moved = F.col("transaction_date").isNull() | (F.col("transaction_date") != F.col("kafka_date"))
    return (
        dated.groupBy("kafka_date", "transaction_date")
        .agg(F.count_if(moved).alias("lines"))
        .where(F.col("lines") > 0)
    )


def masked_card_collisions(enriched: DataFrame) -> DataFrame:
    """Card-activity groups that merge two or more distinct card numbers under one mask."""
    per_card = enriched.groupBy(
        "bank_name",
        F.col("payment_system").alias("pay_system"),
        mask_card(F.col("card_number")).alias("masked_card"),
        "card_number",
    ).agg(F.count(F.lit(1)).alias("_lines"))
    return (
        per_card.groupBy("bank_name", "pay_system", "masked_card")
        .agg(F.count("card_number").alias("cards"), F.sum("_lines").alias("lines"))
        .where(F.col("cards") >= 2)
    )


def marts_reconciliation(enriched: DataFrame, marts: dict[str, DataFrame]) -> DataFrame:
    """Per mart: groups, lines, enriched lines and the money gap to the exact enriched total.

    Built as one union of per-source totals and one small aggregate, so no
    join is needed.  The gap never exceeds half a cent per group.
    """
    names = list(marts)
    base = enriched.agg(
        F.count(F.lit(1)).alias("enriched_lines"), money_total(F.col("price")).alias("enriched_amount")
    ).select(
        F.explode(F.array(*[F.lit(n) for n in names])).alias("mart"),
        F.lit(0).cast("bigint").alias("group_count"),
        F.lit(0).cast("bigint").alias("line_count"),
        "enriched_lines",
        F.lit(0).cast(PRICE).alias("mart_amount"),
        F.col("enriched_amount").cast(PRICE).alias("enriched_amount"),
    )
    parts = [base]
    for name, mart in marts.items():
        parts.append(
            mart.agg(
                F.count(F.lit(1)).alias("group_count"),
                F.sum("transaction_count").alias("line_count"),
                F.sum(F.col("total_amount").cast(PRICE)).alias("mart_amount"),
            ).select(
                F.lit(name).alias("mart"),
                "group_count",
                "line_count",
                F.lit(0).cast("bigint").alias("enriched_lines"),
                F.coalesce(F.col("mart_amount").cast(PRICE), F.lit(0).cast(PRICE)).alias("mart_amount"),
                F.lit(0).cast(PRICE).alias("enriched_amount"),
            )
        )
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    totals = union.groupBy("mart").agg(
        F.sum("group_count").alias("group_count"),
        F.sum("line_count").alias("line_count"),
        F.sum("enriched_lines").alias("enriched_lines"),
        F.sum("mart_amount").alias("mart_amount"),
        F.sum("enriched_amount").alias("enriched_amount"),
    )
    return totals.select(
        "mart",
        F.col("group_count").cast("bigint"),
        F.col("line_count").cast("bigint"),
        F.col("enriched_lines").cast("bigint"),
        to_money(F.abs(F.coalesce(F.col("mart_amount"), F.lit(0)) - F.coalesce(F.col("enriched_amount"), F.lit(0)))).alias(
            "amount_gap"
        ),
    )


def window_reconciliation(emitted: DataFrame, batch: DataFrame, closed_until) -> DataFrame:
    """Line counts per closed window: emitted by the stream against the batch computation.

    Both inputs have window_start, window_end and transaction_count; windows
    ending after `closed_until` are not compared.
    """
    tagged = emitted.select(
        "window_start", "window_end", F.col("transaction_count").alias("_s"), F.lit(0).cast("bigint").alias("_b")
    ).unionByName(
        batch.select(
            "window_start", "window_end", F.lit(0).cast("bigint").alias("_s"), F.col("transaction_count").alias("_b")
        )
    )
    return (
        tagged.where(F.col("window_end") <= F.lit(closed_until))
        .groupBy("window_start")
        .agg(F.sum("_s").alias("stream_lines"), F.sum("_b").alias("batch_lines"))
        .where((F.col("stream_lines") + F.col("batch_lines")) > 0)
        .select("window_start", F.col("stream_lines").cast("bigint"), F.col("batch_lines").cast("bigint"))
    )


# Delay beyond which the streaming mart drops a line as late.
WATERMARK_SECONDS = 300


def arrival_delay_by_topic(records: DataFrame, watermark_seconds: int = WATERMARK_SECONDS) -> DataFrame:
    """Broker time minus event time of each message, per topic and ingest date.

    Shows how late payments reach the broker, to size the streaming
    watermark: record counts, how many carry a readable event time, delay
    quantiles (rank error at most 1/10,000 of the group), the largest delay
    and how many messages came later than the watermark allows.
    """
    event = parse_event_time(message_struct(F.col("value")).getField("transaction_time"))
    delays = records.select(
        "topic",
        utc_date(F.col("timestamp")).alias("kafka_date"),
        ((F.unix_micros("timestamp") - F.unix_micros(event)) / F.lit(1_000_000.0)).alias("delay"),
    )
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], 10_000)
    return (
        delays.groupBy("topic", "kafka_date")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count("delay").alias("timed_records"),
            q.alias("_q"),
            F.max("delay").alias("max_delay_seconds"),
            F.count_if(F.col("delay") > watermark_seconds).alias("beyond_watermark"),
        )
        .select(
            "topic",
            "kafka_date",
            "records",
            "timed_records",
            F.col("_q")[0].alias("p50_delay_seconds"),
            F.col("_q")[1].alias("p90_delay_seconds"),
            F.col("_q")[2].alias("p99_delay_seconds"),
            "max_delay_seconds",
            "beyond_watermark",
        )
    )


def normalized_name(name: Column) -> Column:
    """Bank name compared loosely: trimmed, inner white space collapsed, lower case."""
    return F.lower(F.regexp_replace(F.trim(name), r"\s+", " "))


def bank_name_variants(lines: DataFrame, banks: DataFrame) -> DataFrame:
    """Issuer names in messages that find no bank exactly, with the bank they match loosely.

    One row per such name: the lines carrying it and canonical_name, the
    bank name it equals after trimming, collapsing white space and lower
    casing (the first by code point when several do), or null when none
    does.  Null names are left out: they cannot be repaired.
    """
    names = lines.where(F.col("bank_name").isNotNull()).groupBy("bank_name").agg(F.count(F.lit(1)).alias("lines"))
    exact = banks.select(F.col("name").alias("bank_name")).where(F.col("bank_name").isNotNull()).distinct()
    loose = (
        banks.where(F.col("name").isNotNull())
        .groupBy(normalized_name(F.col("name")).alias("_key"))
        .agg(F.min("name").alias("canonical_name"))
    )
    unmatched = names.join(exact, "bank_name", "left_anti")
    return (
        unmatched.withColumn("_key", normalized_name(F.col("bank_name")))
        .join(loose, "_key", "left")
        .select("bank_name", "canonical_name", "lines")
    )


def card_issuer_mismatches(
    dedup_lines: DataFrame, cards: DataFrame, banks: DataFrame
) -> DataFrame:
    """Lines whose issuer name differs from the bank registered for their card.

    A card number is looked up in cards (the row with the smallest id when a
    number repeats) and its bank_id in banks.  One row per card number,
    message bank_name and registered_bank where the two names differ (a null
    on one side only counts as a difference): the deduplicated lines carrying
    them.  Card numbers without a card row, or whose card has no bank row,
    are left out.
    """
    card_bank = first_by(cards.where(F.col("card_number").isNotNull()), ["card_number"], ["id", "bank_id"])
    bank_name = first_by(banks, ["id"], ["name"]).select(F.col("id").alias("bank_id"), F.col("name").alias("registered_bank"))
    registered = card_bank.join(bank_name, "bank_id").select("card_number", "registered_bank", F.lit(True).alias("_known"))
    lines = dedup_lines.where(F.col("card_number").isNotNull()).select("card_number", "bank_name")
    joined = lookup_join(lines, registered, "card_number")
    return (
        joined.where(F.col("_known").isNotNull() & ~F.col("bank_name").eqNullSafe(F.col("registered_bank")))
        .groupBy("card_number", "bank_name", "registered_bank")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
