"""The marts.

A row of the input is a basket line, not a payment: transaction_count counts
lines and average_receipt is the mean line price.  Totals are exact sums of
prices taken to 4 decimal places, rounded half up to 2.  Null keys form
their own groups.  Aggregations are partial before the shuffle, so a hot
merchant or card costs one row per input partition on the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paymart.functions.money import money_mean, money_total, to_money
from paymart.functions.text import CITY_PATTERN, extract_city, mask_card
from paymart.functions.timefns import utc_hour_start

TURNOVER_COLUMNS = (
    "bank_name",
    "bank_abbr",
    "mcc",
    "mcc_desc",
    "hour",
    "transaction_count",
    "total_amount",
    "average_receipt",
)
TOP_PRODUCTS_COLUMNS = ("city", "position", "transaction_count", "total_amount")
CARD_ACTIVITY_COLUMNS = (
    "bank_name",
    "pay_system",
    "masked_card",
    "transaction_count",
    "total_amount",
    "first_transaction",
    "last_transaction",
)
RUNNING_TOTAL_COLUMNS = (
    "bank_name",
    "payment_system",
    "card_number",
    "transaction_count",
    "total_amount",
    "last_transaction_amount",
    "first_transaction",
    "last_transaction",
)
WINDOW_ACTIVITY_COLUMNS = (
    "window",
    "bank_name",
    "payment_system",
    "card_number",
    "transaction_count",
    "total_amount",
    "last_transaction",
    "last_transaction_amount",
)


def _line_totals(lines: DataFrame, *keys: Column) -> DataFrame:
    """Unrounded totals of each group; such totals of different lines can be added up by `add_totals`."""
    return lines.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        money_total(F.col("price")).alias("_total"),
        F.count("price").alias("_priced"),
        F.min("transaction_timestamp").alias("first_transaction"),
        F.max("transaction_timestamp").alias("last_transaction"),
    )


TOTALS = ("transaction_count", "_total", "_priced", "first_transaction", "last_transaction")


def add_totals(totals: DataFrame) -> DataFrame:
    """Merge rows of equal groups, nulls being equal.  `_added` counts the lines that are new."""
    merge = {"first_transaction": F.min, "last_transaction": F.max}
    summed = (*TOTALS, "_added")
    return totals.groupBy(*[c for c in totals.columns if c not in summed]).agg(*[merge.get(c, F.sum)(c).alias(c) for c in summed])


def turnover_totals(enriched: DataFrame) -> DataFrame:
    return _line_totals(
        enriched,
        F.col("bank_name"),
        F.col("bank_abbreviation").alias("bank_abbr"),
        F.col("mcc"),
        F.col("mcc_description").alias("mcc_desc"),
        utc_hour_start(F.col("transaction_timestamp")).alias("hour"),
    )


def finish_turnover(totals: DataFrame) -> DataFrame:
    rows = totals.withColumn("total_amount", to_money(F.col("_total"))).withColumn("average_receipt", money_mean(F.col("_total"), F.col("_priced")))
    return rows.select(*TURNOVER_COLUMNS).orderBy(F.col("hour").asc_nulls_first(), F.col("bank_name").asc_nulls_first())


def turnover(enriched: DataFrame) -> DataFrame:
    """Hourly turnover by issuing bank and merchant category (the line's own code).

    Lines without an event time share a null hour.  Sorted by hour, then
    bank, ascending with nulls first.
    """
    return finish_turnover(turnover_totals(enriched))


def product_line_totals(lines: DataFrame, pattern: str = CITY_PATTERN) -> DataFrame:
    return _line_totals(lines, extract_city(F.col("address"), pattern).alias("city"), F.col("position"))


def _by_total(totals: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    return totals.withColumn("total_amount", to_money(F.col("_total"))).select(*columns).orderBy(F.col("total_amount").desc_nulls_last())


def finish_top_products(totals: DataFrame) -> DataFrame:
    return _by_total(totals, TOP_PRODUCTS_COLUMNS)


def product_totals(lines: DataFrame, pattern: str = CITY_PATTERN) -> DataFrame:
    """Line count and total per city of the line's address and product, every group, unsorted.

    A missing city marker gives the city '' and a null address a null city;
    they are different groups.
    """
    return (
        lines.groupBy(extract_city(F.col("address"), pattern).alias("city"), "position")
        .agg(F.count(F.lit(1)).alias("transaction_count"), money_total(F.col("price")).alias("_total"))
        .select("city", "position", "transaction_count", to_money(F.col("_total")).alias("total_amount"))
    )


def top_products(lines: DataFrame, pattern: str = CITY_PATTERN) -> DataFrame:
    """`product_totals` sorted by total, largest first, nulls last."""
    return product_totals(lines, pattern).orderBy(F.col("total_amount").desc_nulls_last())


def card_totals(enriched: DataFrame) -> DataFrame:
    return _line_totals(enriched, F.col("bank_name"), F.col("payment_system").alias("pay_system"), mask_card(F.col("card_number")).alias("masked_card"))


def finish_card_activity(totals: DataFrame) -> DataFrame:
    return _by_total(totals, CARD_ACTIVITY_COLUMNS)


def card_activity(enriched: DataFrame) -> DataFrame:
    """Line count, total, first and last payment time per masked card, bank and payment system.

    Cards that share a mask, bank and payment system merge; full card
    numbers never reach the output.  Sorted by total, largest first, nulls last.
    """
    return finish_card_activity(card_totals(enriched))


def running_totals_agg(lines: DataFrame) -> DataFrame:
    """Per full card number, bank and payment system, unrounded: shared by batch and stream."""
    return lines.groupBy("bank_name", "payment_system", "card_number").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        money_total(F.col("price")).alias("total_exact"),
        F.max("price").alias("last_transaction_amount"),
        F.min("transaction_timestamp").alias("first_transaction"),
        F.max("transaction_timestamp").alias("last_transaction"),
    )


def finish_running_totals(agg: DataFrame) -> DataFrame:
    return agg.withColumn("total_amount", to_money(F.col("total_exact"))).select(*RUNNING_TOTAL_COLUMNS)


def card_running_totals(lines: DataFrame) -> DataFrame:
    """Per full card: line count, total, largest line price, first and last time.

    last_transaction_amount is the largest price (the maximum, not the latest).
    """
    return finish_running_totals(running_totals_agg(lines))


def card_activity_by_minute(lines: DataFrame, watermark: str | None = None) -> DataFrame:
    """Per one-minute event-time window, bank, payment system and full card number.

    Works on a bounded table and on a stream; with `watermark` (such as
    "5 minutes") rows of closed windows are dropped and, in append mode, each
    window is emitted once after the watermark passes its end.
    last_transaction_amount is the price of the line with the latest event
    time, ties to the highest price, null lowest, so it does not depend on
    arrival order.  Lines without an event time are left out.
    """
    timed = lines.where(F.col("transaction_timestamp").isNotNull())
    if watermark:
        timed = timed.withWatermark("transaction_timestamp", watermark)
    # The latest line wins; among lines of that time a priced line beats an
    # unpriced one and the higher price wins.
    latest = F.struct(
        F.col("transaction_timestamp").alias("ts"),
        F.col("price").isNotNull().alias("priced"),
        F.coalesce(F.col("price"), F.lit(0.0)).alias("amount"),
        F.col("price").alias("price"),
    )
    return (
        timed.groupBy(
            F.window("transaction_timestamp", "1 minute").alias("window"),
            "bank_name",
            "payment_system",
            "card_number",
        )
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            money_total(F.col("price")).alias("_total"),
            F.max("transaction_timestamp").alias("last_transaction"),
            F.max(latest).alias("_latest"),
        )
        .select(
            "window",
            "bank_name",
            "payment_system",
            "card_number",
            "transaction_count",
            to_money(F.col("_total")).alias("total_amount"),
            "last_transaction",
            F.col("_latest.price").alias("last_transaction_amount"),
        )
    )


def card_activity_last_arrival(lines: DataFrame, watermark: str | None = None) -> DataFrame:
    """Per-minute card activity whose amount is that of the last line to arrive.

    This follows the order in which the stream processes lines, so it can
    differ between runs; `card_activity_by_minute` is the deterministic form.
    """
    timed = lines.where(F.col("transaction_timestamp").isNotNull())
    if watermark:
        timed = timed.withWatermark("transaction_timestamp", watermark)
    return (
        timed.groupBy(
            F.window("transaction_timestamp", "1 minute").alias("window"),
            "bank_name",
            "payment_system",
            "card_number",
        )
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            money_total(F.col("price")).alias("_total"),
            F.max("transaction_timestamp").alias("last_transaction"),
            F.last("price").alias("last_transaction_amount"),
        )
        .select(
            "window",
            "bank_name",
            "payment_system",
            "card_number",
            "transaction_count",
            to_money(F.col("_total")).alias("total_amount"),
            "last_transaction",
            "last_transaction_amount",
        )
    )


def flatten_window(df: DataFrame) -> DataFrame:
    """Replace the window struct by window_start and window_end columns."""
    rest = [c for c in df.columns if c != "window"]
    return df.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *rest
    )


def top_products_per_city(top: DataFrame, n: int = 10) -> DataFrame:
    """The n products with the largest total in each city.

    Ranked by total (nulls last), then line count, then product name by code
    point (nulls last); ranks run 1, 2, 3 without gaps.  Spark limits each
    city to n rows before the shuffle, so a city with many products costs no
    more than n rows per input partition.
    """
    order = Window.partitionBy("city").orderBy(
        F.col("total_amount").desc_nulls_last(),
        F.col("transaction_count").desc(),
        F.col("position").asc_nulls_last(),
    )
    return (
        top.withColumn("product_rank", F.row_number().over(order))
        .where(F.col("product_rank") <= n)
        .select("city", F.col("product_rank").cast("int"), "position", "transaction_count", "total_amount")
    )
