"""Deduplication and star enrichment of line items.

Lines are deduplicated before any join, so the shuffle carries the 14 line
columns instead of the enriched 30.  Each lookup is reduced to one row per
key, then left-joined: a null or unmatched key keeps the line with null
attributes, and the line's own address, merchant name and category code are
never replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.functions.ordering import first_by
from paymart.operators.lookups import banks_by_name, mcc_by_code, organizations_by_id
from paymart.operators.messages import add_event_date
from paymart.schemas import ENRICHED_COLUMNS, LINE_ITEM_COLUMNS, LINE_KEY, LINE_SURVIVOR_ORDER


def dedup_line_items(lines: DataFrame) -> DataFrame:
    """One line per (transaction_id, position), nulls equal.

    The survivor is the first line when the group is sorted by the other 12
    columns in line-item order, ascending, nulls last.  A redelivered message
    therefore counts once, and so does a product bought twice in one basket.
    """
    return first_by(lines, LINE_KEY, LINE_SURVIVOR_ORDER).select(*LINE_ITEM_COLUMNS)


def lookup_join(facts: DataFrame, lookup: DataFrame, on: str) -> DataFrame:
    """Left join on one key.

    Spark broadcasts a small lookup by itself; for a large one its adaptive
    execution splits the partitions of hot keys, null keys included.
    """
    return facts.join(lookup.withColumn(on, F.col(on).cast(facts.schema[on].dataType)), on=on, how="left")


def join_organizations(lines: DataFrame, organizations: DataFrame) -> DataFrame:
    """Merchant attributes by exact merchant id; opening and closing dates play no part."""
    return lookup_join(lines, organizations_by_id(organizations), "organization_id")


def join_mcc(lines: DataFrame, mcc: DataFrame) -> DataFrame:
    """Category description by the line's own category code."""
    return lookup_join(lines, mcc_by_code(mcc), "mcc")


def join_banks(lines: DataFrame, banks: DataFrame) -> DataFrame:
    """Issuing-bank attributes by exact bank name (case and spaces matter)."""
    return lookup_join(lines, banks_by_name(banks), "bank_name")


def enrich_lines(
    dedup_lines: DataFrame,
    banks: DataFrame,
    organizations: DataFrame,
    mcc: DataFrame,
) -> DataFrame:
    """Attach merchant, category and bank attributes and the event date to deduplicated lines."""
    joined = join_organizations(dedup_lines, organizations)
    joined = join_mcc(joined, mcc)
    joined = join_banks(joined, banks)
    return add_event_date(joined).select(*ENRICHED_COLUMNS)


def enrich_transactions(
    lines: DataFrame,
    banks: DataFrame,
    organizations: DataFrame,
    mcc: DataFrame,
) -> DataFrame:
    """Star enrichment of raw line items: deduplicate, then join the three lookups.

    The row count equals the deduplicated line count.  cards and peoples play
    no part: no column of a message refers to them.
    """
    return enrich_lines(dedup_line_items(lines), banks, organizations, mcc)
