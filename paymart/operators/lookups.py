"""Lookup tables: conformed column names and one row per join key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.functions.ordering import first_by

BANK_SOURCE = ("id", "name", "abbreviation", "inn", "ogrn", "bik", "phone", "date_open", "head_office")
ORGANIZATION_SOURCE = ("id", "address", "name_market", "type_budget", "mcc", "date_open", "date_close")
ORGANIZATION_NAMES = {
    "id": "organization_id",
    "address": "organization_address_ref",
    "name_market": "organization_name_ref",
    "type_budget": "organization_type_budget",
    "mcc": "organization_mcc",
    "date_open": "organization_date_open",
    "date_close": "organization_date_close",
}


def conform_banks(banks: DataFrame) -> DataFrame:
    """Bank columns with a bank_ prefix, values unchanged."""
    return banks.select(*[F.col(c).alias(f"bank_{c}") for c in BANK_SOURCE])


def conform_organizations(organizations: DataFrame) -> DataFrame:
    """Merchant columns under their enriched names, values unchanged."""
    return organizations.select(*[F.col(c).alias(ORGANIZATION_NAMES[c]) for c in ORGANIZATION_SOURCE])


def conform_mcc(mcc: DataFrame) -> DataFrame:
    """type_organization renamed mcc_description."""
    return mcc.select("mcc", F.col("type_organization").alias("mcc_description"))


def one_per_key(table: DataFrame, key: str, columns) -> DataFrame:
    """One row per key: the first when sorted by the other columns in order, nulls last.

    Lookups can repeat a key with different attributes; reducing them first
    keeps a left join from multiplying fact rows.
    """
    others = [c for c in columns if c != key]
    return first_by(table, [key], others).select(*columns)


def banks_by_name(banks: DataFrame) -> DataFrame:
    return conform_banks(one_per_key(banks, "name", BANK_SOURCE))


def organizations_by_id(organizations: DataFrame) -> DataFrame:
    return conform_organizations(one_per_key(organizations, "id", ORGANIZATION_SOURCE))


def mcc_by_code(mcc: DataFrame) -> DataFrame:
    return conform_mcc(one_per_key(mcc, "mcc", ("mcc", "type_organization")))
