"""DuckDB statements of the deduplication, enrichment and mart rules.

They read views named line_items (the 14 line-item columns), banks,
organizations and mcc, and state each result the DataFrame operators
compute: tests run both and compare the rows.
"""

from __future__ import annotations

# Survivor order of a duplicated line: the other 12 columns, ascending, nulls last.
_LINE_ORDER = ", ".join(
    f"{c} ASC NULLS LAST"
    for c in (
        "transaction_timestamp",
        "card_number",
        "bank_name",
        "payment_system",
        "organization_id",
        "organization_name",
        "mcc",
        "address",
        "price",
        "category",
        "barcode",
        "type",
    )
)

DEDUP_LINE_ITEMS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id, position ORDER BY {_LINE_ORDER}) AS rn
  FROM line_items
) WHERE rn = 1
"""

ENRICH_TRANSACTIONS_SQL = f"""
WITH d AS ({DEDUP_LINE_ITEMS_SQL}),
b AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY id ASC NULLS LAST, abbreviation ASC NULLS LAST,
      inn ASC NULLS LAST, ogrn ASC NULLS LAST, bik ASC NULLS LAST, phone ASC NULLS LAST,
      date_open ASC NULLS LAST, head_office ASC NULLS LAST) AS rn
    FROM banks) WHERE rn = 1),
o AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY address ASC NULLS LAST, name_market ASC NULLS LAST,
      type_budget ASC NULLS LAST, mcc ASC NULLS LAST, date_open ASC NULLS LAST, date_close ASC NULLS LAST) AS rn
    FROM organizations) WHERE rn = 1),
m AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY mcc ORDER BY type_organization ASC NULLS LAST) AS rn
    FROM mcc) WHERE rn = 1)
SELECT d.bank_name, d.organization_id, d.transaction_id, d.transaction_timestamp, d.card_number,
       d.payment_system, d.organization_name, d.mcc, d.address, d.position, d.price, d.category,
       d.barcode, d.type,
       o.address AS organization_address_ref, o.name_market AS organization_name_ref,
       o.type_budget AS organization_type_budget, o.mcc AS organization_mcc,
       o.date_open AS organization_date_open, o.date_close AS organization_date_close,
       m.type_organization AS mcc_description,
       b.id AS bank_id, b.abbreviation AS bank_abbreviation, b.inn AS bank_inn, b.ogrn AS bank_ogrn,
       b.bik AS bank_bik, b.phone AS bank_phone, b.date_open AS bank_date_open, b.head_office AS bank_head_office,
       CAST(timezone('UTC', d.transaction_timestamp) AS DATE) AS transaction_date
FROM d
LEFT JOIN o ON o.id = d.organization_id
LEFT JOIN m ON m.mcc = d.mcc
LEFT JOIN b ON b.name = d.bank_name
"""

# Exact sum in units of 1e-4; half-up rounding to cents done in integers.
_UNITS = "CAST(round(CAST(price AS DECIMAL(18, 4)) * 10000) AS HUGEINT)"
_TOTAL = f"CAST(sum({_UNITS}) AS DECIMAL(38, 0)) / 10000"
_TOTAL_CENTS = f"round(CAST(sum({_UNITS}) AS DECIMAL(38, 4)) / 10000, 2)"
_MEAN = (
    f"CASE WHEN count(price) = 0 THEN NULL ELSE "
    f"sign(sum({_UNITS})) * ((2 * abs(sum({_UNITS})) + 100 * count(price)) // (200 * count(price))) / 100.0 END"
)

TURNOVER_SQL = f"""
SELECT bank_name, bank_abbreviation AS bank_abbr, mcc, mcc_description AS mcc_desc,
       date_trunc('hour', timezone('UTC', transaction_timestamp)) AS hour,
       count(*) AS transaction_count,
       CAST({_TOTAL_CENTS} AS DOUBLE) AS total_amount,
       CAST({_MEAN} AS DOUBLE) AS average_receipt
FROM enriched GROUP BY ALL
"""

TOP_PRODUCTS_SQL = rf"""
SELECT CASE WHEN address IS NULL THEN NULL ELSE coalesce(regexp_extract(address, 'г\.\s*([^,]*)', 1), '') END AS city,
       position, count(*) AS transaction_count, CAST({_TOTAL_CENTS} AS DOUBLE) AS total_amount
FROM enriched GROUP BY ALL
"""

_MASK = (
    "CASE WHEN card_number IS NULL THEN NULL WHEN length(card_number) >= 13 "
    "THEN substr(card_number, 1, 6) || '******' || right(card_number, 4) ELSE '******' END"
)

CARD_ACTIVITY_SQL = f"""
SELECT bank_name, payment_system AS pay_system, {_MASK} AS masked_card, count(*) AS transaction_count,
       CAST({_TOTAL_CENTS} AS DOUBLE) AS total_amount,
       min(transaction_timestamp) AS first_transaction, max(transaction_timestamp) AS last_transaction
FROM enriched GROUP BY ALL
"""

CARD_RUNNING_TOTALS_SQL = f"""
SELECT bank_name, payment_system, card_number, count(*) AS transaction_count,
       CAST({_TOTAL_CENTS} AS DOUBLE) AS total_amount, max(price) AS last_transaction_amount,
       min(transaction_timestamp) AS first_transaction, max(transaction_timestamp) AS last_transaction
FROM enriched GROUP BY ALL
"""

CARD_ACTIVITY_BY_MINUTE_SQL = f"""
SELECT time_bucket(INTERVAL 1 MINUTE, timezone('UTC', transaction_timestamp)) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, timezone('UTC', transaction_timestamp)) + INTERVAL 1 MINUTE AS window_end,
       bank_name, payment_system, card_number, count(*) AS transaction_count,
       CAST({_TOTAL_CENTS} AS DOUBLE) AS total_amount, max(transaction_timestamp) AS last_transaction,
       first(price ORDER BY transaction_timestamp DESC, price IS NULL, price DESC) AS last_transaction_amount
FROM line_items WHERE transaction_timestamp IS NOT NULL GROUP BY ALL
"""

MCC_MISMATCHES_SQL = """
SELECT organization_id, mcc AS message_mcc, organization_mcc AS registered_mcc, count(*) AS lines
FROM enriched
WHERE mcc IS NOT NULL AND organization_mcc IS NOT NULL AND mcc <> organization_mcc
GROUP BY ALL
"""

CLOSED_MERCHANT_PAYMENTS_SQL = f"""
SELECT organization_id, organization_date_close, count(*) AS lines, CAST({_TOTAL_CENTS} AS DOUBLE) AS total_amount
FROM enriched
WHERE organization_date_close IS NOT NULL AND transaction_date IS NOT NULL
  AND transaction_date > organization_date_close
GROUP BY ALL
"""

MASKED_CARD_COLLISIONS_SQL = f"""
SELECT bank_name, payment_system AS pay_system, {_MASK} AS masked_card,
       count(DISTINCT card_number) AS cards, count(*) AS lines
FROM enriched GROUP BY ALL HAVING count(DISTINCT card_number) >= 2
"""

DIMENSION_JOIN_MISSES_SQL = f"""
WITH d AS ({DEDUP_LINE_ITEMS_SQL})
SELECT 'banks' AS lookup, bank_name AS key_value, count(*) AS lines FROM d
WHERE bank_name IS NULL OR bank_name NOT IN (SELECT name FROM banks WHERE name IS NOT NULL) GROUP BY ALL
UNION ALL
SELECT 'organizations', organization_id, count(*) FROM d
WHERE organization_id IS NULL OR organization_id NOT IN (SELECT id FROM organizations) GROUP BY ALL
UNION ALL
SELECT 'mcc', CAST(mcc AS VARCHAR), count(*) FROM d
WHERE mcc IS NULL OR mcc NOT IN (SELECT mcc FROM mcc) GROUP BY ALL
"""

TOP_PRODUCTS_PER_CITY_SQL = f"""
WITH t AS ({TOP_PRODUCTS_SQL})
SELECT city, CAST(product_rank AS INTEGER) AS product_rank, position, transaction_count, total_amount FROM (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY total_amount DESC NULLS LAST,
         transaction_count DESC, position ASC NULLS LAST) AS product_rank
  FROM t) WHERE product_rank <= 10
"""

LINE_QUALITY_PROFILE_SQL = """
SELECT column_name, (SELECT count(*) FROM line_items) AS lines, null_lines FROM (
  SELECT * FROM (SELECT
    count(*) FILTER (WHERE transaction_id IS NULL) AS transaction_id,
    count(*) FILTER (WHERE transaction_timestamp IS NULL) AS transaction_timestamp,
    count(*) FILTER (WHERE card_number IS NULL) AS card_number,
    count(*) FILTER (WHERE bank_name IS NULL) AS bank_name,
    count(*) FILTER (WHERE payment_system IS NULL) AS payment_system,
    count(*) FILTER (WHERE organization_id IS NULL) AS organization_id,
    count(*) FILTER (WHERE organization_name IS NULL) AS organization_name,
    count(*) FILTER (WHERE mcc IS NULL) AS mcc,
    count(*) FILTER (WHERE address IS NULL) AS address,
    count(*) FILTER (WHERE position IS NULL) AS position,
    count(*) FILTER (WHERE price IS NULL) AS price,
    count(*) FILTER (WHERE category IS NULL) AS category,
    count(*) FILTER (WHERE barcode IS NULL) AS barcode,
    count(*) FILTER (WHERE type IS NULL) AS type
  FROM line_items) UNPIVOT (null_lines FOR column_name IN (COLUMNS(*))))
"""
