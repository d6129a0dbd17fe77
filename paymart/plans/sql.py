"""Reference SQL (DuckDB dialect) for reports with a plain relational statement."""

from __future__ import annotations

# Conformed lookups: renamed columns, values and repeats unchanged.
CONFORM_BANKS_SQL = """
SELECT id AS bank_id, name AS bank_name, abbreviation AS bank_abbreviation, inn AS bank_inn,
       ogrn AS bank_ogrn, bik AS bank_bik, phone AS bank_phone, date_open AS bank_date_open,
       head_office AS bank_head_office
FROM banks
"""

CONFORM_ORGANIZATIONS_SQL = """
SELECT id AS organization_id, address AS organization_address_ref, name_market AS organization_name_ref,
       type_budget AS organization_type_budget, mcc AS organization_mcc, date_open AS organization_date_open,
       date_close AS organization_date_close
FROM organizations
"""

CONFORM_MCC_SQL = "SELECT mcc, type_organization AS mcc_description FROM mcc"

# City after the first Cyrillic city marker, up to the next comma.
EXTRACT_CITY_SQL = r"""
SELECT id, address,
       CASE WHEN address IS NULL THEN NULL
            ELSE coalesce(regexp_extract(address, 'г\.\s*([^,]*)', 1), '') END AS city
FROM organizations
"""

# Broker envelope decoded; record time renamed.
DECODE_ENVELOPE_SQL = """
SELECT decode(key) AS key, decode(value) AS value, topic, "partition", "offset", "timestamp" AS kafka_timestamp
FROM payment_records
"""

INGEST_PARTITION_COLUMNS_SQL = """
SELECT topic, "partition", "offset", "timestamp" AS kafka_timestamp,
       CAST(timezone('UTC', "timestamp") AS DATE) AS kafka_date,
       CAST(hour(timezone('UTC', "timestamp")) AS INTEGER) AS kafka_hour
FROM payment_records
"""

LANDING_HOURLY_COUNTS_SQL = """
SELECT topic, CAST(timezone('UTC', "timestamp") AS DATE) AS kafka_date,
       CAST(hour(timezone('UTC', "timestamp")) AS INTEGER) AS kafka_hour,
       count(*) AS records, count(*) FILTER (WHERE value IS NULL) AS null_values
FROM payment_records
WHERE topic IN ('kama_topic', 'oka_topic', 'lena_topic', 'don_topic', 'ural_topic')
GROUP BY ALL
"""

KAFKA_BATCH_SCAN_SQL = """
SELECT decode(value) AS value FROM payment_records
WHERE topic IN ('kama_topic', 'oka_topic', 'lena_topic', 'don_topic', 'ural_topic')
"""

# Lookup snapshots and relational reads return the source rows unchanged.
ORGANIZATIONS_SQL = "SELECT * FROM organizations"
BANKS_SQL = "SELECT * FROM banks"

SNAPSHOT_COUNTS_SQL = """
SELECT 'banks' AS table_name, count(*) AS row_count FROM banks
UNION ALL SELECT 'cards', count(*) FROM cards
UNION ALL SELECT 'mcc', count(*) FROM mcc
UNION ALL SELECT 'organizations', count(*) FROM organizations
UNION ALL SELECT 'peoples', count(*) FROM peoples
"""

# Landed raw zone: decoded records of the five payment topics with ingest date and hour.
LANDED_SQL = """
SELECT decode(key) AS key, decode(value) AS value, topic, "partition", "offset", "timestamp" AS kafka_timestamp,
       CAST(timezone('UTC', "timestamp") AS DATE) AS kafka_date,
       CAST(hour(timezone('UTC', "timestamp")) AS INTEGER) AS kafka_hour
FROM payment_records
WHERE topic IN ('kama_topic', 'oka_topic', 'lena_topic', 'don_topic', 'ural_topic')
"""

LANDED_DAY_SQL = f"SELECT * FROM ({LANDED_SQL}) WHERE kafka_date = DATE '2026-03-04'"

STREAM_TOPICS_SQL = """
SELECT decode(key) AS key, decode(value) AS value, topic, "partition", "offset", "timestamp" AS kafka_timestamp
FROM payment_records
WHERE topic IN ('kama_topic', 'oka_topic', 'lena_topic', 'don_topic', 'ural_topic')
"""

STREAM_PATTERN_SQL = "SELECT decode(value) AS value FROM payment_records WHERE regexp_full_match(topic, '.*_topic')"

ORACLE_SQL = {
    "conform_banks": CONFORM_BANKS_SQL,
    "conform_organizations": CONFORM_ORGANIZATIONS_SQL,
    "conform_mcc": CONFORM_MCC_SQL,
    "extract_city": EXTRACT_CITY_SQL,
    "decode_envelope": DECODE_ENVELOPE_SQL,
    "ingest_partition_columns": INGEST_PARTITION_COLUMNS_SQL,
    "landing_hourly_counts": LANDING_HOURLY_COUNTS_SQL,
    "job_land_stream": LANDED_SQL,
    "job_land_stream_restart": LANDED_SQL,
    "raw_zone_scan": LANDED_SQL,
    "raw_landing_sink": LANDED_SQL,
    "ingest_day_filter": LANDED_DAY_SQL,
    "kafka_stream_topics": STREAM_TOPICS_SQL,
    "kafka_stream_pattern": STREAM_PATTERN_SQL,
}
