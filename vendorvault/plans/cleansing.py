"""Row-level views of each cleansing rule over the raw snapshot.

Each view shows a raw value beside its cleansed form, one row per raw row, so a
data steward can see what a rule does before it runs in the ingest job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorvault.functions.cleanse import (
    cast_iso_date,
    clean_phone,
    normalize_email,
    phone_digits,
    read_double,
    read_int,
    repair_email,
    upper_name,
    with_mixed_dates,
)
from vendorvault.operators.dedup import latest_per_key
from vendorvault.plans.ingest import invalid_snapshot_rows
from vendorvault.sources import tables

_KEY = ["src_file", "src_line"]


def clean_phone_numbers(spark: SparkSession, folder: str) -> DataFrame:
    raw = tables.vendor_master_raw(spark, folder)
    return raw.select(*_KEY, "phone", clean_phone("phone").alias("cleaned_phone"))


def repair_emails(spark: SparkSession, folder: str) -> DataFrame:
    raw = tables.vendor_master_raw(spark, folder)
    return raw.select(*_KEY, "contact_email", repair_email("contact_email").alias("cleaned_email"))


def uppercase_vendor_names(spark: SparkSession, folder: str) -> DataFrame:
    raw = tables.vendor_master_raw(spark, folder)
    return raw.select(*_KEY, "vendor_name", upper_name("vendor_name").alias("upper_name"))


def normalize_contract_dates(spark: SparkSession, folder: str) -> DataFrame:
    raw = tables.vendor_master_raw(spark, folder).select(*_KEY, "contract_start", "contract_end")
    return with_mixed_dates(raw, {"start_date": "contract_start", "end_date": "contract_end"})


def cast_contract_dates(spark: SparkSession, folder: str) -> DataFrame:
    raw = tables.vendor_master_raw(spark, folder)
    return raw.select(
        *_KEY,
        "contract_start",
        "contract_end",
        cast_iso_date("contract_start").alias("start_date"),
        cast_iso_date("contract_end").alias("end_date"),
    )


def cast_vendor_columns(spark: SparkSession, folder: str) -> DataFrame:
    raw = tables.vendor_master_raw(spark, folder)
    return raw.select(
        *_KEY,
        read_int("vendor_id").alias("VENDOR_ID"),
        read_int("total_orders").alias("TOTAL_ORDERS"),
        read_double("projected_amount").alias("PROJECTED_AMOUNT"),
        read_double("rating").alias("RATING"),
    )


def quarantine_invalid_vendors(spark: SparkSession, folder: str) -> DataFrame:
    return invalid_snapshot_rows(tables.vendor_master_raw(spark, folder))


def phone_digits_only(spark: SparkSession, folder: str) -> DataFrame:
    raw = tables.vendor_master_raw(spark, folder)
    return raw.filter(F.col("phone").isNotNull()).select(
        *_KEY, "vendor_id", F.col("phone").alias("original_phone"), phone_digits("phone").alias("cleaned_phone")
    )


def normalize_emails(spark: SparkSession, folder: str) -> DataFrame:
    raw = tables.vendor_master_raw(spark, folder)
    return raw.select(
        *_KEY,
        "vendor_id",
        F.col("contact_email").alias("original_email"),
        normalize_email("contact_email").alias("cleaned_email"),
    )


def dedup_vendor_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The surviving snapshot line per vendor key; NULL keys form one group."""
    raw = tables.vendor_master_raw(spark, folder)
    keyed = raw.select(read_int("vendor_id").alias("vendor_key"), *_KEY)
    return latest_per_key(keyed, ["vendor_key"], ["src_line", "src_file"])


def name_standardization(spark: SparkSession, folder: str) -> DataFrame:
    """Raw names that differ from their upper-case form, beside that form."""
    raw = tables.vendor_master_raw(spark, folder)
    upper = upper_name("vendor_name")
    return raw.filter(F.col("vendor_name").isNotNull() & (F.col("vendor_name") != upper)).select(
        *_KEY, "vendor_id", F.col("vendor_name").alias("original_name"), upper.alias("standardized_name")
    )


# Plain SQL (DuckDB dialect) stating what each query returns, for the cleansing rules, written from their definitions.
def int_rule_sql(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim({c}) AS INTEGER) END)"


def decimal_rule_sql(c: str) -> str:
    pattern = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"
    return f"(CASE WHEN regexp_full_match({c}, {pattern}) THEN TRY_CAST(trim({c}) AS DOUBLE) END)"


def _iso(y: str, m: str, d: str) -> str:
    return (
        f"(CASE WHEN length({y}) = 4 AND {y} <> '0000' AND length({m}) BETWEEN 1 AND 2 AND length({d}) BETWEEN 1 AND 2 "
        f"THEN TRY_CAST({y} || '-' || lpad({m}, 2, '0') || '-' || lpad({d}, 2, '0') AS DATE) END)"
    )


def date_rule_sql(c: str) -> str:
    s = f"replace(regexp_replace({c}, '[^0-9/-]', '', 'g'), '-', '/')"
    a, b, d = (f"split_part({s}, '/', {i})" for i in (1, 2, 3))
    return (
        f"(CASE WHEN regexp_full_match({s}, '[0-9]+/[0-9]+/[0-9]+') THEN "
        f"COALESCE({_iso(a, b, d)}, {_iso(d, a, b)}, {_iso(d, b, a)}) END)"
    )


def iso_cast_sql(c: str) -> str:
    t = f"replace(trim({c}), '/', '-')"
    ex = "'^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})'"
    parts = [f"regexp_extract({t}, {ex}, {i})" for i in (1, 2, 3)]
    return (
        f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}([ T][\\s\\S]*)?') "
        f"THEN {_iso(*parts)} END)"
    )


CLEAN_PHONE_NUMBERS_SQL = """
SELECT src_file, src_line, phone,
       CASE WHEN regexp_full_match(trim(phone), '[0-9]{10,}') THEN trim(phone) END AS cleaned_phone
FROM vendor_master_raw
"""

REPAIR_EMAILS_SQL = """
SELECT src_file, src_line, contact_email, replace(contact_email, '[at]', '@') AS cleaned_email FROM vendor_master_raw
"""

PHONE_DIGITS_ONLY_SQL = """
SELECT src_file, src_line, vendor_id, phone AS original_phone, regexp_replace(phone, '[^0-9]', '', 'g') AS cleaned_phone
FROM vendor_master_raw WHERE phone IS NOT NULL
"""

CAST_VENDOR_COLUMNS_SQL = f"""
SELECT src_file, src_line, {int_rule_sql("vendor_id")} AS VENDOR_ID, {int_rule_sql("total_orders")} AS TOTAL_ORDERS,
       {decimal_rule_sql("projected_amount")} AS PROJECTED_AMOUNT, {decimal_rule_sql("rating")} AS RATING
FROM vendor_master_raw
"""

QUARANTINE_INVALID_VENDORS_SQL = f"""
SELECT src_file, src_line, vendor_id FROM vendor_master_raw WHERE {int_rule_sql("vendor_id")} IS NULL
"""

NORMALIZE_CONTRACT_DATES_SQL = f"""
SELECT src_file, src_line, contract_start, contract_end,
       {date_rule_sql("contract_start")} AS start_date, {date_rule_sql("contract_end")} AS end_date
FROM vendor_master_raw
"""

CAST_CONTRACT_DATES_SQL = f"""
SELECT src_file, src_line, contract_start, contract_end,
       {iso_cast_sql("contract_start")} AS start_date, {iso_cast_sql("contract_end")} AS end_date
FROM vendor_master_raw
"""

DEDUP_VENDOR_ROWS_SQL = f"""
SELECT vendor_key, src_file, src_line FROM (
  SELECT {int_rule_sql("vendor_id")} AS vendor_key, src_file, src_line,
         ROW_NUMBER() OVER (PARTITION BY {int_rule_sql("vendor_id")} ORDER BY src_line DESC, src_file DESC) AS rn
  FROM vendor_master_raw) WHERE rn = 1
"""
