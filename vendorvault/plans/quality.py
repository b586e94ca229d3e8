"""Data-quality checks on the raw snapshot, the cleansed layers and the history.

Each check returns its findings as a DataFrame. Checks over a table's columns
profile the data in one aggregate pass and then turn the single result row into
one row per column, so a wide table costs one scan, not one per column.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorvault.functions.cleanse import clean_phone, date_from_text, mixed_date_text, read_double, read_int
from vendorvault.plans.cleansing import name_standardization
from vendorvault.plans.ingest import cleanse_snapshot, cleansed_snapshot
from vendorvault.schema import OPEN_END, RAW_COLUMNS
from vendorvault.sources import tables
from vendorvault.sources.warehouse import Warehouse


def _stack(row_df: DataFrame, rows: list[list[str]], names: list[str]) -> DataFrame:
    """Turn one wide row into several rows: each entry of ``rows`` lists SQL expressions."""
    body = ", ".join(", ".join(r) for r in rows)
    return row_df.selectExpr(f"stack({len(rows)}, {body}) as ({', '.join(names)})")


def _sql_text(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _type_name(dtype) -> str:
    return dtype.simpleString()


def dq_row_count(spark: SparkSession, folder: str, history: DataFrame | None = None) -> DataFrame:
    h = history if history is not None else tables.vendor_history(spark, folder)
    return h.agg(F.count(F.lit(1)).alias("TOTAL_ROWS"))


def dq_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Raw vendor id texts on more than one snapshot line."""
    raw = tables.vendor_master_raw(spark, folder)
    return raw.groupBy("vendor_id").agg(F.count(F.lit(1)).alias("count")).filter(F.col("count") > 1).orderBy(
        F.col("vendor_id").asc_nulls_first()
    )


def dq_layer_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows, cleansed rows and rejected rows of the snapshot."""
    raw = tables.vendor_master_raw(spark, folder)
    silver = cleanse_snapshot(raw)
    bronze_side = raw.select(F.lit(0).alias("_side"), read_int("vendor_id").isNull().alias("_rejected"))
    silver_side = silver.select(F.lit(1).alias("_side"), F.lit(False).alias("_rejected"))
    both = bronze_side.unionByName(silver_side)
    return both.agg(
        F.count_if(F.col("_side") == 0).alias("bronze_count"),
        F.count_if(F.col("_side") == 1).alias("silver_count"),
        F.count_if((F.col("_side") == 0) & F.col("_rejected")).alias("rejected"),
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Position, name, type and non-NULL count of every column, in one scan."""
    fields = df.schema.fields
    counts = df.agg(*[F.count(F.col(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(fields)])
    rows = [
        [str(i + 1), _sql_text(f.name), _sql_text(_type_name(f.dataType)), f"c{i}"]
        for i, f in enumerate(fields)
    ]
    return _stack(counts, rows, ["ordinal_position", "column_name", "data_type", "non_null_count"]).select(
        F.col("ordinal_position").cast("int"), "column_name", "data_type", F.col("non_null_count").cast("bigint")
    )


def dq_column_profile(spark: SparkSession, folder: str, history: DataFrame | None = None) -> DataFrame:
    h = history if history is not None else tables.vendor_history(spark, folder)
    return column_profile(h)


def dq_column_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Raw columns matched to cleansed columns by name ignoring case, with non-NULL counts."""
    raw = tables.vendor_master_raw(spark, folder)
    bronze = column_profile(raw).select(
        F.col("column_name").alias("bronze_column"), F.col("non_null_count").alias("bronze_non_null")
    )
    silver = column_profile(cleanse_snapshot(raw)).select(
        F.col("column_name").alias("silver_column"), F.col("non_null_count").alias("silver_non_null")
    )
    matched = bronze.join(silver, F.lower("bronze_column") == F.lower("silver_column"), "inner")
    return matched.select(
        "bronze_column",
        "silver_column",
        F.when(F.col("silver_column") == F.upper("silver_column"), F.lit("UPPERCASE_OK"))
        .otherwise(F.lit("NOT_UPPERCASE"))
        .alias("validation_result"),
        "bronze_non_null",
        "silver_non_null",
    )


def dq_null_keys(spark: SparkSession, folder: str, history: DataFrame | None = None) -> DataFrame:
    h = history if history is not None else tables.vendor_history(spark, folder)
    out = h.agg(F.count(F.lit(1)).alias("total_records"), F.count("VENDOR_ID").alias("non_null_vendor_ids"))
    return out.withColumn("null_count", F.col("total_records") - F.col("non_null_vendor_ids"))


def dq_incremental_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed snapshot vendors against current history rows."""
    snap = cleansed_snapshot(spark, folder).select(F.lit(0).alias("_side"))
    cur = tables.vendor_history(spark, folder).filter(F.col("IS_CURRENT") == 1).select(F.lit(1).alias("_side"))
    out = snap.unionByName(cur).agg(
        F.count_if(F.col("_side") == 0).alias("initial_count"), F.count_if(F.col("_side") == 1).alias("current_count")
    )
    return out.withColumn("difference", F.col("current_count") - F.col("initial_count"))


def single_current_violations(h: DataFrame) -> DataFrame:
    return (
        h.filter(F.col("VENDOR_ID").isNotNull())
        .groupBy("VENDOR_ID")
        .agg(F.count_if(F.col("IS_CURRENT") == 1).alias("current_rows"))
        .filter(F.col("current_rows") != 1)
    )


def dq_single_current(spark: SparkSession, folder: str, history: DataFrame | None = None) -> DataFrame:
    """Vendors with no current version or more than one."""
    h = history if history is not None else tables.vendor_history(spark, folder)
    return single_current_violations(h)


def dq_unclosed_history(spark: SparkSession, folder: str, history: DataFrame | None = None) -> DataFrame:
    """Expired versions still carrying the open end date."""
    h = history if history is not None else tables.vendor_history(spark, folder)
    return h.filter((F.col("IS_CURRENT") == 0) & (F.col("END_DATE") == F.lit(OPEN_END))).select(
        "VENDOR_SK", "VENDOR_ID", "CITY", "END_DATE"
    )


def dq_name_standardization(spark: SparkSession, folder: str) -> DataFrame:
    """Raw names not yet in upper case, beside their standardised form."""
    return name_standardization(spark, folder)


def dq_date_types(spark: SparkSession, folder: str, history: DataFrame | None = None) -> DataFrame:
    """Stored type, population and range of the four date columns."""
    h = history if history is not None else tables.vendor_history(spark, folder)
    cols = ["CONTRACT_START", "CONTRACT_END", "START_DATE", "END_DATE"]
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.count(c).alias(f"n{i}"), F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
    row = h.agg(*aggs)
    rows = [
        [_sql_text(c), _sql_text(_type_name(h.schema[c].dataType)), f"n{i}", f"lo{i}", f"hi{i}"]
        for i, c in enumerate(cols)
    ]
    return _stack(row, rows, ["column_name", "data_type", "non_null_count", "min_value", "max_value"])


def dq_contract_validity(spark: SparkSession, folder: str, history: DataFrame | None = None) -> DataFrame:
    """Contract length in days and whether the end comes strictly after the start."""
    h = history if history is not None else tables.vendor_history(spark, folder)
    both = h.filter(F.col("CONTRACT_START").isNotNull() & F.col("CONTRACT_END").isNotNull())
    return both.select(
        "VENDOR_SK",
        "VENDOR_ID",
        "CONTRACT_START",
        "CONTRACT_END",
        F.datediff("CONTRACT_END", "CONTRACT_START").alias("contract_days"),
        F.when(F.col("CONTRACT_END") > F.col("CONTRACT_START"), F.lit("Valid")).otherwise(F.lit("Invalid")).alias(
            "validity_check"
        ),
    )


# Cleansed target type of each raw column and the rule that produces it.
_TARGETS = {
    "vendor_id": ("int", read_int),
    "total_orders": ("int", read_int),
    "projected_amount": ("double", read_double),
    "rating": ("double", read_double),
    "contract_start": ("date", lambda c: date_from_text(f"_text_{c}")),
    "contract_end": ("date", lambda c: date_from_text(f"_text_{c}")),
    "phone": ("string", clean_phone),
}


def dq_type_conformance(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw column, values present in the raw text that cleansing would lose."""
    raw = tables.vendor_master_raw(spark, folder)
    raw = raw.withColumns({f"_text_{c}": mixed_date_text(c) for c in ["contract_start", "contract_end"]})
    aggs = []
    for i, c in enumerate(RAW_COLUMNS):
        rule = _TARGETS.get(c)
        if rule is None:
            aggs.append(F.lit(0).cast("bigint").alias(f"f{i}"))
        else:
            aggs.append(F.count_if(F.col(c).isNotNull() & rule[1](c).isNull()).alias(f"f{i}"))
    row = raw.agg(*aggs)
    rows = [
        [
            _sql_text(c),
            _sql_text(_type_name(raw.schema[c].dataType)),
            _sql_text(_TARGETS.get(c, ("string",))[0]),
            f"f{i}",
        ]
        for i, c in enumerate(RAW_COLUMNS)
    ]
    return _stack(row, rows, ["column_name", "source_type", "target_type", "failed_casts"])


def quality_checks(h: DataFrame) -> DataFrame:
    """The history checks in one job: failing items and pass flag per check."""
    dup_sk = h.groupBy("VENDOR_SK").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    row_checks = h.agg(
        F.count_if(F.col("VENDOR_ID").isNull()).alias("null_vendor_id"),
        F.count_if((F.col("IS_CURRENT") == 0) & (F.col("END_DATE") == F.lit(OPEN_END))).alias("unclosed_history"),
        F.count_if(
            F.col("CONTRACT_START").isNotNull()
            & F.col("CONTRACT_END").isNotNull()
            & (F.col("CONTRACT_END") <= F.col("CONTRACT_START"))
        ).alias("invalid_contract"),
        F.count_if(F.col("END_DATE") < F.col("START_DATE")).alias("empty_interval"),
    )
    keyed = (
        dup_sk.select(F.lit("duplicate_sk").alias("check_name"))
        .unionByName(single_current_violations(h).select(F.lit("single_current").alias("check_name")))
        .groupBy("check_name")
        .agg(F.count(F.lit(1)).alias("failing"))
    )
    names = ["null_vendor_id", "unclosed_history", "invalid_contract", "empty_interval"]
    stacked = _stack(row_checks, [[_sql_text(n), n] for n in names], ["check_name", "failing"])
    all_names = ["duplicate_sk", "null_vendor_id", "single_current", "unclosed_history", "invalid_contract", "empty_interval"]
    spark = h.sparkSession
    catalog = spark.range(len(all_names)).select(
        F.element_at(F.array(*[F.lit(n) for n in all_names]), (F.col("id") + 1).cast("int")).alias("check_name")
    )
    found = stacked.unionByName(keyed)
    out = catalog.join(found, "check_name", "left").select(
        "check_name", F.coalesce(F.col("failing"), F.lit(0)).cast("bigint").alias("failing")
    )
    return out.withColumn("passed", F.col("failing") == 0)


# Plain SQL (DuckDB dialect) stating what each query returns, for the checks.
DQ_ROW_COUNT_SQL = "SELECT COUNT(*) AS TOTAL_ROWS FROM vendor_history"

DQ_DUPLICATE_KEYS_SQL = """
SELECT vendor_id, COUNT(*) AS count FROM vendor_master_raw GROUP BY vendor_id HAVING COUNT(*) > 1
ORDER BY vendor_id NULLS FIRST
"""

DQ_NULL_KEYS_SQL = """
SELECT COUNT(*) AS total_records, COUNT(VENDOR_ID) AS non_null_vendor_ids, COUNT(*) - COUNT(VENDOR_ID) AS null_count
FROM vendor_history
"""

DQ_SINGLE_CURRENT_SQL = """
SELECT VENDOR_ID, COUNT(*) FILTER (WHERE IS_CURRENT = 1) AS current_rows FROM vendor_history
WHERE VENDOR_ID IS NOT NULL GROUP BY VENDOR_ID HAVING COUNT(*) FILTER (WHERE IS_CURRENT = 1) <> 1
"""

DQ_UNCLOSED_HISTORY_SQL = """
SELECT VENDOR_SK, VENDOR_ID, CITY, END_DATE FROM vendor_history
WHERE IS_CURRENT = 0 AND END_DATE = DATE '9999-12-31'
"""

DQ_CONTRACT_VALIDITY_SQL = """
SELECT VENDOR_SK, VENDOR_ID, CONTRACT_START, CONTRACT_END, CAST(CONTRACT_END - CONTRACT_START AS INTEGER) AS contract_days,
       CASE WHEN CONTRACT_END > CONTRACT_START THEN 'Valid' ELSE 'Invalid' END AS validity_check
FROM vendor_history WHERE CONTRACT_START IS NOT NULL AND CONTRACT_END IS NOT NULL
"""

QUALITY_SUITE_SQL = """
WITH c AS (
  SELECT 'duplicate_sk' AS check_name,
         (SELECT COUNT(*) FROM (SELECT VENDOR_SK FROM vendor_history GROUP BY VENDOR_SK HAVING COUNT(*) > 1)) AS failing
  UNION ALL SELECT 'null_vendor_id', (SELECT COUNT(*) FROM vendor_history WHERE VENDOR_ID IS NULL)
  UNION ALL SELECT 'single_current', (SELECT COUNT(*) FROM (SELECT VENDOR_ID FROM vendor_history
         WHERE VENDOR_ID IS NOT NULL GROUP BY VENDOR_ID HAVING COUNT(*) FILTER (WHERE IS_CURRENT = 1) <> 1))
  UNION ALL SELECT 'unclosed_history', (SELECT COUNT(*) FROM vendor_history
         WHERE IS_CURRENT = 0 AND END_DATE = DATE '9999-12-31')
  UNION ALL SELECT 'invalid_contract', (SELECT COUNT(*) FROM vendor_history
         WHERE CONTRACT_START IS NOT NULL AND CONTRACT_END IS NOT NULL AND CONTRACT_END <= CONTRACT_START)
  UNION ALL SELECT 'empty_interval', (SELECT COUNT(*) FROM vendor_history WHERE END_DATE < START_DATE))
SELECT check_name, CAST(failing AS BIGINT) AS failing, failing = 0 AS passed FROM c
"""


def quality_suite(
    spark: SparkSession,
    folder: str,
    history: DataFrame | None = None,
    run_date: dt.date | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Run the history checks and store the results with the run date."""
    h = history if history is not None else tables.vendor_history(spark, folder)
    warehouse = warehouse or Warehouse.scratch(spark)
    stamp = run_date or dt.date.today()
    warehouse.write("quality_results", quality_checks(h).withColumn("run_date", F.lit(stamp)))
    return warehouse.read("quality_results").drop("run_date")
