"""The whole warehouse run: raw files to bronze, silver, history, star, gold and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorvault.functions.cleanse import read_int
from vendorvault.operators.scd2 import apply_feed
from vendorvault.plans import history as history_plan
from vendorvault.plans import ingest, landing, quality, star
from vendorvault.schema import RAW_COLUMNS, VENDOR_COLUMNS
from vendorvault.session import scratch_path
from vendorvault.sources import catalog, tables
from vendorvault.sources.warehouse import Warehouse


def all_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded bronze rows plus parsed landed rows, in one shape with FEED_DAY.

    A landed row takes its file's arrival time for ``loaded_at`` and its line
    number for ``src_line``.
    """
    loaded = ingest.loaded_feed_rows(spark, folder).select("FEED_DAY", *ingest.FEED_ORDER, *RAW_COLUMNS)
    landed = landing.as_feed_rows(landing.landed_rows_with_day(spark, folder))
    return loaded.unionByName(landed)


def rebuild_warehouse_from_scratch(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Rebuild every layer from the raw inputs and return the final history.

    Seeds the history from the cleansed snapshot, applies every loaded and landed
    feed day in order, then refreshes the star, the gold marts and the quality
    results. Numbering is deterministic, so a rerun over the same inputs writes
    the same tables.
    """
    wh = warehouse or Warehouse(spark, scratch_path(spark, "warehouse"))
    snapshot = ingest.ingest_initial_snapshot(spark, folder, wh)

    feed_rows = all_feed_rows(spark, folder)
    wh.write("bronze_vendor_feed", feed_rows)
    wh.write(
        "quarantine_landed_lines",
        landing.classify_lines(tables.landing_lines(spark, folder))
        .filter(F.col("_status") == "malformed")
        .select("file_name", "line_no", "line"),
    )
    bronze_feed = wh.read("bronze_vendor_feed")
    wh.write(
        "quarantine_vendor_feed",
        bronze_feed.filter(read_int("vendor_id").isNull()).select("feed_file", "src_line", "FEED_DAY", "vendor_id"),
    )
    wh.write("silver_vendor_daily", ingest.cleanse_feed(bronze_feed))
    daily = wh.read("silver_vendor_daily")

    wh.write("history", history_plan.seed(snapshot))
    seeded = wh.read("history")
    applied, events = apply_feed(seeded, daily, return_events=True)
    version = wh.write("history", applied)
    wh.write("apply_audit", history_plan.audit(daily, events).withColumn("history_version", F.lit(version)))
    final = wh.read("history")

    star_tables = star.store_star(wh, final)
    star.store_gold(wh, star_tables)
    quality.quality_suite(spark, folder, history=final, warehouse=wh)
    return final


# Published name of each table that a rebuild stores.
PUBLISHED = {
    "schema_bronze.vendors_source_data_bronze": "bronze_vendor_snapshot",
    "schema_bronze.vendors_stream_data_bronze": "bronze_vendor_feed",
    "schema_silver.vendors_raw_data": "silver_vendor_snapshot",
    "schema_silver.vendors_daily_ingest_data": "silver_vendor_daily",
    "schema_silver.vendor_daily_updated": "history",
    "schema_silver.dim_vendor": "dim_vendor",
    "schema_silver.dim_location": "dim_location",
    "schema_silver.dim_dates": "dim_contract_dates",
    "schema_silver.fact_vendor": "fact_vendor",
    "schema_gold.tbl_vendor_detail": "gold_vendor_detail",
    "schema_gold.tbl_vendor_summary": "gold_vendor_summary",
    "schema_gold.tbl_vendor_location_summary": "gold_location_summary",
}

# Columns of the tables that are published without the bookkeeping of the stored ones.
PUBLISHED_COLUMNS = {
    "schema_bronze.vendors_stream_data_bronze": ["feed_file", "src_line", "loaded_at", *RAW_COLUMNS],
    "schema_silver.vendors_daily_ingest_data": ["FEED_DAY", *VENDOR_COLUMNS],
}


def publish_warehouse_tables(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Rebuild the warehouse, publish its tables by schema and name, and list what each column holds.

    Afterwards anybody can query them, as in ``SELECT * FROM schema_gold.tbl_vendor_summary``. Publishing
    again replaces rows and columns. Every published table reads the files that the rebuild stored.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    rebuild_warehouse_from_scratch(spark, folder, warehouse)
    for name, stored in PUBLISHED.items():
        catalog.publish(warehouse, stored, name, PUBLISHED_COLUMNS.get(name))
    return catalog.column_counts(spark, PUBLISHED)
