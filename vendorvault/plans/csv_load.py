"""Start from delivered CSV files: an initial folder with the vendor master, a daily folder with the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendorvault.plans import ingest, landing
from vendorvault.schema import RAW_COLUMNS, VENDOR_COLUMNS
from vendorvault.sources.csv_files import read_csv_lines
from vendorvault.sources.warehouse import Warehouse


def load_csv_folders(warehouse: Warehouse, initial_path: str, daily_path: str, manifest: DataFrame) -> DataFrame:
    """Load both folders into the bronze tables and refresh the cleansed tables from them.

    The initial files replace the snapshot; daily files not loaded before are added to
    the feed. Returns the cleansed rows of both, DELIVERY being ``initial`` or the feed day.
    Loading the same folders again changes nothing.
    """
    initial = landing.store_classified(landing.classify_lines(read_csv_lines(warehouse.spark, initial_path)))
    landing.quarantine_malformed(warehouse, initial)
    raw = landing.rows_from_lines(initial).select(
        F.col("file_name").alias("src_file"), F.col("line_no").alias("src_line"), *RAW_COLUMNS
    )
    snapshot = ingest.store_snapshot(warehouse, raw)
    landing.load_landed_lines(warehouse, read_csv_lines(warehouse.spark, daily_path), manifest)
    daily = ingest.daily_rows(warehouse)
    return snapshot.select(F.lit("initial").alias("DELIVERY"), *VENDOR_COLUMNS).unionByName(
        daily.select(F.date_format("FEED_DAY", "yyyy-MM-dd").alias("DELIVERY"), *VENDOR_COLUMNS)
    )
