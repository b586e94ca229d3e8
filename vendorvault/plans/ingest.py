"""Bronze to silver: cleanse raw vendor rows and keep one row per vendor (and feed day).

The transforms here are pure ``DataFrame -> DataFrame`` functions. The ``ingest_*``
jobs around them also store the layers in a ``Warehouse`` when one is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorvault.functions.cleanse import cleanse_vendor_rows, read_int
from vendorvault.operators.dedup import latest_per_key
from vendorvault.schema import RAW_COLUMNS, VENDOR_COLUMNS
from vendorvault.sources import tables
from vendorvault.sources.warehouse import Warehouse

_FILE_DAY = r"_([0-9]{8})_"

# Of a vendor's rows for one feed day, the one greatest in these columns counts.
FEED_ORDER = ["loaded_at", "src_line", "feed_file"]


def cleanse_rows(raw: DataFrame, carry: list[str]) -> DataFrame:
    """Cleanse every raw row column by column, keeping the ``carry`` columns in front."""
    return cleanse_vendor_rows(raw, carry)


def invalid_snapshot_rows(raw: DataFrame) -> DataFrame:
    """Snapshot rows without a usable vendor id (the integer rule gives NULL)."""
    return raw.filter(read_int("vendor_id").isNull()).select("src_file", "src_line", "vendor_id")


def cleanse_snapshot(raw: DataFrame) -> DataFrame:
    """Cleansed initial snapshot: one row per VENDOR_ID, the latest line of the file.

    Rows whose id reads as NULL are rejected; of the rest, the row with the greatest
    ``src_line``, then the greatest ``src_file``, survives.
    """
    rows = cleanse_rows(raw, ["src_file", "src_line"]).filter(F.col("VENDOR_ID").isNotNull())
    survivors = latest_per_key(rows, ["VENDOR_ID"], ["src_line", "src_file"])
    return survivors.select(*VENDOR_COLUMNS)


def with_feed_day(feed_raw: DataFrame, manifest: DataFrame, file_col: str = "feed_file") -> DataFrame:
    """Attach FEED_DAY from the manifest entry of each row's file.

    A file missing from the manifest falls back to the date in its name.
    """
    days = manifest.select(F.col("file_name").alias("_mf_file"), F.col("feed_day").alias("_mf_day"))
    from_name = F.try_to_date(F.regexp_extract(F.col(file_col), _FILE_DAY, 1), "yyyyMMdd")
    joined = feed_raw.join(days, feed_raw[file_col] == days["_mf_file"], "left")
    return joined.withColumn("FEED_DAY", F.coalesce(F.col("_mf_day"), from_name)).drop("_mf_file", "_mf_day")


def cleanse_feed(feed_rows: DataFrame) -> DataFrame:
    """Cleansed daily rows: one row per (FEED_DAY, VENDOR_ID), with the columns that decided it.

    ``feed_rows`` carries FEED_DAY, the raw vendor columns and ``FEED_ORDER``; the row
    greatest in that order survives, so identical repeats count once.
    """
    rows = cleanse_rows(feed_rows, ["FEED_DAY", *FEED_ORDER]).filter(F.col("VENDOR_ID").isNotNull())
    survivors = latest_per_key(rows, ["FEED_DAY", "VENDOR_ID"], FEED_ORDER)
    return survivors.select("FEED_DAY", *VENDOR_COLUMNS, *FEED_ORDER)


def loaded_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every loaded bronze feed row with its FEED_DAY."""
    return with_feed_day(tables.vendor_feed_raw(spark, folder), tables.feed_manifest(spark, folder))


def cleansed_loaded_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed loaded feed: latest ``loaded_at``, then ``src_line``, then ``feed_file`` wins."""
    return cleanse_feed(loaded_feed_rows(spark, folder)).drop(*FEED_ORDER)


def cleansed_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return cleanse_snapshot(tables.vendor_master_raw(spark, folder))


def store_snapshot(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Store raw snapshot rows as bronze, their rejects apart and the cleansed snapshot as silver."""
    warehouse.write("bronze_vendor_snapshot", raw.select("src_file", "src_line", *RAW_COLUMNS))
    bronze = warehouse.read("bronze_vendor_snapshot")
    warehouse.write("quarantine_vendor_snapshot", invalid_snapshot_rows(bronze))
    warehouse.write("silver_vendor_snapshot", cleanse_snapshot(bronze))
    return warehouse.read("silver_vendor_snapshot")


def ingest_initial_snapshot(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Store the initial snapshot's bronze and silver tables.

    Without a warehouse the tables go to a new one under the checkpoint folder.
    """
    return store_snapshot(warehouse or Warehouse.scratch(spark), tables.vendor_master_raw(spark, folder))


def store_feed(warehouse: Warehouse, feed_rows: DataFrame) -> None:
    """Add raw feed rows to the bronze feed and bring the cleansed daily table up to date.

    Files that the bronze feed already holds are not added again. Only the feed days
    that occur in ``feed_rows`` are reduced anew, together with their stored rows, and
    written as a new load. Every step can be repeated, so a run that was cut off is
    made good by running it again.

    Files and feed days are few, so their lists go to every task and the rows stay where they are.
    The cleansed rows leave their reduction sorted by feed day, so a reader of some days skips the rest.
    """
    batch = feed_rows.select("FEED_DAY", *FEED_ORDER, *RAW_COLUMNS)
    if batch.isEmpty():
        return
    new = batch
    if warehouse.exists("bronze_vendor_feed"):
        held = warehouse.read("bronze_vendor_feed").select("feed_file").distinct()
        new = batch.join(F.broadcast(held), "feed_file", "left_anti").select(*batch.columns)
    warehouse.append("bronze_vendor_feed", new)
    rejected = batch.filter(read_int("vendor_id").isNull()).select("feed_file", "src_line", "FEED_DAY", "vendor_id")
    warehouse.append_missing("quarantine_vendor_feed", rejected, ["feed_file", "src_line"])
    daily = cleanse_feed(batch)
    if warehouse.exists("silver_vendor_daily"):
        days = [r["FEED_DAY"] for r in batch.select("FEED_DAY").distinct().collect()]
        same_day = F.col("FEED_DAY").isin([d for d in days if d is not None])
        if None in days:
            same_day = same_day | F.col("FEED_DAY").isNull()
        stored = warehouse.read_latest("silver_vendor_daily", "FEED_DAY").filter(same_day)
        daily = latest_per_key(stored.unionByName(daily), ["FEED_DAY", "VENDOR_ID"], FEED_ORDER)
    warehouse.append("silver_vendor_daily", daily)


def daily_rows(warehouse: Warehouse) -> DataFrame:
    """The cleansed daily table: one row per feed day and vendor."""
    return warehouse.read_latest("silver_vendor_daily", "FEED_DAY").select("FEED_DAY", *VENDOR_COLUMNS)


def ingest_daily_feed(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Store all loaded feed rows, cleansed by feed day, with rejected rows apart."""
    warehouse = warehouse or Warehouse.scratch(spark)
    store_feed(warehouse, loaded_feed_rows(spark, folder))
    return daily_rows(warehouse)
