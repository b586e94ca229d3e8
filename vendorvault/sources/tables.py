"""Readers for the stored input tables, one Parquet folder or file per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Open table ``name`` stored under ``folder`` as ``name.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def vendor_master_raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "vendor_master_raw")


def vendor_feed_raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "vendor_feed_raw")


def landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landing_lines")


def feed_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_manifest")


def vendor_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "vendor_history")
