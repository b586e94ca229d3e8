"""Vendor CSV files read straight from a folder, a file or a glob.

The raw layer keeps every value as sent, so by default each of the 13 vendor
columns is read as text. Spark's CSV reader matches columns by position; with
``enforceSchema`` off it checks each file's header against the expected names
and fails on a file whose header drifts, instead of silently shifting values
into the wrong column. Such files are parsed by header name from their stored
lines (``vendorvault.plans.landing``). Quotes inside a quoted field are doubled,
as in RFC 4180; an empty field reads as NULL whether or not it is quoted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendorvault.schema import RAW_COLUMNS, RAW_SCHEMA
from vendorvault.session import scratch_path


def read_vendor_csv(spark: SparkSession, path: str) -> DataFrame:
    """Vendor rows of every CSV file under ``path``, all values as text, with their file name."""
    df = (
        spark.read.option("header", True)
        .option("enforceSchema", False)
        .option("mode", "PERMISSIVE")
        .option("escape", '"')
        .schema(RAW_SCHEMA)
        .csv(path)
    )
    return df.select(F.col("_metadata.file_name").alias("feed_file"), *RAW_COLUMNS)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Every CSV file under ``path`` read together, column types inferred from the values.

    A file whose header differs from the first one's fails the read instead of shifting its values.
    """
    return spark.read.option("header", True).option("enforceSchema", False).option("escape", '"').option("inferSchema", True).csv(path)


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files under ``path``: ``file_name, line_no, line``, the header being line 1.

    Large files are read in splits. A line's number is its position in its split plus the
    lines of the splits before it, so no file has to pass through one task. The lines are
    stored first: their positions must not be derived from two separate reads.
    """
    staged = scratch_path(spark, "csv-lines")
    spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    ).write.parquet(staged)
    lines = spark.read.parquet(staged)
    splits = lines.groupBy("file_name", "_split").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("file_name").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    number = F.col("_id") - F.col("_first") + F.col("_before") + 1
    return lines.join(splits, ["file_name", "_split"]).select("file_name", number.cast("int").alias("line_no"), "line")
