"""Running per-feed-day row and vendor counts over a stream of bronze feed rows.

Exact distinct counts cannot be a streaming aggregate, so the job keeps its own
state in two small tables: the (feed day, vendor) pairs already seen and the
running counts per day. The pairs are stored by feed day, and a batch reads only
those of its own days. Each micro-batch collapses its rows to per-day deltas
and per-pair rows with map-side combined aggregates, keeps only pairs never seen
before, and writes the merged counts as a snapshot named by the batch id. Late
files simply update their own day. A replayed batch rewrites its snapshot from
the previous committed one, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vendorvault.functions.cleanse import read_int
from vendorvault.streaming import batches
from vendorvault.streaming.history_apply import ARRIVAL_SCHEMA

PAIRS_SCHEMA = T.StructType([T.StructField("feed_day", T.DateType()), T.StructField("VENDOR_ID", T.IntegerType())])
COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("feed_day", T.DateType()),
        T.StructField("rows", T.LongType()),
        T.StructField("vendors", T.LongType()),
        T.StructField("last_loaded_at", T.TimestampType()),
    ]
)

_FILE_DAY = r"_([0-9]{8})_"


def _counts_upto(spark: SparkSession, out_root: str, batch_id: int | None) -> DataFrame:
    done = [b for b in batches.committed_batches(spark, out_root) if batch_id is None or b < batch_id]
    if not done:
        return spark.createDataFrame([], COUNTS_SCHEMA)
    return spark.read.schema(COUNTS_SCHEMA).parquet(batches.batch_path(out_root, "counts", done[-1]))


def _process(spark: SparkSession, manifest: DataFrame, out_root: str):
    mf = manifest.select(F.col("file_name").alias("feed_file"), F.col("feed_day").alias("_mf_day"))

    def run(batch: DataFrame, batch_id: int) -> None:
        if batches.is_committed(spark, out_root, batch_id):
            return
        rows = batch.join(mf, "feed_file", "left").select(
            F.coalesce(F.col("_mf_day"), F.try_to_date(F.regexp_extract("feed_file", _FILE_DAY, 1), "yyyyMMdd")).alias(
                "feed_day"
            ),
            "loaded_at",
            read_int("vendor_id").alias("VENDOR_ID"),
        )
        deltas = rows.groupBy("feed_day").agg(
            F.count(F.lit(1)).alias("d_rows"), F.max("loaded_at").alias("d_last")
        )
        days = [r["feed_day"] for r in deltas.select("feed_day").collect()]  # one row per feed day
        seen = batches.read_batches(spark, out_root, "pairs", PAIRS_SCHEMA).filter(F.col("feed_day").isin(days))
        fresh = (
            rows.filter(F.col("VENDOR_ID").isNotNull())
            .select("feed_day", "VENDOR_ID")
            .distinct()
            .join(seen, ["feed_day", "VENDOR_ID"], "left_anti")
        )
        batches.write_batch(fresh, out_root, "pairs", batch_id, partition_by="feed_day")
        fresh_counts = batches_read_one(spark, out_root, "pairs", batch_id).groupBy("feed_day").agg(
            F.count(F.lit(1)).alias("d_vendors")
        )
        previous = _counts_upto(spark, out_root, batch_id)
        merged = (
            previous.join(deltas, "feed_day", "full_outer")
            .join(fresh_counts, "feed_day", "left")
            .select(
                "feed_day",
                (F.coalesce("rows", F.lit(0)) + F.coalesce("d_rows", F.lit(0))).cast("bigint").alias("rows"),
                (F.coalesce("vendors", F.lit(0)) + F.coalesce("d_vendors", F.lit(0))).cast("bigint").alias("vendors"),
                F.greatest("last_loaded_at", "d_last").alias("last_loaded_at"),
            )
        )
        batches.write_batch(merged, out_root, "counts", batch_id)
        batches.commit(spark, out_root, batch_id)

    return run


def batches_read_one(spark: SparkSession, out_root: str, table: str, batch_id: int) -> DataFrame:
    return spark.read.schema(PAIRS_SCHEMA).parquet(batches.batch_path(out_root, table, batch_id))


def start_feed_day_counts(
    spark: SparkSession,
    zone: str,
    manifest: DataFrame,
    out_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the counting stream over bronze feed row files in ``zone``."""
    reader = spark.readStream.schema(ARRIVAL_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (
        reader.parquet(zone)
        .writeStream.foreachBatch(_process(spark, manifest.cache(), out_root))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def feed_day_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """The running counts after the last committed batch."""
    return _counts_upto(spark, out_root, None)
