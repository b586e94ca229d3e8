"""Stream landed feed files into bronze, each file exactly once.

The landing zone is a folder where every arriving feed file appears as a Parquet
file of its text lines (``file_name, line_no, line``). A file-source stream picks
up new files; each micro-batch parses its lines by header name, attaches the
file's feed day and arrival time from the manifest, and appends the rows to the
bronze table and malformed lines to a quarantine table. The stream checkpoint
records which files were taken, and the batch-id bookkeeping makes a replayed
batch rewrite, not duplicate, its output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vendorvault.plans import landing
from vendorvault.schema import RAW_COLUMNS
from vendorvault.streaming import batches

LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("feed_day", T.DateType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
    + [T.StructField(c, T.StringType()) for c in RAW_COLUMNS]
)

QUARANTINE_SCHEMA = LINES_SCHEMA

HEADERS_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("header", T.StringType()),
        T.StructField("_names", T.ArrayType(T.StringType())),
    ]
)


def _process(spark: SparkSession, manifest: DataFrame, out_root: str):
    mf = (
        manifest.select(F.col("file_name").alias("_mf_file"), "feed_day", "arrived_at")
    )

    def run(batch: DataFrame, batch_id: int) -> None:
        if batches.is_committed(spark, out_root, batch_id):
            return
        known = batches.read_batches(spark, out_root, "landed_headers", HEADERS_SCHEMA)
        lines = batch.persist()
        classified = landing.classify_lines(lines, known)
        rows = landing.rows_from_lines(classified)
        bronze = rows.join(mf, rows["file_name"] == mf["_mf_file"], "left").select(
            "file_name", "line_no", "feed_day", "arrived_at", *RAW_COLUMNS
        )
        batches.write_batch(bronze, out_root, "bronze_landed", batch_id)
        batches.write_batch(
            classified.filter(F.col("_status") == "malformed").select("file_name", "line_no", "line"),
            out_root,
            "quarantine_landed_lines",
            batch_id,
        )
        batches.write_batch(landing.headers(lines), out_root, "landed_headers", batch_id)
        batches.commit(spark, out_root, batch_id)
        lines.unpersist()

    return run


def start_landing_ingest(
    spark: SparkSession,
    zone: str,
    manifest: DataFrame,
    out_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream over ``zone``; it processes what is there and stops.

    Run it again after more files arrive: the checkpoint makes it continue with
    the files it has not taken yet.
    """
    reader = spark.readStream.schema(LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(zone)
    return (
        stream.writeStream.foreachBatch(_process(spark, manifest.cache(), out_root))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def landed_bronze(spark: SparkSession, out_root: str) -> DataFrame:
    """The bronze rows appended so far."""
    return batches.read_batches(spark, out_root, "bronze_landed", BRONZE_SCHEMA)


def landed_quarantine(spark: SparkSession, out_root: str) -> DataFrame:
    return batches.read_batches(spark, out_root, "quarantine_landed_lines", QUARANTINE_SCHEMA)
