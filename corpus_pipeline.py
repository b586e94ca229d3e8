"""From raw documents to packed training sequences, in five stages.

Every stage but the last returns the columns of its input and only takes documents away. ``run`` stores
each stage's result as Parquet in the checkpoint folder and reads it for the next, so a lost
executor repeats part of one stage at most. Documents are told apart by id and text, so rows that
share an id or have none are each decided on their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorvault.llm.decontamination import item_occurrences
from vendorvault.llm.exact_dedup import exact_duplicates
from vendorvault.llm.packing import default_ranks, pack_documents
from vendorvault.llm.quality_cnn import THRESHOLD, fit_quality, quality_probability
from vendorvault.llm.simhash_groups import fingerprint, first_of_group
from vendorvault.session import checkpoint_dir, scratch_path


def text_hash() -> Column:
    """SHA-256 of the text; a NULL text counts as empty."""
    return F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)


def row_key(text_sha256: Column) -> Column:
    """Id and text hash, which only copies under one id share; it is never NULL, and rows without an id sort last."""
    doc_id = F.col("doc_id").cast("long")
    return F.struct(doc_id.isNull().alias("no_id"), doc_id.alias("doc_id"), text_sha256.alias("text_sha256"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality network, trained on the labelled ones, scores under its threshold."""
    network = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.filter(quality_probability(network, F.col("text")) >= THRESHOLD)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the largest id of each text; of rows that repeat that id too, any one."""
    path = scratch_path(spark, "copies")
    exact_duplicates(docs).filter("group_size > 1").select("kept", row_key(F.col("text_sha256")).alias("_row")).write.parquet(path)
    copies = spark.read.parquet(path)
    rest = docs.withColumn("_row", row_key(text_hash())).join(copies.filter("not kept").select("_row"), "_row", "left_anti")
    repeated = copies.filter("kept").groupBy("_row").count().filter("count > 1").select("_row")
    single = rest.join(repeated, "_row", "left_anti")
    return single.unionByName(rest.join(repeated, "_row", "left_semi").dropDuplicates(["_row"])).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates; under equal or no ids, the smallest text hash."""
    checkpoint_dir(spark)
    rows = docs.select(row_key(text_hash()).alias("key"), fingerprint(F.col("text")).alias("fp")).checkpoint()
    others = first_of_group(rows).filter("key != first_key").select(F.col("key").alias("_row"))
    return docs.withColumn("_row", row_key(text_hash())).join(others, "_row", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = item_occurrences(docs.select(text_hash().alias("_hash"), "text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.withColumn("_hash", text_hash()).join(leaks.select("_hash").distinct(), "_hash", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize what is left and pack it into sequences."""
    return pack_documents(docs, default_ranks())


STAGES = [
    ("quality", drop_low_quality),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
