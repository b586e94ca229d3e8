"""Landed CSV files stored as text lines: parse, quarantine, profile and ingest them.

The files may reorder, upper-case, add or drop header columns, so fields map to
vendor columns by header name, never by position. Parsing is done with regular
expressions inside Spark: one whole-line pattern decides whether a line is well
formed, and one field pattern splits it. Each file's header is a single small
row that is joined to the file's lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorvault.plans.ingest import cleanse_feed, store_feed, with_feed_day
from vendorvault.schema import RAW_COLUMNS, VENDOR_COLUMNS
from vendorvault.session import scratch_path
from vendorvault.sources import tables
from vendorvault.sources.warehouse import Warehouse

# One CSV field: quoted (doubled quotes inside), unquoted (not starting with a quote), or empty.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"][^,]*+|)'
_WELL_FORMED = rf"^{_FIELD}(?:,{_FIELD})*+\z"
_SPLIT = rf",({_FIELD})"
_BOM = "^\ufeff"  # one leading byte order mark


def _strip_cr(c: Column) -> Column:
    return F.regexp_replace(c, r"\r\z", "")


def _split_fields(text: Column) -> Column:
    """Raw field texts of a well-formed line, quotes still on."""
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_SPLIT), 1)


def _unquote(fields: Column) -> Column:
    return F.transform(
        fields,
        lambda x: F.when(x == "", F.lit(None).cast("string"))
        .when(x.startswith('"'), F.replace(F.substr(x, F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"')))
        .otherwise(x),
    )


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header text and lower-cased, trimmed column names.

    Names can be quoted like any field. A header that is no well-formed line has NULL
    names, which makes the file's lines malformed.
    """
    first = lines.filter(F.col("line_no") == 1).select(
        "file_name", F.regexp_replace(_strip_cr(F.col("line")), _BOM, "").alias("header")
    )
    fields = F.when(F.col("header").rlike(_WELL_FORMED), _unquote(_split_fields(F.col("header"))))
    names = F.transform(fields, lambda x: F.lower(F.trim(F.coalesce(x, F.lit("")))))
    return first.select("file_name", "header", names.alias("_names"))


def classify_lines(lines: DataFrame, known_headers: DataFrame | None = None) -> DataFrame:
    """Every data line with its split fields, its file's header names and a status.

    status is ``empty``, ``malformed`` or ``ok``; the header line itself is left out.
    ``known_headers`` (rows of ``headers``) supplies headers of files whose first
    line arrived earlier, as in an incremental run.
    """
    found = headers(lines)
    if known_headers is not None:
        found = found.unionByName(known_headers.join(found.select("file_name"), "file_name", "left_anti"))
    hdr = found.select(F.col("file_name").alias("_h_file"), "_names")
    body = lines.filter(F.col("line_no") != 1).withColumn("_text", _strip_cr(F.col("line")))
    joined = body.join(hdr, body["file_name"] == hdr["_h_file"], "left").drop("_h_file")
    fields = F.when(F.col("_text").rlike(_WELL_FORMED), _split_fields(F.col("_text")))
    with_fields = joined.withColumn("_fields", fields)
    status = (
        F.when(F.col("_text") == "", F.lit("empty"))
        .when(
            F.col("_fields").isNull()
            | F.col("_names").isNull()
            | (F.size(F.col("_fields")) != F.size(F.col("_names"))),
            F.lit("malformed"),
        )
        .otherwise(F.lit("ok"))
    )
    return with_fields.withColumn("_status", status)


def store_classified(classified: DataFrame) -> DataFrame:
    """The lines of ``classify_lines`` read from a scratch folder, so that several tables are filled from lines parsed once.

    Only malformed lines keep their text; of the others the fields are enough.
    """
    folder = scratch_path(classified.sparkSession, "classified-lines")
    text = F.when(F.col("_status") == "malformed", F.col("line")).alias("line")
    classified.select("file_name", "line_no", text, "_names", "_fields", "_status").write.parquet(folder)
    return classified.sparkSession.read.parquet(folder)


def rows_from_lines(classified: DataFrame) -> DataFrame:
    """Vendor rows of the well-formed lines, fields mapped by header name.

    Each column's place is looked up beforehand, which keeps the generated code short enough to be compiled.
    """
    places = F.transform(_standard(), lambda c: (F.array_position("_names", c) - 1).cast("int"))
    ok = classified.filter(F.col("_status") == "ok").withColumns({"_values": _unquote(F.col("_fields")), "_places": places})
    return ok.select("file_name", "line_no", *[F.get("_values", F.get("_places", F.lit(i))).alias(c) for i, c in enumerate(RAW_COLUMNS)])


def parse_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One raw vendor row per well-formed landed data line, all values as text."""
    return rows_from_lines(classify_lines(tables.landing_lines(spark, folder)))


def malformed_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Landed data lines that cannot be parsed, with their file and line number."""
    classified = classify_lines(tables.landing_lines(spark, folder))
    return classified.filter(F.col("_status") == "malformed").select("file_name", "line_no", "line")


def _standard() -> Column:
    return F.array(*[F.lit(c) for c in RAW_COLUMNS])


def header_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files whose header deviates from the standard column list, and how."""
    lines = tables.landing_lines(spark, folder)
    std = _standard()
    first = lines.filter(F.col("line_no") == 1).select(
        "file_name", F.regexp_replace(_strip_cr(F.col("line")), _BOM, "").alias("header")
    )
    names = F.transform(F.split(F.col("header"), ",", -1), lambda x: F.trim(x))
    with_names = first.withColumn("_n", names).withColumn("_lower", F.transform(F.col("_n"), lambda x: F.lower(x)))
    present_order = F.filter(F.col("_lower"), lambda x: F.array_contains(std, x))
    standard_order = F.filter(std, lambda s: F.array_contains(F.col("_lower"), s))
    return with_names.select(
        "file_name",
        "header",
        (F.col("_n") == std).alias("standard"),
        F.filter(std, lambda s: ~F.array_contains(F.col("_lower"), s)).alias("missing_columns"),
        F.filter(F.col("_n"), lambda x: ~F.array_contains(std, F.lower(x))).alias("extra_columns"),
        (present_order != standard_order).alias("reordered"),
        F.exists(F.col("_n"), lambda x: x != F.lower(x)).alias("upper_case"),
    )


_INT32 = r"^-?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def infer_feed_types(spark: SparkSession, folder: str) -> DataFrame:
    """One inferred type per vendor column over all landed files read together."""
    rows = parse_csv_lines(spark, folder)
    aggs = []
    for i, c in enumerate(RAW_COLUMNS):
        v = F.col(c)
        is_int = v.rlike(_INT32)
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.count_if(is_int & v.try_cast("int").isNotNull()).alias(f"i{i}"),
            F.count_if(is_int & v.try_cast("bigint").isNotNull()).alias(f"b{i}"),
            F.count_if(v.rlike(_DECIMAL)).alias(f"d{i}"),
        ]
    row = rows.agg(*aggs)
    parts = []
    for i, c in enumerate(RAW_COLUMNS):
        kind = (
            f"CASE WHEN n{i} = 0 THEN 'string' WHEN i{i} = n{i} THEN 'int' WHEN b{i} = n{i} THEN 'bigint' "
            f"WHEN d{i} = n{i} THEN 'double' ELSE 'string' END"
        )
        parts.append(f"{i + 1}, '{c}', {kind}, n{i}")
    out = row.selectExpr(f"stack({len(RAW_COLUMNS)}, {', '.join(parts)}) as (ordinal_position, column_name, inferred_type, non_null_values)")
    return out.select(
        F.col("ordinal_position").cast("int"), "column_name", "inferred_type", F.col("non_null_values").cast("bigint")
    )


def with_arrival(rows: DataFrame, manifest: DataFrame) -> DataFrame:
    """Parsed landed rows with their file's feed day and arrival time from the manifest."""
    arrivals = manifest.select(F.col("file_name").alias("_arrived_file"), "arrived_at")
    joined = rows.join(arrivals, rows["file_name"] == arrivals["_arrived_file"], "left").drop("_arrived_file")
    return with_feed_day(joined, manifest, "file_name")


def landed_rows_with_day(spark: SparkSession, folder: str) -> DataFrame:
    return with_arrival(parse_csv_lines(spark, folder), tables.feed_manifest(spark, folder))


def as_feed_rows(landed: DataFrame) -> DataFrame:
    """Landed rows in the shape of the bronze feed: arrival time and line number order them."""
    return landed.select(
        "FEED_DAY",
        F.col("arrived_at").alias("loaded_at"),
        F.col("line_no").alias("src_line"),
        F.col("file_name").alias("feed_file"),
        *RAW_COLUMNS,
    )


def quarantine_malformed(warehouse: Warehouse, classified: DataFrame) -> None:
    """Keep malformed lines with file name and line number beside those of earlier runs."""
    bad = classified.filter(F.col("_status") == "malformed").select("file_name", "line_no", "line")
    warehouse.append_missing("quarantine_landed_lines", bad, ["file_name", "line_no"])


def load_landed_lines(warehouse: Warehouse, lines: DataFrame, manifest: DataFrame) -> None:
    """Load the landed files that were not loaded before into the bronze and daily tables.

    A file counts as loaded once everything else is stored, so a run that was cut off
    takes its files up again.
    """
    if warehouse.exists("landed_files_ingested"):
        lines = lines.join(warehouse.read("landed_files_ingested"), "file_name", "left_anti")
    classified = store_classified(classify_lines(lines))
    quarantine_malformed(warehouse, classified)
    store_feed(warehouse, as_feed_rows(with_arrival(rows_from_lines(classified), manifest)))
    warehouse.append_missing("landed_files_ingested", lines.select("file_name").distinct(), ["file_name"])


def ingest_landed_files(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Load landed files into the daily table; return their own rows, one per vendor and feed day.

    In the stored daily table a landed row competes with the rows loaded before for the
    same vendor and day, and the latest arrival counts.
    """
    lines = tables.landing_lines(spark, folder)
    warehouse = warehouse or Warehouse.scratch(spark)
    load_landed_lines(warehouse, lines, tables.feed_manifest(spark, folder))
    files = lines.select(F.col("file_name").alias("feed_file")).distinct()
    landed = warehouse.read("bronze_vendor_feed").join(files, "feed_file", "left_semi")
    return cleanse_feed(landed).select("FEED_DAY", *VENDOR_COLUMNS)


def feed_manifest_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Announced files against what was loaded or landed, declared against actual rows."""
    loaded = tables.vendor_feed_raw(spark, folder).groupBy(F.col("feed_file").alias("file_name")).agg(
        F.count_distinct("src_line").alias("_loaded_rows")
    )
    landed = (
        tables.landing_lines(spark, folder)
        .groupBy("file_name")
        .agg(F.count_if((F.col("line_no") > 1) & (_strip_cr(F.col("line")) != "")).alias("_landed_rows"))
    )
    mf = tables.feed_manifest(spark, folder).select("file_name", "feed_day", "declared_rows")
    files = mf.join(loaded, "file_name", "full_outer").join(landed, "file_name", "full_outer")
    status = (
        F.when(F.col("_loaded_rows").isNotNull(), F.lit("loaded"))
        .when(F.col("_landed_rows").isNotNull(), F.lit("landed"))
        .otherwise(F.lit("missing"))
    )
    actual = (
        F.when(F.col("_loaded_rows").isNotNull(), F.col("_loaded_rows"))
        .when(F.col("_landed_rows").isNotNull(), F.col("_landed_rows"))
        .otherwise(F.lit(0))
        .cast("bigint")
    )
    out = files.select("file_name", "feed_day", status.alias("status"), "declared_rows", actual.alias("actual_rows"))
    return out.withColumn(
        "mismatch", F.col("declared_rows").isNull() | (F.col("declared_rows").cast("bigint") != F.col("actual_rows"))
    )
