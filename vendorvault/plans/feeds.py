"""Monitoring of the daily feed: volumes, lateness, conflicts, skew and estimates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorvault.functions.cleanse import layout_from_parts, mixed_date_parts, read_int
from vendorvault.plans import landing
from vendorvault.plans.ingest import cleanse_rows, loaded_feed_rows, with_feed_day
from vendorvault.schema import RAW_COLUMNS, TRACKED_COLUMNS
from vendorvault.session import checkpoint_dir
from vendorvault.sources import tables


def date_layout_census(spark: SparkSession, folder: str) -> DataFrame:
    """How many feed rows had their contract start read with each date layout."""
    feed = tables.vendor_feed_raw(spark, folder).select("contract_start", mixed_date_parts("contract_start").alias("_p"))
    return feed.groupBy(layout_from_parts("contract_start", "_p").alias("layout")).agg(F.count(F.lit(1)).alias("rows"))


def feed_day_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Vendors sent with more than one combination of tracked values on one feed day.

    Distinct combinations are counted by first collapsing rows to one per
    (day, vendor, combination) with a map-side combined aggregate, so the hot
    aggregator account never lands whole on one task.
    """
    rows = cleanse_rows(loaded_feed_rows(spark, folder), ["FEED_DAY"]).filter(F.col("VENDOR_ID").isNotNull())
    per_combo = rows.groupBy("FEED_DAY", "VENDOR_ID", *TRACKED_COLUMNS).agg(
        F.count(F.lit(1)).alias("_n")
    )
    out = per_combo.groupBy("FEED_DAY", "VENDOR_ID").agg(
        F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("variants")
    )
    return out.filter(F.col("variants") > 1)


def utc_day(moment: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86400).cast("int"))


def late_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files that arrived after their feed day had ended, and by how many days."""
    mf = tables.feed_manifest(spark, folder)
    arrived_day = utc_day("arrived_at")
    return mf.filter(F.col("arrived_at").isNotNull() & (arrived_day > F.col("feed_day"))).select(
        "file_name",
        "feed_day",
        "source_system",
        "arrived_at",
        F.datediff(arrived_day, F.col("feed_day")).alias("days_late"),
    )


def feed_volume_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Files, rows, distinct lines and distinct vendors per feed day."""
    rows = loaded_feed_rows(spark, folder)
    return rows.groupBy(F.col("FEED_DAY").alias("feed_day")).agg(
        F.count_distinct("feed_file").alias("files"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("feed_file", "src_line").alias("lines"),
        F.count_distinct(read_int("vendor_id")).alias("vendors"),
    )


def most_frequent_feed_vendors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vendors sent most often, with the number of days they appear on."""
    rows = loaded_feed_rows(spark, folder).select("FEED_DAY", read_int("vendor_id").alias("VENDOR_ID"))
    per_day = rows.filter(F.col("VENDOR_ID").isNotNull()).groupBy("VENDOR_ID", "FEED_DAY").agg(F.count(F.lit(1)).alias("_n"))
    per_vendor = per_day.groupBy("VENDOR_ID").agg(
        F.sum("_n").cast("bigint").alias("feed_rows"), F.count(F.lit(1)).alias("feed_days")
    )
    return per_vendor.orderBy(F.col("feed_rows").desc(), F.col("VENDOR_ID").asc()).limit(10)


def approx_distinct_vendors_per_day(
    spark: SparkSession, folder: str, rsd: float = 0.01, exact_below: int = 1000
) -> DataFrame:
    """HyperLogLog++ estimate of distinct vendors per feed day.

    ``rsd`` 0.01 keeps estimates far inside a 5% error bound. Register collisions
    make even small estimates inexact, so days estimated at or below
    ``exact_below`` vendors are recounted exactly; at most that many distinct
    (day, vendor) pairs per such day take part in the recount.
    """
    rows = loaded_feed_rows(spark, folder).select(
        F.col("FEED_DAY").alias("feed_day"), read_int("vendor_id").alias("VENDOR_ID")
    ).filter(F.col("VENDOR_ID").isNotNull())
    # one row per day, kept so the feed is sketched once for both the size check and the answer
    checkpoint_dir(spark)
    estimate = (
        rows.groupBy("feed_day")
        .agg(F.approx_count_distinct("VENDOR_ID", rsd).alias("approx_vendors"))
        .checkpoint(eager=True)
    )
    small_days = estimate.filter(F.col("approx_vendors") <= exact_below).select("feed_day")
    exact = (
        rows.join(small_days, "feed_day", "left_semi")
        .select("feed_day", "VENDOR_ID")
        .distinct()
        .groupBy("feed_day")
        .agg(F.count(F.lit(1)).alias("_exact"))
    )
    return estimate.join(exact, "feed_day", "left").select(
        "feed_day", F.coalesce(F.col("_exact"), F.col("approx_vendors")).cast("bigint").alias("approx_vendors")
    )


# Plain SQL (DuckDB dialect) stating what each query returns, for the exact feed reports.
_FEED_DAY_SQL = "COALESCE(m.feed_day, TRY_STRPTIME(regexp_extract(f.feed_file, '_([0-9]{8})_', 1), '%Y%m%d')::DATE)"
_FEED_ID_SQL = "(CASE WHEN regexp_full_match(f.vendor_id, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(f.vendor_id) AS INTEGER) END)"
_FEED_ROWS_SQL = f"""
WITH r AS (SELECT f.feed_file, f.src_line, {_FEED_DAY_SQL} AS feed_day, {_FEED_ID_SQL} AS vid
           FROM vendor_feed_raw f LEFT JOIN feed_manifest m ON f.feed_file = m.file_name)
"""

LATE_FEED_FILES_SQL = """
SELECT file_name, feed_day, source_system, arrived_at,
       CAST(CAST(timezone('UTC', arrived_at) AS DATE) - feed_day AS INTEGER) AS days_late
FROM feed_manifest WHERE arrived_at IS NOT NULL AND CAST(timezone('UTC', arrived_at) AS DATE) > feed_day
"""

FEED_VOLUME_BY_DAY_SQL = _FEED_ROWS_SQL + """
SELECT feed_day, COUNT(DISTINCT feed_file) AS files, COUNT(*) AS rows,
       COUNT(DISTINCT (feed_file, src_line)) AS lines, COUNT(DISTINCT vid) AS vendors
FROM r GROUP BY feed_day
"""

MOST_FREQUENT_FEED_VENDORS_SQL = _FEED_ROWS_SQL + """
SELECT vid AS VENDOR_ID, COUNT(*) AS feed_rows, COUNT(DISTINCT feed_day) AS feed_days
FROM r WHERE vid IS NOT NULL GROUP BY vid ORDER BY feed_rows DESC, vid LIMIT 10
"""


def rating_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Quartiles of rating per country from a mergeable quantile sketch.

    ``percentile_approx`` with accuracy 10000 keeps rank error below n/10000,
    inside the one-percent bound, with a fixed-size sketch per group.
    """
    h = tables.vendor_history(spark, folder).filter(F.col("RATING").isNotNull())
    q = F.percentile_approx("RATING", [0.25, 0.5, 0.75], accuracy)
    out = h.groupBy("COUNTRY").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("COUNTRY", "n", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"))


_SOURCE_IN_NAME = r"_([^_]+)\.csv$"


def feed_source_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per sending system: files announced and late, rows received, and the share lost or in doubt.

    Received rows are the loaded feed rows, the well-formed landed lines and the
    malformed landed lines. A row is rejected when its vendor id is unusable; it
    conflicts when another row of the same feed day, from any file, gives the same
    vendor other tracked values. Every count is first reduced per file (partial
    aggregates, combined map-side), so only one small row per file meets the
    manifest; a file missing from the manifest takes the sender in its name.
    """
    mf = tables.feed_manifest(spark, folder)
    classified = landing.classify_lines(tables.landing_lines(spark, folder))
    landed = landing.rows_from_lines(classified).select("file_name", *RAW_COLUMNS)
    loaded = tables.vendor_feed_raw(spark, folder).select(F.col("feed_file").alias("file_name"), *RAW_COLUMNS)
    received = with_feed_day(loaded.unionByName(landed), mf, "file_name")
    cleansed = cleanse_rows(received, ["file_name", "FEED_DAY"]).select("file_name", "FEED_DAY", "VENDOR_ID", *TRACKED_COLUMNS)

    checkpoint_dir(spark)
    combos = cleansed.groupBy("file_name", "FEED_DAY", "VENDOR_ID", *TRACKED_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    combos = combos.checkpoint()  # rows are cleansed once, then counted in three ways
    per_combo = combos.filter(F.col("VENDOR_ID").isNotNull())
    disputed = (
        per_combo.select("FEED_DAY", "VENDOR_ID", *TRACKED_COLUMNS)
        .distinct()
        .groupBy("FEED_DAY", "VENDOR_ID")
        .agg(F.count(F.lit(1)).alias("_variants"))
        .filter(F.col("_variants") > 1)
    )
    conflicting = (
        per_combo.join(disputed, ["FEED_DAY", "VENDOR_ID"], "left_semi")
        .groupBy("file_name")
        .agg(F.sum("_n").alias("_conflicting"))
    )
    per_file = (
        combos.groupBy("file_name")
        .agg(F.sum("_n").alias("_rows"), F.sum(F.when(F.col("VENDOR_ID").isNull(), F.col("_n"))).alias("_rejected"))
        .join(
            classified.filter(F.col("_status") == "malformed").groupBy("file_name").agg(F.count(F.lit(1)).alias("_malformed")),
            "file_name",
            "full_outer",
        )
        .join(conflicting, "file_name", "left")
    )
    files = mf.select(
        "file_name",
        "source_system",
        F.lit(1).alias("_announced"),
        F.col("arrived_at").isNotNull().cast("int").alias("_arrived"),
        F.coalesce(utc_day("arrived_at") > F.col("feed_day"), F.lit(False)).cast("int").alias("_late"),
    )
    joined = per_file.join(files, "file_name", "full_outer")
    source = F.coalesce(F.col("source_system"), F.regexp_extract("file_name", _SOURCE_IN_NAME, 1))

    def total(c: str):
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")

    per_source = joined.groupBy(source.alias("source_system")).agg(
        total("_announced").alias("files_announced"),
        total("_arrived").alias("files_arrived"),
        total("_late").alias("late_files"),
        (total("_rows") + total("_malformed")).alias("rows_received"),
        total("_rejected").alias("rejected_rows"),
        total("_malformed").alias("malformed_lines"),
        total("_conflicting").alias("conflicting_rows"),
    )

    def share(c: str):
        return F.when(F.col("rows_received") > 0, F.col(c) / F.col("rows_received"))

    return per_source.select(
        "*",
        share("rejected_rows").alias("rejected_share"),
        share("malformed_lines").alias("malformed_share"),
        share("conflicting_rows").alias("conflict_share"),
    )
