"""Views and checks over the stored version history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendorvault.functions.cleanse import read_int
from vendorvault.plans.ingest import cleansed_snapshot, loaded_feed_rows
from vendorvault.schema import HISTORY_COLUMNS, OPEN_END, TRACKED_COLUMNS, VENDOR_COLUMNS
from vendorvault.sources import tables

_VERSION_COLUMNS = ["VENDOR_SK", "VENDOR_ID", "CONTACT_NAME", "START_DATE", "END_DATE", "IS_CURRENT"]


def _history(spark: SparkSession, folder: str | None, history: DataFrame | None) -> DataFrame:
    return history if history is not None else tables.vendor_history(spark, folder)


def vendor_version_history(spark: SparkSession, folder: str, history: DataFrame | None = None) -> DataFrame:
    """Every stored version with its contact and validity interval, in vendor order."""
    h = _history(spark, folder, history)
    return h.select(*_VERSION_COLUMNS).orderBy(F.col("VENDOR_ID").asc_nulls_first(), "START_DATE", "VENDOR_SK")


def current_vendor_versions(spark: SparkSession, folder: str, history: DataFrame | None = None) -> DataFrame:
    """Rows flagged current, whatever their end date."""
    return _history(spark, folder, history).filter(F.col("IS_CURRENT") == 1).select(*_VERSION_COLUMNS)


def expired_vendor_versions(spark: SparkSession, folder: str, history: DataFrame | None = None) -> DataFrame:
    """Rows flagged expired, whatever their end date."""
    return _history(spark, folder, history).filter(F.col("IS_CURRENT") == 0).select(*_VERSION_COLUMNS)


def city_change_pairs(spark: SparkSession, folder: str, history: DataFrame | None = None) -> DataFrame:
    """Each expired version paired with the vendor's current version where the city differs.

    The join is on the vendor key with the city test as a residual; a vendor has
    one current row (two when damaged), so the output is bounded by the expired rows.
    """
    h = _history(spark, folder, history).filter(F.col("VENDOR_ID").isNotNull() & F.col("CITY").isNotNull())
    old = h.filter(F.col("IS_CURRENT") == 0).select(
        "VENDOR_ID",
        "VENDOR_NAME",
        F.col("VENDOR_SK").alias("OLD_SK"),
        F.col("CITY").alias("OLD_CITY"),
        F.col("START_DATE").alias("OLD_START"),
        F.col("END_DATE").alias("OLD_END"),
    )
    cur = h.filter(F.col("IS_CURRENT") == 1).select(
        F.col("VENDOR_ID").alias("_cur_id"),
        F.col("VENDOR_SK").alias("NEW_SK"),
        F.col("CITY").alias("NEW_CITY"),
        F.col("START_DATE").alias("NEW_START"),
        F.col("END_DATE").alias("NEW_END"),
        "IS_CURRENT",
    )
    pairs = old.join(cur, (old["VENDOR_ID"] == cur["_cur_id"]) & (old["OLD_CITY"] != cur["NEW_CITY"]), "inner")
    return pairs.select(
        "VENDOR_ID",
        "VENDOR_NAME",
        "OLD_SK",
        "OLD_CITY",
        "OLD_START",
        "OLD_END",
        "NEW_SK",
        "NEW_CITY",
        "NEW_START",
        "NEW_END",
        "IS_CURRENT",
    ).orderBy("VENDOR_ID", "OLD_END", "OLD_SK", "NEW_SK")


def versions_per_vendor(spark: SparkSession, folder: str, history: DataFrame | None = None) -> DataFrame:
    """Stored versions per vendor, how many are current, and the first and last start."""
    h = _history(spark, folder, history).filter(F.col("VENDOR_ID").isNotNull())
    return h.groupBy("VENDOR_ID").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.col("IS_CURRENT") == 1).alias("current_versions"),
        F.min("START_DATE").alias("first_start"),
        F.max("START_DATE").alias("last_start"),
    )


def as_of_snapshot(
    spark: SparkSession, folder: str, as_of: dt.date = dt.date(2023, 6, 30), history: DataFrame | None = None
) -> DataFrame:
    """The vendor master as it stood on ``as_of``: rows whose closed interval contains it."""
    h = _history(spark, folder, history)
    d = F.lit(as_of)
    return h.filter((F.col("START_DATE") <= d) & (F.col("END_DATE") >= d)).select(*HISTORY_COLUMNS)


def _consecutive(h: DataFrame) -> DataFrame:
    """Each version beside the vendor's next version (by START_DATE, then VENDOR_SK)."""
    w = Window.partitionBy("VENDOR_ID").orderBy("START_DATE", "VENDOR_SK")
    nxt = [F.lead(c).over(w).alias(f"_next_{c}") for c in ["VENDOR_SK", "START_DATE", *TRACKED_COLUMNS]]
    return h.filter(F.col("VENDOR_ID").isNotNull()).select("*", *nxt).filter(F.col("_next_VENDOR_SK").isNotNull())


def change_counts_by_attribute(spark: SparkSession, folder: str, history: DataFrame | None = None) -> DataFrame:
    """Per tracked column, how often it changed between consecutive versions."""
    pairs = _consecutive(_history(spark, folder, history))
    counts = pairs.agg(
        *[F.count_if(~F.col(c).eqNullSafe(F.col(f"_next_{c}"))).alias(c) for c in TRACKED_COLUMNS]
    )
    stacked = ", ".join(f"'{c}', `{c}`" for c in TRACKED_COLUMNS)
    return counts.selectExpr(f"stack({len(TRACKED_COLUMNS)}, {stacked}) as (column_name, changes)")


def history_interval_gaps(spark: SparkSession, folder: str, history: DataFrame | None = None) -> DataFrame:
    """Consecutive versions of a vendor that leave a gap or overlap between them."""
    pairs = _consecutive(_history(spark, folder, history))
    expected = F.date_add(F.col("END_DATE"), 1)
    nxt = F.col("_next_START_DATE")
    kind = F.when(nxt > expected, F.lit("gap")).when(nxt < expected, F.lit("overlap"))
    return pairs.select(
        "VENDOR_ID",
        F.col("VENDOR_SK").alias("PREV_SK"),
        F.col("_next_VENDOR_SK").alias("NEXT_SK"),
        F.col("END_DATE").alias("PREV_END"),
        nxt.alias("NEXT_START"),
        kind.alias("kind"),
    ).filter(F.col("kind").isNotNull())


def vendor_changes_per_day(spark: SparkSession, folder: str, history: DataFrame | None = None) -> DataFrame:
    """Versions started and closed per day, with the vendors that started one."""
    h = _history(spark, folder, history)
    started = h.select(F.col("START_DATE").alias("day"), F.lit(1).alias("_s"), F.lit(0).alias("_c"), "VENDOR_ID")
    closed = h.filter((F.col("IS_CURRENT") == 0) & (F.col("END_DATE") != F.lit(OPEN_END))).select(
        F.col("END_DATE").alias("day"), F.lit(0).alias("_s"), F.lit(1).alias("_c"), F.lit(None).cast("int").alias("VENDOR_ID")
    )
    return (
        started.unionByName(closed)
        .filter(F.col("day").isNotNull())
        .groupBy("day")
        .agg(
            F.sum("_s").cast("bigint").alias("started"),
            F.sum("_c").cast("bigint").alias("closed"),
            F.count_distinct(F.when(F.col("_s") == 1, F.col("VENDOR_ID"))).alias("vendors"),
        )
        .orderBy("day")
    )


def current_vendor_master(spark: SparkSession, folder: str, history: DataFrame | None = None) -> DataFrame:
    """Exactly one current record per vendor; the greatest key wins among damaged duplicates."""
    h = _history(spark, folder, history).filter((F.col("IS_CURRENT") == 1) & F.col("VENDOR_ID").isNotNull())
    payload = [c for c in VENDOR_COLUMNS if c != "VENDOR_ID"] + ["START_DATE"]
    picked = h.groupBy("VENDOR_ID").agg(
        F.max_by(F.struct("VENDOR_SK", *payload), F.col("VENDOR_SK")).alias("_r")
    )
    return picked.select(F.col("_r.VENDOR_SK").alias("VENDOR_SK"), "VENDOR_ID", *[F.col(f"_r.{c}").alias(c) for c in payload])


def snapshot_history_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed snapshot against the current master, vendor by vendor and column by column."""
    snap = cleansed_snapshot(spark, folder).select(
        F.col("VENDOR_ID").alias("_s_id"), *[F.col(c).alias(f"_s_{c}") for c in TRACKED_COLUMNS]
    )
    cur = current_vendor_master(spark, folder).select(
        F.col("VENDOR_ID").alias("_h_id"), *[F.col(c).alias(f"_h_{c}") for c in TRACKED_COLUMNS]
    )
    both = snap.join(cur, snap["_s_id"] == cur["_h_id"], "full_outer")
    diffs = F.filter(
        F.array(*[F.when(~F.col(f"_s_{c}").eqNullSafe(F.col(f"_h_{c}")), F.lit(c)) for c in TRACKED_COLUMNS]),
        lambda x: x.isNotNull(),
    )
    status = (
        F.when(F.col("_h_id").isNull(), F.lit("only_snapshot"))
        .when(F.col("_s_id").isNull(), F.lit("only_history"))
        .when(F.size(diffs) > 0, F.lit("differs"))
        .otherwise(F.lit("same"))
    )
    changed = F.when(status == "differs", diffs).otherwise(F.array().cast("array<string>"))
    return both.select(
        F.coalesce("_s_id", "_h_id").alias("VENDOR_ID"), status.alias("status"), changed.alias("changed_columns")
    )


def vendors_missing_from_feeds(spark: SparkSession, folder: str, history: DataFrame | None = None) -> DataFrame:
    """Current vendors that no loaded feed row mentions."""
    h = _history(spark, folder, history)
    current = (
        h.filter((F.col("IS_CURRENT") == 1) & F.col("VENDOR_ID").isNotNull())
        .groupBy("VENDOR_ID")
        .agg(F.min("START_DATE").alias("current_since"))
    )
    mentioned = tables.vendor_feed_raw(spark, folder).select(read_int("vendor_id").alias("VENDOR_ID")).filter(
        F.col("VENDOR_ID").isNotNull()
    )
    return current.join(mentioned.distinct(), "VENDOR_ID", "left_anti")


def new_vendors_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Vendors first seen in the feed on each day that the stored history does not know."""
    rows = loaded_feed_rows(spark, folder).select(
        F.col("FEED_DAY").alias("feed_day"), read_int("vendor_id").alias("VENDOR_ID")
    )
    days = rows.select("feed_day").distinct()
    first_seen = rows.filter(F.col("VENDOR_ID").isNotNull()).groupBy("VENDOR_ID").agg(F.min("feed_day").alias("feed_day"))
    known = tables.vendor_history(spark, folder).filter(F.col("VENDOR_ID").isNotNull()).select("VENDOR_ID")
    new = first_seen.join(known, "VENDOR_ID", "left_anti").groupBy("feed_day").agg(F.count(F.lit(1)).alias("new_vendors"))
    return (
        days.join(new, "feed_day", "left")
        .select("feed_day", F.coalesce("new_vendors", F.lit(0)).cast("bigint").alias("new_vendors"))
        .orderBy("feed_day")
    )


# Plain SQL (DuckDB dialect) stating what each query returns, for the history views.
VENDOR_VERSION_HISTORY_SQL = """
SELECT VENDOR_SK, VENDOR_ID, CONTACT_NAME, START_DATE, END_DATE, IS_CURRENT FROM vendor_history
ORDER BY VENDOR_ID NULLS FIRST, START_DATE, VENDOR_SK
"""

CURRENT_VENDOR_VERSIONS_SQL = """
SELECT VENDOR_SK, VENDOR_ID, CONTACT_NAME, START_DATE, END_DATE, IS_CURRENT FROM vendor_history WHERE IS_CURRENT = 1
"""

EXPIRED_VENDOR_VERSIONS_SQL = """
SELECT VENDOR_SK, VENDOR_ID, CONTACT_NAME, START_DATE, END_DATE, IS_CURRENT FROM vendor_history WHERE IS_CURRENT = 0
"""

CITY_CHANGE_PAIRS_SQL = """
SELECT o.VENDOR_ID, o.VENDOR_NAME, o.VENDOR_SK AS OLD_SK, o.CITY AS OLD_CITY, o.START_DATE AS OLD_START,
       o.END_DATE AS OLD_END, c.VENDOR_SK AS NEW_SK, c.CITY AS NEW_CITY, c.START_DATE AS NEW_START,
       c.END_DATE AS NEW_END, c.IS_CURRENT
FROM vendor_history o JOIN vendor_history c
  ON o.VENDOR_ID = c.VENDOR_ID AND o.IS_CURRENT = 0 AND c.IS_CURRENT = 1 AND o.CITY <> c.CITY
ORDER BY o.VENDOR_ID, OLD_END, OLD_SK, NEW_SK
"""

VERSIONS_PER_VENDOR_SQL = """
SELECT VENDOR_ID, COUNT(*) AS versions, COUNT(*) FILTER (WHERE IS_CURRENT = 1) AS current_versions,
       MIN(START_DATE) AS first_start, MAX(START_DATE) AS last_start
FROM vendor_history WHERE VENDOR_ID IS NOT NULL GROUP BY VENDOR_ID
"""

AS_OF_SNAPSHOT_SQL = """
SELECT * FROM vendor_history WHERE START_DATE <= DATE '2023-06-30' AND END_DATE >= DATE '2023-06-30'
"""

_PAIRS_SQL = """
WITH p AS (
  SELECT *, LEAD(VENDOR_SK) OVER w AS n_sk, LEAD(START_DATE) OVER w AS n_start,
         LEAD(VENDOR_NAME) OVER w AS n_VENDOR_NAME, LEAD(CONTACT_NAME) OVER w AS n_CONTACT_NAME,
         LEAD(CONTACT_EMAIL) OVER w AS n_CONTACT_EMAIL, LEAD(PHONE) OVER w AS n_PHONE,
         LEAD(CITY) OVER w AS n_CITY, LEAD(STATE) OVER w AS n_STATE, LEAD(COUNTRY) OVER w AS n_COUNTRY
  FROM vendor_history WHERE VENDOR_ID IS NOT NULL
  WINDOW w AS (PARTITION BY VENDOR_ID ORDER BY START_DATE, VENDOR_SK))
"""

CHANGE_COUNTS_BY_ATTRIBUTE_SQL = _PAIRS_SQL + """
SELECT column_name, changes FROM (
  SELECT 'VENDOR_NAME' AS column_name, COUNT(*) FILTER (WHERE VENDOR_NAME IS DISTINCT FROM n_VENDOR_NAME) AS changes FROM p WHERE n_sk IS NOT NULL
  UNION ALL SELECT 'CONTACT_NAME', COUNT(*) FILTER (WHERE CONTACT_NAME IS DISTINCT FROM n_CONTACT_NAME) FROM p WHERE n_sk IS NOT NULL
  UNION ALL SELECT 'CONTACT_EMAIL', COUNT(*) FILTER (WHERE CONTACT_EMAIL IS DISTINCT FROM n_CONTACT_EMAIL) FROM p WHERE n_sk IS NOT NULL
  UNION ALL SELECT 'PHONE', COUNT(*) FILTER (WHERE PHONE IS DISTINCT FROM n_PHONE) FROM p WHERE n_sk IS NOT NULL
  UNION ALL SELECT 'CITY', COUNT(*) FILTER (WHERE CITY IS DISTINCT FROM n_CITY) FROM p WHERE n_sk IS NOT NULL
  UNION ALL SELECT 'STATE', COUNT(*) FILTER (WHERE STATE IS DISTINCT FROM n_STATE) FROM p WHERE n_sk IS NOT NULL
  UNION ALL SELECT 'COUNTRY', COUNT(*) FILTER (WHERE COUNTRY IS DISTINCT FROM n_COUNTRY) FROM p WHERE n_sk IS NOT NULL)
"""

HISTORY_INTERVAL_GAPS_SQL = _PAIRS_SQL + """
SELECT VENDOR_ID, VENDOR_SK AS PREV_SK, n_sk AS NEXT_SK, END_DATE AS PREV_END, n_start AS NEXT_START,
       CASE WHEN n_start > END_DATE + 1 THEN 'gap' ELSE 'overlap' END AS kind
FROM p WHERE n_sk IS NOT NULL AND n_start <> END_DATE + 1
"""

VENDOR_CHANGES_PER_DAY_SQL = """
WITH s AS (SELECT START_DATE AS day, COUNT(*) AS started, COUNT(DISTINCT VENDOR_ID) AS vendors
           FROM vendor_history GROUP BY START_DATE),
     c AS (SELECT END_DATE AS day, COUNT(*) AS closed FROM vendor_history
           WHERE IS_CURRENT = 0 AND END_DATE <> DATE '9999-12-31' GROUP BY END_DATE)
SELECT COALESCE(s.day, c.day) AS day, COALESCE(started, 0) AS started, COALESCE(closed, 0) AS closed,
       COALESCE(vendors, 0) AS vendors
FROM s FULL OUTER JOIN c ON s.day = c.day WHERE COALESCE(s.day, c.day) IS NOT NULL ORDER BY day
"""

CURRENT_VENDOR_MASTER_SQL = """
SELECT VENDOR_SK, VENDOR_ID, VENDOR_NAME, CONTACT_NAME, CONTACT_EMAIL, PHONE, CITY, STATE, COUNTRY,
       CONTRACT_START, CONTRACT_END, TOTAL_ORDERS, PROJECTED_AMOUNT, RATING, START_DATE
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY VENDOR_ID ORDER BY VENDOR_SK DESC) AS rn
      FROM vendor_history WHERE IS_CURRENT = 1 AND VENDOR_ID IS NOT NULL) WHERE rn = 1
"""

VENDORS_MISSING_FROM_FEEDS_SQL = """
SELECT VENDOR_ID, MIN(START_DATE) AS current_since FROM vendor_history
WHERE IS_CURRENT = 1 AND VENDOR_ID IS NOT NULL
  AND VENDOR_ID NOT IN (
    SELECT TRY_CAST(trim(vendor_id) AS INTEGER) FROM vendor_feed_raw
    WHERE regexp_full_match(vendor_id, ' *[+-]?[0-9]+ *') AND TRY_CAST(trim(vendor_id) AS INTEGER) IS NOT NULL)
GROUP BY VENDOR_ID
"""
