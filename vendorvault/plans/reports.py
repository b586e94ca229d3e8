"""Performance reports over the vendor history.

Every report reads all versions, expired ones included, unless it says otherwise,
so a changed vendor's measures count once per version. Each function takes the
session and the input folder; pass ``history`` to run it over another history
DataFrame (a freshly applied one, or the current versions only).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendorvault.functions.measures import avg_rating, distinct_count, exact_parts, exact_total, sum_long, vendor_bucket, vendor_set
from vendorvault.plans.history_views import current_vendor_master
from vendorvault.plans.ingest import cleansed_loaded_feed
from vendorvault.schema import HISTORY_COLUMNS, LOCATION_COLUMNS, OPEN_END
from vendorvault.sources import tables


def _history(spark: SparkSession, folder: str | None, history: DataFrame | None) -> DataFrame:
    return history if history is not None else tables.vendor_history(spark, folder)


def _kpis(h: DataFrame) -> DataFrame:
    """Both vendor counts come from bitmaps built in one pass, instead of a copy of every row for each count."""
    is_active = F.col("TOTAL_ORDERS") > 0
    parts = h.groupBy(vendor_bucket()).agg(
        F.bitmap_count(vendor_set()).alias("_vendors"),
        F.bitmap_count(vendor_set(is_active)).alias("_active"),
        sum_long("TOTAL_ORDERS").alias("_orders"),
        F.sum("PROJECTED_AMOUNT").alias("_amount"),
        F.sum("RATING").alias("_rating"),
        F.count("RATING").alias("_rated"),
    )
    return parts.agg(
        F.coalesce(F.sum("_vendors"), F.lit(0)).cast("bigint").alias("TOTAL_VENDORS"),
        F.coalesce(F.sum("_active"), F.lit(0)).cast("bigint").alias("ACTIVE_VENDORS"),
        F.sum("_orders").alias("TOTAL_ORDERS"),
        F.sum("_amount").alias("TOTAL_PROJECTED_AMOUNT"),
        F.round(F.try_divide(F.sum("_rating"), F.sum("_rated")), 2).alias("AVG_RATING"),
    )


def kpi_summary(spark: SparkSession, folder: str, history: DataFrame | None = None) -> DataFrame:
    """Headline KPIs over all versions."""
    return _kpis(_history(spark, folder, history))


def current_kpi_summary(spark: SparkSession, folder: str, history: DataFrame | None = None) -> DataFrame:
    """Headline KPIs over current versions only."""
    return _kpis(_history(spark, folder, history).filter(F.col("IS_CURRENT") == 1))


def order_trend(spark: SparkSession, folder: str, history: DataFrame | None = None) -> DataFrame:
    """Orders and projected amount per contract start date, NULL date first."""
    h = _history(spark, folder, history)
    return (
        h.groupBy(F.col("CONTRACT_START").alias("DATE"))
        .agg(sum_long("TOTAL_ORDERS").alias("TOTAL_ORDERS"), F.sum("PROJECTED_AMOUNT").alias("TOTAL_PROJECTED_AMOUNT"))
        .orderBy(F.col("DATE").asc_nulls_first())
    )


def location_summary(h: DataFrame) -> DataFrame:
    """Distinct vendors and summed measures per city, state and country (NULL is a value)."""
    return h.groupBy(*LOCATION_COLUMNS).agg(
        distinct_count("VENDOR_ID").alias("TOTAL_VENDORS"),
        sum_long("TOTAL_ORDERS").alias("TOTAL_ORDERS"),
        F.sum("PROJECTED_AMOUNT").alias("TOTAL_PROJECTED_AMOUNT"),
        avg_rating().alias("AVG_RATING"),
    )


def location_performance(spark: SparkSession, folder: str, history: DataFrame | None = None) -> DataFrame:
    """Locations ranked by the orders their vendors bring."""
    summary = location_summary(_history(spark, folder, history))
    return summary.orderBy(F.col("TOTAL_ORDERS").desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in LOCATION_COLUMNS])


def vendor_counts_by_region(spark: SparkSession, folder: str, history: DataFrame | None = None) -> DataFrame:
    """Distinct vendors per city, per state, per country and overall, over all versions.

    A vendor that moved inside a country counts once for the country, so counts of cities do not add up.
    Each place is listed once with each of its vendors, so no task holds more than its share of these rows.
    ``level`` tells a total from a row whose state or city is NULL.
    """
    h = _history(spark, folder, history)
    found, places = None, ["COUNTRY", "STATE", "CITY"]
    listed = h.select(*places, "VENDOR_ID").distinct()
    for level, known in (("city", 3), ("state", 2), ("country", 1), ("all", 0)):
        keys = places[:known]
        counted = listed.select(*keys, "VENDOR_ID").distinct().groupBy(*keys).agg(F.count("VENDOR_ID").alias("TOTAL_VENDORS"))
        names = [F.col(c) if c in keys else F.lit(None).cast("string").alias(c) for c in places]
        rows = counted.select(F.lit(level).alias("level"), *names, "TOTAL_VENDORS")
        found = rows if found is None else found.unionByName(rows)
    return found


def top_locations(spark: SparkSession, folder: str, history: DataFrame | None = None) -> DataFrame:
    """The ten locations with the most distinct vendors; ties by city, state, country."""
    h = _history(spark, folder, history)
    counted = h.groupBy(*LOCATION_COLUMNS).agg(distinct_count("VENDOR_ID").alias("TOTAL_VENDORS"))
    top = counted.orderBy(F.col("TOTAL_VENDORS").desc(), *[F.col(c).asc_nulls_first() for c in LOCATION_COLUMNS]).limit(10)
    return top.select(F.concat(F.col("CITY"), F.lit(", "), F.col("STATE")).alias("LOCATION"), "TOTAL_VENDORS")


def top_vendors_by_orders(spark: SparkSession, folder: str, history: DataFrame | None = None) -> DataFrame:
    """The ten history rows with the most orders."""
    h = _history(spark, folder, history)
    ranked = h.orderBy(
        F.col("TOTAL_ORDERS").desc_nulls_last(),
        F.col("VENDOR_ID").asc_nulls_first(),
        F.col("START_DATE").asc_nulls_first(),
        F.col("VENDOR_SK").asc_nulls_first(),
    ).limit(10)
    return ranked.select(
        "VENDOR_ID",
        "VENDOR_NAME",
        "TOTAL_ORDERS",
        "PROJECTED_AMOUNT",
        "RATING",
        "CONTRACT_START",
        "CONTRACT_END",
        "CITY",
        "STATE",
        "COUNTRY",
    )


def rating_distribution(spark: SparkSession, folder: str, history: DataFrame | None = None) -> DataFrame:
    """History rows per exact rating, NULL included, highest rating first."""
    h = _history(spark, folder, history)
    return (
        h.groupBy("RATING")
        .agg(F.count(F.lit(1)).alias("NUM_VENDORS"))
        .orderBy(F.col("RATING").desc_nulls_last())
    )


def rating_histogram(spark: SparkSession, folder: str, history: DataFrame | None = None) -> DataFrame:
    """History rows per known rating, ascending."""
    h = _history(spark, folder, history)
    return (
        h.filter(F.col("RATING").isNotNull())
        .groupBy("RATING")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .orderBy("RATING")
    )


def orders_vs_amount(spark: SparkSession, folder: str, history: DataFrame | None = None) -> DataFrame:
    """Scatter points: rows with both orders and projected amount present."""
    h = _history(spark, folder, history)
    return h.filter(F.col("TOTAL_ORDERS").isNotNull() & F.col("PROJECTED_AMOUNT").isNotNull()).select(
        "TOTAL_ORDERS", "PROJECTED_AMOUNT", "VENDOR_ID", "VENDOR_NAME"
    )


def vendors_without_orders(spark: SparkSession, folder: str, history: DataFrame | None = None) -> DataFrame:
    """History rows whose orders are missing or zero."""
    h = _history(spark, folder, history)
    return h.filter(F.col("TOTAL_ORDERS").isNull() | (F.col("TOTAL_ORDERS") == 0)).select(
        "VENDOR_ID", "VENDOR_NAME", "TOTAL_ORDERS"
    )


def city_avg_rating(spark: SparkSession, folder: str, history: DataFrame | None = None) -> DataFrame:
    """Mean rating per city name; same-named cities elsewhere merge."""
    h = _history(spark, folder, history)
    return (
        h.groupBy("CITY")
        .agg(avg_rating().alias("AVG_RATING"))
        .orderBy(F.col("AVG_RATING").desc_nulls_last(), F.col("CITY").asc_nulls_first())
    )


def top_vendors_by_amount(spark: SparkSession, folder: str, history: DataFrame | None = None) -> DataFrame:
    """The ten vendor names with the largest projected amount among names with orders."""
    h = _history(spark, folder, history)
    named = h.filter(F.col("VENDOR_NAME").isNotNull())
    totals = named.groupBy("VENDOR_NAME").agg(
        F.sum("PROJECTED_AMOUNT").alias("TOTAL_AMOUNT"), sum_long("TOTAL_ORDERS").alias("TOTAL_ORDERS")
    )
    return (
        totals.filter(F.col("TOTAL_ORDERS") > 0)
        .orderBy(F.col("TOTAL_AMOUNT").desc_nulls_last(), F.col("VENDOR_NAME").asc())
        .limit(10)
    )


def vendor_trend(spark: SparkSession, folder: str, history: DataFrame | None = None) -> DataFrame:
    """Distinct vendors, orders and mean rating per contract start date."""
    h = _history(spark, folder, history)
    return (
        h.filter(F.col("CONTRACT_START").isNotNull())
        .groupBy(F.col("CONTRACT_START").alias("start_date"))
        .agg(
            distinct_count("VENDOR_ID").alias("total_vendors"),
            sum_long("TOTAL_ORDERS").alias("total_orders"),
            avg_rating().alias("avg_rating"),
        )
        .orderBy("start_date")
    )


def vendor_preview(spark: SparkSession, folder: str, history: DataFrame | None = None) -> DataFrame:
    """The first ten history rows in vendor id order (NULL first), then by key."""
    h = _history(spark, folder, history)
    return h.orderBy(F.col("VENDOR_ID").asc_nulls_first(), F.col("VENDOR_SK").asc()).limit(10).select(*HISTORY_COLUMNS)


def gold_vendor_summary(spark: SparkSession, folder: str, history: DataFrame | None = None) -> DataFrame:
    """Orders, projected amount and mean rating per vendor id and name over all versions."""
    h = _history(spark, folder, history)
    return h.groupBy("VENDOR_ID", "VENDOR_NAME").agg(
        sum_long("TOTAL_ORDERS").alias("TOTAL_ORDERS"),
        F.sum("PROJECTED_AMOUNT").alias("TOTAL_PROJECTED_AMOUNT"),
        avg_rating().alias("AVG_RATING"),
    )


def gold_location_summary(spark: SparkSession, folder: str, history: DataFrame | None = None) -> DataFrame:
    """Vendors and measures per location over all versions; equals location_performance."""
    return location_summary(_history(spark, folder, history))


def contracts_in_force(spark: SparkSession, folder: str) -> DataFrame:
    """Contracts of current vendors, and their projected amount, in force from each day on which either may change.

    Amounts are summed as decimals, so a contract that ends takes away exactly what it added. Amounts
    of 10^22 and more, which no decimal holds to the cent, are summed as doubles beside them while such
    a contract is in force; an infinite amount makes the sum infinite for as long as it lasts.
    """
    return amounts_in_force(current_vendor_master(spark, folder))


def amounts_in_force(master: DataFrame) -> DataFrame:
    """``contracts_in_force`` for the given master records."""
    ends = (F.col("CONTRACT_END") != F.lit(OPEN_END)) & F.col("CONTRACT_END").isNotNull()
    valid = master.filter(F.col("CONTRACT_START").isNotNull() & (~ends | (F.col("CONTRACT_END") >= F.col("CONTRACT_START"))))
    counted = {"_n": F.lit(1), **exact_parts("PROJECTED_AMOUNT")}
    begun = valid.select(F.col("CONTRACT_START").alias("day"), *[c.alias(name) for name, c in counted.items()])
    ended = valid.filter(ends).select(F.date_add("CONTRACT_END", 1).alias("day"), *[(-c).alias(name) for name, c in counted.items()])
    days = begun.unionByName(ended).groupBy("day").agg(*[F.sum(name).alias(name) for name in counted])
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row per calendar day
    now = days.select("day", *[F.sum(name).over(so_far).alias(name) for name in counted])
    return now.select("day", F.col("_n").alias("contracts"), F.round(exact_total("PROJECTED_AMOUNT"), 2).alias("projected_amount"))


def kpi_trend(spark: SparkSession, folder: str) -> DataFrame:
    """The headline KPIs as they stood on each feed day, from the measures that each vendor last reported."""
    return kpis_by_day(current_vendor_master(spark, folder), cleansed_loaded_feed(spark, folder))


def kpis_by_day(master: DataFrame, feed: DataFrame) -> DataFrame:
    """KPIs per FEED_DAY over all vendors of ``master`` and those of ``feed`` up to that day.

    A vendor's orders, amount and rating come from its latest feed row, or from ``master`` before it
    has one. Each row is turned into what it changes about the totals, and the changes are added up
    by day, so no day's vendors are gathered again for the next one.
    """
    measures = ["TOTAL_ORDERS", "PROJECTED_AMOUNT", "RATING"]
    start = F.lit("0001-01-01").cast("date")
    rows = feed.select("FEED_DAY", "VENDOR_ID", *measures).unionByName(master.select(start.alias("FEED_DAY"), "VENDOR_ID", *measures))
    counted = {
        "_vendors": F.lit(1),
        "_active": F.coalesce((F.col("TOTAL_ORDERS") > 0).cast("int"), F.lit(0)),
        "_orders": F.coalesce(F.col("TOTAL_ORDERS").cast("bigint"), F.lit(0)),
        **{f"_known_{c}": F.col(c).isNotNull().cast("int") for c in measures},
        **exact_parts("PROJECTED_AMOUNT"),
        **exact_parts("RATING"),
    }
    before = Window.partitionBy("VENDOR_ID").orderBy("FEED_DAY")
    valued = rows.select("FEED_DAY", "VENDOR_ID", *[c.alias(name) for name, c in counted.items()])
    changes = valued.select("FEED_DAY", *[(F.col(n) - F.coalesce(F.lag(n).over(before), F.lit(0))).alias(n) for n in counted])
    days = changes.groupBy("FEED_DAY").agg(*[F.sum(n).alias(n) for n in counted])
    so_far = Window.orderBy("FEED_DAY").rowsBetween(Window.unboundedPreceding, 0)  # one row per feed day
    now = days.select("FEED_DAY", *[F.sum(n).over(so_far).alias(n) for n in counted]).filter(F.col("FEED_DAY") != start)
    known = lambda c, value: F.when(F.col(f"_known_{c}") > 0, value)
    return now.select(
        "FEED_DAY",
        F.col("_vendors").alias("TOTAL_VENDORS"),
        F.col("_active").alias("ACTIVE_VENDORS"),
        known("TOTAL_ORDERS", F.col("_orders")).alias("TOTAL_ORDERS"),
        known("PROJECTED_AMOUNT", exact_total("PROJECTED_AMOUNT")).alias("TOTAL_PROJECTED_AMOUNT"),
        known("RATING", F.round(exact_total("RATING") / F.col("_known_RATING"), 2)).alias("AVG_RATING"),
    )


# Plain SQL (DuckDB dialect) stating what each report returns over the stored history, one statement per report.
# A mean is rounded half up through its shortest decimal text, as Spark does.
_AVG2 = "CAST(ROUND(CAST(CAST(AVG(RATING) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE)"

KPI_SUMMARY_SQL = f"""
SELECT COUNT(DISTINCT VENDOR_ID) AS TOTAL_VENDORS,
       COUNT(DISTINCT CASE WHEN TOTAL_ORDERS > 0 THEN VENDOR_ID END) AS ACTIVE_VENDORS,
       CAST(SUM(TOTAL_ORDERS) AS BIGINT) AS TOTAL_ORDERS,
       SUM(PROJECTED_AMOUNT) AS TOTAL_PROJECTED_AMOUNT,
       {_AVG2} AS AVG_RATING
FROM vendor_history
"""

CURRENT_KPI_SUMMARY_SQL = KPI_SUMMARY_SQL.replace("FROM vendor_history", "FROM vendor_history WHERE IS_CURRENT = 1")

ORDER_TREND_SQL = """
SELECT CONTRACT_START AS DATE, CAST(SUM(TOTAL_ORDERS) AS BIGINT) AS TOTAL_ORDERS,
       SUM(PROJECTED_AMOUNT) AS TOTAL_PROJECTED_AMOUNT
FROM vendor_history GROUP BY CONTRACT_START ORDER BY DATE NULLS FIRST
"""

LOCATION_PERFORMANCE_SQL = f"""
SELECT CITY, STATE, COUNTRY, COUNT(DISTINCT VENDOR_ID) AS TOTAL_VENDORS,
       CAST(SUM(TOTAL_ORDERS) AS BIGINT) AS TOTAL_ORDERS, SUM(PROJECTED_AMOUNT) AS TOTAL_PROJECTED_AMOUNT,
       {_AVG2} AS AVG_RATING
FROM vendor_history GROUP BY CITY, STATE, COUNTRY
ORDER BY TOTAL_ORDERS DESC NULLS LAST, CITY NULLS FIRST, STATE NULLS FIRST, COUNTRY NULLS FIRST
"""

GOLD_LOCATION_SUMMARY_SQL = LOCATION_PERFORMANCE_SQL

VENDOR_COUNTS_BY_REGION_SQL = """
SELECT CASE GROUPING(COUNTRY, STATE, CITY) WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'country' ELSE 'all' END AS level,
       COUNTRY, STATE, CITY, COUNT(DISTINCT VENDOR_ID) AS TOTAL_VENDORS
FROM vendor_history GROUP BY ROLLUP (COUNTRY, STATE, CITY)
"""

TOP_LOCATIONS_SQL = """
SELECT CITY || ', ' || STATE AS LOCATION, TOTAL_VENDORS FROM (
  SELECT CITY, STATE, COUNTRY, COUNT(DISTINCT VENDOR_ID) AS TOTAL_VENDORS
  FROM vendor_history GROUP BY CITY, STATE, COUNTRY
  ORDER BY TOTAL_VENDORS DESC, CITY NULLS FIRST, STATE NULLS FIRST, COUNTRY NULLS FIRST LIMIT 10)
"""

TOP_VENDORS_BY_ORDERS_SQL = """
SELECT VENDOR_ID, VENDOR_NAME, TOTAL_ORDERS, PROJECTED_AMOUNT, RATING, CONTRACT_START, CONTRACT_END,
       CITY, STATE, COUNTRY
FROM vendor_history
ORDER BY TOTAL_ORDERS DESC NULLS LAST, VENDOR_ID NULLS FIRST, START_DATE NULLS FIRST, VENDOR_SK LIMIT 10
"""

RATING_DISTRIBUTION_SQL = """
SELECT RATING, COUNT(*) AS NUM_VENDORS FROM vendor_history GROUP BY RATING ORDER BY RATING DESC NULLS LAST
"""

RATING_HISTOGRAM_SQL = """
SELECT RATING, COUNT(*) AS cnt FROM vendor_history WHERE RATING IS NOT NULL GROUP BY RATING ORDER BY RATING
"""

ORDERS_VS_AMOUNT_SQL = """
SELECT TOTAL_ORDERS, PROJECTED_AMOUNT, VENDOR_ID, VENDOR_NAME FROM vendor_history
WHERE TOTAL_ORDERS IS NOT NULL AND PROJECTED_AMOUNT IS NOT NULL
"""

VENDORS_WITHOUT_ORDERS_SQL = """
SELECT VENDOR_ID, VENDOR_NAME, TOTAL_ORDERS FROM vendor_history WHERE TOTAL_ORDERS IS NULL OR TOTAL_ORDERS = 0
"""

CITY_AVG_RATING_SQL = f"""
SELECT CITY, {_AVG2} AS AVG_RATING FROM vendor_history GROUP BY CITY
ORDER BY AVG_RATING DESC NULLS LAST, CITY NULLS FIRST
"""

TOP_VENDORS_BY_AMOUNT_SQL = """
SELECT VENDOR_NAME, SUM(PROJECTED_AMOUNT) AS TOTAL_AMOUNT, CAST(SUM(TOTAL_ORDERS) AS BIGINT) AS TOTAL_ORDERS
FROM vendor_history WHERE VENDOR_NAME IS NOT NULL GROUP BY VENDOR_NAME
HAVING SUM(TOTAL_ORDERS) > 0
ORDER BY TOTAL_AMOUNT DESC NULLS LAST, VENDOR_NAME LIMIT 10
"""

VENDOR_TREND_SQL = f"""
SELECT CONTRACT_START AS start_date, COUNT(DISTINCT VENDOR_ID) AS total_vendors,
       CAST(SUM(TOTAL_ORDERS) AS BIGINT) AS total_orders, {_AVG2} AS avg_rating
FROM vendor_history WHERE CONTRACT_START IS NOT NULL GROUP BY CONTRACT_START ORDER BY start_date
"""

VENDOR_PREVIEW_SQL = """
SELECT * FROM vendor_history ORDER BY VENDOR_ID NULLS FIRST, VENDOR_SK LIMIT 10
"""

GOLD_VENDOR_SUMMARY_SQL = f"""
SELECT VENDOR_ID, VENDOR_NAME, CAST(SUM(TOTAL_ORDERS) AS BIGINT) AS TOTAL_ORDERS,
       SUM(PROJECTED_AMOUNT) AS TOTAL_PROJECTED_AMOUNT, {_AVG2} AS AVG_RATING
FROM vendor_history GROUP BY VENDOR_ID, VENDOR_NAME
"""

CONTRACTS_IN_FORCE_SQL = """
WITH m AS (
  SELECT CONTRACT_START AS s, COALESCE(CONTRACT_END, DATE '9999-12-31') AS e, COALESCE(PROJECTED_AMOUNT, 0) AS amount
  FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY VENDOR_ID ORDER BY VENDOR_SK DESC) AS rn
        FROM vendor_history WHERE IS_CURRENT = 1 AND VENDOR_ID IS NOT NULL) WHERE rn = 1
), v AS (SELECT * FROM m WHERE s IS NOT NULL AND e >= s),
d AS (SELECT s AS day FROM v UNION SELECT e + 1 FROM v WHERE e <> DATE '9999-12-31')
SELECT day, COUNT(s) AS contracts, ROUND(COALESCE(SUM(amount), 0), 2) AS projected_amount
FROM d LEFT JOIN v ON v.s <= day AND v.e >= day GROUP BY day
"""
