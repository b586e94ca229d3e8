"""Star schema and gold marts built from the vendor history.

The three dimensions keep one row per history version, numbered by their own
natural order; the fact has one row per version too. Numbering uses the
distributed numbering operator, so no step funnels the history through one task.
A fact row's location and contract-date keys are the smallest dimension keys of
its natural values: the first key of each value group, found by a grouped
``min`` (map-side combined, so a location shared by a third of all rows costs
one partial row per task) and joined back NULL-safely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorvault.operators.numbering import number_rows
from vendorvault.plans import reports
from vendorvault.plans.history import apply_daily_changes
from vendorvault.schema import LOCATION_COLUMNS, VENDOR_COLUMNS
from vendorvault.sources import tables
from vendorvault.sources.warehouse import Warehouse

# Key of each dimension without repeats, its table and its columns.
DISTINCT_DIMENSIONS = {
    "VENDOR_SK": ("distinct_vendor", ["VENDOR_ID", "VENDOR_NAME", "CONTACT_NAME", "CONTACT_EMAIL", "PHONE"]),
    "LOCATION_SK": ("distinct_location", LOCATION_COLUMNS),
    "DATE_SK": ("distinct_contract_dates", ["CONTRACT_START", "CONTRACT_END"]),
}
MEASURES = ["TOTAL_ORDERS", "PROJECTED_AMOUNT", "RATING"]


def _numbered_history(h: DataFrame) -> DataFrame:
    """History rows numbered by VENDOR_ID (NULL first), then history key: FACT_SK."""
    return number_rows(h, ["VENDOR_ID", "VENDOR_SK"], key="FACT_SK")


def vendor_dimension_of(numbered: DataFrame) -> DataFrame:
    return numbered.select(
        F.col("FACT_SK").alias("VENDOR_SK"), "VENDOR_ID", "VENDOR_NAME", "CONTACT_NAME", "CONTACT_EMAIL", "PHONE"
    )


def location_dimension_of(h: DataFrame) -> DataFrame:
    numbered = number_rows(h.select(*LOCATION_COLUMNS, "VENDOR_SK"), [*LOCATION_COLUMNS, "VENDOR_SK"], key="LOCATION_SK")
    return numbered.select("LOCATION_SK", *LOCATION_COLUMNS)


def contract_date_dimension_of(h: DataFrame) -> DataFrame:
    cols = ["CONTRACT_START", "CONTRACT_END"]
    numbered = number_rows(h.select(*cols, "VENDOR_SK"), [*cols, "VENDOR_SK"], key="DATE_SK")
    return numbered.select("DATE_SK", *cols)


def _first_keys(dim: DataFrame, natural: list[str], key: str) -> DataFrame:
    """Smallest key per distinct natural value."""
    return dim.groupBy(*natural).agg(F.min(key).alias(key))


def _null_safe_join(left: DataFrame, right: DataFrame, natural: list[str]) -> DataFrame:
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") for c in natural], *[c for c in right.columns if c not in natural])
    cond = None
    for c in natural:
        eq = left[c].eqNullSafe(renamed[f"_r_{c}"])
        cond = eq if cond is None else cond & eq
    return left.join(renamed, cond, "left").drop(*[f"_r_{c}" for c in natural])


def fact_of(numbered: DataFrame, location_dim: DataFrame, date_dim: DataFrame) -> DataFrame:
    """One fact row per history row with its three dimension keys and the measures."""
    loc = _first_keys(location_dim, LOCATION_COLUMNS, "LOCATION_SK")
    dates = _first_keys(date_dim, ["CONTRACT_START", "CONTRACT_END"], "DATE_SK")
    with_loc = _null_safe_join(numbered, loc, LOCATION_COLUMNS)
    with_dates = _null_safe_join(with_loc, dates, ["CONTRACT_START", "CONTRACT_END"])
    return with_dates.select(
        "FACT_SK",
        F.col("FACT_SK").alias("VENDOR_SK"),
        "LOCATION_SK",
        "DATE_SK",
        "VENDOR_ID",
        "TOTAL_ORDERS",
        "PROJECTED_AMOUNT",
        "RATING",
    )


def build_star(h: DataFrame) -> dict[str, DataFrame]:
    """The vendor, location and contract-date dimensions and the fact, as DataFrames."""
    numbered = _numbered_history(h)
    location_dim = location_dimension_of(h)
    date_dim = contract_date_dimension_of(h)
    return {
        "dim_vendor": vendor_dimension_of(numbered),
        "dim_location": location_dim,
        "dim_contract_dates": date_dim,
        "fact_vendor": fact_of(numbered, location_dim, date_dim),
    }


def vendor_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return vendor_dimension_of(_numbered_history(tables.vendor_history(spark, folder)))


def location_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return location_dimension_of(tables.vendor_history(spark, folder))


def contract_date_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return contract_date_dimension_of(tables.vendor_history(spark, folder))


def distinct_location_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """One key per distinct city, state and country (NULL is a value)."""
    distinct = tables.vendor_history(spark, folder).select(*LOCATION_COLUMNS).distinct()
    return number_rows(distinct, LOCATION_COLUMNS, key="LOCATION_SK").select("LOCATION_SK", *LOCATION_COLUMNS)


def build_dimension(df: DataFrame, columns: list[str], key: str) -> DataFrame:
    """Each distinct combination of ``columns`` once, numbered in their order; NULL is a value."""
    return number_rows(df.select(*columns).distinct(), columns, key=key).select(key, *columns)


def build_fact(df: DataFrame, dimensions: dict[str, DataFrame], measures: list[str], key: str) -> DataFrame:
    """Each distinct combination of dimension keys and ``measures`` once, numbered in their order.

    ``dimensions`` maps key names to tables of ``build_dimension``; their other columns find the key.
    """
    for name, dimension in dimensions.items():
        df = _null_safe_join(df, dimension, [c for c in dimension.columns if c != name])
    return build_dimension(df, [*dimensions, *measures], key)


def build_distinct_star(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Store distinct vendor, location and contract-date dimensions and a fact table in which equal facts collapse."""
    history = tables.vendor_history(spark, folder).drop("VENDOR_SK")
    warehouse = warehouse or Warehouse.scratch(spark)
    stored = {}
    for key, (table, columns) in DISTINCT_DIMENSIONS.items():
        warehouse.write(table, build_dimension(history, columns, key))
        stored[key] = warehouse.read(table)
    warehouse.write("distinct_fact", build_fact(history, stored, MEASURES, "FACT_SK"))
    return warehouse.read("distinct_fact")


def extend_dimension(stored: DataFrame, df: DataFrame, columns: list[str], key: str) -> DataFrame:
    """``stored`` and, numbered after its largest key in their order, the combinations of ``columns`` that it lacks."""
    new = df.select(*columns).distinct().subtract(stored.select(*columns))
    largest = stored.agg(F.max(key)).first()[0] or 0
    return stored.select(key, *columns).unionByName(number_rows(new, columns, key, largest + 1).select(key, *columns))


def refresh_distinct_star(warehouse: Warehouse, history: DataFrame) -> DataFrame:
    """Bring the stored distinct star up to date with ``history``; rows that it holds keep their keys.

    Each table is stored as its next version. Refreshing again from the same history adds nothing.
    """
    history = history.drop("VENDOR_SK")
    for key, (table, columns) in DISTINCT_DIMENSIONS.items():
        warehouse.write(table, extend_dimension(warehouse.read(table), history, columns, key))
        history = _null_safe_join(history, warehouse.read(table), columns)
    warehouse.write("distinct_fact", extend_dimension(warehouse.read("distinct_fact"), history, [*DISTINCT_DIMENSIONS, *MEASURES], "FACT_SK"))
    return warehouse.read("distinct_fact")


def refresh_star_keeping_keys(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Apply the loaded feed and refresh the distinct star, so that keys saved in reports and extracts stay valid."""
    warehouse = warehouse or Warehouse.scratch(spark)
    build_distinct_star(spark, folder, warehouse)
    return refresh_distinct_star(warehouse, apply_daily_changes(spark, folder, warehouse))


# Plain SQL (DuckDB dialect) stating what build_distinct_star returns.
BUILD_DISTINCT_STAR_SQL = """
WITH k AS (
  SELECT dense_rank() OVER (ORDER BY VENDOR_ID NULLS FIRST, VENDOR_NAME NULLS FIRST, CONTACT_NAME NULLS FIRST,
                                     CONTACT_EMAIL NULLS FIRST, PHONE NULLS FIRST) AS VENDOR_SK,
         dense_rank() OVER (ORDER BY CITY NULLS FIRST, STATE NULLS FIRST, COUNTRY NULLS FIRST) AS LOCATION_SK,
         dense_rank() OVER (ORDER BY CONTRACT_START NULLS FIRST, CONTRACT_END NULLS FIRST) AS DATE_SK,
         TOTAL_ORDERS, PROJECTED_AMOUNT, RATING
  FROM vendor_history
)
SELECT row_number() OVER (ORDER BY VENDOR_SK, LOCATION_SK, DATE_SK, TOTAL_ORDERS NULLS FIRST,
                                   PROJECTED_AMOUNT NULLS FIRST, RATING NULLS FIRST) AS FACT_SK, *
FROM (SELECT DISTINCT * FROM k)
"""


def store_star(warehouse: Warehouse, h: DataFrame) -> dict[str, DataFrame]:
    """Write the dimensions and the fact as new versions and return the stored tables."""
    star = build_star(h)
    for name, df in star.items():
        warehouse.write(name, df)
    return {name: warehouse.read(name) for name in star}


def build_star_schema(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Build (and with a warehouse, store) the star; returns the fact table."""
    h = tables.vendor_history(spark, folder)
    return store_star(warehouse or Warehouse.scratch(spark), h)["fact_vendor"]


def _used_rows(dimension: DataFrame, fact: DataFrame, key: str) -> DataFrame:
    """The dimension rows that facts point at: one per distinct value, where the dimension has one per version."""
    return dimension.join(fact.select(key).distinct(), key, "left_semi")


def vendor_detail(star: dict[str, DataFrame]) -> DataFrame:
    """Flatten the star: each fact row with the 13 vendor columns of its history row.

    Locations and contract dates are first reduced to the keys that facts use. What is left is
    short, so a location that a third of all facts share is joined without moving them to one task.
    """
    fact = star["fact_vendor"]
    vendor = star["dim_vendor"].select(
        F.col("VENDOR_SK").alias("_v_sk"), "VENDOR_NAME", "CONTACT_NAME", "CONTACT_EMAIL", "PHONE"
    )
    loc = _used_rows(star["dim_location"], fact, "LOCATION_SK").select(F.col("LOCATION_SK").alias("_l_sk"), *LOCATION_COLUMNS)
    dates = _used_rows(star["dim_contract_dates"], fact, "DATE_SK").select(F.col("DATE_SK").alias("_d_sk"), "CONTRACT_START", "CONTRACT_END")
    joined = (
        fact.join(vendor, fact["VENDOR_SK"] == vendor["_v_sk"], "inner")
        .join(loc, fact["LOCATION_SK"] == loc["_l_sk"], "left")
        .join(dates, fact["DATE_SK"] == dates["_d_sk"], "left")
    )
    return joined.select("FACT_SK", *VENDOR_COLUMNS)


def store_gold(warehouse: Warehouse, star: dict[str, DataFrame]) -> DataFrame:
    """Refresh the detail, vendor summary and location summary marts from the star."""
    warehouse.write("gold_vendor_detail", vendor_detail(star))
    detail = warehouse.read("gold_vendor_detail")
    warehouse.write("gold_vendor_summary", reports.gold_vendor_summary(None, None, history=detail))
    warehouse.write("gold_location_summary", reports.gold_location_summary(None, None, history=detail))
    return detail


# Plain SQL (DuckDB dialect) stating what each query returns: global numbering written the plain way.
VENDOR_DIMENSION_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY VENDOR_ID NULLS FIRST, VENDOR_SK) AS BIGINT) AS VENDOR_SK,
       VENDOR_ID, VENDOR_NAME, CONTACT_NAME, CONTACT_EMAIL, PHONE
FROM vendor_history
"""

LOCATION_DIMENSION_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY CITY NULLS FIRST, STATE NULLS FIRST, COUNTRY NULLS FIRST, VENDOR_SK) AS BIGINT)
         AS LOCATION_SK, CITY, STATE, COUNTRY
FROM vendor_history
"""

CONTRACT_DATE_DIMENSION_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY CONTRACT_START NULLS FIRST, CONTRACT_END NULLS FIRST, VENDOR_SK) AS BIGINT)
         AS DATE_SK, CONTRACT_START, CONTRACT_END
FROM vendor_history
"""

DISTINCT_LOCATION_DIMENSION_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY CITY NULLS FIRST, STATE NULLS FIRST, COUNTRY NULLS FIRST) AS BIGINT)
         AS LOCATION_SK, CITY, STATE, COUNTRY
FROM (SELECT DISTINCT CITY, STATE, COUNTRY FROM vendor_history)
"""

BUILD_STAR_SCHEMA_SQL = """
WITH h AS (SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY VENDOR_ID NULLS FIRST, VENDOR_SK) AS BIGINT) AS FACT_SK,
                  CAST(ROW_NUMBER() OVER (ORDER BY CITY NULLS FIRST, STATE NULLS FIRST, COUNTRY NULLS FIRST, VENDOR_SK) AS BIGINT) AS L_SK,
                  CAST(ROW_NUMBER() OVER (ORDER BY CONTRACT_START NULLS FIRST, CONTRACT_END NULLS FIRST, VENDOR_SK) AS BIGINT) AS D_SK
           FROM vendor_history)
SELECT FACT_SK, FACT_SK AS VENDOR_SK,
       MIN(L_SK) OVER (PARTITION BY CITY, STATE, COUNTRY) AS LOCATION_SK,
       MIN(D_SK) OVER (PARTITION BY CONTRACT_START, CONTRACT_END) AS DATE_SK,
       VENDOR_ID, TOTAL_ORDERS, PROJECTED_AMOUNT, RATING
FROM h
"""

BUILD_GOLD_MARTS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY VENDOR_ID NULLS FIRST, VENDOR_SK) AS BIGINT) AS FACT_SK,
       VENDOR_ID, VENDOR_NAME, CONTACT_NAME, CONTACT_EMAIL, PHONE, CITY, STATE, COUNTRY,
       CONTRACT_START, CONTRACT_END, TOTAL_ORDERS, PROJECTED_AMOUNT, RATING
FROM vendor_history
"""


def build_gold_marts(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Build the star from the history, then the marts; returns the vendor detail mart."""
    h = tables.vendor_history(spark, folder)
    warehouse = warehouse or Warehouse.scratch(spark)
    return store_gold(warehouse, store_star(warehouse, h))
