"""Stored tables by name in Spark's catalog, so that they can be read with ``spark.table`` and plain SQL.

A table's rows are a version folder of a ``Warehouse``. Publishing points the name at the newest
version; the folder of the version before is left as it is, so running readers are not disturbed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorvault.sources.warehouse import Warehouse


def publish(warehouse: Warehouse, stored: str, name: str, columns: list[str] | None = None) -> None:
    """Let ``name`` (``schema.table``) stand for the newest version of the warehouse's table ``stored``, or some ``columns`` of it.

    A table published before under that name gives way, whatever its columns were.
    """
    spark, (schema, table) = warehouse.spark, name.split(".")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{schema}` LOCATION '{warehouse.root}/{schema}.db'")
    spark.sql(f"DROP TABLE IF EXISTS `{schema}`.`{table}`")
    path = f"{warehouse.path(stored)}/load_no=000001"
    schema_of = spark.read.parquet(path).select(*columns).schema if columns else None
    spark.catalog.createTable(name, path=path, source="parquet", schema=schema_of)


def open_tables(spark: SparkSession, names: Iterable[str]) -> dict[str, DataFrame]:
    """The published tables of the given names."""
    return {name: spark.table(name) for name in names}


def column_counts(spark: SparkSession, names: Iterable[str]) -> DataFrame:
    """One row per column of each published table: its position, type and number of values that are present."""
    found = None
    for name, rows in open_tables(spark, names).items():
        schema, table = name.split(".")
        counts = rows.agg(*[F.count(F.col(f"`{c}`")).alias(c) for c in rows.columns])
        columns = F.array(*[F.struct(F.lit(i).alias("ordinal_position"), F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                                     F.col(f"`{f.name}`").alias("non_null_count")) for i, f in enumerate(rows.schema, 1)])
        listed = counts.select(F.lit(schema).alias("table_schema"), F.lit(table).alias("table_name"), F.inline(columns))
        found = listed if found is None else found.unionByName(listed)
    return found
