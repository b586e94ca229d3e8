"""Layered table store with versioned snapshots and appended loads.

Each table lives in ``<root>/<table>/v=<n>/load_no=<k>``. ``write`` starts a new
version with its first load; ``append`` adds a load to the newest version. Either
goes to a new folder and becomes visible only when Spark has committed it (the
``_SUCCESS`` marker), so a job can read a table while it writes to it, and an
interrupted write leaves the table as it was. No stored file is ever changed:
a feed day is replaced by a later load that holds the whole day
(``read_latest``), so the days that received nothing are not rewritten.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_NUMBERED = re.compile(r"^(?:v|load_no)=(\d+)$")


class Warehouse:
    """Bronze, silver, star and gold tables under one root folder (Parquet)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @classmethod
    def scratch(cls, spark: SparkSession, name: str = "warehouse") -> "Warehouse":
        """A new warehouse under the session's shared checkpoint folder."""
        from vendorvault.session import scratch_path

        return cls(spark, scratch_path(spark, name))

    def _numbers(self, folder: str, marker: str = "") -> list[int]:
        """Numbers of the version or load folders in ``folder`` that hold ``marker``, ascending."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(folder)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return []
        out = []
        for status in fs.listStatus(path):
            m = _NUMBERED.match(status.getPath().getName())
            if m and (not marker or fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), marker))):
                out.append(int(m.group(1)))
        return sorted(out)

    def versions(self, table: str) -> list[int]:
        """Committed versions of ``table``, oldest first."""
        return self._numbers(os.path.join(self.root, table), "load_no=000001/_SUCCESS")

    def exists(self, table: str) -> bool:
        return bool(self.versions(table))

    def path(self, table: str, version: int | None = None) -> str:
        if version is None:
            versions = self.versions(table)
            if not versions:
                raise FileNotFoundError(f"table {table} has no committed version under {self.root}")
            version = versions[-1]
        return os.path.join(self.root, table, f"v={version:06d}")

    def _read_loads(self, table: str, version: int | None = None) -> tuple[DataFrame, int]:
        base = self.path(table, version)
        loads = [os.path.join(base, f"load_no={n:06d}") for n in self._numbers(base, "_SUCCESS")]
        return self.spark.read.option("basePath", base).parquet(*loads), len(loads)

    def read(self, table: str, version: int | None = None) -> DataFrame:
        """Rows of every load of the newest version, or of ``version``."""
        return self._read_loads(table, version)[0].drop("load_no")

    def read_latest(self, table: str, key: str) -> DataFrame:
        """For each value of ``key``, a column of few values such as the feed day, the rows of the last load that has it.

        Only later loads can replace rows, so the first one, usually the largest, is not searched for its values.
        """
        rows, loads = self._read_loads(table)
        if loads > 1:
            last = rows.filter("load_no > 1").groupBy(F.col(key).alias("_key")).agg(F.max("load_no").alias("_last"))
            rows = rows.join(F.broadcast(last), rows[key].eqNullSafe(last["_key"]) & (rows["load_no"] < last["_last"]), "left_anti")
        return rows.drop("load_no")

    def write(self, table: str, df: DataFrame, partition_by: list[str] | None = None) -> int:
        """Store ``df`` as the next version of ``table`` and return its number.

        Folders of versions that never committed are skipped, not reused, so a
        half-written folder from a lost job never mixes with new files.
        """
        version = max(self._numbers(os.path.join(self.root, table)), default=0) + 1
        self._store(df, os.path.join(self.path(table, version), "load_no=000001"), partition_by)
        return version

    def append(self, table: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        """Add the rows of ``df`` to ``table``, which is created if it does not exist."""
        if not self.exists(table):
            self.write(table, df, partition_by)
            return
        base = self.path(table)
        load = max(self._numbers(base)) + 1
        self._store(df, os.path.join(base, f"load_no={load:06d}"), partition_by)

    def append_missing(self, table: str, df: DataFrame, keys: list[str], partition_by: list[str] | None = None) -> None:
        """Append the rows of ``df`` whose ``keys`` the table does not hold yet, so a repeated load adds nothing."""
        if self.exists(table):
            df = df.join(self.read(table).select(*keys).distinct(), keys, "left_anti").select(*df.columns)
        self.append(table, df, partition_by)

    def _store(self, df: DataFrame, folder: str, partition_by: list[str] | None) -> None:
        """Write one load. A partitioned one is rebalanced on its partition columns first.

        Each task then writes only a few partition folders: adaptive execution merges
        small folders' rows into one task and splits a hot folder over several.
        """
        if partition_by:
            df = df.hint("rebalance", *partition_by)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(folder)
