"""Dense row numbering over a total order without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned on the ordering columns and sorted within
each partition, then cut from their lineage with a reliable checkpoint: range
bounds come from sampling, and a re-evaluation after a lost executor could pick
other bounds and so other numbers. After the checkpoint each partition is fixed,
so the partition row counts (one number per partition) give exact offsets, and a
row's number is its offset plus its position inside the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendorvault.session import checkpoint_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def _order_column(c: Column | str) -> Column:
    return F.col(c).asc_nulls_first() if isinstance(c, str) else c


def number_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    key: str,
    start: int | Column = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``key``: 1-based dense position in ``order`` plus ``start - 1``.

    ``order`` must be a total order (end it with a unique column); plain names sort
    ascending with NULL first. ``start`` may be a literal or a one-value column
    expression such as a stored maximum key plus one.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    order_cols = [_order_column(c) for c in order]
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = df.repartitionByRange(partitions, *order_cols).sortWithinPartitions(*order_cols).checkpoint(eager=True)
    counts = dict(ranged.groupBy(F.spark_partition_id().alias("p")).count().collect())
    num_parts = ranged.rdd.getNumPartitions()
    offsets, running = [], 0
    for p in range(num_parts):
        offsets.append(running)
        running += counts.get(p, 0)
    pid = F.spark_partition_id()
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets] or [F.lit(0).cast("bigint")]), pid + 1)
    position = F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), _POSITION_BITS)
    base = start if isinstance(start, Column) else F.lit(start)
    return ranged.withColumn(key, (offset + position + base.cast("bigint")).cast("bigint"))
