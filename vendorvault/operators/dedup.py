"""Keep one row per key, chosen by an explicit order.

The survivor is the first row of ``row_number()`` over the key, ordered by the
given columns descending, filtered to rank 1. Spark plans that as a
``WindowGroupLimit`` on each map task before the shuffle, so a hot key (one
aggregator account sending a tenth of all rows) shrinks to one row per task
instead of landing whole on one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per distinct ``keys`` (NULL keys form their own group).

    The row with the greatest ``order`` tuple survives; rows equal in every
    ordering column must be copies, so which of them survives does not matter.
    Output columns are those of ``df`` in their original order.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    ranked = df.withColumn("_rank", F.row_number().over(w))
    return ranked.filter(F.col("_rank") == 1).select(*df.columns)
