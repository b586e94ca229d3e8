"""Aggregate expressions shared by the reports and marts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def avg_rating(c: str = "RATING") -> Column:
    """Mean of the non-NULL values rounded half up to two decimals.

    Spark rounds a double through its shortest decimal form, so a mean printed as
    ``x.xx5`` goes up, as the reports require.
    """
    return F.round(F.avg(F.col(c)), 2)


def sum_long(c: str) -> Column:
    """Sum ignoring NULLs as BIGINT; NULL when every value is NULL."""
    return F.sum(F.col(c).cast("bigint"))


def distinct_count(c: str) -> Column:
    """Number of distinct non-NULL values."""
    return F.count_distinct(F.col(c))


def vendor_bucket() -> Column:
    """Which stretch of vendor ids a row belongs to; each has bitmaps of its own. NULL ids form one more."""
    return F.bitmap_bucket_number("VENDOR_ID").alias("_bucket")


def vendor_set(only: Column | None = None) -> Column:
    """Bitmap of the distinct vendors in one ``vendor_bucket``, counted by ``bitmap_count`` and merged by ``bitmap_or_agg``.

    Rows without an id, and those for which ``only`` does not hold, are left out.
    """
    place = F.bitmap_bit_position("VENDOR_ID")
    return F.bitmap_construct_agg(place if only is None else F.when(only, place))


def exact_parts(c: str) -> dict[str, Column]:
    """Parts of a number whose sums can also be taken back exactly, for totals that rise and fall; NULL counts as 0.

    Numbers that fit a decimal are added as such. Larger ones are added as doubles and counted, so that
    nothing of them stays once all are gone; infinite ones are only counted. ``exact_total`` puts sums
    of the parts together again.
    """
    given = F.coalesce(F.col(c), F.lit(0.0))
    infinite, huge = F.abs(given) == float("inf"), F.abs(given) >= 1e22
    return {
        f"_{c}": F.when(~huge, given).otherwise(0.0).cast("decimal(28,6)"),
        f"_{c}_huge": (huge & ~infinite).cast("int"),
        f"_{c}_rough": F.when(huge & ~infinite, given).otherwise(0.0),
        f"_{c}_endless": F.when(infinite, F.signum(given)).otherwise(0.0),
    }


def exact_total(c: str) -> Column:
    """The double that the summed ``exact_parts`` of a column stand for."""
    exact, endless = F.col(f"_{c}").cast("double"), F.col(f"_{c}_endless")
    return F.when(endless != 0, endless * float("inf")).when(F.col(f"_{c}_huge") > 0, exact + F.col(f"_{c}_rough")).otherwise(exact)
