"""Cleansing rules for raw vendor text, as Spark column expressions.

Every rule is a composition of built-in functions, so it stays inside whole-stage
code generation and never leaves the JVM. Regular expressions guard every cast:
ANSI mode is on, and a plain cast would either fail or accept more than the rule
allows (``try_cast`` reads ``'1d'`` as a double and ``'0000-01-01'`` as a date).
Anchors use ``\\z`` because Java's ``$`` also matches before a final line break.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendorvault.schema import RAW_COLUMNS

# Integer rule: optional sign and ASCII digits, spaces around allowed.
_INT_TEXT = r"^ *[+-]?[0-9]+ *\z"
# Decimal rule: sign, digits with at most one point and at least one digit, optional exponent.
_DECIMAL_TEXT = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_PHONE_TEXT = r"^[0-9]{10,}\z"
# Year last: day first where the first number can be no month (groups 1 and 2), else month first (3 and 4).
_YEAR_LAST = r"^(?:(1[3-9]|[2-9][0-9])/([0-9]{1,2})|([0-9]{1,2})/([0-9]{1,2}))/([0-9]{4})\z"
_YEAR_FIRST = r"^(?!0000)[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}\z"
_ISO_PREFIX = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([ T][\s\S]*)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def read_int(c: Column | str) -> Column:
    """Integer rule: trimmed optional sign and digits that fit 32 bits, else NULL."""
    c = _col(c)
    return F.when(c.rlike(_INT_TEXT), F.trim(c).try_cast("int"))


def read_double(c: Column | str) -> Column:
    """Decimal rule: trimmed plain or exponent decimal text as the nearest double, else NULL."""
    c = _col(c)
    return F.when(c.rlike(_DECIMAL_TEXT), F.trim(c).try_cast("double"))


def clean_phone(c: Column | str) -> Column:
    """Space-trimmed phone kept only when it is ten or more ASCII digits."""
    t = F.trim(_col(c))
    return F.when(t.rlike(_PHONE_TEXT), t)


def phone_digits(c: Column | str) -> Column:
    """The phone text with every character but ASCII digits removed."""
    return F.regexp_replace(_col(c), r"[^0-9]", "")


def repair_email(c: Column | str) -> Column:
    """Replace every exact lower-case ``[at]`` with ``@``; nothing else changes."""
    return F.replace(_col(c), F.lit("[at]"), F.lit("@"))


def normalize_email(c: Column | str) -> Column:
    """Repair ``[at]``, trim spaces, then lower-case, in that order."""
    return F.lower(F.trim(repair_email(c)))


def upper_name(c: Column | str) -> Column:
    """Full Unicode upper-casing; spaces are kept."""
    return F.upper(_col(c))


def _date_digits(c: Column | str) -> Column:
    """The date text reduced to digits and ``/``, with ``-`` written as ``/``."""
    return F.translate(F.regexp_replace(_col(c), r"[^0-9/\-]", ""), "-", "/")


def mixed_date_text(c: Column | str) -> Column:
    """The reduced date text with its year in front, for ``date_from_text``.

    Compute this once per value in its own projection. Month/day/year goes before day/month/year, and
    the second can only name a real date where the first number is above 12, so one pattern tells them apart.
    """
    return F.regexp_replace(_date_digits(c), _YEAR_LAST, "$5/$2$3/$1$4")


def date_from_text(text: Column | str) -> Column:
    """The real calendar date in year 1 or later that a ``mixed_date_text`` names, else NULL."""
    text = _col(text)
    return F.when(text.rlike(_YEAR_FIRST), F.translate(text, "/", "-").try_cast("date"))


def mixed_date_parts(c: Column | str) -> Column:
    """The reduced date text split at ``/``, for ``layout_from_parts``.

    Compute this once per value in its own projection; the regular expression then runs
    once per value instead of once per layout test.
    """
    return F.split(_date_digits(c), "/", -1)


def _real_date(year: Column, month: Column, day: Column) -> Column:
    """The date when the parts name a real calendar date in year 1 or later, else NULL."""
    fits = (F.length(year) == 4) & (year != "0000") & F.length(month).between(1, 2) & F.length(day).between(1, 2)
    return F.when(fits, F.concat_ws("-", year, month, day).try_cast("date"))


def _layout_candidates(parts: Column) -> tuple[Column, list[tuple[str, Column]]]:
    a, b, d = (F.get(parts, i) for i in range(3))
    three = (F.size(parts) == 3) & (F.length(a) > 0) & (F.length(b) > 0) & (F.length(d) > 0)
    return three, [
        ("ymd", _real_date(a, b, d)),
        ("mdy", _real_date(d, a, b)),
        ("dmy", _real_date(d, b, a)),
    ]


def layout_from_parts(original: Column | str, parts: Column | str) -> Column:
    """Which layout the date rule reads a value with: missing, ymd, mdy, dmy or unreadable."""
    three, candidates = _layout_candidates(_col(parts))
    expr = F.when(_col(original).isNull(), F.lit("missing"))
    for name, cand in candidates:
        expr = expr.when(three & cand.isNotNull(), F.lit(name))
    return expr.otherwise(F.lit("unreadable"))


def with_mixed_dates(df: DataFrame, targets: dict[str, str]) -> DataFrame:
    """Add one date column per ``{output: raw text column}`` by the mixed-layout date rule.

    The cleaned texts are computed in a projection of their own, which the
    optimizer keeps separate because they are expensive and used several times.
    """
    staged = df.withColumns({f"_text_{out}": mixed_date_text(src) for out, src in targets.items()})
    dated = staged.withColumns({out: date_from_text(F.col(f"_text_{out}")) for out in targets})
    return dated.drop(*[f"_text_{out}" for out in targets])


def parse_mixed_date(c: Column | str) -> Column:
    """Mixed-layout date text to a date, as one expression.

    Keep only digits, ``/`` and ``-``; write ``-`` as ``/``; require three numbers;
    try year/month/day, month/day/year and day/month/year in that order. The first
    real calendar date wins, else NULL. For whole columns prefer ``with_mixed_dates``,
    which cleans each value once.
    """
    return date_from_text(mixed_date_text(c))


def date_layout(c: Column | str) -> Column:
    """Which layout ``parse_mixed_date`` reads a value with, as one expression."""
    return layout_from_parts(c, mixed_date_parts(c))


def cast_iso_date(c: Column | str) -> Column:
    """Straight date cast: trimmed text, ``/`` written as ``-``, year first.

    Accepts a four-digit year, one- or two-digit month and day naming a real date,
    followed by nothing or by text starting with a space or ``T``.
    """
    t = F.translate(F.trim(_col(c)), "/", "-")
    ok = t.rlike(_ISO_PREFIX)
    year = F.regexp_extract(t, _ISO_PREFIX, 1)
    month = F.regexp_extract(t, _ISO_PREFIX, 2)
    day = F.regexp_extract(t, _ISO_PREFIX, 3)
    return F.when(ok, _real_date(year, month, day))


def cleanse_vendor_rows(raw: DataFrame, carry: list[str]) -> DataFrame:
    """The 13 cleansed vendor columns, upper-case names, from the raw text columns.

    The ``carry`` columns are kept in front. Contract dates go through a separate
    projection of cleaned texts, so each raw date is cleaned once. All rules together must stay short:
    the JVM only interprets a generated method of more than 8,000 bytes, which takes twice as long.
    """
    staged = raw.select(
        *[F.col(c) for c in carry],
        *[F.col(c) for c in RAW_COLUMNS if c not in carry],
        mixed_date_text("contract_start").alias("_start_text"),
        mixed_date_text("contract_end").alias("_end_text"),
    )
    return staged.select(
        *[F.col(c) for c in carry],
        read_int("vendor_id").alias("VENDOR_ID"),
        upper_name("vendor_name").alias("VENDOR_NAME"),
        F.col("contact_name").alias("CONTACT_NAME"),
        repair_email("contact_email").alias("CONTACT_EMAIL"),
        clean_phone("phone").alias("PHONE"),
        F.col("city").alias("CITY"),
        F.col("state").alias("STATE"),
        F.col("country").alias("COUNTRY"),
        date_from_text("_start_text").alias("CONTRACT_START"),
        date_from_text("_end_text").alias("CONTRACT_END"),
        read_int("total_orders").alias("TOTAL_ORDERS"),
        read_double("projected_amount").alias("PROJECTED_AMOUNT"),
        read_double("rating").alias("RATING"),
    )
