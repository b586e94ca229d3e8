"""Edge cases of each cleansing rule, on small made-up values."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from vendorvault.functions import cleanse
from vendorvault.schema import RAW_COLUMNS

D = dt.date


def _apply(spark, rule, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(rule(F.col("x"))).collect()]


@pytest.mark.parametrize(
    "raw,want",
    [
        ("9000000001", "9000000001"),
        (" 9000000001 ", "9000000001"),
        ("0123456789", "0123456789"),
        ("919000000001", "919000000001"),
        ("900000001", None),
        ("900-000-0001", None),
        ("+919000000001", None),
        ("(900) 000-0001", None),
        ("9000000001 x12", None),
        ("", None),
        (None, None),
    ],
)
def test_clean_phone(spark, raw, want):
    assert _apply(spark, cleanse.clean_phone, [raw]) == [want]


def test_clean_phone_is_idempotent(spark):
    values = ["9000000001", " 9000000001 ", "900-000-0001", None]
    once = _apply(spark, cleanse.clean_phone, values)
    assert _apply(spark, cleanse.clean_phone, once) == once


@pytest.mark.parametrize(
    "raw,want",
    [("a[at]example.com", "a@example.com"), ("a[at]b[at]c", "a@b@c"), ("a[AT]example.com", "a[AT]example.com"), (None, None)],
)
def test_repair_email(spark, raw, want):
    assert _apply(spark, cleanse.repair_email, [raw]) == [want]


@pytest.mark.parametrize(
    "raw,want",
    [(" A[at]Example.com ", "a@example.com"), ("A[AT]Example.com", "a[at]example.com"), (None, None)],
)
def test_normalize_email(spark, raw, want):
    assert _apply(spark, cleanse.normalize_email, [raw]) == [want]


def test_upper_name_full_mapping(spark):
    assert _apply(spark, cleanse.upper_name, ["straße", " acme ", "大川物産", None]) == ["STRASSE", " ACME ", "大川物産", None]


@pytest.mark.parametrize(
    "raw,want",
    [
        ("2023-01-15", D(2023, 1, 15)),
        (" 2023-01-15# ", D(2023, 1, 15)),
        ("2023-01-1 5", D(2023, 1, 15)),
        ("2023/1/5", D(2023, 1, 5)),
        ("03/04/2023", D(2023, 3, 4)),
        ("13/04/2023", D(2023, 4, 13)),
        ("04-13-2023", D(2023, 4, 13)),
        ("2024-02-29", D(2024, 2, 29)),
        ("9999-12-31", D(9999, 12, 31)),
        ("2023-02-29", None),
        ("31/04/2023", None),
        ("2023/13/01", None),
        ("0000-01-01", None),
        ("01/02/23", None),
        ("20230115", None),
        ("15.01.2023", None),
        ("15-Jan-2023", None),
        ("2023-01-15 10:30:00", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_mixed_date(spark, raw, want):
    assert _apply(spark, cleanse.parse_mixed_date, [raw]) == [want]


@pytest.mark.parametrize(
    "raw,layout",
    [("2023-01-15", "ymd"), ("03/04/2023", "mdy"), ("13/04/2023", "dmy"), ("n/a", "unreadable"), (None, "missing")],
)
def test_date_layout(spark, raw, layout):
    assert _apply(spark, cleanse.date_layout, [raw]) == [layout]


@pytest.mark.parametrize(
    "raw,want",
    [
        ("2023-01-15", D(2023, 1, 15)),
        (" 2023/1/5 ", D(2023, 1, 5)),
        ("2023-01-15T10:30:00", D(2023, 1, 15)),
        ("2023-01-15 10:30", D(2023, 1, 15)),
        ("2023-01-15#", None),
        ("03/04/2023", None),
        ("15-01-2023", None),
        ("2023-02-29", None),
        ("2023-01", None),
        (None, None),
    ],
)
def test_cast_iso_date(spark, raw, want):
    assert _apply(spark, cleanse.cast_iso_date, [raw]) == [want]


@pytest.mark.parametrize(
    "raw,want",
    [(" 7 ", 7), ("007", 7), ("-3", -3), ("+4", 4), ("12.0", None), ("1,200", None), ("V-12", None), ("", None),
     ("2147483648", None), ("2147483647", 2147483647), (None, None)],
)
def test_read_int(spark, raw, want):
    assert _apply(spark, cleanse.read_int, [raw]) == [want]


@pytest.mark.parametrize(
    "raw,want",
    [("12.50", 12.5), (" 1e3 ", 1000.0), (".5", 0.5), ("3.", 3.0), ("-2E-1", -0.2), ("1,234.50", None),
     ("$12.00", None), ("five", None), ("1d", None), ("NaN", None), ("", None), (None, None)],
)
def test_read_double(spark, raw, want):
    assert _apply(spark, cleanse.read_double, [raw]) == [want]


def test_phone_digits(spark):
    assert _apply(spark, cleanse.phone_digits, ["+91-900 000 0001", "abc", None]) == ["919000000001", "", None]


def test_rules_together_stay_short_enough_to_be_compiled(spark, capsys):
    raw = spark.range(1).select(*[F.col("id").cast("string").alias(c) for c in RAW_COLUMNS])
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        cleanse.cleanse_vendor_rows(raw, []).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:([0-9]+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
