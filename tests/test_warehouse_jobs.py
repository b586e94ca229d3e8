"""Jobs that store tables: daily and landed ingest, CSV folders, late files, measures, deltas and golden records."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

import pytest

from tests.conftest import as_multiset, data_dir
from vendorvault.plans import csv_load, history_views, ingest, landing, matching, pipeline
from vendorvault.schema import LOCATION_COLUMNS, RAW_COLUMNS, VENDOR_COLUMNS
from vendorvault.sources import tables
from vendorvault.sources.warehouse import Warehouse

FOLDERS = pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])


def test_appended_loads_and_replaced_days(spark):
    wh = Warehouse.scratch(spark)
    columns = "day int, id int"
    wh.append("t", spark.createDataFrame([(1, 1), (2, 2)], columns), ["day"])
    wh.append("t", spark.createDataFrame([(2, 3), (None, 4)], columns), ["day"])
    assert as_multiset(wh.read("t").select("day", "id").collect()) == as_multiset([(1, 1), (2, 2), (2, 3), (None, 4)])
    assert as_multiset(wh.read_latest("t", "day").select("day", "id").collect()) == as_multiset([(1, 1), (2, 3), (None, 4)])
    wh.append_missing("t", spark.createDataFrame([(1, 1), (5, 5)], columns), ["id"], ["day"])
    assert wh.read("t").count() == 5
    wh.write("t", spark.createDataFrame([(9, 9)], columns), ["day"])
    assert [tuple(r) for r in wh.read("t").select("day", "id").collect()] == [(9, 9)]
    assert wh.read("t", version=1).count() == 5


def test_only_later_loads_are_searched_for_replaced_days(spark):
    wh = Warehouse.scratch(spark)
    for rows in ([(1, 1), (2, 2), (None, 3), (None, 3)], [(2, 4), (2, 4)], [(None, 5), (3, 6)], [(3, 7)]):
        wh.append("t", spark.createDataFrame(rows, "day int, id int"))
    latest = wh.read_latest("t", "day")
    assert as_multiset(latest.select("day", "id").collect()) == as_multiset([(1, 1), (2, 4), (2, 4), (None, 5), (3, 7)])
    assert re.search(r"PartitionFilters: [^]]*load_no#\d+ > 1", latest._jdf.queryExecution().executedPlan().toString())


def test_landed_lines_are_parsed_once(spark, monkeypatch):
    # Made-up lines: a quoted empty value, a missing one, an empty line, an open quote, a missing field, and a file without a header.
    texts = ["vendor_id,city", '7,""', ",Aa", "", '8,"Bb', "9"]
    lines = spark.createDataFrame([("a_20240102_.csv", n, t) for n, t in enumerate(texts, 1)] + [("b_20240102_.csv", 2, "1,Aa")], "file_name string, line_no int, line string")
    given = []
    monkeypatch.setattr(landing, "store_feed", lambda wh, rows: given.append(rows) or ingest.store_feed(wh, rows))
    wh = Warehouse.scratch(spark)
    landing.load_landed_lines(wh, lines, spark.createDataFrame([], "file_name string, feed_day date, arrived_at timestamp"))
    assert as_multiset(wh.read("bronze_vendor_feed").select("src_line", "vendor_id", "city", "phone").collect()) == as_multiset([(2, "7", "", None), (3, None, "Aa", None)])
    bad = [("a_20240102_.csv", 5, '8,"Bb'), ("a_20240102_.csv", 6, "9"), ("b_20240102_.csv", 2, "1,Aa")]
    assert as_multiset(wh.read("quarantine_landed_lines").select("file_name", "line_no", "line").collect()) == as_multiset(bad)
    assert "regexp_extract_all" not in given[0]._jdf.queryExecution().toString()


@FOLDERS
def test_landed_files_join_the_daily_table_once(spark, folder_name):
    folder = data_dir(folder_name)
    wh = Warehouse.scratch(spark)
    ingest.ingest_daily_feed(spark, folder, wh)
    quarantined = as_multiset(landing.malformed_line_quarantine(spark, folder).collect())
    combined = ingest.cleanse_feed(pipeline.all_feed_rows(spark, folder)).select("FEED_DAY", *VENDOR_COLUMNS)
    want_daily = as_multiset(combined.collect())
    alone = as_multiset(landing.ingest_landed_files(spark, folder).collect())
    for _ in range(2):
        assert as_multiset(landing.ingest_landed_files(spark, folder, wh).collect()) == alone
        assert as_multiset(ingest.daily_rows(wh).collect()) == want_daily
        assert as_multiset(wh.read("quarantine_landed_lines").select("file_name", "line_no", "line").collect()) == quarantined
        assert wh.read("bronze_vendor_feed").count() == pipeline.all_feed_rows(spark, folder).count()


def test_warehouse_from_csv_folders(spark, tmp_path):
    # Made-up deliveries: quoted and reordered headers, a broken line, a row without id, a vendor sent twice.
    initial, daily = tmp_path / "initial", tmp_path / "daily"
    initial.mkdir()
    daily.mkdir()
    (initial / "first.csv").write_text('"vendor_id","vendor_name","city"\n"1","old","Oslo"\n2,"two, too",\n"1","new","Rome"\n,"none","Bonn"\n')
    (daily / "vendors_20240301_s.csv").write_text('city,vendor_id,rating\nParis,1,4.5\n"broken,2,1\nLima,3,x\n')
    manifest = spark.createDataFrame(
        [("vendors_20240301_s.csv", dt.date(2024, 3, 2), dt.datetime(2024, 3, 2, 5))],
        "file_name string, feed_day date, arrived_at timestamp",
    )
    wh = Warehouse.scratch(spark)
    for _ in range(2):
        got = csv_load.load_csv_folders(wh, str(initial), str(daily), manifest)
        rows = {tuple(r) for r in got.select("DELIVERY", "VENDOR_ID", "VENDOR_NAME", "CITY", "RATING").collect()}
        assert rows == {
            ("initial", 1, "NEW", "Rome", None),
            ("initial", 2, "TWO, TOO", None, None),
            ("2024-03-02", 1, None, "Paris", 4.5),
            ("2024-03-02", 3, None, "Lima", None),
        }
        bad = [tuple(r) for r in wh.read("quarantine_landed_lines").collect()]
        assert bad == [("vendors_20240301_s.csv", 3, '"broken,2,1')]
        assert wh.read("quarantine_vendor_snapshot").count() == 1
        assert wh.read("bronze_vendor_feed").count() == 2


def test_line_numbers_of_a_file_read_in_splits(spark, tmp_path):
    from vendorvault.sources.csv_files import read_csv_lines

    text = [f"line {i} " + "x" * (i % 50) for i in range(1, 2001)]
    (tmp_path / "a.csv").write_text("\n".join(text) + "\n")
    (tmp_path / "b.csv").write_text("only\r\n\nlast")
    limit = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        got = {(r["file_name"], r["line_no"]): r["line"] for r in read_csv_lines(spark, str(tmp_path)).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", limit)
    want = {("a.csv", i): line for i, line in enumerate(text, 1)}
    assert got == {**want, ("b.csv", 1): "only\r", ("b.csv", 2): "", ("b.csv", 3): "last"}


@FOLDERS
def test_golden_records(spark, folder_name):
    folder = data_dir(folder_name)
    wh = Warehouse.scratch(spark)
    got = {r["golden_id"]: r for r in matching.merge_duplicate_vendors(spark, folder, wh).collect()}
    cluster = {r["VENDOR_ID"]: r["cluster_id"] for r in matching.vendor_identity_clusters(spark, folder).collect()}
    groups = defaultdict(list)
    for r in history_views.current_vendor_master(spark, folder).collect():
        groups[cluster.get(r["VENDOR_ID"], r["VENDOR_ID"])].append(r)
    assert set(got) == set(groups)
    for golden, rows in groups.items():
        rows.sort(key=lambda r: (r["START_DATE"], r["VENDOR_SK"]), reverse=True)
        g = got[golden]
        assert golden == min(r["VENDOR_ID"] for r in rows) and g["members"] == len(rows)
        for c in ["VENDOR_NAME", "CONTACT_NAME", "CONTACT_EMAIL", "PHONE"]:
            assert g[c] == next((r[c] for r in rows if r[c] is not None), None)
        address = next((r for r in rows if any(r[c] is not None for c in LOCATION_COLUMNS)), None)
        assert [g[c] for c in LOCATION_COLUMNS] == [address[c] if address else None for c in LOCATION_COLUMNS]
        for c in ["TOTAL_ORDERS", "PROJECTED_AMOUNT"]:
            known = [r[c] for r in rows if r[c] is not None]
            assert g[c] == (pytest.approx(sum(known)) if known else None)
    crosswalk = {r["VENDOR_ID"]: r["golden_id"] for r in wh.read("vendor_crosswalk").collect()}
    assert crosswalk == {r["VENDOR_ID"]: g for g, rows in groups.items() for r in rows}


def test_feed_rows_are_stored_once_as_they_come(spark):
    wh = Warehouse.scratch(spark)
    day = dt.date(2024, 1, 2)
    columns = ", ".join(["FEED_DAY date", "loaded_at timestamp", "src_line int", "feed_file string", *[f"{c} string" for c in RAW_COLUMNS]])
    row = lambda feed_day, line, file, vendor: (feed_day, dt.datetime(2024, 1, 3, line), line, file, vendor, *[None] * (len(RAW_COLUMNS) - 1))
    ingest.store_feed(wh, spark.createDataFrame([row(day, 1, "a", "1"), row(None, 2, "b", "1")], columns))
    ingest.store_feed(wh, spark.createDataFrame([row(None, 2, "b", "1"), row(None, 3, "c", "2")], columns))
    assert not wh.exists("feed_batch")
    assert as_multiset(wh.read("bronze_vendor_feed").select("feed_file").collect()) == as_multiset([("a",), ("b",), ("c",)])
    assert as_multiset(ingest.daily_rows(wh).select("FEED_DAY", "VENDOR_ID").collect()) == as_multiset([(day, 1), (None, 1), (None, 2)])
