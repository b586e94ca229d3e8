"""Fate of feed rows, recovered vendor ids, the history as known, KPI trend and star refresh against plain Python."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

import pytest

from tests.conftest import as_multiset, data_dir
from vendorvault.plans import history_views, ingest, lineage, reports, star
from vendorvault.schema import  VENDOR_COLUMNS
from vendorvault.sources import tables
from vendorvault.sources.warehouse import Warehouse

FOLDERS = pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])


@FOLDERS
def test_lost_vendor_ids_are_found_again(spark, folder_name):
    folder = data_dir(folder_name)
    wh = Warehouse.scratch(spark)
    got = {(r["origin"], r["file_name"], r["line_no"]): (r["vendor_id"], r["found_vendor_id"], r["evidence"]) for r in lineage.recover_rejected_rows(spark, folder, wh).collect()}
    versions = {(r["VENDOR_ID"], r["VENDOR_NAME"], r["CONTACT_EMAIL"], r["PHONE"]) for r in tables.vendor_history(spark, folder).collect() if r["VENDOR_ID"] is not None}
    raw = lineage.rejected_rows(spark, folder).withColumnRenamed("vendor_id", "_raw_id")
    rows = ingest.cleanse_rows(raw.selectExpr("*", "_raw_id as vendor_id"), ["origin", "file_name", "line_no", "_raw_id"]).collect()
    want, judged = {}, {}
    for r in rows:
        text = re.sub(r"\.0\Z", "", re.sub("^V-", "", (r["_raw_id"] or "").strip(" ")))
        number = int(text) if re.fullmatch(r" *[+-]?[0-9]+ *", text) and -(2**31) <= int(text) < 2**31 else None
        items = (number, r["VENDOR_NAME"], r["CONTACT_EMAIL"], r["PHONE"])
        if items not in judged:
            evidence = defaultdict(int)
            for v in versions:
                evidence[v[0]] = max(evidence[v[0]], sum(a == b and a not in (None, "") for a, b in zip(items, v, strict=True)))
            most = max(evidence.values(), default=0)
            best = [v for v, n in evidence.items() if n == most]
            judged[items] = (best[0] if most >= 2 and len(best) == 1 else None, most)
        want[r["origin"], r["file_name"], r["line_no"]] = (r["_raw_id"], *judged[items])
    assert got == want
    assert wh.read("recovered_rows").count() == sum(f is not None for _, f, _ in want.values())
    assert wh.read("recovered_rows").columns[3:] == VENDOR_COLUMNS
    assert wh.read("rows_without_vendor").count() == sum(f is None for _, f, _ in want.values())


@FOLDERS
def test_kpis_of_each_day(spark, folder_name):
    folder = data_dir(folder_name)
    got = {r["FEED_DAY"]: tuple(r)[1:] for r in reports.kpi_trend(spark, folder).collect()}
    measures = lambda r: (r["TOTAL_ORDERS"], r["PROJECTED_AMOUNT"], r["RATING"])
    latest = {r["VENDOR_ID"]: measures(r) for r in history_views.current_vendor_master(spark, folder).collect()}
    feed = defaultdict(list)
    for r in ingest.cleansed_loaded_feed(spark, folder).collect():
        feed[r["FEED_DAY"]].append(r)
    assert got.keys() == feed.keys()
    for day in sorted(feed):
        latest.update((r["VENDOR_ID"], measures(r)) for r in feed[day])
        orders, amounts, ratings = ([v for v in column if v is not None] for column in zip(*latest.values(), strict=True))
        vendors, active, total_orders, amount, rating = got[day]
        assert (vendors, active, total_orders) == (len(latest), sum(o > 0 for o in orders), sum(orders) if orders else None)
        assert amount == (pytest.approx(sum(amounts)) if amounts else None)
        assert rating == (pytest.approx(sum(ratings) / len(ratings), abs=0.00501) if ratings else None)


def test_kpis_where_nothing_is_known(spark):
    kind = "FEED_DAY date, VENDOR_ID int, TOTAL_ORDERS int, PROJECTED_AMOUNT double, RATING double"
    one, two = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    feed = spark.createDataFrame([(one, 1, 5, 1e30, 4.0), (two, 1, None, None, None)], kind)
    found = reports.kpis_by_day(feed.limit(0), feed).collect()
    assert sorted(tuple(r) for r in found) == [(one, 1, 1, 5, 1e30, 4.0), (two, 1, 0, None, None, None)]


@FOLDERS
def test_refreshed_star_keeps_its_keys(spark, folder_name):
    folder = data_dir(folder_name)
    wh = Warehouse.scratch(spark)
    fact = star.refresh_star_keeping_keys(spark, folder, wh)
    names = {"distinct_fact": "FACT_SK", **{table: key for key, (table, _) in star.DISTINCT_DIMENSIONS.items()}}
    for name, key in names.items():
        old, new = ({r[key]: tuple(r) for r in wh.read(name, version).collect()} for version in (1, 2))
        assert {k: new[k] for k in old} == old
        assert sorted(new) == list(range(1, len(new) + 1))
    assert wh.read("history").count() > 0
    flat = lambda w, f: as_multiset(
        f.join(w.read("distinct_vendor"), "VENDOR_SK").join(w.read("distinct_location"), "LOCATION_SK").join(w.read("distinct_contract_dates"), "DATE_SK")
        .select(*VENDOR_COLUMNS).collect()
    )
    assert flat(wh, fact) == as_multiset(wh.read("history").select(*VENDOR_COLUMNS).distinct().collect())
    again = star.refresh_distinct_star(wh, wh.read("history"))
    assert as_multiset(again.collect()) == as_multiset(wh.read("distinct_fact", 2).collect())
    # New facts are numbered in the order of their refreshed keys and measures.
    before = wh.read("distinct_fact", 1).count()
    added = sorted((r for r in fact.collect() if r["FACT_SK"] > before), key=lambda r: r["FACT_SK"])
    order = [tuple((v is not None, v) for v in tuple(r)[1:]) for r in added]
    assert order == sorted(order)
