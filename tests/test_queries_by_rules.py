"""Ingest, history and quality queries against plain Python written from the cleansing rules."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest

from tests.conftest import as_multiset, data_dir
from tests.test_landing import brute_force
from vendorvault.plans import cleansing, feeds, history_views, ingest, landing, quality
from vendorvault.schema import HISTORY_COLUMNS, OPEN_END, RAW_COLUMNS, TRACKED_COLUMNS, VENDOR_COLUMNS
from vendorvault.sources import tables
from vendorvault.sources.warehouse import Warehouse


def read_whole(text):
    if text is None or not re.fullmatch(r" *[+-]?[0-9]+ *", text):
        return None
    number = int(text)
    return number if -(2**31) <= number < 2**31 else None


def read_decimal(text):
    return float(text) if text is not None and re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text) else None


def read_date(text):
    """The layout that first gives a real date, and that date."""
    if text is None:
        return "missing", None
    parts = re.sub(r"[^0-9/-]", "", text).replace("-", "/").split("/")
    if len(parts) == 3:
        for layout, (y, m, d) in {"ymd": (0, 1, 2), "mdy": (2, 0, 1), "dmy": (2, 1, 0)}.items():
            year, month, day = parts[y], parts[m], parts[d]
            if len(year) == 4 and 1 <= len(month) <= 2 and 1 <= len(day) <= 2:
                try:
                    return layout, dt.date(int(year), int(month), int(day))
                except ValueError:
                    pass
    return "unreadable", None


def cleanse(raw: dict) -> dict:
    out = {c.upper(): raw[c] for c in RAW_COLUMNS}
    out["VENDOR_ID"], out["TOTAL_ORDERS"] = read_whole(raw["vendor_id"]), read_whole(raw["total_orders"])
    out["PROJECTED_AMOUNT"], out["RATING"] = read_decimal(raw["projected_amount"]), read_decimal(raw["rating"])
    out["CONTRACT_START"], out["CONTRACT_END"] = read_date(raw["contract_start"])[1], read_date(raw["contract_end"])[1]
    out["VENDOR_NAME"] = raw["vendor_name"] and raw["vendor_name"].upper()
    out["CONTACT_EMAIL"] = raw["contact_email"] and raw["contact_email"].replace("[at]", "@")
    phone = (raw["phone"] or "").strip(" ")
    out["PHONE"] = phone if re.fullmatch(r"[0-9]{10,}", phone) else None
    return out


def last_per_key(rows: list[dict], keys: list[str], order: list[str]) -> list[dict]:
    best = {}
    for r in sorted(rows, key=lambda r: tuple((r[c] is not None, r[c]) for c in order)):
        if r["VENDOR_ID"] is not None:
            best[tuple(r[k] for k in keys)] = r
    return list(best.values())


class Expected:
    """The input tables as Python rows, with the cleansed snapshot and feed worked out row by row."""

    def __init__(self, spark, folder: str):
        self.folder = folder
        self.master, self.feed, self.lines, self.manifest, self.history = (
            [r.asDict() for r in t(spark, folder).collect()]
            for t in (tables.vendor_master_raw, tables.vendor_feed_raw, tables.landing_lines, tables.feed_manifest, tables.vendor_history)
        )
        files = {m["file_name"]: m for m in self.manifest}

        def day(name):
            return files[name]["feed_day"] if name in files else dt.datetime.strptime(name.split("_")[1], "%Y%m%d").date()

        self.snapshot = last_per_key([{**r, **cleanse(r)} for r in self.master], ["VENDOR_ID"], ["src_line", "src_file"])
        self.rows = [{**r, **cleanse(r), "FEED_DAY": day(r["feed_file"])} for r in self.feed]
        landed = []
        for name, number, *values in brute_force(self.lines)[0]:
            arrived = files[name]["arrived_at"] if name in files else None
            row = {"feed_file": name, "src_line": number, "loaded_at": arrived, "FEED_DAY": day(name)}
            landed.append({**row, **cleanse(dict(zip(RAW_COLUMNS, values)))})
        order = ["loaded_at", "src_line", "feed_file"]
        self.daily = last_per_key(self.rows, ["FEED_DAY", "VENDOR_ID"], order)
        self.landed = last_per_key(landed, ["FEED_DAY", "VENDOR_ID"], order)
        self.combined = last_per_key(self.rows + landed, ["FEED_DAY", "VENDOR_ID"], order)
        self.seeded = [
            {**r, "VENDOR_SK": i, "START_DATE": dt.date(1999, 12, 9), "END_DATE": OPEN_END, "IS_CURRENT": 1}
            for i, r in enumerate(sorted(self.snapshot, key=lambda r: r["VENDOR_ID"]), 1)
        ]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(spark, request):
    return Expected(spark, data_dir(request.param))


def pick(rows: list[dict], columns: list[str]) -> Counter:
    return as_multiset([[r[c] for c in columns] for r in rows])


def test_ingest_jobs(spark, case):
    wh = Warehouse.scratch(spark)
    assert as_multiset(ingest.ingest_initial_snapshot(spark, case.folder, wh).collect()) == pick(case.snapshot, VENDOR_COLUMNS)
    rejected = [r for r in case.master if read_whole(r["vendor_id"]) is None]
    assert as_multiset(wh.read("quarantine_vendor_snapshot").collect()) == pick(rejected, ["src_file", "src_line", "vendor_id"])
    assert wh.read("bronze_vendor_snapshot").count() == len(case.master)
    columns = ["FEED_DAY", *VENDOR_COLUMNS]
    assert as_multiset(ingest.ingest_daily_feed(spark, case.folder).collect()) == pick(case.daily, columns)
    assert as_multiset(landing.ingest_landed_files(spark, case.folder).collect()) == pick(case.landed, columns)


def test_feed_reports(spark, case):
    census = Counter(read_date(r["contract_start"])[0] for r in case.feed)
    assert dict(map(tuple, feeds.date_layout_census(spark, case.folder).collect())) == census
    groups = defaultdict(list)
    for r in case.rows:
        if r["VENDOR_ID"] is not None:
            groups[r["FEED_DAY"], r["VENDOR_ID"]].append(tuple(r[c] for c in TRACKED_COLUMNS))
    conflicts = [(*k, len(v), len(set(v))) for k, v in groups.items() if len(set(v)) > 1]
    assert as_multiset(feeds.feed_day_conflicts(spark, case.folder).collect()) == as_multiset(conflicts)
    first, known = {}, {r["VENDOR_ID"] for r in case.history}
    for day, vendor in groups:
        first[vendor] = min(day, first.get(vendor, day))
    new = {r["FEED_DAY"]: 0 for r in case.rows}
    for vendor, day in first.items():
        new[day] += vendor not in known
    assert dict(map(tuple, history_views.new_vendors_per_day(spark, case.folder).collect())) == new


def test_manifest_reconciliation(spark, case):
    loaded, landed = defaultdict(set), defaultdict(int)
    for r in case.feed:
        loaded[r["feed_file"]].add(r["src_line"])
    for r in case.lines:
        landed[r["file_name"]] += r["line_no"] > 1 and r["line"].removesuffix("\r") != ""
    files = {m["file_name"]: m for m in case.manifest}
    want = []
    for name in {*files, *loaded, *landed}:
        status = "loaded" if name in loaded else "landed" if name in landed else "missing"
        actual = len(loaded[name]) if name in loaded else landed.get(name, 0)
        entry = files.get(name, {"feed_day": None, "declared_rows": None})
        want.append((name, entry["feed_day"], status, entry["declared_rows"], actual, entry["declared_rows"] != actual))
    assert as_multiset(landing.feed_manifest_reconciliation(spark, case.folder).collect()) == as_multiset(want)


def test_snapshot_views(spark, case):
    key = ["src_file", "src_line"]
    names = [{**r, "upper": r["vendor_name"] and r["vendor_name"].upper()} for r in case.master]
    assert as_multiset(cleansing.uppercase_vendor_names(spark, case.folder).collect()) == pick(names, [*key, "vendor_name", "upper"])
    unlike = [r for r in names if r["vendor_name"] != r["upper"]]
    got = quality.dq_name_standardization(spark, case.folder).collect()
    assert as_multiset(got) == pick(unlike, [*key, "vendor_id", "vendor_name", "upper"])
    mails = [{**r, "mail": r["contact_email"] and r["contact_email"].replace("[at]", "@").strip(" ").lower()} for r in case.master]
    got = cleansing.normalize_emails(spark, case.folder).collect()
    assert as_multiset(got) == pick(mails, [*key, "vendor_id", "contact_email", "mail"])


def test_snapshot_checks(spark, case):
    rejected = sum(read_whole(r["vendor_id"]) is None for r in case.master)
    current = sum(r["IS_CURRENT"] == 1 for r in case.history)
    kept = len(case.snapshot)
    assert [tuple(r) for r in quality.dq_layer_counts(spark, case.folder).collect()] == [(len(case.master), kept, rejected)]
    assert [tuple(r) for r in quality.dq_incremental_counts(spark, case.folder).collect()] == [(kept, current, current - kept)]
    pairs, losses = [], []
    cleansed = [cleanse(r) for r in case.master]
    types = {"vendor_id": "int", "total_orders": "int", "projected_amount": "double", "rating": "double", "contract_start": "date", "contract_end": "date"}
    for c in RAW_COLUMNS:
        present = [sum(r[name] is not None for r in rows) for name, rows in ((c, case.master), (c.upper(), case.snapshot))]
        pairs.append((c, c.upper(), "UPPERCASE_OK", *present))
        lost = sum(r[c] is not None and s[c.upper()] is None for r, s in zip(case.master, cleansed))
        losses.append((c, "string", types.get(c, "string"), lost))
    assert as_multiset(quality.dq_column_reconciliation(spark, case.folder).collect()) == as_multiset(pairs)
    assert as_multiset(quality.dq_type_conformance(spark, case.folder).collect()) == as_multiset(losses)


def test_history_checks(spark, case):
    types = {"VENDOR_SK": "bigint", "VENDOR_ID": "int", "TOTAL_ORDERS": "int", "IS_CURRENT": "int", "PROJECTED_AMOUNT": "double", "RATING": "double"}
    dates = ["CONTRACT_START", "CONTRACT_END", "START_DATE", "END_DATE"]
    present = {c: [r[c] for r in case.history if r[c] is not None] for c in HISTORY_COLUMNS}
    profile = [(i, c, "date" if c in dates else types.get(c, "string"), len(present[c])) for i, c in enumerate(HISTORY_COLUMNS, 1)]
    assert as_multiset(quality.dq_column_profile(spark, case.folder).collect()) == as_multiset(profile)
    ranges = [(c, "date", len(present[c]), min(present[c], default=None), max(present[c], default=None)) for c in dates]
    assert as_multiset(quality.dq_date_types(spark, case.folder).collect()) == as_multiset(ranges)
    master = {}
    for r in sorted(case.history, key=lambda r: r["VENDOR_SK"]):
        if r["IS_CURRENT"] == 1 and r["VENDOR_ID"] is not None:
            master[r["VENDOR_ID"]] = r
    snapshot, want = {r["VENDOR_ID"]: r for r in case.snapshot}, []
    for vendor in {*master, *snapshot}:
        if vendor not in master or vendor not in snapshot:
            want.append((vendor, "only_snapshot" if vendor in snapshot else "only_history", []))
        else:
            changed = [c for c in TRACKED_COLUMNS if master[vendor][c] != snapshot[vendor][c]]
            want.append((vendor, "differs" if changed else "same", changed))
    assert as_multiset(history_views.snapshot_history_diff(spark, case.folder).collect()) == as_multiset(want)
