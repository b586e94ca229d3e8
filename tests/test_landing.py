"""Landed CSV lines: the Spark parser against a plain character-by-character parser."""

from __future__ import annotations

from collections import defaultdict

import pytest

from tests.conftest import as_multiset, data_dir
from vendorvault.plans import landing
from vendorvault.schema import RAW_COLUMNS
from vendorvault.sources import tables


def parse_line(text: str):
    """Fields of one CSV line, or None when it is malformed."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(text[j])
                j += 1
            fields.append("".join(buf))
            j += 1
            if j == n:
                return fields
            if text[j] != ",":
                return None
            i = j + 1
        else:
            j = text.find(",", i)
            if j == -1:
                fields.append(text[i:] or None)
                return fields
            fields.append(text[i:j] or None)
            i = j + 1


def _strip_cr(s: str) -> str:
    return s[:-1] if s.endswith("\r") else s


def brute_force(lines: list[dict]):
    files = defaultdict(list)
    for r in lines:
        files[r["file_name"]].append(r)
    rows, malformed = [], []
    for name, rs in files.items():
        header = next((r for r in rs if r["line_no"] == 1), None)
        names = None
        if header is not None:
            text = _strip_cr(header["line"])
            if text.startswith("\ufeff"):
                text = text[1:]
            parsed = parse_line(text)
            names = [(x or "").strip(" ").lower() for x in parsed] if parsed is not None else None
        for r in rs:
            if r["line_no"] == 1:
                continue
            text = _strip_cr(r["line"])
            if text == "":
                continue
            fields = parse_line(text)
            if fields is None or names is None or len(fields) != len(names):
                malformed.append((name, r["line_no"], r["line"]))
                continue
            values = [fields[names.index(c)] if c in names else None for c in RAW_COLUMNS]
            rows.append((name, r["line_no"], *values))
    return rows, malformed


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_parser_matches_brute_force(spark, folder_name):
    folder = data_dir(folder_name)
    lines = [r.asDict() for r in tables.landing_lines(spark, folder).collect()]
    want_rows, want_bad = brute_force(lines)
    assert as_multiset(landing.parse_csv_lines(spark, folder).collect()) == as_multiset(want_rows)
    assert as_multiset(landing.malformed_line_quarantine(spark, folder).collect()) == as_multiset(want_bad)


def test_parser_on_made_up_lines(spark):
    # Made-up landed file: reordered header with a byte order mark, quoting, CR endings and broken lines.
    text = [
        "\ufeffVendor_ID, city ,vendor_name,notes\r",
        '7,"Spring, Field","ACME ""Best""",x\r',
        '8,,"",y',
        "",
        '9,"unclosed,name,z',
        '10,"a"b,c,d',
        "11,too,few",
        '12," padded ",N,',
    ]
    rows = [("f_20240101_s.csv", i + 1, t) for i, t in enumerate(text)]
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    classified = landing.classify_lines(df)
    got = {r["line_no"]: r for r in landing.rows_from_lines(classified).collect()}
    assert got[2]["vendor_id"] == "7" and got[2]["city"] == "Spring, Field" and got[2]["vendor_name"] == 'ACME "Best"'
    assert got[3]["city"] is None and got[3]["vendor_name"] == ""
    assert got[8]["city"] == " padded " and got[8]["rating"] is None
    bad = {r["line_no"] for r in classified.filter("_status = 'malformed'").collect()}
    assert bad == {5, 6, 7}
    want_rows, _ = brute_force([{"file_name": f, "line_no": n, "line": t} for f, n, t in rows])
    assert as_multiset(landing.rows_from_lines(classified).collect()) == as_multiset(want_rows)


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_header_drift_matches_definition(spark, folder_name):
    folder = data_dir(folder_name)
    got = {r["file_name"]: r for r in landing.header_drift_report(spark, folder).collect()}
    for r in tables.landing_lines(spark, folder).filter("line_no = 1").collect():
        text = _strip_cr(r["line"])
        text = text[1:] if text.startswith("\ufeff") else text
        names = [x.strip(" ") for x in text.split(",")]
        lower = [x.lower() for x in names]
        g = got[r["file_name"]]
        assert g["standard"] == (names == RAW_COLUMNS)
        assert g["missing_columns"] == [c for c in RAW_COLUMNS if c not in lower]
        assert g["extra_columns"] == [x for x in names if x.lower() not in RAW_COLUMNS]
        present = [x for x in lower if x in RAW_COLUMNS]
        assert g["reordered"] == (present != [c for c in RAW_COLUMNS if c in present])
        assert g["upper_case"] == any(x != x.lower() for x in names)


def test_every_line_is_accounted_for(spark, small_dir):
    lines = tables.landing_lines(spark, small_dir)
    total = lines.count()
    files = lines.select("file_name").distinct().count()
    parsed = landing.parse_csv_lines(spark, small_dir).count()
    bad = landing.malformed_line_quarantine(spark, small_dir).count()
    empty = lines.filter("line_no <> 1 AND regexp_replace(line, '\\r$', '') = ''").count()
    assert parsed + bad + empty + files == total


def test_infer_types_matches_definition(spark, small_dir):
    rows = [r.asDict() for r in landing.parse_csv_lines(spark, small_dir).collect()]
    got = {r["column_name"]: r for r in landing.infer_feed_types(spark, small_dir).collect()}
    import re

    for pos, c in enumerate(RAW_COLUMNS, start=1):
        values = [r[c] for r in rows if r[c] is not None]
        ints = [v for v in values if re.fullmatch(r"-?[0-9]+", v)]
        if not values:
            kind = "string"
        elif len(ints) == len(values) and all(-(2**31) <= int(v) < 2**31 for v in ints):
            kind = "int"
        elif len(ints) == len(values) and all(-(2**63) <= int(v) < 2**63 for v in ints):
            kind = "bigint"
        elif all(re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", v) for v in values):
            kind = "double"
        else:
            kind = "string"
        assert got[c]["ordinal_position"] == pos
        assert got[c]["inferred_type"] == kind
        assert got[c]["non_null_values"] == len(values)


def test_csv_reader_matches_line_parser(spark, tmp_path):
    # Made-up vendor file: quoted commas, doubled quotes, empty and quoted-empty fields, CRLF endings.
    from vendorvault.sources.csv_files import read_csv_inferred, read_vendor_csv

    body = [
        '1,"Acme, Inc",Ann,a[at]x.com,5551234567,Austin,TX,USA,2023/01/05,2024-01-05,10,100.5,4.5',
        '2,"Bolt ""Two""",,"",555-123-4567,Boston,MA,USA,01/31/2023,,0,,3',
        "3,Core,Cy,c@x.com,,Denver,CO,USA,31/01/2023,2023-13-01,,7,",
    ]
    header = ",".join(RAW_COLUMNS)
    path = tmp_path / "vendor_20240101_a.csv"
    path.write_bytes(("\r\n".join([header, *body]) + "\r\n").encode())
    got = read_vendor_csv(spark, str(tmp_path)).collect()
    want = [("vendor_20240101_a.csv", *[v or None for v in parse_line(line)]) for line in body]
    assert as_multiset(got) == as_multiset(want)
    inferred = dict(read_csv_inferred(spark, str(tmp_path)).dtypes)
    assert inferred["vendor_id"] == "int" and inferred["vendor_name"] == "string"


def test_csv_reader_rejects_drifted_header(spark, tmp_path):
    from vendorvault.sources.csv_files import read_vendor_csv

    names = RAW_COLUMNS[1:] + RAW_COLUMNS[:1]
    (tmp_path / "drifted.csv").write_text(",".join(names) + "\n" + ",".join(["x"] * len(names)) + "\n")
    with pytest.raises(Exception):
        read_vendor_csv(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_feed_source_quality_matches_brute_force(spark, folder_name):
    import datetime as dt
    import re

    from vendorvault.plans import feeds
    from vendorvault.plans.ingest import cleanse_rows
    from vendorvault.schema import TRACKED_COLUMNS

    folder = data_dir(folder_name)
    manifest = {r["file_name"]: r.asDict() for r in tables.feed_manifest(spark, folder).collect()}
    landed, malformed = brute_force([r.asDict() for r in tables.landing_lines(spark, folder).collect()])
    loaded = [(r["feed_file"], *[r[c] for c in RAW_COLUMNS]) for r in tables.vendor_feed_raw(spark, folder).collect()]
    received = loaded + [(f, *vals) for f, _, *vals in landed]
    df = spark.createDataFrame(received, "file_name string, " + ", ".join(f"{c} string" for c in RAW_COLUMNS))
    cleansed = [r.asDict() for r in cleanse_rows(df, ["file_name"]).collect()]

    def day(name):
        if name in manifest:
            return manifest[name]["feed_day"]
        m = re.search(r"_([0-9]{8})_", name)
        try:
            return dt.datetime.strptime(m.group(1), "%Y%m%d").date() if m else None
        except ValueError:
            return None

    def source(name):
        if name in manifest and manifest[name]["source_system"] is not None:
            return manifest[name]["source_system"]
        m = re.search(r"_([^_]+)\.csv$", name)
        return m.group(1) if m else ""

    variants = defaultdict(set)
    for r in cleansed:
        if r["VENDOR_ID"] is not None:
            variants[(day(r["file_name"]), r["VENDOR_ID"])].add(tuple(r[c] for c in TRACKED_COLUMNS))
    want = defaultdict(lambda: defaultdict(int))
    for name, m in manifest.items():
        w = want[source(name)]
        w["files_announced"] += 1
        if m["arrived_at"] is not None:
            w["files_arrived"] += 1
            arrived = m["arrived_at"].astimezone(dt.timezone.utc).date() if m["arrived_at"].tzinfo else m["arrived_at"].date()
            w["late_files"] += arrived > m["feed_day"]
    for r in cleansed:
        w = want[source(r["file_name"])]
        w["rows_received"] += 1
        if r["VENDOR_ID"] is None:
            w["rejected_rows"] += 1
        elif len(variants[(day(r["file_name"]), r["VENDOR_ID"])]) > 1:
            w["conflicting_rows"] += 1
    for name, _, _ in malformed:
        want[source(name)]["rows_received"] += 1
        want[source(name)]["malformed_lines"] += 1
    got = {r["source_system"]: r.asDict() for r in feeds.feed_source_quality(spark, folder).collect()}
    assert set(got) == set(want)
    for src, w in want.items():
        g = got[src]
        for k in ["files_announced", "files_arrived", "late_files", "rows_received", "rejected_rows", "malformed_lines", "conflicting_rows"]:
            assert g[k] == w[k], (src, k)
        if w["rows_received"]:
            assert abs(g["conflict_share"] - w["conflicting_rows"] / w["rows_received"]) < 1e-12


def test_quoted_and_broken_headers(spark):
    # Made-up files: a quoted header, one behind a byte order mark, and one with an unclosed quote.
    header = '"vendor_id","Vendor_Name","city"'
    lines = [(f, n, t) for f, h in (("a", header), ("b", "\ufeff" + header), ("c", '"vendor_id,vendor_name,city')) for n, t in ((1, h), (2, '7,"A, B",Rome'))]
    classified = landing.classify_lines(spark.createDataFrame(lines, "file_name string, line_no int, line string"))
    rows = {r["file_name"]: (r["vendor_id"], r["vendor_name"], r["city"]) for r in landing.rows_from_lines(classified).collect()}
    assert rows == {"a": ("7", "A, B", "Rome"), "b": ("7", "A, B", "Rome")}
    assert [r["file_name"] for r in classified.filter("_status = 'malformed'").collect()] == ["c"]


def test_late_files_do_not_depend_on_the_session_time_zone(spark):
    from vendorvault.plans import feeds

    zone, found = spark.conf.get("spark.sql.session.timeZone"), []
    try:
        for other in ("UTC", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", other)
            found.append(sorted((r["file_name"], r["days_late"]) for r in feeds.late_feed_files(spark, data_dir("sf0.1")).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found[0] == found[1] != []
