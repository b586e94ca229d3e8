"""Similarity pairs, identity clusters and the approximate reports against exact brute force."""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import combinations

import pytest

from tests.conftest import data_dir
from vendorvault.functions.cleanse import read_int
from vendorvault.plans import feeds, matching
from vendorvault.plans.ingest import loaded_feed_rows
from vendorvault.sources import tables


def grams(name: str) -> frozenset:
    key = "".join(ch for ch in name if ch.isalpha() or ch.isdecimal())
    if len(key) < 3:
        return frozenset([key])
    return frozenset(key[i : i + 3] for i in range(len(key) - 2))


def current_rows(spark, folder):
    h = tables.vendor_history(spark, folder).filter("IS_CURRENT = 1 AND VENDOR_ID IS NOT NULL")
    return [r.asDict() for r in h.collect()]


def brute_pairs(rows) -> dict:
    """Every qualifying pair of current vendors by comparing all pairs within a location."""
    blocks = defaultdict(lambda: defaultdict(list))
    for r in rows:
        if None in (r["VENDOR_NAME"], r["CITY"], r["STATE"], r["COUNTRY"]):
            continue
        blocks[(r["CITY"], r["STATE"], r["COUNTRY"])][r["VENDOR_ID"]].append(grams(r["VENDOR_NAME"]))
    want = {}
    for vendors in blocks.values():
        for a, b in combinations(sorted(vendors), 2):
            best = max(len(x & y) / len(x | y) for x in vendors[a] for y in vendors[b])
            if best >= 0.8:
                want[(a, b)] = max(best, want.get((a, b), 0))
    return want


def brute_clusters(rows) -> dict:
    """vendor -> (smallest member, size) of its shared-contact component, by union-find."""
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for col in ["PHONE", "CONTACT_EMAIL"]:
        owners = defaultdict(set)
        for r in rows:
            if r[col] is not None:
                owners[r[col]].add(r["VENDOR_ID"])
        for members in owners.values():
            members = sorted(members)
            for m in members[1:]:
                parent[find(m)] = find(members[0])
    clusters = defaultdict(set)
    for v in list(parent):
        clusters[find(v)].add(v)
    return {v: (min(c), len(c)) for c in clusters.values() if len(c) > 1 for v in c}


@pytest.mark.parametrize("folder_name", ["sf0.001", "sf0.01", "odd"])
def test_near_duplicates_match_all_pairs(spark, folder_name):
    folder = data_dir(folder_name)
    want = brute_pairs(current_rows(spark, folder))
    got = {(r["vendor_a"], r["vendor_b"]): r["similarity"] for r in matching.near_duplicate_vendors(spark, folder).collect()}
    assert set(got) == set(want)
    for k, v in got.items():
        assert abs(v - want[k]) < 1e-9


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_identity_clusters_match_union_find(spark, folder_name):
    folder = data_dir(folder_name)
    want = brute_clusters(current_rows(spark, folder))
    got = {r["VENDOR_ID"]: (r["cluster_id"], r["cluster_size"]) for r in matching.vendor_identity_clusters(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_merge_candidates_match_brute_force(spark, folder_name):
    folder = data_dir(folder_name)
    rows = current_rows(spark, folder)
    pairs = brute_pairs(rows)
    clusters = brute_clusters(rows)
    values = defaultdict(lambda: defaultdict(set))
    for r in rows:
        for col in ["PHONE", "CONTACT_EMAIL"]:
            if r[col] is not None:
                values[col][r["VENDOR_ID"]].add(r[col])
    want = {}
    for (a, b), sim in pairs.items():
        phone = bool(values["PHONE"][a] & values["PHONE"][b])
        email = bool(values["CONTACT_EMAIL"][a] & values["CONTACT_EMAIL"][b])
        same = a in clusters and b in clusters and clusters[a][0] == clusters[b][0]
        want[(a, b)] = (round(sim, 9), phone, email, same, 1 + phone + email + same)
    got = {
        (r["vendor_a"], r["vendor_b"]): (
            round(r["name_similarity"], 9), r["shared_phone"], r["shared_email"], r["same_identity_cluster"], r["evidence"]
        )
        for r in matching.vendor_merge_candidates(spark, folder).collect()
    }
    assert got == want


def test_approx_distinct_within_bound(spark):
    folder = data_dir("sf0.01")
    rows = loaded_feed_rows(spark, folder).select("FEED_DAY", read_int("vendor_id").alias("v")).collect()
    exact = defaultdict(set)
    for r in rows:
        if r["v"] is not None:
            exact[r["FEED_DAY"]].add(r["v"])
    got = {r["feed_day"]: r["approx_vendors"] for r in feeds.approx_distinct_vendors_per_day(spark, folder).collect()}
    assert set(got) == set(exact)
    for day, vs in exact.items():
        if len(vs) <= 100:
            assert got[day] == len(vs)
        assert abs(got[day] - len(vs)) <= 0.05 * len(vs)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_rating_quantiles_within_rank_error(spark, folder_name):
    folder = data_dir(folder_name)
    values = defaultdict(list)
    for r in tables.vendor_history(spark, folder).filter("RATING IS NOT NULL").collect():
        values[r["COUNTRY"]].append(r["RATING"])
    got = {r["COUNTRY"]: r for r in feeds.rating_quantiles(spark, folder).collect()}
    assert set(got) == set(values)
    for country, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[country]["n"] == n
        for q, col in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            ranks = [i + 1 for i, v in enumerate(vs) if v == got[country][col]]
            assert ranks, (country, col)
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1 + 1e-9
            assert not math.isnan(got[country][col])


def test_jaccard_self_join_with_copies_matches_brute_force(spark):
    from vendorvault.operators.similarity import jaccard_self_join

    # Made-up items: a block where many items share one token set, an item with
    # two sets in one block, an item whose own two sets are alike, and a second block.
    rows = [("b1", i, ["aaa", "bbb", "ccc", "ddd", "eee"]) for i in range(1, 41)]
    rows += [
        ("b1", 50, ["aaa", "bbb", "ccc", "ddd", "eee", "fff"]),
        ("b1", 50, ["xxx", "yyy"]),
        ("b1", 51, ["xxx", "yyy"]),
        ("b1", 52, ["qqq", "rrr", "sss", "ttt", "uuu"]),
        ("b1", 52, ["qqq", "rrr", "sss", "ttt", "uuu", "vvv"]),
        ("b1", 3, ["zzz"]),
        ("b2", 1, ["aaa", "bbb", "ccc", "ddd", "eee"]),
        ("b2", 60, ["aaa", "bbb", "ccc", "ddd", "eee"]),
        ("b2", 61, ["aaa", "bbb", "ccc", "ddd"]),
    ]
    df = spark.createDataFrame(rows, "blk string, item int, toks array<string>")
    got = {(r["item_a"], r["item_b"]): r["similarity"] for r in jaccard_self_join(df, ["blk"], "item", "toks", 0.8).collect()}
    sets = defaultdict(lambda: defaultdict(set))
    for blk, item, toks in rows:
        sets[blk][item].add(frozenset(toks))
    want = {}
    for items in sets.values():
        for a, b in combinations(sorted(items), 2):
            best = max(len(x & y) / len(x | y) for x in items[a] for y in items[b])
            if best >= 0.8:
                want[(a, b)] = max(best, want.get((a, b), 0))
    assert set(got) == set(want)
    for k, v in got.items():
        assert abs(v - want[k]) < 1e-9


def test_candidates_are_checked_where_they_are_found(spark):
    from vendorvault.operators.similarity import jaccard_self_join

    df = spark.createDataFrame([("b", 1, ["x", "y"]), ("b", 2, ["x", "y"])], "blk string, item int, toks array<string>")
    plan = jaccard_self_join(df, ["blk"], "item", "toks", 0.8)._jdf.queryExecution().optimizedPlan().toString()
    # the join that compares two sets is the one on a shared token, so no pair of sets moves between tasks
    checked = [line for line in plan.splitlines() if "Join" in line and "array_intersect" in line]
    assert checked and all("_tok" in line for line in checked)


def test_tokens_are_numbered_rarest_first(spark):
    from vendorvault.operators.similarity import _numbered_tokens

    df = spark.createDataFrame([(["x", "y"],), (["x", "z"],), (["x", "z", None],)], "toks array<string>")
    # sets move between tasks as these numbers; their order decides which tokens bring candidates
    assert {r["_text"]: r["_tok"] for r in _numbered_tokens(df, "toks").collect()} == {"y": 1, "z": 2, "x": 3}
