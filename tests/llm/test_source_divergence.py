"""Source divergence against plain SQL, and its trees against counts laid side by side."""

from __future__ import annotations

from collections import Counter

import duckdb
import numpy as np
import pytest

from tests.conftest import as_multiset, data_dir
from vendorvault.llm import source_divergence as sd


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_documents_equal_plain_sql(spark, name):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{data_dir(name)}/documents.parquet')")
    want = as_multiset(con.execute(sd.DOCUMENT_SOURCE_DIVERGENCE_SQL).fetchall())
    documents = spark.read.parquet(f"{data_dir(name)}/documents.parquet")
    assert as_multiset(sd.source_divergence(documents).collect()) == want
    assert as_multiset(sd.source_divergence(documents.repartition(3), shard_counts=500).collect()) == want


def test_odd_rows_equal_plain_sql(spark):
    # Made-up rows: missing values, sources without terms, a language with one source, ties and repeats.
    rows = [("tie tie b", "x", "s1"), ("Tie b", "x", "s2"), ("b TIE é1é", "x", None), ("é é", "x", "s3"), ("é", "x", "s3"), (None, "x", "s4"), ("", None, None),
            ("1 2 3", None, "only"), ("alone", "y", "s1"), ("漢 漢", "z", "a"), ("漢", "z", "a"), ("漢", "z", "a"), ("漢", "z", "a")]
    docs = spark.createDataFrame([(*r, "extra", 1) for r in rows], "text string, lang string, source string, term string, n long")
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (text VARCHAR, lang VARCHAR, source VARCHAR)")
    con.executemany("INSERT INTO documents VALUES (?, ?, ?)", rows)
    found = sd.source_divergence(docs)
    assert as_multiset(found.collect()) == as_multiset(con.execute(sd.DOCUMENT_SOURCE_DIVERGENCE_SQL).fetchall())
    assert sd.source_divergence(docs.limit(0)).count() == 0


def test_trees_pair_every_term_once():
    rng = np.random.default_rng(2)
    for terms in (1, 2, 37, 64):
        counts = rng.integers(0, 3, (4, terms)) * (rng.random((4, terms)) < 0.5)
        owner, term = np.nonzero(counts)
        trees = sd.CountTrees(4, terms, owner, term, counts[owner, term])
        for one in range(4):
            for other in range(4):
                a, b, times = trees.leaf_pairs(one, other)
                found = Counter({(x, y): n for x, y, n in zip(a.tolist(), b.tolist(), times.tolist(), strict=True) if n})
                assert found == Counter(zip(counts[one].tolist(), counts[other].tolist(), strict=True))


def test_shares_are_exact():
    for count, total in ((0, 1), (0, 3), (6, 7), (8 * 10**15, 9 * 10**15), (1, 9 * 10**15)):
        assert int(sd.share(count, total)) == 1 + 10**9 * (count + 1) // total
