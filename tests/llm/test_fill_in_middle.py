"""Fill-in-the-middle texts against plain SQL and exact round trips."""

from __future__ import annotations

import glob
import random

import duckdb
import pytest

from tests.conftest import as_multiset, data_dir
from vendorvault.llm import fill_in_middle as fim

# Made-up texts, some with marks in them.
TEXTS = ["", None, "one word", "<P>", "a<M>b", "<", "é漢 x<P", "S><S", "  \n", "aa bb cc dd " * 50, "M>" * 30, "漢" * 40]


def test_documents_equal_plain_sql(spark):
    for name in ("sf0.001", "odd"):
        con = duckdb.connect()
        con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{glob.escape(data_dir(name))}/documents.parquet')")
        want = con.execute(fim.DOCUMENT_MIDDLES_SQL).fetchall()
        assert as_multiset(fim.document_middles(spark, data_dir(name)).collect()) == as_multiset(want)


def test_every_form_round_trips():
    rng, forms = random.Random(1), set()
    for doc_id in range(2000):
        text = rng.choice(TEXTS) or "".join(rng.choices("ab <PSM>é\n", k=rng.randint(0, 12)))
        row = fim.fill_in_middle_form(doc_id, text.encode())
        output, form = row[-1], row[2]
        assert bytes(fim.restore(output.encode(), form)).decode() == text
        assert (form == "plain") == (output == text)
        forms.add(form)
    assert forms == {"plain", "psm", "spm"}


def test_odd_rows(spark):
    rows = [(i, t, "extra", "extra") for i, t in enumerate(TEXTS)] + [(None, "no id", "", ""), (None, "no id", "", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string, n string")
    found = fim.fill_in_middle(docs).collect()
    assert len(found) == len(rows)
    assert {r["form"] for r in found if r["doc_id"] in (0, 1, 3, 4)} == {"plain"}
    assert len({tuple(r) for r in found if r["doc_id"] is None}) == 1
    assert fim.fill_in_middle(docs.limit(0)).count() == 0


def test_a_cut_behind_the_end_fails():
    with pytest.raises(IndexError):
        fim.PieceTable([(b"abc", 0, 3)]).cut(4)
