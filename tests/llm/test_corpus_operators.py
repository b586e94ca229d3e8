"""Corpus operators against brute force, reference tokenizers, exact round trips and held-out labels."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import xxhash
from tokenizers import Tokenizer, models

from vendorvault.llm import decontamination, exact_dedup, fixity_audit, license_scan, packing, preference_format
from vendorvault.llm import quality_cnn, repeated_passages, simhash_groups, token_counts

TEXTS = "doc_id long, text string, kept string"


def made_up_texts(seed: int = 5) -> list[tuple]:
    """Invented documents: random words, copies, edited copies, shared passages, NULL, empty, one-word and long texts."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgé漢", k=rng.randint(1, 8))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    shared, copied = prose(60), prose(150)
    texts = [prose(rng.randint(1, 200)) for _ in range(30)] + [copied] * 4 + [copied[:300] + "Z" + copied[300:]]
    texts += [prose(20) + shared + prose(20) for _ in range(6)] + [None, None, "", " ", "word", "tab\t\n  \n gap ", prose(6000), "ab" * 300]
    return [(i, t, "extra") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_texts(), TEXTS).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], TEXTS)


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


@pytest.mark.parametrize("limits", [{}, {"filter_starts": 0}, {"largest_group": 1}, {"batches": 3, "filter_starts": 0, "largest_group": 3}])
def test_repeated_passages_equal_brute_force(docs, no_docs, limits):
    texts = {i: (t or "").encode() for i, t, _ in made_up_texts()}
    seen = Counter(t[k : k + 200] for t in texts.values() for k in range(len(t) - 199))
    found = by_id(repeated_passages.remove_repeats(docs, **limits))
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        gone = np.zeros(len(text) + 1, bool)
        for k in range(len(text) - 199):
            if seen[text[k : k + 200]] > 1:
                gone[k : k + 200] = True
        kept = bytes(np.frombuffer(text, np.uint8)[~gone[:-1]])
        spans = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        assert (found[i]["n_removed"], found[i]["n_spans"], found[i]["kept_sha256"]) == (gone.sum(), spans, hashlib.sha256(kept).hexdigest())
    assert repeated_passages.remove_repeats(no_docs, **limits).count() == 0


def test_repeated_passages_under_repeated_and_missing_ids(spark):
    # Made-up texts: rows that share an id keep their own spans.
    shared, other = "".join(f"{i} " for i in range(100)), "".join(f"{i};" for i in range(500, 600))
    rows = [(1, "a" + shared), (1, other), (None, "bc" + shared), (None, None), (2, other + "d"), (2, other + "d")]
    found = repeated_passages.remove_repeats(spark.createDataFrame([(i, t, "") for i, t in rows], TEXTS)).collect()
    kept = sorted((r["doc_id"] or 0, bytes(r["kept"]).decode()) for r in found)
    assert kept == [(0, ""), (0, "bc"), (1, ""), (1, "a"), (2, ""), (2, "")]


def test_token_counts_equal_a_unigram_tokenizer(docs, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ordinary = lambda i: not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))
    vocabulary = [(model.id_to_piece(i), model.get_score(i) if ordinary(i) else -1e9) for i in range(model.get_piece_size())]
    reference = Tokenizer(models.Unigram(vocabulary, 0, True))
    found = by_id(token_counts.count_tokens(docs, path))
    for i, text, _ in made_up_texts():
        want = len(reference.encode("▁" + text.replace(" ", "▁"), add_special_tokens=False).ids) if text else 0
        assert found[i]["n_tokens"] == want
    assert token_counts.count_tokens(no_docs, path).count() == 0


def test_packed_pieces_rebuild_every_document(docs, no_docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack_documents(docs, packing.default_ranks()).collect()
    sequences: dict[int, list] = {}
    for row in rows:
        sequences.setdefault(row["sequence_id"], []).append(row)
    for pieces in sequences.values():
        at = 0
        for piece in sorted(pieces, key=lambda r: r["offset"]):
            assert piece["offset"] == at
            at += piece["length"]
        assert at <= packing.CAPACITY
    for i, text, _ in made_up_texts():
        pieces = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(bytes(r["ids"]) for r in pieces), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    assert packing.pack_documents(no_docs, packing.default_ranks()).count() == 0


def test_added_tokens_inside_texts_keep_their_ids(spark):
    # Made-up texts around the vocabulary's end mark.
    texts = ["one <|endoftext|> two", "<|endoftext|>", "a  <|endoftext|><|endoftext|>\n b<|endoftext|>", "<|endoftext| >", "<|<|endoftext|>|>"]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = by_id(packing.pack_documents(spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], TEXTS), packing.default_ranks()))
    for i, text in enumerate(texts):
        assert np.frombuffer(found[i]["ids"], "<u4").tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]


def test_packing_pads_less_than_a_window():
    rng = random.Random(2)
    pieces = [(i, 0, np.zeros(n, "<u4"), n) for i, n in enumerate(rng.randint(1, 1023) for _ in range(200))]
    windows = packing.pack_group(pieces)
    assert len(windows) == -(-sum(len(p[2]) for p in pieces) // packing.CAPACITY)


def test_exact_duplicates_even_when_tables_overflow(docs, no_docs):
    texts = {i: t or "" for i, t, _ in made_up_texts()}
    sizes = Counter(texts.values())
    for table_bytes in (exact_dedup.TABLE_BYTES, 4000):
        found = by_id(exact_dedup.exact_duplicates(docs, table_bytes))
        assert found.keys() == texts.keys()
        for i, text in texts.items():
            keep = max(j for j, other in texts.items() if other == text)
            row = found[i]
            assert (row["keep_id"], row["group_size"], row["kept"]) == (keep, sizes[text], keep == i)
            assert row["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert exact_dedup.exact_duplicates(no_docs).count() == 0


def plain_simhash(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_equal_brute_force(docs, no_docs):
    prints = {i: plain_simhash(t or "") for i, t, _ in made_up_texts()}
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
    found = by_id(simhash_groups.near_duplicate_groups(docs))
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in found.items()} == {i: (f"{p:016x}", group[i]) for i, p in prints.items()}
    assert simhash_groups.near_duplicate_groups(no_docs).count() == 0


def test_gray_index_finds_every_close_pair():
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 5).astype(np.uint64)
    values = np.unique([c ^ np.uint64(1 << a) ^ np.uint64(1 << b) for c in centres for a, b in rng.integers(0, 63, (60, 2)).tolist()])
    values = values[np.argsort(simhash_groups.gray_rank(values))]
    found = {(int(a), int(b)) for x, y in simhash_groups.close_pairs(values, np.zeros(len(values), np.int64)) for a, b in zip(x, y, strict=True)}
    assert found == {(a, b) for b in range(len(values)) for a in range(b) if int(values[a] ^ values[b]).bit_count() <= 2}


def edit_distance_inside(pattern: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        above, row = row, [i]
        for j, t in enumerate(text, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (p != t)))
    return min(row)


def test_edited_benchmark_items_are_found(spark, docs, no_docs):
    rng = random.Random(4)
    for _ in range(100):
        pattern, text = ("".join(rng.choices("abc", k=n)) for n in (rng.randint(1, 12), rng.randint(0, 30)))
        assert decontamination.myers_best(pattern, text)[0] == edit_distance_inside(pattern, text)
    texts = {i: t for i, t, _ in made_up_texts()}
    item = texts[47][1000:1200]
    edited = "Some words! " + item[:50] + "q" + item[51:120] + item[122:] + " and more."
    items = spark.createDataFrame([(1, item), (2, "never seen anywhere in these documents"), (3, None), (4, "a"), (None, "x")], "item_id long, text string")
    more = docs.unionByName(spark.createDataFrame([(900, edited, "")], TEXTS))
    found = {(r["doc_id"], r["item_id"]): r["distance"] for r in decontamination.contaminated_documents(more, items).collect()}
    short = {(i, 4) for i, t in [*texts.items(), (900, edited)] if "a" in decontamination.plain_text(t).split(" ")}
    assert found.keys() == {(47, 1), (900, 1)} | short and found[47, 1] == 0 < found[900, 1] <= 3
    assert all(found[hit] == 0 for hit in short)
    assert decontamination.contaminated_documents(no_docs, items).count() == 0
    assert decontamination.contaminated_documents(docs, items.limit(0)).count() == 0


def test_short_benchmark_items_are_found_as_whole_words(spark):
    # Made-up question and texts.
    items = spark.createDataFrame([(1, "What is 2+2?"), (2, "?!")], "item_id long, text string")
    texts = ["what is 2 + 2", "Say: what is 2+2? Four.", "what is 2+21", "somewhat is 2+2", "what was 2+2", "somewhat is 2+2, but what is 2+2"]
    found = decontamination.contaminated_documents(spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], TEXTS), items).collect()
    assert sorted(tuple(r) for r in found) == [(0, 1, 0, 0, 10), (1, 1, 0, 4, 14), (5, 1, 0, 20, 30)]


def test_benchmark_items_without_an_id_are_found(spark):
    # Made-up question.
    question = "how many invented bridges cross the river at Marrowby"
    items = spark.createDataFrame([(None, question), (7, None), (None, None)], "item_id long, text string")
    found = decontamination.contaminated_documents(spark.createDataFrame([(1, f"So, {question}?", ""), (2, "other", "")], TEXTS), items).collect()
    assert [(r["doc_id"], r["item_id"], r["distance"]) for r in found] == [(1, None, 0)]


def test_benchmark_items_found_equal_those_of_a_search_of_every_place(spark, monkeypatch):
    # Made-up texts over two letters; some hold an item with a few characters changed, lost or put in. Blocks are shorter than the texts.
    monkeypatch.setattr(decontamination, "BLOCK", 64)
    rng = random.Random(8)
    items = [("".join(rng.choices("ab ", (4, 4, 1), k=rng.choice((3, 7, 12, 19, 20, 30, 45, 64)))), i) for i in range(60)]
    texts = []
    for i in range(150):
        planted = list(items[i % 60][0])
        for _ in range(rng.randint(0, 4)):
            planted[rng.randrange(len(planted))] = rng.choice(("", "a", "ba"))
        before, after = ("".join(rng.choices("ab ", k=rng.randint(0, 90))) for _ in range(2))
        texts.append(f"{before} {''.join(planted)} {after}")
    want = set()
    for doc_id, text in enumerate(map(decontamination.plain_text, texts)):
        for item, item_id in ((decontamination.plain_text(item), i) for item, i in items):
            if len(item) >= 20:
                distance = edit_distance_inside(item, text)
                if distance <= len(item) // 20:
                    want.add((doc_id, item_id, distance))
            elif item and f" {item} " in f" {text} ":
                want.add((doc_id, item_id, 0))
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], TEXTS)
    found = decontamination.contaminated_documents(docs, spark.createDataFrame(items, "text string, item_id long")).collect()
    assert sorted((r["doc_id"], r["item_id"], r["distance"]) for r in found) == sorted(want)
    assert {d for _, _, d in want} >= {0, 1, 2}
    plain = [decontamination.plain_text(t) for t in texts]
    assert all(edit_distance_inside(decontamination.plain_text(items[r["item_id"]][0]), plain[r["doc_id"]][r["first_char"] : r["last_char"] + 1]) == r["distance"] for r in found)


def test_texts_without_spaces_do_not_fill_the_memory():
    # Made-up texts of one long word each, and more short words than are remembered.
    counter = token_counts.PieceCounter({"▁": -1.0, "a": -1.0, "b": -2.0})
    ids = packing.WordIds(lambda word: list(range(len(word))))
    for i in range(50):
        counter.count("ab" * 500 + str(i))
        ids["漢" * 500 + str(i)]
    assert not ids and not counter.known
    for i in range(packing.REMEMBERED_WORDS + 5):
        ids[str(i)]
    assert 0 < len(ids) <= packing.REMEMBERED_WORDS


def test_quality_is_learnt_from_whole_texts(spark):
    text = bytes(range(256)) * 40
    pieces = quality_cnn.training_pieces(text)
    assert b"".join(p[: quality_cnn.PIECE] for p in pieces[:-1]) + pieces[-1] == text
    assert quality_cnn.training_pieces(b"") == [b""]
    # Made-up documents that share an id.
    docs = spark.createDataFrame([(2, f"text {i}", "") for i in range(20)], TEXTS)
    labels = spark.createDataFrame([(2, 1), (2, 0), (None, 1), (3, None)], "doc_id long, quality int")
    assert quality_cnn.fit_quality(docs, labels).offset in (4.0, -4.0)


def test_licence_phrases_and_notices(spark, no_docs):
    # Made-up licence lines.
    texts = ["Under the GNU General Public\nLicense; see MIT-License, cc  by", "cc bye apache licenses", None, "éMIT license", "mit license mit license",
             "Permission is hereby granted, free of charge, to any person getting a copy of this software and associated documentation files"]
    found = by_id(license_scan.scan_licences(spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], TEXTS)))
    rows = [(r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"], r["labels"]) for _, r in sorted(found.items())]
    assert rows == [(11, 3, 2, 9, "cc-by,gpl,mit", "cc-by,gpl,mit"), (4, 0, None, None, "", ""), (0, 0, None, None, "", ""), (2, 0, None, None, "", ""),
                    (4, 2, 0, 2, "mit", "mit"), (20, 0, None, None, "", "mit")]
    assert 0.8 <= found[5]["score"] < 1 == found[0]["score"]
    assert license_scan.scan_licences(no_docs).count() == 0


def test_licence_places_equal_a_search_at_every_word():
    rng = random.Random(6)
    templates = license_scan.licence_templates()
    vocabulary = sorted({w for t in templates if t.base for w in t.words})
    for frequency in ({}, {w: rng.randint(0, 9) for w in vocabulary}):
        index = license_scan.LicenceIndex(templates, frequency, 10)
        for _ in range(300):
            words = rng.choices(vocabulary, k=rng.randint(0, 40))
            found = sorted((start, t.label) for start, t, _ in index.places(words) if t.base)
            assert found == sorted((i, t.label) for t in templates if t.base for i in range(len(words)) if tuple(words[i : i + len(t.words)]) == t.words)


def test_changed_notices_are_found():
    templates = [t for t in license_scan.licence_templates() if not t.base]
    index = license_scan.LicenceIndex(templates, {}, 1)
    rng = random.Random(9)
    for template in templates:
        words, outside = list(template.words), [i for i in range(len(template.words) + 1) if not template.key_start < i < template.key_end]
        allowed = len(words) - int(len(words) * license_scan.LEAST_SHARE)
        for _ in range(20):
            changed = list(words)
            if len(words) > template.key_end - template.key_start:
                for at in sorted(rng.sample(outside, min(allowed, len(outside))), reverse=True):
                    changed.insert(at, b"inserted")
            text = [b"before"] * rng.randint(0, 9) + changed + [b"after"] * rng.randint(0, 9)
            assert template.label in {t.label for _, t, share in index.places(text) if share == 1}
        broken = words[: template.key_start] + [b"other"] + words[template.key_start + 1 :]
        assert not [t for _, t, _ in index.places(broken) if t == template]


def test_quality_on_held_out_documents(spark, no_docs):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = quality_cnn.document_quality(spark, folder).filter("held_out").join(labels, "doc_id").collect()
    assert all((zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) and 0 <= r["score"] <= 1 for r in rows)
    assert sum(r["predicted"] == r["quality"] for r in rows) > 0.97 * len(rows)
    network = quality_cnn.fit_quality(no_docs, labels.limit(0))
    odd = quality_cnn.score_documents(spark.createDataFrame([(1, None, ""), (None, "x", "")], TEXTS), network).collect()
    assert [r["score"] for r in odd] == [0.5, 0.5]


def test_preference_pairs_share_one_prompt(spark):
    # Made-up conversations.
    turn = lambda role, text: {"role": role, "text": text}
    ask, good, bad = turn("user", "2+2?"), turn("assistant", "4"), turn("assistant", None)
    pairs = [(1, [ask, good], [ask, bad]), (2, [ask], [ask, good]), (3, None, [good]), (4, [ask, good], [ask, good])]
    kind = "array<struct<role:string,text:string>>"
    rows = {r["pair_id"]: r for r in preference_format.format_preferences(spark.createDataFrame(pairs, f"pair_id long, chosen {kind}, rejected {kind}")).collect()}
    assert [rows[i]["prompt_turns"] for i in (1, 2, 3, 4)] == [1, 1, 0, 2]
    assert rows[1]["prompt"] == "<|user|>\n2+2?<|end|>\n"
    assert [tuple(s) for s in rows[1]["chosen"]] == [("<|assistant|>\n", False), ("4<|end|>\n", True)]
    assert [tuple(s) for s in rows[1]["rejected"]] == [("<|assistant|>\n", False), ("<|end|>\n", True)]
    assert rows[2]["chosen"] == [] and len(rows[2]["rejected"]) == 2 and rows[4]["chosen"] == rows[4]["rejected"] == []


def test_turns_without_a_conversation_stand_alone(spark):
    # Made-up turns: out of order, repeated, and two without a conversation.
    turns = [(1, 1, "assistant", "4"), (1, 0, "user", "2+2?"), (1, 1, "assistant", "4"), (None, 0, "user", "hi"), (None, 0, "user", "hi")]
    table = spark.createDataFrame([(*t, "extra") for t in turns], "conv_id long, turn int, role string, text string, lone string")
    found = sorted((r["conv_id"] or 0, [tuple(t) for t in r["turns"]]) for r in preference_format.gather_turns(table).collect())
    assert found == [(0, [("user", "hi")]), (0, [("user", "hi")]), (1, [("user", "2+2?"), ("assistant", "4"), ("assistant", "4")])]
    assert preference_format.gather_turns(table.limit(0)).count() == 0


def test_fixity_audit_finds_exactly_the_damage(spark):
    # Made-up archive records; position 7 holds two.
    records = [(i, f"u{i}", f"page {i}") for i in range(0, 9000, 7)] + [(7, "u", None), (None, "lost", "x")]
    damaged = [(p, u, "PAGE" if p == 70 else c) for p, u, c in records if p != 700] + [(50_000, "new", "")]
    ours, theirs = (spark.createDataFrame(r, "at long, url string, body string") for r in (records, damaged))
    found = fixity_audit.audit_replicas(ours, theirs, "at", ["url", "body"]).collect()
    assert sorted((r["position"], r["finding"]) for r in found) == [(70, "altered"), (700, "missing"), (50_000, "added")]
    assert fixity_audit.audit_replicas(ours, ours, "at", ["url", "body"]).count() == 0
    assert fixity_audit.audit_replicas(ours.limit(0), ours.limit(0), "at", ["url", "body"]).count() == 0
