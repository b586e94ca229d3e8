"""Find licence texts in documents with a positional index of their rarest words.

A first pass counts in how many documents each licence word occurs. A document's rarest licence words
then lead to the templates: where one stands in the document, less its place in the template, is where
the template would begin. Only beginnings on which two such words agree are looked at further. The
template's key phrase has to stand there complete, so the rarest words by which a document can
lead to a template are always the rarest of its key phrase, and the index holds only those. The other words of
a notice may have been changed: around the key phrase, those that still stand in their order are counted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Labels and phrases that count wherever their words stand consecutively.
BASE_PHRASES = {
    "gpl": "gnu general public license",
    "apache": "apache license",
    "cc-by": "cc by",
    "mit": "mit license",
}
# Labels, opening words of well-known licences and notices, and the key phrase that must stand complete.
NOTICES = {
    "agpl": ("gnu affero general public license", "gnu affero general public license"),
    "all-rights-reserved": ("all rights reserved", "all rights reserved"),
    "apache-2.0": ("licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license", "apache license version 2 0"),
    "bsd": ("redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "source and binary forms"),
    "gpl": ("this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    "isc": ("permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "with or without fee is hereby granted"),
    "lgpl": ("gnu lesser general public license", "gnu lesser general public license"),
    "mit": ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "permission is hereby granted"),
    "mpl-2.0": ("this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    "unlicense": ("this is free and unencumbered software released into the public domain", "free and unencumbered software"),
}
LEAST_SHARE = 0.8  # of a notice's words that stand in their order
RARE_WORDS = 2  # of each template, by which it is looked up
# Every ASCII character but letters and digits separates words; capitals become small.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def split_words(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


@dataclass(frozen=True)
class Template:
    label: str
    words: tuple[bytes, ...]
    key_start: int
    key_end: int
    base: bool


def licence_templates() -> list[Template]:
    found = []
    for label, phrase in BASE_PHRASES.items():
        words = tuple(phrase.encode().split())
        found.append(Template(label, words, 0, len(words), True))
    for label, (notice, key) in NOTICES.items():
        words, part = tuple(notice.encode().split()), tuple(key.encode().split())
        start = next(i for i in range(len(words)) if words[i : i + len(part)] == part)
        found.append(Template(label, words, start, start + len(part), False))
    return found


def words_in_order(template: tuple[bytes, ...], window: list[bytes]) -> int:
    """How many words of a template stand in a window in their order, whatever stands between them."""
    row = [0] * (len(window) + 1)
    for word in template:
        above, row = row, [0]
        for i, other in enumerate(window):
            row.append(above[i] + 1 if word == other else max(above[i + 1], row[i]))
    return row[-1]


class LicenceIndex:
    """The rarest words of each template with their places in it."""

    def __init__(self, templates: list[Template], document_frequency: dict[bytes, int], documents: int):
        idf = lambda w: math.log((1 + documents) / (1 + document_frequency.get(w, 0)))
        self.postings: list[tuple[Template, list[tuple[bytes, int]]]] = []
        for template in templates:
            key = template.words[template.key_start : template.key_end]  # never incomplete, so its words find every place
            rarest = sorted(set(key), key=lambda w: (-idf(w), w))[:RARE_WORDS]
            self.postings.append((template, [(w, template.key_start + key.index(w)) for w in rarest]))
        self.rare = {w for _, places in self.postings for w, _ in places}

    def places(self, words: list[bytes]) -> list[tuple[int, Template, float]]:
        """Start, template and share of its words in order, for every place where a template stands."""
        standing: dict[bytes, list[int]] = {w: [] for w in self.rare.intersection(words)}
        if not standing:
            return []
        for at, word in enumerate(words):
            if word in standing:
                standing[word].append(at)
        found = []
        for template, rarest in self.postings:
            if any(w not in standing for w, _ in rarest):
                continue
            for start in set.intersection(*({at - place for at in standing[w]} for w, place in rarest)):
                key = words[max(start + template.key_start, 0) : start + template.key_end]
                if tuple(key) != template.words[template.key_start : template.key_end]:
                    continue
                size = len(template.words)
                slack = 0 if len(key) == size else size - int(size * LEAST_SHARE)  # words that may have come in
                share = words_in_order(template.words, words[max(start - slack, 0) : start + size + slack]) / size
                if share >= LEAST_SHARE:
                    found.append((start, template, share))
        return found


def licence_word_frequency(docs: DataFrame, templates: list[Template]) -> tuple[dict[bytes, int], int]:
    """In how many documents each licence word occurs, and the number of documents; one row per word and split is gathered."""
    vocabulary = {w for t in templates for w in t.words}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = dict.fromkeys(vocabulary, 0) | {b"": 0}
        for batch in batches:
            for text in batch.column(0):
                counts[b""] += 1
                for word in vocabulary.intersection(split_words(text.as_py())):
                    counts[word] += 1
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    texts = docs.select(F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    counts = {bytes(r["word"]): r["n"] for r in texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()}
    return counts, counts.pop(b"", 0)


_SCHEMA = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def scan_licences(docs: DataFrame) -> DataFrame:
    """Per document: its words, the places of base phrases, the labels found and the best share of a template's words.

    NULL and empty texts have no words and score 0; places are NULL and labels empty where there are none. Repeated rows repeat.
    """
    templates = licence_templates()
    index = LicenceIndex(templates, *licence_word_frequency(docs, templates))
    fields = [f.split() for f in _SCHEMA.split(", ")]
    kinds = {"long": pa.int64(), "string": pa.string(), "double": pa.float64()}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                words = split_words(text.as_py())
                places = index.places(words)
                base = [(start, t.label) for start, t, _ in places if t.base]
                starts, base_labels = [s for s, _ in base], {label for _, label in base}
                labels, score = {t.label for _, t, _ in places}, max((share for _, _, share in places), default=0.0)
                rows.append((doc_id, len(words), len(base), min(starts, default=None), max(starts, default=None), ",".join(sorted(base_labels)), ",".join(sorted(labels)), score))
            columns = list(zip(*rows, strict=True)) or [()] * len(fields)
            yield pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields, strict=True)], [n for n, _ in fields])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(scan, _SCHEMA)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return scan_licences(spark.read.parquet(f"{folder}/documents.parquet"))
