"""Licence notices found through a positional index of their rarest words.

Each template is the wording of a licence notice, with a key phrase that must be there. The
index lists, for the template's rarest words in the corpus, the places where they stand. A
text's words are looked up in the index; each hit proposes a place where the template would
begin. The proposals of a template's rare words are intersected: enough of them have to agree
on the beginning, give or take a few words that were added or left out. Only then is the key
phrase looked up between them. So words of a notice that stand elsewhere in a text count for
nothing, and a notice is found although some of its words were changed.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table


@dataclass(frozen=True)
class Template:
    label: str
    text: str  # lower-case words
    key: str  # phrase within the text that must match exactly
    base: bool = False  # a base phrase: counted at every place


TEMPLATES = (
    Template("gpl", "gnu general public license", "gnu general public license", True),
    Template("apache", "apache license", "apache license", True),
    Template("cc-by", "cc by", "cc by", True),
    Template("mit", "mit license", "mit license", True),
    Template("gpl-2.0", "gnu general public license version 2", "general public license version 2"),
    Template("gpl-3.0", "gnu general public license version 3", "general public license version 3"),
    Template("lgpl", "gnu lesser general public license", "gnu lesser general public license"),
    Template("agpl", "gnu affero general public license", "gnu affero general public license"),
    Template("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    Template("cc-by-nc", "licensed under cc by nc", "cc by nc"),
    Template("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    Template("cc-by-nd", "licensed under cc by nd", "cc by nd"),
    Template(
        "mpl-2.0",
        "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not distributed "
        "with this file you can obtain one at",
        "mozilla public license",
    ),
    Template(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files "
        "the software to deal in the software without restriction including without limitation the rights to use copy modify merge "
        "publish distribute sublicense and or sell copies of the software",
        "permission is hereby granted free of charge",
    ),
    Template(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following "
        "conditions are met redistributions of source code must retain the above copyright notice this list of conditions and the "
        "following disclaimer",
        "redistribution and use in source and binary forms",
    ),
    Template(
        "apache-2.0",
        "you may not use this file except in compliance with the license you may obtain a copy of the license at unless required by "
        "applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without "
        "warranties or conditions of any kind either express or implied",
        "except in compliance with the license",
    ),
    Template(
        "gpl",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as "
        "published by the free software foundation",
        "gnu general public license as published by",
    ),
    Template(
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided "
        "that the above copyright notice and this permission notice appear in all copies",
        "for any purpose with or without fee",
    ),
    Template(
        "unlicense",
        "this is free and unencumbered software released into the public domain anyone is free to copy modify publish use compile sell "
        "or distribute this software",
        "free and unencumbered software",
    ),
)
RARE_WORDS = 8  # words of each template in the index
LEAST_AGREEING = 0.7  # share of a template's indexed words that must agree on its beginning
DRIFT = 0.1  # share of a template's length by which agreeing words may be moved

# ASCII other than letters and digits separates words; capitals are lowered.
_TABLE = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def text_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_TABLE).split()


class LicenseIndex:
    """Places of rare template words; ``documents`` counts the corpus and ``frequency`` the texts with each word."""

    def __init__(self, documents: int, frequency: dict[bytes, int], templates: Sequence[Template] = TEMPLATES, least: float = LEAST_AGREEING):
        idf = lambda w: math.log((documents + 1) / (frequency.get(w, 0) + 1)) + 1
        self.templates, self.least = [], least
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for number, template in enumerate(templates):
            own, key = template.text.encode().split(), template.key.encode().split()
            at = next(i for i in range(len(own)) if own[i : i + len(key)] == key)
            # Short notices are indexed whole; of longer ones the rarest words within and outside the key phrase.
            rare = sorted(range(len(own)), key=lambda i: (-idf(own[i]), i))
            if len(own) > RARE_WORDS:
                inside = [i for i in rare if at <= i < at + len(key)][: RARE_WORDS // 2]
                rare = inside + [i for i in rare if not at <= i < at + len(key)][: RARE_WORDS - len(inside)]
            weights = {i: idf(own[i]) for i in rare}
            total = sum(weights.values())
            self.templates.append((template, key, at, {i: w / total for i, w in weights.items()}, 0 if len(own) <= RARE_WORDS else math.ceil(DRIFT * len(own))))
            for i in rare:
                self.postings[own[i]].append((number, i))

    def find(self, words: list[bytes]) -> list[tuple[int, int, float]]:
        """Template, start of its key phrase and share of its indexed weight in place, for every notice."""
        if self.postings.keys().isdisjoint(words):
            return []
        proposed: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for place, word in enumerate(words):
            for number, i in self.postings.get(word, ()):
                proposed[number].append((place - i, i))
        found = []
        for number, starts in proposed.items():
            template, key, at, weights, drift = self.templates[number]
            least = 1.0 if template.base else self.least
            starts.sort()
            low, free = 0, -1  # the first proposal near enough, and the first place after the last key phrase
            held: Counter = Counter()
            share = 0.0
            for start, i in starts:
                share += weights[i] * (not held[i])
                held[i] += 1
                while starts[low][0] < start - drift:
                    gone = starts[low][1]
                    held[gone] -= 1
                    share -= weights[gone] * (not held[gone])
                    low += 1
                if share < least - 1e-9:
                    continue
                for begin in range(max(0, starts[low][0] + at - drift, free), start + at + drift + 1):
                    if words[begin : begin + len(key)] == key:
                        found.append((number, begin, min(1.0, share)))
                        free = begin + 1
        return found


def word_frequencies(docs: DataFrame, templates: Sequence[Template] = TEMPLATES) -> tuple[int, dict[bytes, int]]:
    """Number of rows, and of rows that hold each template word, over the whole corpus."""
    known = {w for t in templates for w in t.text.encode().split()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            seen[b""] += batch.num_rows
            for text in batch.column("text").to_pylist():
                seen.update(known.intersection(text_words(text)))
        yield pa.RecordBatch.from_pydict({"word": list(seen), "n": list(seen.values())}, pa.schema([("word", pa.binary()), ("n", pa.int64())]))

    rows = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "word binary, n bigint")
    totals = {bytes(r["word"]): r["n"] for r in rows.groupBy("word").agg(F.sum("n").alias("n")).collect()}  # the templates' words
    return totals.pop(b"", 0), totals


def scan_licenses(docs: DataFrame, index: LicenseIndex) -> DataFrame:
    """Licence notices in every row of ``docs`` (``doc_id``, ``text``; others are ignored).

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of base phrases), ``first_word`` and
    ``last_word`` (the smallest and largest start of one, else null), ``base_labels`` and
    ``labels`` (distinct, sorted and joined by commas; empty if there are none) and ``score``
    (largest share of a template's indexed weight that agrees). A null text has no words.
    """
    fields = [
        ("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
        ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
    ]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                words = text_words(text)
                found = index.find(words)
                base = [(begin, index.templates[n][0].label) for n, begin, _ in found if index.templates[n][0].base]
                starts = [begin for begin, _ in base]
                labels = {index.templates[n][0].label for n, _, _ in found}
                rows.append((
                    len(words), len(base), min(starts, default=None), max(starts, default=None),
                    ",".join(sorted({label for _, label in base})), ",".join(sorted(labels)), min(1.0, max((s for _, _, s in found), default=0.0)),
                ))
            columns = zip(*rows, strict=True) if rows else [[]] * 7
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, k) for c, (_, k) in zip(columns, fields[1:], strict=True))], schema=pa.schema(fields))

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(
        scan, "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double"
    )


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Licence notices in the whole ``documents`` table, with word rarities from the same table."""
    docs = read_table(spark, base, "documents")
    return scan_licenses(docs, LicenseIndex(*word_frequencies(docs)))
