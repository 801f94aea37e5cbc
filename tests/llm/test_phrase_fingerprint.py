"""Fingerprint likeness against the overlap of whole phrase sets."""

import hashlib
import random

import pyarrow as pa
from pyspark.sql import functions as F

from tallyframe.llm.phrase_fingerprint import edited_fingerprints, fingerprint_likeness, fingerprints, phrase_fingerprint, phrase_likeness


def phrases(text):
    seen, phrase = set(), ()
    for word in text.split():
        phrase += (word,)
        if phrase not in seen:
            seen.add(phrase)
            phrase = ()
    return seen


def test_likeness_near_phrase_overlap():
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    for size in (1, 8, 100, 3000):
        a = rng.choices(words, k=size)
        for kept in (0, size // 2, size):
            b = a[:kept] + rng.choices(words, k=size - kept)
            one, other = phrases(" ".join(a)), phrases(" ".join(b))
            x, y = fingerprints(pa.array([" ".join(a), " ".join(b)]))
            assert abs(fingerprint_likeness(x, y) - len(one & other) / len(one | other)) < (0.2 if size > 8 else 1e-9)


def test_columns_and_odd_texts(spark):
    texts = ["same text", "same  text", None, "", "漢字仮名交じり文の長い文章です。", "漢字仮名交じり文の長い文章でした", "x" * 50_000]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    marks = {r.id: r.mark for r in rows.select("id", phrase_fingerprint(F.col("text")).alias("mark")).collect()}
    assert marks[0] == marks[1] and marks[2] == marks[3] == "" and marks[6]
    assert 0.3 < fingerprint_likeness(marks[4], marks[5]) < 1
    pair = spark.createDataFrame([(marks[0], marks[4]), (marks[0], None), ("", "")], "a string, b string")
    assert [r[0] for r in pair.select(phrase_likeness(F.col("a"), F.col("b"))).collect()] == [0.0, None, 1.0]


def test_edited_texts(spark):
    rows = [(i * 3, None if i % 17 == 3 else f"word{i % 5} é{i} other " * (i % 7)) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in edited_fingerprints(docs).collect()}
    assert len(got) == 200
    order = sorted(((i, t or "") for i, t in rows), reverse=True)
    for (i, text), (after, other) in zip(order, order[1:] + order[:1], strict=True):
        half = len(text) // 2
        edited = text[: len(text) - half] + other[:half]
        r = got[i]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert r.near_next == fingerprint_likeness(r.fingerprint, got[after].fingerprint)
        assert r.near_edited == fingerprint_likeness(r.fingerprint, r.edited_fingerprint)


def test_edited_texts_of_odd_rows(spark):
    schema = "doc_id long, text string"
    assert edited_fingerprints(spark.createDataFrame([], schema)).count() == 0
    got = edited_fingerprints(spark.createDataFrame([(None, "a b"), (None, "c d"), (None, None)], schema)).collect()
    assert sorted(r.n_chars for r in got) == [0, 3, 3] and {r.doc_id for r in got} == {None}
    got = edited_fingerprints(spark.createDataFrame([(5, "a b"), (None, "c d"), (5, "a b")], schema)).collect()
    assert sorted(r.doc_id or 0 for r in got) == [0, 5, 5]
