"""Base phrases against a plain search at every word; further labels on notices."""

import random
import re

from tallyframe.llm.licenses import TEMPLATES, LicenseIndex, scan_licenses, word_frequencies

BASE = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def plain_base(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)
    hits = [(i, label) for i in range(len(words)) for phrase, label in BASE.items() if words[i : i + len(phrase.split())] == phrase.split()]
    return len(words), len(hits), min(hits)[0] if hits else None, max(hits)[0] if hits else None, ",".join(sorted({x for _, x in hits}))


def test_equals_plain_search(spark):
    rng = random.Random(6)
    vocabulary = "gnu general public license apache cc by mit the of é CC BY-NC MIT_License İ by. License, \n".split(" ")
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(60))) for _ in range(400)]
    texts += [None, "", "MIT LICENSE", "cc by " * 9000, "gnu general public license" + " word" * 20_000 + " cc-by"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, labels string")
    got = {r.doc_id: r for r in scan_licenses(docs, LicenseIndex(*word_frequencies(docs))).collect()}
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain_base(text), text
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_notices():
    index = LicenseIndex(1000, {b"the": 900, b"license": 20})
    found = lambda text: {index.templates[n][0].label for n, _, _ in index.find(text.lower().encode().split())}
    body = "permission is hereby granted free of charge to any human obtaining a copy of this program and associated documentation files"
    assert found(body) == {"mit"}
    assert found("licensed under the apache license version 2 0") == {"apache", "apache-2.0"}
    assert found("permission is granted to any person obtaining a copy of this") == set()


def test_rare_words_must_agree_on_a_position():
    notice = next(t.text for t in TEMPLATES if t.label == "bsd").split()
    labels = lambda index, words: {index.templates[n][0].label for n, _, _ in index.find([w.encode() for w in words])}
    index, loose = LicenseIndex(1000, {}), LicenseIndex(1000, {}, least=0.0)
    moved = notice[:9] + ["here"] + notice[9:20] + notice[21:]  # a word more and one less
    assert labels(index, notice) == labels(index, ["x"] * 50 + moved) == {"bsd"}
    # The key phrase alone, with the other words in reverse, is no notice; without the intersection it would be one.
    shuffled = notice[:8] + notice[:7:-1]
    assert labels(index, shuffled) == set() and labels(loose, shuffled) == {"bsd"}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert word_frequencies(docs) == (0, {}) and scan_licenses(docs, LicenseIndex(0, {})).count() == 0
