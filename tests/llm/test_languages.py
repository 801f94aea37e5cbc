"""Languages of invented texts made of distinct syllables."""

import math
import random
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tallyframe.llm.languages import PENALTY, ROUNDS, LanguageModel, fit_languages, held_out_fold, identify_languages, mixture_shares

SYLLABLES = {"aa": ["the", "er", "wh"], "bb": ["ñe", "ció", "que"], "cc": ["sch", "ung", "ß"]}


def prose(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def test_predicts_main_language_and_set(spark):
    rng = random.Random(1)
    train = [(prose(rng, lang, 200), lang, 1) for lang in SYLLABLES for _ in range(20)] + [("zz", None, 1), (None, "aa", 1)]
    model = fit_languages(spark.createDataFrame(train, "text string, lang string, gram int"))
    assert model.names == ["aa", "bb", "cc"]
    rows = [(i, prose(rng, lang, n), lang) for i, (lang, n) in enumerate((x, n) for x in SYLLABLES for n in (3, 50, 3000))]
    rows += [(90, prose(rng, "aa", 70) + "\n" + prose(rng, "cc", 30), "aa"), (91, None, "und"), (92, "", "und"), (93, "12 — 34!", "und")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang_pred string")
    got = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    assert {i: r.lang_pred for i, r in got.items()} == {i: lang for i, _, lang in rows}
    assert got[90].languages == ["aa", "cc"] and 0.6 < got[90].score < 0.8
    assert got[1].languages == ["aa"] and got[1].score == 1 and got[91].score == 0 and got[93].languages == []


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = fit_languages(docs)
    assert identify_languages(docs, model).count() == 0
    some = spark.createDataFrame([(1, "word")], "doc_id long, text string")
    assert identify_languages(some, model).first().lang_pred == "und"


def slow_shares(model, text):
    """Expectation-maximisation word by word, then every set of the largest shares on its own."""
    words = "".join(c.lower() if c.isalpha() else " " for c in text).split()
    likes = []
    for word in words:
        around = b" " + word.encode() + b" "
        grams = [((a << 16 | b << 8 | c) * 2654435761 % 2**32) >> 16 for a, b, c in zip(around, around[1:], around[2:])]
        logs = [sum(float(w[g]) for g in grams) for w in model.weights]
        likes.append([math.exp(x - max(logs)) for x in logs])
    langs = range(len(model.names))
    mix = [1 / len(langs) for _ in langs]
    for _ in range(ROUNDS):
        sums = [sum(x * m for x, m in zip(like, mix)) for like in likes]
        mix = [sum(like[i] * mix[i] / t for like, t in zip(likes, sums)) / len(words) for i in langs]
    best = (-math.inf, [])
    for k in langs:
        chosen = sorted(langs, key=lambda i: -mix[i])[: k + 1]
        share = [mix[i] / sum(mix[j] for j in chosen) if i in chosen else 0 for i in langs]
        fit = sum(math.log(sum(x * m for x, m in zip(like, share)) + 1e-300) for like in likes) - PENALTY * k * math.log(len(words) + 1)
        best = max(best, (fit, share), key=lambda x: x[0])
    return best[1]


def test_shares_equal_a_plain_computation_at_every_block_size():
    rng = random.Random(7)
    weights = np.log(np.random.default_rng(7).dirichlet(np.full(1 << 16, 0.02), 5) + 1e-9).astype(np.float32)
    model = LanguageModel(list("abcde"), weights)
    texts = [" ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(n)) for n in (1, 2, 30, 200)]
    column = pa.array([texts[0], None, texts[1], "", texts[2], "1 2", texts[3]])
    want = np.zeros((7, 5))
    want[[0, 2, 4, 6]] = [slow_shares(model, text) for text in texts]
    for most in (1, 5, 35, 1 << 20):
        np.testing.assert_allclose(mixture_shares(model, column, most), want, atol=1e-4)


def test_held_out_fold_follows_the_checksum_of_the_id(spark):
    got = spark.range(50).select(F.col("id").alias("doc_id")).select("doc_id", held_out_fold(4, 2).alias("held_out")).collect()
    assert [r.held_out for r in got] == [zlib.crc32(str(r.doc_id).encode()) % 4 == 2 for r in got]
