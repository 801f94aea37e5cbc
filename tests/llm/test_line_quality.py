"""Forward-backward against all state sequences; held-out accuracy on damaged texts."""

import itertools
import math
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tallyframe.llm.line_quality import forward_backward, line_features, quality_score, train_line_quality


def test_forward_backward_equals_enumeration():
    rng = np.random.default_rng(3)
    first = np.array([0, 1, 5, 8])
    good, pairs = rng.normal(size=8) * 2, rng.normal(size=(2, 2))
    marginals, joint = forward_backward(good, pairs, first)
    counts = np.zeros((2, 2))
    for a, b in itertools.pairwise(first):
        total, one = 0.0, np.zeros(b - a)
        own = np.zeros((2, 2))
        for states in itertools.product((0, 1), repeat=b - a):
            weight = math.exp(sum(good[a + i] * s for i, s in enumerate(states)) + sum(pairs[p] for p in itertools.pairwise(states)))
            total, one = total + weight, one + weight * np.array(states)
            for p in itertools.pairwise(states):
                own[p] += weight
        assert np.allclose(marginals[a:b], one / total)
        counts += own / total
    assert np.allclose(joint, counts)


def test_lines_of_each_text():
    features, lengths, first = line_features(pa.array(["ab\n\nc c c", None, "\n", "é", ""]))
    assert first.tolist() == [0, 3, 4, 6, 7, 8]
    assert lengths.tolist() == [2, 0, 5, 0, 0, 0, 2, 0]
    assert features[2, 5] == 2 / 3  # two of three words repeat the one before


def score_documents(docs, model):
    return docs.select("doc_id", quality_score(model, F.col("text")).alias("score"))


def test_held_out_accuracy(spark):
    rng = random.Random(2)
    line = lambda: " ".join("".join(rng.choices("abcdefg", k=rng.randint(2, 8))) for _ in range(rng.randint(4, 15))).capitalize() + "."
    damage = [lambda x: x.upper().replace(" ", "!! "), lambda x: x.replace(" ", "*** "), lambda x: (x.split()[0] + " ") * 9]  # made up for the test

    def text(quality):
        change = (lambda x: x) if quality else rng.choice(damage)
        return "\n".join(change(line()) for _ in range(rng.randint(2, 12)))

    rows = [(i, text(i % 3 > 0), i % 3 > 0) for i in range(600)]
    docs = spark.createDataFrame([(i, t, "q") for i, t, _ in rows] + [(900, None, "q"), (901, "", "q")], "doc_id long, text string, quality string")
    labels = spark.createDataFrame([(i, int(q)) for i, _, q in rows[:400]], "doc_id long, quality int")
    got = {r.doc_id: r.score for r in score_documents(docs, train_line_quality(docs, labels)).collect()}
    assert len(got) == 602 and all(0 <= s <= 1 for s in got.values())
    assert sum((got[i] >= 0.5) == q for i, _, q in rows[400:]) >= 195
    empty = train_line_quality(docs.limit(0), labels)
    assert score_documents(docs, empty).count() == 602 and score_documents(docs.limit(0), empty).count() == 0
