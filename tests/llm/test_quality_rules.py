"""Counts against plain Python; verdicts on clean and damaged texts."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from tallyframe.llm.quality_rules import GROUP_DOCS, REACH, adaptive_limits, filter_by_rules, text_measures

SPACE = "[\x20\x09-\x0d]+"


def plain_counts(text):
    text = text or ""
    words = [w for w in re.split(SPACE, text) if w]
    lines = [x for x in text.split("\n") if re.sub(SPACE, "", x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen = {}
    for w in windows:
        seen[w] = seen.get(w, 0) + 1
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_counts_and_verdicts(spark):
    rng = random.Random(2)
    prose = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(n))
    clean = ["\n".join(f"{prose(12).capitalize()}." for _ in range(rng.randint(3, 9))) for _ in range(300)]
    # Damaged on purpose: symbols after words, shouting, repeats, near-empty texts.
    broken = [re.sub(" ", "*** ", prose(60)), prose(60).upper().replace(" ", "!! "), (prose(10) + " ") * 9, "a " * 40, "few words"]
    odd = [None, "", "\n \n", "one\n\none\none", "é ü x y", prose(9) + " " + prose(8) + "\n" + prose(3), "漢字" * 50]
    passage = prose(11)
    clean.append(f"{prose(50)} {passage} {prose(30)} {passage}")
    rows = [(i, t, rng.choice(["en", None]), "s", 1) for i, t in enumerate(clean + broken + odd)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words int")
    got = {r.doc_id: r for r in filter_by_rules(docs).collect()}
    assert len(got) == len(rows)
    for i, text, *_ in rows:
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(text), (i, text)
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
    assert all(got[i].kept for i in range(len(clean)))
    assert not any(got[i].kept for i in range(len(clean), len(clean) + len(broken)))


def test_empty_table(spark):
    assert filter_by_rules(spark.createDataFrame([], "doc_id long, text string, lang string, source string")).count() == 0


def test_limits_follow_each_group(spark):
    rng = np.random.default_rng(5)

    def text(spread):  # words of varying length, with more or fewer marks
        marks = min(30, int(abs(rng.normal()) * spread))
        words = ["ab" * int(rng.integers(1, 4)) + "," * (i < marks) for i in range(60)]
        return " ".join(words)

    groups = {("en", "even"): (2, 400), ("en", "varied"): (9, 400), ("de", "small"): (9, GROUP_DOCS - 150)}
    rows = [(text(spread), lang, source) for (lang, source), (spread, n) in groups.items() for _ in range(n)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, lang string, source string")
    measured = text_measures(docs).cache()
    got = {(r.lang, r.source): r for r in adaptive_limits(measured).collect()}
    values = measured.select("lang", "source", "marks_per_word").toPandas()
    for group, limits in got.items():
        own = values if group[1] == "small" else values[values.source == group[1]]
        middle, upper = own.marks_per_word.quantile([0.5, 0.75])
        assert abs(limits.marks_per_word_high - (middle + REACH * (upper - middle) / 0.6745)) <= 0.15 * limits.marks_per_word_high
        assert limits.symbols_per_word_high is None  # no text has a symbol
    assert got["en", "varied"].marks_per_word_high > 2 * got["en", "even"].marks_per_word_high
    # The same text fails where texts are even and stays where they vary.
    odd = " ".join("ab" * int(rng.integers(1, 4)) + "," * (i < 30) for i in range(60))
    both = docs.union(spark.createDataFrame([(9001, odd, "en", "even"), (9002, odd, "en", "varied")], docs.schema))
    kept = {r.doc_id: r.kept for r in filter_by_rules(both).where(F.col("doc_id") > 9000).collect()}
    assert kept == {9001: False, 9002: True}
