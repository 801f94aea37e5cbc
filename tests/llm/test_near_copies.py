"""Near-duplicate groups against a brute-force comparison of all pairs."""

import random

from corpus_pipeline import drop_near_duplicates
from tallyframe.llm.near_copies import _unmet_cells, near_duplicates


def shingle_set(text):
    words = (text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")).split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_components(rows, percent=85):
    sets = {i: shingle_set(t) for i, t in rows}
    label = {i: i for i in sets}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[:k]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                label[y] = x
    return {i: (len(sets[i]), root(i)) for i in ids}


def altered(words, changes, rng):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_equals_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(60):  # groups of copies with zero to twelve changed words
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([6, 40, 200, 400]))]
        rows += [altered(words, rng.randrange(13), rng) for _ in range(rng.choice([1, 2, 5, 20]))]
    rows += ["", None, " \n\t", "one", "ONE", "one two", "One  Two", "a b c d e", "a b c d e f", "ÉA b", "éa b"]
    rng.shuffle(rows)
    rows = list(enumerate(rows, start=5))
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], "doc_id long, text string, component string, cell string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == brute_components(rows)


def test_groups_too_large_for_one_task_equal_brute_force(spark):
    rng = random.Random(5)
    rows = []
    for group in range(3):  # two or three changed words put pairs on either side of the limit
        words = [f"w{group}-{k}" for k in range(300)]
        rows += [altered(words, rng.choice([2, 3, 3, 4]), rng) for _ in range(60)]
        rows += [altered(words[:255], 1, rng) for _ in range(5)]
    rng.shuffle(rows)
    rows = list(enumerate(rows))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, group_shingles=1_500).collect()}
    assert got == brute_components(rows)


def test_odd_rows(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (2, "A b c d e f"), (3, None)], schema)
    rows = sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in near_duplicates(docs).collect())
    assert rows == [(0, 0, True), (1, 1, True), (1, 1, True), (2, 1, False), (3, 3, True)]


def test_lower_limit_equals_brute_force(spark):
    rng = random.Random(6)
    rows = []
    for group in range(100):  # three to six changed words put pairs on either side of 0.8
        words = [f"w{group}-{k}" for k in range(200)]
        rows += [" ".join(words), *(altered(words, rng.randint(3, 6), rng) for _ in range(2))]
    rows = list(enumerate(rows))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, similarity=0.8).collect()}
    assert got == brute_components(rows, percent=80) != brute_components(rows)


def test_pipeline_drops_near_copies_from_four_fifths(spark):
    words = [f"w{k}" for k in range(14)]  # ten shingles; a new last word leaves 9 of 11 in common, two leave 8 of 12
    rows = [(1, " ".join(words)), (2, " ".join([*words[:-1], "new"])), (3, " ".join([*words[:-2], "other", "end"]))]
    kept = drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]


def test_unlinked_texts_of_one_template_hardly_meet(spark):
    rng = random.Random(8)
    template = [f"t{k}" for k in range(300)]

    def rows_compared(n):
        rows = []
        for i in range(n):  # a third of the shingles differ, so no two texts are linked
            words = list(template)
            for k in range(0, 300, 15):
                words[k] = f"own{i}-{rng.random()}"
            rows.append((i, " ".join(words)))
        rows += [(n + i, rows[i][1].replace("t299", "changed")) for i in range(10)]  # and a few that are
        texts = spark.createDataFrame(rows, "doc_id long, text string")
        members = texts.selectExpr("doc_id", "0L as component", "296L as n_shingles")
        cells = _unmet_cells(members, texts, spark.createDataFrame([], "node long, component long"), 0.85, 3_000)
        return {(r.doc_id, r.cell) for r in cells.collect()}

    few, many = rows_compared(200), rows_compared(400)
    assert len(many) < 3 * len(few) < 600
    for i in range(10):
        assert {c for d, c in few if d == i} & {c for d, c in few if d == 200 + i}
