"""Sequences hold every document once, within capacity and without conflicts."""

import random
from collections import defaultdict

from tallyframe.llm.packing import best_fit, pack_copies_apart, pack_documents, pack_texts


def plain_best_fit(lengths, clusters, sources, capacity, per_source):
    bins, places = [], [0] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        fits = [
            (capacity - sum(lengths[j] for j in b), k) for k, b in enumerate(bins)
            if sum(lengths[j] for j in b) + lengths[i] <= capacity and clusters[i] not in {clusters[j] for j in b}
            and sum(sources[j] == sources[i] for j in b) < per_source
        ]
        if not fits:
            bins.append([])
        places[i] = min(fits)[1] if fits else len(bins) - 1
        bins[places[i]].append(i)
    return places


def test_equals_a_search_of_all_bins():
    rng = random.Random(8)
    for _ in range(40):
        n = rng.randint(1, 120)
        args = [rng.randint(1, 50) for _ in range(n)], [rng.randrange(40) for _ in range(n)], [rng.choice("aaab") for _ in range(n)], 50, rng.randint(1, 3)
        assert best_fit(*args) == plain_best_fit(*args)


def test_every_word_is_packed_once(spark):
    rng = random.Random(9)
    rows = [(i, rng.choice([0, 3, 90, 500, 2500]), rng.choice([None, i % 9]), rng.choice(["x", "y", None]), "z") for i in range(2000)]
    docs = spark.createDataFrame([*rows, rows[5], (None, 7, None, "x", "z"), (9999, None, 1, "x", "z")], "doc_id long, n int, c int, s string, bin_id string")
    packed = pack_documents(docs, "n", "c", "s", capacity=1000).collect()
    words, bins = defaultdict(int), defaultdict(list)
    for r in packed:
        words[r.doc_id] += r.length
        if r.bin_id is not None:
            bins[r.bin_id].append(r)
    assert words == {i: (n or 0) * (2 if i == 5 else 1) for i, n, *_ in [*rows, (None, 7), (9999, None)]}
    cluster, source = {r[0]: r[2] for r in rows}, {r[0]: r[3] for r in rows}
    for held in bins.values():
        assert sum(r.length for r in held) <= 1000
        assert sorted(r.position for r in held) == list(range(len(held)))
        for of, most in ((cluster, 1), (source, 2)):
            known = [of[r.doc_id] for r in held if of.get(r.doc_id) is not None]
            assert all(known.count(x) <= most for x in known)


def test_texts_and_empty_table(spark):
    schema = "doc_id long, text string, source string"
    assert pack_texts(spark.createDataFrame([], schema)).count() == 0
    rows = pack_texts(spark.createDataFrame([(1, "Same  words", "a"), (2, "same words", "b"), (3, None, None)], schema)).collect()
    bins = {r.doc_id: r.bin_id for r in rows}
    assert bins[1] != bins[2] and bins[3] is None


def test_near_copies_are_packed_apart(spark):
    words = [f"w{k}" for k in range(100)]
    texts = [" ".join(words), " ".join([*words[:-1], "new"]), " ".join(words).upper(), "ÉA b", "éa  b", "alone", None]
    rows = [(None if i == 2 else i, t, f"s{i}") for i, t in enumerate(texts)]
    packed = pack_copies_apart(spark.createDataFrame([*rows, (0, "another text", "t")], "doc_id long, text string, source string")).collect()
    bins = {(r.doc_id, r.length): r.bin_id for r in packed}
    assert len(packed) == len(bins) == 8 and bins[6, 0] is None
    assert len({bins[0, 100], bins[1, 100], bins[None, 100]}) == 3
    assert bins[3, 2] != bins[4, 2]
