"""Targets, flow and draws of the source mix."""

import random
from collections import defaultdict

import pytest

from tallyframe.llm.mixing import mix_sources, route_words, source_targets


def cycling_weights(sources):
    return {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sources, key=lambda s: (s is None, s or "")))}


def capped_targets(sizes, weights, total, most=3):
    """Share by weight, cap, and share the excess again until none is left."""
    targets, left = {}, set(sizes)
    while left:
        share = {s: (total - sum(targets.values())) * weights[s] / sum(weights[x] for x in left) for s in left}
        full = {s for s in left if share[s] > most * sizes[s]}
        if not full:
            return targets | share
        targets |= {s: float(most * sizes[s]) for s in full}
        left -= full
    return targets


def test_targets_reshare_what_exceeds_the_cap(spark):
    sizes = {"a": 100, "b": 700, "c": 10, None: 0}
    weights = cycling_weights(list(sizes))
    assert weights == {"a": 5, "b": 2, "c": 1, None: 5}
    assert capped_targets(sizes, weights, 810) == pytest.approx({"a": 300, "b": 480, "c": 30, None: 0})
    rng = random.Random(9)
    for case in (sizes, {}, {"x": 5}, {f"s{i}": rng.choice([0, 1, 9, 100, 5000]) for i in range(60)}):
        rows = spark.createDataFrame([([s], n) for s, n in case.items()], "members array<string>, words long")
        for share in (1.0, 2.5):
            got = {r.source: r.target for r in source_targets(rows, share=share).collect()}
            assert got == pytest.approx(capped_targets(case, cycling_weights(case), share * sum(case.values())))


def test_flow_repeats_only_when_needed():
    # b can fill its quota only from the shared pattern, so a must use its own words.
    flow = route_words([100, 50, 20], [("a",), ("a", "b"), ("c",)], {"a": 100, "b": 50, "c": 45})
    assert flow == [{"a": 100}, {"a": 0, "b": 50}, {"c": 45}]


def test_flow_is_maximal_and_least_cost():
    rng = random.Random(4)
    for _ in range(30):
        capacity = [rng.randint(1, 30) for _ in range(6)]
        members = [tuple(rng.sample("abcd", rng.randint(1, 3))) for _ in capacity]
        quota = {s: rng.randint(0, 60) for s in "abcd"}
        flow = route_words(capacity, members, quota)
        for most in (1, 2, 3):  # uses up to each repetition equal the largest flow with that many (cut bound)
            used = sum(min(sum(f.values()), most * c) for f, c in zip(flow, capacity, strict=True))
            cuts = [
                sum(quota[s] for s in cut) + sum(most * c for c, m in zip(capacity, members, strict=True) if not set(m) <= cut)
                for cut in ({s for k, s in enumerate("abcd") if bits >> k & 1} for bits in range(16))
            ]
            assert used == min(cuts)


def test_documents_near_targets(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice(["a", "b", "b", "b", "c", None]), rng.choice([0, 5, 40, 300])) for i in range(3000)]
    docs = spark.createDataFrame([(i, s, n, [s], 7) for i, s, n in rows], "doc_id long, source string, n int, members array<string>, words int")
    mix = mix_sources(docs, "members", "n")
    got = mix.documents.collect()
    assert len(got) == len(rows)
    taken = defaultdict(int)
    for r in got:
        assert r.taken == r.copies * r.n <= 3 * r.n
        taken[r.source] += r.taken
    for source, (size, target) in mix.sources.items():
        assert size == sum(n for _, s, n in rows if s == source)
        assert abs(taken[source] - target) <= 10
    again = mix_sources(docs.repartition(7), "members", "n")
    assert sorted((r.doc_id, r.copies) for r in again.documents.collect()) == sorted((r.doc_id, r.copies) for r in got)


def test_odd_rows(spark):
    schema = "doc_id long, n int, members array<string>"
    assert mix_sources(spark.createDataFrame([], schema), "members", "n").documents.count() == 0
    docs = spark.createDataFrame([(1, None, ["a"]), (2, 5, None), (None, 4, ["a", "b"]), (3, 4, []), (3, 4, ["b", "b"]), (3, 4, ["b", "b"])], schema)
    got = mix_sources(docs, "members", "n").documents.collect()
    assert len(got) == 6 and sum(r.taken for r in got if r.n and r.members) in range(8, 17)


def test_very_many_sources(spark):
    rows = spark.range(200_001).selectExpr("id as doc_id", "array(cast(id as string)) as members", "id % 7 as n", "'kept' as copies")
    mix = mix_sources(rows, "members", "n")
    total = mix.documents.selectExpr("sum(taken)", "max(taken - 3 * n)", "min(input_copies)", "count(*)").first()
    target = mix.source_table.selectExpr("sum(target)").first()[0]
    assert abs(total[0] - target) < 0.2 * target and tuple(total)[1:] == (0, "kept", 200_001)


def test_overlapping_sources_take_what_the_flow_allows(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice([["a"], ["a", "b"], ["b", "c"], ["d"], ["e", "f"], ["f"]]), rng.randint(1, 9)) for i in range(2000)]
    mix = mix_sources(spark.createDataFrame(rows, "doc_id long, members array<string>, n long"), "members", "n")
    words = defaultdict(int)
    for _, members, n in rows:
        words[tuple(members)] += n
    flow = route_words(list(words.values()), list(words), {s: round(t) for s, (_, t) in mix.sources.items()})
    taken = defaultdict(int)
    for r in mix.documents.collect():
        taken[tuple(r.members)] += r.taken
    for members, own in zip(words, flow, strict=True):
        assert abs(taken[members] - sum(own.values())) <= 9
