"""Top matches against scoring every pair."""

import numpy as np

from tallyframe.llm.top_matches import ImpactIndex, top_matches

SCHEMA = "vec_id long, embedding array<float>"


def brute_best(rows, query_ids, k, scale=256):
    vectors = {i: [int(np.floor(float(np.float32(x)) * scale)) for x in v] for i, v in rows}
    best = {}
    for q in query_ids:
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v, strict=False)), i) for i, v in vectors.items() if i != q)
        best[q] = [(i, -s) for s, i in scores[:k]]
    return best


def found(frame):
    best = {}
    for r in frame.orderBy("query_id", "rank").collect():
        best.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(best[r.query_id])
    return best


def test_equals_scoring_every_pair(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(900, 24)) / 5
    vectors[300:420] = vectors[7]  # many copies, so ties reach past the fifth place
    vectors[500:520] = 0
    vectors[600] *= 1e6
    rows = [(int(i) - 50, v.tolist()) for i, v in zip(rng.permutation(900), vectors, strict=True)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA + ", score string")
    want = brute_best(rows, [i for i, _ in rows if i % 10 == 0], 5)
    for group in (1 << 17, 64):  # one task, and many groups on either side
        assert found(top_matches(docs, docs.where("vec_id % 10 = 0"), group=group)) == want


def test_stops_before_the_last_segment():
    rng = np.random.default_rng(2)
    vectors = np.floor(rng.normal(size=(4000, 64)) * 32).astype(np.int64)
    index = ImpactIndex(vectors)
    used = []
    index.steps = [(_Counted(s, used), left) for s, left in index.steps]
    at, q = index.possible(vectors[:50], 6)
    exact = vectors @ vectors[:50].T
    best = np.sort(exact, axis=0)[-6]
    assert len(used) < len(index.steps) and len(at) < 4000 * 50 / 100
    possible = set(zip(at.tolist(), q.tolist(), strict=True))
    assert {(int(a), int(b)) for a, b in zip(*np.nonzero(exact >= best), strict=True)} <= possible


class _Counted(list):
    def __init__(self, segments, used):
        super().__init__(segments)
        self.used = used

    def __iter__(self):
        self.used.append(1)
        return super().__iter__()


def test_odd_rows(spark):
    assert top_matches(spark.createDataFrame([], SCHEMA), spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(0, [1.0, 1.0]), (1, None), (2, [float("nan"), 1.0]), (3, [float("inf"), 0.0]), (4, [None, 1.0]), (5, [2.0]), (None, [9.0, 9.0]), (6, []), (7, [1.0, 1.0]), (7, [1.0, 1.0])]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert found(top_matches(docs, docs.where("vec_id in (0, 1, 7)"))) == {
        0: [(5, 131072), (7, 131072), (6, 0)],
        7: [(0, 131072), (5, 131072), (6, 0)],
    }
    alone = docs.where("vec_id = 0")
    assert top_matches(alone, alone).count() == 0
