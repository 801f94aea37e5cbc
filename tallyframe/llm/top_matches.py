"""Exact top-k search by inner product over an impact-ordered index.

Vectors are integers: each component is scaled and rounded down. A block of vectors is
indexed by component. The postings of a component, (vector, value) pairs, are cut into
segments by impact, the magnitude of the value rounded down to a power of two. Segments are
processed score at a time, from the highest impact to the lowest, and add to the score that
each vector has with each query so far.

What a vector has left to add is bounded by the length of its unprocessed part times the
length of the query. Processing stops once these bounds prove that almost all vectors cannot
be among a query's best; those that still can are rescored exactly. If no such proof comes,
all segments are processed and the scores are exact anyway.

Queries and vectors are dealt into groups of bounded size, and one task joins one group of
each. Vectors that are repeated count once in a block, with as many of their ids as can be
in a result, so thousands of copies cost no more than one.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .vectors import scaled_integers, usable_vectors

SCALE = 256
GROUP = 1 << 17  # most vectors or queries that one task holds
LEAST_GROUP = 1 << 12  # smaller tables are not cut further
TILE_PAIRS = 1 << 22  # scores that one pass over a block's segments holds
PROOF_FROM = 0.05  # a proof is tried once this share of the squared lengths is left
FEW = 1 / 128  # share of vectors that may be left for rescoring


class ImpactIndex:
    """Segments of one block's distinct vectors, from the highest impact to the lowest."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        levels = np.frexp(np.abs(vectors).astype(np.float64))[1]  # 0 for a zero component, which adds nothing
        squares = vectors.astype(np.float64) ** 2
        left = squares.sum(axis=1)
        self.length = left.sum()
        self.steps = []
        for level in range(levels.max(initial=0), 0, -1):
            at = levels == level
            segments = [(d, np.flatnonzero(at[:, d])) for d in np.flatnonzero(at.any(axis=0))]
            left = np.maximum(left - np.where(at, squares, 0).sum(axis=1), 0)
            self.steps.append(([(d, rows, vectors[rows, d]) for d, rows in segments], left))

    def possible(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Vector and query numbers of all pairs that can be among the ``k`` best of the query."""
        largest = np.abs(self.vectors).max(initial=0) * np.abs(queries).sum(axis=1).max(initial=0)
        kind = np.int32 if largest < 2**31 else np.int64
        queries = queries.astype(kind)
        reach = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))
        scores = np.zeros((len(self.vectors), len(queries)), kind)
        found = np.ones(scores.shape, bool)
        k = min(k, len(scores))
        for segments, left in self.steps:
            for d, rows, values in segments:
                scores[rows] += values.astype(kind)[:, None] * queries[:, d]
            if left.sum() > PROOF_FROM * self.length:
                continue
            slack = np.sqrt(left)[:, None] * reach * (1 + 1e-9)  # rounding must not tighten the bound
            sure = np.partition(scores - slack, len(scores) - k, axis=0)[len(scores) - k]
            found = scores + slack >= sure
            if found.mean() <= FEW:
                break
        return np.nonzero(found)


def _in_id_order(ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows by id; of rows that share an id, only the one whose vector comes first."""
    order = np.lexsort((*vectors.T[::-1], ids)) if len(np.unique(ids)) < len(ids) else np.argsort(ids)
    order = order[np.concatenate([[True], np.diff(ids[order]) != 0])[: len(order)]]
    return ids[order], vectors[order]


def best_of_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Query id, vector id and score of each query's ``k`` best vectors with another id than its own."""
    ids, vectors = _in_id_order(ids, vectors)
    query_ids, queries = _in_id_order(query_ids, queries)
    width = max(vectors.shape[1], queries.shape[1])
    vectors, queries = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (vectors, queries))
    # One row for equal vectors. A query can only need the k + 1 smallest ids, as one may be its own.
    distinct, group = np.unique(vectors, axis=0, return_inverse=True)
    by_group = np.argsort(group, kind="stable")
    first = np.searchsorted(group[by_group], np.arange(len(distinct) + 1))
    index = ImpactIndex(distinct)
    found, step = [], max(1, TILE_PAIRS // max(1, len(distinct)))
    for start in range(0, len(queries), step):
        tile = queries[start : start + step]
        # The query's own vector may be the best one, so one more is looked for.
        at, q = index.possible(tile, k + 1)
        scores = np.concatenate([np.einsum("ij,ij->i", distinct[at[i : i + 65536]], tile[q[i : i + 65536]]) for i in range(0, max(len(at), 1), 65536)])
        copies = np.minimum(first[at + 1] - first[at], k + 1)
        pair = np.repeat(np.arange(len(at)), copies)
        member = by_group[first[at][pair] + np.arange(len(pair)) - np.repeat(np.cumsum(copies) - copies, copies)]
        pair = pair[other := ids[member] != query_ids[start + q[pair]]]
        member = member[other]
        order = np.lexsort((ids[member], -scores[pair], q[pair]))
        pair, member = pair[order], member[order]
        place = np.arange(len(pair)) - np.searchsorted(q[pair], q[pair])
        pair, member = pair[place < k], member[place < k]
        found.append((query_ids[start + q[pair]], ids[member], scores[pair]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 3


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = SCALE, group: int = GROUP) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Both have ``vec_id`` bigint and ``embedding`` (array of numbers); other columns are
    ignored. Components become floor(``scale`` * x), held within 2**28. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score`` bigint; ties go to the smaller ``vec_id``, and a
    vector with the query's id is left out. Rows without an id, and vectors that are null or
    have a null or non-finite component, take no part; shorter vectors end in zeros. Of rows
    that share an id, the one whose vector is smallest component by component counts.
    ``group`` bounds the rows that a task holds, not what is found.
    """
    spark = vectors.sparkSession
    usable = [usable_vectors(x.where("vec_id is not null").withColumn("vec_id", F.col("vec_id").cast("bigint"))) for x in (vectors, queries)]
    counts = [x.count() for x in usable]
    per_task = min(group, max(LEAST_GROUP, math.ceil(counts[0] / (2 * spark.sparkContext.defaultParallelism))))
    blocks, tiles = max(1, math.ceil(counts[0] / per_task)), max(1, math.ceil(counts[1] / group))

    def dealt(rows: DataFrame, own: int, others: int, cell) -> DataFrame:
        """Each row once for every group on the other side."""
        mine = F.pmod(F.xxhash64("vec_id"), F.lit(own))
        return rows.withColumn("cell", F.explode(F.transform(F.sequence(F.lit(0), F.lit(others - 1)), lambda other: cell(mine, other))))

    both = dealt(usable[0], blocks, tiles, lambda mine, other: mine * tiles + other).withColumn("is_query", F.lit(False))
    both = both.union(dealt(usable[1], tiles, blocks, lambda mine, other: other * tiles + mine).withColumn("is_query", F.lit(True)))

    def search(table: pa.Table) -> pa.Table:
        asks = table.column("is_query").to_numpy()
        sides = []
        for part in (table.filter(pa.array(~asks)), table.filter(pa.array(asks))):
            sides += [part.column("vec_id").to_numpy(), scaled_integers(part.column("embedding"), scale)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), best_of_block(*sides, k), strict=True)))

    found = both.groupBy("cell").applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five best matches in ``embeddings`` of every fiftieth vector."""
    vectors = read_table(spark, base, "embeddings")
    return top_matches(vectors, vectors.where(F.col("vec_id") % 50 == 0))
