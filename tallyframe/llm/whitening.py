"""Whitening of embeddings by their singular values, without forming a covariance.

Tasks reduce their centred rows to a triangular factor, block by block, and the factors are
merged up to one. Householder reflections turn that factor into a bidiagonal one.
Its singular values come from the differential quotient-difference transform with shifts,
which keeps even small ones accurate, and its directions from twisted factorisations. The
factor is as wide as an embedding, whatever the number of rows, so this part is small.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .vectors import scaled_integers, usable_vectors

SCALE, OFFSET = 64, 1_000_000
COMPONENTS = 32
BLOCK = 4096  # rows that one factorisation takes
MERGERS = 16  # tasks that merge the factors of all others
EPS = np.finfo(float).eps


@dataclass
class Factor:
    """Rows seen so far: their number, the exact sum of each dimension, and the triangular
    factor of the rows less their mean."""

    n: int
    sums: np.ndarray
    triangle: np.ndarray

    def widened(self, width: int) -> Factor:
        """The same rows with further dimensions, which shorter vectors fill with zeros."""
        more = width - len(self.sums)
        return Factor(self.n, np.pad(self.sums, (0, more), constant_values=self.n * OFFSET), np.pad(self.triangle, ((0, 0), (0, more))))

    def merged(self, other: Factor) -> Factor:
        width = max(len(self.sums), len(other.sums))
        a, b = self.widened(width), other.widened(width)
        # The distance between the two means counts as one more centred row.
        gap = (a.sums - OFFSET * a.n) / a.n - (b.sums - OFFSET * b.n) / b.n
        rows = np.vstack([a.triangle, b.triangle, gap * math.sqrt(a.n * b.n / (a.n + b.n))])
        return Factor(a.n + b.n, a.sums + b.sums, np.linalg.qr(rows, mode="r"))


def block_factor(x: np.ndarray) -> Factor:
    sums = x.sum(axis=0)
    return Factor(len(x), sums, np.linalg.qr((len(x) * x - sums) / len(x), mode="r"))


def bidiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper diagonal of U'AV for a square ``a``, and V, by Householder reflections."""
    a, n = a.copy(), len(a)
    right = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += math.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(v)
        return v / size if size else v

    for k in range(n):
        v = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k < n - 2:
            v = reflector(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squares of the singular values of an upper bidiagonal matrix, largest first, by the dqds transform."""
    q, e = (diagonal**2).tolist(), (upper**2).tolist()
    found, total = [], 0.0  # shifts add up to the eigenvalue that splits off

    def transform(shift: float) -> tuple[list, list, list] | None:
        d, new_q, new_e, ds = q[0] - shift, [], [], [q[0] - shift]
        for k in range(len(q) - 1):
            new_q.append(d + e[k])
            ratio = q[k + 1] / new_q[k]
            new_e.append(e[k] * ratio)
            d = d * ratio - shift
            ds.append(d)
            if d < 0:
                return None
        return [*new_q, d], new_e, ds

    while q:
        if len(q) == 1 or e[-1] <= EPS**2 * (total + q[-1]):
            found.append(total + q.pop())
            e = e[:-1]
            continue
        # Without a shift, the reciprocals add up to those of all eigenvalues, which bounds the smallest from below.
        plain = transform(0.0)
        shift = 1 / sum(1 / max(d, 1e-300) for d in plain[2])
        q, e = plain[:2]
        while (moved := transform(shift)) is None:
            shift *= 0.99 if shift > 1e-300 else 0.0
        q, e, total = moved[0], moved[1], total + shift
    return np.sort(found)[::-1]


def twisted_vector(diagonal: np.ndarray, upper: np.ndarray, value: float, others: np.ndarray) -> np.ndarray:
    """Unit right singular vector of a bidiagonal matrix for the squared singular value ``value``.

    The factorisation from the top and the one from the bottom meet where they leave the
    smallest remainder. Vectors found for nearly equal values (``others``, as columns) are
    taken out; if nothing is left, the next meeting place is tried.
    """
    n = len(diagonal)
    on, off = diagonal**2 + np.append(0, upper**2), diagonal[:-1] * upper
    tiny = EPS * max(on.max(), 1e-300) * 1e-3
    safe = lambda x: x if abs(x) > tiny else math.copysign(tiny, x)
    down, up = np.empty(n), np.empty(n)
    down[0], up[-1] = on[0] - value, on[-1] - value
    for k in range(1, n):
        down[k] = on[k] - value - off[k - 1] ** 2 / safe(down[k - 1])
        up[n - 1 - k] = on[n - 1 - k] - value - off[n - 1 - k] ** 2 / safe(up[n - k])
    best = None
    for meet in np.argsort(np.abs(down + up - (on - value)), kind="stable"):
        z = np.zeros(n)
        z[meet] = 1
        for k in range(meet - 1, -1, -1):
            z[k] = -off[k] * z[k + 1] / safe(down[k])
        for k in range(meet + 1, n):
            z[k] = -off[k - 1] * z[k - 1] / safe(up[k])
        z /= np.linalg.norm(z)
        for _ in range(2):
            z -= others @ (others.T @ z)
        left = np.linalg.norm(z)
        if best is None or left > best[0]:
            best = left, z / (left or 1)
        if left > 0.5:
            break
    return best[1]


def principal_directions(triangle: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared singular values of ``triangle``, largest first, and its right singular vectors as columns."""
    width = triangle.shape[1]
    square = np.pad(triangle, ((0, width - len(triangle)), (0, 0)))
    size = np.abs(square).max(initial=0)
    if not size:
        return np.zeros(width), np.eye(width)
    diagonal, upper, right = bidiagonal(square / size)
    norm = max(np.abs(diagonal).max(), np.abs(upper).max(initial=0))
    diagonal = np.where(np.abs(diagonal) < 1e-20 * norm, 1e-20 * norm, diagonal)  # far below rounding; keeps quotients finite
    # Where the upper diagonal vanishes, the matrix falls apart into blocks of their own.
    cuts = np.concatenate([[0], 1 + np.flatnonzero(np.abs(upper) <= EPS * norm), [width]])
    values, vectors = [], []
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        d, e = diagonal[a:b], upper[a : b - 1]
        own, found = squared_singular_values(d, e), np.zeros((b - a, 0))
        for i, value in enumerate(own):
            near = np.abs(own[:i] - value) <= 1e-3 * own[0]
            found = np.column_stack([found, twisted_vector(d, e, value, found[:, near])])
        values += own.tolist()
        vectors += [np.pad(v, (a, width - b)) for v in found.T]
    order = np.argsort(-np.array(values), kind="stable")
    directions = right @ np.array(vectors)[order].T
    signs = np.sign(directions[np.abs(directions).argmax(axis=0), np.arange(width)])  # the same in every run
    return np.array(values)[order] * size**2, directions * signs


@dataclass
class Whitening:
    """Directions as columns, each divided by the deviation of the data along it."""

    n: int
    sums: np.ndarray
    scaled: np.ndarray
    explained: np.ndarray

    def apply(self, x: np.ndarray) -> np.ndarray:
        centred = (self.n * (x - OFFSET) - (self.sums - self.n * OFFSET)) / self.n
        return centred @ self.scaled


def _integers(column: pa.Array, width: int = 0) -> np.ndarray:
    x = scaled_integers(column, SCALE)
    return np.pad(x, ((0, 0), (0, max(0, width - x.shape[1])))) + OFFSET


def _as_batch(factor: Factor) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"n": [factor.n], "sums": [factor.sums.tolist()], "triangle": [factor.triangle.ravel().tolist()]})


def _as_factor(n: int, sums: list, triangle: list) -> Factor:
    return Factor(n, np.array(sums, np.int64), np.array(triangle, float).reshape(len(triangle) // max(1, len(sums)), len(sums)))


def _factors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = None
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            block = block_factor(_integers(batch.column("embedding").slice(start, BLOCK)))
            held = block if held is None else held.merged(block)
    if held is not None:
        yield _as_batch(held)


def _merge_factors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = None
    for batch in batches:
        for row in batch.to_pylist():
            factor = _as_factor(**row)
            held = factor if held is None else held.merged(factor)
    if held is not None:
        yield _as_batch(held)


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on all rows of ``vectors`` (``embedding``); None without a row.

    Directions along which the data do not vary cannot be scaled and are left out.
    """
    schema = "n bigint, sums array<bigint>, triangle array<double>"
    factors = vectors.select("embedding").mapInArrow(_factors, schema).repartition(MERGERS)
    rows = [_as_factor(*r) for r in factors.mapInArrow(_merge_factors, schema).collect()]  # MERGERS factors at most
    if not rows:
        return None
    whole = reduce(Factor.merged, rows)
    squares, directions = principal_directions(whole.triangle)
    kept = int((squares[:components] > (EPS * len(squares)) ** 2 * squares[:1]).sum())
    total = squares.sum()
    return Whitening(whole.n, whole.sums, directions[:, :kept] / np.sqrt(squares[:kept] / whole.n), squares[:kept] / (total or 1))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest difference between the covariance of the whitened rows and the identity."""
    width = model.scaled.shape[1]

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            white = model.apply(_integers(batch.column("embedding"), len(model.sums)))
            total += white.T @ white  # whitened rows have a mean of zero
        at = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(at[0]), pa.array(at[1]), pa.array(total.ravel())], names=["i", "j", "total"])

    sums = vectors.select("embedding").mapInArrow(products, "i bigint, j bigint, total double").groupBy("i", "j").agg(F.sum("total").alias("total"))
    wrong = F.abs(F.col("total") / model.n - F.when(F.col("i") == F.col("j"), 1.0).otherwise(0.0))
    return sums.agg(F.max(wrong)).first()[0] or 0.0


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whiten ``vectors`` (``vec_id``, ``embedding`` as an array of numbers; others are ignored).

    A component c counts as floor(64 * c) + 1,000,000, with floor(64 * c) held within 2**28.
    Returns one row for each vector and principal component, up to ``components``: ``vec_id``,
    ``component`` from 1, ``n`` (rows fitted), ``deviation`` (sum of (n * x - sum)**2 over
    dimensions; null beyond 64 bits), ``whitened``, ``explained`` (share of all variance) and
    ``identity_error`` (see :func:`identity_error`). Vectors that are null or have a null or
    non-finite component are dropped; shorter ones end in zeros. Directions without variance
    have no rows, so equal vectors, or a single one, give none. Repeated rows all count.
    """
    schema = "vec_id bigint, deviation bigint, component int, whitened double"
    rows = usable_vectors(vectors.withColumn("vec_id", F.col("vec_id").cast("bigint")))
    model = fit_whitening(rows, components)
    if model is None:
        return rows.sparkSession.createDataFrame([], "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")
    error, width = identity_error(rows, model), model.scaled.shape[1]

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _integers(batch.column("embedding"), len(model.sums))
            far = model.n * x - model.sums
            squares = (far**2).sum(axis=1)
            too_large = (far.astype(float) ** 2).sum(axis=1) > 9.2e18
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(x)), width))),
                    pa.array(np.repeat(squares, width), mask=np.repeat(too_large, width)),
                    pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(x))),
                    pa.array(model.apply(x).ravel()),
                ],
                names=["vec_id", "deviation", "component", "whitened"],
            )

    explained = F.array(*[F.lit(float(x)) for x in model.explained])
    return rows.mapInArrow(transform, schema).select(
        "vec_id", "component", F.lit(model.n).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("component") - 1).alias("explained") if width else F.lit(0.0).alias("explained"), F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The whole ``embeddings`` table along its 32 strongest directions, each scaled to unit variance."""
    return whiten(read_table(spark, base, "embeddings"))
