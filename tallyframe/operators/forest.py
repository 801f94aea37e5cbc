"""Isolation forest (Liu, Ting and Zhou, 2008) on Spark.

Trees are grown in parallel, one ``applyInPandas`` group per tree, each on at
most ``max_samples`` rows drawn by a seeded hash. Only the trees (a few hundred
nodes each) come back to the driver; they are broadcast and every row is
scored on the executors by a vectorised pandas UDF. Higher scores are stranger.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .audit import hash_uniform

EULER_GAMMA = 0.5772156649
SCORED_TOGETHER = 2048

NODE_SCHEMA = T.StructType(
    [
        T.StructField("tree", T.IntegerType()),
        T.StructField("node", T.IntegerType()),
        T.StructField("feature", T.IntegerType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("left", T.IntegerType()),
        T.StructField("right", T.IntegerType()),
        T.StructField("size", T.IntegerType()),
        T.StructField("depth", T.IntegerType()),
    ]
)


def average_path_length(n: np.ndarray | float) -> np.ndarray:
    """c(n): mean path length of an unsuccessful search in a binary tree of n points."""
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    out[n == 2] = 1.0
    big = n > 2
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER_GAMMA) - 2.0 * (n[big] - 1.0) / n[big]
    return out


def _grower(features: list[str], seed: int, max_depth: int, id_col: str):
    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(id_col, kind="mergesort")
        tree = int(pdf["tree"].iloc[0])
        x = pdf[features].to_numpy(dtype=float)
        rng = np.random.default_rng([seed, tree])
        rows = []
        stack = [(0, np.arange(len(x)), 0)]
        next_id = 1
        while stack:
            node, idx, depth = stack.pop()
            sub = x[idx]
            lo, hi = sub.min(axis=0), sub.max(axis=0)
            usable = np.flatnonzero(hi > lo)
            if depth >= max_depth or len(idx) <= 1 or usable.size == 0:
                rows.append((tree, node, -1, float("nan"), -1, -1, len(idx), depth))
                continue
            f = int(usable[rng.integers(usable.size)])
            thr = float(rng.uniform(lo[f], hi[f]))
            go_left = sub[:, f] <= thr
            if go_left.all() or not go_left.any():
                go_left = sub[:, f] <= lo[f]
            left, right = next_id, next_id + 1
            next_id += 2
            rows.append((tree, node, f, thr, left, right, len(idx), depth))
            stack.append((right, idx[~go_left], depth + 1))
            stack.append((left, idx[go_left], depth + 1))
        return pd.DataFrame(rows, columns=[f.name for f in NODE_SCHEMA.fields])

    return grow


def fit_isolation_forest(
    features: DataFrame,
    feature_cols: list[str],
    n_trees: int = 180,
    max_samples: int = 256,
    seed: int = 42,
    id_col: str = "payment_id",
) -> tuple[DataFrame, int]:
    """Grow the forest; returns the node table and the per-tree sample size psi."""
    n = features.count()
    if n == 0:
        raise ValueError("isolation forest needs at least one row")
    psi = min(max_samples, n)
    # Each tree draws its own psi rows: those with the smallest hash of (seed, tree, id). A
    # threshold on the hash first leaves a margin above psi, so only drawn rows are copied. The
    # drawn rows are cached: hashing every row for every tree is the costly part and happens once.
    id_text = F.coalesce(F.concat(F.lit(":"), F.col(id_col).cast("string")), F.lit(""))
    texts = features.select(id_col, *feature_cols, id_text.alias("_id_text"))
    keys = F.array(*[F.lit(f"forest:{t}") for t in range(n_trees)])
    pairs = texts.select("*", F.posexplode(keys).alias("tree", "_key"))
    drawn = pairs.withColumn("_draw", hash_uniform(seed, F.concat("_key", "_id_text"))).drop("_key", "_id_text")
    limit = min(1.0, (1.3 * psi + 30) / n)
    while True:
        candidates = drawn.where(F.col("_draw") < limit).cache()
        if limit == 1.0:
            break
        sizes = candidates.groupBy("tree").count().agg(F.min("count"), F.count(F.lit(1))).first()
        if sizes[1] == n_trees and sizes[0] >= psi:
            break
        candidates.unpersist()
        limit = min(1.0, 2 * limit)
    w = Window.partitionBy("tree").orderBy("_draw", id_col)
    samples = candidates.withColumn("_k", F.row_number().over(w)).where(F.col("_k") <= psi).drop("_k", "_draw")
    max_depth = int(math.ceil(math.log2(max(psi, 2))))
    grow = _grower(feature_cols, seed, max_depth, id_col)
    nodes = samples.groupBy("tree").applyInPandas(grow, schema=NODE_SCHEMA)
    return nodes, psi


def score_isolation_forest(
    features: DataFrame, feature_cols: list[str], nodes: DataFrame, psi: int, name: str = "anomaly_score"
) -> DataFrame:
    """Add ``name`` = 2 ** (-mean path length / c(psi)) for every row."""
    table = nodes.toPandas().sort_values(["tree", "node"])
    trees = sorted(table["tree"].unique())
    width = int(table["node"].max()) + 1
    shape = (len(trees), width)
    feat = np.zeros(shape, dtype=np.int64)
    thr = np.zeros(shape)
    # Children of node i are at 2 * i + (value <= threshold); a leaf leads to itself.
    child = np.tile(np.repeat(np.arange(width), 2), (len(trees), 1))
    leaf_len = np.zeros(shape)
    pos = {t: i for i, t in enumerate(trees)}
    ti = table["tree"].map(pos).to_numpy()
    ni = table["node"].to_numpy()
    leaf_len[ti, ni] = table["depth"].to_numpy() + average_path_length(table["size"].to_numpy())
    inner = table["feature"].to_numpy() >= 0
    ti, ni, split = ti[inner], ni[inner], table[inner]
    feat[ti, ni] = split["feature"].to_numpy()
    thr[ti, ni] = split["threshold"].to_numpy()
    child[ti, 2 * ni] = split["right"].to_numpy()
    child[ti, 2 * ni + 1] = split["left"].to_numpy()
    depth = table.groupby("tree")["depth"].max().loc[trees].tolist()
    norm = float(average_path_length(np.array([psi]))[0]) or 1.0
    sc = features.sparkSession.sparkContext
    model = sc.broadcast((feat, thr, child, leaf_len, depth, norm))

    @F.pandas_udf(T.DoubleType())
    def score(*cols: pd.Series) -> pd.Series:
        feat, thr, child, leaf_len, depth, norm = model.value
        x = np.column_stack([c.to_numpy(dtype=float) for c in cols])
        paths = np.zeros(len(x))
        # All rows of a block go down one tree together; a block and a tree fit the processor's cache.
        for start in range(0, len(x), SCORED_TOGETHER):
            block = x[start:start + SCORED_TOGETHER]
            values, first = block.ravel(), np.arange(len(block)) * block.shape[1]
            for f, t, c, length, levels in zip(feat, thr, child, leaf_len, depth):
                node = np.zeros(len(block), dtype=np.int64)
                for _ in range(levels):
                    below = values[first + f[node]] <= t[node]
                    node = c[2 * node + below]
                paths[start:start + len(block)] += length[node]
        return pd.Series(np.power(2.0, -(paths / len(depth)) / norm))

    return features.withColumn(name, score(*[F.col(c) for c in feature_cols]))
