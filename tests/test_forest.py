import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tallyframe.operators import forest


def _brute_force_scores(x, nodes, psi):
    table = {(int(r.tree), int(r.node)): r for r in nodes.itertuples()}
    trees = sorted({t for t, _ in table})
    out = []
    for row in x:
        total = 0.0
        for t in trees:
            node = table[(t, 0)]
            while node.feature >= 0:
                node = table[(t, int(node.left if row[int(node.feature)] <= node.threshold else node.right))]
            total += node.depth + float(forest.average_path_length(np.array([node.size]))[0])
        out.append(2 ** (-(total / len(trees)) / float(forest.average_path_length(np.array([psi]))[0])))
    return np.array(out)


def test_scores_match_a_plain_tree_walk(spark):
    rng = np.random.default_rng(4)
    pdf = pd.DataFrame(rng.normal(size=(300, 3)), columns=["a", "b", "c"])
    pdf.loc[0] = [8.0, -8.0, 8.0]
    pdf["payment_id"] = range(len(pdf))
    df = spark.createDataFrame(pdf).cache()
    nodes, psi = forest.fit_isolation_forest(df, ["a", "b", "c"], n_trees=12, max_samples=64, seed=5)
    table = nodes.toPandas()
    assert psi == 64 and table.groupby("tree")["depth"].max().max() <= math.ceil(math.log2(64))
    got = forest.score_isolation_forest(df, ["a", "b", "c"], nodes, psi).toPandas().sort_values("payment_id")
    want = _brute_force_scores(pdf[["a", "b", "c"]].to_numpy(), table, psi)
    assert np.allclose(got["anomaly_score"].to_numpy(), want)
    assert got["anomaly_score"].to_numpy().argmax() == 0


def test_average_path_length_edges():
    assert forest.average_path_length(np.array([1.0]))[0] == 0.0
    assert forest.average_path_length(np.array([2.0]))[0] == 1.0
    n = 256.0
    assert np.isclose(forest.average_path_length(np.array([n]))[0],
                      2 * (math.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n)


def test_rows_are_drawn_once_for_all_uses(spark):
    df = spark.range(2000).select(F.col("id").alias("payment_id"), F.rand(1).alias("a"))
    nodes, psi = forest.fit_isolation_forest(df, ["a"], n_trees=5, max_samples=16)
    assert "InMemoryTableScan" in nodes._jdf.queryExecution().toString()
    roots = nodes.where("node = 0").select("tree", "size").collect()
    assert sorted((r.tree, r["size"]) for r in roots) == [(t, psi) for t in range(5)]
