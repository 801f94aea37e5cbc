import numpy as np
import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyframe.functions.ranking import average_rank_pct, average_rank_pcts, exact_quantiles, narrowed_quantiles, ordered_totals, percent_rank_strict, top_rows, value_positions


def _frame(spark, values, parts=3):
    pdf = pd.DataFrame({"id": range(len(values)), "v": values, "g": [i % 3 for i in range(len(values))]})
    return spark.createDataFrame(pdf).repartition(parts)


def test_row_numbers_match_a_plain_window(spark):
    rng = np.random.default_rng(1)
    df = _frame(spark, rng.integers(0, 20, 500).astype(float).tolist())
    got = ordered_totals(df, [F.col("v").desc(), F.col("id")], row_number="rn", running={"cum": F.col("v")})
    w = Window.orderBy(F.col("v").desc(), F.col("id"))
    want = df.withColumn("rn", F.row_number().over(w)).withColumn(
        "cum", F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    a = got.select("id", "rn", "cum").toPandas().sort_values("id").reset_index(drop=True)
    b = want.select("id", "rn", "cum").toPandas().sort_values("id").reset_index(drop=True)
    assert (a["rn"] == b["rn"]).all()
    assert np.allclose(a["cum"], b["cum"])


def test_average_rank_of_ties(spark):
    df = _frame(spark, [1.0, 2.0, 2.0, 3.0])
    out = average_rank_pct(df, "v", "pct").toPandas().sort_values("id")
    assert out["pct"].tolist() == [0.25, 0.625, 0.625, 1.0]


def test_percent_rank_single_and_ties(spark):
    one = percent_rank_strict(_frame(spark, [5.0]), "v", "p").toPandas()
    assert one["p"].tolist() == [0.0]
    out = percent_rank_strict(_frame(spark, [1.0, 2.0, 2.0, 3.0]), "v", "p").toPandas().sort_values("id")
    assert out["p"].tolist() == [0.0, 1 / 3, 1 / 3, 1.0]


def test_grouped_quantiles_match_numpy(spark):
    rng = np.random.default_rng(2)
    values = rng.normal(size=301).round(2).tolist()
    df = _frame(spark, values, parts=5)
    got = exact_quantiles(df, "v", {"med": 0.5, "p90": 0.9}, by=["g"]).toPandas().set_index("g")
    pdf = df.toPandas()
    for g, part in pdf.groupby("g"):
        assert np.isclose(got.loc[g, "med"], np.percentile(part["v"], 50))
        assert np.isclose(got.loc[g, "p90"], np.percentile(part["v"], 90))
        assert got.loc[g, "n"] == len(part)


def test_results_do_not_depend_on_partitioning(spark):
    rng = np.random.default_rng(3)
    values = rng.integers(0, 7, 200).astype(float).tolist()
    outs = []
    for parts in (1, 7):
        df = _frame(spark, values, parts=parts)
        out = average_rank_pct(df, "v", "pct", by=["g"]).toPandas().sort_values("id")
        outs.append(out["pct"].tolist())
    assert outs[0] == outs[1]


def test_group_totals_reach_the_values_without_a_shuffle_by_group(spark):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        places = value_positions(_frame(spark, [2.0, 1.0, 5.0, 2.0, 7.0, 5.0]), "v", by=["g"])
        assert "SortMergeJoin" not in places._jdf.queryExecution().executedPlan().toString()
        assert {(r.g, r.v, r["_below"], r["_n"]) for r in places.collect()} == {(0, 2.0, 0, 2), (1, 1.0, 0, 2), (1, 7.0, 1, 2), (2, 5.0, 0, 2)}
    finally:
        spark.conf.set(threshold, before)


def test_quantiles_from_a_narrow_range_equal_those_of_a_full_sort(spark):
    rng = np.random.default_rng(5)
    values = np.round(rng.normal(0, 40, 900), 1).tolist() + [7.5] * 60 + [float("inf"), -1e300, 0.0]
    df = _frame(spark, values).withColumn("v", F.when(F.col("id") % 11 != 0, F.col("v"))).cache()
    wanted = {"low": 0.1, "med": 0.5, "p90": 0.9}
    got = narrowed_quantiles(df, "v", wanted, by=["g"]).orderBy("g").collect()
    assert got == exact_quantiles(df, "v", wanted, by=["g"]).orderBy("g").collect()


def test_top_rows_are_the_first_of_a_full_sort(spark):
    df = _frame(spark, [float(i * 7 % 50) for i in range(400)]).cache()
    order = [F.col("v").desc(), F.col("id")]
    for size in (1, 37, 200, 400, 900):
        want = [r["id"] for r in df.orderBy(*order).limit(size).collect()]
        assert [r["id"] for r in top_rows(df, "v", "id", size).orderBy(*order).collect()] == want


def test_average_rank_percentiles_of_several_values_keep_nulls_and_ties(spark):
    df = _frame(spark, [1.0, 2.0, 2.0, None])
    got = average_rank_pcts(df, {"up": F.col("v"), "down": -F.col("v")}).orderBy("id").collect()
    assert [r["up"] for r in got] == [1 / 3, 2.5 / 3, 2.5 / 3, None]
    assert [r["down"] for r in got] == [1.0, 0.5, 0.5, None]
