import datetime as dt

from pyspark.sql import functions as F

from tallyframe.functions.expressions import round_half_away, safe_divide, strip_ws
from tallyframe.operators import evaluation as ev
from tallyframe.functions.ranking import ordered_totals


def test_rounding_halves_away_from_zero(spark):
    df = spark.createDataFrame([(0.125,), (-0.125,), (2.5,), (-2.5,), (1.234,)], "x double")
    out = df.select(round_half_away("x", 2).alias("r2"), round_half_away("x", 0).alias("r0")).collect()
    assert [r.r2 for r in out] == [0.13, -0.13, 2.5, -2.5, 1.23]
    assert [r.r0 for r in out] == [0.0, -0.0, 3.0, -3.0, 1.0]


def test_safe_divide_and_strip(spark):
    df = spark.createDataFrame([(1.0, 0.0, "\t yes \n"), (1.0, None, None), (3.0, 2.0, "no")], "a double, b double, s string")
    out = df.select(safe_divide("a", "b").alias("q"), strip_ws("s").alias("s")).collect()
    assert [r.q for r in out] == [None, None, 1.5] and [r.s for r in out] == ["yes", None, "no"]


def _deciles_brute(n):
    out = []
    for rank in range(1, n + 1):
        if n == 1:
            out.append(1)
            continue
        a = n + 1 - rank
        num, den = 10 * (a - 1), n - 1
        out.append(11 - max(1, -(-num // den)))
    return out


def test_deciles_match_integer_formula(spark):
    for n in [1, 2, 3, 10, 11, 21, 37]:
        rows = [(f"i{k:03d}", 1.0 - k / 100) for k in range(n)]
        df = spark.createDataFrame(rows, "invoice_id string, late_probability double")
        scored = ordered_totals(df, [F.col("late_probability").desc(), F.col("invoice_id")], row_number="score_rank")
        got = ev.risk_deciles(scored).orderBy("score_rank").toPandas()["risk_decile"].tolist()
        assert got == _deciles_brute(n), n
