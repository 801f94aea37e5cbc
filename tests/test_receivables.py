import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyframe.operators import evaluation as ev
from tallyframe.operators import receivables as ops


def _scored(spark, probs, labels, amounts=None):
    amounts = amounts or [100.0] * len(probs)
    rows = [(f"i{k:03d}", "c", dt.date(2025, 1, 1), a, "SMB", y, p)
            for k, (p, y, a) in enumerate(zip(probs, labels, amounts))]
    df = spark.createDataFrame(rows, "invoice_id string, customer_id string, invoice_date date, amount double, "
                                     "segment string, late_30 int, late_probability double")
    order = [F.col("late_probability").desc(), F.col("invoice_id").asc()]
    from tallyframe.functions.ranking import ordered_totals

    return ordered_totals(df, order, row_number="score_rank")


def test_average_precision_example(spark):
    out = ev.average_precision(_scored(spark, [0.9, 0.8, 0.7, 0.1], [1, 0, 1, 0])).first()[0]
    assert round(out, 4) == 0.8333


def test_roc_auc_counts_ties_half(spark):
    probs, labels = [0.9, 0.5, 0.5, 0.1, 0.5], [1, 1, 0, 0, 0]
    out = ev.roc_auc(_scored(spark, probs, labels)).first()
    pos = [p for p, y in zip(probs, labels) if y]
    neg = [p for p, y in zip(probs, labels) if not y]
    want = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg) / (len(pos) * len(neg))
    assert out["roc_auc"] == pytest.approx(want)


def test_deciles_fall_with_rank(spark):
    rng = np.random.default_rng(5)
    scored = _scored(spark, rng.random(137).tolist(), rng.integers(0, 2, 137).tolist())
    out = ev.risk_deciles(scored).orderBy("score_rank").toPandas()
    assert out["risk_decile"].iloc[0] == 1 and out["risk_decile"].iloc[-1] == 10
    assert out["risk_decile"].is_monotonic_increasing
    sizes = out["risk_decile"].value_counts()
    assert sizes.max() - sizes.min() <= 2


def test_lift_gain_and_calibration(spark):
    rng = np.random.default_rng(9)
    p = rng.random(200)
    y = (rng.random(200) < p).astype(int)
    scored = _scored(spark, p.tolist(), y.tolist()).cache()
    lift = ev.top_fraction_lift(scored).first()
    assert lift["top_rows"] == 20 and lift["lift"] > 1
    gain = ev.gain_curve(scored).orderBy("score_rank").toPandas()
    assert gain["captured_late_share"].is_monotonic_increasing and gain["captured_late_share"].iloc[-1] == 1
    cal = ev.calibration_table(scored).toPandas()
    assert cal["rows"].sum() == 200 and len(cal) == 10


def test_temporal_split_and_errors(spark):
    rows = [(f"i{k}", dt.date(2024, 1, 1 + k % 10)) for k in range(50)]
    df = spark.createDataFrame(rows, "invoice_id string, invoice_date date")
    out = ops.temporal_split(df).toPandas()
    assert out["cutoff_date"].iloc[0] == dt.date(2024, 1, 9)
    assert out[out.split == "train"].invoice_date.max() < out[out.split == "test"].invoice_date.min()
    with pytest.raises(ValueError):
        ops.temporal_split(spark.createDataFrame([("a", dt.date(2024, 1, 1))], "invoice_id string, invoice_date date"))


@pytest.mark.parametrize("levels", [2, 1_500])
def test_logistic_fit_matches_newton(spark, levels):
    rng = np.random.default_rng(3)
    n = 600 if levels == 2 else 2_000
    pdf = pd.DataFrame({c: rng.normal(size=n) for c in ops.NUMERIC_FEATURES})
    pdf["segment"] = [f"level {k % levels}" if k % 7 else None for k in range(n)]
    pdf["late_30"] = (rng.random(n) < 1 / (1 + np.exp(-pdf["prior_late_rate"]))).astype(int)
    pdf["invoice_id"] = [f"i{k}" for k in range(n)]
    pdf["customer_id"] = "c"
    pdf["invoice_date"] = [dt.date(2024, 1, 1) + dt.timedelta(days=k % 100) for k in range(n)]
    split = ops.temporal_split(spark.createDataFrame(pdf)).cache()
    coefs, cols = ops.fit_logistic(split)
    long = ops.invoice_features_long(split).where("split = 'train'").toPandas()
    train = long.pivot(index="invoice_id", columns="feature", values="value")
    names = list(train.columns)
    assert len(names) == len(coefs) - 1 and (levels == 2 or len(names) > 1_000)
    train = train.join(pdf.set_index("invoice_id")["late_30"])
    x = np.column_stack([np.ones(len(train)), train[names].to_numpy()])
    yv = train["late_30"].to_numpy()
    w = np.zeros(x.shape[1])
    reg = np.eye(x.shape[1])
    reg[0, 0] = 0
    for _ in range(50):
        prob = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve(x.T @ (x * (prob * (1 - prob))[:, None]) + reg, x.T @ (prob - yv) + reg @ w)
    got = np.array([coefs["intercept"]] + [coefs[k] for k in names])
    assert np.allclose(got, w, rtol=1e-4, atol=1e-6)
    scored = ops.with_late_probability(split.where("split = 'train'"), coefs, cols).toPandas().set_index("invoice_id")
    want = 1 / (1 + np.exp(-x @ w))
    assert np.allclose(scored.loc[train.index, "late_probability"], want, atol=1e-4)
