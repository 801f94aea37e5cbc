import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyframe.operators import evaluation as ev
from tallyframe.operators import receivables as rec
from tallyframe.operators import retraining as ops


def _invoices(seed=1, n=900):
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame({c: rng.normal(size=n) * 3 + 5 for c in rec.NUMERIC_FEATURES})
    pdf["macro_pressure"] = 0.5  # no variance
    pdf["segment"] = rng.choice(["SMB", "smb", "Enterprise", None], n)
    pdf["late_30"] = (rng.random(n) < 1 / (1 + np.exp(5 - pdf["prior_late_rate"]))).astype(int)
    pdf["invoice_id"] = [f"i{k}" for k in range(n)]
    pdf["customer_id"] = "c"
    pdf["invoice_date"] = [dt.date(2024, 1, 1) + dt.timedelta(days=int(d)) for d in rng.integers(0, 240, n)]
    pdf["due_date"] = [d + dt.timedelta(days=int(k)) for d, k in zip(pdf["invoice_date"], rng.choice([15, 30, 60], n))]
    return pdf


def _train_rows(pdf, month):
    known = pdf["due_date"].map(lambda d: d + dt.timedelta(days=31) <= month)
    return pdf[(pdf["invoice_date"] < month) & known]


def test_each_month_equals_a_fit_of_its_own(spark):
    pdf = _invoices()
    rows = spark.createDataFrame(pd.concat([pdf, pdf[:40]]))  # repeats count once
    got = {r["month"]: r for r in ops.monthly_backtest(rows).collect()}
    models = ops.fit_monthly_models(ops.dated_invoices(rows))
    assert sorted(got) == models.months and dt.date(2024, 1, 1) not in got
    for month in (models.months[0], models.months[-1]):
        train = _train_rows(pdf, month)
        test = pdf[[d.replace(day=1) == month for d in pdf["invoice_date"]]]
        assert (got[month]["train_rows"], got[month]["test_rows"]) == (len(train), len(test))
        split = spark.createDataFrame(pd.concat([train.assign(split="train"), test.assign(split="test")])).cache()
        coefficients, scaled = rec.fit_logistic(split)
        at = models.months.index(month)
        own = dict(zip(["intercept", *rec.NUMERIC_FEATURES], models.coefficients[at])) | {f"segment={k}": v[at] for k, v in models.segments.items()}
        assert all(own[k] == pytest.approx(v, abs=2e-4) for k, v in coefficients.items())
        scored = rec.with_late_probability(split.where("split = 'test'"), coefficients, scaled).cache()
        for name, metric in [("roc_auc", ev.roc_auc), ("average_precision", ev.average_precision), ("brier", ev.brier_score)]:
            assert got[month][name] == pytest.approx(metric(scored).first()[name], abs=1e-4)


def test_outcomes_not_yet_known_change_no_model(spark):
    pdf = _invoices(2, 500)
    month = dt.date(2024, 6, 1)
    later = pdf.copy()
    unknown = ~pdf.index.isin(_train_rows(pdf, month).index)
    later.loc[unknown, "late_30"] = 1 - later.loc[unknown, "late_30"]
    a, b = (ops.fit_monthly_models(ops.dated_invoices(spark.createDataFrame(x))) for x in (pdf, later))
    upto = a.months.index(month) + 1
    assert np.allclose(a.coefficients[:upto], b.coefficients[:upto], atol=1e-9)
    assert not np.allclose(a.coefficients[-1], b.coefficients[-1], atol=1e-3)


def test_months_without_both_outcomes(spark):
    pdf = _invoices(3, 200)
    assert ops.monthly_backtest(spark.createDataFrame(pdf.assign(late_30=0))).count() == 0
    assert ops.monthly_backtest(spark.createDataFrame(pdf).limit(0)).count() == 0
    one = spark.createDataFrame(pdf).withColumn("late_30", F.when(F.col("invoice_date") >= "2024-07-01", 0).otherwise(F.col("late_30")))
    last = ops.monthly_backtest(one).where("month = '2024-07-01'").first()
    assert (last["late_rate"], last["roc_auc"], last["average_precision"]) == (0.0, None, None) and last["brier"] > 0
