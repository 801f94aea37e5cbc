"""Payment risk jobs over ``receivable_invoices``: split, features, fit and backtest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import evaluation as ev
from ..operators import receivables as ops
from ..operators import retraining
from ..sources.tables import read_table


def invoices(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "receivable_invoices")


def split_invoices(spark: SparkSession, base: str) -> DataFrame:
    return ops.temporal_split(invoices(spark, base)).select(
        "invoice_id", "invoice_date", "split", "cutoff_date"
    )


def invoice_feature_values(spark: SparkSession, base: str) -> DataFrame:
    return ops.invoice_features_long(ops.temporal_split(invoices(spark, base)))


def late_payment_coefficients(spark: SparkSession, base: str) -> DataFrame:
    coefs, _ = ops.fit_logistic(ops.temporal_split(invoices(spark, base)).cache())
    return ops.coefficient_table(spark, coefs)


def backtest_predictions(split: DataFrame):
    """Fit on train, score distinct complete test rows; returns (predictions, coefficients)."""
    coefs, cols = ops.fit_logistic(split)
    test = (
        split.where(F.col("split") == "test")
        .select(*[c for c in split.columns if c not in ("split", "cutoff_date")])
        .distinct()
    )
    test = ops.with_late_probability(test, coefs, cols)
    scored = ops.score_invoices(test, F.col("late_probability"), ops.NUMERIC_FEATURES)
    return ev.risk_deciles(scored), coefs


def payment_risk_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Test-period predictions of a model fitted on earlier invoices, with risk deciles."""
    split = ops.temporal_split(invoices(spark, base)).cache()
    predictions, _ = backtest_predictions(split)
    return predictions.select(*ops.SCORE_COLUMNS, "late_probability", "risk_decile")


def invoice_history(spark: SparkSession, base: str) -> DataFrame:
    return ops.history_features(invoices(spark, base))


def monthly_retraining_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Performance by month of a model that is fitted again every month on outcomes known by then."""
    return retraining.monthly_backtest(invoices(spark, base))
