"""Spend audit jobs over the raw ``city_payments`` extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import audit as ops
from ..operators import spend_patterns as patterns
from ..functions.ranking import top_rows
from ..functions.stats import standardize
from ..operators.forest import fit_isolation_forest, score_isolation_forest
from ..session import settle
from ..sources.tables import read_table

FEATURES = [
    "amount_log", "payee_log_frequency", "agency_log_frequency", "duplicate_like",
    "missing_contract", "round_amount", "category_outlier",
]
# Columns shown to an auditor, and those that the audit reads.
SHOWN = ["payment_id", "agency", "payee_name", "check_amount", "issue_date"]
AUDITED = [*SHOWN, "spending_category", "contract_id", "expense_category"]
N_TREES, FOREST_SEED = 180, 42
SAMPLE_ROWS, SAMPLE_SEED = 25_000, 42
INJECTIONS, INJECTION_SEED = 100, 42
RECALL_SHARE = 0.02


def raw_payments(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "city_payments")


def clean_payments(spark: SparkSession, base: str) -> DataFrame:
    return ops.payments_clean(raw_payments(spark, base))


def duplicate_payments(spark: SparkSession, base: str) -> DataFrame:
    return ops.duplicate_flags(clean_payments(spark, base))


def missing_contracts(spark: SparkSession, base: str) -> DataFrame:
    return clean_payments(spark, base).select(
        "payment_id", ops.missing_contract_flag().alias("missing_contract")
    )


def round_amounts(spark: SparkSession, base: str) -> DataFrame:
    return clean_payments(spark, base).select("payment_id", ops.round_amount_flag().alias("round_amount"))


def category_outliers(spark: SparkSession, base: str) -> DataFrame:
    return ops.category_outliers(clean_payments(spark, base))


def payment_features(spark: SparkSession, base: str) -> DataFrame:
    return ops.anomaly_features(ops.rule_flags(clean_payments(spark, base)))


def amount_percentiles(spark: SparkSession, base: str) -> DataFrame:
    return ops.amount_percentile(clean_payments(spark, base))


def forest_scores(payments: DataFrame, seed: int = FOREST_SEED, n_trees: int = N_TREES):
    """Rule flags and isolation-forest anomaly scores of a payments table."""
    flags = settle(ops.rule_flags(payments.select(*AUDITED)).select(*SHOWN, *ops.FLAG_COLUMNS))
    z_cols = [f"{c}_z" for c in FEATURES]
    raw = ops.anomaly_features(flags).cache()
    features = settle(standardize(raw, FEATURES, suffix="_z").select("payment_id", *z_cols))
    raw.unpersist()
    nodes, psi = fit_isolation_forest(features, z_cols, n_trees=n_trees, seed=seed)
    scored = score_isolation_forest(features, z_cols, nodes, psi)
    return flags, scored.select("payment_id", "anomaly_score")


def isolation_forest_scores(spark: SparkSession, base: str) -> DataFrame:
    return forest_scores(clean_payments(spark, base))[1]


def scored_queue(payments: DataFrame, seed: int = FOREST_SEED):
    """Flags and evidence scores of all payments, and the review queue."""
    flags, anomaly = forest_scores(payments, seed)
    scores = ops.evidence_scores(flags, anomaly).cache()
    return flags, scores, ops.review_queue(flags, scores)


def spend_review_queue(spark: SparkSession, base: str) -> DataFrame:
    """The top-250 review queue with isolation-forest anomaly scores."""
    return scored_queue(clean_payments(spark, base))[2]


def injected_payments(spark: SparkSession, base: str) -> DataFrame:
    return ops.inject_anomalies(clean_payments(spark, base), INJECTIONS, INJECTION_SEED)


def recall_of_injected(payments: DataFrame, injections: int = INJECTIONS, seed: int = INJECTION_SEED) -> DataFrame:
    """Inject marked anomalies, rescore everything and measure how many reach the top."""
    combined = settle(ops.inject_anomalies(payments, injections, seed))
    n_total = combined.count()
    m = combined.where(F.col("injected") == 1).count()
    reviewed = max(2 * m, int(RECALL_SHARE * n_total))
    flags, anomaly = forest_scores(combined.drop("injected"), seed)
    scores = settle(ops.evidence_scores(flags, anomaly).select("payment_id", "evidence_score"))
    top = top_rows(scores, "evidence_score", "payment_id", reviewed)
    found = top.join(F.broadcast(combined.where("injected = 1").select("payment_id")), "payment_id")
    return found.agg(
        F.lit(m).cast("bigint").alias("injected"),
        F.lit(reviewed).cast("bigint").alias("reviewed"),
        F.count(F.lit(1)).alias("found"),
        (F.count(F.lit(1)) / F.lit(float(m))).alias("recall"),
    )


def injection_recall(spark: SparkSession, base: str) -> DataFrame:
    return recall_of_injected(clean_payments(spark, base))


def spend_headline(spark: SparkSession, base: str) -> DataFrame:
    """Counts, amounts, queue size and value, recall, top payee and flag totals."""
    payments = clean_payments(spark, base).select(*AUDITED).cache()
    flags, _, queue = scored_queue(payments)
    return headline_of(payments, flags, queue.cache())


def headline_of(payments: DataFrame, flags: DataFrame, queue: DataFrame) -> DataFrame:
    """The spend headline of a queue at hand. Its recall scores all payments once more, with injected ones among them."""
    money = "decimal(38,2)"
    totals = flags.agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("agency").alias("agencies"),
        F.count_distinct("payee_name").alias("payees"),
        F.sum(F.col("check_amount").cast(money)).cast("double").alias("total_amount"),
        F.sum("missing_contract").cast("bigint").alias("missing_contract_flags"),
        F.sum("duplicate_like").cast("bigint").alias("duplicate_flags"),
    )
    q = queue.agg(
        F.count(F.lit(1)).alias("queue_rows"),
        F.sum(F.col("check_amount").cast(money)).cast("double").alias("queued_amount"),
        F.min_by("payee_name", "queue_rank").alias("top_payee"),
        F.max("evidence_score").alias("top_evidence_score"),
    )
    recall = recall_of_injected(payments).select(F.col("recall").alias("injected_recall"))
    return totals.crossJoin(q).crossJoin(recall)


def spend_sample(spark: SparkSession, base: str, n: int = SAMPLE_ROWS, seed: int = SAMPLE_SEED) -> DataFrame:
    """Seeded sample of raw payments with the payments_clean rules applied to it."""
    sampled = ops.seeded_sample(raw_payments(spark, base), n, seed)
    return ops.payments_clean(sampled).select(
        "payment_id", "agency", "payee_name", "check_amount", "issue_date", "spending_category",
        "contract_id", "expense_category",
    )


def seeded_payment_sample(spark: SparkSession, base: str, n: int = SAMPLE_ROWS, seed: int = SAMPLE_SEED) -> DataFrame:
    return ops.seeded_sample(raw_payments(spark, base), n, seed).select(
        "payment_id", "agency", "payee_name", "check_amount", "issue_date", "expense_category"
    )


def agency_vendor_concentration(spark: SparkSession, base: str) -> DataFrame:
    return patterns.vendor_concentration(clean_payments(spark, base))


def agency_first_digits(spark: SparkSession, base: str) -> DataFrame:
    return patterns.benford_first_digit(clean_payments(spark, base))


def agency_year_end_spikes(spark: SparkSession, base: str) -> DataFrame:
    return patterns.year_end_spike(clean_payments(spark, base))


def payee_rolling_frequency(spark: SparkSession, base: str) -> DataFrame:
    return patterns.rolling_payee_frequency(clean_payments(spark, base))


def split_purchase_runs(spark: SparkSession, base: str) -> DataFrame:
    return patterns.split_purchases(clean_payments(spark, base))


def group_amount_percentiles(spark: SparkSession, base: str) -> DataFrame:
    return patterns.payment_group_percentile(clean_payments(spark, base))


def category_amount_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return patterns.category_quantiles_approx(clean_payments(spark, base))


def most_paid_payees(spark: SparkSession, base: str) -> DataFrame:
    return patterns.top_payees(clean_payments(spark, base))


def similar_payee_names(spark: SparkSession, base: str) -> DataFrame:
    return patterns.near_duplicate_payees(clean_payments(spark, base))
