"""Complaint risk jobs over the raw ``bank_complaints`` export."""

from __future__ import annotations

import uuid
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import complaint_patterns as patterns
from ..operators import complaints as ops
from ..session import ensure_checkpoint_dir
from ..sources.tables import TABLE_ORDER, read_table, with_table_order, written_rows


def complaint_export(spark: SparkSession, base: str) -> DataFrame:
    """The raw export with its stored-order column."""
    return with_table_order(read_table(spark, base, "bank_complaints"))


def _deduped(spark: SparkSession, base: str, keep_order: bool = False) -> DataFrame:
    conformed = ops.conform_complaints(complaint_export(spark, base))
    return ops.dedupe_complaints(ops.clean_complaints(conformed), keep_order=keep_order)


def conformed_complaints(spark: SparkSession, base: str) -> DataFrame:
    return ops.conform_complaints(complaint_export(spark, base)).drop(TABLE_ORDER)


def cleaned_complaints(spark: SparkSession, base: str) -> DataFrame:
    conformed = ops.conform_complaints(complaint_export(spark, base))
    return ops.clean_complaints(conformed).drop(TABLE_ORDER)


def deduplicated_complaints(spark: SparkSession, base: str) -> DataFrame:
    return _deduped(spark, base)


def complaint_months(spark: SparkSession, base: str) -> DataFrame:
    return ops.monthly_complaints(_deduped(spark, base))


def complaint_month_trend(spark: SparkSession, base: str) -> DataFrame:
    return ops.monthly_trend(ops.monthly_complaints(_deduped(spark, base)))


def company_product_ranking(spark: SparkSession, base: str) -> DataFrame:
    return ops.product_ranking(_deduped(spark, base))


def company_complaint_rollup(spark: SparkSession, base: str) -> DataFrame:
    complaints = _deduped(spark, base)
    trend = ops.monthly_trend(ops.monthly_complaints(complaints))
    return ops.company_rollup(complaints, trend, ops.product_ranking(complaints))


def company_risk_scores(spark: SparkSession, base: str) -> DataFrame:
    scored = ops.percentile_risk_score(company_complaint_rollup(spark, base))
    return scored.select(
        "company", "complaint_count", "untimely_rate", "volume_percentile",
        "untimely_percentile", "risk_score",
    )


def company_risk_queue(spark: SparkSession, base: str) -> DataFrame:
    return ops.queue_from_complaints(_deduped(spark, base))


def complaint_headline(spark: SparkSession, base: str) -> DataFrame:
    complaints = _deduped(spark, base).cache()
    return ops.complaint_summary(complaints, ops.queue_from_complaints(complaints))


RISK_QUEUE_SPARK_SQL = resources.files(__package__.rsplit(".", 1)[0] + ".operators").joinpath(
    "risk_queue.sql"
).read_text()


def risk_queue_from_sql(spark: SparkSession, base: str, view_name: str = "complaints") -> DataFrame:
    """Register deduplicated complaints under ``view_name`` and run the queue SQL text."""
    _deduped(spark, base).createOrReplaceTempView(view_name)
    text = RISK_QUEUE_SPARK_SQL
    if view_name != "complaints":
        text = text.replace("FROM complaints", f"FROM {view_name}")
    return spark.sql(text)


def complaint_quality(spark: SparkSession, base: str, history: str | None = None, run_id: str | None = None) -> DataFrame:
    """Quality checks of the raw export, appended with their time to the table ``history``.

    Each run has its own entry, named by ``run_id``. A run repeated under its id, for example
    after a failure, replaces its entry. Without ``history``, the table lies in the session's
    shared folder. Returns this run's checks as they were written.
    """
    history = history or f"{ensure_checkpoint_dir(spark).rstrip('/')}/complaint-quality-history"
    run_id = run_id or uuid.uuid4().hex
    checks = patterns.quality_report(read_table(spark, base, "bank_complaints"))
    (
        checks.withColumns({"run_at": F.current_timestamp(), "run_id": F.lit(run_id)})
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(history)
    )
    return complaint_quality_history(spark, history).where(F.col("run_id") == run_id).select(checks.columns)


def complaint_quality_history(spark: SparkSession, history: str) -> DataFrame:
    """Checks of all runs so far: ``run_id`` and ``run_at`` beside the columns of a run."""
    schema = "check_name string, column_name string, violations bigint, rows bigint, run_at timestamp, run_id string"
    return written_rows(spark, history, schema)


def complaint_product_state_totals(spark: SparkSession, base: str) -> DataFrame:
    return patterns.grouping_totals(_deduped(spark, base))


def company_acceleration(spark: SparkSession, base: str) -> DataFrame:
    return patterns.acceleration(ops.monthly_complaints(_deduped(spark, base)))


def company_routing_delay(spark: SparkSession, base: str) -> DataFrame:
    """Routing delay of each deduplicated complaint, its sent date taken from the same row."""
    export = complaint_export(spark, base)
    firsts = _deduped(spark, base, keep_order=True)
    sent = export.select(TABLE_ORDER, "date_sent_to_company")
    return patterns.routing_delay(firsts.join(sent, TABLE_ORDER))


def company_four_part_risk(spark: SparkSession, base: str) -> DataFrame:
    return patterns.four_part_score(_deduped(spark, base))


def product_month_distinct(spark: SparkSession, base: str) -> DataFrame:
    return patterns.distinct_approx(_deduped(spark, base))


def complaint_growth_drivers(spark: SparkSession, base: str) -> DataFrame:
    return patterns.growth_drivers(_deduped(spark, base))


def company_mix_adjusted_untimely(spark: SparkSession, base: str) -> DataFrame:
    return patterns.mix_adjusted_untimely(_deduped(spark, base))
