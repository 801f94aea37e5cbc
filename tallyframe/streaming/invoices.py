"""Scoring invoices for late-payment risk as they are issued, with a fixed model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import receivables as ops
from ..sources.schemas import RECEIVABLE_INVOICES
from .common import ARRIVAL_ORDER, file_stream


def score_invoices_incrementally(
    spark: SparkSession,
    source: str,
    output_dir: str,
    coefficients: dict[str, float],
    required: list[str],
    files_per_batch: int | None = None,
) -> None:
    """Score each distinct invoice once; invoices with a null feature go to ``rejected``.

    Repeats are dropped with streaming state keyed by invoice_id (copies share
    it), so an invoice is never scored twice across batches or restarts. The
    file sinks and their checkpoints make each output exactly-once.
    """
    stream = file_stream(spark, source, RECEIVABLE_INVOICES, files_per_batch).drop(ARRIVAL_ORDER)
    distinct = stream.dropDuplicates(["invoice_id"])
    complete = F.lit(True)
    for c in required:
        complete = complete & F.col(c).isNotNull()
    prob = ops.logistic_probability(coefficients, ops.raw_feature_columns(list(coefficients)))
    scored = distinct.where(complete).select("invoice_id", "invoice_date", "amount", prob.alias("late_probability"))
    rejected = distinct.where(~complete).select(
        "invoice_id", "invoice_date", "amount", F.lit("null feature").alias("reason")
    )
    queries = [
        scored.writeStream.format("parquet").option("path", f"{output_dir}/scored")
        .option("checkpointLocation", f"{output_dir}/_checkpoint_scored").trigger(availableNow=True).start(),
        rejected.writeStream.format("parquet").option("path", f"{output_dir}/rejected")
        .option("checkpointLocation", f"{output_dir}/_checkpoint_rejected").trigger(availableNow=True).start(),
    ]
    for q in queries:
        q.awaitTermination()


def scored_invoices(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.parquet(f"{output_dir}/scored")


def rejected_invoices(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.parquet(f"{output_dir}/rejected")
