"""Incremental jobs run over a dataset folder's landed files until caught up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..streaming import complaints, payments
from ..streaming.common import landing_glob
from .publishing import scratch_folder


def complaints_incremental_load(spark: SparkSession, base: str, output_dir: str | None = None) -> DataFrame:
    """The clean complaint table after loading every landed export file."""
    output_dir = output_dir or scratch_folder(spark, "complaints-incremental")
    complaints.load_complaints_incrementally(spark, landing_glob(base, "bank_complaints"), output_dir)
    return complaints.loaded_complaints(spark, output_dir)


def complaint_monthly_stream(spark: SparkSession, base: str, output_dir: str | None = None) -> DataFrame:
    """Monthly complaint counts kept by the incremental load."""
    output_dir = output_dir or scratch_folder(spark, "complaints-monthly")
    complaints.load_complaints_incrementally(
        spark, landing_glob(base, "bank_complaints"), output_dir, monthly=True
    )
    return complaints.current_monthly(spark, output_dir)


def payment_duplicate_stream(spark: SparkSession, base: str, output_dir: str | None = None) -> DataFrame:
    """Duplicate flags after processing every landed payment file."""
    output_dir = output_dir or scratch_folder(spark, "payment-duplicates")
    payments.flag_duplicates_incrementally(spark, landing_glob(base, "city_payments"), output_dir)
    return payments.current_duplicate_flags(spark, output_dir)
