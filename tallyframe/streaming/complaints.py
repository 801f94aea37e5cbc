"""Incremental complaint loading and monthly counts that stay equal to a full load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import complaints as ops
from ..sources.schemas import BANK_COMPLAINTS
from ..sources.tables import TABLE_ORDER
from .common import ARRIVAL_ORDER, file_stream, replace_batch, run_until_caught_up, written_rows

CLEAN_SCHEMA = (
    "complaint_id string, date_received date, product string, issue string, company string, "
    "state string, timely_response int, consumer_disputed int"
)


def _first_by_id(stream: DataFrame) -> DataFrame:
    """Running state of the load: a row per complaint id and a row per landed file.

    An id's row holds its first complaint in arrival order, and the times of the first and the
    latest batch that brought it. A file's row counts the file's raw rows, dropped ones included.
    Each batch outputs only the rows that it touched.
    """
    typed = ops.type_complaints(ops.conform_complaints(stream.withColumnRenamed(ARRIVAL_ORDER, TABLE_ORDER)))
    values = F.struct(*[c for c in ops.CONFORMED_COLUMNS if c != "complaint_id"])
    no_text, order = F.lit(None).cast("string"), F.col(TABLE_ORDER)
    complaint = F.struct(F.when(ops.is_complete(), F.col("complaint_id")).alias("complaint_id"), no_text.alias("file"), values.alias("values"))
    landed = F.struct(no_text.alias("complaint_id"), order["file"].alias("file"), F.when(F.lit(False), values).alias("values"))
    entries = typed.select(F.explode(F.array(complaint, landed)).alias("entry"), TABLE_ORDER, F.current_timestamp().alias("batch_time"))
    return (
        entries.where("entry.complaint_id is not null or entry.file is not null")
        .groupBy("entry.complaint_id", "entry.file")
        .agg(
            F.min_by("entry.values", TABLE_ORDER).alias("first"),
            F.count(F.lit(1)).alias("rows"),
            F.min("batch_time").alias("since"),
            F.max("batch_time").alias("latest"),
        )
    )


def load_complaints_incrementally(
    spark: SparkSession,
    source: str,
    output_dir: str,
    files_per_batch: int | None = None,
    monthly: bool = False,
) -> None:
    """Append new clean complaints per batch; optionally keep monthly count deltas.

    Ids already loaded are known from the stream's keyed state, so a batch never reads what
    earlier batches wrote. Layout under ``output_dir``: ``complaints/`` (clean rows by batch),
    ``batches/`` (rows loaded and skipped per batch), ``monthly_deltas/`` and ``_checkpoint/``.
    """

    def process(touched: DataFrame, batch_id: int) -> None:
        touched = touched.cache()
        new = touched.where("complaint_id is not null and since = latest").select("complaint_id", "first.*")
        replace_batch(new, f"{output_dir}/complaints", batch_id)
        arrived = F.coalesce(F.sum(F.when(F.col("file").isNotNull(), F.col("rows"))), F.lit(0))
        loaded = F.count_if(F.col("complaint_id").isNotNull() & (F.col("since") == F.col("latest")))
        log = touched.agg(arrived.alias("rows_arrived"), loaded.alias("rows_loaded"))
        replace_batch(log.withColumn("rows_skipped", F.col("rows_arrived") - F.col("rows_loaded")), f"{output_dir}/batches", batch_id)
        if monthly:
            deltas = new.groupBy("company", F.trunc("date_received", "month").alias("complaint_month")).agg(
                F.count(F.lit(1)).alias("complaints"),
                F.sum(F.lit(1) - F.col("timely_response")).cast("long").alias("untimely"),
            )
            replace_batch(deltas, f"{output_dir}/monthly_deltas", batch_id)
        touched.unpersist()

    stream = _first_by_id(file_stream(spark, source, BANK_COMPLAINTS, files_per_batch))
    run_until_caught_up(stream.writeStream.outputMode("update").foreachBatch(process), f"{output_dir}/_checkpoint")


def loaded_complaints(spark: SparkSession, output_dir: str) -> DataFrame:
    return written_rows(spark, f"{output_dir}/complaints", CLEAN_SCHEMA).select(*ops.CONFORMED_COLUMNS)


def current_monthly(spark: SparkSession, output_dir: str) -> DataFrame:
    """Monthly counts and untimely rates from all batch deltas."""
    deltas = written_rows(
        spark, f"{output_dir}/monthly_deltas", "company string, complaint_month date, complaints bigint, untimely bigint"
    )
    out = deltas.groupBy("company", "complaint_month").agg(
        F.sum("complaints").alias("monthly_complaints"), F.sum("untimely").alias("_untimely")
    )
    return out.select(
        "company", "complaint_month", "monthly_complaints",
        (F.col("_untimely") / F.col("monthly_complaints")).alias("monthly_untimely_rate"),
    )
