"""Duplicate-payment flags kept current as payment batches land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import audit as ops
from ..sources.schemas import CITY_PAYMENTS
from .common import ARRIVAL_ORDER, earlier_batches, file_stream, replace_batch, run_until_caught_up, written_rows

KEY_SCHEMA = "payment_id bigint, agency string, payee_name string, check_amount double, issue_date date"


def flag_duplicates_incrementally(
    spark: SparkSession, source: str, output_dir: str, files_per_batch: int | None = None
) -> None:
    """Per batch: store the cleaned payments and emit every newly flagged payment.

    A payment is newly flagged when its keys repeat within the batch or match
    an earlier payment; an earlier payment is newly flagged when it was alone
    on its keys until this batch.
    """
    seen_path, flags_path = f"{output_dir}/payments", f"{output_dir}/newly_flagged"

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = ops.payments_clean(batch.drop(ARRIVAL_ORDER)).select(
            "payment_id", *ops.DUPLICATE_KEYS
        ).cache()
        earlier = earlier_batches(spark, seen_path, KEY_SCHEMA, batch_id).cache()
        counts_before = earlier.groupBy(*ops.DUPLICATE_KEYS).agg(F.count(F.lit(1)).alias("_before"))
        counts_now = rows.groupBy(*ops.DUPLICATE_KEYS).agg(F.count(F.lit(1)).alias("_now"))
        keys = counts_now.join(counts_before, ops.DUPLICATE_KEYS, "left").fillna(0, ["_before"])
        hot = keys.where(F.col("_now") + F.col("_before") > 1)
        new_rows = rows.join(hot.select(*ops.DUPLICATE_KEYS), ops.DUPLICATE_KEYS, "left_semi")
        woken = earlier.join(
            hot.where(F.col("_before") == 1).select(*ops.DUPLICATE_KEYS), ops.DUPLICATE_KEYS, "left_semi"
        )
        flagged = new_rows.select("payment_id").unionByName(woken.select("payment_id"))
        replace_batch(rows, seen_path, batch_id)
        replace_batch(flagged.withColumn("duplicate_like", F.lit(1)), flags_path, batch_id)
        earlier.unpersist()
        rows.unpersist()

    stream = file_stream(spark, source, CITY_PAYMENTS, files_per_batch)
    run_until_caught_up(stream.writeStream.foreachBatch(process), f"{output_dir}/_checkpoint")


def current_duplicate_flags(spark: SparkSession, output_dir: str) -> DataFrame:
    """payment_id, duplicate_like for every payment seen so far."""
    seen = spark.read.parquet(f"{output_dir}/payments").select("payment_id")
    flagged = written_rows(spark, f"{output_dir}/newly_flagged", "payment_id bigint").distinct()
    return seen.join(flagged.withColumn("duplicate_like", F.lit(1)), "payment_id", "left").select(
        "payment_id", F.coalesce("duplicate_like", F.lit(0)).cast("int").alias("duplicate_like")
    )
