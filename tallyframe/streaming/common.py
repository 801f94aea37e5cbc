"""Shared pieces of the incremental jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import written_rows

ARRIVAL_ORDER = "_arrival"
BATCH = "batch_id"
# Files taken into one batch unless a job counts them. Each batch has fixed costs, such as saving all
# partitions of the state, so many small files share one.
BATCH_BYTES = 1 << 30


def landing_glob(base: str, table: str) -> str:
    """A pattern naming the landed files of ``table`` in a dataset folder (file or folder)."""
    return f"{base.rstrip('/')}/{table}.parquet*"


def file_stream(
    spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int | None = None
) -> DataFrame:
    """Stream of rows of the Parquet files matching ``source``, oldest files first.

    A batch takes ``files_per_batch`` files, or by default as many as hold ``BATCH_BYTES``.
    Adds ``_arrival``: (file modification time, file path, row index), which
    orders rows the way they landed.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", False)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    df = reader.parquet(source)
    return df.withColumn(
        ARRIVAL_ORDER,
        F.struct(
            F.col("_metadata.file_modification_time").alias("modified"),
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.row_index").alias("row"),
        ),
    )


def replace_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as partition ``batch_id`` of ``path``, replacing an earlier attempt."""
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("long"))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH).parquet(path)
    )


def earlier_batches(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    """Rows written by batches before ``batch_id`` (empty before the first batch)."""
    return written_rows(spark, path, f"{schema}, {BATCH} bigint").where(F.col(BATCH) < batch_id).drop(BATCH)


def run_until_caught_up(stream_writer, checkpoint: str) -> None:
    """Process everything available now, then stop (resumable from ``checkpoint``)."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
