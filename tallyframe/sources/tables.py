"""Loading the raw tables of a dataset folder.

A dataset folder holds one Parquet file (or folder of files) per table, named
``<table>.parquet``. Reads use the declared schemas in :mod:`.schemas`, so a
column is never inferred differently from one folder to another.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import TABLE_SCHEMAS

# Hidden column that orders rows as stored: file path, then row index in the file.
TABLE_ORDER = "_table_order"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from dataset folder ``base`` with its declared schema."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(base, name))


def written_rows(spark: SparkSession, path: str, schema: str, kind: str = "parquet") -> DataFrame:
    """Rows under ``path`` in ``schema``; none if nothing has been written yet. Other failures are errors."""
    try:
        return spark.read.schema(schema).format(kind).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def with_table_order(df: DataFrame) -> DataFrame:
    """Add ``_table_order``: a struct of (file path, row index) giving stored order.

    The order is a property of the stored files, so it does not change with how
    Spark splits the read into tasks. Only valid directly on a Parquet scan.
    """
    return df.withColumn(
        TABLE_ORDER,
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.row_index").alias("row"),
        ),
    )
