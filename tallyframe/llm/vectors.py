"""Vectors stored as array columns: choosing usable rows, and batches of them as integer matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST = 1 << 28  # integer components are held within this, so sums of products fit in 64 bits


def usable_vectors(rows: DataFrame, vector: str = "embedding", keys: tuple[str, ...] = ("vec_id",)) -> DataFrame:
    """``keys`` and ``vector`` (array of double) of rows whose vector is not null and has only finite components."""
    finite: Column = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < F.lit(float("inf")), F.lit(False)))
    return rows.where(F.col(vector).isNotNull() & finite).select(*keys, F.col(vector).cast("array<double>").alias(vector))


def scaled_integers(column: pa.Array | pa.ChunkedArray, factor: int) -> np.ndarray:
    """floor(factor * x) of every component, one row a vector; shorter vectors end in zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False) * factor)
    out = np.zeros((len(column), sizes.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.clip(values, -MOST, MOST).astype(np.int64)
    return out
