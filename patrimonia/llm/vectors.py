"""Stored embedding vectors as rows of whole numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fixed_point(rows: DataFrame, *columns: str, scale: int = 256) -> DataFrame:
    """``columns`` and ``x``, each vector's components times ``scale`` and
    rounded down, so that sums over them are exact in any order.

    A null vector, one with a null or non-finite component, and one of another
    length than most take no part.
    """
    length = rows.agg(F.mode(F.nullif(F.size("embedding"), F.lit(0)), True)).first()[0]
    finite = F.forall("embedding", lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    whole = rows.where(finite & (F.size("embedding") == F.lit(length)))
    return whole.select(*columns, F.transform("embedding", lambda v: F.floor(v.cast("double") * scale)).alias("x"))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 1), np.int64)
