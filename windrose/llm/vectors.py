"""Embedding columns as matrices, shared by the vector searches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(column: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    bad = F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad, F.lit(False)) & (F.size(column) > 0)


def width(df: DataFrame, column: str) -> int:
    """The number of components of the longest vector; shorter ones count as ending in zeros."""
    return df.agg(F.max(F.size(column))).first()[0] or 0


def matrix(column: pa.Array | pa.ChunkedArray, components: int) -> np.ndarray:
    """A column of lists as the rows of a double-precision matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if len(values) == len(column) * components:
        return values.reshape(len(column), components)
    out, lengths = np.zeros((len(column), components)), column.value_lengths().to_numpy()
    out[np.arange(components) < lengths[:, None]] = values
    return out
