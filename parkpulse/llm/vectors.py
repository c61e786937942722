"""What the operators on embeddings share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def comparable() -> Column:
    """Whether ``embedding`` is not null, not zero, and without null or
    non-finite components.  Never null itself."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))


def usable_vectors(table: DataFrame) -> DataFrame:
    """vec_id and embedding of the vectors that are ``comparable``."""
    return table.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(comparable())


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def finite_vectors(table: DataFrame) -> DataFrame:
    """vec_id and embedding of the vectors that are not null and hold neither
    null nor non-finite components.  Zero vectors stay."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.select(F.col("vec_id").cast("long"), "embedding").where(F.col("embedding").isNotNull() & finite)


def padded(column: pa.Array, width: int) -> np.ndarray:
    """Vectors of up to ``width`` components as the rows of a matrix in double
    precision, with zeros for the components that shorter ones lack."""
    out = np.zeros((len(column), width))
    out[np.arange(width) < column.value_lengths().to_numpy(zero_copy_only=False)[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out
