"""Embedding vectors that can be compared with each other, and their matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """Whether a vector has components, none of them null, infinite or not a number."""
    return (F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))


def comparable(vectors: DataFrame) -> tuple[DataFrame, int, int]:
    """The rows of ``vectors`` whose ``vector`` is finite and as long as most are, their number and that length.

    Rows without vec_id or vector are left out too.
    """
    usable = vectors.where(F.col("vec_id").isNotNull() & finite(F.col("vector")))
    lengths = usable.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("n"))
    most = lengths.orderBy(F.desc("n"), "length").first()
    return (usable.where(F.size("vector") == most.length), most.n, most.length) if most else (usable, 0, 0)


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long vectors as rows of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
