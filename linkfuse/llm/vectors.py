"""Vector columns: which rows hold a usable vector, and arrays of them in Arrow tables."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_whole(vector: Column) -> Column:
    """Whether a vector is neither null nor holds a null or non-finite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    """Vectors of one size as the rows of a matrix."""
    values = np.concatenate([c.flatten().to_numpy() for c in column.chunks] or [np.zeros(0)])
    return values.reshape(len(column), size)
