"""Helpers for validating vector columns and converting them to NumPy matrices on executors."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, forall, lit

from farewatch.llm.ragged import RaggedArray


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and has no null, NaN or infinite elements.

    Spark orders NaN above infinity, so a single comparison rejects both.
    """
    all_finite = forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return coalesce(all_finite, lit(False))


def to_matrix(vectors: pa.Array | pa.ChunkedArray, min_width: int = 1) -> np.ndarray:
    """Convert vectors to a matrix with one row per vector, zero-padding shorter ones."""
    ragged = RaggedArray.of_arrow(vectors)
    width = ragged.lengths.max(initial=min_width)
    if (ragged.lengths == width).all():
        return ragged.values.reshape(-1, width)
    matrix = np.zeros((len(vectors), width), ragged.values.dtype)
    matrix[ragged.rows(), ragged.places()] = ragged.values
    return matrix
