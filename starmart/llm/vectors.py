"""Dense vectors in columns and inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    exists,
    forall,
    lit,
    sqrt,
    try_divide,
    zip_with,
)


def is_finite_nonzero(vector: str | Column) -> Column:
    """Whether a vector is non-null, not zero, and has only finite components."""
    finite = forall(vector, lambda component: F.abs(component) < float("inf"))
    return coalesce(
        finite & exists(vector, lambda component: component != 0), lit(False)
    )


def cosine_similarity(one: str, other: str) -> Column:
    """The cosine of two vectors in double precision."""

    def dot(left: str, right: str) -> Column:
        products = zip_with(left, right, lambda x, y: x.cast("double") * y)
        return aggregate(products, lit(0.0), lambda total, product: total + product)

    return try_divide(dot(one, other), sqrt(dot(one, one)) * sqrt(dot(other, other)))


def l2_normalize_rows(vectors: pa.ListArray) -> np.ndarray:
    """Vectors of one length as unit rows of doubles. Scaling by the largest component first avoids overflow."""
    rows = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]
