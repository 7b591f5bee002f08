"""Vector validation and NumPy conversion helpers shared by the embedding operators."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FINITE_AND_NOT_ZERO = "forall(embedding, x -> coalesce(abs(x) < double('Infinity'), false)) AND exists(embedding, x -> x <> 0)"


def most_common_dimension(embeddings: DataFrame) -> int:
    """Return the most common dimension among finite, non-zero vectors (largest on ties), or 1 if there are none."""
    dimension_counts = (
        embeddings.filter(_FINITE_AND_NOT_ZERO)
        .groupBy(F.size("embedding").alias("length"))
        .count()
    )
    return (
        dimension_counts.agg(F.expr("max(struct(count, length)).length")).first()[0]
        or 1
    )


def nullify_invalid_vectors(embeddings: DataFrame, dimension: int) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` as ``vector``, with null for zero, non-finite or wrong-dimension vectors."""
    vector_expr = f"CASE WHEN size(embedding) = {dimension} AND {_FINITE_AND_NOT_ZERO} THEN embedding END AS vector"
    return embeddings.selectExpr("bigint(vec_id) AS vec_id", vector_expr)


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert validated vectors to a float64 matrix with one row per vector."""
    return np.asarray(pc.list_flatten(vectors), np.float64).reshape(
        len(vectors), dimension
    )


def to_unit_vectors(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert vectors with ``to_matrix`` and L2-normalize each row, rescaling first to avoid overflow."""
    matrix = to_matrix(vectors, dimension)
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
