"""Validate embeddings in Spark and convert them to NumPy matrices within tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, exists, forall, lit, struct, when

from shelfcast.functions.values import finite, named


def prepare_vectors(
    df: DataFrame, id_column: str, vector_column: str, label_column: str | None = None
) -> DataFrame:
    """Return one row per non-null ``id`` with its ``vector``, ``dimension`` and ``label``.

    Vectors that are empty, all zero, or contain a null or non-finite component are replaced with null.
    Rows are deduplicated by id, keeping the lexicographically greatest valid vector.
    """
    vector = named(vector_column)
    is_valid = forall(vector, lambda x: finite(x).isNotNull()) & exists(
        vector, lambda x: x != 0
    )
    label = lit(0) if label_column is None else named(label_column)
    row = struct(when(is_valid, vector).alias("vector"), label.alias("label"))
    rows = df.select(
        named(id_column).cast("long").alias("id"), row.alias("row")
    ).filter("id IS NOT NULL")
    deduplicated = rows.groupBy("id").agg(F.max("row").alias("row"))
    return deduplicated.select(
        "id", "row.*", array_size("row.vector").alias("dimension")
    )


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to float64 and scale each by a power of two, keeping cosines exact and squares finite."""
    matrix = as_matrix(vectors).astype(np.float64)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
