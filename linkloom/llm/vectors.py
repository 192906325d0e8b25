"""Quantize embeddings to integer vectors so that distances and scores are exact."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    forall,
    monotonically_increasing_id,
    transform,
)

from linkloom.llm.words import binary_array, get_binary_buffers
from linkloom.sources.scratch import Snapshot, snapshot


@dataclass(frozen=True)
class VectorShape:
    """The maximum vector length and the maximum absolute value of any component."""

    dimensions: int
    magnitude: int

    @property
    def storage_type(self) -> np.dtype:
        """The narrowest integer type that holds every component."""
        return np.min_scalar_type(-self.magnitude - 1)

    @property
    def sum_type(self) -> np.dtype:
        """The narrowest integer type that holds every inner product and squared distance."""
        max_squared_distance = 4 * self.dimensions * self.magnitude**2
        return np.promote_types(np.min_scalar_type(-max_squared_distance - 1), np.int32)


def quantize_embeddings(
    embeddings: DataFrame, scale: int, *extra_cols: Column
) -> tuple[Snapshot, VectorShape]:
    """Materialize ``floor(scale * x)`` of each ``embedding`` as ``vector``, keyed by ``number``.

    Rows whose embedding is null or contains a null, NaN or infinite component are dropped.

    Raises:
        OverflowError: If components are so large that a distance would overflow 64 bits.
    """
    embedding = col("embedding").cast("ARRAY<DOUBLE>")
    valid_df = embeddings.filter(forall(embedding, lambda x: F.abs(x) < float("inf")))
    quantized = snapshot(
        valid_df.select(
            monotonically_increasing_id().alias("number"),
            transform(embedding, lambda x: floor(x * scale)).alias("vector"),
            *extra_cols,
        ),
        dimensions=expr("nvl(max(size(vector)), 0)"),
        least=expr("nvl(min(array_min(vector)), 0)"),
        greatest=expr("nvl(max(array_max(vector)), 0)"),
    )
    metrics = quantized.metrics
    shape = VectorShape(
        max(metrics["dimensions"], 1), max(-metrics["least"], metrics["greatest"])
    )
    if shape.sum_type == object:
        raise OverflowError(
            f"components reach {shape.magnitude}; choose a scale below {scale}"
        )
    return quantized, shape


def as_matrix(vectors: pa.ListArray, width: int, dtype: np.dtype) -> np.ndarray:
    """Convert vectors to a matrix with one row per vector, zero-padded to ``width``."""
    matrix = np.zeros((len(vectors), width), dtype)
    has_value = np.arange(width) < vectors.value_lengths().to_numpy()[:, None]
    matrix[has_value] = vectors.flatten().to_numpy()
    return matrix


def pack_matrix(matrix: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Serialize each row, or each range of rows between consecutive ``offsets``, to bytes."""
    if offsets is None:
        offsets = np.arange(len(matrix) + 1)
    return binary_array(
        np.ascontiguousarray(matrix), offsets * matrix.shape[1] * matrix.itemsize
    )


def unpack_matrix(values: pa.Array, width: int, dtype: np.dtype) -> np.ndarray:
    """Deserialize binary values produced by :func:`pack_matrix` into a single matrix."""
    return get_binary_buffers(values)[0].view(dtype).reshape(-1, width)
