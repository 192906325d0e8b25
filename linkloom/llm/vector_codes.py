"""Compress embeddings to one byte per subvector, using exact integer product quantization.

The subvectors of each subspace are sorted once along a Hilbert curve and stored in flat blocks with
their bounding box and sum. Each k-means iteration uses box-to-centroid distances to prune centroids
that cannot be nearest to any point in the box. If one candidate remains, it receives the block's
precomputed sum without a scan; otherwise distances are computed only to the candidates. The boxes
shrink as the dataset grows. Only the codebooks, whose size is configured, reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, concat, expr

from linkloom.llm.corpus import pack_row
from linkloom.llm.hilbert import hilbert_keys
from linkloom.llm.vectors import (
    VectorShape,
    as_matrix,
    quantize_embeddings,
    pack_matrix,
    unpack_matrix,
)
from linkloom.llm.words import Batches, list_array, lengths_to_offsets
from linkloom.sources.files import require_paths_absent, write_table
from linkloom.sources.scratch import Snapshot, snapshot

_GRID_BITS = 6

_BLOCK_SCHEMA = (
    "position BIGINT, size BIGINT, low BINARY, high BINARY, total BINARY, "
    "numbers ARRAY<BIGINT>, parts BINARY"
)


@dataclass(frozen=True)
class QuantizationSettings:
    """Product quantization parameters.

    Attributes:
        scale: Each component ``x`` is quantized to the integer ``floor(scale * x)``.
        parts: Number of equal-length, contiguous subvectors per vector. Each has its own codebook.
        entries: Centroids per codebook, initialized from the vectors with the smallest ids.
        rounds: Number of k-means iterations. Each moves every centroid to the mean, rounded down,
            of the subvectors assigned to it.
        block_size: Maximum number of subvectors per block. Affects performance only.
    """

    scale: int = 1024
    parts: int = 4
    entries: int = 256
    rounds: int = 4
    block_size: int = 128

    def __post_init__(self) -> None:
        if (
            min(self.scale, self.parts, self.block_size) < 1
            or not 1 <= self.entries <= 256
        ):
            raise ValueError(
                "need a positive scale, parts and block size, and 1 to 256 entries"
            )


class Block(NamedTuple):
    """Nearby subvectors (``parts``) of one subspace, with their bounding box, sum and row ids."""

    position: int
    low: np.ndarray
    high: np.ndarray
    total: np.ndarray
    numbers: np.ndarray
    parts: np.ndarray

    def shortlist(self, codebook: np.ndarray) -> np.ndarray:
        """Return the indices of the centroids that could be nearest to a point in the bounding box.

        A centroid is pruned if its minimum distance to the box exceeds another's maximum distance.
        """
        below = self.low - codebook
        above = codebook - self.high
        min_distances = _squared_norms(np.maximum(np.maximum(below, above), 0))
        return np.flatnonzero(
            min_distances <= _squared_norms(np.minimum(below, above)).min()
        )

    def nearest(self, codebook: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return the index of each subvector's nearest candidate centroid; ties go to the first."""
        centroids = codebook[candidates]
        doubled = np.ascontiguousarray(2 * centroids.T)
        scores = np.einsum("pd,de->pe", self.parts.astype(codebook.dtype), doubled)
        scores -= _squared_norms(centroids)
        return candidates[scores.argmax(axis=1)]


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("id,id->i", rows, rows)


@dataclass(frozen=True)
class _BlockLayout:
    """Executor-side operations for building and scanning blocks."""

    settings: QuantizationSettings
    shape: VectorShape

    @property
    def width(self) -> int:
        return math.ceil(self.shape.dimensions / self.settings.parts)

    def cut(self, vectors: pa.ListArray) -> np.ndarray:
        """Split vectors into subvectors, returning one per row in input order."""
        matrix = as_matrix(
            vectors, self.settings.parts * self.width, self.shape.storage_type
        )
        return matrix.reshape(-1, self.width)

    def keyed_parts(self, batches: Batches) -> Batches:
        n_subspaces = self.settings.parts
        bound = self.shape.magnitude + 1
        for batch in batches:
            subvectors = self.cut(batch["vector"])
            grid_coords = (subvectors.astype(np.int64) + bound << _GRID_BITS) // (
                2 * bound
            )
            yield pa.record_batch(
                {
                    "position": np.tile(np.arange(n_subspaces), len(batch)),
                    "key": pack_matrix(
                        hilbert_keys(grid_coords.astype(np.uint8), _GRID_BITS)
                    ),
                    "number": np.repeat(batch["number"].to_numpy(), n_subspaces),
                    "part": pack_matrix(subvectors),
                }
            )

    def pack(self, batches: Batches) -> Batches:
        for batch in batches:
            positions = batch["position"].to_numpy()
            subvectors = unpack_matrix(
                batch["part"], self.width, self.shape.storage_type
            )
            ranks = np.arange(len(batch)) - np.searchsorted(positions, positions)
            starts = np.flatnonzero(ranks % self.settings.block_size == 0)
            offsets = np.append(starts, len(batch))
            yield pa.record_batch(
                {
                    "position": positions[starts],
                    "size": np.diff(offsets),
                    "low": pack_matrix(np.minimum.reduceat(subvectors, starts)),
                    "high": pack_matrix(np.maximum.reduceat(subvectors, starts)),
                    "total": pack_matrix(
                        np.add.reduceat(subvectors, starts, dtype=np.int64)
                    ),
                    "numbers": list_array(batch["number"], offsets),
                    "parts": pack_matrix(subvectors, offsets),
                }
            )

    def unpack(self, batch: pa.RecordBatch) -> Iterator[Block]:
        low, high, subvectors = (
            unpack_matrix(batch[name], self.width, self.shape.storage_type)
            for name in ("low", "high", "parts")
        )
        totals = unpack_matrix(batch["total"], self.width, np.int64)
        split_points = lengths_to_offsets(batch["size"].to_numpy())[1:-1]
        row_ids = np.split(batch["numbers"].flatten().to_numpy(), split_points)
        positions = batch["position"].to_numpy()
        return map(
            Block,
            positions,
            low,
            high,
            totals,
            row_ids,
            np.split(subvectors, split_points),
        )

    def tally(self, codebooks: np.ndarray, batches: Batches) -> Batches:
        """Yield one partition's sum and count of the subvectors assigned to each centroid."""
        stats = np.zeros((*codebooks.shape[:2], self.width + 1), np.int64)
        for batch in batches:
            for block in self.unpack(batch):
                codebook = codebooks[block.position]
                subspace_stats = stats[block.position]
                candidates = block.shortlist(codebook)
                if len(candidates) == 1:
                    subspace_stats[candidates] += np.append(
                        block.total, len(block.parts)
                    )
                else:
                    with_counts = np.column_stack(
                        [block.parts, np.ones(len(block.parts), np.int64)]
                    )
                    np.add.at(
                        subspace_stats, block.nearest(codebook, candidates), with_counts
                    )
        nonzero_idx = np.flatnonzero(stats)
        yield pa.record_batch(
            {"cell": nonzero_idx, "amount": stats.ravel()[nonzero_idx]}
        )

    def assign(self, codebooks: np.ndarray, batches: Batches) -> Batches:
        for batch in batches:
            assignments, errors = [], []
            for block in self.unpack(batch):
                codebook = codebooks[block.position]
                assignments.append(block.nearest(codebook, block.shortlist(codebook)))
                errors.append(_squared_norms(block.parts - codebook[assignments[-1]]))
            yield pa.record_batch(
                {
                    "number": batch["numbers"].flatten(),
                    "position": np.repeat(
                        batch["position"].to_numpy(), batch["size"].to_numpy()
                    ),
                    "entry": pack_matrix(
                        np.concatenate(assignments).astype(np.uint8)[:, None]
                    ),
                    "error": np.concatenate(errors, dtype=np.int64),
                }
            )


@dataclass(frozen=True)
class CompressedVectors:
    """The result of :func:`compress_vectors`.

    Attributes:
        codebooks: Integer array indexed by subspace, centroid and dimension.
        codes: One row per vector, with its ``code`` (one byte per subvector), its squared
            ``error``, and a ``row`` struct of all input columns except the embedding.
    """

    codebooks: np.ndarray
    codes: DataFrame
    scale: int

    def write(self, path: str) -> None:
        """Write the ``codes`` and then the ``codebooks`` as Parquet tables in a new directory."""
        spark = self.codes.sparkSession
        require_paths_absent(spark, path)
        write_table(self.codes, f"{path}/codes")
        components = self.codebooks.ravel().astype(np.int64)
        model = {
            "scale": [self.scale],
            "shape": [self.codebooks.shape],
            "components": [components],
        }
        write_table(spark.createDataFrame(pa.table(model)), f"{path}/codebooks")

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> CompressedVectors:
        """Load the codes and codebooks saved by :meth:`write`."""
        scale, shape, components = spark.read.parquet(f"{path}/codebooks").first()
        codebooks = np.array(components, np.int64).reshape(shape)
        return cls(codebooks, spark.read.parquet(f"{path}/codes"), scale)

    def encode(self, embeddings: DataFrame) -> CompressedVectors:
        """Encode new vectors with the existing codebooks, so old and new codes are compatible.

        Invalid embeddings and other edge cases are handled as in :func:`compress_vectors`.

        Raises:
            ValueError: If the codebooks are empty or a vector has more dimensions than they cover.
            OverflowError: If a distance would overflow 64 bits.
        """
        n_subspaces, n_centroids, width = self.codebooks.shape
        settings = QuantizationSettings(self.scale, n_subspaces, n_centroids)
        vectors, shape = _prepare_vectors(embeddings, self.scale)
        if shape.dimensions > n_subspaces * width:
            raise ValueError(
                f"cannot code {shape.dimensions} components, only {n_subspaces * width}"
            )
        shape = VectorShape(
            n_subspaces * width, max(shape.magnitude, int(np.abs(self.codebooks).max()))
        )
        if shape.sum_type == object:
            raise OverflowError(f"components reach {shape.magnitude}")
        layout = _BlockLayout(settings, shape)
        codebooks = self.codebooks.astype(shape.sum_type)
        return _encode_vectors(
            vectors, _build_sorted_blocks(vectors.frame, layout), layout, codebooks
        )

    def decoded(self) -> DataFrame:
        """Return the codes with a reconstructed ``embedding`` column."""
        codebooks, scale = self.codebooks, self.scale
        n_subspaces, _, width = codebooks.shape

        def decode(batches: Batches) -> Batches:
            for batch in batches:
                centroids = codebooks[
                    np.arange(n_subspaces),
                    unpack_matrix(batch["code"], n_subspaces, np.uint8),
                ]
                offsets = np.arange(len(batch) + 1) * n_subspaces * width
                yield batch.append_column(
                    "embedding", list_array(centroids.ravel() / scale, offsets)
                )

        schema = self.codes.selectExpr(
            "*", "CAST(NULL AS ARRAY<DOUBLE>) AS embedding"
        ).schema
        return self.codes.mapInArrow(decode, schema)


def _prepare_vectors(embeddings: DataFrame, scale: int) -> tuple[Snapshot, VectorShape]:
    return quantize_embeddings(
        embeddings, scale, pack_row().dropFields("embedding").alias("row")
    )


def _build_sorted_blocks(vectors: DataFrame, layout: _BlockLayout) -> Snapshot:
    # Include the row id in the sort key so that duplicate vectors are spread across partitions.
    return snapshot(
        vectors.select("number", "vector")
        .mapInArrow(
            layout.keyed_parts,
            "position BIGINT, key BINARY, number BIGINT, part BINARY",
        )
        .sort("position", "key", "number")
        .mapInArrow(layout.pack, _BLOCK_SCHEMA)
    )


def _init_codebooks(vectors: DataFrame, layout: _BlockLayout) -> np.ndarray:
    sort_keys = asc_nulls_last("row.vec_id"), "vector"
    seeds = (
        vectors.orderBy(*sort_keys)
        .select("vector")
        .limit(layout.settings.entries)
        .collect()
    )
    subvectors = layout.cut(
        pa.array([row.vector for row in seeds], pa.list_(pa.int64()))
    )
    centroids = subvectors.reshape(len(seeds), layout.settings.parts, layout.width)
    return np.ascontiguousarray(centroids.swapaxes(0, 1), layout.shape.sum_type)


def _update_codebooks(
    blocks: DataFrame, layout: _BlockLayout, codebooks: np.ndarray
) -> np.ndarray:
    totals = (
        blocks.mapInArrow(
            partial(layout.tally, codebooks), "cell BIGINT, amount BIGINT"
        )
        .groupBy("cell")
        .agg(F.sum("amount").alias("amount"))
        .toArrow()
    )
    stats = np.zeros((*codebooks.shape[:2], layout.width + 1), np.int64)
    stats.put(totals["cell"].to_numpy(), totals["amount"].to_numpy())
    sums, counts = stats[..., :-1], stats[..., -1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), codebooks).astype(
        codebooks.dtype
    )


def _encode_vectors(
    vectors: Snapshot, blocks: Snapshot, layout: _BlockLayout, codebooks: np.ndarray
) -> CompressedVectors:
    """Materialize each vector's code, then discard the ``vectors`` and ``blocks`` snapshots."""
    settings = layout.settings
    assignments_df = blocks.frame.mapInArrow(
        partial(layout.assign, codebooks),
        "number BIGINT, position BIGINT, entry BINARY, error BIGINT",
    )
    code_bytes = (
        F.max(expr(f"IF(position = {n}, entry, NULL)")) for n in range(settings.parts)
    )
    encoded_df = assignments_df.groupBy("number").agg(
        concat(*code_bytes).alias("code"), F.sum("error").alias("error")
    )
    codes = snapshot(
        encoded_df.join(vectors.frame.select("number", "row"), "number").drop("number")
    )
    blocks.discard()
    vectors.discard()
    return CompressedVectors(codebooks, codes.frame, settings.scale)


def compress_vectors(
    embeddings: DataFrame, settings: QuantizationSettings = QuantizationSettings()
) -> CompressedVectors:
    """Train codebooks on every ``embedding`` and encode each subvector as its nearest centroid.

    Distances are squared Euclidean, ties go to the lower index, and the centroid of an empty
    cluster is left unchanged. Rows whose embedding is null or contains a null or non-finite
    component are dropped. Vectors are zero-padded to the maximum length, rounded up to a multiple
    of ``settings.parts``. Null ``vec_id`` values sort last, duplicate ids are ordered by vector,
    and duplicate rows are all encoded. With fewer vectors than ``settings.entries``, each codebook
    has one centroid per vector, so empty input produces empty codebooks. Other columns are passed
    through regardless of their names.
    """
    vectors, shape = _prepare_vectors(embeddings, settings.scale)
    layout = _BlockLayout(settings, shape)
    blocks = _build_sorted_blocks(vectors.frame, layout)
    codebooks = _init_codebooks(vectors.frame, layout)
    for _ in range(settings.rounds):
        codebooks = _update_codebooks(blocks.frame, layout, codebooks)
    return _encode_vectors(vectors, blocks, layout, codebooks)
