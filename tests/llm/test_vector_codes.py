"""Tests for product quantization against brute-force k-means, Hilbert keys and bounding boxes."""

from collections import Counter
from hashlib import sha256
from itertools import product

import numpy as np
import pytest

from linkloom.llm import queries
from linkloom.llm.hilbert import hilbert_keys
from linkloom.llm.vector_codes import (
    Block,
    CompressedVectors,
    QuantizationSettings,
    compress_vectors,
)
from tests.llm.support import (
    EDGE_CASE_VECTORS,
    sort_rows,
    make_embeddings_df,
    to_fixed_point_rows,
    read_table_rows,
)


def reference_quantization(rows, dimensions, settings):
    """Return the codebooks and an (id, label, code, error) tuple for each valid row."""
    valid_rows = to_fixed_point_rows(rows, settings.scale, dimensions)
    valid_rows.sort(key=lambda row: (row[0] is None, row[0], row[1]))
    vectors = np.array([vector for _, vector, _ in valid_rows], np.int64)
    codebooks, codes, errors = [], [], 0
    for subvectors in np.split(vectors, settings.parts, axis=1):
        codebook = subvectors[: settings.entries].copy()
        for _ in range(settings.rounds):
            nearest = ((subvectors[:, None] - codebook) ** 2).sum(axis=2).argmin(axis=1)
            for cluster in set(nearest):
                codebook[cluster] = (
                    subvectors[nearest == cluster].sum(axis=0)
                    // (nearest == cluster).sum()
                )
        distances = ((subvectors[:, None] - codebook) ** 2).sum(axis=2)
        codebooks.append(codebook)
        codes.append(distances.argmin(axis=1).tolist())
        errors = errors + distances.min(axis=1)
    encoded = zip(valid_rows, map(bytes, zip(*codes)), errors.tolist())
    return np.array(codebooks), [
        (row[0], row[2], code, error) for row, code, error in encoded
    ]


def assert_codes_match_reference(spark, rows, dimensions, settings):
    compressed = compress_vectors(make_embeddings_df(spark, rows), settings)
    codebooks, expected = reference_quantization(rows, dimensions, settings)

    assert compressed.codebooks.tolist() == codebooks.tolist()
    actual_df = compressed.codes.filter("row.code = 'extra'")
    assert sort_rows(
        actual_df.select("row.vec_id", "row.label", "code", "error").collect()
    ) == sort_rows(expected)


def random_vector_rows(count, dimensions, spread=1.0):
    vectors = np.random.default_rng(1).normal(0, spread, (count, dimensions))
    return [(n, vector, n % 3) for n, vector in enumerate(vectors.tolist())]


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2), (9, 1)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)), np.uint8)
    keys = [bytes(key) for key in hilbert_keys(cells, bits)]
    path = cells[sorted(range(len(keys)), key=keys.__getitem__)].astype(int)

    assert len(set(keys)) == len(cells)
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_bounding_box_prunes_centroids_that_cannot_be_nearest_or_tied():
    subvectors = np.array([[0, 0], [2, 0]])
    block = Block(
        0,
        subvectors.min(axis=0),
        subvectors.max(axis=0),
        subvectors.sum(axis=0),
        None,
        subvectors,
    )
    codebook = np.array([[9, 9], [3, 0], [1, 0], [4, 0], [-1, 0], [1, 2]])

    assert block.shortlist(codebook).tolist() == [1, 2, 4]
    assert block.nearest(codebook, block.shortlist(codebook)).tolist() == [2, 1]


@pytest.mark.parametrize("block_size", [1, 8, 500])
def test_codes_are_independent_of_block_size(spark, block_size):
    settings = QuantizationSettings(
        parts=2, entries=12, rounds=3, block_size=block_size
    )
    assert_codes_match_reference(spark, random_vector_rows(2000, 4), 4, settings)


def test_handles_ties_and_heavily_duplicated_vector(spark):
    rows = random_vector_rows(400, 8) + [(n, [0.5] * 8, 0) for n in range(-20, 180)]
    assert_codes_match_reference(
        spark, rows, 8, QuantizationSettings(scale=1, entries=60, block_size=16)
    )


def test_handles_edge_case_vectors(spark):
    assert_codes_match_reference(spark, EDGE_CASE_VECTORS, 8, QuantizationSettings())
    assert_codes_match_reference(
        spark, EDGE_CASE_VECTORS, 8, QuantizationSettings(entries=2, rounds=1)
    )


def test_large_components_stay_exact_or_raise_overflow_error(spark):
    rows = random_vector_rows(200, 8, spread=50_000)
    assert_codes_match_reference(
        spark, rows, 8, QuantizationSettings(entries=5, rounds=1)
    )
    with pytest.raises(OverflowError):
        compress_vectors(make_embeddings_df(spark, [(1, [1e30], 1)]))


def test_reconstruction_error_matches_reported_error(spark):
    rows = random_vector_rows(300, 8)
    vectors = {
        vec_id: vector for vec_id, vector, _ in to_fixed_point_rows(rows, 1024, 8)
    }
    compressed = compress_vectors(
        make_embeddings_df(spark, rows), QuantizationSettings(entries=16)
    )
    decoded = compressed.decoded().collect()

    assert len(decoded) == len(rows)
    for record in decoded:
        residuals = np.array(record.embedding) * 1024 - vectors[record.row.vec_id]
        assert (residuals**2).sum() == record.error


def test_saved_codebooks_encode_new_vectors_by_nearest_centroid(spark, tmp_path):
    settings = QuantizationSettings(entries=9, rounds=1)
    path = f"{tmp_path}/vectors"
    compressed = compress_vectors(
        make_embeddings_df(spark, random_vector_rows(100, 8, spread=0.02)), settings
    )
    compressed.write(path)
    loaded = CompressedVectors.read(spark, path)
    assert sort_rows(loaded.codes.collect()) == sort_rows(compressed.codes.collect())

    new_rows = random_vector_rows(150, 8, spread=300) + EDGE_CASE_VECTORS
    expected = []
    for vec_id, vector, _ in to_fixed_point_rows(new_rows, 1024, 8):
        distances = ((np.reshape(vector, (4, 1, 2)) - compressed.codebooks) ** 2).sum(
            axis=2
        )
        code = bytes(distances.argmin(axis=1).tolist())
        expected.append((vec_id, code, int(distances.min(axis=1).sum())))
    codes_df = loaded.encode(make_embeddings_df(spark, new_rows)).codes
    assert sort_rows(
        codes_df.select("row.vec_id", "code", "error").collect()
    ) == sort_rows(expected)

    assert loaded.encode(make_embeddings_df(spark, [])).codes.collect() == []
    with pytest.raises(ValueError, match="9 components"):
        loaded.encode(make_embeddings_df(spark, random_vector_rows(1, 9)))
    with pytest.raises(FileExistsError):
        compressed.write(path)


@pytest.mark.parametrize("with_odd_rows", [False, True])
def test_query_returns_codes_errors_and_codebook_digest(
    spark, sample, tmp_path, with_odd_rows
):
    rows = read_table_rows(sample, "embeddings", "vec_id", "embedding", "label")
    rows += EDGE_CASE_VECTORS * with_odd_rows
    make_embeddings_df(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    codebooks, encoded = reference_quantization(rows, 64, QuantizationSettings())
    digest = sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    error_by_label = Counter()
    for _, label, _, error in encoded:
        error_by_label[label] += error

    expected = [
        (i, code.hex(), error, error_by_label[label], digest)
        for i, label, code, error in encoded
    ]
    assert sort_rows(queries.vector_codes(spark, str(tmp_path)).collect()) == sort_rows(
        expected
    )


@pytest.mark.parametrize(
    "vectors", [[], EDGE_CASE_VECTORS[:4]], ids=["empty", "unusable"]
)
def test_query_returns_no_rows_without_valid_vectors(spark, tmp_path, vectors):
    make_embeddings_df(spark, vectors).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.vector_codes(spark, str(tmp_path)).collect() == []
