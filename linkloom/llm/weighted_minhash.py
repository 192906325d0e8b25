"""TF-IDF shingle vectors of texts, and their banded weighted MinHash signatures.

Document frequencies are exact. Distinct texts are hash-partitioned into blocks. Each block sends
its shingle counts, as arrays, to the shards that own those shingles, and each shard returns counts
only for shingles found in at least two texts. A shingle is therefore shuffled to its shard once per
block, regardless of its frequency.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, nvl, pmod, xxhash64

from linkloom.llm.corpus import valid_utf8_text, text_key
from linkloom.llm.words import Batches, list_array, lengths_to_offsets
from linkloom.operators.joins import get_shuffle_partitions

# Target bytes of input text per block and per shingle-counting shard.
_BLOCK_BYTES = 4 << 20
_SHARD_BYTES = 6 << 20

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_VECTOR_SCHEMA = (
    "text_key STRING, weight DOUBLE, reach DOUBLE, rarity DOUBLE, size BIGINT, "
    "short_prefix INT, long_prefix INT, bands ARRAY<BIGINT>, "
    "shingles ARRAY<BIGINT>, weights ARRAY<DOUBLE>"
)


@dataclass(frozen=True)
class SimilaritySettings:
    """Settings for near-duplicate detection and LSH candidate generation.

    Attributes:
        threshold: Minimum weighted Jaccard similarity: the sum of the per-shingle minimum weights
            divided by the sum of the maximum weights.
        shingle_words: Number of lowercased words per shingle. A shorter text forms one shingle.
        idf_smoothing: A shingle's weight is its count times ``ln(1 + 1 / (df + idf_smoothing))``,
            where ``df`` is the fraction of distinct texts that contain it. This down-weights
            boilerplate while keeping the weight of the few shingles introduced by an edit bounded
            as the corpus grows.
        bands: Number of LSH bands. A pair with similarity ``s`` is missed with probability
            ``(1 - s ** rows) ** bands``, which by default is below 0.0001 at the threshold.
        rows: Number of MinHash samples per band.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    idf_smoothing: float = 0.002
    bands: int = 24
    rows: int = 5
    seed: int = 1

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.rows) < 1
        ):
            raise ValueError("threshold must be within (0, 1], and all counts positive")

    @property
    def overlap_share(self) -> float:
        """Minimum overlap of similar texts relative to their combined weight, allowing for rounding."""
        return self.threshold / (1 + self.threshold) * (1 - 1e-12)


def _hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.binary()).to_pylist()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def _mix_hash(state: np.ndarray, value: np.ndarray) -> np.ndarray:
    mixed = (state + value) * _ODD_MULTIPLIER
    return mixed ^ mixed >> np.uint64(32)


def _count_shingles(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (shingle, text index) pairs in sorted order, with their counts."""
    words = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(texts)))
    encoded = words.flatten().dictionary_encode()
    lengths = words.value_lengths().to_numpy()
    padded = np.insert(
        _hash_strings(encoded.dictionary)[encoded.indices.to_numpy()],
        np.repeat(np.cumsum(lengths), width),
        0,
    )
    window_hashes = np.uint64(0)
    for k in range(width):
        window_hashes = _mix_hash(window_hashes, padded[k : len(padded) - width + k])

    n_shingles = np.maximum(lengths - width + 1, 1)
    text_indices = np.repeat(np.arange(len(texts)), n_shingles)
    skip_offsets = lengths_to_offsets(lengths + width - n_shingles)
    shingles = window_hashes[
        np.arange(len(text_indices)) + skip_offsets[text_indices]
    ].view(np.int64)
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    text_indices = text_indices[order]
    run_starts = np.flatnonzero(
        np.r_[True, (np.diff(shingles) != 0) | (np.diff(text_indices) != 0)]
    )
    return (
        shingles[run_starts],
        text_indices[run_starts],
        np.diff(run_starts, append=len(shingles)),
    )


def _build_messages(
    receivers: np.ndarray, shingles: np.ndarray, counts: np.ndarray
) -> dict:
    """Group shingles and their counts into one message per receiver, returned as columns."""
    order = np.argsort(receivers, kind="stable")
    unique_receivers, sizes = np.unique(receivers, return_counts=True)
    return {
        "receiver": unique_receivers,
        "shingles": list_array(shingles[order], lengths_to_offsets(sizes)),
        "counts": list_array(counts[order], lengths_to_offsets(sizes)),
    }


def _emit_shingle_counts(width: int, n_shards: int, batches: Batches) -> Batches:
    for batch in batches:
        for block, texts in zip(batch["block"].to_pylist(), batch["texts"]):
            text_shingles, _, _ = _count_shingles(texts.values.field("text"), width)
            shingles, counts = np.unique(text_shingles, return_counts=True)
            messages = _build_messages(
                shingles % n_shards, shingles, counts.astype(np.int32)
            )
            yield pa.record_batch(
                {**messages, "block": np.full_like(messages["receiver"], block)}
            )


def _aggregate_shared_shingles(messages: pa.Table) -> pa.Table:
    shingles = pc.list_flatten(messages["shingles"]).to_numpy()
    _, codes = np.unique(shingles, return_inverse=True)
    totals = np.bincount(codes, pc.list_flatten(messages["counts"]).to_numpy())[codes]
    sizes = pc.list_value_length(messages["shingles"]).to_numpy()
    blocks = np.repeat(messages["block"].to_numpy(), sizes)
    is_shared = totals > 1
    return pa.table(
        _build_messages(
            blocks[is_shared], shingles[is_shared], totals[is_shared].astype(np.int64)
        )
    )


def _hashes_to_uniforms(hashes: np.ndarray, count: int) -> list[np.ndarray]:
    """Split each 64-bit hash into ``count`` uniform values in the open interval (0, 1)."""
    bits = 64 // count
    fields = (hashes.view(np.int64) >> k * bits & (1 << bits) - 1 for k in range(count))
    return [(field + 0.5) * 2.0**-bits for field in fields]


def _draw_variates(
    keys: np.ndarray, salts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Draw each key's step and scale, both Gamma(2, 1), and its uniform phase for one sample."""
    hashes = _mix_hash(_mix_hash(keys, salts[0]), salts[1])
    # The smallest scales determine the samples of long vectors, so the scale uses all 64 hash bits.
    a, b = _hashes_to_uniforms(hashes, 2)
    c, d, phase = _hashes_to_uniforms(_mix_hash(hashes ^ keys, salts[2]), 3)
    return -np.log(c * d), -np.log(a * b), phase


def compute_weighted_minhash(
    shingles: np.ndarray,
    weights: np.ndarray,
    sizes: np.ndarray,
    n_samples: int,
    seed: int,
) -> np.ndarray:
    """Sample concatenated vectors using Ioffe's improved consistent weighted sampling (ICWS).

    Two vectors collide in a sample with probability equal to their weighted Jaccard similarity.
    The random variates are derived from 64-bit hashes of the shingle and the sample, so this also
    holds for long vectors.

    Returns:
        A 64-bit digest for each sample and vector.
    """
    salts = np.random.RandomState(seed).randint(
        1 << 64, size=(n_samples, 3), dtype=np.uint64
    )
    keys = _mix_hash(np.uint64(seed), shingles.view(np.uint64))
    log_weights = np.log(weights)
    starts = lengths_to_offsets(sizes)[:-1]
    samples = np.empty((n_samples, len(sizes)), np.uint64)
    for i in range(n_samples):
        step, scale, phase = _draw_variates(keys, salts[i])
        level = np.floor(log_weights / step + phase)
        cost = np.log(scale) - step * (level - phase + 1)
        min_indices = np.flatnonzero(
            cost == np.repeat(np.minimum.reduceat(cost, starts), sizes)
        )
        selected = min_indices[np.searchsorted(min_indices, starts)]
        samples[i] = _mix_hash(
            keys[selected], level[selected].astype(np.int64).view(np.uint64)
        )
    return samples


def _compute_band_keys(
    samples: np.ndarray, settings: SimilaritySettings
) -> pa.ListArray:
    keys = np.arange(settings.bands, dtype=np.uint64)[:, None]
    for row in np.split(samples, settings.rows):
        keys = _mix_hash(keys, row)
    return list_array(
        keys.T.ravel().view(np.int64), np.arange(0, keys.size + 1, settings.bands)
    )


def _get_document_frequencies(
    shingles: np.ndarray, shared_counts: pa.StructArray
) -> np.ndarray:
    """Look up each shingle's document frequency, defaulting to 1 if no shard reported it."""
    indices = pc.index_in(
        pa.array(shingles), value_set=shared_counts.field("shingles").flatten()
    )
    return shared_counts.field("counts").flatten().take(indices).fill_null(1).to_numpy()


def _compute_prefix_lengths(
    weights: np.ndarray, sizes: np.ndarray, fraction: float
) -> np.ndarray:
    """Count the shingles in each vector that are preceded by at most ``fraction`` of its weight."""
    cumulative = np.append(0, np.cumsum(weights))
    offsets = lengths_to_offsets(sizes)
    limits = (
        cumulative[offsets[:-1]]
        + fraction * np.diff(cumulative[offsets])
        + 1e-9 * cumulative[-1]
    )
    return np.minimum(np.searchsorted(cumulative, limits) - offsets[:-1], sizes).astype(
        np.int32
    )


def _vectorize_block(
    texts: pa.StructArray,
    shared_counts: pa.StructArray,
    n_texts: int,
    settings: SimilaritySettings,
) -> pa.RecordBatch:
    shingles, text_indices, counts = _count_shingles(
        texts.field("text"), settings.shingle_words
    )
    frequencies = _get_document_frequencies(shingles, shared_counts)
    weights = counts * np.log1p(1 / (frequencies / n_texts + settings.idf_smoothing))
    total_weight = np.bincount(text_indices, weights)
    unique_weight = np.bincount(text_indices, weights * (frequencies == 1))
    max_match_weight = (
        total_weight - unique_weight
    ) / settings.overlap_share - total_weight
    mean_idf = total_weight / np.bincount(text_indices, counts)
    is_candidate = max_match_weight >= settings.threshold * total_weight

    # Collapse the shingles unique to a text into one synthetic shingle with their total weight,
    # identified by the hash of the text key.
    is_shared = (frequencies > 1) & is_candidate[text_indices]
    collapsed_indices = np.flatnonzero(is_candidate & (unique_weight > 0))
    synthetic_shingles = _hash_strings(
        texts.field("text_key").take(collapsed_indices)
    ).view(np.int64)
    text_indices = np.concatenate([text_indices[is_shared], collapsed_indices])
    order = np.lexsort(
        (
            np.append(frequencies[is_shared], np.ones_like(collapsed_indices)),
            text_indices,
        )
    )
    shingles = np.concatenate([shingles[is_shared], synthetic_shingles])[order]
    weights = np.concatenate([weights[is_shared], unique_weight[collapsed_indices]])[
        order
    ]
    sizes = np.bincount(text_indices, minlength=len(texts))[is_candidate]

    n_samples = settings.bands * settings.rows
    samples = compute_weighted_minhash(
        shingles, weights, sizes, n_samples, settings.seed
    )
    return pa.record_batch(
        {
            "text_key": texts.field("text_key").filter(is_candidate),
            "weight": total_weight[is_candidate],
            "reach": max_match_weight[is_candidate],
            "rarity": mean_idf[is_candidate],
            "size": sizes,
            "short_prefix": _compute_prefix_lengths(
                weights, sizes, 1 - 2 * settings.overlap_share
            ),
            "long_prefix": _compute_prefix_lengths(
                weights, sizes, 1 - settings.threshold
            ),
            "bands": _compute_band_keys(samples, settings),
            "shingles": list_array(shingles, lengths_to_offsets(sizes)),
            "weights": list_array(weights, lengths_to_offsets(sizes)),
        }
    )


def _vectorize_batches(
    n_texts: int, settings: SimilaritySettings, batches: Batches
) -> Batches:
    for batch in batches:
        for texts, shared_counts in zip(batch["texts"], batch["answers"]):
            yield _vectorize_block(
                texts.values, shared_counts.values, n_texts, settings
            )


def build_minhash_vectors(
    docs: DataFrame, n_texts: int, n_bytes: int, settings: SimilaritySettings
) -> DataFrame:
    """Build the vector and LSH ``bands`` of each distinct text that could have a near duplicate.

    Shingles unique to one text cannot contribute to an overlap, which gives an upper bound,
    ``reach``, on the ``weight`` of any similar text. Texts are dropped if this bound rules out
    every match. ``rarity`` is the mean IDF, and ``size`` is the length of ``shingles`` and
    ``weights``.

    For prefix filtering, shingles follow one global order, rarest first. The first shingle shared
    by two similar texts lies within the ``short_prefix`` of the lower-weight text and the
    ``long_prefix`` of the higher-weight text.

    Args:
        n_texts: Number of distinct texts.
        n_bytes: Their total size in bytes, used to choose the number of blocks and shards.
    """
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    n_blocks, n_shards = (
        max(n_partitions, math.ceil(n_bytes / size))
        for size in (_BLOCK_BYTES, _SHARD_BYTES)
    )
    blocks = (
        docs.select(text_key(), valid_utf8_text())
        .groupBy(pmod(xxhash64("text_key"), n_blocks).alias("block"))
        .agg(expr("collect_set(struct(text_key, text)) AS texts"))
    )
    shared_counts = (
        blocks.mapInArrow(
            partial(_emit_shingle_counts, settings.shingle_words, n_shards),
            "receiver BIGINT, shingles ARRAY<BIGINT>, counts ARRAY<INT>, block BIGINT",
        )
        .groupBy("receiver")
        .applyInArrow(
            _aggregate_shared_shingles,
            "receiver BIGINT, shingles ARRAY<BIGINT>, counts ARRAY<BIGINT>",
        )
        .groupBy(col("receiver").alias("block"))
        .agg(expr("collect_list(struct(shingles, counts)) AS answers"))
    )
    return (
        blocks.join(shared_counts.hint("merge"), "block", "left")
        .select("texts", nvl("answers", array()).alias("answers"))
        .mapInArrow(partial(_vectorize_batches, n_texts, settings), _VECTOR_SCHEMA)
    )
