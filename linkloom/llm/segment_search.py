"""Exact inner-product search within score windows, pruned using per-segment vector summaries.

Over a segment of length ``n``, the inner product of two vectors differs from ``n * mean * mean`` by
at most ``n * std * std``. Summing over the segments gives lower and upper bounds on their score.
Each level uses segments a quarter as long as the previous level and checks only the remaining
candidate pairs. Pairs that pass the last level are scored exactly.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from linkloom.llm.vectors import VectorShape

NO_SCORE = np.iinfo(np.int64).min

# Below this length a summary would be as long as the segment itself.
_MIN_SEGMENT_LENGTH = 4
_REFINEMENT_FACTOR = 4


@dataclass(frozen=True)
class SegmentLayout:
    """Segment boundaries and summary layout for vectors of a given shape."""

    shape: VectorShape

    @property
    def starts(self) -> list[np.ndarray]:
        """Segment start offsets for each level, from coarsest to finest."""
        lengths = [_MIN_SEGMENT_LENGTH]
        while lengths[-1] < self.shape.dimensions:
            lengths.append(lengths[-1] * _REFINEMENT_FACTOR)
        return [
            np.arange(0, self.shape.dimensions, length) for length in reversed(lengths)
        ]

    @property
    def columns(self) -> list[tuple[slice, slice]]:
        """Summary column slices holding the means and standard deviations of each level."""
        columns, pos = [], 0
        for count in map(len, self.starts):
            columns.append(
                (
                    slice(pos, pos + count),
                    slice(pos + count, pos := pos + 2 * count + 1),
                )
            )
        return columns

    @property
    def width(self) -> int:
        """Number of columns in a summary."""
        return self.columns[-1][1].stop

    def summarise(self, vectors: np.ndarray) -> np.ndarray:
        """Compute each segment's mean and standard deviation, both scaled by ``sqrt(length)``.

        Each level has one extra deviation term that covers all float32 rounding error.
        """
        values, columns = vectors.astype(np.float64), []
        norms = np.linalg.norm(values, axis=1, keepdims=True)
        for starts in self.starts:
            lengths = np.diff(starts, append=self.shape.dimensions)
            means = np.add.reduceat(values, starts, axis=1) / lengths
            sum_sq = np.add.reduceat(
                (values - means.repeat(lengths, axis=1)) ** 2, starts, axis=1
            )
            rounding_margin = norms * np.sqrt((len(starts) + 8) * 2.0**-22)
            columns += [means * np.sqrt(lengths), np.sqrt(sum_sq), rounding_margin]
        return np.hstack(columns, dtype=np.float32)


class LabeledVectors(NamedTuple):
    """Labelled integer vectors with their summaries."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    summaries: np.ndarray

    def at(self, indices: slice | np.ndarray) -> LabeledVectors:
        """Return the rows at the given indices."""
        return LabeledVectors(*(column[indices] for column in self))


class WindowSearch:
    """Track the top-k rows per anchor and score window, by descending score and then ascending id.

    Attributes:
        scores: Top scores, indexed by anchor, window and rank; ``NO_SCORE`` for empty entries.
        ids: Row ids corresponding to ``scores``.
        scored: Number of pairs that passed pruning and were scored exactly.
    """

    def __init__(
        self,
        anchors: LabeledVectors,
        lows: np.ndarray,
        highs: np.ndarray,
        count: int,
        layout: SegmentLayout,
    ):
        self._anchors = anchors
        self._lows = lows
        self._highs = highs
        self._levels = layout.columns
        self._sum_type = layout.shape.sum_type
        self.scores = np.full((*lows.shape, count), NO_SCORE)
        self.ids = np.zeros_like(self.scores)
        self.scored = 0

    def offer(self, rows: LabeledVectors, allowed_mask: np.ndarray) -> None:
        """Update the top-k results with the (anchor, row) pairs selected by ``allowed_mask``."""
        thresholds = np.maximum(self._lows, self.scores[..., -1])
        anchor_idx, row_idx, is_candidate = self._survivors(
            rows, allowed_mask, thresholds
        )
        if not len(anchor_idx):
            return
        rows = rows.at(row_idx)
        scores = np.einsum(
            "ad,dr->ar",
            self._anchors.vectors[anchor_idx].astype(self._sum_type),
            np.ascontiguousarray(rows.vectors.T, self._sum_type),
        )
        self.scored += np.count_nonzero(is_candidate)
        i, j = np.nonzero(
            is_candidate & (scores >= thresholds[anchor_idx].min(axis=1, keepdims=True))
        )
        self._admit(anchor_idx[i], scores[i, j].astype(np.int64), rows.ids[j])

    def _survivors(
        self, rows: LabeledVectors, mask: np.ndarray, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Prune by score bounds; return the remaining anchor indices, row indices and pair mask."""
        is_open = thresholds <= self._highs
        lower = (
            np.where(is_open, thresholds, np.inf)
            .min(axis=1, keepdims=True)
            .astype(np.float32)
        )
        upper = (
            np.where(is_open, self._highs, -np.inf)
            .max(axis=1, keepdims=True)
            .astype(np.float32)
        )
        anchor_idx = np.arange(len(thresholds))
        row_idx = np.arange(len(rows.ids))
        for mean_cols, std_cols in self._levels:
            left = self._anchors.summaries[anchor_idx]
            right = rows.summaries[row_idx]
            centre = left[:, mean_cols] @ right[:, mean_cols].T
            radius = left[:, std_cols] @ right[:, std_cols].T
            mask = (
                mask
                & (centre + radius >= lower[anchor_idx])
                & (centre - radius <= upper[anchor_idx])
            )
            anchor_mask = mask.any(axis=1)
            row_mask = mask.any(axis=0)
            anchor_idx = anchor_idx[anchor_mask]
            row_idx = row_idx[row_mask]
            mask = mask.compress(anchor_mask, axis=0).compress(row_mask, axis=1)
        return anchor_idx, row_idx, mask

    def _admit(self, anchors: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge scored pairs into each matching window where they outrank the k-th best entry."""
        score = scores[:, None]
        kth = self.scores[anchors, :, -1]
        beats_kth = (score > kth) | (score == kth) & (
            ids[:, None] < self.ids[anchors, :, -1]
        )
        in_window = (self._lows[anchors] <= score) & (score <= self._highs[anchors])
        pairs, windows = np.nonzero(in_window & beats_kth)

        _, n_windows, count = self.scores.shape
        best_scores = self.scores.reshape(-1, count)
        best_ids = self.ids.reshape(-1, count)
        pair_groups = anchors[pairs] * n_windows + windows
        changed = np.unique(pair_groups)
        groups = np.concatenate([changed.repeat(count), pair_groups])
        scores = np.concatenate([best_scores[changed].ravel(), scores[pairs]])
        ids = np.concatenate([best_ids[changed].ravel(), ids[pairs]])
        order = np.lexsort((ids, ~scores, groups))
        top_k = order[
            np.searchsorted(groups[order], changed)[:, None] + np.arange(count)
        ]
        best_scores[changed], best_ids[changed] = scores[top_k], ids[top_k]
