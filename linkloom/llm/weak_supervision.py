"""Train a classifier from the votes of noisy labelers, without ground-truth labels.

Each example has a ``kind``, the ``votes`` of all labelers (1, -1, or 0 to abstain) and the indices
of its hashed ``features``. Expectation-maximisation (Dawid-Skene) estimates each labeler's
reliability from inter-labeler agreement, separately for each kind and class. The resulting soft
labels are used to train a logistic regression.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    exp,
    lit,
    pmod,
    transform,
    xxhash64,
)

from linkloom.llm.expressions import array_sum, nested_literal

FEATURE_SLOTS = 1 << 14

# The prior probability that a vote is correct, for each labeler.
ReliabilityPriors = Sequence[float]

# Strength of each labeler's reliability prior, in votes. The prior also breaks the symmetry between
# the two classes, determining which one is positive.
_PRIOR_PSEUDOCOUNT = 20

# The probability that an example is positive when all labelers abstain.
_NO_VOTE_PRIOR = 0.1

_EM_STEPS = 200
_DESCENT_STEPS = 150
_REGULARIZATION = 0.05


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _log_odds(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _index_votes(kinds: np.ndarray, votes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each non-abstaining vote's row and flat index into a (kind, labeler, class) array."""
    rows, labelers = np.nonzero(votes)
    return rows, 2 * (kinds[rows] * votes.shape[1] + labelers) + (
        votes[rows, labelers] > 0
    )


@dataclass(frozen=True)
class LabelModel:
    """Labeler reliabilities and class priors for converting votes to soft labels.

    Attributes:
        reliabilities: The probability that a vote is correct, indexed by kind, labeler and voted
            class (negative first).
        base_rates: The prior probability of the positive class for each kind.
    """

    reliabilities: np.ndarray
    base_rates: np.ndarray

    @property
    def evidence(self) -> np.ndarray:
        """Each vote's log-odds contribution, clipped so it never supports the opposite class."""
        signs = np.array([-1, 1])
        prior_log_odds = _log_odds(self.base_rates)[:, None, None]
        return signs * np.maximum(
            _log_odds(self.reliabilities) - signs * prior_log_odds, 0
        )

    def soft_labels(self, kinds: np.ndarray, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each example is positive, assuming independent errors."""
        rows, vote_idx = _index_votes(kinds, votes)
        evidence = np.bincount(rows, self.evidence.ravel()[vote_idx], len(kinds))
        posterior = sigmoid(_log_odds(self.base_rates)[kinds] + evidence)
        return np.where(votes.any(axis=1), posterior, _NO_VOTE_PRIOR)

    @classmethod
    def fit(
        cls,
        kinds: np.ndarray,
        votes: np.ndarray,
        counts: np.ndarray,
        n_kinds: int,
        trust: ReliabilityPriors,
    ) -> LabelModel:
        """Run expectation-maximisation on the distinct vote patterns and their counts."""
        priors = np.broadcast_to(np.array(trust)[:, None], (n_kinds, len(trust), 2))
        model, (rows, vote_idx) = cls(priors, np.full(n_kinds, 0.5)), _index_votes(
            kinds, votes
        )

        def count_votes(weights: np.ndarray | int) -> np.ndarray:
            return np.bincount(vote_idx, counts[rows] * weights, priors.size).reshape(
                priors.shape
            )

        vote_counts = count_votes(1)
        kind_counts = np.bincount(kinds, counts, n_kinds)
        for _ in range(_EM_STEPS):
            posterior = model.soft_labels(kinds, votes)
            correct_counts = count_votes(
                np.where(vote_idx % 2, posterior[rows], 1 - posterior[rows])
            )
            model = cls(
                (correct_counts + _PRIOR_PSEUDOCOUNT * priors)
                / (vote_counts + _PRIOR_PSEUDOCOUNT),
                (np.bincount(kinds, counts * posterior, n_kinds) + 2)
                / (kind_counts + 4),
            )
        return model


@dataclass(frozen=True)
class Classifier:
    """A logistic regression on votes and hashed features, with the label model used to train it."""

    labels: LabelModel
    vote_weights: np.ndarray
    feature_weights: np.ndarray

    def probability(self, kind: Column, votes: Column, features: Column) -> Column:
        """Return the probability that an example is positive."""
        with_abstention = np.insert(self.vote_weights, 1, 0, axis=2)
        vote_weights = nested_literal(
            with_abstention.tolist(), "ARRAY<ARRAY<ARRAY<DOUBLE>>>"
        )
        feature_weights = nested_literal(
            self.feature_weights.round(5).tolist(), "ARRAY<DOUBLE>"
        )
        terms = concat(
            transform(
                votes, lambda vote, labeler: vote_weights[kind][labeler][vote + 1]
            ),
            transform(features, lambda index: feature_weights[index]),
        )
        return 1 / (1 + exp(-array_sum(terms)))


def hash_features(*features: Column) -> Column:
    """Map feature values to an array of indices using the hashing trick."""
    indices = [
        pmod(F.hash(lit(i), value), FEATURE_SLOTS) for i, value in enumerate(features)
    ]
    return array(*indices)


def _lists_to_matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(-1, width)


def _fit_logistic_regression(sample: pa.Table, label_model: LabelModel) -> Classifier:
    """Fit the soft labels with Adagrad. Votes not in the sample keep their label model weights.

    Each example is also trained on with its votes masked. Otherwise the votes alone would explain
    the targets, and the model would learn nothing about examples on which all labelers abstain.
    """
    evidence = label_model.evidence
    features = sample["features"]
    kinds = sample["kind"].to_numpy()
    votes = _lists_to_matrix(sample["votes"], evidence.shape[1])
    targets, (vote_rows, vote_idx) = label_model.soft_labels(
        kinds, votes
    ), _index_votes(kinds, votes)
    feature_idx = pc.list_flatten(features).to_numpy()
    feature_rows = pc.list_parent_indices(features).to_numpy()

    initial_weights = np.append(evidence, np.zeros(FEATURE_SLOTS))
    weights = initial_weights.copy()
    squared_grad_sum = np.full_like(initial_weights, 1e-9)
    vote_weights, feature_weights = np.split(weights, [evidence.size])
    for _ in range(_DESCENT_STEPS):
        feature_logits = np.bincount(
            feature_rows, feature_weights[feature_idx], len(targets)
        )
        unmasked_error = (
            sigmoid(
                feature_logits
                + np.bincount(vote_rows, vote_weights[vote_idx], len(targets))
            )
            - targets
        )
        total_error = unmasked_error + sigmoid(feature_logits) - targets
        gradient = _REGULARIZATION * (weights - initial_weights) + np.append(
            np.bincount(vote_idx, unmasked_error[vote_rows], evidence.size),
            np.bincount(feature_idx, total_error[feature_rows], FEATURE_SLOTS),
        )
        squared_grad_sum += gradient**2
        weights -= gradient / np.sqrt(squared_grad_sum)
    return Classifier(
        label_model, vote_weights.reshape(evidence.shape), feature_weights
    )


def _stratified_sample(examples: DataFrame, n_kinds: int, per_kind: int) -> pa.Table:
    """Sample about ``per_kind`` examples of each kind by hash, keeping smaller kinds in full."""
    sizes = dict(examples.groupBy("kind").count().collect())
    size = nested_literal(
        [sizes.get(kind, 1) for kind in range(n_kinds)], "ARRAY<BIGINT>"
    )[col("kind")]
    hashed_df = examples.withColumn("draw", xxhash64(*examples.columns))
    return hashed_df.filter(pmod("draw", size) < per_kind).toArrow().sort_by("draw")


def fit_classifier(
    examples: DataFrame, n_kinds: int, trust: ReliabilityPriors, examples_per_kind: int
) -> Classifier:
    """Estimate reliabilities from all examples, then train on a bounded, deduplicated sample.

    ``kind`` is zero-based. Apart from the sample, only vote pattern counts are collected to the
    driver, and the number of patterns is bounded by the number of labelers rather than the data
    size. With no examples, votes are weighted by the ``trust`` priors alone.
    """
    patterns = (
        examples.groupBy("kind", "votes").count().orderBy("kind", "votes").toArrow()
    )
    label_model = LabelModel.fit(
        patterns["kind"].to_numpy(),
        _lists_to_matrix(patterns["votes"], len(trust)),
        patterns["count"].to_numpy(),
        n_kinds,
        trust,
    )
    distinct_df = examples.select("kind", "votes", "features").distinct()
    return _fit_logistic_regression(
        _stratified_sample(distinct_df, n_kinds, examples_per_kind), label_model
    )
