"""Classify URLs with allow/block rules, falling back to a model trained on the rule matches.

Two character-level Markov models are trained, one on accepted addresses and one on rejected ones.
Both are variable-order: Witten-Bell smoothing weights a long context by how often it was observed
and backs off to shorter ones. A URL's score is its per-character log-likelihood ratio, which Platt
scaling on held-out addresses converts to the probability that it would be accepted.

The models are materialized as a table of all contexts. The most frequent contexts are also
broadcast, so most n-grams are scored without a shuffle; the rest are joined to the table.
"""

from __future__ import annotations

import math
import string
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    arrow_udf,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    exp,
    explode,
    expr,
    flatten,
    inline,
    length,
    lit,
    log,
    map_from_entries,
    map_values,
    monotonically_increasing_id,
    nvl,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    translate,
    try_element_at,
    when,
    xxhash64,
)

from linkloom.llm.corpus import (
    take_most_frequent,
    valid_utf8_text,
    pack_row,
    releasing_shuffles,
)
from linkloom.llm.expressions import array_sum, bind, literal_map, look_up
from linkloom.llm.weak_supervision import sigmoid
from linkloom.llm.words import lengths_to_offsets, find_dictionary_indices
from linkloom.operators.joins import lookup_join
from linkloom.sources.scratch import Snapshot, snapshot

ALLOW, BLOCK = "allow", "block"

_BEGIN, _END = "\x02", "\x03"
_CLASS_LABELS = ["accepted", "rejected"]
_UNSEEN_CHAR_PROBABILITY = 1 / 256
_NUM_FOLDS = 5
_RULE_LIST_TYPE = (
    "ARRAY<STRUCT<rank: INT, path: STRING, rule: STRING, verdict: STRING>>"
)

# Bin width for score calibration. Scores span a few dozen nats at most.
_SCORE_BIN_WIDTH = 0.005


@dataclass(frozen=True)
class UrlRule:
    """A rule assigning ``verdict`` to URLs with prefix ``path`` on ``host`` or its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    def __str__(self) -> str:
        return self.host + self.path


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path`` and longest matching ``rule``, if any.

    The host follows the first ``://`` and is ASCII-lowercased. Host and path are empty if ``url``
    is null or lacks ``://``. If matching rules tie on length, the first one sets the ``verdict``.
    """
    host, path = (
        regexp_extract(valid_utf8_text("url"), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    rules_by_host = defaultdict(list)
    for rank, rule in enumerate(sorted(rules, key=lambda rule: -len(str(rule)))):
        rules_by_host[rule.host].append(
            {"rank": rank, "rule": str(rule), **asdict(rule)}
        )
    max_labels = 1 + max((name.count(".") for name in rules_by_host), default=0)

    def find_longest_match(rule_map: Column) -> Column:
        def get_suffix_rules(n_labels: Column) -> Column:
            suffix = call_function("substring_index", col("host"), lit("."), -n_labels)
            return coalesce(look_up(rule_map, suffix), array())

        host_rules = flatten(
            transform(sequence(lit(1), lit(max_labels)), get_suffix_rules)
        )
        return array_min(
            F.filter(host_rules, lambda rule: col("path").startswith(rule["path"]))
        )

    rule_map = literal_map(rules_by_host, _RULE_LIST_TYPE)
    return (
        pages.select("page_id", host.alias("host"), path.alias("path"))
        .withColumn("fitting", explode(array(bind(rule_map, find_longest_match))))
        .select("page_id", "host", "path", "fitting.rule", "fitting.verdict")
    )


class _NgramWeights(NamedTuple):
    """Both models' discounted n-gram probabilities (``direct``) and backoff weights (``escape``)."""

    direct: pa.Table
    escape: pa.Table
    order: int

    @classmethod
    def of(cls, contexts: pa.Table, order: int) -> _NgramWeights:
        """Compute Witten-Bell weights from a table of context counts."""
        direct = []
        escape = {"key": contexts["context"].combine_chunks()}
        for label in _CLASS_LABELS:
            next_chars = contexts[label].combine_chunks()
            n_distinct = np.diff(next_chars.offsets.to_numpy())
            counts = next_chars.items.to_numpy()
            context_idx = np.repeat(np.arange(len(n_distinct)), n_distinct)
            totals = np.bincount(context_idx, counts, len(n_distinct)) + n_distinct
            ngrams = pc.binary_join_element_wise(
                escape["key"].take(context_idx), next_chars.keys, ""
            )
            direct.append(
                pa.table({"key": ngrams, label: counts / totals[context_idx]})
            )
            escape[label] = np.divide(
                n_distinct, totals, out=np.ones(len(n_distinct)), where=n_distinct > 0
            )
        merged = (
            direct[0].join(direct[1], "key", join_type="full outer").combine_chunks()
        )
        return cls(merged, pa.table(escape), order)

    def probabilities(self, ngrams: pa.Array) -> np.ndarray:
        """Return the probability of each n-gram's last character under each model.

        Probabilities are interpolated from the empty context up to the longest one.
        """

        def look_up_weights(
            table: pa.Table, start: int, stop: int, default: float
        ) -> np.ndarray:
            encoded = pc.utf8_slice_codeunits(ngrams, start, stop).dictionary_encode()
            indices = find_dictionary_indices(table["key"], encoded.dictionary)[
                encoded.indices.to_numpy()
            ]
            rows = table.select(_CLASS_LABELS).take(pa.array(indices, mask=indices < 0))
            return np.array(
                [column.fill_null(default).to_numpy() for column in rows.columns]
            )

        probabilities = _UNSEEN_CHAR_PROBABILITY
        for start in reversed(range(self.order + 1)):
            direct = look_up_weights(self.direct, start, self.order + 1, default=0.0)
            escape = look_up_weights(self.escape, start, self.order, default=1.0)
            probabilities = direct + escape * probabilities
        return probabilities

    def scores(self, ngram_lists: pa.ListArray) -> np.ndarray:
        """Return each list's mean log-likelihood ratio, evaluating each distinct n-gram once."""
        encoded = ngram_lists.flatten().dictionary_encode()
        sizes = ngram_lists.value_lengths().to_numpy()
        log_p_accepted, log_p_rejected = np.log(self.probabilities(encoded.dictionary))
        log_ratios = (log_p_accepted - log_p_rejected)[encoded.indices.to_numpy()]
        return np.add.reduceat(log_ratios, lengths_to_offsets(sizes)[:-1]) / sizes


def _char_ngrams(address: Column, order: int) -> Column:
    """Split an address, padded with begin and end markers, into n-grams of length ``order + 1``."""
    padded = concat(lit(_BEGIN * order), address, lit(_END))
    return regexp_extract_all(padded, lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)


def _count_contexts(examples: DataFrame, order: int) -> DataFrame:
    """Count the characters following each ``context`` in ``accepted`` and ``rejected`` examples."""

    def collect_next_char_counts(in_class: Column) -> Column:
        entry = struct(substring("gram", -1, 1), "count")
        return map_from_entries(collect_list(when(in_class, entry)))

    suffixes = array(*(substring("gram", -n, n) for n in range(1, order + 2)))
    return (
        examples.select(
            "accepted", explode(_char_ngrams(col("address"), order)).alias("gram")
        )
        .groupBy("accepted", "gram")
        .count()
        .select("accepted", explode(suffixes).alias("gram"), "count")
        .groupBy("accepted", "gram")
        .agg(F.sum("count").alias("count"))
        .groupBy(expr("left(gram, length(gram) - 1)").alias("context"))
        .agg(
            collect_next_char_counts(col("accepted")).alias("accepted"),
            collect_next_char_counts(~col("accepted")).alias("rejected"),
            F.sum("count").alias("seen"),
            F.count("*").alias("grams"),
        )
    )


@dataclass(frozen=True)
class MarkovModelPair:
    """Markov models of accepted and rejected addresses, with context lengths up to ``order``.

    Attributes:
        contexts: The full count table for both models.
        tables: Broadcast weights for the contexts that occur at least ``common_from`` times.
    """

    contexts: Snapshot
    tables: Broadcast
    common_from: float
    order: int

    @classmethod
    def count(cls, examples: DataFrame, order: int, max_grams: int) -> MarkovModelPair:
        """Count all n-grams in the examples and broadcast up to ``max_grams`` of them."""
        contexts = snapshot(_count_contexts(examples, order), rarest=F.min("seen"))
        common = take_most_frequent(
            contexts.frame, "seen", col("grams"), max_grams
        ).toArrow()
        min_common_count = pc.min(common["seen"]).as_py() or math.inf
        broadcast = examples.sparkSession.sparkContext.broadcast(
            tuple(_NgramWeights.of(common, order))
        )
        return cls(contexts, broadcast, min_common_count, order)

    @property
    def is_broadcast_whole(self) -> bool:
        """Whether the broadcast ``tables`` cover every context."""
        return (
            not self.contexts.rows
            or self.contexts.metrics["rarest"] >= self.common_from
        )

    def discard(self) -> None:
        """Release the broadcast and snapshot. Call only once the scores will not be read again."""
        self.tables.destroy()
        self.contexts.discard()

    def with_score(self, df: DataFrame, address: Column) -> DataFrame:
        """Add ``score``, the accepted-to-rejected log-likelihood ratio in nats per character."""
        if self.is_broadcast_whole:
            return df.withColumn("score", self.score(address))
        row_id = monotonically_increasing_id().alias("number")
        indexed_df = snapshot(
            df.select(pack_row(), address.alias("address"), row_id)
        ).frame
        rare_gain = nvl("rare_gain", lit(0.0)) / (length("address") + 1)
        return (
            indexed_df.withColumn("score", self._common_score(col("address")))
            .join(self._rare_gains(indexed_df).hint("merge"), "number", "left")
            .select(
                inline(array(col("row").withField("score", col("score") + rare_gain)))
            )
        )

    def score(self, address: Column) -> Column:
        """Return the score as a column, without a join. Requires fully broadcast models."""
        if not self.is_broadcast_whole:
            raise ValueError("these models exceed max_grams: use with_score")
        return self._common_score(address)

    def _beyond_broadcast(self, df: DataFrame) -> DataFrame:
        """Keep the rows whose ``context`` is not broadcast, because it is rare or unseen."""
        common_df = self.contexts.frame.filter(col("seen") >= self.common_from).select(
            "context"
        )
        return df.join(F.broadcast(common_df), "context", "left_anti")

    def _rare_gains(self, indexed_df: DataFrame) -> DataFrame:
        """Sum the rare contexts' contribution to the log-likelihood ratio of each ``address``."""
        ngrams = explode(_char_ngrams(col("address"), self.order)).alias("gram")
        context = substring("gram", 1, self.order)
        ngrams_df = indexed_df.select("number", ngrams).withColumn("context", context)
        ngrams_df = self._beyond_broadcast(ngrams_df).drop("context")
        gains = snapshot(self._rare_gram_gains(ngrams_df.select("gram").distinct()))
        # Sum as decimals so that the result does not depend on row order.
        total = (
            F.sum(col("gain").cast("DECIMAL(18, 14)")).cast("double").alias("rare_gain")
        )
        return lookup_join(ngrams_df, gains.frame, "gram").groupBy("number").agg(total)

    def _rare_gram_gains(self, ngrams_df: DataFrame) -> DataFrame:
        """Compute each n-gram's ``gain`` from continuing interpolation through its rare contexts.

        A context is never more frequent than its suffixes, so the rare contexts are the longest.
        """
        tables, order = self.tables, self.order

        def get_context_stats(label: str) -> Column:
            count = nvl(try_element_at(label, substring("gram", -1, 1)), lit(0))
            total = array_sum(map_values(label))
            n_distinct = size(label)
            return struct(
                count.alias("count"), total.alias("seen"), n_distinct.alias("kinds")
            )

        def interpolate(backoff_prob: Column, stats: Column) -> Column:
            prob = (stats["count"] + stats["kinds"] * backoff_prob) / (
                stats["seen"] + stats["kinds"]
            )
            return when(stats["kinds"] > 0, prob).otherwise(backoff_prob)

        def compute_gain(label: str) -> Column:
            def compute_probabilities(ngrams: pa.Array) -> pa.Array:
                return pa.array(
                    _NgramWeights(*tables.value).probabilities(ngrams)[
                        _CLASS_LABELS.index(label)
                    ]
                )

            base_prob = arrow_udf(compute_probabilities, "double")("gram")
            return log(
                aggregate(col("steps")[label], base_prob, interpolate) / base_prob
            )

        contexts = array(
            *(substring("gram", order + 1 - n, n) for n in range(order + 1))
        )
        lookups_df = self._beyond_broadcast(
            ngrams_df.withColumn("context", explode(contexts))
        )
        rare_df = self.contexts.frame.filter(col("seen") < self.common_from)
        step = struct(
            length("context"), *(get_context_stats(c).alias(c) for c in _CLASS_LABELS)
        )
        return (
            lookups_df.join(rare_df.hint("merge"), "context")
            .groupBy("gram")
            .agg(sort_array(collect_list(step)).alias("steps"))
            .select(
                "gram",
                (compute_gain("accepted") - compute_gain("rejected")).alias("gain"),
            )
        )

    def _common_score(self, address: Column) -> Column:
        """Compute the partial score from the broadcast contexts only."""
        tables = self.tables

        def compute_scores(ngram_lists: pa.Array) -> pa.Array:
            return pa.array(_NgramWeights(*tables.value).scores(ngram_lists))

        return arrow_udf(compute_scores, "double")(_char_ngrams(address, self.order))


def _fit_platt_scaling(scored_df: DataFrame) -> tuple[float, float]:
    """Fit the slope and intercept that predict ``accepted`` from ``score``, by Newton's method."""
    histogram = (
        scored_df.groupBy(F.round(col("score") / _SCORE_BIN_WIDTH), "accepted")
        .count()
        .collect()
    )
    bins, accepted, counts = np.array(sorted(histogram), float).reshape(-1, 3).T
    positives = counts @ accepted
    negatives = counts @ (1 - accepted)
    targets = np.where(accepted, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    inputs = np.column_stack([bins * _SCORE_BIN_WIDTH, np.ones_like(bins)])
    ridge = 1e-3

    def loss(weights: np.ndarray) -> float:
        log_odds = inputs @ weights
        penalty = ridge * weights @ weights / 2
        return counts @ (np.logaddexp(0, log_odds) - targets * log_odds) + penalty

    weights = np.zeros(2)
    for _ in range(50):
        predicted = sigmoid(inputs @ weights)
        gradient = counts * (predicted - targets) @ inputs + ridge * weights
        hessian = inputs.T * (
            counts * predicted * (1 - predicted)
        ) @ inputs + ridge * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        weights = min(
            (weights - step / 2**halvings for halvings in range(12)), key=loss
        )
    return float(weights[0]), float(weights[1])


@dataclass(frozen=True)
class UrlModel:
    """A pair of Markov models and the Platt scaling parameters that calibrate their score."""

    models: MarkovModelPair
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls, labeled_df: DataFrame, order: int = 6, max_grams: int = 300_000
    ) -> UrlModel:
        """Train on the distinct ``host`` and ``path`` values of rows with a non-null ``verdict``.

        Calibration holds out a fifth of the addresses and scores them with models trained on the
        rest; the final models are trained on all addresses. With no examples every probability is
        0.5, and with examples of only one verdict, predictions are biased toward that verdict.

        Args:
            max_grams: Maximum number of n-grams to collect and broadcast, taken from the most
                frequent contexts. The rest are joined, so this affects cost but not the scores.
        """
        examples = snapshot(
            labeled_df.filter("verdict IS NOT NULL")
            .selectExpr(
                "concat(host, path) AS address", f"verdict = '{ALLOW}' AS accepted"
            )
            .distinct()
        )
        is_holdout = pmod(xxhash64("address"), _NUM_FOLDS) == 0
        with releasing_shuffles(labeled_df.sparkSession):
            fold_models = MarkovModelPair.count(
                examples.frame.filter(~is_holdout), order, max_grams
            )
            scored_df = fold_models.with_score(
                examples.frame.filter(is_holdout), col("address")
            )
            calibration = _fit_platt_scaling(scored_df)
            fold_models.discard()
            model = cls(
                MarkovModelPair.count(examples.frame, order, max_grams), *calibration
            )
        examples.discard()
        return model

    def with_probability(self, df: DataFrame) -> DataFrame:
        """Add the ``score`` of ``host`` and ``path``, and its calibrated ``allow_probability``."""
        log_odds = self.slope * col("score") + self.intercept
        with releasing_shuffles(df.sparkSession):
            scored_df = self.models.with_score(df, concat("host", "path"))
        return scored_df.withColumn("allow_probability", 1 / (1 + exp(-log_odds)))


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the :func:`apply_rules` columns plus ``score`` and ``allow_probability`` for each row.

    A URL that matches no rule is allowed if its probability is at least ``min_probability``. Null
    or malformed URLs are scored as the empty address. If no ``model`` is given, one is trained on
    the rows that match a rule.

    Long URLs are not truncated. Rows with null or duplicate ids are kept, other columns are
    ignored, and empty input produces an empty result.
    """
    labeled_df = apply_rules(pages, rules)
    model_verdict = when(col("allow_probability") >= min_probability, ALLOW).otherwise(
        BLOCK
    )
    scored_df = (model or UrlModel.fit(labeled_df)).with_probability(labeled_df)
    return scored_df.withColumn("verdict", coalesce("verdict", model_verdict))
