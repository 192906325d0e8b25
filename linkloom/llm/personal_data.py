"""Detect personally identifiable information (PII) with weak supervision.

A single scan extracts candidate spans, applies the regex, gazetteer and context labeling functions,
and materializes their votes alongside hashed features. Labeling function accuracies are estimated
from all candidates, and a span classifier trained on the resulting soft labels makes the final
prediction. Document text is never shuffled, and the materialized candidates contain no text.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    concat,
    get,
    greatest,
    inline,
    left,
    lit,
    lower,
    nvl,
    regexp_extract,
    regexp_replace,
    struct,
    transform,
    when,
)

from linkloom.llm.corpus import text_or_empty
from linkloom.llm.expressions import bind, regex_matches, prefix_scan, sort_array_by
from linkloom.llm.personal_data_labelers import KINDS, LABELERS, PiiKind
from linkloom.llm.weak_supervision import Classifier, hash_features, fit_classifier
from linkloom.sources.scratch import snapshot

_CONTEXT_CHARS = 40


def _kind_names() -> Column:
    return lit([kind.name for kind in KINDS])


def _extract_candidates(text: Column) -> Column:
    """Extract candidate spans for all PII kinds, skipping kinds whose ``marker`` does not match."""

    def extract_kind(kind: PiiKind) -> Column:
        def annotate_match(match: Column) -> Column:
            with_kind = match.withField("kind", lit(kind.name))
            return with_kind.withField("is_base", kind.is_base(match["value"]))

        matches = transform(
            regex_matches(text, kind.pattern, _CONTEXT_CHARS), annotate_match
        )
        return F.filter(
            matches, lambda match: match["is_base"] | kind.is_doubtful(match["value"])
        )

    def get_marker(kind: PiiKind) -> str:
        return kind.marker

    candidate_arrays = [
        when(text.rlike(pattern), concat(*map(extract_kind, kinds))).otherwise(array())
        for pattern, kinds in groupby(sorted(KINDS, key=get_marker), get_marker)
    ]
    return concat(*candidate_arrays)


def _featurize_span(span: Column) -> Column:
    shape = left(span["value"], lit(_CONTEXT_CHARS))
    for pattern, replacement in ((r"\p{Ll}+", "a"), (r"\p{Lu}+", "A"), ("[0-9]", "0")):
        shape = regexp_replace(shape, pattern, replacement)
    words = [
        regexp_extract(span["before"], r"(\p{L}++)\P{L}*+\z", 1),
        regexp_extract(span["value"], r"^\p{L}*+", 0),
        regexp_extract(span["after"], r"\p{L}++", 0),
    ]
    features = [struct(span["kind"], value) for value in (shape, *map(lower, words))]
    return struct(
        (array_position(_kind_names(), span["kind"]) - 1).cast("int").alias("kind"),
        span["start"].alias("start"),
        span["end"].alias("end"),
        span["is_base"].alias("is_base"),
        array(*(labeler(span) for labeler in LABELERS)).alias("votes"),
        hash_features(span["kind"], *features).alias("features"),
    )


def find_candidate_spans(docs: DataFrame) -> DataFrame:
    """Materialize each row's ``doc_id`` and ``candidates``, including their votes and features."""
    candidates = transform(_extract_candidates(text_or_empty()), _featurize_span)
    return snapshot(docs.select("doc_id", candidates.alias("candidates"))).frame


def fit_span_classifier(
    candidates_df: DataFrame, examples_per_kind: int = 20_000
) -> Classifier:
    """Train the span classifier on about ``examples_per_kind`` candidates of each kind."""
    examples = candidates_df.select(inline("candidates"))
    return fit_classifier(
        examples, len(KINDS), list(LABELERS.values()), examples_per_kind
    )


def _drop_nested_spans(spans: Column) -> Column:
    """Drop non-base spans that are contained in an earlier span."""

    def filter_nested(running_max_end: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            return span["is_base"] | (
                span["end"] > nvl(get(running_max_end, i - 1), lit(0))
            )

        return F.filter(spans, should_keep)

    return bind(prefix_scan(spans["end"], greatest), filter_nested)


def classify_spans(
    candidates_df: DataFrame, classifier: Classifier, min_probability: float = 0.5
) -> DataFrame:
    """Score and filter ``candidates`` to produce ``spans``; see :func:`find_personal_data`."""

    def score_span(span: Column) -> Column:
        probability = classifier.probability(
            span["kind"], span["votes"], span["features"]
        )
        return struct(
            _kind_names()[span["kind"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
            span["is_base"].alias("is_base"),
            probability.alias("probability"),
        )

    def sort_key(span: Column) -> Column:
        return struct(
            span["start"], -span["end"], ~span["is_base"], -span["probability"]
        )

    accepted = F.filter(
        transform("candidates", score_span),
        lambda span: span["is_base"] | (span["probability"] > min_probability),
    )
    spans = bind(sort_array_by(accepted, sort_key), _drop_nested_spans)
    return candidates_df.select("doc_id", spans.alias("spans"))


def find_personal_data(docs: DataFrame, min_probability: float = 0.5) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, using a classifier trained on ``docs``.

    Each span has a ``kind``, ``start`` and exclusive ``end`` offsets in code points, ``is_base``
    and a ``probability``. Base spans (valid emails, IP addresses, card numbers and international
    phone numbers) are always kept. Other spans must score above ``min_probability`` and must not be
    nested in another span. Spans are sorted by start offset; null or empty text yields no spans.

    Long texts are not truncated. Rows with null or duplicate ids are preserved, extra columns are
    ignored, and empty input produces an empty result.
    """
    candidates_df = find_candidate_spans(docs)
    return classify_spans(
        candidates_df, fit_span_classifier(candidates_df), min_probability
    )
