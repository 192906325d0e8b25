"""Test PII detection against reference regexes and held-out ground truth.

All names and numbers are synthetic.
"""

import random
import re
from hashlib import sha256

import numpy as np
from pytest import approx, mark

from linkloom.llm import queries
from linkloom.llm.personal_data import (
    classify_spans,
    find_personal_data,
    fit_span_classifier,
    find_candidate_spans,
)
from linkloom.llm.personal_data_labelers import FAMILY_NAMES, GIVEN_NAMES
from linkloom.llm.weak_supervision import LabelModel
from tests.llm.support import (
    EDGE_CASE_ROWS,
    sort_rows,
    documents,
    random_text_rows,
    random_words,
    read_table_rows,
)


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    luhn_sum = sum(
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(extract_digits(value)[::-1])
    )
    return 16 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}
PII_FRAGMENTS = [
    *"@@.. -+(_😀",
    "a@b.c",
    "+1 ",
    "4111 1111",
    "11111111",
    "1.2.",
    "0255",
    "256",
    "7",
]


def reference_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        if re.search("[0-9@]", text or "")
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def make_pii_sentences(seed, count):
    """Return rows with one candidate span each, and the (doc_id, value) pairs that are PII."""
    rng = random.Random(seed)
    rows = []
    ground_truth = set()
    for n, filler in enumerate(random_words(seed, count)):
        name = (
            f"{rng.choice(GIVEN_NAMES)} {rng.choice([*FAMILY_NAMES, filler])}".title()
        )
        area, group, serial = map(rng.randint, (201, 21, 1000), (600, 99, 9999))
        prefix, value, is_pii = rng.choice(
            [
                ("Dear", name, True),
                ("we met", name, True),
                ("please call", f"{area}-{group}5-{serial}", True),
                ("her ssn is", f"{area}-{group}-{serial}", True),
                ("he lives at", f"{group} {filler.title()} Street", True),
                ("write to", f"{filler} (at) example (dot) org", True),
                ("see order", f"1{group}-0{group}-{serial}", False),
                ("with serial", f"9{group}-00-{serial}", False),
                ("in the year", str(serial), False),
                ("version", f"1.2.{serial}.4", False),
                ("from the", f"{filler.title()} University", False),
                ("read about", f"{filler.title()} {filler[::-1].title()}", False),
            ]
        )
        rows.append((n, f"{filler} {prefix} {value} today."))
        ground_truth |= {(n, value)} if is_pii else set()
    return rows, ground_truth


def test_base_spans_match_reference_regexes(spark):
    rows = EDGE_CASE_ROWS + random_text_rows(PII_FRAGMENTS, 2000, 12)
    results = find_personal_data(documents(spark, rows)).collect()

    base_spans = [
        (row.doc_id, sorted(span[:3] for span in row.spans if span.is_base))
        for row in results
    ]
    assert sort_rows(base_spans) == sort_rows(
        (doc_id, sorted(reference_pii_spans(text))) for doc_id, text in rows
    )
    assert {span[0] for _, spans in base_spans for span in spans} == set(
        REFERENCE_PII_RULES
    )


def test_long_repetitive_inputs_do_not_overflow_or_take_quadratic_time(spark):
    texts = [
        "a" * 500_000 + " @ (at",
        "1 " * 200_000,
        "7" * 300_000,
        "a@b" + ".c" * 100_000,
    ]
    results = (
        find_personal_data(documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [span[:3] for row in results for span in row.spans] == [
        ("email", 0, 200_003)
    ]


def test_expectation_maximisation_recovers_reliabilities_per_kind_and_class():
    rng = np.random.RandomState(0)
    base_rates = np.array([0.3, 0.6])
    kinds = rng.randint(2, size=100_000)
    ground_truth = rng.uniform(size=len(kinds)) < base_rates[kinds]
    accuracies = rng.uniform(0.65, 0.97, (2, 2, 5))[kinds, ground_truth.astype(int)]
    accuracy_draws, coverage_draws = rng.uniform(size=(2, len(kinds), 5))
    votes = np.where((accuracy_draws < accuracies) == ground_truth[:, None], 1, -1) * (
        coverage_draws < 0.7
    )
    patterns, counts = np.unique(
        np.column_stack([kinds, votes]), axis=0, return_counts=True
    )
    model = LabelModel.fit(patterns[:, 0], patterns[:, 1:], counts, 2, trust=[0.8] * 5)

    assert model.base_rates == approx(base_rates, abs=0.02)
    for (kind, labeler, predicted_class), reliability in np.ndenumerate(
        model.reliabilities
    ):
        vote_mask = (kinds == kind) & (votes[:, labeler] == 2 * predicted_class - 1)
        assert reliability == approx(
            np.mean(ground_truth[vote_mask] == predicted_class), abs=0.02
        )


def detect_pii_values(spark, texts):
    results = find_personal_data(documents(spark, list(enumerate(texts)))).collect()
    return {texts[n][span.start : span.end] for n, spans in results for span in spans}


@mark.parametrize("cued", [6, 300])
def test_detects_unlisted_names_from_context_cues(spark, cued):
    words = [word.title() for word in random_words(3, 2000)]
    word_pairs = [f"{first} {second}" for first, second in zip(words[::2], words[1::2])]
    templates = [
        "Dear {},",
        "to Mr {} now",
        "and Dr. {} too",
        "We met {}.",
        "as {} said",
        "Hi {}",
    ]
    texts = [templates[n % 6].format(name) for n, name in enumerate(word_pairs[:cued])]
    texts += [f"{pair[:6].lower()} about {pair} here" for pair in word_pairs[cued:]]
    known_names = [
        f"{given} {family}".title() for given, family in zip(GIVEN_NAMES, FAMILY_NAMES)
    ]
    texts += [f"it is {name}" for name in known_names]

    assert detect_pii_values(spark, texts) == {*word_pairs[:cued], *known_names}


def test_card_formatted_numbers_require_valid_luhn_checksum(spark):
    rng = random.Random(4)
    numbers = [
        " ".join(str(rng.randint(4000, 4999)) for _ in range(4)) for _ in range(2000)
    ]
    valid_cards = list(filter(is_card, numbers))
    amex_card = "3700 000000 00002"
    texts = [
        f"paid with {number} today"
        for number in valid_cards + numbers[:40] + [amex_card]
    ]

    assert detect_pii_values(spark, texts) == {*valid_cards, amex_card}


def test_classifier_detects_held_out_spans_missed_by_base_patterns(spark):
    classifier = fit_span_classifier(
        find_candidate_spans(documents(spark, make_pii_sentences(1, 1500)[0]))
    )
    rows, ground_truth = make_pii_sentences(2, 500)
    results = classify_spans(
        find_candidate_spans(documents(spark, rows)), classifier
    ).collect()
    predicted = {
        (n, rows[n][1][span.start : span.end]) for n, spans in results for span in spans
    }

    assert len(predicted & ground_truth) >= 0.97 * len(ground_truth)
    assert len(predicted & ground_truth) >= 0.97 * len(predicted)


def test_empty_table_returns_no_spans(spark):
    assert find_personal_data(documents(spark, [])).collect() == []


def test_query_matches_reference_on_sample_without_false_positives(spark, sample):
    expected = []
    for doc_id, text in read_table_rows(sample, "documents", "doc_id", "text"):
        spans = reference_pii_spans(text)
        counts = [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PII_RULES
        ]
        formatted_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (
                doc_id,
                *counts,
                sha256(formatted_spans.encode()).hexdigest(),
                formatted_spans,
            )
        )

    assert sort_rows(sample.run(queries.personal_data_spans).collect()) == sort_rows(
        expected
    )
