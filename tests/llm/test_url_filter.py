"""Tests for URL rule edge cases, and for Markov models against a reference and held-out labels."""

import math
import random
import re
from collections import Counter, defaultdict
from functools import cache

from pyspark.sql.functions import lit
from pytest import approx, mark

from linkloom.llm import queries
from linkloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    MarkovModelPair,
    UrlModel,
    UrlRule,
    apply_rules,
    classify_urls,
)
from linkloom.sources.tables import create_literal_table
from tests.llm.support import sort_rows, random_words, read_table_rows
from tests.support import as_dict

# Synthetic URLs with their expected host, path and matching rule.
URL_CASES = [
    ("https://a.example.org/es/1?x=/#y", "a.example.org", "/es/1", "example.org/es/"),
    ("HTTP://EXAMPLE.Org/en/12#top", "example.org", "/en/12", "example.org/en/1"),
    ("http://example.org/EN/1", "example.org", "/EN/1", "org/"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/"),
    ("http://example.org", "example.org", "", None),
    ("http://example.org?/es/", "example.org", "", None),
    ("http://example.org:80/es/", "example.org:80", "/es/", None),
    ("x://É.com/de/a://b\n😀", "É.com", "/de/a://b\n😀", "com/de/"),
    ("://com/fr/", "com", "/fr/", "com/fr/"),
    ("http://a.net/" + "x" * 200_000, "a.net", "/" + "x" * 200_000, None),
    ("example.org/es/", "", "", None),
    ("", "", "", None),
    (None, "", "", None),
]


def pages(spark, urls):
    df = create_literal_table(
        spark, list(enumerate(urls)), "page_id BIGINT, url STRING"
    )
    return df.withColumns(
        dict.fromkeys(["host", "rule", "verdict", "score"], lit("extra"))
    )


def reference_log_likelihood(examples, text, order):
    return plain_model(tuple(examples), order)(text)


@cache
def plain_model(examples, order):
    def extract_ngrams(address):
        padded = "\x02" * order + address + "\x03"
        return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]

    counts_by_context = defaultdict(Counter)
    for context, character in (
        ngram for example in examples for ngram in extract_ngrams(example)
    ):
        for start in range(order + 1):
            counts_by_context[context[start:]][character] += 1

    def probability(context, character):
        backoff_prob = probability(context[1:], character) if context else 1 / 256
        counts = counts_by_context[context]
        if not counts:
            return backoff_prob
        return (counts[character] + len(counts) * backoff_prob) / (
            counts.total() + len(counts)
        )

    return lambda text: sum(
        math.log(probability(*ngram)) for ngram in extract_ngrams(text)
    )


def test_longest_matching_rule_applies_and_every_row_is_classified(spark):
    pages_df = pages(spark, [case[0] for case in URL_CASES])
    with_null_ids_df = pages_df.union(pages_df.withColumn("page_id", lit(None)))
    classified = classify_urls(with_null_ids_df, queries.URL_RULES).collect()

    assert sort_rows(row[1:4] for row in classified) == sort_rows(
        case[1:] for case in URL_CASES * 2
    )
    verdict_by_rule = {str(rule): rule.verdict for rule in queries.URL_RULES}
    for row in classified:
        model_verdict = ALLOW if row.allow_probability >= 0.5 else BLOCK
        assert row.verdict == verdict_by_rule.get(row.rule, model_verdict)


def test_scores_match_witten_bell_reference(spark):
    allowed = ["abab/é", "abc😀", "b"]
    blocked = ["xyz/ab", "zzzz"]
    rows = [(address, address in allowed) for address in allowed + blocked]
    training_df = create_literal_table(spark, rows, "address STRING, accepted BOOLEAN")
    models = MarkovModelPair.count(training_df, order=3, max_grams=999)
    texts = ["", "abab", "zz/é😀", "unseen"]
    df = create_literal_table(spark, [(text,) for text in texts], "address STRING")

    assert as_dict(df.withColumn("score", models.score(df.address))) == approx(
        {
            text: (
                reference_log_likelihood(allowed, text, 3)
                - reference_log_likelihood(blocked, text, 3)
            )
            / (len(text) + 1)
            for text in texts
        }
    )


def test_size_limited_model_keeps_most_frequent_contexts(spark):
    rows = [(f"same{word}", True) for word in random_words(0, 200)]
    training_df = create_literal_table(spark, rows, "address STRING, accepted BOOLEAN")
    tables = MarkovModelPair.count(training_df, order=3, max_grams=250).tables.value
    direct_keys, escape_keys = (set(table["key"].to_pylist()) for table in tables[:2])

    assert "same" in direct_keys and len(direct_keys) <= 250
    assert all(context[1:] in escape_keys for context in escape_keys)


@mark.parametrize("max_grams", [0, 250])
def test_scores_include_non_broadcast_contexts(spark, as_if_large, max_grams):
    # Synthetic addresses in which most contexts occur only once.
    allowed = [f"{word}.org/é😀/{n}" for n, word in enumerate(random_words(0, 30))]
    blocked = [
        f"{word}.com/é/{n}"
        for n, word in enumerate(random_words(0, 5) + random_words(1, 20))
    ]
    rows = [
        (address, "", ALLOW if address in allowed else BLOCK)
        for address in allowed + blocked
    ]
    training_df = create_literal_table(
        spark, rows, "host STRING, path STRING, verdict STRING"
    )
    texts = [
        *allowed[:6],
        *blocked[:6],
        allowed[0],
        "",
        "unseen.net/1",
        allowed[1] * 300,
    ]
    pages_df = pages(spark, [f"http://{text}" for text in texts])
    model = UrlModel.fit(training_df, max_grams=max_grams)
    baseline_model = UrlModel.fit(training_df)

    expected = [
        (
            reference_log_likelihood(allowed, text, 6)
            - reference_log_likelihood(blocked, text, 6)
        )
        / (len(text) + 1)
        for text in texts
    ]
    classified = sorted(classify_urls(pages_df, [], model).collect())
    assert [row.score for row in classified] == approx(expected, abs=1e-10)
    assert (model.slope, model.intercept) == approx(
        (baseline_model.slope, baseline_model.intercept)
    )


def test_model_generalizes_to_urls_without_a_matching_rule(spark):
    rng = random.Random(0)
    topics = {
        ALLOW: "news library garden science".split(),
        BLOCK: "casino pills bets win".split(),
    }
    sites = [
        (verdict, f"{rng.choice(topics[verdict])}-{suffix}.example.com")
        for suffix, verdict in zip(random_words(0, 900), [ALLOW, ALLOW, BLOCK] * 300)
    ]
    training_urls = [f"http://{host}/{n}" for n, (_, host) in enumerate(sites[:700])]
    held_out_urls = [f"http://{host}/" for _, host in sites[700:]]
    rules = [UrlRule(verdict, host) for verdict, host in sites[:700]]
    classified = (
        classify_urls(pages(spark, training_urls + held_out_urls), rules)
        .filter("rule IS NULL")
        .collect()
    )

    assert len(classified) == 200
    assert sum(row.verdict == sites[row.page_id][0] for row in classified) >= 196
    assert sum(row.allow_probability for row in classified) / 200 == approx(
        2 / 3, abs=0.05
    )


def test_allows_all_urls_without_training_examples(spark):
    assert classify_urls(pages(spark, []), queries.URL_RULES).collect() == []
    [row] = classify_urls(pages(spark, ["http://a.net/"]), []).collect()
    assert (row.verdict, row.allow_probability) == (ALLOW, 0.5)


def test_first_rule_takes_precedence_when_lengths_tie(spark):
    rules = [UrlRule(BLOCK, "a.org", "/"), UrlRule(ALLOW, "org", "/ab")]
    pages_df = pages(spark, ["http://a.org/abc"])
    assert apply_rules(pages_df, rules).first().verdict == BLOCK
    assert apply_rules(pages_df, rules[::-1]).first().verdict == ALLOW


# The query's rules, longest first.
REFERENCE_RULES = {
    ("example.org", "/en/1"): "block",
    ("example.org", "/es/"): "block",
    ("com", "/fr/"): "allow",
    ("com", "/de/"): "block",
    ("org", "/"): "allow",
}


def reference_rule_match(url):
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    for (domain, path_prefix), verdict in REFERENCE_RULES.items():
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix):
            return host, path, domain + path_prefix, verdict
    return host, path, None, None


def test_url_verdicts_query_matches_reference_on_sample(spark, sample):
    rule_matches = {
        n: reference_rule_match(url)
        for n, url in read_table_rows(sample, "pages", "page_id", "url")
    }
    allow_model, block_model = (
        plain_model(
            frozenset(
                h + p for h, p, _, verdict in rule_matches.values() if verdict == label
            ),
            6,
        )
        for label in ("allow", "block")
    )
    classified = sorted(
        sample.run(queries.url_verdicts).collect(), key=lambda row: row.score
    )

    assert sorted(row.page_id for row in classified) == sorted(rule_matches)
    assert classified == sorted(classified, key=lambda row: row.allow_probability)
    assert classified[0].allow_probability < 0.5 < classified[-1].allow_probability
    for row in classified:
        host, path, rule, verdict = rule_matches[row.page_id]
        model_verdict = "allow" if row.allow_probability >= 0.5 else "block"
        assert row[1:5] == (host, path, rule, verdict or model_verdict)
        log_likelihood_ratio = allow_model(host + path) - block_model(host + path)
        assert row.score == approx(log_likelihood_ratio / (len(host + path) + 1))
