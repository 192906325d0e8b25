"""Physical plan tests for scans, shuffle counts and JVM-only execution."""

import re

import pytest

from linkloom.operators.tweets import filter_accepted_tweets, parse_feed
from linkloom.plans import graph, groups, links, records, text
from linkloom.sources.tables import load_table
from tests.support import get_physical_plan

EXPECTED_SHUFFLES = {
    records.square_values: 0,
    records.people_to_json: 0,
    records.people_age_in_two_years: 0,
    graph.edge_triplets: 0,
    records.integer_mean: 1,
    records.sum_by_key: 1,
    records.csv_validation_report: 1,
    text.approx_vocabulary_size: 1,
    graph.weighted_degrees: 1,
    graph.merge_parallel_edges: 1,
    graph.neighbour_age_mean: 1,
    groups.neighbour_community_weights: 1,
    text.text_file_profile: 2,
    text.top_words_per_file: 2,
    links.link_audit: 2,
    groups.partition_modularity: 2,
}


@pytest.mark.parametrize("query", EXPECTED_SHUFFLES, ids=lambda query: query.__name__)
def test_query_runs_in_jvm_within_shuffle_limit(sample, query):
    plan = get_physical_plan(sample.run(query))

    assert not re.search("EvalPython|InPandas|InArrow|Cartesian|NestedLoop", plan)
    assert len(re.findall(r"\bExchange ", plan)) <= EXPECTED_SHUFFLES[query]


def test_edge_scan_uses_predicate_pushdown_and_column_pruning(sample):
    plan = get_physical_plan(sample.run(graph.merge_parallel_edges))

    assert "GreaterThan(weight,0)" in plan
    assert "ReadSchema: struct<src:bigint,dst:bigint,weight:bigint>" in plan


def test_feed_line_is_validated_once_and_parsed_once(spark, sample):
    tweets_df = filter_accepted_tweets(
        parse_feed(load_table(spark, sample.folder, "tweet_lines"))
    )
    from_json_calls = re.findall(
        r"from_json\((ArrayType|StructField)", get_physical_plan(tweets_df)
    )
    assert from_json_calls == ["ArrayType", "StructField"]
