"""Tests for joins and ranking on skewed data, where one key holds a third of the rows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nullif, row_number, spark_partition_id

from linkloom.operators.graph.iteration import cached_arcs
from linkloom.operators.joins import (
    HotKeys,
    fits_broadcast,
    lookup_join,
    with_group_totals,
)
from linkloom.operators.ranking import top_per_group, with_position
from linkloom.operators.records import to_count_maps
from linkloom.operators.tweets import build_hashtag_links
from linkloom.sources.files import write_table
from linkloom.sources.scratch import snapshot
from linkloom.sources.tables import create_literal_table
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    session_settings,
)

NUM_ROWS = 3000


@pytest.fixture
def skewed(spark):
    return spark.range(NUM_ROWS, numPartitions=24).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id"
    )


def max_partition_size(df):
    return max(size for _, size in df.groupBy(spark_partition_id()).count().collect())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, as_if_large, skewed, how):
    df = skewed.withColumn("key", nullif("key", lit(7)))
    lookup = spark.range(0, NUM_ROWS, 2).selectExpr("id AS key", "-id AS value")
    joined = lookup_join(df, lookup, "key", how)

    assert "_shard" in get_physical_plan(joined)
    assert_same_rows(collect_rows(joined), collect_rows(df.join(lookup, "key", how)))


@pytest.mark.parametrize(
    "columns", [["key", "id"], ["key"]], ids=["distinct rows", "copies"]
)
def test_salting_spreads_hot_key_across_partitions(as_if_large, skewed, columns):
    df = skewed.select(columns)
    hot_keys = HotKeys.find(df, "key")

    assert max_partition_size(df.repartition(64, "key")) >= NUM_ROWS / 3
    assert (
        max_partition_size(hot_keys.scatter(df, "key").repartition(64, "key", "_shard"))
        < NUM_ROWS / 10
    )


def test_lookup_is_broadcast_only_within_threshold(spark, skewed):
    lookup = snapshot(skewed.selectExpr("id AS key")).frame
    assert fits_broadcast(lookup)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert "Broadcast" not in get_physical_plan(lookup_join(skewed, lookup, "key"))


@pytest.mark.parametrize(
    "value", ["repeat('x', 50000)", "array(struct(repeat('x', 50000)))"]
)
def test_small_files_of_wide_rows_are_not_broadcast(spark, skewed, tmp_path, value):
    wide_df = spark.range(100, numPartitions=1).selectExpr(
        "id AS key", f"{value} AS value"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        for lookup in (
            snapshot(wide_df).frame,
            write_table(wide_df, f"{tmp_path}/wide"),
        ):
            assert "Broadcast" in get_physical_plan(skewed.join(lookup, "key", "left"))
            assert "Broadcast" not in get_physical_plan(
                lookup_join(skewed, lookup, "key", "left")
            )


def test_group_totals_match_window_aggregate(as_if_large, skewed):
    expected = skewed.withColumn("total", F.sum("id").over(Window.partitionBy("key")))
    totals = with_group_totals(skewed, "key", F.sum("id").alias("total"))
    assert_same_rows(collect_rows(totals), collect_rows(expected))


@pytest.mark.parametrize(
    "arc_count", [NUM_ROWS, 10**8], ids=["usual partitions", "more partitions"]
)
def test_cached_hub_arcs_are_salted_and_not_reshuffled(
    spark, as_if_large, skewed, arc_count
):
    vertices = snapshot(spark.range(NUM_ROWS).toDF("src"))
    with cached_arcs(skewed.toDF("src", "dst"), arc_count, vertices) as cached:
        joined = cached.with_source(vertices.frame)
        plan_above_cache = get_physical_plan(joined).split("InMemoryTableScan")[0]

        assert max_partition_size(cached.arcs) < NUM_ROWS / 5
        assert "Exchange" not in plan_above_cache and "Sort " not in plan_above_cache
        assert joined.count() == NUM_ROWS
    assert not cached.arcs.is_cached


def test_top_per_group_applies_partial_limit_before_shuffle(skewed):
    plan_before_shuffle = get_physical_plan(
        top_per_group(skewed, ["key"], ["id"], 2)
    ).split("Exchange")[1]
    assert (
        "WindowGroupLimit" in plan_before_shuffle and "Partial" in plan_before_shuffle
    )


def test_top_per_group_above_window_group_limit_threshold(spark, skewed):
    with session_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "1"}
    ):
        top_rows = top_per_group(skewed, ["key"], ["id"], 2).filter("key < 2")
        assert sorted(collect_rows(top_rows)) == [(0, 0, 1), (0, 3, 2), (1, 1, 1)]


@pytest.mark.parametrize("group", [["key"], []], ids=["per key", "overall"])
def test_positions_are_contiguous_across_range_partitions(spark, skewed, group):
    position = row_number().over(Window.partitionBy(*group).orderBy("id")) - 1
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_rows = collect_rows(with_position(skewed, group, ["id"]))
    assert_same_rows(
        numbered_rows, collect_rows(skewed.withColumn("position", position))
    )


def test_to_count_maps_builds_one_map_for_high_cardinality_group(spark):
    entries = spark.range(100_001).selectExpr("7 AS user", "id AS key", "1 AS n")
    map_sizes = to_count_maps(entries, "user").selectExpr("user", "size(counts)")
    assert collect_rows(map_sizes) == [(7, 100_001)]


def test_large_hashtag_list_spreads_pairs_across_partitions(spark):
    rows = [(1, [f"tag{n}" for n in range(4000)])]
    pairs = build_hashtag_links(
        create_literal_table(spark, rows, "tweet_id BIGINT, hashtags ARRAY<STRING>")
    )
    assert max_partition_size(pairs) < 4000 * 3999 / 2 / 2


def test_large_hashtag_list_emits_each_pair_once(spark):
    tags = [f"tag{n}" for n in range(600)]
    tweets = create_literal_table(
        spark, [(1, tags), (2, tags)], "tweet_id BIGINT, hashtags ARRAY<STRING>"
    )
    summary = build_hashtag_links(tweets).selectExpr(
        "count(1)", "count(DISTINCT src, dst)", "bool_and(src < dst AND weight = 2)"
    )
    assert collect_rows(summary) == [(600 * 599 // 2, 600 * 599 // 2, True)]
