"""Queries over the raw feed in ``tweet_lines`` and the stored ``tweets``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from linkloom.jobs.tweets import (
    TweetArchive,
    query_tweets,
    infer_and_save_schema,
    ingest_feed,
)
from linkloom.operators.graph.louvain import detect_communities
from linkloom.operators.graph.pagerank import page_rank
from linkloom.operators.graph.traversal import find_roots
from linkloom.operators.joins import with_group_totals
from linkloom.operators.records import to_count_maps, merge_count_maps
from linkloom.operators.text import get_top_words
from linkloom.operators.tweets import (
    deduplicate_tweets,
    build_hashtag_count_maps,
    build_hashtag_links,
    build_mention_links,
    count_words_by_group,
)
from linkloom.sources.files import write_table
from linkloom.sources.replay import as_row_stream, as_text_files
from linkloom.sources.scratch import new_scratch_path, snapshot
from linkloom.sources.tables import load_table
from linkloom.streaming.tweets import HashtagWindows, TweetIngest


def _load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "tweet_lines")


def _load_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "tweets")


def tweet_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the tweet id of each feed line with SQL, or null if the line is not a tweet."""
    return query_tweets(
        spark, as_text_files(_load_feed(spark, data_dir)), "SELECT id FROM tweet"
    )


def tweet_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the feed's fields and types, and save the schema for later reads."""
    source = as_text_files(_load_feed(spark, data_dir))
    return infer_and_save_schema(spark, source, new_scratch_path(spark, "schema"))


def tweet_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the feed and write the latest record for each tweet, partitioned by day."""
    output_dir = new_scratch_path(spark, "ingest")
    ingested_df = ingest_feed(
        _load_feed(spark, data_dir), f"{output_dir}/tweets", f"{output_dir}/quarantine"
    )
    return ingested_df.drop("day")


def tweet_archive_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into a stored copy of the tweets and return each tweet with its origin."""
    archive = TweetArchive(spark, new_scratch_path(spark, "archive"))
    archive.add_tweets(_load_tweets(spark, data_dir))
    archive.merge_feed(_load_feed(spark, data_dir))
    archive.table.compact()
    return archive.read().select(
        "tweet_id", "user_id", "body", "retweet_count", "origin"
    )


def hashtag_counts_by_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hashtag counts by author, write them as maps and return the map entries."""
    tweet_counts_df = build_hashtag_count_maps(_load_tweets(spark, data_dir))
    entries_df = snapshot(
        merge_count_maps(tweet_counts_df, "user_id", "counts", "hashtag")
    ).frame
    write_table(
        to_count_maps(entries_df, "user_id", "hashtag"),
        new_scratch_path(spark, "hashtag-maps"),
    )
    return entries_df


def mention_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accounts by PageRank over the mention graph."""
    ranks_df = page_rank(
        build_mention_links(_load_tweets(spark, data_dir)), keep_all=True
    )
    return ranks_df.selectExpr(
        "vertex_id AS screen_name", "in_weight AS mentioned", "rank"
    )


def reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the thread root, depth and thread size for each tweet."""
    replies_df = deduplicate_tweets(_load_tweets(spark, data_dir), "reply_to_id").toDF(
        "node", "parent"
    )
    threads_df = find_roots(replies_df).toDF("tweet_id", "root_id", "depth")
    return with_group_totals(threads_df, "root_id", count("*").alias("thread_size"))


def hashtag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect topics as Louvain communities in the hashtag co-occurrence graph."""
    labels_df = detect_communities(build_hashtag_links(_load_tweets(spark, data_dir)))
    return labels_df.withColumnRenamed("vertex_id", "hashtag")


def community_top_words(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the most frequently tweeted words for each group in ``graph_vertices``."""
    groups_df = load_table(spark, data_dir, "graph_vertices")
    top_words_df = get_top_words(
        count_words_by_group(_load_tweets(spark, data_dir), groups_df),
        "group_id",
        limit,
    )
    return top_words_df.select("group_id", "place", "word", "n", "authors")


def stream_tweet_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed as a stream and return each tweet's first record and arrival delay."""
    job = TweetIngest(spark, new_scratch_path(spark, "ingest"))
    return job.backfill(as_row_stream(_load_feed(spark, data_dir)))


def stream_hashtag_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hashtags in the tweet stream over six-hour windows that slide every three hours."""
    job = HashtagWindows(spark, new_scratch_path(spark, "windows"))
    tweets_df = _load_tweets(spark, data_dir).select(
        "tweet_id", "created_at", "hashtags"
    )
    return job.backfill(as_row_stream(tweets_df))
