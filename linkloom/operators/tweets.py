"""Operators over the raw tweet feed and stored tweets, whose repeated rows are exact duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr
from pyspark.sql.types import StructType

from linkloom.functions.json import parse_json_object, cast_fields
from linkloom.functions.times import parse_feed_time
from linkloom.operators.joins import lookup_join, get_shuffle_partitions
from linkloom.operators.text import count_words

# The feed fields to read; all others are skipped without being parsed.
FEED_SCHEMA = (
    StructType()
    .add("id", "long")
    .add("createdAt", "string")
    .add("text", "string")
    .add("inReplyToStatusId", "long")
    .add("retweetCount", "long")
    .add(
        "user",
        StructType()
        .add("id", "long")
        .add("screenName", "string")
        .add("lang", "string"),
    )
)

# Sentinel that the feed uses for a tweet that is not a reply.
_NO_REPLY_ID = -1

# Longer hashtag lists are split into blocks to spread one tweet's pairs across many tasks.
_TAGS_PER_BLOCK = 256


def parse_feed(lines: DataFrame) -> DataFrame:
    """Flatten feed lines into typed columns, keeping the other columns of ``lines``.

    A line is accepted if it is one complete JSON object with a 64-bit integer id; a missing or
    wrongly typed field is null. Any other line has a null ``tweet_id`` and is kept in ``rejected``.
    """
    # Predicates are not pushed down through a generator, so filters cannot repeat the parsing.
    parsed = lines.withColumn(
        "parsed", explode(array(parse_json_object("line", FEED_SCHEMA)))
    )
    return parsed.withColumn("tweet", cast_fields(col("parsed"), FEED_SCHEMA)).select(
        *(name for name in lines.columns if name != "line"),
        expr("tweet.id AS tweet_id"),
        parse_feed_time("tweet.createdAt").alias("created_at"),
        expr("tweet.user.id AS user_id"),
        expr("tweet.user.screenName AS screen_name"),
        expr("tweet.user.lang AS lang"),
        expr("tweet.text AS body"),
        expr(f"nullif(tweet.inReplyToStatusId, {_NO_REPLY_ID}) AS reply_to_id"),
        expr("tweet.retweetCount AS retweet_count"),
        expr("IF(tweet.id IS NULL, line, NULL) AS rejected"),
    )


def filter_accepted_tweets(feed: DataFrame) -> DataFrame:
    """Return the accepted rows of a parsed feed, including duplicate tweets."""
    return feed.filter("tweet_id IS NOT NULL").drop("rejected")


def filter_rejected_lines(feed: DataFrame) -> DataFrame:
    """Return the non-empty rejected lines of a parsed feed."""
    return feed.filter("rejected != ''").selectExpr("line_id", "rejected AS line")


def deduplicate_tweets(tweets: DataFrame, *columns: str) -> DataFrame:
    """Select ``tweet_id`` and ``columns`` and drop duplicates. Only those columns are shuffled."""
    return tweets.select("tweet_id", *columns).distinct()


def build_mention_links(tweets: DataFrame) -> DataFrame:
    """Build an edge from the author of each tweet to each account that it mentions."""
    tweets_with_mentions = tweets.filter(
        "author.screen_name IS NOT NULL AND size(mentions) > 0"
    )
    return deduplicate_tweets(
        tweets_with_mentions, "author.screen_name", "mentions"
    ).selectExpr(
        "screen_name AS src", "explode(array_compact(mentions)) AS dst", "1L AS weight"
    )


def build_hashtag_count_maps(tweets: DataFrame) -> DataFrame:
    """Build a hashtag frequency map ``counts`` for each tweet with an author and hashtags."""
    tweets_with_hashtags = tweets.filter("user_id IS NOT NULL AND size(hashtags) > 0")
    # Run-length encode the sorted tags: each count is the distance between consecutive run ends.
    run_ends = (
        "filter(sequence(1, size(tags)), n -> NOT get(tags, n - 1) <=> get(tags, n))"
    )
    entries = "transform(ends, (n, run) -> struct(tags[n - 1], n - nvl(get(ends, run - 1), 0)))"
    return (
        deduplicate_tweets(tweets_with_hashtags, "user_id", "hashtags")
        .selectExpr("user_id", "sort_array(array_compact(hashtags)) AS tags")
        .selectExpr("*", f"{run_ends} AS ends")
        .selectExpr("user_id", f"map_from_entries({entries}) AS counts")
    )


def build_hashtag_links(tweets: DataFrame) -> DataFrame:
    """Build hashtag co-occurrence edges weighted by tweet count, without merging parallel edges.

    Each pair of hashtags within a tweet forms an edge. Tweets with the same tag set are counted
    first and expanded once, so a campaign that repeats one set costs no more than a single tweet.
    """
    tag_sets = (
        deduplicate_tweets(tweets.filter("size(hashtags) > 1"), "hashtags")
        .groupBy(expr("sort_array(array_distinct(array_compact(hashtags))) AS tags"))
        .agg(expr("count(1) AS weight"))
    )
    blocks = tag_sets.selectExpr(
        "*",
        f"explode(sequence(1, greatest(size(tags), 1), {_TAGS_PER_BLOCK})) AS start",
    ).selectExpr("weight", "slice(tags, start, size(tags)) AS tags")
    # Without an explicit partition count, AQE would coalesce these few small rows into one task.
    return (
        blocks.repartition(get_shuffle_partitions(tweets.sparkSession), "tags")
        .selectExpr(
            "*", f"posexplode(slice(tags, 1, {_TAGS_PER_BLOCK})) AS (place, src)"
        )
        .selectExpr(
            "src", "explode(slice(tags, place + 2, size(tags))) AS dst", "weight"
        )
    )


def count_words_by_group(tweets: DataFrame, groups: DataFrame) -> DataFrame:
    """Count the occurrences (``n``) and distinct ``authors`` of each word per ``group_id``."""
    members = groups.filter("group_id IS NOT NULL").selectExpr(
        "vertex_id AS user_id", "group_id"
    )
    member_tweets = lookup_join(
        deduplicate_tweets(tweets, "user_id", "body"),
        members,
        "user_id",
        keys_from=tweets,
    )
    return (
        count_words(member_tweets, ["group_id", "user_id"], "body")
        .groupBy("group_id", "word")
        .agg(expr("sum(n) AS n"), expr("count(1) AS authors"))
    )
