"""Jobs for the raw tweet feed: SQL queries, schema inference, ingestion and upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from linkloom.operators.ranking import latest_per_key
from linkloom.operators.sql import run_query
from linkloom.operators.tweets import (
    filter_accepted_tweets,
    parse_feed,
    filter_rejected_lines,
)
from linkloom.sources import json_lines
from linkloom.sources.files import require_paths_absent, write_table
from linkloom.sources.merged_table import MergedTable
from linkloom.sources.quarantine import quarantine_lines
from linkloom.sources.scratch import snapshot
from linkloom.sources.tables import SCHEMAS, create_literal_table
from linkloom.sources.text import TextFiles

_TWEET_KEY_SCHEMA = StructType().add("id", "long")


def query_tweets(
    spark: SparkSession, source: TextFiles, query: str, schema: StructType | None = None
) -> DataFrame:
    """Run a SQL query against the ``tweet`` view, inferring its schema unless one is given."""
    return run_query(
        query,
        "tweet",
        json_lines.parse_records(source.read(spark), _TWEET_KEY_SCHEMA, schema),
    )


def infer_and_save_schema(
    spark: SparkSession, source: TextFiles, output_path: str
) -> DataFrame:
    """Infer and save a JSON Lines schema, returning each leaf field's ``path`` and ``data_type``."""
    require_paths_absent(spark, output_path)
    lines = source.read(spark)
    schema, has_long_numbers = json_lines.infer_schema_and_detect_long_numbers(lines)
    json_lines.save_schema(spark, schema, output_path)
    leaf_fields = list(
        json_lines.iter_leaf_paths(
            json_lines.infer_literal_types(lines, schema, has_long_numbers)
        )
    )
    return create_literal_table(spark, leaf_fields, "path STRING, data_type STRING")


def _get_latest_tweets(feed: DataFrame) -> DataFrame:
    return latest_per_key(filter_accepted_tweets(feed), "tweet_id", "line_id").drop(
        "line_id"
    )


def ingest_feed(
    lines: DataFrame, output_path: str, quarantine_path: str | None = None
) -> DataFrame:
    """Write and return the latest record for each tweet, partitioned by creation ``day``.

    Args:
        lines: Raw feed with ``line_id``, which increases in delivery order, and ``line``.
    """
    require_paths_absent(lines.sparkSession, output_path, quarantine_path)
    feed = snapshot(parse_feed(lines.select("line_id", "line")))
    quarantine_lines(filter_rejected_lines(feed.frame), quarantine_path)
    tweets_df = _get_latest_tweets(feed.frame).selectExpr(
        "*", "CAST(created_at AS DATE) AS day"
    )
    # Rebalance to write few files per partition while still splitting skewed days across tasks.
    written_df = write_table(
        tweets_df.hint("rebalance", "day"), output_path, partition_by="day"
    )
    feed.discard()
    return written_df


def _merge_versions(tweets: DataFrame) -> DataFrame:
    """Keep the first stored version of each tweet, with its latest non-null retweet count."""
    immutable_fields = (
        "struct(created_at, user_id, author, body, reply_to_id, hashtags, mentions)"
    )
    return (
        tweets.groupBy("tweet_id")
        .agg(
            expr(f"min_by({immutable_fields}, stored_in) AS first"),
            expr("max_by(retweet_count, counted_in) AS retweet_count"),
            expr("min(stored_in) AS stored_in"),
            expr("max(counted_in) AS counted_in"),
            expr("IF(min(origin) = max(origin), min(origin), 'both') AS origin"),
        )
        .select(
            "tweet_id", "first.*", "retweet_count", "stored_in", "counted_in", "origin"
        )
    )


class TweetArchive:
    """A persistent table with one row per tweet, into which feeds are upserted.

    ``origin`` records whether a tweet came from the ``archive``, a ``feed`` or ``both``.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{SCHEMAS['tweets']}, origin STRING, stored_in INT, counted_in INT"
        self.table = MergedTable(spark, path, schema, _merge_versions)

    def start_from(self, tweets: DataFrame) -> None:
        """Initialize the archive with typed tweets. No-op if it already contains a batch."""
        self.table.start_from(self._stamped(tweets, "archive", batch_id=0))

    def add_tweets(self, tweets: DataFrame) -> None:
        """Upsert typed tweets, such as those from an earlier archive."""
        self._merge(tweets, "archive")

    def merge_feed(self, lines: DataFrame) -> None:
        """Insert the feed's new tweets and update the retweet counts of existing ones."""
        latest_df = _get_latest_tweets(parse_feed(lines.select("line_id", "line")))
        self._merge(
            latest_df.selectExpr(
                "*",
                "struct(screen_name, lang, CAST(NULL AS BIGINT) AS followers_count,"
                " CAST(NULL AS BOOLEAN) AS is_verified) AS author",
                "CAST(NULL AS ARRAY<STRING>) AS hashtags",
                "CAST(NULL AS ARRAY<STRING>) AS mentions",
            ),
            "feed",
        )

    def read(self) -> DataFrame:
        """Return the stored tweets."""
        return self.table.read().drop("stored_in", "counted_in")

    def _merge(self, tweets: DataFrame, origin: str) -> None:
        batch_id = self.table.next_batch_id()
        self.table.merge(self._stamped(tweets, origin, batch_id), batch_id)

    @staticmethod
    def _stamped(tweets: DataFrame, origin: str, batch_id: int) -> DataFrame:
        return tweets.selectExpr(
            "*",
            f"'{origin}' AS origin",
            f"{batch_id} AS stored_in",
            f"nvl2(retweet_count, {batch_id}, NULL) AS counted_in",
        )
