"""Streaming jobs over tweets that handle late and duplicate deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import window

from linkloom.functions.times import seconds_between
from linkloom.operators.ranking import earliest_per_key
from linkloom.operators.records import sum_columns
from linkloom.operators.tweets import (
    filter_accepted_tweets,
    parse_feed,
    filter_rejected_lines,
)
from linkloom.sources.scratch import snapshot
from linkloom.streaming.job import StreamingJob


class TweetIngest(StreamingJob):
    """Deduplicates the raw feed, keeping each tweet's first delivery and its arrival delay."""

    def __init__(self, spark: SparkSession, state_dir: str):
        super().__init__(spark, state_dir)
        self.tweets = self._table(
            "tweets",
            "tweet_id BIGINT, line_id BIGINT, user_id BIGINT, created_at TIMESTAMP_NTZ, "
            "delay_seconds BIGINT",
            lambda df: earliest_per_key(df, "tweet_id", "line_id"),
        )
        self.quarantine = self._table("quarantine", "line_id BIGINT, line STRING")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        delay = seconds_between("created_at", "received_at").alias("delay_seconds")
        parsed_df = parse_feed(batch_df).select(
            "tweet_id", "line_id", "user_id", "created_at", delay, "rejected"
        )
        feed = snapshot(parsed_df)
        self.tweets.merge(filter_accepted_tweets(feed.frame), batch_id)
        self.quarantine.merge(filter_rejected_lines(feed.frame), batch_id)

    def result(self) -> DataFrame:
        return self.tweets.read()


class HashtagWindows(StreamingJob):
    """Counts distinct tweets per hashtag in sliding event-time windows over ``created_at``.

    Tweets are deduplicated against a stored table of IDs, pruned to the days in each batch.
    Unlike streaming deduplication, this lets each task drop its local duplicates first, so a
    heavily duplicated tweet cannot cause partition skew.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        length: str = "6 hours",
        slide: str = "3 hours",
    ):
        super().__init__(spark, state_dir)
        self.length = length
        self.slide = slide
        self.seen = self._table(
            "seen",
            "day DATE, tweet_id BIGINT",
            DataFrame.distinct,
            section="unix_date(day)",
        )
        self.windows = self._table(
            "windows",
            "window_start TIMESTAMP_NTZ, hashtag STRING, n BIGINT",
            lambda df: sum_columns(df, "window_start", "hashtag"),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        tagged_df = batch_df.filter("created_at IS NOT NULL AND size(hashtags) > 0")
        tweets = snapshot(
            tagged_df.select("tweet_id", "created_at", "hashtags").distinct()
        )
        ids_df = tweets.frame.selectExpr("CAST(created_at AS DATE) AS day", "tweet_id")
        new_df = tweets.frame.join(
            self.seen.read(ids_df, before=batch_id), "tweet_id", "left_anti"
        )
        windowed_df = new_df.select(
            window("created_at", self.length, self.slide), "hashtags"
        ).selectExpr(
            "window.start AS window_start",
            "explode(array_distinct(array_compact(hashtags))) AS hashtag",
            "1L AS n",
        )
        self.windows.merge(windowed_df, batch_id)
        self.seen.merge(ids_df, batch_id)

    def result(self) -> DataFrame:
        return self.windows.read()
