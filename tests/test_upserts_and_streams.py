"""Tests for idempotent table upserts and stream recovery from a crash between any two writes."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from linkloom.jobs.memberships import MembershipTable
from linkloom.jobs.tweets import TweetArchive, ingest_feed
from linkloom.sources.merged_table import BUCKET_ROWS_KEY, MergedTable
from linkloom.sources.replay import as_row_stream
from linkloom.sources.tables import create_literal_table, load_table
from linkloom.streaming.text import BlankLineMonitor
from tests.awkward_tables import make_tweet_json
from tests.support import (
    assert_same_rows,
    collect_rows,
    session_settings,
    written_lines,
)


def make_lines_df(spark, *lines):
    return create_literal_table(
        spark, list(enumerate(lines)), "line_id BIGINT, line STRING"
    )


def test_ingest_partitions_by_day_and_quarantines_non_empty_malformed_lines(
    spark, tmp_path
):
    lines_df = make_lines_df(
        spark,
        make_tweet_json(1),
        make_tweet_json(2, createdAt="never"),
        "",
        " ",
        '{"id": 3',
    )
    ingested_df = ingest_feed(lines_df, f"{tmp_path}/tweets", f"{tmp_path}/bad")

    assert sorted(collect_rows(ingested_df.select("tweet_id"))) == [(1,), (2,)]
    partitions = sorted(path.name for path in (tmp_path / "tweets").glob("day=*"))
    assert partitions == ["day=2024-03-10", "day=__HIVE_DEFAULT_PARTITION__"]
    assert written_lines(tmp_path / "bad") == [" ", '{"id": 3']


def test_feed_upsert_updates_only_retweet_count(spark, tmp_path):
    archive = TweetArchive(spark, str(tmp_path))
    archive.merge_feed(
        make_lines_df(
            spark, make_tweet_json(1, text="first"), make_tweet_json(2, retweetCount=5)
        )
    )
    updates_df = make_lines_df(
        spark,
        make_tweet_json(1, text="new", retweetCount=9),
        make_tweet_json(2, retweetCount=None),
    )
    archive.merge_feed(updates_df)
    rows_before_replay = collect_rows(archive.read())
    archive.merge_feed(updates_df)
    archive.table.compact()

    assert_same_rows(collect_rows(archive.read()), rows_before_replay)
    assert sorted(
        collect_rows(archive.read().select("body", "retweet_count", "origin"))
    ) == [
        ("first", 9, "feed"),
        ("plain", 5, "feed"),
    ]


def test_membership_updates_are_idempotent(spark, awkward, tmp_path):
    def apply_updates():
        memberships = MembershipTable(spark, str(tmp_path))
        memberships.start_from(load_table(spark, awkward.folder, "graph_vertices"))
        return collect_rows(
            memberships.apply(load_table(spark, awkward.folder, "vertex_updates"))
        )

    first_run_rows = apply_updates()
    assert_same_rows(
        apply_updates(),
        [(vertex, group, "kept") for vertex, group, _ in first_run_rows],
    )


def run_with_crash_and_restart(make_job, replay, monkeypatch):
    """Crash the job right after the first table write of its second batch, then restart it."""
    original_merge = MergedTable.merge

    def merge_and_crash(table, *args):
        original_merge(table, *args)
        raise OSError("a crash made up for the test")

    batches, job = replay.deliver(), make_job()
    next(batches)
    job.catch_up(replay.stream)
    next(batches)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made up"
    ):
        patch.setattr(MergedTable, "merge", merge_and_crash)
        job.catch_up(replay.stream)
    restarted_job = make_job()
    restarted_job.catch_up(replay.stream)
    return restarted_job


def test_reports_blank_line_counts_per_batch(spark, tmp_path):
    rows = [("f", line) for line in ("", "a", "", "", "")]
    job = BlankLineMonitor(spark, str(tmp_path))
    job.backfill(
        as_row_stream(
            create_literal_table(spark, rows, "file_name STRING, line STRING"), 2
        )
    )

    assert sorted(collect_rows(job.batches.read())) == [(0, 3, 3), (1, 2, 1)]


@pytest.fixture
def small_buckets(spark):
    with session_settings(spark, {BUCKET_ROWS_KEY: "8"}):
        yield


def corrupt_other_sections(table, keys_df):
    """Corrupt the files in partitions not needed for the given keys, so that reading them fails."""
    parquet_files = list(Path(table.path).rglob("*.parquet"))
    partition_col = parquet_files[0].parent.name.split("=")[0]
    bucket_expr = (
        f"(xxhash64({table.bucket_by}) >>> 33) * {partition_col.split('_')[-1]} >> 31"
    )
    partition_expr = table.section or bucket_expr
    required_partitions = {
        f"{partition_col}={n}" for (n,) in keys_df.selectExpr(partition_expr).collect()
    }
    files_to_corrupt = [
        file for file in parquet_files if file.parent.name not in required_partitions
    ]
    for file in files_to_corrupt:
        file.write_text("garbage")
    assert files_to_corrupt
