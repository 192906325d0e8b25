"""Registry of streaming jobs and their input formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.sources.streams import read_parquet_stream
from linkloom.sources.tables import SCHEMAS
from linkloom.sources.text import TextFiles
from linkloom.streaming.graph import Communities, DailyModularity, EdgeMerge, GroupSizes
from linkloom.streaming.job import StreamingJob
from linkloom.streaming.text import BlankLineMonitor, CsvIncrement, WordCounts
from linkloom.streaming.tweets import HashtagWindows, TweetIngest

# Job name -> (job class, standard table defining its Parquet input schema, or None for plain text).
STREAMING_JOBS: dict[str, tuple[type[StreamingJob], str | None]] = {
    "word-counts": (WordCounts, None),
    "blank-lines": (BlankLineMonitor, "text_lines"),
    "csv-increment": (CsvIncrement, "csv_lines"),
    "tweet-ingest": (TweetIngest, "tweet_lines"),
    "hashtag-windows": (HashtagWindows, "tweets"),
    "edge-merge": (EdgeMerge, "graph_edges"),
    "communities": (Communities, "graph_edges"),
    "daily-modularity": (DailyModularity, "graph_edges"),
    "group-sizes": (GroupSizes, "vertex_updates"),
}


def open_stream(
    spark: SparkSession,
    name: str,
    input_dir: str,
    state_dir: str,
    vertices_path: str | None = None,
    files_per_batch: int | None = None,
) -> tuple[StreamingJob, DataFrame]:
    """Return the named job, with state in ``state_dir``, and its file stream from ``input_dir``.

    Args:
        vertices_path: Path to a table of ``vertex_id`` and ``group_id``, for jobs that need one.
    """
    job_class, table_name = STREAMING_JOBS[name]
    if table_name is None:
        stream_df = TextFiles(input_dir).read_stream(spark, files_per_batch)
    else:
        stream_df = read_parquet_stream(
            spark, input_dir, SCHEMAS[table_name], files_per_batch
        )
    if job_class not in (DailyModularity, GroupSizes):
        return job_class(spark, state_dir), stream_df
    if vertices_path is None:
        raise FileNotFoundError(f"the job {name} needs a table of vertices")
    return job_class(spark, state_dir, spark.read.parquet(vertices_path)), stream_df
