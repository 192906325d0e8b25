"""Queries over ``text_lines``. Text is tokenized on ASCII whitespace with no normalisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.functions.text import first_path_segment
from linkloom.jobs.text import count_blank_lines, drop_blank_lines, write_word_counts
from linkloom.operators.graph.pagerank import page_rank
from linkloom.operators.sketches import find_frequent_words, estimate_vocabulary_size
from linkloom.operators.text import (
    count_words,
    get_top_words,
    profile_text,
    build_word_links,
)
from linkloom.sources.replay import as_row_stream, as_text_files, as_text_stream
from linkloom.sources.scratch import new_scratch_path
from linkloom.sources.tables import create_literal_table, load_table
from linkloom.streaming.text import BlankLineMonitor, WordCounts


def _load_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "text_lines")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each word in the text files and write the counts as ``(word,n)`` lines."""
    source = as_text_files(_load_text_lines(spark, data_dir))
    return write_word_counts(spark, source, new_scratch_path(spark, "word-counts"))


def blank_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total and empty lines in the text files."""
    return count_blank_lines(spark, as_text_files(_load_text_lines(spark, data_dir)))


def blank_line_side_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the text without empty lines and return the line counts collected in the same pass."""
    source = as_text_files(_load_text_lines(spark, data_dir))
    counts = drop_blank_lines(spark, source, new_scratch_path(spark, "filled-lines"))
    return create_literal_table(
        spark, [counts], "blank_lines BIGINT, written_lines BIGINT"
    )


def text_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each file's line, blank line and word counts, vocabulary size and words per line."""
    return profile_text(_load_text_lines(spark, data_dir), "file_name")


def top_words_per_file(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the most frequent words in each file."""
    counts = count_words(_load_text_lines(spark, data_dir), ["file_name"])
    return get_top_words(counts, "file_name", limit).select(
        "file_name", "place", "word", "n"
    )


def word_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank on the word graph, where each word links to the one that follows it."""
    ranks = page_rank(
        build_word_links(_load_text_lines(spark, data_dir)), keep_all=True
    )
    return ranks.selectExpr("vertex_id AS word", "rank")


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct word count per top-level folder using a fixed-size sketch."""
    lines = _load_text_lines(spark, data_dir).withColumn(
        "folder", first_path_segment("file_name")
    )
    return estimate_vocabulary_size(lines, "folder")


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words with a relative frequency of at least 0.1% using a fixed-size sketch."""
    return find_frequent_words(_load_text_lines(spark, data_dir), share=0.001)


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain word counts over a stream of text files and return the final counts."""
    job = WordCounts(spark, new_scratch_path(spark, "word-counts"))
    return job.backfill(as_text_stream(_load_text_lines(spark, data_dir)))


def stream_blank_line_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor each file's empty line ratio over a stream of lines and return the final ratios."""
    job = BlankLineMonitor(spark, new_scratch_path(spark, "blank-lines"))
    return job.backfill(as_row_stream(_load_text_lines(spark, data_dir)))
