"""Jobs that convert between graph text files and tables.

The readers skip whitespace-only lines. Malformed lines are reported, are written unchanged to the
``quarantine`` directory if one is given, and fail the job in ``strict`` mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators.crawl import build_backlink_lines
from linkloom.operators.records import sum_columns
from linkloom.sources.adjacency_lists import (
    adjacency_lists_to_edges,
    find_malformed_adjacency_lines,
    parse_adjacency_lists,
)
from linkloom.sources.edge_lists import find_malformed_edge_lines, parse_edge_list
from linkloom.sources.files import require_paths_absent, write_table
from linkloom.sources.quarantine import quarantine_lines
from linkloom.sources.scratch import snapshot
from linkloom.sources.text import TextFiles, write_lines


def read_links(
    spark: SparkSession,
    source: TextFiles,
    quarantine: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate adjacency lists, and return one edge of weight 1 per listed link."""
    lines = source.read(spark)
    quarantine_lines(find_malformed_adjacency_lines(lines), quarantine, strict)
    return adjacency_lists_to_edges(parse_adjacency_lists(lines))


def read_edges(
    spark: SparkSession,
    source: TextFiles,
    quarantine: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate an edge list, and return one edge per line."""
    lines = source.read(spark)
    quarantine_lines(find_malformed_edge_lines(lines), quarantine, strict)
    return parse_edge_list(lines)


def load_adjacency_lists(
    spark: SparkSession,
    source: TextFiles,
    output: str,
    quarantine: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write and return a table with the number of ``links`` per ``src`` and ``dst`` pair."""
    require_paths_absent(spark, output, quarantine)
    link_counts = sum_columns(
        read_links(spark, source, quarantine, strict), "src", "dst"
    )
    return write_table(link_counts.withColumnRenamed("weight", "links"), output)


def load_edge_list(
    spark: SparkSession,
    source: TextFiles,
    output: str,
    quarantine: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write and return a table of ``src``, ``dst`` and ``weight``, one row per valid line."""
    require_paths_absent(spark, output, quarantine)
    return write_table(read_edges(spark, source, quarantine, strict), output)


def export_backlinks(
    links: DataFrame, output: str, sources_per_line: int = 1000
) -> DataFrame:
    """Write the reversed graph as adjacency lists, and return ``page``, ``piece`` and ``line``."""
    require_paths_absent(links.sparkSession, output)
    lines = snapshot(build_backlink_lines(links, sources_per_line)).frame
    write_lines(lines, output)
    return lines
