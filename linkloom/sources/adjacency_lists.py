"""Adjacency lists: lines of the form ``source:target,target,...`` with names taken verbatim."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, concat, expr, lit, substring_index

from linkloom.functions.text import has_content, split_non_empty


def _is_adjacency_list() -> Column:
    return expr("instr(line, ':') > 1 AND substring_index(line, ':', 2) = line")


def parse_adjacency_lists(lines_df: DataFrame) -> DataFrame:
    """Parse ``line`` into ``page`` and its non-empty ``targets``, dropping invalid lines.

    A line is valid if it has exactly one colon, preceded by a non-empty source.
    """
    return (
        lines_df.filter(_is_adjacency_list())
        .withColumns(
            {
                "page": substring_index("line", ":", 1),
                "targets": split_non_empty(substring_index("line", ":", -1), ","),
            }
        )
        .drop("line")
    )


def find_malformed_adjacency_lines(lines_df: DataFrame) -> DataFrame:
    """Return the non-blank lines that are not valid adjacency lists."""
    return lines_df.filter(~_is_adjacency_list() & has_content("line"))


def adjacency_lists_to_edges(adjacency_df: DataFrame) -> DataFrame:
    """Explode adjacency lists into edges of weight 1, keeping duplicates and self-loops."""
    # For a plain explode Spark adds a filter on size, which would split every line twice.
    edges_df = adjacency_df.selectExpr(
        "page AS src", "explode_outer(targets) AS dst", "1L AS weight"
    )
    return edges_df.filter("dst IS NOT NULL")


def format_adjacency_line(page_col: str, targets: Column) -> Column:
    """Format a page and an array of targets as one line."""
    return concat(page_col, lit(":"), array_join(targets, ","))
