"""Edge lists: lines of two 64-bit vertex ids and an optional positive weight."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat_ws, explode, when

from linkloom.functions.text import WHITE_SPACE, has_content, split_words

_INTEGER_PATTERN = r"[+-]?[0-9]++"
_EDGE_LINE_PATTERN = rf"\A{WHITE_SPACE}*+{_INTEGER_PATTERN}(?:{WHITE_SPACE}++{_INTEGER_PATTERN}){{1,2}}{WHITE_SPACE}*+\z"
_IS_VALID_EDGE = "coalesce(src IS NOT NULL AND dst IS NOT NULL AND weight > 0, false)"


def _parse_edge_fields(lines_df: DataFrame) -> DataFrame:
    tokens = when(col("line").rlike(_EDGE_LINE_PATTERN), split_words("line"))
    # The explode blocks predicate pushdown, so downstream filters do not tokenize the line again.
    return lines_df.select("line", explode(array(tokens)).alias("tokens")).selectExpr(
        "line",
        "try_cast(tokens[0] AS BIGINT) AS src",
        "try_cast(tokens[1] AS BIGINT) AS dst",
        "try_cast(coalesce(get(tokens, 2), '1') AS BIGINT) AS weight",
    )


def parse_edge_list(lines_df: DataFrame) -> DataFrame:
    """Parse each valid line into an edge, with a default weight of 1. Duplicates are kept."""
    return (
        _parse_edge_fields(lines_df)
        .filter(_IS_VALID_EDGE)
        .select("src", "dst", "weight")
    )


def find_malformed_edge_lines(lines_df: DataFrame) -> DataFrame:
    """Return the non-blank lines that are not valid edges, including comments and headers."""
    return (
        _parse_edge_fields(lines_df.filter(has_content("line")))
        .filter(f"NOT {_IS_VALID_EDGE}")
        .select("line")
    )


def format_edge_line() -> Column:
    """Format ``src``, ``dst`` and ``weight`` as a tab-separated ``line``."""
    return concat_ws("\t", "src", "dst", "weight").alias("line")
