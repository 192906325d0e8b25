"""Validate, summarise and increment integer CSV lines stored in a ``line`` column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_if,
    explode,
    forall,
    get,
    isnotnull,
    isnull,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from linkloom.functions.csv import (
    BYTE_ORDER_MARK,
    parse_integer_cells,
    is_integer_line,
    format_quoted_line,
)
from linkloom.functions.numbers import INT_MAX, integer_mean

STATUSES = GOOD, BLANK, MALFORMED, OUT_OF_RANGE = (
    "good",
    "blank",
    "malformed",
    "out_of_range",
)


def _with_cells(lines: DataFrame) -> DataFrame:
    cells = when(is_integer_line("line"), parse_integer_cells("line"))
    # The generator blocks predicate pushdown, so downstream filters do not repeat the parsing.
    return lines.withColumn("cells", explode(array(cells)))


def parse_records(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse each line into a ``record`` struct with the given field names.

    The record is null unless the line consists of at most ``len(columns)`` 32-bit integers.
    """
    is_valid = forall("cells", isnotnull) & (size("cells") <= len(columns))
    record = struct(
        *(get("cells", index).alias(name) for index, name in enumerate(columns))
    )
    return _with_cells(lines).select(
        *lines.columns, when(is_valid, record).alias("record")
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``cells`` and ``status``. A line is good if every cell plus one fits in 32 bits."""
    # If a cell was too large to parse, array_contains returns null, so the line is not marked good.
    can_increment = ~array_contains("cells", INT_MAX)
    status = (
        when(col("line").isin("", BYTE_ORDER_MARK), BLANK)
        .when(isnull("cells"), MALFORMED)
        .when(can_increment, GOOD)
        .otherwise(OUT_OF_RANGE)
    )
    return _with_cells(lines).withColumn("status", status)


def increment_lines(lines: DataFrame) -> DataFrame:
    """Add ``accepted`` and, for accepted lines, an ``output`` line of quoted, incremented cells."""
    is_accepted = col("status") == GOOD
    output = format_quoted_line(transform("cells", lambda cell: cell + 1))
    return classify_lines(lines).select(
        *lines.columns,
        is_accepted.alias("accepted"),
        when(is_accepted, output).alias("output"),
    )


def build_validation_report(lines: DataFrame, group_col: str) -> DataFrame:
    """Count each group's lines by status, and find the smallest invalid ``line_id``."""
    status = col("status")
    return (
        classify_lines(lines)
        .groupBy(group_col)
        .agg(
            *(count_if(status == name).alias(name) for name in STATUSES),
            F.min(when(status != GOOD, col("line_id"))).alias("first_bad_line_id"),
        )
    )


def summarise_columns(lines: DataFrame, group_col: str) -> DataFrame:
    """Compute each column's count, min, max and truncated mean over lines of 32-bit integers."""
    return (
        _with_cells(lines)
        .filter(forall("cells", isnotnull))
        .select(group_col, posexplode("cells").alias("column_no", "value"))
        .groupBy(group_col, "column_no")
        .agg(
            count("value").alias("n"),
            F.min("value").alias("smallest"),
            F.max("value").alias("largest"),
            integer_mean("value").alias("mean"),
        )
    )
