"""Expressions over lines of headerless CSV whose cells are all integers.

Parsing whole lines supports variable column counts within a file while preserving the raw text of
malformed lines. Spark's CSV reader cannot do both at once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    ltrim,
    regexp_like,
    replace,
    split,
)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# The quantifiers are possessive so that a very wide line needs no backtracking stack.
_INTEGER_CELL = r'(?:[+-]?[0-9]++|"[+-]?[0-9]++")'
_INTEGER_LINE = rf"\A{BYTE_ORDER_MARK}?{_INTEGER_CELL}(?:,{_INTEGER_CELL})*+\z"


def is_integer_line(line: Column | str) -> Column:
    """Check that every cell is an unquoted or quoted integer of any size. Allows a leading BOM."""
    return regexp_like(line, lit(_INTEGER_LINE))


def parse_integer_cells(line: Column | str) -> Column:
    """Parse a line of integers as ``array<int>``; values that overflow 32 bits become null."""
    unquoted = replace(ltrim(line, lit(BYTE_ORDER_MARK)), lit('"'))
    return split(unquoted, ",").try_cast("array<int>")


def format_quoted_line(cells: Column) -> Column:
    """Format an array of numbers as one CSV line with every cell in double quotes."""
    return concat(lit('"'), array_join(cells.cast("array<string>"), '","'), lit('"'))
