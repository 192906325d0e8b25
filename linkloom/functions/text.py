"""Expressions over lines of text and path-like names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    col,
    concat,
    lit,
    octet_length,
    regexp_like,
    split,
    substring_index,
)

# ASCII whitespace: space and U+0009 to U+000D. Other Unicode spaces do not separate words.
WHITE_SPACE = r"[ \t-\r]"


def split_non_empty(text: Column | str, separator: str) -> Column:
    """Split on a regular expression and drop empty tokens."""
    return array_remove(split(text, separator), "")


def split_words(text: Column | str, separator: str = WHITE_SPACE) -> Column:
    """Split text into words, preserving order, case and punctuation."""
    return split_non_empty(text, separator)


def is_blank(line: Column | str) -> Column:
    """Check whether a line is the empty string. A line of spaces is not blank."""
    return octet_length(line) == 0


def has_content(line: Column | str) -> Column:
    """Check whether a line contains anything other than ASCII whitespace."""
    return ~regexp_like(line, lit(rf"\A{WHITE_SPACE}*+\z"))


def first_path_segment(path: Column | str) -> Column:
    """Return the text before the first slash: a page's site, or a file's top-level directory."""
    return substring_index(path, "/", 1)


def format_pair(key: str, value: str, suffix: str = "") -> Column:
    """Format two columns as ``(key,value)`` without escaping, with a suffix after the value."""
    return concat(
        lit("("),
        col(key).cast("string"),
        lit(","),
        col(value).cast("string"),
        lit(f"{suffix})"),
    )
