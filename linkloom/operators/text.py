"""Word and line statistics. Text is read from the ``line`` column unless another is specified."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, desc, explode, expr, posexplode_outer

from linkloom.functions.numbers import truncated_quotient
from linkloom.functions.text import WHITE_SPACE, is_blank, split_words
from linkloom.operators.ranking import top_per_group


def explode_words(
    df: DataFrame,
    group_cols: Sequence[str] = (),
    text_col: str = "line",
    separator: str = WHITE_SPACE,
) -> DataFrame:
    """Return one row per occurrence of a ``word``, with the ``group_cols`` of its line."""
    return df.select(
        *group_cols, explode(split_words(text_col, separator)).alias("word")
    )


def count_words(
    df: DataFrame,
    group_cols: Sequence[str] = (),
    text_col: str = "line",
    separator: str = WHITE_SPACE,
) -> DataFrame:
    """Count the occurrences (``n``) of each ``word``, overall or within each group."""
    occurrences = explode_words(df, group_cols, text_col, separator)
    return occurrences.groupBy(*group_cols, "word").agg(count("*").alias("n"))


def get_top_words(counts: DataFrame, group_col: str, limit: int) -> DataFrame:
    """Return each group's most frequent words, ranked in ``place``; ties in code point order."""
    return top_per_group(counts, [group_col], [desc("n"), "word"], limit)


def count_lines(lines: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count ``lines`` and ``blank_lines``, overall or within each group."""
    return lines.groupBy(*group_cols).agg(
        count("*").alias("lines"), count_if(is_blank("line")).alias("blank_lines")
    )


def profile_text(lines: DataFrame, group_col: str) -> DataFrame:
    """Compute lines, blank lines, words, distinct words and mean words per non-blank line by group.

    The input is scanned once: each line is counted on the row of its first word, or on a row with a
    null word if it has none.
    """
    word_stats = (
        lines.select(
            group_col,
            is_blank("line").alias("blank"),
            posexplode_outer(split_words("line")).alias("position", "word"),
        )
        .groupBy(group_col, "word")
        .agg(
            expr("count_if(nvl(position, 0) = 0) AS lines"),
            count_if("blank").alias("blank_lines"),
            count("word").alias("words"),
        )
    )
    totals = word_stats.groupBy(group_col).agg(
        *(F.sum(name).alias(name) for name in ("lines", "blank_lines", "words")),
        count("word").alias("distinct_words"),
    )
    return totals.withColumn(
        "mean_words", truncated_quotient("words", expr("lines - blank_lines"))
    )


def build_word_links(lines: DataFrame) -> DataFrame:
    """Build an edge from each occurrence of a word to the next word in its line.

    The last word of a line has a null ``dst``, so that isolated words still appear.
    """
    return (
        lines.select(split_words("line").alias("src"))
        .selectExpr("src", "slice(src, 2, size(src)) AS dst")
        .selectExpr("inline(arrays_zip(src, dst))", "1L AS weight")
    )
