"""Jobs that process directories of plain text files."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if

from linkloom.functions.text import WHITE_SPACE, is_blank
from linkloom.operators.text import count_lines, count_words
from linkloom.sources.files import require_paths_absent
from linkloom.sources.scratch import observe_metrics, snapshot
from linkloom.sources.text import TextFiles, write_lines, write_pairs


class LineCounts(NamedTuple):
    """Line counts reported by :func:`drop_blank_lines`."""

    blank_lines: int
    written_lines: int


def write_word_counts(
    spark: SparkSession,
    source: TextFiles,
    output_path: str,
    separator: str = WHITE_SPACE,
) -> DataFrame:
    """Write one ``(word,n)`` line per word and return ``word``, ``n`` and the formatted ``line``."""
    require_paths_absent(spark, output_path)
    counts = snapshot(count_words(source.read(spark), separator=separator)).frame
    return write_pairs(counts, "word", "n", output_path)


def count_blank_lines(spark: SparkSession, source: TextFiles) -> DataFrame:
    """Return a single row with the ``lines`` and ``blank_lines`` counts."""
    return count_lines(source.read(spark))


def drop_blank_lines(
    spark: SparkSession, source: TextFiles, output_path: str
) -> LineCounts:
    """Write the non-blank lines, counting blank and written lines in the same pass."""
    require_paths_absent(spark, output_path)
    lines, observation = observe_metrics(
        source.read(spark), blank=count_if(is_blank("line"))
    )
    write_lines(lines.filter(~is_blank("line")), output_path)
    metrics = observation.get
    return LineCounts(metrics["blank"], metrics["rows"] - metrics["blank"])
