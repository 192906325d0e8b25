"""Read and write text files with one row per line, including blank lines."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linkloom.functions.text import format_pair
from linkloom.sources.files import writer_with_success_marker


@dataclass(frozen=True)
class TextFiles:
    """A file, directory or glob of UTF-8 text, read into a ``line`` column.

    Attributes:
        line_sep: The line separator. By default, LF, CR and CRLF are all accepted.
        numbered: Whether each line starts with its number and a tab, as in ``cat -n`` output.
            If so, the number is parsed into a ``line_id`` column.
    """

    path: str
    line_sep: str | None = None
    numbered: bool = False

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the files as a batch DataFrame."""
        return self._as_lines(spark.read.text(self.path, lineSep=self.line_sep))

    def read_stream(
        self, spark: SparkSession, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream files from the directory and its subdirectories as they arrive."""
        reader = spark.readStream.option("recursiveFileLookup", "true")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return self._as_lines(reader.text(self.path, lineSep=self.line_sep))

    def _as_lines(self, raw_df: DataFrame) -> DataFrame:
        if not self.numbered:
            return raw_df.select(col("value").alias("line"))
        return raw_df.selectExpr(
            "CAST(substring_index(value, chr(9), 1) AS BIGINT) AS line_id",
            "substring(value, instr(value, chr(9)) + 1) AS line",
        )


def write_lines(df: DataFrame, path: str) -> None:
    """Write the ``line`` column as LF-terminated text. Fails if the output directory exists."""
    writer_with_success_marker(df.select("line")).text(path)


def write_pairs(
    df: DataFrame, key_col: str, value_col: str, path: str, suffix: str = ""
) -> DataFrame:
    """Write one ``(key,value)`` line per row, and return the rows with that text as ``line``."""
    formatted_df = df.withColumn("line", format_pair(key_col, value_col, suffix))
    write_lines(formatted_df, path)
    return formatted_df
