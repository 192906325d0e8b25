"""Replay a stored table as source files or as a stream, for backfills.

Every row is delivered exactly once and unchanged. Files are written to scratch space.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
)

from linkloom.functions.csv import BYTE_ORDER_MARK
from linkloom.sources import files
from linkloom.sources.scratch import observe_metrics, new_scratch_path
from linkloom.sources.streams import read_parquet_stream
from linkloom.sources.text import TextFiles

DEFAULT_NUM_BATCHES = 3

_BATCH_COLUMN = "delivery"


def _write_text(
    lines_df: DataFrame, numbered: bool, partition_by: list[str]
) -> TextFiles:
    """Write text files, falling back to numbered lines with a unique separator when needed.

    Plain lines do not round-trip if one contains a line feed or starts with a byte order mark,
    which readers strip from the start of a file.
    """

    def write_and_count_unsafe(text_files: TextFiles) -> int:
        text = (
            concat_ws("\t", "line_id", "line") if text_files.numbered else col("line")
        )
        observed_df, observation = observe_metrics(
            lines_df.select(text.alias("line"), *partition_by),
            misread=count_if(
                col("line").contains(text_files.line_sep)
                | col("line").startswith(BYTE_ORDER_MARK)
            ),
        )
        observed_df.write.partitionBy(partition_by).text(
            text_files.path, lineSep=text_files.line_sep
        )
        return observation.get["misread"]

    spark = lines_df.sparkSession
    text_files = TextFiles(new_scratch_path(spark, "text"), "\n", numbered)
    if write_and_count_unsafe(text_files):
        text_files = TextFiles(
            new_scratch_path(spark, "text"), f"\x1e{uuid.uuid4().hex}\n", numbered=True
        )
        write_and_count_unsafe(text_files)
    return text_files


def as_text_files(lines_df: DataFrame, numbered: bool = False) -> TextFiles:
    """Write a table of ``line_id`` and ``line`` as text files that round-trip exactly."""
    return _write_text(lines_df, numbered, [])


@dataclass(frozen=True)
class StreamReplay:
    """A file stream that monitors ``inbox``, with its pending batches staged in ``waiting``."""

    stream: DataFrame
    waiting: str
    inbox: str

    def deliver(self) -> Iterator[int]:
        """Move one staged batch into the input directory per iteration and yield its id."""
        spark = self.stream.sparkSession
        batch_dirs = [
            name
            for name in files.list_directory(spark, self.waiting)
            if name.startswith(_BATCH_COLUMN)
        ]
        for batch_id in sorted(
            int(name.removeprefix(f"{_BATCH_COLUMN}=")) for name in batch_dirs
        ):
            files.rename(
                spark,
                f"{self.waiting}/{_BATCH_COLUMN}={batch_id}",
                f"{self.inbox}/{batch_id}",
            )
            yield batch_id


def _assign_batches_round_robin(df: DataFrame, num_batches: int) -> DataFrame:
    """Assign rows round-robin so that batches are evenly sized and overlap in event time."""
    return df.withColumn(
        _BATCH_COLUMN, pmod(monotonically_increasing_id(), lit(num_batches))
    )


def _create_input_dir(spark: SparkSession) -> str:
    input_dir = new_scratch_path(spark, "inbox")
    files.make_directory(spark, input_dir)
    return input_dir


def _create_parquet_replay(batched_df: DataFrame) -> StreamReplay:
    spark = batched_df.sparkSession
    schema = batched_df.drop(_BATCH_COLUMN).schema
    staging_dir = new_scratch_path(spark, "waiting")
    input_dir = _create_input_dir(spark)
    batched_df.write.parquet(staging_dir, partitionBy=_BATCH_COLUMN)
    return StreamReplay(
        read_parquet_stream(spark, input_dir, schema), staging_dir, input_dir
    )


def as_row_stream(
    df: DataFrame, num_batches: int = DEFAULT_NUM_BATCHES
) -> StreamReplay:
    """Replay a table as a stream of Parquet files."""
    return _create_parquet_replay(_assign_batches_round_robin(df, num_batches))


def as_daily_stream(df: DataFrame, time_col: str) -> StreamReplay:
    """Replay a table as one batch per calendar day. Rows with a null date go in the first batch."""
    day_expr = f"unix_date(CAST({time_col} AS DATE))"
    first_day = df.selectExpr(f"nvl(min({day_expr}), 0)").first()[0]
    return _create_parquet_replay(
        df.withColumn(_BATCH_COLUMN, expr(f"nvl({day_expr} - ({first_day}), 0)"))
    )


def as_text_stream(
    lines_df: DataFrame, num_batches: int = DEFAULT_NUM_BATCHES
) -> StreamReplay:
    """Replay a table of ``line_id`` and ``line`` as a stream of text files."""
    spark = lines_df.sparkSession
    staged_files = _write_text(
        _assign_batches_round_robin(lines_df, num_batches), False, [_BATCH_COLUMN]
    )
    input_files = replace(staged_files, path=_create_input_dir(spark))
    return StreamReplay(
        input_files.read_stream(spark), staged_files.path, input_files.path
    )
