"""Streaming jobs over lines of text and CSV."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from linkloom.operators.integer_csv import increment_lines
from linkloom.operators.records import sum_columns
from linkloom.operators.text import count_lines, count_words
from linkloom.sources.scratch import snapshot
from linkloom.sources.tables import create_literal_table
from linkloom.streaming.job import StreamingJob

_log = logging.getLogger(__name__)


class WordCounts(StreamingJob):
    """Maintains running word counts over a stream's ``line`` column."""

    def __init__(self, spark: SparkSession, state_dir: str):
        super().__init__(spark, state_dir)
        self.counts = self._table(
            "counts", "word STRING, n BIGINT", lambda df: sum_columns(df, "word")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.merge(count_words(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()


class BlankLineMonitor(StreamingJob):
    """Tracks the fraction of empty lines per ``file_name``; ``batches`` holds per-batch counts."""

    def __init__(self, spark: SparkSession, state_dir: str):
        super().__init__(spark, state_dir)
        self.files = self._table(
            "files",
            "file_name STRING, lines BIGINT, blank_lines BIGINT",
            lambda df: sum_columns(df, "file_name"),
        )
        self.batches = self._table(
            "batches",
            "batch_id BIGINT, lines BIGINT, blank_lines BIGINT",
            DataFrame.distinct,
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        metrics = {
            name: expr(f"nvl(sum({name}), 0)") for name in ("lines", "blank_lines")
        }
        counts = snapshot(count_lines(batch_df, ["file_name"]), **metrics)
        stats = (batch_id, counts.metrics["lines"], counts.metrics["blank_lines"])
        _log.info("batch %d has %d lines, %d of them blank", *stats)
        self.files.merge(counts.frame, batch_id)
        self.batches.merge(
            create_literal_table(self.spark, [stats], self.batches.schema), batch_id
        )

    def result(self) -> DataFrame:
        return self.files.read().selectExpr("*", "blank_lines / lines AS blank_share")


class CsvIncrement(StreamingJob):
    """Appends incremented CSV lines to ``output`` and invalid lines unchanged to ``quarantine``."""

    def __init__(self, spark: SparkSession, state_dir: str):
        super().__init__(spark, state_dir)
        self.output = self._table("output", "line_id BIGINT, written STRING")
        self.quarantine = self._table("quarantine", "line_id BIGINT, written STRING")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        validated_df = increment_lines(batch_df).selectExpr(
            "line_id", "accepted", "nvl(output, line) AS written"
        )
        lines = snapshot(validated_df)
        self.output.merge(lines.frame.filter("accepted").drop("accepted"), batch_id)
        self.quarantine.merge(
            lines.frame.filter("NOT accepted").drop("accepted"), batch_id
        )

    def result(self) -> DataFrame:
        accepted_df = self.output.read().selectExpr(
            "line_id", "true AS accepted", "written"
        )
        rejected_df = self.quarantine.read().selectExpr(
            "line_id", "false AS accepted", "written"
        )
        return accepted_df.unionByName(rejected_df)
