"""Headerless CSV with a known column count, using Spark's built-in reader and writer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read headerless CSV, with or without a byte order mark. A malformed record fails the job."""
    return spark.read.csv(path, schema=schema, escape='"', mode="FAILFAST")


def write_quoted_csv(df: DataFrame, path: str) -> None:
    """Write headerless CSV with every field quoted and untrimmed. Fails if the path exists."""
    df.write.csv(
        path,
        quoteAll=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
