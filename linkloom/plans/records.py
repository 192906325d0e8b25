"""Queries over flat records: key-value pairs, integer CSV and people."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.functions.json import to_json_record
from linkloom.functions.numbers import square
from linkloom.jobs.people import write_people_report
from linkloom.jobs.records import (
    increment_csv,
    increment_csv_table,
    store_and_suffix_pairs,
)
from linkloom.operators.integer_csv import summarise_columns, build_validation_report
from linkloom.operators.records import summarise_integers
from linkloom.operators.sql import query_people
from linkloom.sources.json_lines import write_records
from linkloom.sources.replay import as_row_stream, as_text_files
from linkloom.sources.scratch import new_scratch_path
from linkloom.sources.tables import load_table
from linkloom.streaming.text import CsvIncrement


def integer_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, sum and mean of all values, truncating the mean toward zero."""
    return summarise_integers(load_table(spark, data_dir, "kv_pairs"), "pair_value")


def sum_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, sum and truncated mean per key, excluding null keys and values."""
    pairs = load_table(spark, data_dir, "kv_pairs").filter(
        "pair_key IS NOT NULL AND pair_value IS NOT NULL"
    )
    return summarise_integers(pairs, "pair_value", ["pair_key"])


def square_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Square each value using 64-bit arithmetic."""
    pairs = load_table(spark, data_dir, "kv_pairs")
    return pairs.select("pair_value", square("pair_value").alias("square"))


def sequence_file_round_trip(
    spark: SparkSession, data_dir: str, suffix: str = "_seq"
) -> DataFrame:
    """Write the pairs as SequenceFiles, read them back, and export as text with suffixed values."""
    scratch_dir = new_scratch_path(spark, "pairs")
    pairs = load_table(spark, data_dir, "kv_pairs")
    return store_and_suffix_pairs(
        pairs, f"{scratch_dir}/sequence", f"{scratch_dir}/text", suffix
    )


def csv_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Increment every field of the valid CSV lines and quarantine invalid lines."""
    scratch_dir = new_scratch_path(spark, "csv")
    source = as_text_files(load_table(spark, data_dir, "csv_lines"), numbered=True)
    return increment_csv(
        spark, source, f"{scratch_dir}/output", f"{scratch_dir}/quarantine"
    )


def csv_table_increment(
    spark: SparkSession, data_dir: str, width: int = 6
) -> DataFrame:
    """Load CSV files as one integer table, increment each column, and quarantine malformed rows."""
    scratch_dir = new_scratch_path(spark, "csv")
    columns = [f"c{index}" for index in range(width)]
    source = as_text_files(load_table(spark, data_dir, "csv_lines"))
    return increment_csv_table(
        spark, source, f"{scratch_dir}/output", columns, f"{scratch_dir}/quarantine"
    )


def csv_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines a strict increment would reject, by file and reason.

    Also reports the first invalid line of each file.
    """
    return build_validation_report(
        load_table(spark, data_dir, "csv_lines"), "file_name"
    )


def csv_column_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, minimum, maximum and truncated mean of each column in each file."""
    return summarise_columns(load_table(spark, data_dir, "csv_lines"), "file_name")


def stream_csv_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Increment streamed CSV lines and return each line's output and whether it was accepted."""
    job = CsvIncrement(spark, new_scratch_path(spark, "csv"))
    return job.backfill(
        as_row_stream(load_table(spark, data_dir, "csv_lines").drop("file_name"))
    )


def people_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise each person's name and age as a JSON object."""
    people = load_table(spark, data_dir, "people")
    return people.select("person_id", to_json_record("name", "age").alias("json"))


def people_names_preview(
    spark: SparkSession, data_dir: str, count: int = 2
) -> DataFrame:
    """Select up to ``count`` names from the ``person`` view using SQL."""
    people = load_table(spark, data_dir, "people")
    return query_people(people, f"SELECT name FROM person LIMIT {count:d}")


def people_age_in_two_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the SQL function ``age_in_two_years`` to each person's age."""
    query = "SELECT person_id, age_in_two_years(age) AS future_age FROM person"
    return query_people(load_table(spark, data_dir, "people"), query)


def people_age_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load people from JSON Lines, report their ages by decade, and export the records."""
    scratch_dir = new_scratch_path(spark, "people")
    write_records(
        load_table(spark, data_dir, "people").select("name", "age"),
        f"{scratch_dir}/input",
    )
    return write_people_report(spark, f"{scratch_dir}/input", f"{scratch_dir}/output")
