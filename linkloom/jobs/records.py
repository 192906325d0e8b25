"""Jobs that process record files: integer CSV and SequenceFiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators.integer_csv import parse_records, increment_lines
from linkloom.operators.records import increment_columns
from linkloom.sources.csv import read_csv, write_quoted_csv
from linkloom.sources.files import require_paths_absent
from linkloom.sources.quarantine import quarantine_lines
from linkloom.sources.scratch import snapshot
from linkloom.sources.sequence_files import read_sequence_files, write_sequence_files
from linkloom.sources.text import TextFiles, write_lines, write_pairs


def increment_csv(
    spark: SparkSession,
    source: TextFiles,
    output_path: str,
    quarantine_path: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Increment every field of a headerless integer CSV and write it with all fields quoted.

    Malformed lines are written unchanged to ``quarantine_path``, or fail the job in ``strict``
    mode. Returns the ``output`` column of the valid lines, plus ``line_id`` if the source is
    numbered.
    """
    require_paths_absent(spark, output_path, quarantine_path)
    validated_df = increment_lines(source.read(spark))
    quarantine_lines(validated_df.filter("NOT accepted"), quarantine_path, strict)
    valid_df = validated_df.filter("accepted").drop("line", "accepted")
    write_lines(valid_df.selectExpr("output AS line"), output_path)
    return valid_df


def increment_csv_table(
    spark: SparkSession,
    source: TextFiles,
    output_path: str,
    columns: Sequence[str],
    quarantine_path: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load headerless CSV into named 32-bit columns, increment them and write fully quoted CSV.

    Missing trailing fields become null. Lines with too many fields, or with a field that is not a
    32-bit integer, are written unchanged to ``quarantine_path``, or fail the job in ``strict``
    mode. Returns a scan of the output, with 64-bit columns.
    """
    require_paths_absent(spark, output_path, quarantine_path)
    parsed_df = parse_records(source.read(spark), columns)
    quarantine_lines(parsed_df.filter("record IS NULL"), quarantine_path, strict)
    incremented_df = increment_columns(
        parsed_df.filter("record IS NOT NULL").select("record.*")
    )
    write_quoted_csv(incremented_df, output_path)
    return read_csv(spark, output_path, incremented_df.schema.toDDL())


def suffix_stored_pairs(
    spark: SparkSession, input_path: str, output_path: str, suffix: str
) -> DataFrame:
    """Read SequenceFiles, write ``(key,value<suffix>)`` lines and return the pairs and lines."""
    require_paths_absent(spark, output_path)
    pairs = snapshot(
        read_sequence_files(spark, input_path, "pair_key", "pair_value")
    ).frame
    return write_pairs(pairs, "pair_key", "pair_value", output_path, suffix)


def store_and_suffix_pairs(
    pairs: DataFrame, sequence_path: str, output_path: str, suffix: str
) -> DataFrame:
    """Write ``pair_key`` and ``pair_value`` as SequenceFiles, then export them as suffixed text."""
    require_paths_absent(pairs.sparkSession, sequence_path, output_path)
    write_sequence_files(pairs, "pair_key", "pair_value", sequence_path)
    return suffix_stored_pairs(pairs.sparkSession, sequence_path, output_path, suffix)
