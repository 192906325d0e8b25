"""Report on person records from JSON Lines files, and export them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.functions.people import MAX_AGE, MIN_AGE
from linkloom.operators.sql import PERSON_SCHEMA, query_people
from linkloom.sources.files import require_paths_absent
from linkloom.sources.json_lines import read_records, write_records
from linkloom.sources.scratch import snapshot
from linkloom.sources.sequence_files import write_sequence_files

# Placeholder (out-of-range) ages are bucketed into decade -1.
AGES_BY_DECADE_SQL = f"""
SELECT IF(age BETWEEN {MIN_AGE} AND {MAX_AGE}, age - age % 10, -1) AS decade,
       count(*) AS records,
       count(DISTINCT name) AS names,
       sum(age) div count(*) AS mean_age
FROM person
GROUP BY decade"""


def write_people_report(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    query: str = AGES_BY_DECADE_SQL,
) -> DataFrame:
    """Run a SQL query against the ``person`` view, which has each record's ``name`` and ``age``.

    The result is written to ``report`` as JSON Lines and returned. Records that have a name are
    written to ``records`` as SequenceFiles. The input is parsed once up front, so a malformed
    record fails the job before any output is written.
    """
    require_paths_absent(spark, output_path)
    people = snapshot(read_records(spark, input_path, PERSON_SCHEMA))
    report_df = snapshot(query_people(people.frame, query)).frame
    write_records(report_df, f"{output_path}/report")
    write_sequence_files(people.frame, "name", "age", f"{output_path}/records")
    people.discard()
    return report_df
