"""Helpers for comparing results and for handling small files and tables."""

import math
import random
import uuid
from contextlib import contextmanager
from itertools import combinations
from pathlib import Path

import duckdb
import pytest

from linkloom.operators.joins import HOT_KEY_ROWS_KEY
from linkloom.sources.tables import SCHEMAS, create_literal_table
from linkloom.sources.text import TextFiles

# Force large-data code paths on small inputs: disable auto-broadcast joins and split hot keys.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    HOT_KEY_ROWS_KEY: "4",
}


class TableSet:
    """A directory of the standard tables, queryable from both Spark and DuckDB."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = str(folder)
        self.database = duckdb.connect()
        for name in SCHEMAS:
            self.database.sql(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")

    def run(self, query):
        return query(self.spark, self.folder)

    def sql(self, statement):
        return self.database.sql(statement).fetchall()


def covers_queries(*queries):
    """Parametrize a test over queries. The test receives each query's result as ``rows``."""
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


@contextmanager
def session_settings(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def counted_jobs(spark):
    """Yield a list that is populated on exit with the IDs of Spark jobs started in the context."""
    job_ids, group_id = [], uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids.extend(spark.sparkContext.statusTracker().getJobIdsForGroup(group_id))


def collect_rows(df):
    return [tuple(row) for row in df.collect()]


def as_dict(rows):
    """Map the first value of each row to the second, asserting that keys are unique."""
    rows = rows if isinstance(rows, list) else collect_rows(rows)
    mapping = {row[0]: row[1] for row in rows}
    assert len(mapping) == len(rows)
    return mapping


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that rows are equal ignoring order, comparing floats with a relative tolerance."""

    def sort_key(row):
        return repr([value for value in row if not isinstance(value, float)])

    def values_match(a, b):
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-13)
        return type(a) is type(b) and a == b

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(expected)


def make_edges_df(spark, edges, id_type="BIGINT"):
    """Create an edge DataFrame from (src, dst[, weight]) tuples. Weight defaults to 1."""
    rows = [(*edge, 1)[:3] for edge in edges]
    return create_literal_table(
        spark, rows, f"src {id_type}, dst {id_type}, weight BIGINT"
    )


def make_clustered_edges(scale=1):
    """Generate a banded weighted graph with two linked hubs, a self-loop and min/max int64 IDs."""
    rng = random.Random(11)
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-500, 500), 88)]
    pairs = [
        p for p in combinations(range(90), 2) if rng.random() < 0.7 ** (p[1] - p[0])
    ]
    pairs += [(n, hub) for hub in (0, 30) for n in range(0, 90, 3)]
    pairs += [(n, n - 4) for n in range(40, 90, 5)]
    return [(ids[a], ids[b], scale * rng.randint(1, 3)) for a, b in pairs]


def make_text_file(folder, content, name="input.txt"):
    path = Path(folder, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode())
    return TextFiles(str(path))


def written_lines(folder):
    """Return the sorted lines of all part files in a directory."""
    part_files = Path(folder).glob("part-*")
    return sorted(
        line
        for path in part_files
        for line in path.read_bytes().decode().split("\n")[:-1]
    )


def get_file_mtimes(folder):
    """Return the modification time, in nanoseconds, of each file under a directory."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
