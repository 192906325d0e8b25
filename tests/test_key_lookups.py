"""Tests for key lookups in a bucketed table: rows returned and rows scanned."""

import pytest

from linkloom.operators.records import sum_columns
from linkloom.sources.merged_table import BUCKET_ROWS_KEY, MergedTable
from linkloom.sources.tables import create_literal_table
from tests.support import as_dict, collect_rows, session_settings


def lookup_with_scan_count(table, keys):
    """Return the rows matching ``keys`` and the total number of rows output by the file scans."""
    with session_settings(table.spark, {"spark.sql.adaptive.enabled": "false"}):
        lookup = table.read(keys)
        rows = collect_rows(lookup)
    leaves = lookup._jdf.queryExecution().executedPlan().collectLeaves()
    metrics = (leaves.apply(n).metrics() for n in range(leaves.size()))
    return rows, sum(
        m.apply("numOutputRows").value() for m in metrics if m.contains("numFiles")
    )


def make_totals_table(spark, table_dir, key_type):
    schema = f"key {key_type}, amount BIGINT"
    return MergedTable(
        spark, str(table_dir), schema, lambda df: sum_columns(df, "key"), 2, None, "key"
    )


@pytest.mark.parametrize("count", [0, 11])
def test_lookup_finds_keys_in_bucketed_and_unbucketed_directories(
    spark, tmp_path, count
):
    table = make_totals_table(spark, tmp_path, "BIGINT")
    with session_settings(
        spark, {BUCKET_ROWS_KEY: "1000", "spark.sql.codegen.fallback": "false"}
    ):
        for batch_size in (3000, 500):
            table.merge(spark.range(batch_size).selectExpr("id AS key", "1L AS amount"))
        totals = as_dict(table.read(spark.range(0, 3 * count, 3).toDF("key")))

    assert totals == {key: 1 + (key < 500) for key in range(0, min(3 * count, 3000), 3)}


def test_lookup_finds_string_keys_after_compaction(spark, tmp_path):
    table = make_totals_table(spark, tmp_path, "STRING")
    keys = ["", " ", "é", None, *map(str, range(40))]
    with session_settings(spark, {BUCKET_ROWS_KEY: "12"}):
        for _ in range(3):
            table.merge(
                create_literal_table(spark, [(key, 1) for key in keys], table.schema)
            )
    lookup_keys = create_literal_table(
        spark, [("",), ("é",), ("é",), (None,), ("absent",)], "key STRING"
    )

    assert as_dict(table.read(lookup_keys)) == {"": 3, "é": 3}
    assert as_dict(table.read()) == dict.fromkeys(keys, 3)
