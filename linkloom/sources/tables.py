"""The standard tables, each stored as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType

# Explicit schemas avoid inference from file footers and are required for streaming reads.
SCHEMAS = {
    "text_lines": "line_id BIGINT, file_name STRING, line STRING",
    "csv_lines": "line_id BIGINT, file_name STRING, line STRING",
    "kv_pairs": "pair_key STRING, pair_value INT",
    "people": "person_id BIGINT, name STRING, age INT",
    "tweet_lines": "line_id BIGINT, received_at TIMESTAMP_NTZ, line STRING",
    "tweets": (
        "tweet_id BIGINT, created_at TIMESTAMP_NTZ, user_id BIGINT, "
        "author STRUCT<screen_name: STRING, lang: STRING, followers_count: BIGINT, "
        "is_verified: BOOLEAN>, body STRING, reply_to_id BIGINT, retweet_count BIGINT, "
        "hashtags ARRAY<STRING>, mentions ARRAY<STRING>"
    ),
    "link_lines": "line_id BIGINT, crawled_at TIMESTAMP_NTZ, line STRING",
    "edge_lines": "line_id BIGINT, line STRING",
    "graph_edges": "src BIGINT, dst BIGINT, weight BIGINT, seen_at TIMESTAMP_NTZ",
    "graph_vertices": "vertex_id BIGINT, group_id BIGINT",
    "vertex_updates": (
        "update_id BIGINT, vertex_id BIGINT, group_id BIGINT, changed_at TIMESTAMP_NTZ"
    ),
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the standard tables."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def create_literal_table(
    spark: SparkSession, rows: list[tuple], schema: str
) -> DataFrame:
    """Create a small, possibly empty, single-partition DataFrame without using a Python worker."""
    row_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(row_type.names, row)) for row in rows], default=str
    )
    rows_array = from_json(lit(rows_json), ArrayType(row_type), {"mode": "FAILFAST"})
    return spark.range(1, numPartitions=1).select(inline(rows_array))
