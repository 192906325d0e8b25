"""Read and write JSON Lines, with an explicit schema or one inferred from all records."""

from __future__ import annotations

import heapq
import json
import uuid
from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode_outer,
    from_json,
    isnotnull,
    lit,
    regexp_replace,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    NullType,
    StructField,
    StructType,
)

from linkloom.functions.json import (
    STRICT_JSON_OPTIONS,
    is_json_object,
    parse_json_object,
    to_json_record,
    cast_fields,
)
from linkloom.sources.tables import create_literal_table
from linkloom.sources.text import write_lines

# Two quotes are an empty string unless the first is escaped.
_EMPTY_STRING_PATTERN = r'(?<!\\)""'
_EMPTY_STRING_PLACEHOLDER = '"_empty_string_"'

# Captures a string, or the first 38 digits of a longer number, which Spark would infer as a double.
_STRING_OR_LONG_NUMBER_PATTERN = r'("(?:[^"\\]++|\\.)*+")|([0-9]{38})[0-9]++'

# Detects a run of over 38 digits. Consuming the prefix is cheaper than retrying at each position.
_LONG_DIGIT_RUN_PATTERN = r"\A(?:\D+|\d{1,38}+(?!\d))*+\d"

# Spark infers a decimal only for integers that exceed 64 bits.
_JSON_TYPE_NAMES = {
    BooleanType: "boolean",
    LongType: "integer",
    DecimalType: "integer",
    DoubleType: "double",
}


def read_records(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read records with an explicit schema. A record that does not match it fails the job."""
    return spark.read.json(path, schema, mode="FAILFAST")


def write_records(df: DataFrame, path: str) -> None:
    """Write one JSON object per row, including null fields. Fails if the path exists."""
    write_lines(df.select(to_json_record("*").alias("line")), path)


def infer_schema(lines_df: DataFrame, drop_all_null: bool = False) -> StructType:
    """Infer the nested schema from all lines that are valid JSON objects, including rare fields.

    Uses Spark's distributed schema inference, which ignores empty strings as values and as field
    names, so they are temporarily replaced with a placeholder. An all-null field is typed as a
    string unless ``drop_all_null`` is set.
    """
    spark = lines_df.sparkSession
    records_df = lines_df.filter(is_json_object("line")).select(
        regexp_replace("line", _EMPTY_STRING_PATTERN, _EMPTY_STRING_PLACEHOLDER)
    )
    # Only the JVM reader accepts a Dataset[String]; the Python one would pipe it through workers.
    json_dataset = getattr(records_df._jdf, "as")(
        spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    reader = spark.read.options(**STRICT_JSON_OPTIONS, dropFieldIfAllNull=drop_all_null)
    inferred_schema = reader._jreader.json(json_dataset).schema()
    return StructType.fromJson(
        json.loads(inferred_schema.json().replace(_EMPTY_STRING_PLACEHOLDER, '""'))
    )


def _truncate_long_numbers(line: Column) -> Column:
    truncated = regexp_replace(line, _STRING_OR_LONG_NUMBER_PATTERN, "$1$2")
    return when(line.rlike(_LONG_DIGIT_RUN_PATTERN), truncated).otherwise(line)


def infer_schema_and_detect_long_numbers(
    lines_df: DataFrame,
) -> tuple[StructType, bool]:
    """Run :func:`infer_schema` and detect, in the same pass, any number with over 38 digits.

    Inference returns only a schema, so each affected line emits an extra record with a sentinel
    field.
    """
    line = col("line")
    sentinel_field = uuid.uuid4().hex
    with_sentinel = F.array(line, lit(json.dumps({sentinel_field: True})))
    records = when(_truncate_long_numbers(line) != line, with_sentinel).otherwise(
        F.array(line)
    )
    inferred_schema = infer_schema(
        lines_df.select(explode_outer(records).alias("line"))
    )
    schema = StructType(
        [field for field in inferred_schema if field.name != sentinel_field]
    )
    return schema, sentinel_field in inferred_schema.names


def _iter_field_paths(path: str, data_type: DataType) -> Iterator[str]:
    """Yield the path of a field and the paths of all its nested fields and array elements."""
    yield path
    if isinstance(data_type, ArrayType):
        yield from _iter_field_paths(f"{path}[]", data_type.elementType)
    for field in getattr(data_type, "fields", ()):
        yield from _iter_field_paths(f"{path}.{field.name}", field.dataType)


def _replace_leaf_types(target_type: DataType, source_type: DataType) -> DataType:
    """Return ``target_type`` with leaf types from ``source_type``, or ``NullType`` if missing."""
    if isinstance(target_type, ArrayType):
        element_type = getattr(source_type, "elementType", source_type)
        return ArrayType(_replace_leaf_types(target_type.elementType, element_type))
    if not isinstance(target_type, StructType):
        return source_type
    types_by_name = defaultdict(
        NullType, {f.name: f.dataType for f in getattr(source_type, "fields", ())}
    )
    fields = [
        StructField(f.name, _replace_leaf_types(f.dataType, types_by_name[f.name]))
        for f in target_type
    ]
    return StructType(fields)


def infer_literal_types(
    lines_df: DataFrame, schema: StructType, has_long_numbers: bool = True
) -> StructType:
    """Retype an inferred schema to reflect JSON literal types rather than Spark storage types.

    Integers of any length stay integers, and all-null fields get ``NullType`` so that other fields
    with the same path take precedence. Without long numbers or duplicate paths, the output of
    :func:`iter_leaf_paths` would not change, so the schema is returned as is without a scan.
    """
    paths = [
        path
        for field in schema
        for path in _iter_field_paths(field.name, field.dataType)
    ]
    if not has_long_numbers and len(set(paths)) == len(paths):
        return schema
    truncated_df = lines_df.withColumn("line", _truncate_long_numbers(col("line")))
    return _replace_leaf_types(schema, infer_schema(truncated_df, drop_all_null=True))


def iter_leaf_paths(schema: StructType) -> Iterator[tuple[str, str]]:
    """Yield each distinct leaf path of a schema, such as ``entities[].text``, with its JSON type.

    When paths collide, which can happen if a field name contains a dot, their types are merged.
    """
    path_heap, types_by_path = [], defaultdict(list)

    def enqueue(path: str, data_type: DataType) -> None:
        if path not in types_by_path:
            heapq.heappush(path_heap, path)
        types_by_path[path] += [] if isinstance(data_type, NullType) else [data_type]

    for field in schema:
        enqueue(field.name, field.dataType)
    while path_heap:
        path = heapq.heappop(path_heap)
        data_types = types_by_path.pop(path)
        type_classes = set(map(type, data_types))
        if type_classes == {StructType}:
            for field in (field for struct in data_types for field in struct):
                enqueue(f"{path}.{field.name}", field.dataType)
        elif type_classes == {ArrayType}:
            for array in data_types:
                enqueue(f"{path}[]", array.elementType)
        else:
            type_names = {
                _JSON_TYPE_NAMES.get(type_class, "string")
                for type_class in type_classes
            }
            type_names = (
                {"double"} if type_names == {"integer", "double"} else type_names
            )
            yield path, type_names.pop() if len(type_names) == 1 else "string"


def save_schema(spark: SparkSession, schema: StructType, path: str) -> None:
    """Save a schema to a new directory so that later reads can skip inference."""
    write_lines(create_literal_table(spark, [(schema.json(),)], "line STRING"), path)


def load_schema(spark: SparkSession, path: str) -> StructType:
    """Load a schema written by :func:`save_schema`."""
    return StructType.fromJson(json.loads(spark.read.text(path).first().value))


def parse_records(
    lines_df: DataFrame, key_schema: StructType, schema: StructType | None = None
) -> DataFrame:
    """Parse each non-blank line into a row, with all nulls if it is not a valid JSON object.

    Args:
        key_schema: Top-level fields whose types are enforced regardless of other records. Without
            this, one record with a quoted id would widen every id to a string.
        schema: Schema of the remaining fields. Inferred with an extra pass if omitted.
    """
    if schema is None:
        schema = infer_schema(lines_df)
    key_names = {name.lower() for name in key_schema.names}
    non_key_schema = StructType(
        [field for field in schema if field.name.lower() not in key_names]
    )
    parsed_df = lines_df.filter(col("line").rlike(r"[^ \t\r\n]")).withColumn(
        "parsed", parse_json_object("line", key_schema)
    )
    return parsed_df.select(
        cast_fields(col("parsed"), key_schema).alias("keys"),
        when(
            isnotnull("parsed"), from_json("line", non_key_schema, STRICT_JSON_OPTIONS)
        ).alias("others"),
    ).select("keys.*", "others.*")
