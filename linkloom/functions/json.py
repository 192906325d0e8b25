"""Strict JSON parsing and serialization.

``from_json`` alone is too permissive for validation: it ignores text after the first value and
coerces any value to a string for string fields. These expressions add both checks inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    regexp_like,
    schema_of_variant,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, StructField, StructType, VariantType

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    # Override Spark's default corrupt record column name, which could collide with a record field.
    "columnNameOfCorruptRecord": "_unparsed_line",
}

_LINE_HASH_FIELD = "_line_hash"


def _with_variant_leaves(schema: StructType) -> StructType:
    return StructType(
        [
            StructField(
                field.name,
                (
                    _with_variant_leaves(field.dataType)
                    if isinstance(field.dataType, StructType)
                    else VariantType()
                ),
            )
            for field in schema
        ]
    )


def is_json_object(line: Column | str) -> Column:
    """Check whether a line is exactly one complete JSON object.

    The line is wrapped in an array, followed by a sentinel element containing the line's hash. The
    sentinel only matches if the object ends at the end of the line. The parse schema omits the
    line's own fields, because Spark recovers from syntax errors inside fields that it converts.
    """
    line_hash = xxhash64(line)
    wrapped = concat(
        lit("["),
        line,
        lit(f',{{"{_LINE_HASH_FIELD}":'),
        line_hash.cast("string"),
        lit("}]"),
    )
    elements = from_json(
        wrapped, f"ARRAY<STRUCT<{_LINE_HASH_FIELD}: BIGINT>>", STRICT_JSON_OPTIONS
    )
    starts_with_brace = regexp_like(line, lit(r"\A\s*+\{"))
    return starts_with_brace & get(elements, 1)[_LINE_HASH_FIELD].eqNullSafe(line_hash)


def parse_json_object(line: Column | str, schema: StructType) -> Column:
    """Parse a line that is exactly one JSON object; return null for any other line.

    Leaf fields are parsed as variants, which preserve their JSON type. Pass the result to
    :func:`cast_fields`.
    """
    return when(
        is_json_object(line),
        from_json(line, _with_variant_leaves(schema), STRICT_JSON_OPTIONS),
    )


def cast_fields(parsed: Column, data_type: DataType) -> Column:
    """Cast a parsed object to ``data_type``; fields with a mismatched JSON type become null.

    Supported leaf types are ``bigint``, ``string`` and ``boolean``.
    """
    if isinstance(data_type, StructType):
        return struct(
            *(cast_fields(parsed[f.name], f.dataType).alias(f.name) for f in data_type)
        )
    has_expected_type = schema_of_variant(parsed) == data_type.simpleString().upper()
    return when(has_expected_type, parsed.cast(data_type))


def to_json_record(*fields: str) -> Column:
    """Serialize columns as one compact JSON object in the given order, including nulls."""
    return to_json(struct(*fields), {"ignoreNullFields": "false"})
