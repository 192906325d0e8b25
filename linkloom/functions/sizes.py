"""In-memory size estimates for decoded values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)


def _struct_size_sql(prefix: str, schema: StructType) -> str:
    quoted_names = (f"{prefix}`{name.replace('`', '``')}`" for name in schema.names)
    return " + ".join(
        ["8", *map(_value_size_sql, quoted_names, (field.dataType for field in schema))]
    )


def _value_size_sql(value: str, data_type: DataType) -> str:
    if isinstance(data_type, StringType | BinaryType):
        return f"8L + nvl(octet_length({value}), 0)"
    if isinstance(data_type, StructType):
        return _struct_size_sql(f"{value}.", data_type)
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _value_size_sql(f"map_entries({value})", ArrayType(entry_type))
    if not isinstance(data_type, ArrayType):
        return "8"
    item_size_sql = _value_size_sql("_item", data_type.elementType)
    if "_item" not in item_size_sql:
        return f"16L + bigint({item_size_sql}) * nvl(array_size({value}), 0)"
    return (
        f"coalesce(aggregate({value}, 16L, (_sum, _item) -> _sum + {item_size_sql}), 8)"
    )


def total_row_bytes(schema: StructType) -> Column:
    """Aggregate function: estimate total size as 8 bytes per value plus variable-length data."""
    return expr(f"nvl(sum({_struct_size_sql('', schema)}), 0)")
