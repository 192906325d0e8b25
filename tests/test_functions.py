"""Tests for column expressions against hand-computed values. Malformed JSON is synthetic."""

from datetime import datetime

import pandas as pd
from pyspark.sql.types import StructType

from linkloom.functions.communities import modularity_gain, format_vertex_state
from linkloom.functions.json import (
    is_json_object,
    parse_json_object,
    to_json_record,
    cast_fields,
)
from linkloom.functions.numbers import integer_mean, square
from linkloom.functions.text import split_words
from linkloom.functions.times import parse_feed_time, seconds_between
from linkloom.operators import sql
from linkloom.sources.tables import create_literal_table
from tests.support import as_dict, get_physical_plan, collect_rows


def evaluate_expression(spark, expression, inputs, input_type="STRING"):
    df = create_literal_table(
        spark, [(value,) for value in inputs], f"value {input_type}"
    )
    return as_dict(df.select("value", expression))


def test_split_words_splits_on_ascii_whitespace_only(spark):
    expected = {
        "a b  a": ["a", "b", "a"],
        "": [],
        " \t": [],
        "A\x0bb.\xa0c": ["A", "b.\xa0c"],
    }
    assert evaluate_expression(spark, split_words("value"), expected) == expected


def test_split_words_accepts_custom_separator(spark):
    assert evaluate_expression(spark, split_words("value", r"[.,]"), ["a b.c,,d"]) == {
        "a b.c,,d": ["a b", "c", "d"]
    }


def test_square_does_not_overflow(spark):
    expected = {-3: 9, 50_000: 2_500_000_000, -(2**31): 2**62, None: None}
    assert evaluate_expression(spark, square("value"), expected, "INT") == expected


def test_integer_mean_truncates_toward_zero_and_does_not_overflow(spark):
    groups = {"up": [1, 2, 3, 4], "down": [-3, -4], "huge": [2**62] * 4, "none": [None]}
    rows = [(name, value) for name, values in groups.items() for value in values]
    means = (
        create_literal_table(spark, rows, "bag STRING, n BIGINT")
        .groupBy("bag")
        .agg(integer_mean("n"))
    )

    assert as_dict(means) == {"up": 2, "down": -3, "huge": 2**62, "none": None}


def test_is_json_object_requires_single_well_formed_object(spark):
    valid_lines = ["{}", ' {"a": [1, {"b": null}]}\r', '{"a": 1, "a": 2}']
    invalid_lines = [
        "",
        "null",
        "[{}]",
        "{}{}",
        "{},{}",
        "{}]",
        "{} x",
        '{"a": 1',
        "{'a': 1}",
    ]
    invalid_lines += [
        '{"a": 1,}',
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": "\t"}',
        '{},{"_line_hash": 0}]',
    ]

    assert evaluate_expression(
        spark, is_json_object("value"), valid_lines + invalid_lines
    ) == {line: line in valid_lines for line in valid_lines + invalid_lines}


def test_syntax_error_in_schema_field_rejects_line(spark):
    schema = StructType.fromDDL("n BIGINT, s STRING, inner STRUCT<b: BOOLEAN>")
    malformed = ['{"s": "open\t, "n": 1}', '{"n": 1, "inner": {4, "b": true}}']
    assert evaluate_expression(
        spark, parse_json_object("value", schema), malformed
    ) == dict.fromkeys(malformed)


def test_cast_fields_returns_null_on_type_mismatch(spark):
    schema = StructType.fromDDL("n BIGINT, s STRING, inner STRUCT<b: BOOLEAN>")
    expected = {
        '{"inner": {"b": true}, "s": "\\u00e9", "n": 9007199254740993}': (
            2**53 + 1,
            "é",
            (True,),
        ),
        '{"n": "1", "s": 1, "inner": {"b": "true"}}': (None, None, (None,)),
        '{"inner": [true], "n": 1.0, "s": ""}': (None, "", (None,)),
    }
    typed_fields = cast_fields(parse_json_object("value", schema), schema)
    assert evaluate_expression(spark, typed_fields, expected) == expected


def test_to_json_record_preserves_field_order_and_nulls(spark):
    people = create_literal_table(spark, [("ann", 58), (None, 7)], sql.PERSON_SCHEMA)
    assert collect_rows(people.select(to_json_record("name", "age"))) == [
        ('{"name":"ann","age":58}',),
        ('{"name":null,"age":7}',),
    ]


def test_parse_feed_time(spark):
    expected = {
        "Mar 7, 2024 4:05:09 PM": datetime(2024, 3, 7, 16, 5, 9),
        "Feb 29, 2024 12:00:00 AM": datetime(2024, 2, 29),
        "Dec 31, 1999 12:59:59 PM": datetime(1999, 12, 31, 12, 59, 59),
        "": None,
        **dict.fromkeys(
            ["Feb 29, 2023 1:00:00 AM", "Mar 7, 2024 13:05:09 PM", "2024-03-07", None]
        ),
        **dict.fromkeys(
            ["Mar 7, 2024 4:05:60 PM", "Mar 7, 2024 4:05:09 PM\n", "March 7, 2024"]
        ),
    }
    assert evaluate_expression(spark, parse_feed_time("value"), expected) == expected


def test_seconds_between_truncates_toward_zero(spark):
    start = "2024-03-10 01:00:00"
    end = "2024-03-10 01:00:01.9"
    timestamps = create_literal_table(
        spark, [(start, end), (end, start)], "a TIMESTAMP_NTZ, b TIMESTAMP_NTZ"
    )
    assert collect_rows(timestamps.select(seconds_between("a", "b"))) == [(1,), (-1,)]


def test_modularity_gain_is_exact_beyond_64_bits(spark):
    total_weight = 9 * 10**18
    weight = 10**18 + 1
    degree = 2 * 10**18 + 3
    sigma_tot = 5 * 10**18 + 7
    candidate_moves = create_literal_table(
        spark,
        [(is_current, weight, degree, sigma_tot) for is_current in (True, False)],
        "is_current BOOLEAN, weight BIGINT, degree BIGINT, sigma_tot BIGINT",
    )
    assert as_dict(
        candidate_moves.select("is_current", modularity_gain(total_weight))
    ) == {
        True: weight * total_weight - degree * (sigma_tot - degree),
        False: weight * total_weight - degree * sigma_tot,
    }


def test_format_vertex_state(spark):
    schema = "community INT, sigma_tot INT, internal_weight INT, node_weight INT"
    assert collect_rows(
        create_literal_table(spark, [(-4, 9, 2, 7)], schema).select(
            format_vertex_state()
        )
    ) == [("{community:-4, communitySigmaTot:9, internalWeight:2, nodeWeight:7}",)]


def test_query_people_evaluates_sql_function_without_python_udf(spark):
    people = sql.create_people_df(spark, [sql.Person("ann", 87), sql.Person(None, 7)])
    result = sql.query_people(people, "SELECT name, age_in_two_years(age) FROM person")

    assert people.dtypes == [("name", "string"), ("age", "int")]
    assert as_dict(result) == {"ann": 89, None: 9}
    assert "EvalPython" not in get_physical_plan(result)
    assert collect_rows(
        spark.sql("SELECT age_in_two_years(23), age_in_two_years(NULL)")
    ) == [(25, None)]


def test_registered_pandas_udf_is_callable_from_sql(spark):
    def to_uppercase(names: pd.Series) -> pd.Series:
        return names.str.upper()

    sql.register_pandas_udf(spark, "shout", to_uppercase, "string")
    assert collect_rows(spark.sql("SELECT shout('ann'), shout(string(NULL))")) == [
        ("ANN", None)
    ]
