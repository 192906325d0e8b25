"""Register temporary views and user-defined functions for Spark SQL queries."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from threading import Lock
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, pandas_udf

PERSON_SCHEMA = "name STRING, age INT"

# Prevents another thread from replacing a view before the query that uses it is resolved.
_view_lock = Lock()


class Person(NamedTuple):
    """A typed person record."""

    name: str | None
    age: int


def create_people_df(spark: SparkSession, people: Iterable[Person]) -> DataFrame:
    """Create a DataFrame with 32-bit ages from a list or RDD of person records."""
    return spark.createDataFrame(people, PERSON_SCHEMA)


def register_sql_function(
    spark: SparkSession, name: str, parameters: str, return_type: str, body: str
) -> None:
    """Register a temporary SQL function. Spark inlines it, so there is no call overhead."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({parameters}) RETURNS {return_type} RETURN {body}"
    )


def register_pandas_udf(
    spark: SparkSession, name: str, func: Callable[..., pd.Series], return_type: str
) -> None:
    """Register a function of pandas Series as a UDF, for logic that SQL cannot express."""
    spark.udf.register(name, pandas_udf(func, return_type))


def run_query(query: str, view_name: str, df: DataFrame) -> DataFrame:
    """Create or replace the temporary view ``view_name`` from ``df`` and run a SQL query."""
    with _view_lock:
        df.createOrReplaceTempView(view_name)
        return df.sparkSession.sql(query)


def query_people(people: DataFrame, query: str) -> DataFrame:
    """Run a SQL query that may use the ``person`` view and the ``age_in_two_years`` function."""
    register_sql_function(
        people.sparkSession,
        "age_in_two_years",
        "age INT",
        "BIGINT",
        "CAST(age AS BIGINT) + 2",
    )
    typed_people = people.withColumns(
        {"name": col("name").cast("string"), "age": col("age").cast("int")}
    )
    return run_query(query, "person", typed_people)
