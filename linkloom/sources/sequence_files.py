"""Read and write Hadoop SequenceFiles with ``Text`` keys and ``IntWritable`` values.

Spark supports this format only through the RDD API, so this module wraps the RDD calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

_KEY_CLASS = "org.apache.hadoop.io.Text"
_VALUE_CLASS = "org.apache.hadoop.io.IntWritable"
_OUTPUT_FORMAT = "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat"


def write_sequence_files(
    df: DataFrame, key_col: str, value_col: str, path: str
) -> None:
    """Write two columns to a new directory. The format has no nulls, so such rows are dropped."""
    pairs_df = df.select(
        col(key_col).cast("string"), col(value_col).cast("int")
    ).dropna()
    pairs_df.rdd.map(tuple).saveAsNewAPIHadoopFile(
        path, _OUTPUT_FORMAT, _KEY_CLASS, _VALUE_CLASS
    )


def read_sequence_files(
    spark: SparkSession, path: str, key_col: str, value_col: str
) -> DataFrame:
    """Read a directory into a string column ``key_col`` and an integer column ``value_col``."""
    pairs_rdd = spark.sparkContext.sequenceFile(path, _KEY_CLASS, _VALUE_CLASS)
    schema = StructType().add(key_col, "string").add(value_col, "integer")
    return spark.createDataFrame(pairs_rdd, schema, verifySchema=False)
