"""Corpus table schemas and shared helpers for reading and identifying texts and documents."""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    floor,
    lit,
    log2,
    make_valid_utf8,
    sha2,
    struct,
    substring,
)

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
}

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_JVM_COMMANDS = "com.sun.management:type=DiagnosticCommand"

# Per-session stack of the config values saved by active releasing_shuffles contexts, oldest first.
_chains: dict[SparkSession, list[str]] = defaultdict(list)
_chains_lock = Lock()


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary file's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(column, lit(""))


def valid_utf8_text(column: str = "text") -> Column:
    """Return text that Python can decode: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(text_or_empty(column)).alias("text")


def text_key() -> Column:
    """Return a 128-bit hash of ``text`` for identifying exact duplicates."""
    return substring(sha2(text_or_empty(), 256), 1, 32).alias("text_key")


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return struct("*").alias("row")


def take_most_frequent(
    counts: DataFrame, frequency: str, size: Column, size_budget: int
) -> DataFrame:
    """Return a materialized table's most frequent rows whose total ``size`` fits ``size_budget``.

    The cutoff comes from a frequency histogram, because a sort and limit would fetch up to the full
    limit from every partition.
    """
    bucket_col = floor(8 * log2(frequency))
    selected_buckets = []
    for bucket, bucket_size in sorted(
        counts.groupBy(bucket_col).agg(F.sum(size)).collect(), reverse=True
    ):
        size_budget -= bucket_size
        if size_budget >= 0:
            selected_buckets.append(bucket)
    return counts.filter(bucket_col.isin(selected_buckets))


def trim_native_memory(spark: SparkSession) -> bool:
    """Ask the driver JVM to release freed native memory to the OS; return whether it is supported.

    Compiling code for many query plans leaves hundreds of megabytes held by the C allocator. That
    memory is free but still counts toward the container's limit. Equivalent to
    ``jcmd <pid> System.trim_native_heap``.
    """
    jvm = spark._jvm
    mbean_server = jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
    invoke_args = [
        jvm.javax.management.ObjectName(_JVM_COMMANDS),
        "systemTrimNativeHeap",
        None,
        None,
    ]
    # The JDK does not export the MBean server's implementation class, so call it via its interface.
    methods = jvm.java.lang.Class.forName("javax.management.MBeanServer").getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    try:
        invoke_method.invoke(
            mbean_server, jvm.java.util.ArrayList(invoke_args).toArray()
        )
    except Py4JJavaError:
        return False
    return True


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up each query's shuffle files when it finishes, not at a later garbage collection.

    Use this for pipelines that materialize every step, so that only one step's shuffle files take
    up disk space at a time. Native memory used for query planning is released on exit. Contexts may
    overlap; the last one to exit restores the session's original setting.
    """
    with _chains_lock:
        _chains[spark].append(spark.conf.get(_SHUFFLE_CLEANUP_CONF))
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _chains_lock:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, _chains[spark].pop())
    trim_native_memory(spark)
