"""Spark session builders with defaults tuned for the library's jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the call site of every expression slows down loops that build many plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Loops and micro-batches repeat their plans; these settings let them reuse generated classes.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# On small data, code generation and adaptive re-planning take longer than running the query.
_SMALL_DATA_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
}


def build_session(
    app_name: str = "linkloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. Leave ``master`` unset to take it from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def create_small_data_session(spark: SparkSession) -> SparkSession:
    """Derive a session tuned for many short queries on small tables. ``spark`` is unchanged."""
    new_session = spark.newSession()
    inherited_settings = dict(
        spark.conf.getAll.items() - new_session.conf.getAll.items()
    )
    for key, value in (inherited_settings | _SMALL_DATA_SETTINGS).items():
        new_session.conf.set(key, value)
    return new_session
