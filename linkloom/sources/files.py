"""File and directory operations for any file system supported by the Hadoop client."""

from __future__ import annotations

import logging
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_log = logging.getLogger(__name__)

SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at a path."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def require_paths_absent(spark: SparkSession, *paths: str | None) -> None:
    """Fail before any work is done if one of a job's outputs already exists."""
    for path in paths:
        if path and exists(spark, path):
            raise FileExistsError(f"output already exists: {path}")


def make_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory within the same file system."""
    file_system, hadoop_path = resolve_hadoop_path(spark, source)
    if not file_system.rename(hadoop_path, resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def is_committed(spark: SparkSession, directory: str) -> bool:
    """Return whether a directory has the ``_SUCCESS`` marker of a committed write."""
    return exists(spark, f"{directory}/_SUCCESS")


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """Return the names of a directory's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    # Join the paths in the JVM to avoid several Py4J calls per entry.
    statuses = file_system.listStatus(hadoop_path)
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined_paths = (
        getattr(spark._jvm, "scala.collection.mutable.ArraySeq")
        .make(paths)
        .mkString("\0")
    )
    return [path.rpartition("/")[2] for path in joined_paths.split("\0") if path]


def archive_incomplete_output(spark: SparkSession, directory: str) -> None:
    """Rename an interrupted run's output directory, keeping its files, so the path is reusable."""
    if exists(spark, directory):
        parent, _, name = directory.rstrip("/").rpartition("/")
        archive_path = f"{parent or '.'}/_unfinished-{name}-{uuid.uuid4().hex[:8]}"
        rename(spark, directory, archive_path)
        _log.warning("%s was left unfinished; it is now %s", directory, archive_path)


def writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that creates a ``_SUCCESS`` marker regardless of the cluster default."""
    return df.write.option(SUCCESS_MARKER_KEY, "true")


def prepare_output_if_needed(spark: SparkSession, directory: str) -> bool:
    """Return whether a restartable job must write a directory, archiving any incomplete output."""
    if is_committed(spark, directory):
        return False
    archive_incomplete_output(spark, directory)
    return True


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path exists."""
    writer_with_success_marker(df).parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)
