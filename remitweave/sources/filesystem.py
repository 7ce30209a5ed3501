"""Hadoop FileSystem helpers to list, rename and create markers on any configured storage."""

from __future__ import annotations

from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """List the names of a directory's direct children, or an empty list if it does not exist."""
    return [status.getPath().getName() for status in _entries(spark, directory)]


def count_names(spark: SparkSession, directory: str) -> int:
    """Count the names `list_names` would return, without fetching each one from the JVM."""
    return len(_entries(spark, directory))


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.exists(path)


def resolve_uri(spark: SparkSession, location: str) -> str:
    """Return a fully qualified URI that is independent of the default filesystem and mount table."""
    fs, path = _get_filesystem_and_path(spark, location)
    if not fs.exists(path):
        raise FileNotFoundError(f"{location} does not exist")
    is_viewfs = fs.getUri().getScheme() == "viewfs"
    path = fs.resolvePath(path) if is_viewfs else fs.makeQualified(path)
    return path.toUri().toString()


def split_path(spark: SparkSession, location: str) -> tuple[str, str]:
    """Split a location into its parent directory and base name."""
    fs, path = _get_filesystem_and_path(spark, location)
    path = fs.makeQualified(path)
    return path.getParent().toString(), path.getName()


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, path = _get_filesystem_and_path(spark, location)
    fs.create(path, False).close()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, creating parent directories. The target must not exist."""
    fs, path = _get_filesystem_and_path(spark, target)
    if fs.exists(path):
        raise FileExistsError(target)
    fs.mkdirs(path.getParent())
    if not fs.rename(_get_filesystem_and_path(spark, source)[1], path):
        raise OSError(f"{source} could not be renamed to {target}")


def _entries(spark: SparkSession, directory: str) -> Sequence[JavaObject]:
    fs, path = _get_filesystem_and_path(spark, directory)
    return fs.listStatus(path) if fs.exists(path) else []


def _get_filesystem_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
