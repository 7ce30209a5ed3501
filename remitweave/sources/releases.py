"""Atomically replace a set of results in an output directory.

A release is first written in full to its own staging directory under `_releases`, while the old
results stay readable. A single marker file commits it, and its directories are then renamed into
place. A failure before the commit leaves all old results intact. After the commit,
`resolve_result_paths` finds all new results even if renaming was interrupted, and the next release
completes the pending renames first.

Nothing is deleted. Replaced results stay in the release's `old` directory, for a retention policy
to clean up. An output directory supports one writer process at a time, and its filesystem should
provide atomic directory renames.
"""

from __future__ import annotations

import threading
import uuid
from datetime import UTC, datetime
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from remitweave.sources.filesystem import create_marker, exists, list_names, rename

_SPARK_OUTPUT_PREFIXES = ("part-", "_SUCCESS", "_temporary")
_PUBLISH_LOCK = threading.Lock()


class Release:
    """A context manager that publishes its results when the block exits without an error.

    A result's name is its path relative to the output directory, such as `quarantine/files`.
    Results may be written from multiple threads. Raises FileExistsError rather than overwrite a
    directory that contains anything other than Spark output.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark, self.output_dir = spark, output_dir
        self._id = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        self._schemas: dict[str, StructType] = {}

    def __enter__(self) -> Release:
        complete_releases(self.spark, self.output_dir)
        return self

    def __exit__(self, exc_type: type | None, *_) -> None:
        if exc_type is None:
            with _PUBLISH_LOCK:
                create_marker(
                    self.spark, f"{_pending_path(self.output_dir)}/{self._id}"
                )
            complete_releases(self.spark, self.output_dir)

    def table(self, name: str, df: DataFrame) -> None:
        """Stage a Parquet table that replaces any existing one on commit."""
        self._schemas[name] = df.schema
        df.write.parquet(self._draft("new", name))

    def json(self, name: str, df: DataFrame) -> None:
        """Stage a JSON Lines export, with explicit nulls, that replaces any existing one on commit."""
        df.write.json(self._draft("new", name), ignoreNullFields=False)

    def extend(self, name: str, df: DataFrame) -> None:
        """Stage rows to append to a Parquet table on commit, without rewriting the table."""
        df.write.parquet(self._draft("added", name))

    def read(self, name: str) -> DataFrame:
        """Read a table published by this release."""
        return self.spark.read.schema(self._schemas[name]).parquet(
            f"{self.output_dir}/{name}"
        )

    def _draft(self, how: str, name: str) -> str:
        target_dir = f"{self.output_dir}/{name}"
        for entry in list_names(self.spark, target_dir):
            if not entry.startswith(_SPARK_OUTPUT_PREFIXES):
                raise FileExistsError(
                    f"{target_dir} holds {entry!r}, which is not an earlier result"
                )
        return (
            f"{_release_path(self.output_dir, self._id)}/{how}/{quote(name, safe='')}"
        )


def resolve_result_paths(spark: SparkSession, output_dir: str, name: str) -> list[str]:
    """Return a result's current directories: its final path, unless renaming was interrupted."""
    paths = [f"{output_dir}/{name}"]
    for release_id in sorted(list_names(spark, _pending_path(output_dir))):
        release_dir = _release_path(output_dir, release_id)
        encoded_name = quote(name, safe="")
        if exists(spark, f"{release_dir}/new/{encoded_name}"):
            paths = [f"{release_dir}/new/{encoded_name}"]
        if exists(spark, f"{release_dir}/added/{encoded_name}"):
            paths.append(f"{release_dir}/added/{encoded_name}")
    return paths


def complete_releases(spark: SparkSession, output_dir: str) -> None:
    """Finish the pending renames of committed releases. Safe to retry after an interruption."""
    with _PUBLISH_LOCK:
        for release_id in sorted(list_names(spark, _pending_path(output_dir))):
            release_dir = _release_path(output_dir, release_id)
            for encoded_name in list_names(spark, f"{release_dir}/new"):
                target_dir = f"{output_dir}/{unquote(encoded_name)}"
                if exists(spark, target_dir):
                    rename(spark, target_dir, f"{release_dir}/old/{encoded_name}")
                rename(spark, f"{release_dir}/new/{encoded_name}", target_dir)
            for encoded_name in list_names(spark, f"{release_dir}/added"):
                source_dir, target_dir = (
                    f"{release_dir}/added/{encoded_name}",
                    f"{output_dir}/{unquote(encoded_name)}",
                )
                for filename in set(list_names(spark, source_dir)) - {"_SUCCESS"}:
                    rename(
                        spark, f"{source_dir}/{filename}", f"{target_dir}/{filename}"
                    )
            rename(
                spark,
                f"{_pending_path(output_dir)}/{release_id}",
                f"{release_dir}/published",
            )


def _pending_path(output_dir: str) -> str:
    return f"{output_dir}/_releases/pending"


def _release_path(output_dir: str, release_id: str) -> str:
    return f"{output_dir}/_releases/{release_id}"
