"""Recursive directory listing and file access on executors.

Spark's built-in readers hold the full file listing in one process and skip names that begin with
`_` or `.`. This module represents each file as a row instead. Each level of the tree is listed by
one Spark job, which distributes that level's directories across tasks.

Symlinks are followed on mounted filesystems. A broken or cyclic symlink is listed as an empty
file, so that it is reported and does not cause infinite recursion.
"""

from __future__ import annotations

import math
import os
import posixpath
from collections.abc import Iterator
from functools import reduce
from itertools import groupby, islice
from operator import itemgetter
from pathlib import PurePosixPath
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, lit
from pyspark.sql.pandas.types import from_arrow_schema

from remitweave.scaling.scratch import stage_with_metrics
from remitweave.sources.filesystem import resolve_uri

# Maps URI schemes with a native Arrow client to Arrow's scheme name. Others use libhdfs.
_ARROW_SCHEMES = {"s3": "s3", "s3a": "s3", "gs": "gs", "abfs": "abfs", "abfss": "abfss"}

_FOLDERS_PER_TASK = 500
_ENTRIES_PER_BATCH = 10_000
_ENTRY_SCHEMA = pa.schema(
    {"name": pa.string(), "length": pa.int64(), "is_folder": pa.bool_()}
)

# Non-UTF-8 bytes in file names are encoded as private-use characters to round-trip through Spark.
_SURROGATE_TO_PLACEHOLDER = {
    0xDC00 + byte: 0x10FE00 + byte for byte in range(0x80, 0x100)
}
_PLACEHOLDER_TO_SURROGATE = {
    placeholder: surrogate
    for surrogate, placeholder in _SURROGATE_TO_PLACEHOLDER.items()
}


class FileTree:
    """A directory tree that is accessible from all executors.

    Tasks use the Arrow filesystem for the URI, which reads credentials from their environment.
    To configure one yourself, pass it as `storage`; `folder` is then a path within it.

    Raises:
        FileNotFoundError: If `folder` is not a directory.
    """

    def __init__(
        self, spark: SparkSession, folder: str, storage: fs.FileSystem | None = None
    ):
        uri = folder if storage else resolve_uri(spark, folder)
        self.location = (uri if storage else unquote(uri)).rstrip("/")
        self._storage, self._root = (
            (storage, folder) if storage else _resolve_filesystem(uri)
        )
        self._is_mounted = isinstance(self._storage, fs.LocalFileSystem)
        if self._storage.get_file_info(self._root).type != fs.FileType.Directory:
            raise FileNotFoundError(f"{folder} is not a folder")

    def walk(self, spark: SparkSession) -> DataFrame:
        """List all files recursively, with their root-relative path (`name`) and `length`."""
        folders = spark.range(1).select(lit("").alias("name"))
        folder_count = 1
        file_dfs = []
        while folder_count:
            min_tasks = min(folder_count, spark.sparkContext.defaultParallelism)
            partitioned = folders.repartition(
                max(min_tasks, math.ceil(folder_count / _FOLDERS_PER_TASK)), "name"
            )
            entries = partitioned.mapInArrow(
                self._list, from_arrow_schema(_ENTRY_SCHEMA)
            )
            staged_entries, (folder_count,) = stage_with_metrics(
                entries, count_if("is_folder")
            )
            folders = staged_entries.where("is_folder").select("name")
            file_dfs.append(staged_entries.where("NOT is_folder").drop("is_folder"))
        return reduce(DataFrame.union, file_dfs)

    def opened(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.NativeFile, dict]]:
        """Yield (open file, row) for each row with a file's `name` and `length`. Runs in a task.

        Files are read in several passes, so this raises OSError if a file's size has changed.
        """
        rows = (row for batch in batches for row in batch.to_pylist())
        for (name, length), file_rows in groupby(rows, itemgetter("name", "length")):
            with self._open(name) if length else pa.BufferReader(b"") as file:
                if file.size() != length:
                    raise OSError(f"{name} changed while it was being read")
                yield from ((file, row) for row in file_rows)

    def _open(self, name: str) -> pa.NativeFile:
        if self._is_mounted:
            return pa.OSFile(self._on_disk(name))
        return self._storage.open_input_file(posixpath.join(self._root, name))

    def _list(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        list_entries = (
            self._mounted_entries if self._is_mounted else self._stored_entries
        )
        folders = (name for batch in batches for name in batch["name"].to_pylist())
        entries = (
            (posixpath.join(folder, name), length, is_folder)
            for folder in folders
            for name, length, is_folder in list_entries(folder)
        )
        while chunk := list(islice(entries, _ENTRIES_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), schema=_ENTRY_SCHEMA)

    def _stored_entries(self, folder: str) -> Iterator[tuple[str, int, bool]]:
        path = posixpath.join(self._root, folder).rstrip("/") or "/"
        for entry in self._storage.get_file_info(fs.FileSelector(path)):
            yield entry.base_name, entry.size or 0, entry.type == fs.FileType.Directory

    def _mounted_entries(self, folder: str) -> Iterator[tuple[str, int, bool]]:
        """List a mounted directory lazily with `os.scandir`.

        Arrow's listing would skip broken symlinks and load all entries into memory at once.
        """
        ancestors = (folder, *map(str, PurePosixPath(folder).parents))
        resolved_ancestors = {
            os.path.realpath(self._on_disk(ancestor)) for ancestor in ancestors
        }
        with os.scandir(self._on_disk(folder)) as entries:
            for entry in entries:
                length = os.path.getsize(entry) if os.path.isfile(entry) else 0
                is_folder = (
                    os.path.isdir(entry)
                    and os.path.realpath(entry) not in resolved_ancestors
                )
                name = entry.name.decode(errors="surrogateescape").translate(
                    _SURROGATE_TO_PLACEHOLDER
                )
                yield name, length, is_folder

    def _on_disk(self, name: str) -> bytes:
        path = posixpath.join(self._root, name.translate(_PLACEHOLDER_TO_SURROGATE))
        return path.encode(errors="surrogateescape")


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    parts = urlsplit(uri)
    if parts.scheme == "file":
        return fs.LocalFileSystem(), unquote(parts.path)
    if parts.scheme in _ARROW_SCHEMES:
        return fs.FileSystem.from_uri(
            parts._replace(scheme=_ARROW_SCHEMES[parts.scheme]).geturl()
        )
    return fs.HadoopFileSystem(f"{parts.scheme}://{parts.netloc}", 0), unquote(
        parts.path
    )
