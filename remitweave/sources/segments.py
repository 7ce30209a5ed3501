"""Split files of any size into record-aligned segments, each a small file in the same format.

Three steps run on the executors. The first scans each byte range from every possible parser state.
The second is a prefix scan over the small per-range results: it resolves the actual state, nesting
depth and record count at each range, which give the split points. The third reads the segments.
File content is never shuffled, and a file that fits in one range needs only the last step.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bool_or, col, desc, expr, least
from pyspark.sql.pandas.types import from_arrow_schema

from remitweave.sources import boundaries
from remitweave.sources.boundaries import (
    INVALID_STATE,
    CSV,
    JSON_ARRAY,
    JSON_LINES,
    ScanResult,
)
from remitweave.sources.tree import FileTree

RANGE_BYTES = 8 << 20
# Quarantined files are stored in numbered chunks of roughly this size.
CHUNK_BYTES = 16 << 20

# Estimated cost of opening a file, expressed as an equivalent number of bytes read.
FILE_HEAD_BYTES = 1 << 20

_TASK_BYTES = 128 << 20
_BATCH_BYTES = 4 << 20
_ROW_BYTES = 1024
_INVALID_UTF8 = b"\xff"

_FILE_FIELDS = {
    "file_id": pa.int64(),
    "name": pa.string(),
    "length": pa.int64(),
    "form": pa.string(),
}
_SCANS_BY_STATE_TYPE = pa.list_(
    pa.struct(dict.fromkeys(ScanResult._fields, pa.int64()))
)
_RANGE_SCAN_SCHEMA = pa.schema(
    _FILE_FIELDS
    | {
        "start": pa.int64(),
        "by_state": _SCANS_BY_STATE_TYPE,
        "at_last": _SCANS_BY_STATE_TYPE,
        "can_close": pa.bool_(),
    }
)
_SPLIT_SCHEMA = pa.schema(
    _FILE_FIELDS | dict.fromkeys(("start", "end", "header_end", "before"), pa.int64())
)
_SEGMENT_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "form": pa.string(),
        "before": pa.int64(),
        "body": pa.binary(),
    }
    | {"is_whole": pa.bool_()}
)
_CHUNK_SCHEMA = pa.schema(
    {"file_id": pa.int64(), "piece": pa.int64(), "body": pa.binary()}
)


def read_segments(
    tree: FileTree,
    files_df: DataFrame,
    total_bytes: int,
    range_bytes: int | None = RANGE_BYTES,
) -> DataFrame:
    """Read each segment's `body`, preceding record count in its file (`before`) and `is_whole` flag.

    `files_df` must have `file_id`, `name`, `length` and `form`; `total_bytes` is the estimated read
    cost. Files are not split if `range_bytes` is None. Each CSV segment starts with the file's
    header, and each JSON array segment is itself an array. A file is readable if and only if all
    its segments are: a file that cannot be split gets a segment of invalid UTF-8.
    """
    end_exprs = ("length AS end", "0L AS header_end")
    splits_df = files_df.selectExpr(
        *_FILE_FIELDS, "0L AS start", *end_exprs, "0L AS before"
    )
    if range_bytes:
        is_large = col("length") > range_bytes
        ranges_df = _split_into_ranges(
            files_df.where(is_large).select(*_FILE_FIELDS), range_bytes, total_bytes
        )
        scans_df = ranges_df.mapInArrow(
            partial(_scan_ranges, tree), from_arrow_schema(_RANGE_SCAN_SCHEMA)
        )
        desc_window = Window.partitionBy("file_id").orderBy(desc("start"))
        closes_later = bool_or("can_close").over(
            desc_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        scans_df = scans_df.repartition("file_id").withColumn(
            "closes_later", closes_later
        )
        sorted_df = scans_df.sortWithinPartitions("file_id", "start")
        splits_df = splits_df.where(~is_large).union(
            sorted_df.mapInArrow(_compute_splits, from_arrow_schema(_SPLIT_SCHEMA))
        )
    read_partition = partial(_read_segments, tree)
    segments_df = _repartition_by_bytes(splits_df, total_bytes).mapInArrow(
        read_partition, from_arrow_schema(_SEGMENT_SCHEMA)
    )
    return segments_df.withColumn("body", col("body").cast("string"))


def read_chunks(
    tree: FileTree,
    files_df: DataFrame,
    total_bytes: int,
    piece_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Read entire files as `raw` text chunks, keyed by `file_id` and a 0-based `piece` index."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            row | {"body": boundaries.read_utf8_range(file, row["start"], row["end"])}
            for file, row in tree.opened(batches)
        )
        return _to_record_batches(chunks, _CHUNK_SCHEMA)

    ranges_df = _split_into_ranges(
        files_df.select("file_id", "name", "length"), piece_bytes, total_bytes
    )
    numbered_df = ranges_df.withColumn("piece", expr(f"start div {piece_bytes:d}"))
    chunks_df = numbered_df.mapInArrow(read_partition, from_arrow_schema(_CHUNK_SCHEMA))
    return chunks_df.selectExpr(
        "file_id", "piece", "make_valid_utf8(string(body)) AS raw"
    )


def compute_file_splits(range_scans: Iterable[dict]) -> Iterator[dict]:
    """Chain one file's range scans and split at the first record boundary in each range.

    If the scans show that the file is unreadable, the last split's `end` is None.
    """
    state = depth = start = before = count = 0
    first_starts: list[int] = []
    for row in range_scans:
        is_array = row["form"] == JSON_ARRAY
        has_header = row["form"] == CSV
        unclosed_quote_results = not row["closes_later"] and row["at_last"]
        result = ScanResult(**(unclosed_quote_results or row["by_state"])[state])
        if result.count and depth + result.level == is_array:
            first_starts = [
                *first_starts,
                *[result.first, result.second][: result.count],
            ][:2]
            if count:
                yield _build_split(row, start, result.first, first_starts, before)
                start = result.first
                before = count + is_array - has_header
            count += result.count
        state, depth = result.state, depth + result.depth
        if state == INVALID_STATE:
            break
    yield _build_split(
        row, start, None if state or depth else row["length"], first_starts, before
    )


def read_segment_body(file: pa.NativeFile, split: dict) -> bytes:
    """Read the records of one split as the content of a standalone file."""
    start, end = split["start"], split["end"]
    if end is None or end - start > boundaries.LONGEST_RECORD:
        return _INVALID_UTF8
    content = file.read_at(end - start, start)
    if split["form"] == CSV and start:
        return file.read_at(split["header_end"], 0) + content
    # The parser strips one leading BOM. Prepend one so that a stray mid-file BOM is preserved.
    if split["form"] == JSON_LINES and start:
        return boundaries.BYTE_ORDER_MARK + content
    if split["form"] != JSON_ARRAY or len(content) == split["length"]:
        return content
    # Returning an empty array here would mask an extra comma.
    if b"{" not in content:
        return _INVALID_UTF8
    return (b"[" + content[1:] if start else content) + (
        b"]" if end < split["length"] else b""
    )


def _build_split(
    row: dict, start: int, end: int | None, first_starts: list[int], before: int
) -> dict:
    header_end = first_starts[1] if start else 0
    return row | {
        "start": start,
        "end": end,
        "header_end": header_end,
        "before": before,
    }


def _split_into_ranges(files_df: DataFrame, size: int, total_bytes: int) -> DataFrame:
    start_expr = f"explode(sequence(0L, greatest(length - 1, 0L), {size:d}L)) AS start"
    end = least(col("start") + size, "length")
    return _repartition_by_bytes(
        files_df.selectExpr("*", start_expr).withColumn("end", end), total_bytes
    )


def _repartition_by_bytes(df: DataFrame, total_bytes: int) -> DataFrame:
    """Repartition according to the bytes to be read, since the rows hold only small metadata."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(total_bytes / _TASK_BYTES))
    return df.repartition(num_partitions, "file_id", "start").sortWithinPartitions(
        "file_id", "start"
    )


def _scan_ranges(
    tree: FileTree, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    scans = (
        row
        | boundaries.scan_range(row["form"], file, row["start"], row["end"])._asdict()
        for file, row in tree.opened(batches)
    )
    return _to_record_batches(scans, _RANGE_SCAN_SCHEMA)


def _compute_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    scans_by_file = groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("file_id")
    )
    return _to_record_batches(
        (split for _, scans in scans_by_file for split in compute_file_splits(scans)),
        _SPLIT_SCHEMA,
    )


def _read_segments(
    tree: FileTree, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def read_split(file: pa.NativeFile, split: dict) -> dict:
        is_whole = (split["start"], split["end"]) == (0, split["length"]) and split[
            "end"
        ] <= CHUNK_BYTES
        return split | {"body": read_segment_body(file, split), "is_whole": is_whole}

    return _to_record_batches(
        (read_split(*file_and_split) for file_and_split in tree.opened(batches)),
        _SEGMENT_SCHEMA,
    )


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += _ROW_BYTES + len(row.get("body", b""))
        if size >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, size = [], 0
    if batch:
        yield pa.RecordBatch.from_pylist(batch, schema)
