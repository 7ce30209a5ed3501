"""Ingest a directory of invoice, payment and note files.

A file is assigned to the feed mentioned in its name, or else in the nearest ancestor directory that
mentions one, ignoring case: `invoices.csv`, `payments/2025/03.csv`, `_Notes-12.JSON`. The input
directory itself is used only if its whole name matches a feed. Files are ordered by a natural sort
of their paths. Hidden files are not skipped: every file is either loaded or quarantined with a
reason. Uncommitted output from another Spark job, under `_temporary`, is always quarantined.

CSV files, JSON arrays and JSON Lines (`.jsonl`) of any size are split into segments and read in
parallel. Records, record numbers and rejection reasons do not depend on how a file is split. For
JSON Lines, `record_no` is the line number.
"""

from __future__ import annotations

import posixpath
from collections import defaultdict
from collections.abc import Sequence
from functools import partial

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    concat,
    count_if,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from remitweave.functions.text import first_match
from remitweave.scaling.joins import lookup
from remitweave.scaling.ordered import number_rows
from remitweave.scaling.scratch import run_concurrently, stage_with_metrics, stage
from remitweave.sources import uploads
from remitweave.sources.boundaries import CSV, JSON_ARRAY, JSON_LINES
from remitweave.sources.feeds import INVOICES, LEDGER_FEEDS, NOTES, PAYMENTS, Feed
from remitweave.sources.segments import (
    FILE_HEAD_BYTES,
    RANGE_BYTES,
    read_chunks,
    read_segments,
)
from remitweave.sources.tree import FileTree

UNKNOWN_FEED = "other"

_TEXT_FORMATS = (CSV, JSON_ARRAY, JSON_LINES, "tsv", "txt")


def parse_folder(
    spark: SparkSession, input_dir: str, range_bytes: int = RANGE_BYTES
) -> dict[str, DataFrame]:
    """Return parsed records keyed by feed name, in the same format as `uploads.parse_uploads`."""
    return SourceFolder(spark, input_dir, range_bytes).parse()


class SourceFolder:
    """The files under an input directory. The listing stays in Spark; only totals are collected.

    Raises FileNotFoundError if `needs_ledger` is set and there are no invoice or payment files.
    See `FileTree` for the `storage` parameter.

    Attributes:
        catalogue: each file's `file_id`, `path`, `length` and `kind` (a feed name or 'other').
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        range_bytes: int = RANGE_BYTES,
        needs_ledger: bool = True,
        storage: fs.FileSystem | None = None,
    ):
        self._spark = spark
        self._range_bytes = range_bytes
        self._tree = FileTree(spark, input_dir, storage)
        files_df = self._tree.walk(spark).withColumns(
            _file_metadata_columns(self._tree.location)
        )
        sort_keys = [_natural_sort_key(lower("name")), "name"]
        self._files = stage(number_rows(files_df, "file_id", order=sort_keys))
        path = concat(lit(f"{self._tree.location}/"), "name").alias("path")
        self.catalogue = self._files.select("file_id", path, "length", "kind")

        self._work = defaultdict(int)
        self._longest = defaultdict(int)
        totals_df = self._files.groupBy("kind").agg(_work(), F.max("length"))
        for kind, read_cost, max_length in totals_df.collect():
            self._work[kind], self._longest[kind] = read_cost, max_length
        if needs_ledger and not {INVOICES.name, PAYMENTS.name} & set(self._work):
            raise FileNotFoundError(
                f"{input_dir} holds no invoice or payment CSV files"
            )

    def parse(self, date_formats: Sequence[str] = ()) -> dict[str, DataFrame]:
        """Parse and stage each feed (see `parse_folder`). An unreadable file has a row per `piece`."""
        jobs = (partial(self._parse, feed, date_formats) for feed in LEDGER_FEEDS)
        return dict(
            zip(
                (feed.name for feed in LEDGER_FEEDS),
                run_concurrently(self._spark, *jobs),
            )
        )

    def unclaimed(self) -> DataFrame:
        """Return the files that match no feed, in the format of `uploads.get_rejected_records`.

        Text files include their content. For other files, such as archives, only the catalogue
        entry is kept.
        """
        files_df = self._of_kind(UNKNOWN_FEED)
        is_text = col("form").isin(*_TEXT_FORMATS)
        text_df = read_chunks(
            self._tree, files_df.filter(is_text), self._work[UNKNOWN_FEED]
        )
        non_text_df = files_df.filter(~is_text).selectExpr(
            "file_id", "0L", "string(NULL)"
        )
        return text_df.union(non_text_df).selectExpr(
            *(
                "file_id",
                "0L AS record_no",
                f"'{UNKNOWN_FEED}' AS kind",
                "'unknown_file' AS reason",
            ),
            *("raw", "piece"),
        )

    def _parse(self, feed: Feed, date_formats: Sequence[str]) -> DataFrame:
        files_df = self._of_kind(feed.name)
        read_cost = self._work[feed.name]
        range_bytes = (
            self._range_bytes if self._longest[feed.name] > self._range_bytes else None
        )
        parsed_df = _parse_segments(
            read_segments(self._tree, files_df, read_cost, range_bytes),
            feed,
            date_formats,
        )
        parsed_df, (corrupt_count,) = stage_with_metrics(
            parsed_df, count_if("spoils_file")
        )
        if not corrupt_count:
            return parsed_df.drop("spoils_file")

        corrupt_ids_df = parsed_df.filter("spoils_file").select("file_id").distinct()
        corrupt_files_df, (read_cost,) = stage_with_metrics(
            files_df.join(corrupt_ids_df, "file_id", "left_semi"), _work()
        )
        chunks_df = read_chunks(self._tree, corrupt_files_df, read_cost)
        rejected_df = chunks_df.selectExpr(
            "*", "0L AS record_no", f"'{uploads.BAD_FILE}' AS reason"
        )
        remaining_df = lookup(
            parsed_df.drop("spoils_file"), corrupt_files_df, "file_id", how="left_anti"
        )
        return remaining_df.unionByName(rejected_df, allowMissingColumns=True)

    def _of_kind(self, kind: str) -> DataFrame:
        return self._files.filter(col("kind") == kind)


def _parse_segments(
    segments_df: DataFrame, feed: Feed, date_formats: Sequence[str]
) -> DataFrame:
    """Parse each segment as a file. Unreadable segments set `spoils_file` unless `is_whole` is true."""
    files_df = segments_df.withColumn(
        "file_id", struct("file_id", "before", "is_whole")
    )
    if feed is NOTES:
        parsed_df = uploads.parse_note_files(
            files_df, in_lines=col("form") == JSON_LINES
        )
    else:
        parsed_df = uploads.parse_csv_files(files_df, feed, date_formats)
    invalidates_file = col("reason").eqNullSafe(uploads.BAD_FILE) & ~col(
        "file_id.is_whole"
    )
    return parsed_df.withColumns(
        {
            "file_id": col("file_id.file_id"),
            "record_no": col("file_id.before") + col("record_no"),
            "raw": when(~invalidates_file, col("raw")),
            "piece": lit(0).cast("long"),
            "spoils_file": invalidates_file,
        }
    )


def _work() -> Column:
    """Return an aggregate expression that estimates the cost of reading the files, in bytes."""
    return F.sum(col("length") + FILE_HEAD_BYTES)


def _file_metadata_columns(root: str) -> dict[str, Column]:
    """Derive the `form` (file extension) and `kind` (feed name) columns from each file's path."""
    name = lower("name")
    feed_names = [feed.name for feed in LEDGER_FEEDS]
    feed_matches = transform(
        split(name, "/"), lambda part: first_match(part, "|".join(feed_names))
    )
    root_name = posixpath.basename(root).lower()
    nearest_match = try_element_at(array_compact(feed_matches), lit(-1))
    kind = coalesce(
        nearest_match, lit(root_name if root_name in feed_names else UNKNOWN_FEED)
    )
    extension = regexp_extract(name, r"\.([^./]*)\z", 1)
    is_supported = when(
        kind == NOTES.name, extension.isin(JSON_ARRAY, JSON_LINES)
    ).otherwise(extension == CSV)
    is_committed = ~name.rlike("(^|/)_temporary/")
    return {
        "form": extension,
        "kind": when(is_supported & is_committed, kind).otherwise(UNKNOWN_FEED),
    }


def _natural_sort_key(path: Column) -> Column:
    """Build a natural sort key by zero-padding every number to 20 digits."""
    padded = regexp_replace(path, r"\d+", "0" * 19 + "$0")
    return regexp_replace(padded, r"0*(\d{20,})", "$1")
