"""Ingestion receipts: the read state and record counts of each delivered file."""

from __future__ import annotations

import warnings
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    flatten,
    isnull,
    lit,
    size,
    sort_array,
    when,
    zeroifnull,
)

from remitweave.functions.identifiers import invoice_id_lengths
from remitweave.functions.logic import holds
from remitweave.operators import intake
from remitweave.scaling.scratch import run_concurrently, stage
from remitweave.sources import uploads
from remitweave.sources.feeds import INVOICES, LEDGER_FEEDS, NOTES, PAYMENTS, Feed

READ = "read"
UNKNOWN_KIND = "unknown_kind"
COUNT_COLUMNS = (
    "unreadable_count",
    "repeat_count",
    "rejected_count",
    "accepted_count",
    "with_id_count",
    "other_length_count",
)

# The column expected to contain an invoice id in each feed.
_ID_COLUMN_BY_FEED = {
    INVOICES.name: "invoice_id",
    PAYMENTS.name: "reference",
    NOTES.name: "text",
}


class FileNotRead(UserWarning):
    """A delivered file was skipped because it matches no feed or is unreadable."""


class NoInvoiceIds(UserWarning):
    """No payment references an id of the expected length. `found` lists the observed lengths."""

    def __init__(self, expected: int, found: list[int]):
        hint = f", but some hold ids of {' or '.join(map(str, found))}" if found else ""
        super().__init__(
            f"no payment reference holds an invoice id of {expected} digits{hint}; "
            "if your ids have another length, set id_digits (--id-digits)"
        )
        self.found = found


def build_receipts(
    files: DataFrame, parsed: Mapping[str, DataFrame], id_digits: int
) -> DataFrame:
    """Return `files` with each file's `state`, `COUNT_COLUMNS` and observed `id_lengths`.

    Each record in a successfully read file is counted as unreadable, a duplicate of an earlier
    record in any file, rejected for a missing or conflicting id, or accepted. Notes are never
    deduplicated or rejected. Among accepted records, `with_id_count` counts those containing an
    invoice id of `id_digits` digits, and `other_length_count` those with only other id lengths.
    """
    count_tasks = (
        partial(_count_records_per_file, parsed[feed.name], feed, id_digits)
        for feed in LEDGER_FEEDS
    )
    file_counts = reduce(
        DataFrame.union, run_concurrently(files.sparkSession, *count_tasks)
    )
    state = (
        when(~holds(col("kind").isin(*_ID_COLUMN_BY_FEED)), UNKNOWN_KIND)
        .when(col("is_bad"), uploads.BAD_FILE)
        .otherwise(READ)
    )
    return files.join(file_counts, "file_id", "left").select(
        *files.columns,
        state.alias("state"),
        *(zeroifnull(name).alias(name) for name in COUNT_COLUMNS),
        coalesce("id_lengths", array()).alias("id_lengths"),
    )


def warn_on_delivery_issues(receipts: DataFrame, id_digits: int) -> None:
    """Warn for each skipped file, and if no payment references an id of the expected length."""
    for file in receipts.filter(col("state") != READ).sort("file_id").toLocalIterator():
        name = file.asDict().get("path") or f"file {file.file_id} ({file.kind})"
        warnings.warn(FileNotRead(f"{name} was not read: {file.state}"), stacklevel=3)
    payment_files = receipts.filter(col("kind") == PAYMENTS.name)
    if payment_files.filter("with_id_count > 0").isEmpty():
        warn_on_id_length_mismatch(payment_files.select("id_lengths"), id_digits)


def warn_on_id_length_mismatch(lengths: DataFrame, id_digits: int) -> None:
    """Warn that no id has `id_digits` digits. `lengths` has one array column of id lengths."""
    found = lengths.select(explode(lengths[0])).distinct().collect()
    warnings.warn(
        NoInvoiceIds(id_digits, sorted(length for (length,) in found)), stacklevel=4
    )


def _count_records_per_file(parsed: DataFrame, feed: Feed, id_digits: int) -> DataFrame:
    """Count a feed's records per file, deriving duplicates by subtraction to avoid a lookup."""
    parsed = stage(parsed.drop("raw"))
    accepted = rows = uploads.as_feed(parsed)
    rejected = rows.limit(0)
    if feed.id_column:
        checked = stage(intake.detect_id_conflicts(rows, feed))
        accepted = intake.accepted(checked)
        rejected = intake.rejected(rows, checked, feed)

    lengths = invoice_id_lengths(_ID_COLUMN_BY_FEED[feed.name]).alias("lengths")
    step_dfs = (
        parsed.selectExpr("file_id", "'parsed' AS step", "reason"),
        rejected.selectExpr("seq.file_id", "'rejected' AS step"),
        accepted.select("seq.file_id", lit("accepted").alias("step"), lengths),
    )
    is_bad_file = col("reason") == uploads.BAD_FILE
    has_id = array_contains("lengths", id_digits)
    is_parsed = col("step") == "parsed"
    count_exprs = (
        count_if(~is_bad_file),
        count_if(is_parsed & isnull("reason")) - count_if(~is_parsed),
        count_if(col("step") == "rejected"),
        count_if(col("step") == "accepted"),
        count_if(has_id),
        count_if(~has_id & (size("lengths") > 0)),
    )
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), step_dfs)
        .groupBy("file_id")
        .agg(
            bool_or(is_bad_file).alias("is_bad"),
            *(expr.alias(name) for name, expr in zip(COUNT_COLUMNS, count_exprs)),
            sort_array(array_distinct(flatten(collect_set("lengths")))).alias(
                "id_lengths"
            ),
        )
    )
