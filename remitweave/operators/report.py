"""Aggregate cases into the report: one record per invoice and one per orphan payment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from remitweave.functions.numbers import round_to_hundredths
from remitweave.scaling.joins import lookup

RECORD_KEY = ("invoice_id", "orphan_payment_id")
RECORD_VALUES = (
    "matched_payment_ids",
    "status",
    "confidence",
    "remaining_balance",
    "suggested_action",
    "explanation",
)
RECORD_COLUMNS = (*RECORD_KEY, *RECORD_VALUES)


def first_case_value(value: Column | str) -> Column:
    """Aggregate to the `value` of the earliest payment's case, or of an unpaid invoice's case."""
    # The struct keeps min_by from skipping the null payment_seq of an unpaid invoice.
    return min_by(value, struct("payment_seq"))


def collect_in_payment_order(*columns: str) -> Column:
    """Collect `columns` into an array sorted by `payment_seq`, skipping cases without a payment."""
    entry = when(isnotnull("payment_seq"), struct("payment_seq", *columns))
    return sort_array(collect_list(entry))


def roll_up(cases: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Aggregate cases into report records, with `first_payment_seq` as the sort key for orphans.

    Each record takes the verdict of its first case and the mean confidence of all its cases.
    Payments are not summed, and a later case does not change the verdict even if it is more severe.

    All payment ids and confidences of a record are collected into one row. The other columns are
    reduced to the first case before the shuffle. `per` lists additional grouping columns.
    """
    orphan_payment_id = when(isnull("invoice_id"), col("payment_id"))
    verdict = struct(
        "status", "confidence", "remaining_balance", "suggested_action", "explanation"
    )
    grouped = cases.groupBy(
        "invoice_id", orphan_payment_id.alias("orphan_payment_id"), *per
    ).agg(
        first_case_value(verdict).alias("first"),
        collect_in_payment_order("payment_id", "confidence").alias("payments"),
    )
    ordered_sum = aggregate("payments.confidence", lit(0.0), lambda acc, x: acc + x)
    mean_confidence = coalesce(
        try_divide(ordered_sum, size("payments")), "first.confidence"
    )
    return grouped.withColumn("mean_confidence", mean_confidence).select(
        *RECORD_KEY,
        col("payments.payment_id").alias("matched_payment_ids"),
        "first.status",
        round_to_hundredths(col("mean_confidence")).alias("confidence"),
        "first.remaining_balance",
        "first.suggested_action",
        "first.explanation",
        get("payments.payment_seq", 0).alias("first_payment_seq"),
        *per,
    )


def sort_report_records(records: DataFrame) -> DataFrame:
    """Sort records for publication: invoices by id, then orphan payments in arrival order."""
    return records.orderBy(asc_nulls_last("invoice_id"), "first_payment_seq")


def with_record_key(published: DataFrame) -> DataFrame:
    """Restore `orphan_payment_id`, which published records store only in `matched_payment_ids`."""
    orphan_payment_id = when(isnull("invoice_id"), get("matched_payment_ids", 0))
    return published.withColumn("orphan_payment_id", orphan_payment_id).select(
        *RECORD_COLUMNS
    )


def compare_reports(
    old: DataFrame, new: DataFrame, tombstone_column: str | None = None
) -> DataFrame:
    """Diff two reports, returning every record's `change_type`, `old_status` and new values.

    If `new` flags deleted records in `tombstone_column`, it may omit unchanged records.
    """
    key = struct(*RECORD_KEY).alias("key")
    values = struct(*RECORD_VALUES)
    is_deleted = col(tombstone_column) if tombstone_column else lit(False)
    new_records = new.select(key, values.alias("new"), is_deleted.alias("is_gone"))
    joined = lookup(
        old.select(key, values.alias("old")), new_records, "key", how="full"
    )
    if tombstone_column:
        merged_values_sql = (
            "CASE WHEN is_gone IS NULL THEN old WHEN NOT is_gone THEN new END"
        )
        joined = joined.withColumn("new", expr(merged_values_sql))
    change_type = (
        when(isnull("old"), "insert")
        .when(isnull("new"), "delete")
        .when(col("old") == col("new"), "unchanged")
        .otherwise("update")
    )
    diff = joined.withColumns(
        {"change_type": change_type, "old_status": col("old.status")}
    )
    return diff.select("key.*", "change_type", "old_status", "new.*")
