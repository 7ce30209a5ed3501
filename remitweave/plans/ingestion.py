"""Ingestion jobs that load raw files and dirty feeds into clean tables and track rejected data."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from remitweave.ledger import Ledger
from remitweave.operators import audits, intake, receipts
from remitweave.plans.reconciliation import write_quarantine
from remitweave.rules import DEFAULT_RULES, Rules
from remitweave.scaling.scratch import run_concurrently, new_scratch_path, stage
from remitweave.sources import uploads
from remitweave.sources.feeds import (
    INBOX_FILES,
    INVOICES,
    LEDGER_FEEDS,
    NOTES,
    PAYMENTS,
    Feed,
)
from remitweave.sources.releases import Release
from remitweave.sources.sinks import write_table


def load_invoice_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the uploaded invoice CSV files into a typed table, preserving record order."""
    return _load(spark, data_dir, INVOICES, output_dir)


def load_payment_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the uploaded payment CSV files into a typed table, preserving record order."""
    return _load(spark, data_dir, PAYMENTS, output_dir)


def load_note_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the uploaded JSON arrays of notes into a table, preserving each note's position."""
    return _load(spark, data_dir, NOTES, output_dir)


def file_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine and return unparseable files and records. The stored table adds raw content."""
    files = INBOX_FILES.read(spark, data_dir)
    rejects = (
        uploads.get_rejected_records(uploads.parse_uploads(files, feed), feed)
        for feed in LEDGER_FEEDS
    )
    quarantine_path = f"{output_dir or new_scratch_path(spark)}/quarantine/files"
    return write_table(reduce(DataFrame.union, rejects), quarantine_path).drop(
        "raw", "layout"
    )


def delivery_receipts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build receipts covering every file and record in `inbox_files`, before reconciliation."""
    files = INBOX_FILES.read(spark, data_dir)
    parsed = {feed.name: uploads.parse_uploads(files, feed) for feed in LEDGER_FEEDS}
    stored_receipts = check_delivery(
        files.drop("body"), parsed, output_dir or new_scratch_path(spark), rules
    )
    return stored_receipts.drop("id_lengths")


def check_delivery(
    files: DataFrame,
    parsed: Mapping[str, DataFrame],
    output_dir: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write one receipt per file to `receipts` and return the table.

    Warns about each file that was not read, and if no payment references an id with
    `rules.id_digits` digits.
    """
    file_receipts = receipts.build_receipts(files, parsed, rules.id_digits)
    stored_receipts = write_table(file_receipts, f"{output_dir}/receipts")
    receipts.warn_on_delivery_issues(stored_receipts, rules.id_digits)
    return stored_receipts


def accepted_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated invoices with valid, non-conflicting ids, and their copy counts."""
    return intake.accepted(
        intake.detect_id_conflicts(INVOICES.read(spark, data_dir), INVOICES)
    )


def accepted_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated payments with valid, non-conflicting ids, and their copy counts."""
    return intake.accepted(
        intake.detect_id_conflicts(PAYMENTS.read(spark, data_dir), PAYMENTS)
    )


def rejected_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine and return the invoice and payment rows with a missing or conflicting id."""
    with Release(spark, output_dir or new_scratch_path(spark)) as release:
        write_quarantine(Ledger.read(spark, data_dir), release)
    invoices, payments = (
        release.read(f"quarantine/{feed.name}").select(
            lit(feed.name).alias("table_name"),
            "seq",
            col(feed.id_column).alias("record_id"),
            "reason",
            "copies",
        )
        for feed in (INVOICES, PAYMENTS)
    )
    return invoices.union(payments)


def control_totals(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute control totals covering every payment row: duplicate, rejected, linked or orphan."""
    ledger = Ledger.read(spark, data_dir, rules)
    return audits.control_totals(ledger.links, ledger.rejected(PAYMENTS))


def _load(
    spark: SparkSession, data_dir: str, feed: Feed, output_dir: str | None
) -> DataFrame:
    """Parse a feed's uploads once, then write its valid records and its quarantine table."""
    parsed = stage(uploads.parse_uploads(INBOX_FILES.read(spark, data_dir), feed))
    rejects = uploads.get_rejected_records(parsed, feed)
    with Release(spark, output_dir or new_scratch_path(spark)) as release:
        run_concurrently(
            spark,
            lambda: release.table(feed.name, uploads.get_valid_records(parsed)),
            lambda: release.table(f"quarantine/{feed.name}_files", rejects),
        )
    return release.read(feed.name)
