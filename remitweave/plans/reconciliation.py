"""End-to-end jobs that build the case table and the published report from the input feeds."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date, timedelta
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from remitweave.functions.identifiers import invoice_id_lengths
from remitweave.functions.logic import holds
from remitweave.ledger import Ledger
from remitweave.operators import history
from remitweave.operators.cases import CASE_COLUMNS
from remitweave.operators.receipts import warn_on_id_length_mismatch
from remitweave.operators.replay import trace_recovered_records
from remitweave.operators.report import sort_report_records, roll_up, with_record_key
from remitweave.operators.rewriting import (
    DEFAULT_LIMITS,
    CallLimits,
    Rewriter,
    reword_cases,
)
from remitweave.rules import DEFAULT_RULES, Rules
from remitweave.scaling.scratch import run_concurrently, new_scratch_path, stage
from remitweave.sources import sinks, uploads
from remitweave.sources.delivery import (
    StoredDelivery,
    reprocess_bad_dates,
    store_delivery,
)
from remitweave.sources.feeds import (
    INBOX_FILES,
    INVOICES,
    LEDGER_FEEDS,
    TIMESTAMP_TYPE,
    PAYMENTS,
    Feed,
)
from remitweave.sources.folder import SourceFolder
from remitweave.sources.releases import Release, resolve_result_paths
from remitweave.streaming.live_report import LiveReport

Result = TypeVar("Result")

# Common date formats that input files are not expected to use: 2024-01-31T10:00:00, 31.01.2024.
FALLBACK_DATE_FORMATS = ("yyyy-MM-dd'T'HH:mm:ss", "dd.MM.yyyy")

# The last day of each month of 2024 and 2025.
MONTH_ENDS = tuple(
    date(2024 + n // 12, n % 12 + 1, 1) - timedelta(1) for n in range(1, 25)
)


def reconcile_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build the reconciliation report, with one record per invoice and per orphan payment.

    Each record has a status, confidence, balance, action and reason. Writes the records as Parquet
    to `report` and the rows with invalid ids to `quarantine`.
    """
    ledger = Ledger.read(spark, data_dir, rules).prepare(*LEDGER_FEEDS)
    with Release(spark, output_dir or new_scratch_path(spark)) as release:

        def write_report() -> None:
            release.table("report", ledger.records.select(*sinks.REPORT_FIELDS))

        run_with_quarantine(ledger, release, write_report)
    return with_record_key(release.read("report"))


def reconcile_cases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return a classified, scored and explained case for each payment and each unpaid invoice.

    Writes the rows with invalid ids to `quarantine`.
    """
    ledger = Ledger.read(spark, data_dir, rules).prepare(*LEDGER_FEEDS)
    with Release(spark, output_dir or new_scratch_path(spark)) as release:
        return run_with_quarantine(
            ledger, release, lambda: ledger.cases.select(*CASE_COLUMNS)
        )


def export_records_json(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write the report as sorted JSON files to `report`, and read it back with row positions."""
    report_path = f"{output_dir or new_scratch_path(spark)}/report"
    publish_json(Ledger.read(spark, data_dir, rules).records, report_path)
    return sinks.read_report_in_order(spark, report_path)


def reconcile_folder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run the command-line reconciliation job on the raw files in the `inbox_files` table."""
    files = INBOX_FILES.read(spark, data_dir)

    def parse_feed(feed: Feed) -> tuple[str, DataFrame]:
        return feed.name, stage(uploads.parse_uploads(files, feed))

    parsed = dict(
        run_concurrently(spark, *(partial(parse_feed, feed) for feed in LEDGER_FEEDS))
    )
    return reconcile_uploads(parsed, output_dir or new_scratch_path(spark), rules)


def reconcile_uploads(
    parsed: Mapping[str, DataFrame],
    output_dir: str,
    rules: Rules = DEFAULT_RULES,
    rewriter: Rewriter | None = None,
    limits: CallLimits = DEFAULT_LIMITS,
    folder: SourceFolder | None = None,
) -> DataFrame:
    """Reconcile the parsed files of each feed, write the JSON report and read it back.

    `parsed` is read several times, so it should be staged. Unparseable files and records go to
    `quarantine/files` and cause no id conflicts. If `folder` is given, its files that match no feed
    go there too, and its catalogue goes to `quarantine/catalogue`. Parsed records are stored in
    `records` for `replay_quarantine`. All outputs atomically replace those of any previous run.
    Warns if no payment references an invoice id, which usually means `rules.id_digits` is wrong.
    """
    ledger = Ledger.of(
        *(uploads.as_feed(parsed[feed.name]) for feed in LEDGER_FEEDS), rules
    )
    with Release(ledger.spark, output_dir) as release:
        run_concurrently(
            ledger.spark,
            lambda: store_delivery(release, parsed, folder and folder.unclaimed()),
            lambda: _write_report(ledger, release, rewriter, limits),
        )
        if folder:
            release.table("quarantine/catalogue", folder.catalogue)
    return with_record_key(sinks.read_report(ledger.spark, f"{output_dir}/report"))


def quarantine_replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    date_formats: Sequence[str] = FALLBACK_DATE_FORMATS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run `reconcile_folder`, then reprocess its quarantined records with `replay_quarantine`."""
    output_dir = output_dir or new_scratch_path(spark)
    reconcile_folder(spark, data_dir, output_dir, rules)
    return replay_quarantine(spark, output_dir, date_formats, rules)


def replay_quarantine(
    spark: SparkSession,
    output_dir: str,
    date_formats: Sequence[str],
    rules: Rules = DEFAULT_RULES,
    rewriter: Rewriter | None = None,
    limits: CallLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Reprocess records that a previous run quarantined for invalid dates, and update its report.

    The source files are not needed. Recovered records regain their original positions among the
    stored records, so they can also conflict with an accepted id and remove it from the report.
    Returns every record replayed so far with its `outcome`: the reason it still fails to parse,
    'repeat', 'missing_id', 'conflicting_id' or 'accepted'. Replay is idempotent and atomic: an
    interrupted run leaves the records, quarantine and report either all unchanged or all updated.
    """
    with Release(spark, output_dir) as release:
        ledger = Ledger.of(*reprocess_bad_dates(release, date_formats), rules)
        _write_report(ledger, release, rewriter, limits)
    delivery = StoredDelivery(spark, output_dir)
    report = sinks.read_report(spark, f"{output_dir}/report")

    def get_outcomes(feed: Feed, accepted: DataFrame) -> DataFrame:
        recovered = delivery.records(feed).filter("replayed")
        rejected = spark.read.parquet(f"{output_dir}/quarantine/{feed.name}")
        return trace_recovered_records(recovered, feed, accepted, rejected, report)

    unrecovered = delivery.quarantine().filter("replayed")
    unrecovered = unrecovered.selectExpr(
        "file_id", "record_no", "kind", "reason AS outcome"
    )
    outcomes = get_outcomes(INVOICES, ledger.invoices).union(
        get_outcomes(PAYMENTS, ledger.payments)
    )
    return outcomes.unionByName(unrecovered, allowMissingColumns=True)


def report_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    first_load_before: str = "2025-10-01",
) -> DataFrame:
    """Load the report up to a cutoff date, upsert later and undated rows, and return the changes.

    These are the first two batches of a `LiveReport` in `output_dir`, so a rerun there only
    completes unfinished work. Use that class directly to merge further batches.
    """
    invoices, payments, notes = (feed.read(spark, data_dir) for feed in LEDGER_FEEDS)
    cutoff = lit(first_load_before).cast(TIMESTAMP_TYPE)
    issued_before = holds(col("invoice_date") < cutoff)
    paid_before = holds(col("payment_date") < cutoff)
    report = LiveReport(spark, output_dir or new_scratch_path(spark), rules)
    report.merge(0, invoices.filter(issued_before), payments.filter(paid_before), notes)
    report.merge(
        1,
        invoices.filter(~issued_before),
        payments.filter(~paid_before),
        notes.filter("false"),
    )
    return report.changes(1)


def report_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    closing_dates: Sequence[date] = MONTH_ENDS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build the SCD Type 2 history of each report record across the closing dates.

    Each version is valid from `valid_from` (inclusive) to `valid_to` (exclusive). Overwrites
    `history` with the result. Use `report_at_close` to read a snapshot from it.
    """
    ledger = Ledger.read(spark, data_dir, rules)
    feeds = ledger.raw(INVOICES), ledger.raw(PAYMENTS), ledger.notes
    versions = history.record_versions(*feeds, closing_dates, rules)
    sorted_versions = versions.sortWithinPartitions("valid_from")
    return sinks.write_table(
        sorted_versions, f"{output_dir or new_scratch_path(spark)}/history"
    )


def report_at_close(
    spark: SparkSession, output_dir: str, as_of_date: date
) -> DataFrame:
    """Read the report snapshot for the last close on or before `as_of_date` from `history`."""
    return history.as_of(
        spark.read.parquet(*resolve_result_paths(spark, output_dir, "history")),
        as_of_date,
    )


def publish_json(records: DataFrame, report_path: str) -> None:
    """Write the seven report fields as JSON in report order, overwriting any previous report."""
    sinks.write_json(_format_report(records), report_path)


def run_with_quarantine(
    ledger: Ledger, release: Release, job: Callable[[], Result]
) -> Result:
    """Run a job on a prepared ledger while its rejected rows are written to `quarantine`."""
    result, _ = run_concurrently(
        ledger.spark, job, partial(write_quarantine, ledger, release)
    )
    return result


def write_quarantine(ledger: Ledger, release: Release) -> None:
    """Write the full rejected rows to a release's `quarantine/{invoices,payments}` tables."""

    def write_rejected(feed: Feed) -> None:
        release.table(f"quarantine/{feed.name}", ledger.rejected(feed))

    run_concurrently(
        ledger.spark,
        partial(write_rejected, INVOICES),
        partial(write_rejected, PAYMENTS),
    )


def _write_report(
    ledger: Ledger, release: Release, rewriter: Rewriter | None, limits: CallLimits
) -> None:
    """Write a ledger's JSON report and rejected rows to a release."""
    payments = ledger.prepare(*LEDGER_FEEDS).payments
    if (
        payments.filter(isnotnull("quoted_invoice_id")).isEmpty()
        and not payments.isEmpty()
    ):
        warn_on_id_length_mismatch(
            payments.select(invoice_id_lengths("reference")), ledger.rules.id_digits
        )
    get_records = partial(_build_records, ledger, rewriter, limits)
    run_with_quarantine(
        ledger, release, lambda: release.json("report", _format_report(get_records()))
    )


def _format_report(records: DataFrame) -> DataFrame:
    return sort_report_records(records).select(*sinks.REPORT_FIELDS)


def _build_records(
    ledger: Ledger, rewriter: Rewriter | None, limits: CallLimits
) -> DataFrame:
    if rewriter is None:
        return ledger.records
    reworded = reword_cases(ledger.cases, rewriter, limits)
    return roll_up(reworded.withColumn("explanation", col("ai_explanation")))
