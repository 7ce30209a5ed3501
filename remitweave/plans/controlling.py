"""Month-end and audit jobs: balances, summaries and checks for issues the report may mask."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from remitweave.ledger import Ledger
from remitweave.operators import audits, balances
from remitweave.operators.cash import apply_cash
from remitweave.rules import DEFAULT_RULES, Rules
from remitweave.sources.feeds import INVOICES, PAYMENTS


def duplicate_payments(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find invoices with multiple payments of the same amount, whether or not a note flags them."""
    return audits.duplicate_payments(Ledger.read(spark, data_dir, rules).linked)


def masked_cases(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find invoices where the first payment's status masks a later payment that needs review."""
    return audits.masked_cases(Ledger.read(spark, data_dir, rules).linked_cases)


def text_overrides(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find cases where a keyword rule overrode the data checks, with the resulting write-offs."""
    return audits.text_overrides(
        Ledger.read(spark, data_dir, rules).linked_cases, rules
    )


def doubtful_links(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find payments that may be linked to the wrong invoice."""
    return audits.find_questionable_links(Ledger.read(spark, data_dir, rules).linked)


def cumulative_settlement(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each invoice's running payment total and the balance left after instalments."""
    return balances.cumulative_settlement(Ledger.read(spark, data_dir, rules).linked)


def cash_application(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Allocate each payment across the invoices it references and report any unapplied cash."""
    ledger = Ledger.read(spark, data_dir, rules)
    return apply_cash(ledger.routes, ledger.invoices, rules)


def open_invoice_aging(
    spark: SparkSession,
    data_dir: str,
    closing_day: date = date(2025, 6, 30),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return outstanding balances as of `closing_day` per vendor and currency, by days overdue."""
    ledger = Ledger.read(spark, data_dir, rules).prepare(INVOICES, PAYMENTS)
    return balances.open_invoice_aging(ledger.invoices, ledger.linked, closing_day)


def status_summary(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate case counts and amounts by month, currency and status."""
    return balances.status_summary(Ledger.read(spark, data_dir, rules).cases)


def vendor_scorecard(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count invoices per vendor that reconcile automatically, need manual work or are paid late."""
    return balances.vendor_scorecard(Ledger.read(spark, data_dir, rules).cases)


def payment_delay_quantiles(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute per-vendor quantiles of payment delay relative to the due date."""
    return balances.payment_delay_quantiles(Ledger.read(spark, data_dir, rules).linked)
