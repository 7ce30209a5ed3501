"""Jobs that match payments and notes to invoices and report unmatched records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from remitweave.ledger import Ledger
from remitweave.operators import linking, notes
from remitweave.operators.assignment import assign_orphans
from remitweave.operators.suggestions import best_invoices
from remitweave.plans.ingestion import accepted_invoices
from remitweave.rules import DEFAULT_RULES, Rules
from remitweave.sources.feeds import INVOICES, NOTES, PAYMENTS


def payment_reference_ids(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Extract the invoice id and PO number referenced by each raw payment row."""
    payments_with_ids = linking.with_quoted_ids(PAYMENTS.read(spark, data_dir), rules)
    return payments_with_ids.select(
        "seq", "payment_id", "quoted_invoice_id", "quoted_po"
    )


def payment_links(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Link each payment to one invoice by the referenced id, falling back to the PO number."""
    links = Ledger.read(spark, data_dir, rules).links
    return links.select("payment_id", "payment_seq", "invoice_id", "link_method")


def po_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each PO number's latest invoice, which its payments link to, and its invoice count."""
    return linking.latest_invoice_per_po(accepted_invoices(spark, data_dir))


def unpaid_invoices(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return invoices with no linked payment, for collection."""
    unpaid = Ledger.read(spark, data_dir, rules).unpaid
    return unpaid.select(
        "invoice_id", "vendor", "po_number", "due_date", "currency", "amount"
    )


def orphan_payments(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return payments with no linked invoice and the reason for each, for investigation."""
    return Ledger.read(spark, data_dir, rules).orphans.drop("seq")


def remittance_mentions(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List every invoice mentioned in a payment reference, to identify multi-invoice payments."""
    ledger = Ledger.read(spark, data_dir, rules)
    return linking.remittance_mentions(ledger.routes, ledger.invoices, rules)


def orphan_best_invoice(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Suggest the most likely unpaid invoice for each orphan payment, by name and amount."""
    ledger = Ledger.read(spark, data_dir, rules)
    return best_invoices(ledger.orphans, ledger.unpaid)


def orphan_assignment(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Match orphan payments one-to-one with unpaid invoices on counterparty and amount."""
    ledger = Ledger.read(spark, data_dir, rules)
    return assign_orphans(ledger.orphans, ledger.unpaid)


def note_scopes(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Classify each note's scope as one invoice, one PO, or neither."""
    return notes.scope_notes(NOTES.read(spark, data_dir), rules).select(
        "seq", "scope", "target"
    )


def vendor_policy_notes(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return, per vendor, the first note with no id that contains the vendor name's first word."""
    ledger = Ledger.read(spark, data_dir, rules)
    return notes.vendor_policy_notes(ledger.raw(INVOICES), ledger.notes)


def invoice_notes(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Select one note per invoice, matching by invoice id, then PO number, then vendor."""
    invoices_with_notes = Ledger.read(spark, data_dir, rules).noted_invoices
    return invoices_with_notes.select("invoice_id", "attached_by", *notes.NOTE_COLUMNS)


def unused_notes(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return notes not attached to any invoice, so that their warnings are not missed."""
    ledger = Ledger.read(spark, data_dir, rules)
    return notes.unused_notes(
        ledger.note_choices.invoices, ledger.invoices, ledger.notes
    )
