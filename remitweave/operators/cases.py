"""Build the case table: each payment joined to its invoice, plus one row per unpaid invoice."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from remitweave.functions import verdicts
from remitweave.functions.explanations import explanation
from remitweave.functions.keywords import fold
from remitweave.functions.numbers import round_to_hundredths
from remitweave.functions.signals import match_signals, mean_signal
from remitweave.rules import NEEDS_REVIEW, Rules
from remitweave.scaling.joins import lookup

CASE_KEY = ("invoice_id", "payment_id")
CASE_COLUMNS = (
    "invoice_id",
    "vendor",
    "po_number",
    "due_date",
    "invoice_currency",
    "invoice_amount",
    "payment_id",
    "payment_date",
    "payer_name",
    "reference",
    "payment_currency",
    "payment_amount",
    "note_text",
    "note_source",
    "evidence_text",
    "is_late",
    "status",
    "remaining_balance",
    "confidence",
    "explanation",
)

_SHARED_COLUMNS = ("seq", "currency", "amount", "copies")


def rename_invoice_columns(invoices: DataFrame) -> DataFrame:
    """Prefix the columns that invoices share with payments with `invoice_`."""
    return invoices.withColumnsRenamed(
        {name: f"invoice_{name}" for name in _SHARED_COLUMNS}
    )


def rename_payment_columns(payments: DataFrame) -> DataFrame:
    """Prefix the columns that payments share with invoices with `payment_`."""
    return payments.withColumnsRenamed(
        {name: f"payment_{name}" for name in _SHARED_COLUMNS}
    )


def join_payments_to_invoices(
    payments: DataFrame,
    invoices: DataFrame,
    hot_invoice_ids: Mapping[str, int] | None = None,
) -> DataFrame:
    """Left join payments to invoices on `invoice_id` and add the match signals.

    If no invoice matches, `invoice_id` and the other invoice columns are null. Payments for
    `hot_invoice_ids` are spread across all tasks to avoid skew in the assessment that follows.
    """
    pairs = lookup(
        rename_payment_columns(payments).withColumnRenamed("invoice_id", "wanted_id"),
        rename_invoice_columns(invoices).withColumn("wanted_id", col("invoice_id")),
        "wanted_id",
        spread_by="payment_seq",
        hot_keys=hot_invoice_ids,
    )
    return pairs.drop("wanted_id").withColumns(match_signals())


def add_unpaid_invoices(pairs: DataFrame, unpaid_invoices: DataFrame) -> DataFrame:
    """Append the invoices that have no payment to the case table."""
    return pairs.unionByName(
        rename_invoice_columns(unpaid_invoices), allowMissingColumns=True
    )


def classify(cases: DataFrame, rules: Rules) -> DataFrame:
    """Add `evidence_text`, `is_late`, `status`, `remaining_balance` and `suggested_action`."""
    return (
        cases.withColumns(
            {
                "reference": coalesce("reference", lit("")),
                "evidence_text": verdicts.evidence_text(),
                "is_late": verdicts.is_late(),
            }
        )
        .withColumn(
            "folded_evidence",
            when(verdicts.has_invoice_and_payment(), fold("evidence_text")),
        )
        .withColumn("status", verdicts.case_status(rules))
        .drop("folded_evidence")
        .withColumns(
            {
                "remaining_balance": verdicts.remaining_balance(),
                "suggested_action": verdicts.suggested_action(),
            }
        )
    )


def score(cases: DataFrame, rules: Rules) -> DataFrame:
    """Add the `confidence` that the payment belongs to the invoice, regardless of case status."""
    raw_confidence = when(verdicts.has_invoice_and_payment(), mean_signal()).otherwise(
        rules.unmatched_confidence
    )
    unrounded = cases.withColumn("confidence", raw_confidence)
    return unrounded.withColumn("confidence", round_to_hundredths(col("confidence")))


def explain(cases: DataFrame, rules: Rules) -> DataFrame:
    """Add an `explanation` to each classified case."""
    normalized_note = when(col("status") == NEEDS_REVIEW, fold("note_text"))
    normalized_cases = cases.withColumn("folded_note", normalized_note)
    return normalized_cases.withColumn("explanation", explanation(rules)).drop(
        "folded_note"
    )


def assess_cases(cases: DataFrame, rules: Rules) -> DataFrame:
    """Classify, score and explain each case. All steps are row-level, so there is no shuffle."""
    return (
        cases.transform(classify, rules)
        .transform(score, rules)
        .transform(explain, rules)
    )
