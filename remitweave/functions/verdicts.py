"""Column expressions for classifying cases. They reference case table columns by name."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    create_map,
    isnotnull,
    isnull,
    lit,
    when,
)

from remitweave.functions.keywords import first_matching_rule_status
from remitweave.functions.logic import holds
from remitweave.functions.numbers import BALANCE_TYPE
from remitweave.rules import (
    ACTIONS,
    MATCHED,
    NEEDS_REVIEW,
    PARTIAL_MATCH,
    UNMATCHED,
    Rules,
)


def evidence_text() -> Column:
    """Concatenate the payment reference and the note text, with no separator."""
    return concat_ws("", "reference", "note_text")


def has_invoice_and_payment() -> Column:
    """Check whether the case has both an invoice and a payment."""
    return isnotnull("invoice_id") & isnotnull("payment_id")


def case_key() -> Column:
    """Return the case's external key: the payment id, falling back to the invoice id."""
    return coalesce("payment_id", "invoice_id")


def payment_or_invoice_value(payment_column: str, invoice_column: str) -> Column:
    """Return the payment value, even if null, when a payment exists; else the invoice value."""
    return when(isnull("payment_id"), col(invoice_column)).otherwise(
        col(payment_column)
    )


def is_late() -> Column:
    """Check whether the payment date is after the due date; false if either is null."""
    return holds(col("payment_date") > col("due_date"))


def same_currency() -> Column:
    """Check whether both currencies are non-null and exactly equal."""
    return holds(col("payment_currency") == col("invoice_currency"))


def unknown_payer(rules: Rules) -> Column:
    """Check whether the payer name is a bank placeholder for an unidentified payer."""
    return holds(col("payer_name").isin(*rules.unknown_payers))


def amount_gap() -> Column:
    """Return the invoice amount minus this payment's amount, ignoring currency."""
    return (col("invoice_amount") - col("payment_amount")).cast(BALANCE_TYPE)


def amount_outcome() -> Column:
    """Classify the payment amount as 'exact', 'short', 'over' or 'unknown', with no tolerance."""
    amount_diff = amount_gap()
    outcome = (
        when(amount_diff == 0, "exact")
        .when(amount_diff > 0, "short")
        .when(amount_diff < 0, "over")
    )
    return outcome.otherwise("unknown")


def data_status(rules: Rules) -> Column:
    """Derive a status from dates, currencies, payer and amounts. Used when no keyword matches."""
    amount_diff = amount_gap()
    return (
        when(is_late() | ~same_currency() | unknown_payer(rules), NEEDS_REVIEW)
        .when(amount_diff == 0, MATCHED)
        .when(amount_diff > 0, PARTIAL_MATCH)
        .otherwise(NEEDS_REVIEW)
    )


@cache
def case_status(rules: Rules) -> Column:
    """Classify a case by keyword rules on `folded_evidence`, falling back to `data_status`.

    A case missing its invoice or payment is always Unmatched.
    """
    rule_status = first_matching_rule_status(col("folded_evidence"), rules.vocabulary)
    status = coalesce(rule_status, data_status(rules))
    return when(has_invoice_and_payment(), status).otherwise(UNMATCHED)


def remaining_balance() -> Column:
    """Return the outstanding balance: 0 if Matched, as any difference is an agreed discount."""
    return when(col("status") == MATCHED, lit(0).cast(BALANCE_TYPE)).otherwise(
        amount_gap()
    )


def suggested_action() -> Column:
    """Look up the suggested operator action for the case's status."""
    actions = create_map(*(lit(text) for entry in ACTIONS.items() for text in entry))
    return actions[col("status")]
