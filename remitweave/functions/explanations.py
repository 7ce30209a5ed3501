"""Templates and column expressions that explain a case's status to an operator."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    rint,
    when,
)

from remitweave.functions.keywords import has_keyword
from remitweave.functions.numbers import format_nullable, printed_amount
from remitweave.functions.text import fill_template
from remitweave.functions.verdicts import amount_gap, same_currency, unknown_payer
from remitweave.rules import MATCHED, NEEDS_REVIEW, PARTIAL_MATCH, SUSPICIOUS, Rules

# Report templates, ordered by status: Unmatched, Suspicious, Needs Review, Partial Match, Matched.
ORPHAN_PAYMENT_TEMPLATE = (
    "Payment {payment_id} from '{payer}' ({paid} {paid_in}) "
    "has no matching invoice (ref: '{reference}')."
)
UNPAID_INVOICE_MESSAGE = "No payment could be matched to this invoice."
DUPLICATE_PAYMENT_TEMPLATE = (
    "Possible duplicate payment; do not close until verified.{cited_note}"
)
POLICY_REVIEW_TEMPLATE = "Flagged for review by the note policy: '{note}'{currencies}."
POLICY_CURRENCY_CLAUSE = " — paid in {paid_in} vs {invoiced_in} invoiced"
LATE_PAYMENT_TEMPLATE = "Payment is past the invoice due date; review.{cited_note}"
CURRENCY_MISMATCH_TEMPLATE = (
    "Currency {paid_in} does not match invoiced {invoiced_in}.{cited_note}"
)
UNKNOWN_PAYER_TEMPLATE = "Unknown payer ('{payer}'); origin cannot be confirmed."
OVERPAYMENT_TEMPLATE = (
    "Overpayment: {paid} {paid_in} against {invoiced} invoiced.{cited_note}"
)
AMBIGUOUS_TEMPLATE = "Ambiguous signal; needs human review.{cited_note}"
PARTIAL_PAYMENT_TEMPLATE = "Partial payment: {paid} of {invoiced} {paid_in}"
OUTSTANDING_BALANCE_CLAUSE = "; outstanding balance {gap}"
MATCHED_TEMPLATE = "Matched: {clauses}."
DISCOUNT_CLAUSE = "{gap} difference explained by a discount/adjustment"
AMOUNT_CLAUSE = "amount {paid} {paid_in} matches"
TYPO_CLAUSE = "payer ~{percent_alike}% similar to vendor (likely typo)"
NOTE_CLAUSE = "note: '{note}'"
CITED_NOTE_TEMPLATE = " Note: '{note}'."

TemplateValues = dict[str, Column]


@cache
def explanation(rules: Rules) -> Column:
    """Build the explanation for a classified case.

    Requires the signal columns and `folded_note`. The result is never null.
    """
    values = _build_template_values()
    status = col("status")
    return (
        when(status == MATCHED, _explain_matched(values))
        .when(status == PARTIAL_MATCH, _explain_partial_payment(values))
        .when(status == NEEDS_REVIEW, _explain_review_reason(values, rules))
        .when(status == SUSPICIOUS, fill_template(DUPLICATE_PAYMENT_TEMPLATE, values))
        .otherwise(_explain_unmatched(values))
    )


def unmatched_explanation() -> Column:
    """Explain a case missing its invoice or payment. Needs no status or note columns."""
    return _explain_unmatched(_build_template_values())


def _build_template_values() -> TemplateValues:
    """Map template placeholders to columns. A clause that references a null value is omitted."""
    values = {
        "payment_id": col("payment_id"),
        "payer": col("payer_name"),
        "reference": coalesce("reference", lit("")),
        "paid": printed_amount(col("payment_amount")),
        "paid_in": format_nullable("payment_currency"),
        "invoiced": printed_amount(col("invoice_amount")),
        "invoiced_in": format_nullable("invoice_currency"),
        "gap": amount_gap().cast("string"),
        "percent_alike": rint(col("name_signal") * 100).cast("int").cast("string"),
        "note": col("note_text"),
    }
    return {
        **values,
        "cited_note": coalesce(fill_template(CITED_NOTE_TEMPLATE, values), lit("")),
    }


def _explain_unmatched(values: TemplateValues) -> Column:
    return when(isnull("payer_name"), UNPAID_INVOICE_MESSAGE).otherwise(
        fill_template(ORPHAN_PAYMENT_TEMPLATE, values)
    )


def _explain_matched(values: TemplateValues) -> Column:
    clauses = concat_ws(
        "; ",
        when(amount_gap() != 0, fill_template(DISCOUNT_CLAUSE, values)).otherwise(
            fill_template(AMOUNT_CLAUSE, values)
        ),
        when(col("name_signal") < 1, fill_template(TYPO_CLAUSE, values)),
        fill_template(NOTE_CLAUSE, values),
    )
    return fill_template(MATCHED_TEMPLATE, {"clauses": clauses})


def _explain_partial_payment(values: TemplateValues) -> Column:
    suffix = coalesce(fill_template(CITED_NOTE_TEMPLATE, values), lit("."))
    return concat_ws(
        "",
        fill_template(PARTIAL_PAYMENT_TEMPLATE, values),
        fill_template(OUTSTANDING_BALANCE_CLAUSE, values),
        suffix,
    )


def _explain_review_reason(values: TemplateValues, rules: Rules) -> Column:
    currency_mismatch = ~same_currency()
    currency_clause = when(
        currency_mismatch, fill_template(POLICY_CURRENCY_CLAUSE, values)
    ).otherwise("")
    policy_message = fill_template(
        POLICY_REVIEW_TEMPLATE, {**values, "currencies": currency_clause}
    )
    return (
        when(has_keyword(col("folded_note"), rules.review_policy), policy_message)
        .when(col("is_late"), fill_template(LATE_PAYMENT_TEMPLATE, values))
        .when(
            isnotnull("invoice_amount") & currency_mismatch,
            fill_template(CURRENCY_MISMATCH_TEMPLATE, values),
        )
        .when(unknown_payer(rules), fill_template(UNKNOWN_PAYER_TEMPLATE, values))
        .when(amount_gap() < 0, fill_template(OVERPAYMENT_TEMPLATE, values))
        .otherwise(fill_template(AMBIGUOUS_TEMPLATE, values))
    )
