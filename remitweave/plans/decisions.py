"""Jobs that show one part of each case's assessment: verdict, status, confidence or explanation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from remitweave.functions import verdicts
from remitweave.functions.explanations import unmatched_explanation
from remitweave.functions.keywords import keyword_status_or_unmatched
from remitweave.functions.logic import filter_without_pushdown
from remitweave.functions.signals import SIGNAL_COLUMNS
from remitweave.ledger import Ledger
from remitweave.operators.cases import CASE_KEY, add_unpaid_invoices, score
from remitweave.rules import (
    DEFAULT_RULES,
    MATCHED,
    NEEDS_REVIEW,
    PARTIAL_MATCH,
    SUSPICIOUS,
    Rules,
)


def text_verdicts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Classify each case's reference and note text using the keyword rules."""
    verdict = keyword_status_or_unmatched("evidence_text", rules.vocabulary).alias(
        "verdict"
    )
    return Ledger.read(spark, data_dir, rules).cases.select(
        *CASE_KEY, "evidence_text", verdict
    )


def case_checks(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return all data checks per linked payment; a status reflects only the first that applies."""
    return Ledger.read(spark, data_dir, rules).linked.select(
        *CASE_KEY,
        verdicts.is_late().alias("is_late"),
        (~verdicts.same_currency()).alias("currency_mismatch"),
        verdicts.unknown_payer(rules).alias("unknown_payer"),
        verdicts.amount_outcome().alias("amount_outcome"),
        verdicts.amount_gap().alias("amount_gap"),
        verdicts.data_status(rules).alias("data_status"),
    )


def case_status(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each case's status, remaining balance and suggested action."""
    cases = Ledger.read(spark, data_dir, rules).cases
    return cases.select(
        *CASE_KEY, "is_late", "status", "remaining_balance", "suggested_action"
    )


def case_confidence(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each case's match confidence and the signals used to compute it."""
    ledger = Ledger.read(spark, data_dir, rules)
    scored = score(add_unpaid_invoices(ledger.links, ledger.unpaid), rules)
    return scored.select(*CASE_KEY, *SIGNAL_COLUMNS, "confidence")


def explain_unmatched(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return an explanation for each orphan payment and each unpaid invoice."""
    ledger = Ledger.read(spark, data_dir, rules)
    unmatched = add_unpaid_invoices(
        ledger.links.filter(isnull("invoice_id")), ledger.unpaid
    )
    return unmatched.select(*CASE_KEY, unmatched_explanation().alias("explanation"))


def explain_review(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Explain each case that is suspicious or needs review, citing the first applicable reason."""
    return _select_explanations(
        Ledger.read(spark, data_dir, rules), SUSPICIOUS, NEEDS_REVIEW
    )


def explain_paid(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Explain each fully or partly paid case: amounts, balance, discount, likely typo and note."""
    return _select_explanations(
        Ledger.read(spark, data_dir, rules), MATCHED, PARTIAL_MATCH
    )


def _select_explanations(ledger: Ledger, *statuses: str) -> DataFrame:
    cases = filter_without_pushdown(ledger.linked_cases, col("status").isin(*statuses))
    return cases.select(*CASE_KEY, "status", "explanation")
