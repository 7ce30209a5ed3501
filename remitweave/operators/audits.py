"""Audit checks for issues that the simple reconciliation rules may have masked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    create_map,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    min_by,
    when,
)

from remitweave.functions import verdicts
from remitweave.functions.logic import holds, filter_without_pushdown
from remitweave.functions.numbers import BALANCE_TYPE, TOTAL_TYPE, total
from remitweave.operators.linking import BY_ID, BY_PO
from remitweave.operators.report import collect_in_payment_order, first_case_value
from remitweave.rules import MATCHED, NEEDS_REVIEW, PARTIAL_MATCH, SUSPICIOUS, Rules


def control_totals(links: DataFrame, rejected_payments: DataFrame) -> DataFrame:
    """Count and sum all input payment rows by currency and disposition."""
    accepted_payments = links.select(
        col("payment_currency").alias("currency"),
        col("payment_amount").alias("amount"),
        col("payment_copies").alias("copies"),
        when(isnull("invoice_id"), "orphan").otherwise("linked").alias("fate"),
    )
    distinct_rows = accepted_payments.unionByName(
        rejected_payments.select(
            "currency", "amount", "copies", lit("rejected").alias("fate")
        )
    )
    counts_by_disposition = create_map("fate", lit(1), lit("repeat"), col("copies") - 1)
    row_count = col("rows")
    return (
        distinct_rows.select(
            "*", explode(counts_by_disposition).alias("disposition", "rows")
        )
        .filter(row_count > 0)
        .groupBy("currency", "disposition")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(when(isnull("amount"), row_count).otherwise(0)).alias("null_amounts"),
            total(col("amount") * row_count).alias("total_amount"),
        )
    )


def duplicate_payments(linked: DataFrame) -> DataFrame:
    """Find invoices that received the same amount more than once, regardless of any notes.

    `exceeds_invoice` distinguishes a double payment from equal instalments.
    """
    amount = col("amount")
    count = col("payment_count")
    return (
        linked.dropna(subset=["payment_currency", "payment_amount"])
        .groupBy(
            "invoice_id",
            col("payment_currency").alias("currency"),
            col("payment_amount").alias("amount"),
        )
        .agg(
            F.count("*").alias("payment_count"),
            collect_in_payment_order("payment_id")["payment_id"].alias("payment_ids"),
            F.max(when(verdicts.same_currency(), col("invoice_amount"))).alias("owed"),
        )
        .filter(count > 1)
        .withColumn("repeated_amount", (amount * (count - 1)).cast(TOTAL_TYPE))
        .withColumn("exceeds_invoice", holds(amount * count > col("owed")))
        .drop("owed")
    )


def masked_cases(linked_cases: DataFrame) -> DataFrame:
    """Find invoices whose first payment is a full or partial match while a later one is flagged."""
    status = col("status")
    flagged_seq = when(status.isin(NEEDS_REVIEW, SUSPICIOUS), col("payment_seq"))
    per_invoice = linked_cases.groupBy("invoice_id").agg(
        first_case_value(status).alias("reported_status"),
        F.count("*").alias("payment_count"),
        count_if(status == NEEDS_REVIEW).alias("review_count"),
        count_if(status == SUSPICIOUS).alias("suspicious_count"),
        min_by("payment_id", flagged_seq).alias("first_flagged_payment_id"),
    )
    is_reported_match = col("reported_status").isin(MATCHED, PARTIAL_MATCH)
    return per_invoice.filter(is_reported_match & isnotnull("first_flagged_payment_id"))


def text_overrides(linked_cases: DataFrame, rules: Rules) -> DataFrame:
    """Find cases where a keyword overrode the data-based status, with the balance written off."""
    gap = verdicts.amount_gap()
    written_off = when((col("status") == MATCHED) & (gap > 0), gap).otherwise(0)
    compared = linked_cases.select(
        "payment_id",
        "invoice_id",
        "status",
        verdicts.data_status(rules).alias("data_status"),
        gap.alias("amount_gap"),
        written_off.cast(BALANCE_TYPE).alias("written_off"),
    )
    return filter_without_pushdown(compared, col("status") != col("data_status"))


def find_questionable_links(
    linked: DataFrame, min_name_similarity: float = 0.5
) -> DataFrame:
    """Find links with a conflicting or shared PO, or low payer-to-vendor name similarity."""
    method = col("link_method")
    po_invoice_count = col("po_invoice_count")
    po_mismatch = ~col("po_number").eqNullSafe(col("quoted_po"))
    flagged = linked.select(
        "payment_id",
        "invoice_id",
        "link_method",
        holds((method == BY_ID) & (po_invoice_count > 0) & po_mismatch).alias(
            "po_conflict"
        ),
        holds((method == BY_PO) & (po_invoice_count > 1)).alias("shared_po"),
        holds(col("name_signal") < min_name_similarity).alias("stranger_payer"),
    )
    return filter_without_pushdown(
        flagged, expr("po_conflict OR shared_po OR stranger_payer")
    )
