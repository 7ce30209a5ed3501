"""Trace the outcome of records replayed from quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, struct, when

from remitweave.operators.intake import ACCEPTED
from remitweave.scaling.joins import lookup
from remitweave.sources.feeds import INVOICES, TIMESTAMP_TYPE, Feed

DUPLICATE = "repeat"


def trace_recovered_records(
    recovered: DataFrame,
    feed: Feed,
    accepted: DataFrame,
    rejected: DataFrame,
    report: DataFrame,
) -> DataFrame:
    """Return each recovered record's `outcome` and, if accepted, its matching report record.

    `accepted` and `rejected` contain the feed's deduplicated rows, keyed by their first `seq`, so
    a record missing from both is a duplicate of an earlier one.
    """
    if feed is INVOICES:
        date_exprs = ("invoice_date", "due_date")
        id_expr = col("invoice_id")
    else:
        date_exprs = ("payment_date", f"CAST(NULL AS {TIMESTAMP_TYPE})")
        id_expr = explode("matched_payment_ids")
    report_lookup = report.select(id_expr, "invoice_id", "status").toDF(
        "accepted_id", "report_invoice_id", "report_status"
    )
    outcomes = rejected.select("seq", "reason").union(
        accepted.select("seq", lit(ACCEPTED))
    )
    classified = recovered.join(outcomes, "seq", "left").selectExpr(
        *("file_id", "record_no", f"'{feed.name}' AS kind"),
        f"coalesce(reason, '{DUPLICATE}') AS outcome",
        f"{feed.id_column} AS record_id",
        *(f"{date_exprs[0]} AS record_date", f"{date_exprs[1]} AS due_date"),
    )
    accepted_id = when(col("outcome") == ACCEPTED, col("record_id"))
    record_position = struct("file_id", "record_no")
    return lookup(
        classified.withColumn("accepted_id", accepted_id),
        report_lookup,
        "accepted_id",
        spread_by=record_position,
    ).select(*classified.columns, "report_invoice_id", "report_status")
