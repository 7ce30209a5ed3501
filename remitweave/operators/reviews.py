"""Build the audit trail, case states and review queue from reviewer decision events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    lower,
    struct,
    trim,
    when,
)

from remitweave.functions.logic import holds, filter_without_pushdown
from remitweave.functions.verdicts import case_key, payment_or_invoice_value
from remitweave.rules import NEEDS_REVIEW, SUSPICIOUS, UNMATCHED
from remitweave.scaling.joins import anti_join
from remitweave.scaling.ordered import number_rows, scan
from remitweave.scaling.scratch import materialize

APPROVE = "approve"
REJECT = "reject"
RESOLVED = "resolved"
OPEN = "open"


def valid_events(events: DataFrame) -> DataFrame:
    """Return deduplicated valid events, with `decision` trimmed and lowercased."""
    return (
        events.filter(_rejection_reason().isNull())
        .withColumn("decision", _normalized_decision())
        .distinct()
    )


def invalid_events(events: DataFrame) -> DataFrame:
    """Return deduplicated invalid events with their original values and a rejection `reason`."""
    return (
        events.withColumn("reason", _rejection_reason())
        .dropna(subset="reason")
        .distinct()
    )


def audit_trail(validated_events: DataFrame) -> DataFrame:
    """Number each case's events by event time and add the previous decision."""
    steps = scan(
        validated_events.drop("remark"),
        per=["case_key"],
        order=["event_time", "event_id"],
        totals={"step_no": lit(1)},
        previous={"decision_before": col("decision")},
    )
    previous_decision = coalesce("decision_before", lit(OPEN)).alias(
        "previous_decision"
    )
    return steps.select(
        "event_id",
        "case_key",
        "step_no",
        "event_time",
        "reviewer",
        previous_decision,
        "decision",
    )


def case_states(validated_events: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the latest decision, its reviewer and time, and the event count per `case_key`.

    `per` lists additional grouping columns. The result does not depend on input order.
    """
    decision_struct = F.expr(
        "struct(event_time AS decided_at, event_id AS deciding_event_id, "
        "decision AS current_state, reviewer)"
    )
    return (
        validated_events.groupBy("case_key", *per)
        .agg(
            F.max(decision_struct).alias("latest"),
            F.min("event_time").alias("first_decided_at"),
            count("*").alias("event_count"),
        )
        .select("case_key", *per, "latest.*", "first_decided_at", "event_count")
    )


def states_and_rejects(distinct_events: DataFrame) -> DataFrame:
    """Return `case_states` plus one row per invalid event, with the event in a `rejected` struct.

    Both come from a single aggregation, since the streaming query may have only one.
    """
    rejected = struct(*distinct_events.columns, _rejection_reason().alias("reason"))
    derived_columns = {
        "rejected": when(_rejection_reason().isNotNull(), rejected),
        "decision": _normalized_decision(),
    }
    return case_states(distinct_events.withColumns(derived_columns), per=["rejected"])


def review_queue(cases: DataFrame, validated_events: DataFrame) -> DataFrame:
    """Return the cases awaiting manual review, ranked per currency by descending exposure."""
    needs_review = col("status").isin(NEEDS_REVIEW, SUSPICIOUS, UNMATCHED)
    flagged = filter_without_pushdown(cases, needs_review).select(
        "invoice_id",
        "payment_id",
        "status",
        "suggested_action",
        payment_or_invoice_value("payment_currency", "invoice_currency").alias(
            "currency"
        ),
        F.abs(payment_or_invoice_value("payment_amount", "invoice_amount")).alias(
            "exposure"
        ),
        case_key().alias("case_key"),
    )
    pending = materialize(
        anti_join(flagged, validated_events, "case_key").drop("case_key")
    )
    sort_keys = (-col("exposure"), col("payment_id"), col("invoice_id"))
    nulls_last = [expr for key in sort_keys for expr in (key.isNull(), key)]
    return number_rows(pending, "queue_position", per=["currency"], order=nulls_last)


def _normalized_decision() -> Column:
    return lower(trim("decision"))


def _rejection_reason() -> Column:
    return (
        when(isnull("case_key"), "missing_case_key")
        .when(isnull("event_time"), "missing_event_time")
        .when(
            ~holds(_normalized_decision().isin(APPROVE, REJECT, RESOLVED)),
            "unknown_decision",
        )
    )
