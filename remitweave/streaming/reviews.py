"""Persist reviewer decisions and case states from batch or streaming input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, struct

from remitweave.functions.verdicts import case_key
from remitweave.operators import reviews
from remitweave.operators.cases import CASE_KEY
from remitweave.scaling.scratch import run_concurrently
from remitweave.sources.feeds import REVIEW_EVENTS
from remitweave.sources.stored import DELETED, AppendLog, KeyedTable
from remitweave.streaming.job import StreamJob, deduplicate_by_id

REVIEWED_CASES_SCHEMA = """invoice_id string, payment_id string, status string, current_state string,
    reviewer string, decided_at timestamp_ntz, event_count bigint"""
CASE_STATES_SCHEMA = """case_key string, current_state string, reviewer string, decided_at timestamp_ntz,
    first_decided_at timestamp_ntz, event_count bigint"""

_QUARANTINE_SCHEMA = f"{REVIEW_EVENTS.schema}, reason string"


class ReviewStore:
    """The persisted audit log and case table. All methods are idempotent."""

    def __init__(self, spark: SparkSession, store: str):
        self.audit_log = AppendLog(spark, f"{store}/audit_log", REVIEW_EVENTS.schema)
        self.quarantine = AppendLog(spark, f"{store}/quarantine", _QUARANTINE_SCHEMA)
        self.cases = KeyedTable(
            spark, f"{store}/cases", REVIEWED_CASES_SCHEMA, CASE_KEY
        )

    def record(self, events: DataFrame) -> None:
        """Append new valid events to the audit log and new invalid events to quarantine."""

        def append_new(log: AppendLog, df: DataFrame) -> None:
            log.append(df.join(log.read(), "event_id", "left_anti"))

        run_concurrently(
            events.sparkSession,
            lambda: append_new(self.audit_log, reviews.valid_events(events)),
            lambda: append_new(self.quarantine, reviews.invalid_events(events)),
        )

    def track(self, cases: DataFrame) -> None:
        """Sync the table to `cases`. New cases start open; existing ones keep their review state."""
        join_key = struct(*CASE_KEY).alias("key")
        current = cases.select(join_key, col("status").alias("new_status"))
        stored = self.cases.read().withColumn("key", join_key).drop(*CASE_KEY)
        changed = current.join(stored, "key", "full").filter(
            "NOT new_status <=> status"
        )
        self.cases.merge(
            changed.fillna({"current_state": reviews.OPEN, "event_count": 0})
            .withColumns({"status": col("new_status"), DELETED: isnull("new_status")})
            .select("key.*", "*")
        )

    def apply_decisions(self) -> None:
        """Upsert the latest decision for each case with unapplied events."""
        stored = self.cases.read().select(
            *CASE_KEY,
            "status",
            case_key().alias("case_key"),
            col("event_count").alias("applied"),
        )
        reviewed_cases = stored.join(
            reviews.case_states(self.audit_log.read()), "case_key"
        )
        self.cases.merge(reviewed_cases.filter("event_count != applied"))


def build_review_states_job(events: DataFrame, store: str) -> StreamJob:
    """Build a job that maintains the current state of every case with a valid event.

    Events may arrive out of order. Cases are held in Spark's keyed state, which emits updates
    only for the cases a batch changes. The job therefore never reads the table while processing,
    and the cost of a batch is independent of the number of existing cases.
    """
    quarantine = AppendLog(
        events.sparkSession, f"{store}/quarantine", _QUARANTINE_SCHEMA
    )
    table = KeyedTable(
        events.sparkSession, f"{store}/states", CASE_STATES_SCHEMA, ["case_key"]
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine.append(
            batch_df.filter(isnotnull("rejected")).select("rejected.*"), batch_id
        )
        table.merge(batch_df.filter(isnull("rejected")), batch_id)

    deduplicated = deduplicate_by_id(events.select(*REVIEW_EVENTS.values), "event_id")
    return StreamJob(
        reviews.states_and_rejects(deduplicated), store, upsert_batch, table.read
    )
