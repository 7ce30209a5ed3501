"""Manual review jobs: the audit trail, case state and review queue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from remitweave.ledger import Ledger
from remitweave.operators import reviews
from remitweave.rules import DEFAULT_RULES, Rules
from remitweave.scaling.scratch import run_concurrently, new_scratch_path
from remitweave.sources.feeds import REVIEW_EVENTS
from remitweave.streaming.reviews import ReviewStore


def review_audit_trail(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new decisions to the stored audit log, and return each case's history in order."""
    review_store = ReviewStore(spark, output_dir or new_scratch_path(spark))
    review_store.record(REVIEW_EVENTS.read(spark, data_dir))
    return reviews.audit_trail(review_store.audit_log.read())


def review_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Store every case, merge the latest decision into each, and return the stored table."""
    review_store = ReviewStore(spark, output_dir or new_scratch_path(spark))
    run_concurrently(
        spark,
        lambda: review_store.track(Ledger.read(spark, data_dir, rules).cases),
        lambda: review_store.record(REVIEW_EVENTS.read(spark, data_dir)),
    )
    review_store.apply_decisions()
    return review_store.cases.read()


def review_queue(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return cases pending manual review, ranked by descending amount within each currency."""
    decisions = reviews.valid_events(REVIEW_EVENTS.read(spark, data_dir))
    return reviews.review_queue(Ledger.read(spark, data_dir, rules).cases, decisions)
