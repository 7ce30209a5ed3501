"""Streaming jobs that process all available files in the data directory and then stop.

Rerunning a job with the same `output_dir` processes only new files. To run a job continuously,
build it from `remitweave.streaming` and call `start`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from remitweave.ledger import Ledger
from remitweave.rules import DEFAULT_RULES, Rules
from remitweave.scaling.scratch import new_scratch_path
from remitweave.sources.feeds import LEDGER_FEEDS, PAYMENTS, REVIEW_EVENTS
from remitweave.streaming import payments
from remitweave.streaming.live_report import build_live_report_job
from remitweave.streaming.reviews import build_review_states_job


def stream_payment_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the payment stream, counting duplicates and flagging missing or conflicting ids."""
    stream = PAYMENTS.read_stream(spark, data_dir)
    output_path = output_dir or new_scratch_path(spark)
    return payments.build_payment_intake_job(stream, output_path).catch_up()


def stream_payment_cases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Classify incoming payments against static invoices and notes, and append them to a log."""
    stream = PAYMENTS.read_stream(spark, data_dir)
    output_path = output_dir or new_scratch_path(spark)
    note_choices = Ledger.read(spark, data_dir, rules).note_choices
    return payments.build_payment_cases_job(
        stream, note_choices, output_path, rules
    ).catch_up()


def stream_daily_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Maintain running daily totals of applied and unapplied payment amounts."""
    stream = PAYMENTS.read_stream(spark, data_dir)
    output_path = output_dir or new_scratch_path(spark)
    invoices = Ledger.read(spark, data_dir, rules).invoices
    return payments.build_daily_totals_job(
        stream, invoices, output_path, rules
    ).catch_up()


def stream_duplicate_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Alert on each pair of payments with the same invoice and amount within seven days."""
    stream = PAYMENTS.read_stream(spark, data_dir)
    output_path = output_dir or new_scratch_path(spark)
    invoices = Ledger.read(spark, data_dir, rules).invoices
    return payments.build_duplicate_alerts_job(
        stream, invoices, output_path, rules
    ).catch_up()


def stream_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Incrementally update the full report from the invoice, payment and note streams."""
    streams = (feed.read_stream(spark, data_dir) for feed in LEDGER_FEEDS)
    return build_live_report_job(
        *streams, output_dir or new_scratch_path(spark), rules
    ).catch_up()


def stream_review_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the current state of each reviewed case from the review event stream."""
    stream = REVIEW_EVENTS.read_stream(spark, data_dir)
    output_path = output_dir or new_scratch_path(spark)
    return build_review_states_job(stream, output_path).catch_up()
