"""Jobs that rewrite case explanations without changing any rule-based decision."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from remitweave.functions.verdicts import case_key
from remitweave.ledger import Ledger
from remitweave.operators import rewriting
from remitweave.operators.cases import CASE_KEY
from remitweave.operators.fact_check import PASSED, validate_rewrites
from remitweave.operators.report import RECORD_COLUMNS
from remitweave.operators.rewriting import DEFAULT_LIMITS, CallLimits, Rewriter
from remitweave.plans.reconciliation import publish_json
from remitweave.rewriters import URL_SETTING, HostedModel, StatusEcho
from remitweave.rules import DEFAULT_RULES, UNMATCHED, Rules
from remitweave.scaling.scratch import run_concurrently, new_scratch_path, stage
from remitweave.sources.feeds import REWRITE_REPLIES
from remitweave.sources.releases import Release
from remitweave.sources.sinks import write_json, write_table

# Offline stubs for dry runs that send no data to an external service.
ECHO_ALL = StatusEcho()
ECHO_UNLESS_UNMATCHED = StatusEcho(silent_on=(UNMATCHED,))
ECHO_UNLESS_TOO_LONG = StatusEcho(silent_on=(UNMATCHED,), most_note_chars=2000)

SMALL_CALLS = CallLimits(batch_size=50)

_DECISION_COLUMNS = (*CASE_KEY, "status", "suggested_action")


def rewrite_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build each case's rewrite request and write the exact payloads as JSON to `requests`."""
    requests = stage(
        rewriting.rewrite_requests(Ledger.read(spark, data_dir, rules).cases)
    )
    requests_path = f"{output_dir or new_scratch_path(spark)}/requests"
    write_json(requests.select(*rewriting.REQUEST_FIELDS), requests_path)
    return requests.withColumnRenamed("key", "case_key")


def rewrite_explanations(
    spark: SparkSession,
    data_dir: str,
    rewriter: Rewriter | None = ECHO_UNLESS_UNMATCHED,
    rules: Rules = DEFAULT_RULES,
    limits: CallLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return each case's rule-based explanation and its rewrite, falling back to the original."""
    return _reword_ledger_cases(
        Ledger.read(spark, data_dir, rules), rewriter, limits
    ).drop("reworded")


def hosted_model_explanations(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    limits: CallLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Like `rewrite_explanations`, but use the hosted LLM configured in the Spark session.

    `reworded` flags the cases that received a reply. If no model is configured, no data leaves the
    cluster and every case keeps its rule-based explanation.
    """
    model = HostedModel.from_settings(spark)
    if model is None:
        logging.getLogger(__name__).warning(
            "%s is not set; keeping the rule texts", URL_SETTING
        )
    return _reword_ledger_cases(Ledger.read(spark, data_dir, rules), model, limits)


def rewrite_call_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rewriter: Rewriter = ECHO_UNLESS_TOO_LONG,
    rules: Rules = DEFAULT_RULES,
    limits: CallLimits = SMALL_CALLS,
) -> DataFrame:
    """Rewrite all explanations and log each call's outcome, error and unchanged cases.

    Writes the log to `calls`, where it also includes each call's `idempotency_key`, and each case's
    explanation to `explanations`. Warns if any call failed.
    """
    results = rewriting.reword_in_order(
        Ledger.read(spark, data_dir, rules).cases, rewriter, limits
    )
    with Release(spark, output_dir or new_scratch_path(spark)) as release:
        run_concurrently(
            spark,
            lambda: release.table(
                "calls", rewriting.call_log(results, "idempotency_key")
            ),
            lambda: release.table(
                "explanations", results.drop("place", "error", "idempotency_key")
            ),
        )
    call_log = release.read("calls").drop("idempotency_key")
    rewriting.warn_on_failed_calls(call_log)
    return call_log


def realign_rewrites(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Join the stored replies to their cases by key, keeping the latest reply per case."""
    cases = Ledger.read(spark, data_dir, rules).cases
    replies = REWRITE_REPLIES.read(spark, data_dir)
    return rewriting.apply_replies(cases, replies, case_key()).select(
        *CASE_KEY,
        "case_key",
        "status",
        "suggested_action",
        "reply_seq",
        "ai_explanation",
    )


def rewrite_fact_check(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Validate each answered case's reply and give a verdict: blank, invented figures or passed.

    If a reply fails validation, its case keeps the rule-based explanation and the reply is written
    to `quarantine/replies`.
    """
    cases = Ledger.read(spark, data_dir, rules).cases
    with_replies = rewriting.apply_replies(
        cases, REWRITE_REPLIES.read(spark, data_dir), case_key()
    )
    verdict_columns = (
        *CASE_KEY,
        "reply_seq",
        "invented_figures",
        "dropped_figures",
        "verdict",
    )
    validated = validate_rewrites(with_replies.dropna(subset="reply_seq"))
    validated = stage(
        validated.select(*verdict_columns, "checked_explanation", "ai_explanation")
    )
    failed = validated.filter(col("verdict") != PASSED).drop("checked_explanation")
    write_table(failed, f"{output_dir or new_scratch_path(spark)}/quarantine/replies")
    return validated.drop("ai_explanation")


def resume_rewrites(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rewriter: Rewriter = ECHO_ALL,
    rules: Rules = DEFAULT_RULES,
    limits: CallLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Resume an interrupted run, reusing existing replies and requesting only the missing ones.

    Replies are stored in `replies`. Those from the offline stub go to `rehearsal` instead, so that
    a later run with a real rewriter still requests every case.
    """
    log_name = "rehearsal" if isinstance(rewriter, StatusEcho) else "replies"
    cases = Ledger.read(spark, data_dir, rules).cases
    reworded = rewriting.resume_rewording(
        cases.select(*CASE_KEY, "status", "explanation", "note_text"),
        REWRITE_REPLIES.read(spark, data_dir),
        rewriter,
        store=f"{output_dir or new_scratch_path(spark)}/{log_name}",
        limits=limits,
    )
    return reworded.select(*CASE_KEY, "case_key", "origin", "ai_explanation")


def reconcile_report_reworded(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build the report with the stored replies as explanations and write it as JSON to `report`."""
    records = Ledger.read(spark, data_dir, rules).records
    reworded = stage(
        rewriting.reword_records(records, REWRITE_REPLIES.read(spark, data_dir))
    )
    publish_json(reworded, f"{output_dir or new_scratch_path(spark)}/report")
    return reworded.select(*RECORD_COLUMNS, "reworded")


def _reword_ledger_cases(
    ledger: Ledger, rewriter: Rewriter | None, limits: CallLimits
) -> DataFrame:
    cases = ledger.cases.select(*_DECISION_COLUMNS, "explanation", "note_text")
    return rewriting.reword_cases(cases, rewriter, limits).drop("note_text")
