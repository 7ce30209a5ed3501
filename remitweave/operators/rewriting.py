"""Rewrite explanations through an external service without affecting decisions.

A rewriter receives four fields per case and returns only a key and a sentence. The sentence is
joined back to the case on that key, so the service cannot change the status, balance or action.

A retried task makes identical calls with the same idempotency keys.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter
from time import monotonic

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from remitweave.functions.verdicts import case_key
from remitweave.operators.calls import Call, Caller, Rewriter
from remitweave.scaling.joins import lookup, anti_join, repartition_for_compute
from remitweave.scaling.ordered import number_rows
from remitweave.scaling.scratch import materialize, stage_with_metrics, stage
from remitweave.sources.feeds import REWRITE_REPLIES
from remitweave.sources.stored import AppendLog

REQUEST_FIELDS = ("key", "flag", "rule_reason", "note_text")


@dataclass(frozen=True)
class CallLimits:
    """Batching, timeout, concurrency and checkpoint settings for rewriter calls.

    Attributes:
        batch_size: maximum number of requests per call.
        timeout: seconds before a call is aborted and counted as failed.
        parallel_calls: maximum number of concurrent calls. Defaults to one per cluster core.
        calls_per_save: approximate number of calls per task between checkpoints of a resumable
            run. Defaults to about one minute of calls, with a minimum of ten.
    """

    batch_size: int = 100
    timeout: float = 30.0
    parallel_calls: int | None = None
    calls_per_save: int | None = None


DEFAULT_LIMITS = CallLimits()

_CHECKPOINT_INTERVAL_SECONDS = 60
_MIN_CALLS_PER_CHECKPOINT = 10
_MAX_GROWTH_FACTOR = 8

_OUTCOME_SCHEMA = pa.schema(
    {
        "case_id": pa.string(),
        "wording": pa.string(),
        "error": pa.string(),
        "cases": pa.int64(),
    }
)

_SENT_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("call_no", "place"), pa.int64()),
        **dict.fromkeys(
            ("invoice_id", "payment_id", "case_key", "ai_explanation"), pa.string()
        ),
        "reworded": pa.bool_(),
        **dict.fromkeys(("error", "idempotency_key"), pa.string()),
    }
)


class RewordingIncomplete(UserWarning):
    """Some calls failed. `batches` counts them; `cases` counts the cases left with rule text."""

    def __init__(self, batches: int, cases: int, error: str):
        super().__init__(
            f"{batches} calls failed, so {cases} cases keep their rule text: {error}"
        )
        self.batches, self.cases = batches, cases


def rewrite_requests(cases: DataFrame, *kept: Column | str) -> DataFrame:
    """Select the passthrough columns `kept`, the ids and the four non-null `REQUEST_FIELDS`."""
    return cases.select(
        *kept,
        "invoice_id",
        "payment_id",
        case_key().alias("key"),
        col("status").alias("flag"),
        col("explanation").alias("rule_reason"),
        coalesce("note_text", lit("")).alias("note_text"),
    )


def call_rewriter(
    cases: DataFrame, rewriter: Rewriter, limits: CallLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Call the rewriter eagerly and return `case_id` and `wording` for each case with a reply.

    Executors send requests in bounded batches. A batch that fails or times out yields no replies
    but does not fail the job; a `RewordingIncomplete` warning reports the number of failures.
    """
    outcomes = _call_in_batches(cases, rewriter, limits)
    _warn_on_failures([_summarize_failures(outcomes)])
    return _successful_replies(outcomes)


def reword_in_order(
    cases: DataFrame, rewriter: Rewriter, limits: CallLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Call the rewriter eagerly in deterministic, numbered batches.

    Payments are sorted in feed order, then unpaid invoices by id, with `limits.batch_size` cases
    per call. Returns each case's ids, `place`, `call_no`, `ai_explanation` and `reworded` flag,
    plus its call's `idempotency_key` and `error`. Cases with the same key in a call share a reply.
    """
    sort_keys = [isnull("payment_id"), "payment_seq", "invoice_id"]
    input_columns = (
        "invoice_id",
        "payment_id",
        "payment_seq",
        "status",
        "explanation",
        "note_text",
    )
    numbered = number_rows(
        materialize(cases.select(*input_columns)), "place", order=sort_keys
    )
    call_no = expr(f"(place - 1) div {limits.batch_size:d} + 1").alias("call_no")
    requests = rewrite_requests(numbered, call_no, "place")
    if limits.parallel_calls:
        requests = requests.repartition(limits.parallel_calls, "call_no")
    else:
        requests = repartition_for_compute(requests, "call_no")

    def rewrite_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with Caller(rewriter, limits.timeout) as client:
            for _, group in groupby(_rows(record_batches), itemgetter("call_no")):
                rows = list(group)
                batch = [{name: row[name] for name in REQUEST_FIELDS} for row in rows]
                replies, error = client.ask(batch)
                call_metadata = {
                    "error": error,
                    "idempotency_key": Call(batch).idempotency_key,
                }
                for row in rows:
                    row.update(
                        call_metadata,
                        case_key=row["key"],
                        reworded=row["key"] in replies,
                    )
                    row["ai_explanation"] = replies.get(row["key"], row["rule_reason"])
                yield pa.RecordBatch.from_pylist(rows, _SENT_SCHEMA)

    sorted_requests = requests.sortWithinPartitions("place")
    return stage(
        sorted_requests.mapInArrow(rewrite_partition, from_arrow_schema(_SENT_SCHEMA))
    )


def call_log(results: DataFrame, *extra_columns: str) -> DataFrame:
    """Aggregate the output of `reword_in_order` to one row per call.

    `extra_columns` must be constant within a call. `kept_keys` lists the cases that fell back to
    the rule text.
    """
    fallback_case = when(~col("reworded"), struct("place", "case_key"))
    return results.groupBy("call_no", *extra_columns).agg(
        F.count("*").alias("request_count"),
        when(F.count("error") > 0, "failed").otherwise("answered").alias("outcome"),
        F.min("error").alias("error"),
        count_if("reworded").alias("reworded_count"),
        sort_array(collect_list(fallback_case))["case_key"].alias("kept_keys"),
    )


def warn_on_failed_calls(log: DataFrame) -> None:
    """Emit a `RewordingIncomplete` warning if a `call_log` contains failed calls."""
    failed = log.where(isnotnull("error")).withColumnRenamed("request_count", "cases")
    _warn_on_failures([_summarize_failures(failed)])


def valid_replies(replies: DataFrame) -> DataFrame:
    """Return replies with a non-null key and explanation. Empty strings are allowed."""
    return REWRITE_REPLIES.conform(replies).dropna(subset=["case_key", "explanation"])


def apply_replies(df: DataFrame, replies: DataFrame, key: Column) -> DataFrame:
    """Add `case_key`, plus `reply_seq` and `ai_explanation` from the latest reply for that key.

    Rows without a reply fall back to the rule text. Replies with an unknown key are ignored.
    """
    reply = struct(col("seq").alias("reply_seq"), col("explanation").alias("wording"))
    latest_replies = (
        valid_replies(replies).groupBy("case_key").agg(F.max(reply).alias("reply"))
    )
    return lookup(df.withColumn("case_key", key), latest_replies, "case_key").select(
        *df.columns,
        "case_key",
        "reply.reply_seq",
        coalesce("reply.wording", "explanation").alias("ai_explanation"),
    )


def reword_cases(
    cases: DataFrame,
    rewriter: Rewriter | None = None,
    limits: CallLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Add `ai_explanation` and a `reworded` flag, which is false when the rule text is used.

    No external calls are made if `rewriter` is None.
    """
    if rewriter is None:
        return cases.withColumns(
            {"ai_explanation": col("explanation"), "reworded": lit(False)}
        )
    cases = materialize(cases)
    replies = call_rewriter(cases, rewriter, limits)
    return lookup(cases.withColumn("case_id", _case_id()), replies, "case_id").select(
        *cases.columns,
        coalesce("wording", "explanation").alias("ai_explanation"),
        isnotnull("wording").alias("reworded"),
    )


def reword_records(records: DataFrame, replies: DataFrame) -> DataFrame:
    """Replace each record's explanation with its first case's reply, if any, and add `reworded`."""
    first_case_key = coalesce(get("matched_payment_ids", 0), "invoice_id")
    with_replies = apply_replies(records, replies, first_case_key)
    return with_replies.withColumn("explanation", col("ai_explanation")).select(
        *records.columns, isnotnull("reply_seq").alias("reworded")
    )


def resume_rewording(
    cases: DataFrame,
    existing_replies: DataFrame,
    rewriter: Rewriter,
    store: str,
    limits: CallLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Reword the cases that have no reply yet, persisting all replies to logs under `store`.

    Adds `case_key`, `ai_explanation` and its `origin`: 'stored' for a reply from
    `existing_replies`, 'requested' for one fetched by this job in the current or an earlier
    attempt, and 'rules' if there is still no reply. Replies are checkpointed in chunks sized by
    `limits`, so an interruption loses at most one chunk of calls.
    """
    spark = cases.sparkSession
    keyed = stage(cases.withColumns({"case_key": case_key(), "case_id": _case_id()}))
    stored_log = AppendLog(spark, f"{store}/stored", REWRITE_REPLIES.schema)
    requested_log = AppendLog(
        spark, f"{store}/requested", "case_id string, wording string"
    )
    stored_log.append(
        valid_replies(existing_replies).join(stored_log.read(), "seq", "left_anti")
    )

    parallelism = limits.parallel_calls or spark.sparkContext.defaultParallelism
    limits = replace(limits, parallel_calls=parallelism)
    pending = anti_join(
        anti_join(keyed, stored_log.read(), "case_key"), requested_log.read(), "case_id"
    )
    requests = rewrite_requests(pending, "case_id").select("case_id", *REQUEST_FIELDS)
    pending, (count,) = stage_with_metrics(requests, F.count("*"))
    # Sort by `place` so that each chunk reads only its own range of the staged files.
    pending = stage(
        number_rows(pending, "place", order=["case_id"]).sortWithinPartitions("place")
    )
    # Assign whole batches to partitions round-robin, so calls do not depend on chunk boundaries.
    partition_id = expr(f"int((place - 1) div {limits.batch_size:d} % {parallelism:d})")
    failures = []
    for start, end in _checkpoint_ranges(count, limits):
        chunk = pending.where(col("place").between(start, end)).repartitionById(
            parallelism, partition_id
        )
        outcomes = _send_requests(chunk.drop("place"), rewriter, limits)
        requested_log.append(_successful_replies(outcomes))
        failures.append(_summarize_failures(outcomes))
    _warn_on_failures(failures)

    with_replies = apply_replies(keyed.drop("case_key"), stored_log.read(), case_key())
    is_stored = isnotnull("reply_seq")
    origin = when(is_stored, "stored").when(isnotnull("wording"), "requested")
    return lookup(with_replies, requested_log.read(), "case_id").select(
        *cases.columns,
        "case_key",
        coalesce(when(~is_stored, col("wording")), "ai_explanation").alias(
            "ai_explanation"
        ),
        origin.otherwise("rules").alias("origin"),
    )


def _checkpoint_ranges(count: int, limits: CallLimits) -> Iterator[tuple[int, int]]:
    """Yield the inclusive `place` range of each chunk to checkpoint.

    Unless `limits.calls_per_save` is set, chunk size adapts to the previous chunk's duration. Each
    checkpoint costs several Spark jobs regardless of size, so with fixed-size chunks that overhead
    would dominate the runtime when the rewriter is fast.
    """
    offset = 0
    calls_per_task = limits.calls_per_save or _MIN_CALLS_PER_CHECKPOINT
    while offset < count:
        end = offset + calls_per_task * limits.parallel_calls * limits.batch_size
        started_at = monotonic()
        yield offset + 1, end
        offset = end
        if not limits.calls_per_save:
            elapsed = max(
                monotonic() - started_at,
                _CHECKPOINT_INTERVAL_SECONDS / _MAX_GROWTH_FACTOR,
            )
            calls_per_task = max(
                int(calls_per_task * _CHECKPOINT_INTERVAL_SECONDS / elapsed),
                _MIN_CALLS_PER_CHECKPOINT,
            )


def _case_id() -> Column:
    """Prefix the case key so a payment and an unpaid invoice with the same id do not collide."""
    return concat(
        when(isnull("payment_id"), "invoice ").otherwise("payment "), case_key()
    )


def _call_in_batches(
    cases: DataFrame, rewriter: Rewriter, limits: CallLimits
) -> DataFrame:
    requests = rewrite_requests(cases).select(
        _case_id().alias("case_id"), *REQUEST_FIELDS
    )
    if limits.parallel_calls:
        requests = requests.repartition(limits.parallel_calls, "case_id")
    return _send_requests(requests, rewriter, limits)


def _send_requests(
    requests: DataFrame, rewriter: Rewriter, limits: CallLimits
) -> DataFrame:
    """Send the requests and stage the outcomes.

    Returns one row per case with a reply, and one row with `error` and `cases` per failed batch.
    """

    def rewrite_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with Caller(rewriter, limits.timeout) as client:
            for case_ids, batch in _batch_requests(
                _rows(record_batches), limits.batch_size
            ):
                replies, error = client.ask(batch)
                reply_rows = [
                    {"case_id": case_ids[key], "wording": replies[key]}
                    for key in replies
                ]
                outcomes = (
                    [{"error": error, "cases": len(batch)}] if error else reply_rows
                )
                yield pa.RecordBatch.from_pylist(outcomes, _OUTCOME_SCHEMA)

    sorted_requests = requests.sortWithinPartitions("case_id")
    return stage(
        sorted_requests.mapInArrow(
            rewrite_partition, from_arrow_schema(_OUTCOME_SCHEMA)
        )
    )


def _rows(record_batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in record_batches for row in batch.to_pylist())


def _batch_requests(
    requests: Iterable[dict], size: int
) -> Iterator[tuple[dict[str, str], list[dict]]]:
    """Yield batches of up to `size` requests with unique keys, each with a key-to-case-id map."""
    case_ids, batch = {}, []
    for request in requests:
        if len(batch) == size or request["key"] in case_ids:
            yield case_ids, batch
            case_ids, batch = {}, []
        case_ids[request["key"]] = request.pop("case_id")
        batch.append(request)
    if batch:
        yield case_ids, batch


def _successful_replies(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(isnull("error")).select("case_id", "wording")


def _summarize_failures(outcomes: DataFrame) -> Row:
    return outcomes.agg(
        F.count("error"), zeroifnull(F.sum("cases")), F.min("error")
    ).first()


def _warn_on_failures(summaries: list[Row]) -> None:
    if failed := [summary for summary in summaries if summary[0]]:
        batch_counts, case_counts, errors = zip(*failed)
        warnings.warn(
            RewordingIncomplete(sum(batch_counts), sum(case_counts), errors[0]),
            stacklevel=3,
        )
