"""Offline tests for explanation rewording, using stubbed replies and a dummy API key."""

import io
import json
import os
import select
import subprocess
import time
import urllib.error
from functools import partial
from itertools import count as counting
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, rand, substring

from remitweave import MissingColumnsError
from remitweave.operators import rewriting
from remitweave.operators.calls import Caller
from remitweave.operators.fact_check import validate_rewrites
from remitweave.operators.rewriting import (
    CallLimits,
    RewordingIncomplete,
    apply_replies,
    call_log,
    resume_rewording,
    reword_cases,
    reword_in_order,
)
from remitweave.plans import rewording
from remitweave.plans.reconciliation import reconcile_uploads
from remitweave.rewriters import (
    API_KEY_ENV_VAR,
    NAME_SETTING,
    URL_SETTING,
    HostedModel,
    StatusEcho,
)
from remitweave.sources.feeds import INBOX_FILES, LEDGER_FEEDS
from remitweave.sources.stored import AppendLog
from remitweave.sources.uploads import parse_uploads
from tests.support import assert_same_rows, collect_dicts, make_feed_df

URL = "https://model.invalid/chat"
REQUEST = {"key": "P1", "flag": "Matched", "rule_reason": "Fine.", "note_text": ""}


@pytest.fixture
def cases(spark):
    rows = [
        (f"I{n}", f"P{n}" if n else None, "Matched", f"Rule {n}.", None)
        for n in range(6)
    ]
    columns = ("invoice_id", "payment_id", "status", "explanation", "note_text")
    return spark.createDataFrame(
        rows, ", ".join(f"{name} string" for name in columns)
    ).coalesce(1)


def make_numbered_cases(spark, count):
    id_exprs = ("concat('I', id) AS invoice_id", "concat('P', id) AS payment_id")
    text_exprs = (
        "'Matched' AS status",
        "'Rule.' AS explanation",
        "string(NULL) AS note_text",
    )
    return spark.range(count).selectExpr(*id_exprs, *text_exprs)


def collect_explanations(reworded_df):
    return [row.ai_explanation for row in reworded_df.sort("invoice_id").collect()]


def test_replies_are_matched_by_key_and_preserve_input_columns(cases):
    def malformed_rewriter(requests):
        return [
            {"key": "P2", "explanation": "Two.", "status": "Suspicious"},
            ("P1", "First try."),
            ("P1", ""),
            ("I0", "Unpaid."),
            ("I3", "Not this case's key."),
            ("P4", None),
            ("P5", 5),
            "nonsense",
        ]

    reworded_df = reword_cases(cases, malformed_rewriter)
    assert collect_explanations(reworded_df) == [
        "Unpaid.",
        "",
        "Two.",
        "Rule 3.",
        "Rule 4.",
        "Rule 5.",
    ]
    assert reworded_df.filter("reworded").count() == 3
    assert_same_rows(reworded_df.drop("ai_explanation", "reworded"), cases)


def test_batches_respect_size_limit_and_contain_only_request_fields(cases):
    def describe_batch(requests):
        return [
            (r["key"], f"{len(requests) <= 2} {list(r)} {r['note_text']!r}")
            for r in requests
        ]

    reworded_df = reword_cases(
        cases, describe_batch, CallLimits(batch_size=2, parallel_calls=2)
    )
    assert set(collect_explanations(reworded_df)) == {f"True {list(REQUEST)} ''"}


@pytest.mark.parametrize("trouble", ["error", "refusal", "hang"])
def test_only_failed_batch_falls_back_to_rule_explanations(cases, trouble):
    def flaky_rewriter(requests):
        if requests[0]["key"] == "I0":
            if trouble == "error":
                raise ConnectionError("down")
            if trouble == "refusal":
                return None
            time.sleep(20)
        return [(request["key"], "New.") for request in requests]

    with pytest.warns(RewordingIncomplete, match="1 calls failed, so 3 cases keep"):
        reworded_df = reword_cases(
            cases, flaky_rewriter, CallLimits(batch_size=3, timeout=1)
        )
    assert collect_explanations(reworded_df) == [
        "Rule 0.",
        "Rule 1.",
        "Rule 2.",
        "New.",
        "New.",
        "New.",
    ]


def test_hung_calls_respect_concurrency_limit_and_do_not_leak_processes(
    spark, tmp_path
):
    def count_live_processes():
        return sum(Path("/proc", path.name).exists() for path in tmp_path.iterdir())

    def hanging_rewriter(requests):
        pid_file = tmp_path / str(os.getpid())
        pid_file.touch()
        pid_file.write_text(str(count_live_processes()))
        time.sleep(60)

    limits = CallLimits(batch_size=1, timeout=0.5, parallel_calls=2)
    with pytest.warns(RewordingIncomplete, match="8 calls failed"):
        reword_cases(make_numbered_cases(spark, 8), hanging_rewriter, limits)
    process_counts = [int(path.read_text()) for path in tmp_path.iterdir()]
    assert (
        len(process_counts) == 8
        and max(process_counts) <= 2
        and count_live_processes() == 0
    )


def test_rewriter_keeps_state_between_calls_and_crash_fails_only_one_call():
    calls = []

    def crash_on_third_call(requests):
        calls.append(requests)
        return os._exit(1) if len(calls) == 3 else [("P1", f"Call {len(calls)}.")]

    with Caller(crash_on_third_call, timeout=30) as process:
        outcomes = [process.ask([REQUEST]) for _ in range(4)]
    assert [replies.get("P1") for replies, _ in outcomes] == [
        "Call 1.",
        "Call 2.",
        None,
        "Call 1.",
    ]
    assert [bool(error) for _, error in outcomes] == [False, False, True, False]


def test_timeout_terminates_rewriter_subprocesses():
    read_fd, write_fd = os.pipe()

    def run_subprocess(requests):
        subprocess.run(["sh", "-c", "echo started; sleep 60"], stdout=write_fd)

    with Caller(run_subprocess, timeout=3) as process, open(
        read_fd, "rb", buffering=0
    ) as output:
        assert process.ask([REQUEST]).error == "TimeoutError"
        os.close(write_fd)
        assert output.readline() == b"started\n"
        # A pipe reaches EOF only when no process still holds its write end open.
        assert select.select([output], [], [], 20)[0] and output.read() == b""


def test_idempotency_keys_are_independent_of_input_order(wide_spark):
    def echo_idempotency_key(call):
        return [(request["key"], call.idempotency_key) for request in call]

    cases_df = make_numbered_cases(wide_spark, 200)
    limits = CallLimits(batch_size=7, parallel_calls=3)
    baseline_keys = collect_explanations(
        reword_cases(cases_df, echo_idempotency_key, limits)
    )
    wide_spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    assert (
        collect_explanations(
            reword_cases(cases_df.sort(rand(1)), echo_idempotency_key, limits)
        )
        == baseline_keys
    )
    assert 200 / 7 <= len(set(baseline_keys)) <= 200 / 7 + 3


def test_call_log_records_outcome_of_each_call(cases):
    def flaky_rewriter(requests):
        if requests[0]["key"] == "P3":
            raise PermissionError("wrong key")
        if requests[0]["key"] == "P1":
            time.sleep(20)
        return [("P4", "New."), ("P2", "Not asked in this call.")]

    reversed_seq_df = cases.withColumn(
        "payment_seq", -substring("payment_id", 2, 1).cast("long")
    )
    reworded_df = reword_in_order(
        reversed_seq_df, flaky_rewriter, CallLimits(batch_size=2, timeout=1)
    )
    assert sorted(call_log(reworded_df).collect()) == [
        (1, 2, "answered", None, 1, ["P5"]),
        (2, 2, "failed", "wrong key", 0, ["P3", "P2"]),
        (3, 2, "failed", "TimeoutError", 0, ["P1", "I0"]),
    ]
    assert collect_explanations(reworded_df) == [
        "Rule 0.",
        "Rule 1.",
        "Rule 2.",
        "Rule 3.",
        "New.",
        "Rule 5.",
    ]


def test_call_log_is_written_with_explanations_and_failures_emit_warning(
    spark, small_tables, tmp_path
):
    with pytest.warns(RewordingIncomplete, match="request too long") as caught_warnings:
        rewording.rewrite_call_log(spark, small_tables, str(tmp_path))
    log_rows = spark.read.parquet(f"{tmp_path}/calls").collect()
    explanations_df = spark.read.parquet(f"{tmp_path}/explanations")
    assert caught_warnings.pop(RewordingIncomplete).message.batches == sum(
        bool(c.error) for c in log_rows
    )
    assert len({call.idempotency_key for call in log_rows}) == len(log_rows)
    assert explanations_df.count() == sum(call.request_count for call in log_rows)
    assert explanations_df.filter("reworded").count() == sum(
        call.reworded_count for call in log_rows
    )


def test_fact_check_allows_omitted_or_reformatted_numbers_but_rejects_invented_ones(
    spark,
):
    rule_explanation = "Paid 1300.0 of 4300.50 USD."
    source_numbers = ["1300", "4300.5"]
    expected_by_rewrite = {
        "PAY-007 brought -1,300.00 of 4,300.5, due in 30 days.": ([], [], "passed"),
        "Part of it came.": ([], source_numbers, "passed"),
        "Payment 7 brought 13, or 1,3000.": (
            ["1", "13", "3000", "7"],
            source_numbers,
            "invented",
        ),
        "\u00a0\n": ([], source_numbers, "blank"),
    }
    rows = [
        ("PAY-007", rule_explanation, "net 30", rewrite)
        for rewrite in expected_by_rewrite
    ]
    columns = ["case_key", "explanation", "note_text", "ai_explanation"]
    for row in validate_rewrites(spark.createDataFrame(rows, columns)).collect():
        assert row[4:7] == expected_by_rewrite[row.ai_explanation]
        assert row.checked_explanation == (
            row[3] if row.verdict == "passed" else rule_explanation
        )


def test_replies_failing_fact_check_are_quarantined_with_their_text(
    spark, small_tables, tmp_path
):
    checked_df = rewording.rewrite_fact_check(spark, small_tables, str(tmp_path))
    replies_df = spark.read.parquet(f"{small_tables}/rewrite_replies.parquet")
    failed_df = checked_df.filter("verdict != 'passed'").join(
        replies_df, checked_df.reply_seq == replies_df.seq
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine/replies")
    expected_df = failed_df.withColumnRenamed("explanation", "ai_explanation").select(
        quarantined_df.columns
    )
    assert_same_rows(quarantined_df, expected_df)
    assert not quarantined_df.isEmpty()


def test_apply_replies_raises_on_missing_columns(spark, cases):
    with pytest.raises(MissingColumnsError, match="explanation"):
        apply_replies(
            cases,
            make_feed_df(spark, "rewrite_replies", []).drop("explanation"),
            lit(""),
        )


def test_resume_requests_only_unanswered_cases(spark, cases, tmp_path):
    stored_replies_df = make_feed_df(
        spark, "rewrite_replies", [{"case_key": "P1", "explanation": "Kept."}]
    )

    def run_attempt(name, reply_keys):
        requests_dir = tmp_path / name
        requests_dir.mkdir()

        def rewriter(requests):
            for request in requests:
                (requests_dir / request["key"]).touch(exist_ok=False)
            return [(key, f"From {name}.") for key in reply_keys]

        limits = CallLimits(batch_size=3, parallel_calls=1, calls_per_save=1)
        result_df = resume_rewording(
            cases, stored_replies_df, rewriter, str(tmp_path / "log"), limits
        )
        return collect_dicts(result_df.sort("invoice_id")), {
            file.name for file in requests_dir.iterdir()
        }

    first_rows, first_request_keys = run_attempt("first", ["I0", "P2"])
    second_rows, second_request_keys = run_attempt("second", ["P3", "P4", "P5"])
    third_rows, third_request_keys = run_attempt("third", [])

    assert first_request_keys == {"I0", "P2", "P3", "P4", "P5"}
    assert (second_request_keys, third_request_keys) == ({"P3", "P4", "P5"}, set())
    assert [row["origin"] for row in first_rows] == [
        "requested",
        "stored",
        "requested",
        *["rules"] * 3,
    ]
    assert [row["ai_explanation"] for row in second_rows[:4]] == [
        "From first.",
        "Kept.",
        "From first.",
        "From second.",
    ]
    assert third_rows == second_rows
    assert spark.read.parquet(f"{tmp_path}/log/requested/step-*").count() == 5


def test_resume_repeats_only_unsaved_calls_and_ignores_dry_run_replies(
    spark, small_tables, tmp_path, monkeypatch
):
    limits = CallLimits(batch_size=25, parallel_calls=2, calls_per_save=3)
    counter_file = tmp_path / "calls"
    run_job = partial(
        rewording.resume_rewrites, spark, small_tables, str(tmp_path / "out")
    )
    pending_count = run_job().filter("origin = 'requested'").count()

    def rewriter(requests):
        with counter_file.open("a") as file:
            file.write("." * len(requests))
        return [(request["key"], "Real.") for request in requests]

    def interrupt_before_second_checkpoint(
        log, rows, step=None, original_append=AppendLog.append
    ):
        if counter_file.exists() and len(counter_file.read_text()) > 150:
            raise InterruptedError
        original_append(log, rows, step)

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(AppendLog, "append", interrupt_before_second_checkpoint)
        run_job(rewriter, limits=limits)
    assert len(counter_file.read_text()) == 300 < pending_count

    resumed_df = run_job(rewriter, limits=limits)
    assert len(counter_file.read_text()) == pending_count + 150
    assert (
        resumed_df.filter("origin = 'requested' AND ai_explanation = 'Real.'").count()
        == pending_count
    )


def test_fast_rewriter_receives_same_calls_with_fewer_checkpoints(
    spark, tmp_path, monkeypatch
):
    cases_df = make_numbered_cases(spark, 150)
    empty_replies_df = make_feed_df(spark, "rewrite_replies", [])

    def rewriter(call):
        return [(request["key"], call.idempotency_key) for request in call]

    def run_with_clock_step(seconds):
        monkeypatch.setattr(
            rewriting, "monotonic", counting(0, seconds).__next__, raising=False
        )
        log_dir = tmp_path / str(seconds)
        limits = CallLimits(batch_size=2, parallel_calls=2)
        rows = collect_dicts(
            resume_rewording(cases_df, empty_replies_df, rewriter, str(log_dir), limits)
        )
        return rows, len(list(log_dir.glob("requested/step-*")))

    (fast_rows, fast_checkpoints), (slow_rows, slow_checkpoints) = run_with_clock_step(
        seconds=1
    ), run_with_clock_step(seconds=300)
    assert (fast_checkpoints, slow_checkpoints) == (2, 4)
    assert [row["origin"] for row in fast_rows] == ["requested"] * 150
    assert_same_rows(fast_rows, slow_rows)


def test_payment_and_unpaid_invoice_with_same_id_get_separate_replies(
    spark, cases, tmp_path
):
    rows = [
        ("A", "X", "Matched", "Rule.", None),
        ("X", None, "Unmatched", "Rule.", None),
    ]
    duplicate_key_df = spark.createDataFrame(rows, cases.schema)
    empty_replies_df = make_feed_df(spark, "rewrite_replies", [])
    limits = CallLimits(parallel_calls=1)
    expected = ["LLM says: Matched", "LLM says: Unmatched"]
    assert (
        collect_explanations(reword_cases(duplicate_key_df, StatusEcho(), limits))
        == expected
    )
    resumed_df = resume_rewording(
        duplicate_key_df, empty_replies_df, StatusEcho(), str(tmp_path), limits
    )
    assert collect_explanations(resumed_df) == expected


def test_requests_are_written_with_exactly_four_fields(spark, small_tables, tmp_path):
    requests_df = rewording.rewrite_requests(spark, small_tables, str(tmp_path))
    files = Path(tmp_path, "requests").glob("part-*")
    written_rows = [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]
    assert_same_rows(
        requests_df.withColumnRenamed("case_key", "key").select(*REQUEST), written_rows
    )


def test_reconcile_uploads_publishes_reworded_explanations(
    spark, small_tables, tmp_path
):
    files_df = INBOX_FILES.read(spark, small_tables)
    parsed_feeds = {feed.name: parse_uploads(files_df, feed) for feed in LEDGER_FEEDS}
    report = reconcile_uploads(
        parsed_feeds, str(tmp_path), rewriter=StatusEcho()
    ).collect()
    assert report and all(
        row.explanation == f"LLM says: {row.status}" for row in report
    )


def test_falls_back_to_rule_explanations_without_hosted_model(spark, small_tables):
    cases = rewording.hosted_model_explanations(spark, small_tables).collect()
    assert cases and all(case.ai_explanation == case.explanation for case in cases)


def test_hosted_model_is_built_from_session_config(spark):
    session = spark.newSession()
    session.conf.set(URL_SETTING, URL)
    session.conf.set(NAME_SETTING, "some-model")
    assert HostedModel.from_settings(session) == HostedModel(URL, "some-model")


def test_hosted_model_runs_on_executors(cases):
    def send(request, timeout):
        requested_cases = json.loads(
            json.loads(request.data)["messages"][-1]["content"]
        )["cases"]
        items = [
            {"key": case["key"], "explanation": case["rule_reason"].upper()}
            for case in requested_cases
        ]
        message = {"content": json.dumps({"items": items})}
        return io.StringIO(json.dumps({"choices": [{"message": message}]}))

    reworded_df = reword_cases(cases, HostedModel(URL, "some-model", send=send))
    assert collect_explanations(reworded_df) == [f"RULE {n}." for n in range(6)]


def make_stub_model(*outcomes):
    sent_requests = []

    def send(request, timeout):
        sent_requests.append(request)
        outcome = outcomes[len(sent_requests) - 1]
        if isinstance(outcome, int):
            raise urllib.error.HTTPError(URL, outcome, "", None, None)
        return io.StringIO(json.dumps({"choices": [{"message": outcome}]}))

    return HostedModel(URL, "some-model", pauses=(0, 0), send=send), sent_requests


def test_hosted_model_retries_transient_errors_and_sends_api_and_idempotency_keys(
    monkeypatch,
):
    monkeypatch.setenv(API_KEY_ENV_VAR, "made-up")
    model, sent_requests = make_stub_model(429, 503, {"content": '{"items": []}'})
    assert model([REQUEST]) == []
    assert sent_requests[-1].get_header("Authorization") == "Bearer made-up"
    assert json.loads(sent_requests[-1].data)["temperature"] == 0
    other_model, other_requests = make_stub_model({"content": '{"items": []}'})
    other_model([REQUEST | {"key": "P2"}])
    keys = [
        request.get_header("Idempotency-key")
        for request in sent_requests + other_requests
    ]
    assert keys[0] == keys[1] == keys[2] != keys[3]


@pytest.mark.parametrize(
    ("outcomes", "error"),
    [
        ([401], urllib.error.HTTPError),
        ([429, 429, 429], urllib.error.HTTPError),
        ([{"content": None, "refusal": "no"}], ValueError),
        ([{"content": "not JSON"}], ValueError),
    ],
)
def test_hosted_model_raises_on_non_retryable_error_or_exhausted_retries(
    outcomes, error
):
    model, sent_requests = make_stub_model(*outcomes)
    with pytest.raises(error):
        model([REQUEST])
    assert len(sent_requests) == len(outcomes)
