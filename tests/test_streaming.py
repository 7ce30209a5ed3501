"""Tests that streaming and incremental results are unaffected by batching, failure and restart."""

import random
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from remitweave.operators.reviews import invalid_events
from remitweave.plans import live
from remitweave.plans.reconciliation import report_upsert
from remitweave.sources import stored
from remitweave.sources.feeds import REVIEW_EVENTS
from remitweave.sources.filesystem import create_marker
from remitweave.streaming import live_report
from remitweave.streaming.live_report import LiveReport
from remitweave.streaming.payments import CASE_LOG_SCHEMA, build_payment_intake_job
from remitweave.streaming.reviews import build_review_states_job
from tests import awkward
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    make_feed_df,
    invoice,
    payment,
    read_table,
    submit_concurrently,
    write_tables,
)

LEDGER_TABLES = ("invoices", "payments", "notes")
TABLES_TO_FAIL = set()


def split_randomly(rows, num_splits):
    shuffled = random.Random(8).sample(rows, len(rows))
    return [shuffled[index::num_splits] for index in range(num_splits)]


def run_with_injected_failure(job, spark, data_dir, store_dir, table):
    """Run a job, failing its next write to `table` after the data files but before the commit."""
    TABLES_TO_FAIL.add(f"{store_dir}/{table}/")
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        job(spark, data_dir, store_dir)
    TABLES_TO_FAIL.remove(f"{store_dir}/{table}/")


def create_marker_unless_doomed(spark, file):
    if file.startswith(tuple(TABLES_TO_FAIL)):
        raise OSError("stopped on purpose")
    create_marker(spark, file)


def expected_case_log(tables, work_dir):
    """Compute each distinct payment's expected case by giving every version a unique ID."""
    versions = run_reference_sql(
        "distinct_payments", write_tables(work_dir / "as_is", tables)
    )
    rows_by_seq = {
        str(row["seq"]): row for row in versions if row["payment_id"] is not None
    }
    rekeyed = [{**row, "payment_id": seq} for seq, row in rows_by_seq.items()]
    cases = run_reference_sql(
        "explained_cases",
        write_tables(work_dir / "renamed", {**tables, "payments": rekeyed}),
    )
    columns = StructType.fromDDL(CASE_LOG_SCHEMA).names
    return [
        {c: case[c] for c in columns}
        | {"payment_id": rows_by_seq[case["payment_id"]]["payment_id"]}
        for case in cases
        if case["payment_id"]
    ]


def check_single_stream(job, feed, table, spark, tmp_path):
    tables = awkward.generate_tables(seed=3)
    data_dir = write_tables(
        tmp_path / "data", {name: tables[name] for name in tables if name != feed}
    )
    store_dir = str(tmp_path / "store")
    first_batch, remaining = split_randomly(tables[feed], 2)
    for batch_index, rows in enumerate([first_batch, remaining[8:], remaining[:8]]):
        write_tables(data_dir, {feed: rows})
        if batch_index == 1:
            run_with_injected_failure(job, spark, data_dir, store_dir, table)
        result_df = job(spark, data_dir, store_dir)

    if job is live.stream_payment_cases:
        assert_same_rows(result_df, expected_case_log(tables, tmp_path))
        null_id_rows = [
            row
            for row in run_reference_sql("distinct_payments", data_dir)
            if row["payment_id"] is None
        ]
        assert (
            spark.read.parquet(f"{store_dir}/quarantine/step-*").count()
            == len(null_id_rows)
            > 0
        )
    else:
        assert_same_rows(result_df, run_reference_sql(job.__name__, data_dir))


def check_live_report(spark, tmp_path):
    """Check that the report is correct after every batch and unchanged by a failed commit."""
    tables = awkward.generate_tables(seed=5, size=240)
    store_dir = str(tmp_path / "store")
    splits = {name: split_randomly(tables[name], 20) for name in LEDGER_TABLES}
    expected = None
    for batch in (slice(0, 18), slice(18, 19), slice(19, 20)):
        data_dir = write_tables(
            tmp_path / "data", {n: sum(splits[n][batch], []) for n in LEDGER_TABLES}
        )
        if batch.stop == 20:
            run_with_injected_failure(
                live.stream_report, spark, data_dir, store_dir, "report"
            )
            assert_same_rows(LiveReport(spark, store_dir).records(), expected)
        expected = run_reference_sql("reconcile_report", data_dir)
        assert_same_rows(live.stream_report(spark, data_dir, store_dir), expected)

    for name, quarantine_df in LiveReport(spark, store_dir).quarantine().items():
        rejected = [
            row
            for row in run_reference_sql("rejected_rows", data_dir)
            if row["table_name"] == name
        ]
        assert sorted(
            quarantine_df.select("seq", "reason", "copies").collect()
        ) == sorted((row["seq"], row["reason"], row["copies"]) for row in rejected)


CHECKS = {
    "report": check_live_report,
    "intake": partial(
        check_single_stream, live.stream_payment_intake, "payments", "payments"
    ),
    "cases": partial(
        check_single_stream, live.stream_payment_cases, "payments", "cases"
    ),
    "totals": partial(
        check_single_stream, live.stream_daily_totals, "payments", "totals"
    ),
    "alerts": partial(
        check_single_stream, live.stream_duplicate_alerts, "payments", "alerts"
    ),
    "reviews": partial(
        check_single_stream, live.stream_review_state, "review_events", "states"
    ),
}


@pytest.fixture(scope="module")
def running_checks(spark, tmp_path_factory):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(stored, "create_marker", create_marker_unless_doomed)
        yield from submit_concurrently(
            {
                name: partial(CHECKS[name], spark, tmp_path_factory.mktemp(name))
                for name in CHECKS
            }
        )


def test_replaying_committed_batch_is_idempotent(spark, tmp_path):
    rows = [payment("A", "rent"), payment("A", "rent"), payment(None, "rent")]
    job = build_payment_intake_job(make_feed_df(spark, "payments", []), str(tmp_path))
    for _ in range(2):
        job.apply_batch(make_feed_df(spark, "payments", rows), 0)
    assert sorted(job.result().select("intake_state", "copies").collect()) == [
        ("accepted", 2),
        ("missing_id", 1),
    ]


def test_review_states_deduplicate_redelivered_events_without_reading_stored_table(
    spark, tmp_path, monkeypatch
):
    events = awkward.generate_tables(seed=4)["review_events"]
    for rows in (events[::2], events[::-1] + events[:1] * 30_000):
        data_dir = write_tables(tmp_path / "data", {"review_events": rows})
    job = build_review_states_job(
        REVIEW_EVENTS.read_stream(spark, data_dir, 1), str(tmp_path / "store")
    )
    with monkeypatch.context() as patch:
        patch.delattr(stored.AppendLog, "read_runs")
        query = job.start(availableNow=True)
        query.awaitTermination()

    assert_same_rows(job.result(), run_reference_sql("stream_review_state", data_dir))
    quarantine_df = spark.read.parquet(f"{tmp_path}/store/quarantine/step-*").drop(
        "_block"
    )
    assert_same_rows(
        quarantine_df, invalid_events(make_feed_df(spark, "review_events", events))
    )
    state_ops = [
        op for progress in query.recentProgress for op in progress.stateOperators
    ]
    dropped_duplicates = sum(
        op.customMetrics.get("numDroppedDuplicateRows", 0) for op in state_ops
    )
    assert 0 < dropped_duplicates < len(events)


def test_large_batch_recomputes_only_affected_records(spark, tmp_path, monkeypatch):
    invoices_df = make_feed_df(
        spark, "invoices", [invoice(f"INV-{n:08d}") for n in range(20)]
    )
    payments_df = make_feed_df(
        spark, "payments", [payment(f"P{n}", f"INV-{n:08d}") for n in range(5)]
    )
    empty_notes_df = make_feed_df(spark, "notes", [])
    case_counts = []

    def spy_roll_up(cases_df, original=live_report.roll_up):
        case_counts.append(cases_df.count())
        return original(cases_df)

    report = LiveReport(spark, str(tmp_path))
    report.merge(0, invoices_df, payments_df.limit(0), empty_notes_df)
    monkeypatch.setattr(live_report, "roll_up", spy_roll_up)
    report.merge(1, invoices_df.limit(0), payments_df, empty_notes_df)
    assert case_counts == [5]
    change_counts = dict(report.changes(1).groupBy("change_type").count().collect())
    assert change_counts == {"update": 5, "unchanged": 15}
