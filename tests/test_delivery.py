"""Tests for delivery receipts and quarantine replay. The malformed files are synthetic."""

import re
from collections import Counter, defaultdict
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from remitweave.cli import main
from remitweave.operators.receipts import COUNT_COLUMNS, FileNotRead, NoInvoiceIds
from remitweave.plans.ingestion import delivery_receipts
from remitweave.plans.reconciliation import (
    FALLBACK_DATE_FORMATS,
    reconcile_folder,
    replay_quarantine,
)
from remitweave.sources import delivery
from remitweave.sources.feeds import INVOICES, PAYMENTS
from remitweave.sources.releases import Release
from remitweave.sources.sinks import read_report
from remitweave.sources.uploads import parse_uploads
from tests import awkward
from tests.support import (
    FEEDS,
    assert_same_rows,
    make_feed_df,
    read_table,
    write_tables,
)
from tests.test_uploads import HEADER, reference_parse_file

ID_TEXT_COLUMNS = {"invoices": "invoice_id", "payments": "reference", "notes": "text"}
ALTERNATE_FORMAT_LINES = {
    "invoices": [
        "amount,invoice_id,vendor,po_number,invoice_date,due_date,currency",
        "100,INV-00000001,Quill,,2024-01-01,2024-01-31,USD",
        '100,INV-00000002,"Quill,\nInc",,02.01.2024,2024-03-10T02:30:00,USD',
        "100,INV-00000003,Quill,,2024-01-01,2024-01-31,USD",
        "200,INV-00000003,Quill,,01.01.2024,2024-01-31,USD",
        "100,INV-00000004,Quill,,01.01.2024,31.02.2024,USD",
    ],
    "payments": [
        HEADER,
        "A,20.01.2024,Quill,USD,100,INV-00000001",
        "A,2024-01-20,Quill,USD,100,INV-00000001",
        "A,2024-01-20T00:00:00,Quill,USD,100,INV-00000001",
        ",20.01.2024,Quill,USD,1,",
        "B,20.01.2024,Quill,USD,1.234,",
        "C,20.01.2024,Quill,USD,5,INV-00000003",
        "D,20.01.2024",
    ],
}


def expected_receipts(files):
    counts = defaultdict(Counter)
    states = {}
    versions_by_key = defaultdict(dict)
    for file in files:
        file_id, kind = file["file_id"], file["kind"]
        states[file_id] = "read" if kind in ID_TEXT_COLUMNS else "unknown_kind"
        for record_no, record in (
            reference_parse_file(kind, file["body"])
            if states[file_id] == "read"
            else ()
        ):
            if record == "bad_file":
                states[file_id] = record
            elif isinstance(record, str):
                counts[file_id]["unreadable_count"] += 1
            else:
                versions = versions_by_key[
                    kind, record.get(FEEDS[kind].id_column, (file_id, record_no))
                ]
                counts[file_id]["repeat_count"] += frozenset(record.items()) in versions
                versions.setdefault(frozenset(record.items()), file_id)

    for (kind, record_id), versions in versions_by_key.items():
        for record, file_id in versions.items():
            if record_id is None or len(versions) > 1:
                counts[file_id]["rejected_count"] += 1
                continue
            text = dict(record)[ID_TEXT_COLUMNS[kind]]
            id_lengths = set(
                map(len, re.findall(r"(?i)\b(?:INV-?|invoice\s+)(\d+)\b", text or ""))
            )
            counts[file_id]["accepted_count"] += 1
            if id_lengths:
                counts[file_id][
                    "with_id_count" if 8 in id_lengths else "other_length_count"
                ] += 1
    return [
        {
            "file_id": file["file_id"],
            "kind": file["kind"],
            "state": states[file["file_id"]],
        }
        | {name: counts[file["file_id"]][name] for name in COUNT_COLUMNS}
        for file in files
    ]


def test_receipts_account_for_every_file_and_record(spark, medium_tables, tmp_path):
    uploads = [
        *read_table(medium_tables, "inbox_files"),
        *awkward.generate_tables(seed=2)["inbox_files"],
        {"kind": "Payments", "body": HEADER},
        {"kind": "payments", "body": HEADER},
        {
            "kind": "payments",
            "body": f"{HEADER}\nX,,,,,inv12\nY,,,,,inv1 invoice 00000001\n,,,,,",
        },
        {"kind": "payments", "body": f"{HEADER}\nX,,,,,inv12\nZ,,,,1,\nZ,,,,2,\n,,,,,"},
    ]
    files = [{**file, "file_id": file_id} for file_id, file in enumerate(uploads)]
    with pytest.warns(FileNotRead) as caught_warnings:
        receipts = delivery_receipts(
            spark, write_tables(tmp_path, {"inbox_files": files})
        )
    expected = expected_receipts(files)
    assert_same_rows(receipts, expected)
    unread_count = sum(receipt["state"] != "read" for receipt in expected)
    assert (
        Counter(warning.category for warning in caught_warnings)[FileNotRead]
        == unread_count
    )
    assert all(sum(receipt[name] for receipt in expected) for name in COUNT_COLUMNS)


def test_check_reports_unread_files_and_detected_id_length(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "payments.csv").write_text(
        f"{HEADER}\nP,,,,,INV-1001\nQ,soon,,,,\n"
    )
    (tmp_path / "in" / "bank.csv").write_text("?")
    with pytest.warns(UserWarning) as caught_warnings:
        main([str(tmp_path / "in"), "--check", str(tmp_path / "out")])
    assert "bank.csv" in str(caught_warnings.pop(FileNotRead).message)
    assert caught_warnings.pop(NoInvoiceIds).message.found == [4]
    receipts = spark.read.parquet(f"{tmp_path}/out/receipts").sort("file_id")
    assert receipts.select("state", *COUNT_COLUMNS).collect() == [
        ("unknown_kind", 0, 0, 0, 0, 0, 0),
        ("read", 1, 0, 0, 1, 0, 1),
    ]
    assert not Path(tmp_path, "out", "report").exists()


def test_every_file_gets_a_receipt_regardless_of_name_or_depth(spark, tmp_path):
    expected = {
        ".hidden/payments.csv": ("payments", "read", 1),
        ".payments.csv.crc": ("other", "unknown_kind", 0),
        "2024/Payments [bank] 100%/a+b/9.csv": ("payments", "read", 1),
        "2024/Payments [bank] 100%/a+b/10.csv": ("payments", "read", 1),
        "_payments_march.csv": ("payments", "read", 1),
        "_SUCCESS": ("other", "unknown_kind", 0),
        "invoices/late/payments: ñ.csv": ("payments", "read", 1),
        "payments/2025/03.csv": ("payments", "read", 1),
        "payments/_temporary/0/part-0.csv": ("other", "unknown_kind", 0),
        "payments/invoices/03.csv": ("invoices", "bad_file", 0),
        "stray.csv": ("other", "unknown_kind", 0),
    }
    root = tmp_path / "payments" / "all invoices, 5%"
    for index, name in enumerate(expected):
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(f"{HEADER}\nP{index},,,,,INV-00000001\n")
    (root / "empty").mkdir()
    with pytest.warns(FileNotRead):
        main([str(root), "--check", str(tmp_path / "out")])
    receipts = spark.read.parquet(f"{tmp_path}/out/receipts").sort("file_id").collect()
    assert [(r.path, r.kind, r.state, r.accepted_count) for r in receipts] == [
        (f"file://{root}/{name}", *receipt) for name, receipt in expected.items()
    ]


def test_quarantine_replay_is_atomic_and_idempotent(
    spark, tmp_path, monkeypatch, capsys
):
    files = [
        {"file_id": file_id, "kind": kind, "body": "\n".join(lines)}
        for file_id, (kind, lines) in enumerate(ALTERNATE_FORMAT_LINES.items(), 1)
    ]
    output_dir = str(tmp_path / "out")
    initial_report = reconcile_folder(
        spark, write_tables(tmp_path / "in", {"inbox_files": files}), output_dir
    )
    assert {row.invoice_id for row in initial_report.collect()} == {
        "INV-00000001",
        "INV-00000003",
    }
    stored = delivery.StoredDelivery(spark, output_dir)

    def read_state():
        report = read_report(spark, f"{output_dir}/report").select(
            "invoice_id", "matched_payment_ids"
        )
        return (
            report.sort("invoice_id").collect(),
            sorted(
                stored.quarantine().select("file_id", "record_no", "reason").collect()
            ),
            [stored.records(feed).count() for feed in (INVOICES, PAYMENTS)],
        )

    initial_state = read_state()
    for method, failing_output in (
        ("table", delivery.QUARANTINE_TABLE),
        ("json", "report"),
    ):

        def write_or_fail(
            release,
            name,
            rows,
            write=getattr(Release, method),
            failing_output=failing_output,
        ):
            failing_df = rows.withColumn(
                "fault", raise_error("stopped on purpose").cast("string")
            )
            write(release, name, failing_df if name == failing_output else rows)

        with monkeypatch.context() as patched, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patched.setattr(Release, method, write_or_fail)
            replay_quarantine(spark, output_dir, FALLBACK_DATE_FORMATS)
        assert read_state() == initial_state

    jan_1, jan_2, payment_date, due_date = (
        datetime(2024, 1, day) for day in (1, 2, 20, 31)
    )
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    replayed_id = "INV-00000002"
    assert sorted(
        replay_quarantine(spark, output_dir, FALLBACK_DATE_FORMATS).collect()
    ) == [
        (
            1,
            2,
            "invoices",
            "accepted",
            replayed_id,
            jan_2,
            dst_gap_time,
            replayed_id,
            "Unmatched",
        ),
        (
            1,
            4,
            "invoices",
            "conflicting_id",
            "INV-00000003",
            jan_1,
            due_date,
            None,
            None,
        ),
        (1, 5, "invoices", "bad_date", None, None, None, None, None),
        (
            2,
            1,
            "payments",
            "accepted",
            "A",
            payment_date,
            None,
            "INV-00000001",
            "Matched",
        ),
        (2, 3, "payments", "repeat", "A", payment_date, None, None, None),
        (2, 4, "payments", "missing_id", None, payment_date, None, None, None),
        (2, 5, "payments", "bad_amount", None, None, None, None, None),
        (2, 6, "payments", "accepted", "C", payment_date, None, None, "Unmatched"),
    ]

    expected = (
        [(None, ["C"]), ("INV-00000001", ["A"]), (replayed_id, [])],
        [(1, 5, "bad_date"), (2, 5, "bad_amount"), (2, 7, "field_count")],
        [4, 5],
    )
    assert read_state() == expected
    main([output_dir, "--replay", "--date-format", "dd.MM.yyyy"])
    assert read_state() == expected
    assert re.search(r"accepted +3\n", capsys.readouterr().out)


def test_fallback_date_formats_are_parsed_strictly(spark):
    dates = [
        "1.02.2024",
        "01.02.24",
        "01.02.0000",
        " 01.02.2024",
        "01.02.+02024",
        "０1.02.2024",
    ]
    dates += ["2024-02-01t10:00:00", "2024-02-01T24:00:00", "2024-02-01T10:00:00Z"]
    body = "\n".join([HEADER, *(f"P,{date},,,," for date in dates)])
    inbox = make_feed_df(
        spark, "inbox_files", [{"file_id": 1, "kind": "payments", "body": body}]
    )
    parsed = parse_uploads(inbox, PAYMENTS, FALLBACK_DATE_FORMATS).collect()
    assert [row.reason for row in parsed] == ["bad_date"] * len(dates)
