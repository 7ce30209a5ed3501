"""Small edge-case tables: nulls, duplicates, ID collisions, ties, unusual text and extreme values.

All names, notes and remarks are synthetic. Values are sampled from short lists, so rows collide
far more often than in real feeds.
"""

import csv
import io
import json
import random
from datetime import datetime, timedelta

from tests.support import money

NAMES = [
    *["Quill Paper Ltd"] * 6,
    "QUILL PAPER LTD",
    "Quill Paper Ltd.",
    "Quill Papre Ltd",
    "Quill Paper",
    "Quill Inks",
    "  Port Marine",
    "Port\u00a0Marine SA",
    "Port Marine SA",
    "Café Ñandú",
    "Cafe Nandu",
    "A+B (Holdings)",
    "𠮷野 Trading",
    "Harbour " + "and general haulage " * 11,
    "Harbor " + "and general haulage, " * 11,
    "Unknown Vendor",
    "",
    " \t",
    None,
]
AMOUNTS = [
    *["100"] * 8,
    *["50", "95", "94.99", "97.50", "105.26", "105.27", "12.55", "0.01", "0", "-100"],
    *[
        "10000000",
        "9999999999999999.99",
        "9999999999999999.98",
        "-9999999999999999.99",
        None,
    ],
]
CURRENCIES = [*["USD"] * 10, "EUR", "usd", "USD ", None]
REFERENCE_TEMPLATES = [
    *["INV-{i}"] * 8,
    *["PO-{p}"] * 3,
    *["rent", "standing order"] * 3,
    "inv{i}",
    "Invoice\u00a0{i}",
    "invoice\n{i}",
    "INV-{i} PO-{p}",
    "INV-99999999 PO-{p}",
    "invoice {j}, replaced by INV-{i}",
    "INV-{i},INV-{j} inv{i}",
    "20240315 invoice INV-{i}",
    "INV-{i}A",
    "INV-{i}9",
    "batch_INV-{i}",
    "𠮷INV-{i}",
    "DEPO-{p}7",
    "po-{p}",
    "INV-００００００01",
    'said "fine", 5" pipe \\ back',
    "",
]
REMARKS = [
    *[""] * 14,
    " sent TWICE",
    " please verify",
    " in EUR",
    " for Europe",
    " first installment",
    " not confirmed",
    " the invoice\ris unpaid",
    " the invoice\nis paid",
    " review before Friday",
    " double run",
    " see the weekly report",
    " Quill's desk at the ports",
    " from a+b",
    " CAFÉ 𠮷野",
]
DECISIONS = ["approve", "reject", "resolved"] * 3 + [
    " Approve ",
    "REJECT",
    "\treject",
    "ask",
    None,
]


def generate_tables(seed, size=120):
    """Generate all input tables as lists of rows, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_number(upper_bound):
        return f"{1 if rng.random() < 0.1 else rng.randrange(upper_bound):08d}"

    def random_timestamp():
        # The hour after 02:00 on 10 March 2024 does not exist in some time zones (DST gap).
        start = choice(
            [datetime(2024, 3, 10, 2, 30)] * 3
            + [datetime(2025, 6, 30), datetime(2025, 10, 1)]
        )
        offset = timedelta(
            days=choice([0, 0, 1, -1, 7, -7, -30, -31, -61]),
            microseconds=choice([0, 0, 1]),
        )
        return None if rng.random() < 0.05 else start + offset

    def random_text():
        reference = choice(REFERENCE_TEMPLATES).format(
            i=random_number(size), j=random_number(size), p=random_number(size // 3)
        )
        return None if rng.random() < 0.04 else reference + choice(REMARKS)

    def generate_id(prefix, index):
        invalid_id = choice([None, "", f"{prefix}-{rng.randrange(2, size):08d}"])
        return (
            invalid_id if index > 1 and rng.random() < 0.08 else f"{prefix}-{index:08d}"
        )

    def random_case_key():
        return choice(
            [f"PAY-{random_number(2 * size)}"] * 6
            + [f"INV-{random_number(size)}"] * 2
            + ["pay-1", None]
        )

    def build_feed(rows, order_column="seq"):
        rows = [*rows, *rng.choices(rows, k=len(rows) // 8)]
        sequence_numbers = rng.sample(range(-len(rows), 9 * len(rows)), len(rows))
        return [{order_column: seq, **row} for seq, row in zip(sequence_numbers, rows)]

    invoices = build_feed(
        [
            {
                "invoice_id": generate_id("INV", index),
                "vendor": choice(NAMES),
                "po_number": choice([f"PO-{random_number(size // 3)}"] * 4 + [None]),
                "invoice_date": random_timestamp(),
                "due_date": random_timestamp(),
                "currency": choice(CURRENCIES),
                "amount": money(choice(AMOUNTS)),
            }
            for index in range(size)
        ]
    )
    payments = build_feed(
        [
            {
                "payment_id": generate_id("PAY", index),
                "payment_date": random_timestamp(),
                "payer_name": choice(NAMES),
                "currency": choice(CURRENCIES),
                "amount": money(choice(AMOUNTS)),
                "reference": random_text(),
            }
            for index in range(2 * size)
        ]
    )
    notes = build_feed(
        [
            {"source": choice(["email", "chat", None]), "text": random_text()}
            for _ in range(size // 2)
        ]
    )
    events = [
        {
            "event_id": index,
            "case_key": random_case_key(),
            "event_time": random_timestamp(),
            "reviewer": choice(["clerk-1", "clerk-2", None]),
            "decision": choice(DECISIONS),
            "remark": choice([None, "seen"]),
        }
        for index in range(size)
    ]
    replies = [
        {
            "case_key": random_case_key(),
            "explanation": choice([f"Wording {index}.", "", None]),
        }
        for index in range(size)
    ]
    labels = [
        {
            "payment_id": random_case_key(),
            "invoice_id": f"INV-{random_number(size // 8)}",
            "is_match": choice([0, 0, 1, 1, 2, None]),
        }
        for _ in range(size)
    ]
    ledger = {"invoices": invoices, "payments": payments, "notes": notes}
    return {
        **ledger,
        "inbox_files": to_upload_files(ledger, records_per_file=40),
        "rewrite_replies": build_feed(replies),
        "review_events": events + rng.choices(events, k=size // 8),
        "match_labels": build_feed(labels, order_column="label_id"),
    }


def to_upload_files(ledger, records_per_file):
    """Serialize each feed to upload files in `seq` order: JSON for notes, CSV otherwise."""
    files = []
    for kind, rows in ledger.items():
        rows = sorted(rows, key=lambda row: row.get("seq", 0))
        records = [
            {name: _format_value(row[name]) for name in row if name != "seq"}
            for row in rows
        ]
        for start in range(0, len(records), records_per_file):
            chunk = records[start : start + records_per_file]
            body = json.dumps(chunk) if kind == "notes" else _to_csv(chunk)
            files.append({"file_id": len(files), "kind": kind, "body": body})
    return files


def write_files(output_dir, ledger):
    """Write each feed to a single file in `output_dir`."""
    for file in to_upload_files(ledger, records_per_file=10**6):
        suffix = "json" if file["kind"] == "notes" else "csv"
        (output_dir / f"{file['kind']}.{suffix}").write_bytes(file["body"].encode())


def _format_value(value):
    return f"{value:%Y-%m-%d %H:%M:%S}" if isinstance(value, datetime) else value


def _to_csv(records):
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, list(records[0]))
    writer.writeheader()
    writer.writerows(records)
    return buffer.getvalue()
