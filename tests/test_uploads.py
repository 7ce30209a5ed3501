"""Test file parsing against Python's CSV and JSON readers. The malformed files are synthetic."""

import csv
import io
import json
import re
from datetime import datetime
from decimal import Decimal

import pytest

from remitweave.cli import main
from remitweave.plans import ingestion
from remitweave.plans.reconciliation import reconcile_folder
from remitweave.sources.feeds import TIMESTAMP_TYPE, MONEY_TYPE
from remitweave.sources.folder import SourceFolder, parse_folder
from remitweave.sources.uploads import NULL_MARKERS, parse_uploads
from tests import awkward
from tests.support import (
    FEEDS,
    assert_same_rows,
    collect_dicts,
    make_feed_df,
    read_table,
    write_tables,
)

HEADER = "payment_id,payment_date,payer_name,currency,amount,reference"
PAYMENT_FILES = [
    "",
    "\n\r\n",
    HEADER,
    "payment_id,amount\nP,1\n",
    f'\ufeff\r\n{HEADER}\r\n\r\nA,2024-02-29,NA,"",-0.5,"two\r\n\r\nlines"\r\n\n',
    f'{HEADER}\nB,,"a ""b"", c", USD,"12.50",5" pipe\nC,,"\n""\n",,,"x\n,y"\nD,,,,,"z\n"',
    'extra,reference,amount,currency,payer_name,"payment_date",payment_id\n'
    "1,r,7,E,n,2024-01-02 03:04:05,E",
    f'{HEADER}\nshort,row\n \n""\nF,,,,,,\n,,,,,\nG,,back\\,,,null\n',
    '{}\nH,,,,,{}\nI,,,,,"{}"\n'.format(HEADER, "long " * 220_000, 'a,""b"" ' * 20000),
    *(
        f"{HEADER}\nJ,{date},,,x,\n"
        for date in [
            "2023-02-29",
            "2024-1-02",
            "2024-01-02 24:00:00",
            "2024-01-02 10:00:60",
        ]
    ),
    *(
        f'{HEADER}\nK,"{date}",,,1,\n'
        for date in [
            "0000-01-01",
            "2024-01-02\n",
            "2024-01-02T10:00:00",
            "2024-03-10 02:30:00",
        ]
    ),
    *(
        f'{HEADER}\nL,,,,"{amount}",\n'
        for amount in [
            "1.234",
            "1e3",
            "+1",
            " 1",
            "1.",
            "1,000",
            "１",
            "9" * 17,
            "9" * 16,
        ]
    ),
]
NOTE_FILES = [
    '[{"text":"a"}],[{"text":"end of file"}]',
    '[{"text":"a"}],[{"text":"end of file"}]]',
    "",
    "[]",
    " [\n]\n",
    "null",
    '{"text": "alone"}',
    '[{"text": "NA", "source": null, "more": [1, {"text": "inner"}]}, {}, {"text": ""}]',
    '[{"text": "caf\\u00e9 \\ud83d\\udc4d \\"q\\" \\\\ \\n"}]',
    '[{"text": "kept"}, {"text": "cut',
    '[{"text": "a"}] trailing',
    '[{"text": "a"}]]',
    '[{"text": "a"}], []',
    '[{"text": "a"}, 1]',
    '[{"text": "a"}, null]',
    '[{"text": "a"},]',
    "[{'text': 'a'}]",
    '[{"text": "a"}, {"text": "b"},, {"text": "c"}]',
    '[{"text": "a"}, {"text": "b"}, {"text": "c"},    ]',
    '[{"text": "a"}, {"text": "b"}, {"text": "c"}, 4, {"text": "e"}]',
    json.dumps(
        [
            {"text": text, "more": [[], {}]}
            for text in ['"},{"', "\\", '\\"]', "[,", "é"]
        ]
    ),
    json.dumps([{"text": "𠮷,\n" * n} for n in range(5)], indent=2, ensure_ascii=False),
]
LOADERS = {
    "invoices": ingestion.load_invoice_files,
    "payments": ingestion.load_payment_files,
    "notes": ingestion.load_note_files,
}


def reference_parse_file(kind, body):
    """Parse a file into (record number, parsed values or reject reason) pairs."""
    if kind == "notes":
        try:
            items = json.loads(body)
        except ValueError:
            items = None
        if not isinstance(items, list) or not all(
            isinstance(item, dict) for item in items
        ):
            return [(0, "bad_file")]
        return [
            (n, {k: item.get(k) for k in ("source", "text")})
            for n, item in enumerate(items, 1)
        ]

    csv.field_size_limit(10**7)
    rows = [
        row
        for row in csv.reader(io.StringIO(body.removeprefix("\ufeff"), newline=""))
        if row
    ]
    if not rows or not set(FEEDS[kind].values) <= set(rows[0]):
        return [(0, "bad_file")]
    return [
        (n, reference_cast_row(kind, rows[0], row)) for n, row in enumerate(rows[1:], 1)
    ]


def reference_cast_row(kind, header, row):
    if len(row) != len(header):
        return "field_count"
    types = FEEDS[kind].values
    values = {
        k: None if text in NULL_MARKERS else text
        for k, text in zip(header, row)
        if k in types
    }
    for data_type, pattern, convert, reason in [
        (
            TIMESTAMP_TYPE,
            r"\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?",
            datetime.fromisoformat,
            "bad_date",
        ),
        (MONEY_TYPE, r"-?\d{1,16}(\.\d{1,2})?", Decimal, "bad_amount"),
    ]:
        for name in (
            name for name in types if types[name] == data_type and values[name]
        ):
            try:
                values[name] = convert(re.fullmatch(pattern, values[name], re.ASCII)[0])
            except (TypeError, ValueError):
                return reason
    return values


def expected_parse_results(files):
    loaded = {kind: [] for kind in LOADERS}
    rejects = []
    for file in sorted(files, key=lambda file: file["file_id"]):
        for record_no, result in reference_parse_file(file["kind"], file["body"]):
            record_key = {"file_id": file["file_id"], "record_no": record_no}
            if isinstance(result, str):
                rejects.append({**record_key, "kind": file["kind"], "reason": result})
            else:
                loaded[file["kind"]].append({**record_key, **result})
    return loaded, rejects


@pytest.fixture(scope="module")
def files(medium_tables):
    uploads = [
        *read_table(medium_tables, "inbox_files"),
        *awkward.generate_tables(seed=2)["inbox_files"],
        *({"kind": "payments", "body": body} for body in PAYMENT_FILES),
        *({"kind": "notes", "body": body} for body in NOTE_FILES),
    ]
    return [{**file, "file_id": file_id} for file_id, file in enumerate(uploads, 1)]


@pytest.fixture(scope="module")
def inbox(files, tmp_path_factory):
    unknown_file = {"file_id": 0, "kind": "photos", "body": "?"}
    return write_tables(
        tmp_path_factory.mktemp("inbox"), {"inbox_files": [unknown_file, *files]}
    )


@pytest.fixture(scope="module")
def folder(files, tmp_path_factory):
    return write_folder(tmp_path_factory.mktemp("files"), files)


def write_folder(folder, files):
    for file in files:
        suffix = "json" if file["kind"] == "notes" else "csv"
        (folder / f"{file['file_id']} [{file['kind']}].{suffix}").write_bytes(
            file["body"].encode()
        )
    (folder / "readme.txt").write_text("not a feed")
    return str(folder)


@pytest.mark.parametrize("kind", LOADERS)
def test_loaded_records_match_reference_parser(spark, kind, files, inbox):
    assert_same_rows(
        LOADERS[kind](spark, inbox), expected_parse_results(files)[0][kind]
    )


def test_rejects_are_quarantined_with_raw_content(spark, files, inbox, tmp_path):
    assert_same_rows(
        ingestion.file_rejects(spark, inbox, str(tmp_path)),
        expected_parse_results(files)[1],
    )
    quarantined = {
        row.raw for row in spark.read.parquet(f"{tmp_path}/quarantine/files").collect()
    }
    assert {"short,row", "payment_id,amount\nP,1\n", '{"text": "alone"}'} <= quarantined


@pytest.mark.parametrize("range_bytes", [10**9, 997], ids=["whole", "split"])
def test_parse_folder_matches_reference_parser(wide_spark, files, folder, range_bytes):
    assert_matches_reference_parser(
        parse_folder(wide_spark, folder, range_bytes), files
    )


def test_parse_folder_with_three_byte_ranges_matches_reference_parser(
    wide_spark, tmp_path
):
    bodies = [("payments", body) for body in PAYMENT_FILES if len(body) < 1000]
    bodies += [("notes", body) for body in NOTE_FILES]
    files = [
        dict(file_id=n, kind=kind, body=body)
        for n, (kind, body) in enumerate(bodies, 1)
    ]
    assert_matches_reference_parser(
        parse_folder(wide_spark, write_folder(tmp_path, files), 3), files
    )


def assert_matches_reference_parser(parsed_dfs, files):
    loaded, rejects = expected_parse_results(files)
    for kind, df in parsed_dfs.items():
        rows = collect_dicts(df)
        columns = ("file_id", "record_no", *FEEDS[kind].values)
        valid = [
            {name: row[name] for name in columns} for row in rows if not row["reason"]
        ]
        assert_same_rows(valid, loaded[kind])
        invalid = [{**row, "kind": kind} for row in rows if row["reason"]]
        expected = [reject for reject in rejects if reject["kind"] == kind]
        assert_same_rows(
            [{name: row[name] for name in rejects[0]} for row in invalid], expected
        )
        for row in invalid:
            assert (
                row["reason"] != "bad_file"
                or row["raw"] == files[row["file_id"] - 1]["body"]
            )


@pytest.mark.parametrize("range_bytes", [10**9, 5], ids=["whole", "split"])
def test_every_file_is_loaded_or_rejected_regardless_of_range_size(
    spark, tmp_path, range_bytes
):
    contents = {
        "bank.csv": "\ufeffwho,knows\r\n\r\n1,2".encode(),
        "Payments-1.CSV": f'{HEADER}\nA,,"two\nlines",,,\n\nB,,,,,\n'.encode(),
        "payments-2.csv": f"{HEADER}\nC,,,,,\nD,,Café,,,\n".encode("latin-1"),
        "payments-3.csv": b"",
        "payments-4.csv.gz": b"\x1f\x8b",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    folder = SourceFolder(spark, str(tmp_path), range_bytes)
    listed_files = folder.catalogue.sort("file_id").collect()
    assert [file.path.rpartition("/")[2] for file in listed_files] == list(contents)

    payments_df = folder.parse()["payments"]
    assert sorted(
        payments_df["file_id", "record_no", "payment_id", "reason", "raw"].collect()
    ) == [
        (2, 1, "A", None, None),
        (2, 2, "B", None, None),
        (3, 0, None, "bad_file", contents["payments-2.csv"].decode(errors="replace")),
        (4, 0, None, "bad_file", ""),
    ]
    assert sorted(folder.unclaimed().select("file_id", "reason", "raw").collect()) == [
        (1, "unknown_file", contents["bank.csv"].decode()),
        (5, "unknown_file", None),
    ]


def test_extra_date_formats_are_opt_in(spark):
    # The second timestamp is in the session time zone's DST gap, which must not affect parsing.
    dates = [
        "31.01.2024",
        "2024-03-10T02:30:00",
        "2024-01-02",
        "31.02.2024",
        "31.01.2024 noon",
    ]
    body = "\n".join([HEADER, *(f"P,{date},,,," for date in dates)])
    inbox_df = make_feed_df(
        spark, "inbox_files", [{"file_id": 1, "kind": "payments", "body": body}]
    )

    def parse_dates(*formats):
        rows = (
            parse_uploads(inbox_df, FEEDS["payments"], formats)
            .sort("record_no")
            .collect()
        )
        return [row.reason or row.payment_date for row in rows]

    common_results = [datetime(2024, 1, 2), "bad_date", "bad_date"]
    assert parse_dates() == ["bad_date", "bad_date", *common_results]
    extra_dates = [datetime(2024, 1, 31), datetime(2024, 3, 10, 2, 30)]
    assert parse_dates("dd.MM.yyyy", "yyyy-MM-dd'T'HH:mm:ss") == [
        *extra_dates,
        *common_results,
    ]


def test_cli_reports_id_length_mismatch_and_unknown_files(spark, tmp_path, capsys):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "payments.csv").write_text(
        f"{HEADER}\nP,31.01.2024,,,,INV-1001\n"
    )
    (tmp_path / "in" / "bank.csv").write_text("?")
    with pytest.warns(UserWarning, match="--id-digits"):
        main(
            [str(tmp_path / "in"), str(tmp_path / "out"), "--date-format", "dd.MM.yyyy"]
        )
    stdout = capsys.readouterr().out
    assert "1 records are in" in stdout and "1 set aside as unknown_file" in stdout


def test_parse_folder_handles_json_lines_subfolders_and_non_utf8_files(spark, tmp_path):
    (tmp_path / "payments").mkdir()
    (tmp_path / "payments" / "march.csv").write_bytes(
        f"{HEADER}\nA,,Café,,,\n".encode("latin-1")
    )
    (tmp_path / "notes.jsonl").write_text(
        '{"text": "one"}\n\n{"text": \n[]\n{"text": "five"}\r\n'
    )
    parsed_dfs = parse_folder(spark, str(tmp_path))
    assert [row.reason for row in parsed_dfs["payments"].collect()] == ["bad_file"]
    assert sorted(
        parsed_dfs["notes"].select("record_no", "text", "reason").collect()
    ) == [
        (1, "one", None),
        (3, None, "bad_json"),
        (4, None, "bad_json"),
        (5, "five", None),
    ]
