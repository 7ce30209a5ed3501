"""Tests for stored tables, the JSON report and the CLI."""

import json
from pathlib import Path

import pytest

from remitweave import cli
from remitweave.plans.reconciliation import export_records_json, reconcile_report
from remitweave.sources.sinks import REPORT_FIELDS, write_table
from remitweave.sources.stored import AppendLog, KeyedTable, column_lookups
from tests import awkward
from tests.support import assert_same_rows, measure_bytes_read, invoice, note, payment


def read_output_lines(output_dir):
    text = "".join(
        file.read_text("utf-8") for file in sorted(Path(output_dir).glob("part-*"))
    )
    return text.split("\n")[:-1]


def test_keyed_table_applies_upserts_and_deletes_across_compactions(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key string, value int", ["key"], compact_after=3
    )
    batches = [
        {"a": 1, None: 1, "b": 1},
        {"a": None, None: 2},
        {"a": 3, "b": None},
        {"c": 4},
        {None: None, "c": 5},
    ]
    snapshots = [{}]
    for changes in batches:
        rows = [(key, value, value is None) for key, value in changes.items()]
        table.merge(
            spark.createDataFrame(rows, "key string, value int, deleted boolean")
        )
        snapshots.append(
            {key: value for key, value in (snapshots[-1] | changes).items() if value}
        )

    compacted_dirs = sorted(
        path.name[:19] for path in tmp_path.glob("changes/compacted-*")
    )
    assert compacted_dirs == ["compacted-000000002", "compacted-000000004"]
    for step, snapshot in enumerate(snapshots):
        assert_same_rows(
            table.read(before=step),
            [{"key": k, "value": v} for k, v in snapshot.items()],
        )


def test_append_log_ignores_uncommitted_step_and_skips_replayed_step(spark, tmp_path):
    log = AppendLog(spark, str(tmp_path), "id bigint")
    spark.range(99).write.parquet(f"{tmp_path}/step-000000000-unfinished")
    assert log.read().count() == 0
    log.append(spark.range(2), step=0)
    log.append(spark.range(50), step=0)
    assert log.read().count() == 2
    AppendLog(spark, str(tmp_path), "id bigint").append(spark.range(3))
    assert (log.steps(), log.read().count()) == ([0, 1], 5)


def test_key_lookup_prunes_rows_and_returns_latest_version_per_key(spark, tmp_path):
    schema = "key string, other string, value int"
    lookups = column_lookups("key", "other")
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], lookups)
    columns = (
        "string(id) AS key",
        "string(nullif(id % 9000, 5)) AS other",
        "0 AS value",
    )
    table.merge(spark.range(40_000).selectExpr(*columns))
    changes = [("7", "7", 1, False), ("9007", "7", None, True)]
    table.merge(spark.createDataFrame(changes, f"{schema}, deleted boolean"))

    lookup_keys = {
        "key": spark.sql("VALUES '5', '7', NULL"),
        "other": spark.sql("VALUES '7'"),
    }
    pruned_df = table.read(near=lookup_keys)
    predicate = "key IN ('5', '7') OR other = '7'"
    assert_same_rows(pruned_df.filter(predicate), table.read().filter(predicate))
    assert pruned_df.filter(predicate).count() == 5
    assert pruned_df.count() < 6000


def test_index_has_low_storage_overhead_and_prunes_large_batch_lookup(spark, tmp_path):
    def to_key_value(df):
        return df.selectExpr(
            "format_string('K%08d', id) AS key", "md5(string(id)) AS value"
        )

    spark = spark.newSession()
    log = AppendLog(
        spark, str(tmp_path), "key string, value string", column_lookups("key")
    )
    log.append(to_key_value(spark.range(600_000)))
    data_bytes, total_bytes = (
        sum(file.stat().st_size for file in tmp_path.glob(f"{dir_pattern}/part-*"))
        for dir_pattern in ("step-*", "**")
    )
    assert total_bytes < 1.1 * data_bytes

    batch_df = to_key_value(
        spark.range(600_000, 620_000).union(spark.range(0, 600_000, 50_000))
    )
    matches = []

    def run_lookup():
        matches.extend(
            log.read(near={"key": batch_df.select("key")}).intersect(batch_df).collect()
        )

    assert measure_bytes_read(spark, run_lookup) < data_bytes / 3 and len(matches) == 12
    assert (
        measure_bytes_read(spark, log.read().intersect(batch_df).collect)
        > 0.9 * data_bytes
    )


def test_small_steps_are_compacted_without_rewriting_large_step(spark, tmp_path):
    log = AppendLog(spark, str(tmp_path), "id bigint", compact_after=3)
    for size in (5000, 1, 2, 3, 4):
        log.append(spark.range(size))
    assert [(run.first, run.last) for run in log.runs()] == [(0, 0), (1, 3), (4, 4)]
    assert (log.read().count(), log.read(before=3).count()) == (5010, 5003)


def test_write_table_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "invoices.csv").write_text("precious")
    with pytest.raises(FileExistsError, match="invoices.csv"):
        write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "invoices.csv").read_text() == "precious"


@pytest.fixture
def command(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_cli_report_is_idempotent(command, tmp_path, capsys):
    ledger = {
        "invoices": [invoice("INV-1002", amount="4300"), invoice("INV-1001")],
        "payments": [
            payment("P2", "rent"),
            payment("P1", "invoice 1002", amount="3000"),
        ],
        "notes": [note("Partial payment for INV-1002")],
    }
    awkward.write_files(tmp_path, ledger)
    (tmp_path / "notes-2.json").write_text("[{ broken on purpose")

    output_dir = tmp_path / "new" / "outputs"
    reports = []
    for _ in range(2):
        command(tmp_path, output_dir, "--id-digits", 4, "--show", 5)
        reports.append(read_output_lines(output_dir / "report"))
    assert reports[0] == reports[1]
    assert [tuple(json.loads(line).values())[:5] for line in reports[0]] == [
        ("INV-1001", [], "Unmatched", 0.2, None),
        ("INV-1002", ["P1"], "Partial Match", 0.9, 1300),
        (None, ["P2"], "Unmatched", 0.2, None),
    ]
    assert f"3 records are in {output_dir}/report" in capsys.readouterr().out


@pytest.mark.parametrize("folder", [".", "absent"])
def test_cli_rejects_input_dir_without_feeds(command, tmp_path, folder):
    with pytest.raises(SystemExit) as exc_info:
        command(tmp_path / folder, tmp_path / "out")
    assert exc_info.value.code == 2 and not (tmp_path / "out").exists()
