"""Tests that file splitting preserves records. Inputs are synthetic, many malformed on purpose."""

import json
import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import fs

from remitweave.sources import boundaries
from remitweave.sources.boundaries import CSV, JSON_ARRAY
from remitweave.sources.folder import SourceFolder
from remitweave.sources.segments import (
    compute_file_splits,
    read_chunks,
    read_segments,
    read_segment_body,
)
from remitweave.sources.tree import FileTree
from tests.support import assert_same_rows, collect_dicts
from tests.test_uploads import HEADER

edge_case_texts = st.text('"\\[]{},: é\n', max_size=6)
values = st.recursive(
    edge_case_texts | st.integers(),
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(edge_case_texts, inner, max_size=3),
    max_leaves=6,
)


def split_into_segments(content, file_format, range_bytes):
    """Split a file as the Spark tasks would, returning (preceding record count, body) pairs."""
    file, ranges = pa.BufferReader(content), []
    for start in reversed(range(0, len(content), range_bytes)):
        scan = boundaries.scan_range(
            file_format, file, start, min(start + range_bytes, len(content))
        )
        row = {"form": file_format, "length": len(content), "can_close": scan.can_close}
        row["closes_later"] = any(later_range["can_close"] for later_range in ranges)
        for field in ("by_state", "at_last"):
            row[field] = [result._asdict() for result in getattr(scan, field) or ()]
        ranges.insert(0, row)
    return [
        (split["before"], read_segment_body(file, split))
        for split in compute_file_splits(ranges)
    ]


def parse_json_objects(content):
    try:
        array = json.loads(content.decode())
    except ValueError:
        return None
    return (
        array
        if isinstance(array, list) and all(isinstance(v, dict) for v in array)
        else None
    )


@settings(max_examples=200, deadline=None)
@given(
    notes=st.lists(st.dictionaries(edge_case_texts, values, max_size=2), max_size=6),
    damage=st.none()
    | st.tuples(st.integers(0, 200), st.sampled_from([*'"\\[]{},1', ""])),
    range_bytes=st.integers(1, 20),
)
def test_splitting_json_array_preserves_elements_or_parse_failure(
    notes, damage, range_bytes
):
    text = json.dumps(notes, ensure_ascii=False)
    if damage:
        pos, character = damage[0] % len(text), damage[1]
        text = text[:pos] + character + text[pos + (not character) :]
    expected = parse_json_objects(text.encode())
    actual = []
    for record_offset, body in split_into_segments(
        text.encode(), JSON_ARRAY, range_bytes
    ):
        if parse_json_objects(body) is None:
            assert expected is None
            return
        assert record_offset == len(actual)
        actual += parse_json_objects(body)
    assert actual == expected


def test_malformed_csv_and_jsonl_parse_identically_split_and_unsplit(
    wide_spark, tmp_path
):
    rng = random.Random(4)
    fragments = ['"', '""', ",", ",", "\n", "\n", "\r\n", "\r", "é", "\ufeff"]
    fragments += ["P,,,,1,x\n", ',"a\nb"']
    lines = ['{"text": "é,\\n"}', "{}\r", "", " ", "[1]", "{", "\ufeff{}"]
    for index in range(120):
        header = (
            rng.choice(["", "\ufeff", "\n\r\n"])
            + HEADER
            + rng.choice(["", ',"x\n"', ',"'])
        )
        body = "".join(rng.choices(fragments, k=rng.randint(0, 40)))
        (tmp_path / f"payments-{index}.csv").write_bytes(f"{header}\n{body}".encode())
    for index in range(20):
        body = "\n".join(rng.choices(lines, k=rng.randint(0, 9)))
        (tmp_path / f"notes-{index}.jsonl").write_bytes(
            body.encode() + b"\xff" * (index == 7)
        )

    unsplit, split = (
        SourceFolder(wide_spark, str(tmp_path), size).parse() for size in (10**9, 7)
    )
    for feed in ("payments", "notes"):
        expected = collect_dicts(unsplit[feed])
        assert_same_rows(split[feed], expected)
        assert len({row["reason"] for row in expected}) > 1


def test_large_json_array_is_split_into_small_segments_across_tasks(spark, tmp_path):
    notes = [{"text": f'note {index}: "}},{{" \\'} for index in range(20_000)]
    (tmp_path / "notes.json").write_text(json.dumps(notes))
    filesystem = fs.SubTreeFileSystem(str(tmp_path.parent), fs.LocalFileSystem())
    tree = FileTree(spark, tmp_path.name, filesystem)
    files_df = tree.walk(spark).selectExpr("*", "1L AS file_id", "'json' AS form")
    segments_df = read_segments(tree, files_df, total_bytes=0, range_bytes=10_000)
    rows = sorted(
        segments_df.selectExpr(
            "before", "body", "spark_partition_id() AS task"
        ).collect()
    )
    assert [note for row in rows for note in json.loads(row.body)] == notes
    assert (
        max(len(row.body) for row in rows) < 10_100
        and len({row.task for row in rows}) > 1
    )

    (tmp_path / "notes.json").write_text("[]")
    with pytest.raises(Exception, match="changed while it was being read"):
        segments_df.collect()


def test_note_spanning_multiple_byte_ranges_is_read_intact(spark, tmp_path):
    (tmp_path / "notes.json").write_text(
        json.dumps([{}, {"text": "x" * 21_000_000}, {"text": ""}])
    )
    notes_df = SourceFolder(spark, str(tmp_path), needs_ledger=False).parse()["notes"]
    actual = sorted(
        notes_df.selectExpr("record_no", "length(text)", "reason").collect()
    )
    assert actual == [(1, None, None), (2, 21_000_000, None), (3, 0, None)]


def test_file_tree_resolves_viewfs_mount_table(spark, tmp_path):
    (tmp_path / "in é").mkdir()
    (tmp_path / "in é" / "_a.csv").write_text("abc")
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.inbox.link./all", tmp_path.as_uri()
    )
    assert FileTree(spark, "viewfs://inbox/all/in é").walk(spark).collect() == [
        ("_a.csv", 3)
    ]


def test_file_tree_follows_symlinks_and_stops_at_cycles(spark, tmp_path):
    for name, target in ("ab", "ba"):
        (tmp_path / name).mkdir()
        (tmp_path / name / target).symlink_to(tmp_path / target)
    (tmp_path / "a" / "file").write_text("abc")
    (tmp_path / "itself").symlink_to("itself")
    (tmp_path / "top").symlink_to(".")
    sizes = dict(FileTree(spark, str(tmp_path)).walk(spark).collect())
    assert sizes == {
        "a/file": 3,
        "b/a/file": 3,
        "a/b/a": 0,
        "b/a/b": 0,
        "itself": 0,
        "top": 0,
    }


def test_broken_symlink_is_rejected_and_non_utf8_path_is_read(spark, tmp_path):
    latin1_dir = tmp_path / os.fsdecode("notes-märz".encode("latin-1"))
    latin1_dir.mkdir()
    (latin1_dir / f"{latin1_dir.name}.json").write_text('[{"text": "paid"}]')
    (tmp_path / "notes-april.json").symlink_to("gone")
    notes_df = SourceFolder(spark, str(tmp_path), needs_ledger=False).parse()["notes"]
    actual = sorted(notes_df.select("file_id", "text", "reason").collect())
    assert actual == [(1, None, "bad_file"), (2, "paid", None)]


def test_chunks_end_on_utf8_character_boundaries(spark, tmp_path):
    text = "\ufeffa𠮷é\r\n€€" * 5
    (tmp_path / "readme.txt").write_bytes(text.encode())
    tree = FileTree(spark, str(tmp_path))
    chunks_df = read_chunks(
        tree, tree.walk(spark).selectExpr("*", "1L AS file_id"), 0, piece_bytes=5
    )
    assert "".join(row.raw for row in sorted(chunks_df.collect())) == text


def test_oversized_unsplittable_content_is_rejected_without_loading(monkeypatch):
    monkeypatch.setattr(boundaries, "LONGEST_RECORD", 50)
    wrapped_array = json.dumps({"notes": [{}] * 30}).encode()
    assert split_into_segments(wrapped_array, JSON_ARRAY, 10) == [(0, b"\xff")]
    assert split_into_segments(
        b'[{"text": "' + b"never closed, " * 9, JSON_ARRAY, 10
    ) == [(0, b"\xff")]
    assert split_into_segments(b"a,b\r" * 50, CSV, 10) == [(0, b"\xff")]
