"""Tests for repeated passage removal against a brute-force sliding-window reference."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from remitweave.llm import count_min, repeats
from remitweave.llm.jobs import repeated_passages
from remitweave.llm.repeats import drop_repeated_passages, remove_repeated_passages
from remitweave.llm.statements import SUBSTRING_DEDUP_SQL
from tests.llm.corpus import (
    query_duckdb,
    to_multiset,
    documents,
    edge_case_rows,
    get_executed_plan,
    generate_text,
)


def split_on_whitespace(text):
    return tuple(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def expected_repeat_removal(rows, window):
    ranked = [
        (i, float("inf") if i is None else i, split_on_whitespace(text))
        for i, text in rows
    ]
    first_rank = {}
    for _, rank, words in sorted(ranked, key=lambda row: row[1]):
        for start in range(len(words) - window + 1):
            first_rank.setdefault(words[start : start + window], rank)
    for doc_id, rank, words in ranked:
        starts = [
            s
            for s in range(len(words) - window + 1)
            if first_rank[words[s : s + window]] < rank
        ]
        removed_positions = {
            pos for start in starts for pos in range(start, start + window)
        }
        yield doc_id, len(words), len(removed_positions), tuple(
            w for p, w in enumerate(words) if p not in removed_positions
        )


def summarize_removal(df):
    return to_multiset(
        (r.doc_id, r.n_words, r.n_removed, split_on_whitespace(r.text))
        for r in df.collect()
    )


def test_removes_passage_only_from_later_documents_and_preserves_whitespace(spark):
    rows = [(2, " x\ty a b\nc  z\n"), (1, "a b c a b c"), (3, "q\na b c\n")]
    rows += [(4, "a b c"), (5, "A b c")]
    deduped_rows = (
        remove_repeated_passages(documents(spark, rows), window=3)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.text, row.removed) for row in deduped_rows] == [
        ("a b c a b c", []),
        (" x\ty z\n", [(2, 5)]),
        ("q", [(1, 4)]),
        ("", [(0, 3)]),
        ("A b c", []),
    ]


@pytest.mark.parametrize("direct_shards", [1000, 0], ids=["direct", "relayed"])
def test_overlapping_repeats_across_many_blocks_and_shards(wide_spark, direct_shards):
    rng = random.Random(3)
    texts = (" ".join(rng.choices("abcde", k=rng.randrange(60))) for _ in range(300))
    rows = [(rng.randrange(250), text) for text in texts]
    options = {"block_bytes": 500, "direct_shards": direct_shards}
    deduped_df = remove_repeated_passages(
        documents(wide_spark, rows), window=6, **options
    )
    assert summarize_removal(deduped_df) == to_multiset(
        expected_repeat_removal(rows, 6)
    )


def test_handles_edge_cases_and_high_frequency_passage(spark):
    common = generate_text("common", 55)
    rows = [
        (n, f"{generate_text(n, 30)}\n{common * (n % 3 == 0)} {generate_text(-n, 9)}")
        for n in range(90)
    ]
    rows += [
        *edge_case_rows(),
        (None, common),
        (950, "again " * 50),
        (951, "again " * 49),
    ]
    docs = documents(spark, rows).selectExpr("*", "'clash' AS n_words", "7 AS block")
    deduped_df = remove_repeated_passages(docs)
    assert deduped_df.columns == [
        "doc_id",
        "text",
        "block",
        "n_words",
        "n_removed",
        "removed",
    ]
    assert summarize_removal(deduped_df) == to_multiset(
        expected_repeat_removal(rows, 50)
    )


def test_drops_fully_duplicated_documents_and_keeps_blank_ones(spark):
    rows = [(1, "a b c"), (2, "a b c"), (3, "a b c d"), (4, None), (5, "")]
    docs = documents(spark, rows).selectExpr("*", "'mine' AS n_removed")
    expected = [(1, "a b c"), (3, "d"), (4, None), (5, "")]
    assert to_multiset(drop_repeated_passages(docs, window=3)) == to_multiset(
        (*row, "mine") for row in expected
    )


def test_identical_rows_do_not_skew_blocks(spark):
    rows = [(7, "a b c d")] * 3000 + [(3, "b c d e")]
    assigned_df, _ = repeats._assign_blocks(
        documents(spark, rows, "id long, text string"), 1000
    )
    assert max(to_multiset(assigned_df.select("block")).values()) < 300
    deduped_df = remove_repeated_passages(
        documents(spark, rows), window=3, block_bytes=1000
    )
    assert summarize_removal(deduped_df) == to_multiset(
        expected_repeat_removal(rows, 3)
    )


def test_merged_sketch_has_no_false_negatives_and_few_false_positives():
    entries = np.random.default_rng(4).permutation(1 << 20)[:40_000].astype(np.uint64)
    shared, local_repeats, first_unique, second_unique = np.split(
        entries, [500, 600, 20_000]
    )
    blocks = [
        np.concatenate([shared, first_unique]),
        np.concatenate([local_repeats, second_unique, shared, local_repeats]),
    ]
    sketches = [
        count_min._sketch(pa.scalar(block_id), block)
        for block_id, block in enumerate(blocks)
    ]
    estimates = count_min._estimate_repeats(pa.concat_tables(sketches))
    for block_id, repeated in enumerate([set(shared), {*shared, *local_repeats}]):
        repeat_mask = count_min.ShardedSketch(2).is_repeated(
            blocks[block_id], estimates.slice(block_id, 1)
        )
        reported = set(blocks[block_id][repeat_mask])
        assert repeated <= reported
        assert len(reported) < len(repeated) + 200


def test_shuffles_texts_once_and_merges_sketch_once(spark, small_tables):
    plan = get_executed_plan(repeated_passages(spark, small_tables))
    assert plan.count("FileScan parquet") == 1
    assert plan.count("_estimate_repeats") == 1


def test_relay_mode_handles_edge_cases_and_shuffles_texts_once(spark, tmp_path):
    rows = [*edge_case_rows(), (950, "again " * 50), (1, generate_text("long", 80))]
    documents(spark, rows).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    deduped_df = remove_repeated_passages(docs, block_bytes=5000, direct_shards=0)
    assert summarize_removal(deduped_df) == to_multiset(
        expected_repeat_removal(rows, 50)
    )
    assert get_executed_plan(deduped_df).count("FileScan parquet") == 1


def test_job_matches_reference_sql(spark, small_tables):
    expected = query_duckdb(small_tables, SUBSTRING_DEDUP_SQL)
    assert any(n_removed for _, _, n_removed, _ in expected)
    assert to_multiset(repeated_passages(spark, small_tables)) == to_multiset(expected)
