"""Tests for Hilbert sharding: curve correctness, shard balance and data skipping."""

import random
import zlib
from collections import defaultdict
from itertools import pairwise, product

import pytest

from remitweave.llm.jobs import document_shards, read_table
from remitweave.llm.sharding import (
    assign_shards,
    curve_index,
    shard_ranges,
    write_shards,
)
from tests.llm.corpus import to_multiset, documents, edge_case_rows, get_executed_plan


def assert_even_runs(rows, num_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert set(slots_by_shard) <= set(range(num_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert max(sizes) - min(sizes) <= 1
    curve_indices = [
        row.curve_index for row in sorted(rows, key=lambda row: (row.shard, row.slot))
    ]
    assert curve_indices == sorted(curve_indices)


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_curve_visits_every_cell_once_in_unit_steps(spark, axes, bits):
    names = list("abcd"[:axes])
    cells = spark.createDataFrame(list(product(range(1 << bits), repeat=axes)), names)
    cells = cells.selectExpr("*", f"array({', '.join(names)}) AS point")
    index = curve_index([cells[name] for name in names], bits)
    path = cells.withColumn("curve_index", index).orderBy("curve_index").collect()
    assert [cell.curve_index for cell in path] == list(range(1 << axes * bits))
    for current_cell, next_cell in pairwise(path):
        assert sum(abs(a - b) for a, b in zip(current_cell.point, next_cell.point)) == 1


def test_selective_filter_on_either_dimension_skips_most_shards(wide_spark, tmp_path):
    rng = random.Random(5)
    rows = [
        (n, rng.lognormvariate(0, 3), f"site{rng.randrange(1000):03}")
        for n in range(4000)
    ]
    points = documents(wide_spark, rows, "doc_id long, size double, site string")
    assigned = assign_shards(points, ["size", "site"], 64)
    assert_even_runs(assigned.collect(), 64)
    ranges = shard_ranges(assigned, ["size", "site"]).collect()
    assert sum(r.min_size <= 0.2 <= r.max_size for r in ranges) <= 16
    assert sum(r.min_site <= "site300" <= r.max_site for r in ranges) <= 16

    write_shards(assigned, str(tmp_path / "shards"))
    written = wide_spark.read.parquet(str(tmp_path / "shards"))
    assert to_multiset(written.select(assigned.columns)) == to_multiset(assigned)


def test_handles_nulls_ties_skew_and_column_name_collisions(wide_spark):
    rows = [(1, "en", None, "x", "y")] * 70 + [(None, None, None, "x", "y")] * 3
    rows += [(n, "de", None, "x", "y") for n in range(28)]
    docs = documents(
        wide_spark, rows, "doc_id long, lang string, n int, shard string, rank string"
    )
    assigned = assign_shards(docs, ["lang", "n"], 16)
    assert assigned.columns == [
        "doc_id",
        "lang",
        "n",
        "rank",
        "curve_index",
        "shard",
        "slot",
    ]
    assert to_multiset(assigned.select("doc_id", "lang", "rank")) == to_multiset(
        docs.drop("n", "shard")
    )
    assert_even_runs(assigned.collect(), 16)


def test_fewer_rows_than_shards(spark):
    assert_even_runs(
        assign_shards(spark.range(3).toDF("doc_id"), ["doc_id"], 16).collect(), 16
    )


def test_job_matches_reference_sharding_on_edge_cases(spark, tmp_path):
    texts = [text for _, text in edge_case_rows()] + ["x" * (n % 7) for n in range(90)]
    rows = [
        (n, text, [None, "de", "en"][n % 3], f"s{n % 5}")
        for n, text in enumerate(texts)
    ]
    docs = documents(
        spark, rows, "doc_id long, text string, lang string, source string"
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    points = [
        (lang or "", source, len((text or "").encode()) + 1)
        for _, text, lang, source in rows
    ]

    def quantize(axis, value):
        column = [point[axis] for point in points]
        doubled_midrank = 2 * sum(other < value for other in column) + column.count(
            value
        )
        return doubled_midrank * 256 // (2 * len(column)) if value else 0

    cells = spark.createDataFrame(
        [tuple(map(quantize, range(3), point)) for point in points]
    )
    curve_indices = cells.select(
        curve_index([cells[axis] for axis in range(3)], 8)
    ).collect()
    sorted_ids = sorted(
        range(len(rows)), key=lambda n: (curve_indices[n], points[n], n)
    )
    shards = [rank * 16 // len(rows) for rank in range(len(rows))]
    expected = [
        (
            n,
            points[n][2],
            zlib.crc32((texts[n] or "").encode()),
            shard,
            rank - shards.index(shard),
        )
        for rank, (n, shard) in enumerate(zip(sorted_ids, shards))
    ]
    actual = document_shards(spark, str(tmp_path))[
        "doc_id", "size", "text_crc32", "shard", "slot"
    ]
    assert to_multiset(actual) == to_multiset(expected)


def test_job_returns_metadata_for_every_document_without_python_udfs(
    spark, small_tables
):
    shards = document_shards(spark, small_tables)
    assert_even_runs(shards.collect(), 16)
    texts = {
        doc.doc_id: doc.text.encode()
        for doc in read_table(spark, small_tables).collect()
    }
    expected = [
        (i, len(text) + 1, zlib.crc32(text), "rows", None) for i, text in texts.items()
    ]
    assert to_multiset(
        shards.select("doc_id", "size", "text_crc32", "law", "grown_shard")
    ) == to_multiset(expected)
    assert not any(
        keyword in get_executed_plan(shards)
        for keyword in ("Python", "Arrow", "Pandas")
    )
