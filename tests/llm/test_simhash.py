"""Tests for SimHash grouping against a brute-force pairwise reference."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from remitweave.llm.jobs import read_table, simhash_groups
from remitweave.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    near_duplicate_groups,
)
from tests.llm.corpus import to_multiset, documents, edge_case_rows, generate_text


def fingerprint(text, size=3):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - size + 1, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + size]).encode(), 42)
        for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def expected_components(fingerprints, max_distance=3):
    """Label each (id, fingerprint) pair with the smallest ID in its connected component."""
    components = {value: {value} for _, value in fingerprints}
    for a, b in combinations(components, 2):
        if (a ^ b).bit_count() <= max_distance and components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    member_ids = (
        [i for i, v in fingerprints if v in components[value] and i is not None]
        for _, value in fingerprints
    )
    return [
        (*row, min(ids, default=None)) for row, ids in zip(fingerprints, member_ids)
    ]


def collect_unsigned(groups):
    return to_multiset(
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in groups.collect()
    )


def group_and_collect(spark, values, **options):
    signed_rows = [
        (doc_id, (value + 2**63) % 2**64 - 2**63) for doc_id, value in enumerate(values)
    ]
    fingerprints_df = documents(spark, signed_rows, "doc_id long, fingerprint long")
    return collect_unsigned(group_fingerprints(fingerprints_df, **options))


@pytest.mark.parametrize("max_distance", [0, 3, 4])
def test_grouping_is_exact_for_random_bit_flips(spark, max_distance):
    rng, values = random.Random(1), []
    for _ in range(400):
        value = rng.getrandbits(64)
        flipped_bits = rng.sample(range(64), rng.randint(0, 5))
        values += [value, value ^ sum(1 << bit for bit in flipped_bits)]
    expected = expected_components(list(enumerate(values)), max_distance)
    assert group_and_collect(spark, values, max_distance=max_distance) == to_multiset(
        expected
    )


def test_tiled_grouping_handles_skewed_bucket_and_long_chain(wide_spark):
    rng = random.Random(2)
    centre = rng.getrandbits(64)
    cluster = [
        centre ^ sum(1 << bit for bit in rng.sample(range(40), 4)) for _ in range(300)
    ]
    chain = [(1 << 3 * length) - 1 for length in range(22)]
    values = cluster + chain + [centre] * 200
    assert group_and_collect(wide_spark, values, tile_rows=8) == to_multiset(
        expected_components(list(enumerate(values)))
    )


def test_assigns_fingerprints_and_groups_to_edge_case_rows(spark):
    rows = [
        *edge_case_rows(),
        (1, "ONE"),
        (2, "Two\twords"),
        (3, generate_text("long", 60_000) + " more"),
    ]
    groups = near_duplicate_groups(
        documents(spark, rows).selectExpr("*", "'x' AS fingerprint")
    )
    assert collect_unsigned(groups) == to_multiset(
        expected_components([(i, fingerprint(text)) for i, text in rows])
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    text = generate_text(1, 3000)
    other_text = generate_text(2, 100)
    null_id_text = generate_text(3, 100)
    rows = [
        (5, text),
        (3, text + " end"),
        (None, text),
        (3, other_text),
        (3, other_text),
        (None, null_id_text),
    ]
    docs = documents(spark, [*rows, (8, None), (9, " ")]).selectExpr(
        "*", "'mine' AS count"
    )
    expected = [(3, text + " end"), (3, other_text), (None, null_id_text), (8, None)]
    assert to_multiset(drop_near_duplicates(docs)) == to_multiset(
        (*row, "mine") for row in expected
    )


def test_job_matches_pairwise_reference(spark, small_tables):
    docs = read_table(spark, small_tables).collect()
    expected = expected_components(
        [(doc.doc_id, fingerprint(doc.text)) for doc in docs]
    )
    expected_hex = [
        (doc_id, f"{value:016x}", component) for doc_id, value, component in expected
    ]
    assert to_multiset(simhash_groups(spark, small_tables)) == to_multiset(expected_hex)
