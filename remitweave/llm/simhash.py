"""Near-duplicate detection using SimHash (Charikar, 2002) and an anchor-points similarity join.

The anchor-points join (Afrati et al., "Fuzzy Joins Using MapReduce", 2012) uses the codewords of a
covering code as anchors. Every value has a home anchor within the covering radius, so all values
within a threshold of it lie within radius + threshold of that anchor. Each value is replicated to
every anchor in that range. Each anchor then compares its home values (the build side,
`residents`) with the replicated values (the probe side, `visitors`).

Covering all 64 bits would replicate each fingerprint thousands of times. However, fingerprints
within Hamming distance 3 differ by at most 1 bit in one of their halves, so each half is covered
separately with half the threshold, for a total replication factor of about 33. The code is the
radius-1 Hamming code lengthened to 32 bits: the 2^27 words whose set bit positions XOR to zero.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    from_json,
    isnull,
    lit,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
)

from remitweave.llm.frames import doc_key_columns, join_on_doc_key, compute_text_metrics
from remitweave.llm.words import as_list
from remitweave.scaling.components import connected_components
from remitweave.scaling.joins import (
    TILE_ROWS,
    cut_into_tiles,
    find_hot_keys,
    lookup,
    repartition_for_compute,
)
from remitweave.scaling.scratch import stage

COVERING_RADIUS = 1

_HALF_BITS = 32
_SHINGLE_SEED = 42


def near_duplicate_groups(
    docs_df: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Assign each document to a near-duplicate group.

    Returns one row per document with `doc_id`, `text_key` (the text hash), `fingerprint`,
    `group_key` and `component_id`. All other columns are dropped.

    Fingerprints match if their Hamming distance is at most `max_distance` (0 to 5), with no false
    negatives. Documents that match directly or transitively share a `group_key`. `component_id`
    is the minimum `doc_id` in the group, and is null only if all of the group's ids are null.

    A text shorter than `shingle_words` is treated as a single shingle. A null or blank text has
    fingerprint zero and is matched like any other.

    Identical fingerprints are deduplicated before comparison. Skewed anchors are split into tiles
    of about `tile_rows` by `tile_rows`, each emitting a spanning forest instead of all its edges.
    """
    if shingle_words < 1 or not 0 <= max_distance <= 5:
        raise ValueError("shingle_words must be positive, and max_distance from 0 to 5")
    metrics = compute_text_metrics(
        partial(_compute_fingerprints, size=shingle_words), "fingerprint long"
    )
    fingerprints_df = stage(
        docs_df.select(
            *doc_key_columns(docs_df), metrics["fingerprint"].alias("fingerprint")
        )
    )
    return group_fingerprints(fingerprints_df, max_distance, tile_rows)


def drop_near_duplicates(
    docs_df: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per group from `near_duplicate_groups`, preserving the input columns.

    The row with the smallest `doc_id` is kept, with nulls ordered last. Ties are broken by text
    hash, then arbitrarily among rows with the same id and text.
    """
    members_df = near_duplicate_groups(
        docs_df, shingle_words=shingle_words, max_distance=max_distance
    )
    sort_key = struct(isnull("doc_id"), "doc_id", "text_key", "count")
    canonical_df = stage(
        members_df.groupBy("group_key", "doc_id", "text_key")
        .count()
        .groupBy("group_key")
        .agg(F.min(sort_key).alias("first"))
        .select("first.doc_id", "first.text_key", "first.count")
    )
    # Far fewer keys are dropped than kept, so an anti join can still broadcast on larger inputs.
    keep_keys_df = canonical_df.filter("count = 1").drop("count")
    drop_keys_df = stage(
        members_df.select(keep_keys_df.columns).distinct().exceptAll(keep_keys_df)
    )
    deduplicated_df = join_on_doc_key(docs_df, drop_keys_df, "left_anti")
    duplicate_keys_df = canonical_df.filter("count > 1")
    if duplicate_keys_df.isEmpty():
        return deduplicated_df
    duplicate_rows_df = join_on_doc_key(docs_df, duplicate_keys_df, "left_semi")
    return deduplicated_df.union(duplicate_rows_df.dropDuplicates(["doc_id", "text"]))


def group_fingerprints(
    fingerprints_df: DataFrame, max_distance: int = 3, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Add `group_key` and `component_id` to a staged table of `doc_id` and 64-bit `fingerprint`."""
    distinct_df = stage(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    )
    edges_df = _find_spanning_edges(
        distinct_df.select("fingerprint"), max_distance, tile_rows
    )
    components_df = connected_components(edges_df).toDF("fingerprint", "group_key")
    assignments_df = lookup(distinct_df, components_df, "fingerprint").withColumn(
        "group_key", coalesce("group_key", "fingerprint")
    )
    component_ids_df = assignments_df.groupBy("group_key").agg(
        F.min("doc_id").alias("component_id")
    )
    groups_df = lookup(
        assignments_df.drop("doc_id"),
        component_ids_df,
        "group_key",
        spread_by="fingerprint",
        hot_keys=find_hot_keys(components_df, "group_key"),
    )
    hot_keys = find_hot_keys(fingerprints_df, "fingerprint")
    members_df = lookup(
        fingerprints_df, groups_df, "fingerprint", spread_by="doc_id", hot_keys=hot_keys
    )
    return members_df.select(*fingerprints_df.columns, "group_key", "component_id")


def _compute_fingerprints(texts: pa.Array, size: int) -> dict[str, np.ndarray]:
    fingerprint_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(as_list(texts.cast(pa.large_binary()))):
        words = text.lower().split()
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(min(size, len(words)))))
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SHINGLE_SEED)), "u8"
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        fingerprint_bits[row] = bit_counts > len(hashes) // 2
    return {"fingerprint": np.packbits(fingerprint_bits).view(np.int64)}


def _find_spanning_edges(
    fingerprints_df: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return fingerprint edges with the same connected components as the full match graph."""
    halves_df = repartition_for_compute(fingerprints_df, "fingerprint").select(
        "fingerprint", explode(_split_tagged_halves(col("fingerprint"))).alias("half")
    )
    halves_df = halves_df.withColumn("syndrome", _syndrome(col("half")))
    flip_masks = _flips_to_anchors(COVERING_RADIUS + max_distance // 2)

    def replicate_to_anchors(
        masks_by_syndrome: list[list[int]], is_build_side: bool
    ) -> DataFrame:
        mask_lookup = from_json(lit(str(masks_by_syndrome)), "array<array<long>>")
        return halves_df.withColumn(
            "flip", explode(mask_lookup[col("syndrome")])
        ).select(
            expr("half ^ flip").alias("anchor"),
            "fingerprint",
            lit(is_build_side).alias("resident"),
        )

    build_df, probe_df, tile_keys = cut_into_tiles(
        replicate_to_anchors([masks[:1] for masks in flip_masks], is_build_side=True),
        replicate_to_anchors(flip_masks, is_build_side=False),
        ["anchor"],
        tile_rows,
    )
    candidates_df = (
        repartition_for_compute(build_df.unionByName(probe_df), *tile_keys)
        .groupBy(tile_keys)
        .agg(
            collect_list(when(col("resident"), col("fingerprint"))).alias("residents"),
            collect_list(when(~col("resident"), col("fingerprint"))).alias("visitors"),
        )
        .filter("size(residents) > 0 AND size(array_union(residents, visitors)) > 1")
    )
    return candidates_df.mapInArrow(
        partial(_compare_candidates, max_distance=max_distance), "a long, b long"
    )


def _split_tagged_halves(fingerprint: Column) -> Column:
    """Split a fingerprint in two, adding a tag bit to the upper half to keep anchors separate."""
    upper = shiftrightunsigned(fingerprint, _HALF_BITS) + (1 << _HALF_BITS)
    return array(fingerprint.bitwiseAND((1 << _HALF_BITS) - 1), upper)


def _syndrome(half: Column) -> Column:
    """Compute the XOR of the set bit positions, using one parity check per syndrome bit."""
    parities = []
    for parity_bit in range((_HALF_BITS - 1).bit_length()):
        mask = sum(
            1 << position
            for position in range(_HALF_BITS)
            if position >> parity_bit & 1
        )
        parities.append(shiftleft(bit_count(half.bitwiseAND(mask)) % 2, parity_bit))
    return reduce(operator.add, parities)


def _flips_to_anchors(radius: int) -> list[list[int]]:
    """Return the XOR masks to all anchors within `radius` bits, by syndrome and nearest first."""
    masks: list[list[int]] = [[] for _ in range(_HALF_BITS)]
    for distance in range(radius + 1):
        for positions in combinations(range(_HALF_BITS), distance):
            masks[reduce(operator.xor, positions, 0)].append(
                sum(1 << bit for bit in positions)
            )
    return masks


def _compare_candidates(
    meetings: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in meetings:
        forests = []
        for build_side, probe_side in zip(batch["residents"], batch["visitors"]):
            build_side = build_side.values.to_numpy()
            probe_side = probe_side.values.to_numpy()
            distances = np.bitwise_count(
                (build_side[:, None] ^ probe_side).view(np.uint64)
            )
            build_indices, probe_indices = np.nonzero(
                (distances > 0) & (distances <= max_distance)
            )
            if len(build_indices):
                forests.append(
                    _spanning_forest(
                        build_side[build_indices], probe_side[probe_indices]
                    )
                )
        if forests:
            yield pa.record_batch(list(np.hstack(forests)), names=["a", "b"])


def _spanning_forest(src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Given an edge list, pair each non-root node with the minimum node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]
