"""A distributed count-min sketch (Cormode and Muthukrishnan, 2005), never held on a single node.

Each block of a table builds a sparse sketch of its hashes, at four bytes per hash. Sketches are
merged per shard, so total capacity scales with the data. Each shard responds to each block with one
bit per entry, set if the estimated count is at least two. Counts are never underestimated.

Each block sends one message per shard. At very high shard counts, messages would shrink to single
entries, so the merge runs in two stages: a relay pre-aggregates the entries from a band of blocks
for a zone of shards and acts as their proxy. With n shards, each task's fan-out is about sqrt(n).
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from remitweave.llm.words import mix64, to_utf8_buffers

DEPTH = 4
# Counters per entry in each row. Gives a false positive rate of about 1 in 400 for unique hashes.
WIDTH_FACTOR = 4
# Above this shard count, each block-to-shard message would contain fewer than about 30 entries.
MAX_DIRECT_SHARDS = 20_000

_BLOCKS_PER_SHARD = 3
_SKETCH_SCHEMA = "block long, shard long, once binary, often binary"
_RESPONSE_SCHEMA = "block long, shard long, repeated binary"


class ShardedSketch:
    """The shard layout for a given block count. It determines routing only, never estimates."""

    def __init__(self, block_count: int, direct_shards: int = MAX_DIRECT_SHARDS):
        self._shards = math.ceil(block_count / _BLOCKS_PER_SHARD)
        self._relayed = self._shards > direct_shards
        self._zone_shards = math.isqrt(self._shards)

    def addresses(self, hashes: np.ndarray) -> np.ndarray:
        """Map 64-bit hashes to addresses: shard id in the high 32 bits, entry in the low 32."""
        return (hashes >> 32) % np.uint64(self._shards) << 32 | hashes & 0xFFFFFFFF

    def answers(
        self, blocks: GroupedData, get_addresses: Callable[[pa.Table], np.ndarray]
    ) -> DataFrame:
        """Compute the per-`block` responses that `is_repeated` needs from rows grouped by block."""
        if self._relayed:
            return self._relayed_answers(blocks, get_addresses)
        return _merge_sketches(
            blocks.applyInArrow(
                lambda key, table: _sketch(key[0], get_addresses(table)), _SKETCH_SCHEMA
            )
        )

    def is_repeated(self, addresses: np.ndarray, answers: pa.Table) -> np.ndarray:
        """Flag a block's addresses whose estimated count is at least two, given its `answers`."""
        return _decode_repeat_flags(
            addresses, answers, self._zone_shards if self._relayed else 1
        )

    def _relayed_answers(
        self, blocks: GroupedData, get_addresses: Callable[[pa.Table], np.ndarray]
    ) -> DataFrame:
        shards_per_zone = self._zone_shards
        # Size the bands so that a relay receives as many entries as a shard.
        blocks_per_band = _BLOCKS_PER_SHARD * math.ceil(self._shards / shards_per_zone)
        zone_sketches = blocks.applyInArrow(
            lambda key, table: _sketch(
                key[0], get_addresses(table), shards_per_zone, np.uint64
            ),
            _SKETCH_SCHEMA,
        ).withColumnRenamed("shard", "zone")
        relays = zone_sketches.selectExpr(
            "*", f"block DIV {blocks_per_band} AS band"
        ).groupBy("band", "zone")
        sketches = relays.applyInArrow(
            lambda key, table: _sketch(key[0], _collect_relay_addresses(table)),
            _SKETCH_SCHEMA,
        )
        responses = _merge_sketches(sketches).selectExpr(
            "block AS band", f"shard DIV {shards_per_zone} AS zone", "shard", "repeated"
        )
        return relays.cogroup(responses.groupBy("band", "zone")).applyInArrow(
            _route_responses_to_blocks, _RESPONSE_SCHEMA
        )


def _sketch(
    sender_id: pa.Scalar,
    addresses: np.ndarray,
    shards_per_zone: int = 1,
    entry_type: type = np.uint32,
) -> pa.Table:
    """Build one row per shard or zone with the sender's sorted singleton and repeated entries."""
    addresses, counts = np.unique(addresses, return_counts=True)
    dest_ids = _destination_ids(addresses, shards_per_zone)
    entries = addresses.astype(entry_type)
    shards = dest_ids[np.flatnonzero(np.diff(dest_ids, prepend=-1))]
    columns = {"block": pa.repeat(sender_id, len(shards)), "shard": shards}
    for name, mask in (("once", counts == 1), ("often", counts > 1)):
        columns[name] = _pack(entries[mask], np.searchsorted(dest_ids[mask], shards))
    return pa.table(columns)


def _destination_ids(addresses: np.ndarray, shards_per_zone: int) -> np.ndarray:
    return (addresses >> 32).astype(np.int64) // shards_per_zone


def _merge_sketches(sketches: DataFrame) -> DataFrame:
    return sketches.groupBy("shard").applyInArrow(_estimate_repeats, _RESPONSE_SCHEMA)


def _estimate_repeats(sketches: pa.Table) -> pa.Table:
    """Merge one shard's block sketches and flag singletons estimated to occur at least twice."""
    (singletons, offsets), (duplicates, _) = map(
        _unpack, sketches.select(["once", "often"])
    )
    entries = np.concatenate([singletons, duplicates]).astype(np.uint64)
    counts = np.repeat(np.uint32([1, 2]), [len(singletons), len(duplicates)])
    width = np.uint64(WIDTH_FACTOR * len(entries))
    repeated = np.ones(len(singletons), bool)
    for row in range(DEPTH):
        buckets = (mix64(entries | np.uint64(row << 32)) % width).view(np.int64)
        counters = np.zeros(width, np.uint32)
        np.add.at(counters, buckets, counts)
        repeated &= counters[buckets[: len(singletons)]] >= 2
    flags = _pack_flags(repeated, np.diff(offsets))
    return sketches.select(["block", "shard"]).append_column("repeated", flags)


def _collect_relay_addresses(parcels: pa.Table) -> np.ndarray:
    """Return a relay's addresses: the blocks' singletons first, then their duplicates twice."""
    singletons, duplicates = (
        _unpack(parcels[name], np.uint64)[0] for name in ("once", "often")
    )
    return np.concatenate([singletons, duplicates, duplicates])


def _route_responses_to_blocks(parcels: pa.Table, answers: pa.Table) -> pa.Table:
    """Build a relay's responses to its blocks, with the zone id in the `shard` column."""
    _, offsets = _unpack(parcels["once"], np.uint64)
    flags = _pack_flags(
        _decode_repeat_flags(_collect_relay_addresses(parcels), answers)[: offsets[-1]],
        np.diff(offsets),
    )
    return pa.table(
        {"block": parcels["block"], "shard": parcels["zone"], "repeated": flags}
    )


def _decode_repeat_flags(
    addresses: np.ndarray, answers: pa.Table, shards_per_zone: int = 1
) -> np.ndarray:
    """Flag addresses duplicated locally or marked in `answers`, whose bits are in sketch order."""
    distinct, counts = np.unique(addresses, return_counts=True)
    repeated = counts > 1
    sizes = np.bincount(_destination_ids(distinct[~repeated], shards_per_zone))
    packed, _ = _unpack(answers.sort_by("shard")["repeated"], np.uint8)
    repeated[~repeated] = np.unpackbits(packed)[_bit_places(sizes)]
    return pc.is_in(addresses, pa.array(distinct[repeated])).to_numpy(
        zero_copy_only=False
    )


def _pack_flags(flags: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Bit-pack consecutive groups of flags of the given sizes into one binary value per group."""
    byte_offsets = np.append(0, np.cumsum((sizes + 7) // 8))
    bits = np.zeros(8 * byte_offsets[-1], bool)
    bits[_bit_places(sizes)] = flags
    return _pack(np.packbits(bits), byte_offsets[:-1])


def _bit_places(sizes: np.ndarray) -> np.ndarray:
    """Return the bit offset of each flag when every group starts on a byte boundary."""
    padding = -sizes % 8
    return np.arange(sizes.sum()) + np.repeat(np.cumsum(padding) - padding, sizes)


def _pack(entries: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Pack entries into a binary array, starting a new value at each index in `starts`."""
    offsets = (np.append(starts, len(entries)) * entries.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(entries)]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def _unpack(
    packed: pa.ChunkedArray, entry_type: type = np.uint32
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_utf8_buffers(packed.combine_chunks())
    entries = data.view(entry_type)
    return entries, offsets // entries.itemsize
