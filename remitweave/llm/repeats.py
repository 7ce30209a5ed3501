"""Deduplicate passages across documents, using a count-min sketch as a prefilter.

Most windows in a corpus are unique, and grouping them all would shuffle several times the corpus
size. Instead, documents are partitioned into blocks of a few megabytes and read in three passes:

1. Count each block's windows in a count-min sketch and merge the sketches. Windows with an
   estimated count of two or more are duplicate candidates. There are no false negatives.
2. Compute a 128-bit digest of the words in each candidate window. Spark groups by exact digest to
   find the candidates that have a smaller `doc_id` in another block.
3. Remove each duplicate window from all but its first document.

A block emits each distinct window once, so even a passage in a third of all documents does not
become a hot key. The texts are shuffled once; all three passes reuse the same shuffle files.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    rand,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from remitweave.llm.count_min import MAX_DIRECT_SHARDS, ShardedSketch
from remitweave.llm.frames import sanitize_text
from remitweave.llm.words import (
    WordSpans,
    as_list,
    window_coverage_mask,
    rolling_hashes,
)
from remitweave.scaling.scratch import stage

BLOCK_BYTES = 4 << 20

_SAMPLE_RATE = 0.01
_MAX_COPIES = 300
_NULL_ID_SENTINEL = np.iinfo(np.int64).max
_DIGEST_SCHEMA = "block long, high long, low long, first_id long, digest_no int"
_REMOVAL_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"


def remove_repeated_passages(
    docs: DataFrame,
    *,
    window: int = 50,
    block_bytes: int = BLOCK_BYTES,
    direct_shards: int = MAX_DIRECT_SHARDS,
) -> DataFrame:
    """Remove the words in any window that also occurs in a document with a smaller `doc_id`.

    Words are split on ASCII whitespace and compared verbatim. A window is `window` consecutive
    words, and all windows are matched against the original input. Adds `n_words` (before removal),
    `n_removed`, and `removed`, the removed word ranges from `start` to `end` (exclusive).

    The rest of `text` is preserved, including nulls; a text with every word removed becomes empty.
    Duplicates within a document, or between rows with the same `doc_id`, are kept. Null ids sort
    last. `docs` must be deterministic across reads. `block_bytes` and `direct_shards` affect only
    how the work is partitioned; see `count_min`.
    """
    if window < 1:
        raise ValueError("window must be positive")
    aliases = [f"column_{i}" for i in range(len(docs.columns))]
    id_col, text_col = (
        aliases[docs.columns.index(name)] for name in ("doc_id", "text")
    )
    passthrough_cols = [name for name in aliases if name != text_col]
    rows = docs.toDF(*aliases).select(
        coalesce(col(id_col).cast("long"), lit(_NULL_ID_SENTINEL)).alias("id"),
        sanitize_text(text_col).alias("text"),
        struct(isnull(text_col).alias("no_text"), *passthrough_cols).alias("rest"),
    )
    rows, block_count = _assign_blocks(rows, block_bytes)
    sketch = ShardedSketch(block_count, direct_shards)
    read_block = partial(_Block, window=window, sketch=sketch)
    blocks = rows.groupBy("block")

    # Two passes read these results. Repartition so they reuse a shuffle and the sketch merges once.
    candidates = sketch.answers(
        blocks, lambda rows: read_block(rows).addresses
    ).repartition("block")
    digests = blocks.cogroup(candidates.groupBy("block")).applyInArrow(
        lambda block, results: read_block(block).digests(results), _DIGEST_SCHEMA
    )
    cross_block_duplicates = (
        _with_earliest_doc_id(
            digests, math.isqrt(block_count) if block_count > direct_shards else 1
        )
        .filter("earliest < first_id")
        .groupBy("block")
        .agg(collect_list("digest_no").alias("beaten"))
    )
    match_results = candidates.unionByName(
        cross_block_duplicates, allowMissingColumns=True
    )
    deduplicated = blocks.cogroup(match_results.groupBy("block")).applyInArrow(
        lambda block, results: read_block(block).cut(results),
        StructType([rows.schema["rest"], *StructType.fromDDL(_REMOVAL_SCHEMA)]),
    )

    text = when(~col("rest.no_text"), col("text"))
    added_cols = ["n_words", "n_removed", "removed"]
    restored_cols = [
        (text if alias == text_col else col("rest")[alias]).alias(name)
        for alias, name in zip(aliases, docs.columns)
        if name.lower() not in added_cols
    ]
    return deduplicated.select(*restored_cols, *added_cols)


def drop_repeated_passages(docs: DataFrame, *, window: int = 50) -> DataFrame:
    """Apply `remove_repeated_passages` without adding columns, dropping rows that lose all words."""
    aliases = [
        n if n in ("doc_id", "text") else f"other_{i}"
        for i, n in enumerate(docs.columns)
    ]
    deduplicated = remove_repeated_passages(docs.toDF(*aliases), window=window)
    return (
        deduplicated.filter("n_removed = 0 OR n_removed < n_words")
        .select(aliases)
        .toDF(*docs.columns)
    )


def _with_earliest_doc_id(digests: DataFrame, salt_count: int) -> DataFrame:
    """Add `earliest`, which is below `first_id` if and only if another block has a smaller id.

    A digest has at most one row per block. With very many blocks that can still overload a task,
    so rows are first compared within salted groups, and only the group minimums across groups.
    """
    min_id = F.min("first_id")
    digest_cols = ("high", "low")
    if salt_count == 1:
        return digests.withColumn(
            "earliest", min_id.over(Window.partitionBy(*digest_cols))
        )
    salted_window = Window.partitionBy(*digest_cols, col("block") % salt_count)
    merge_window = Window.partitionBy(
        *digest_cols, expr("if(in_group < first_id, block, NULL)")
    )
    with_group_min = digests.withColumn("in_group", min_id.over(salted_window))
    return with_group_min.withColumn(
        "earliest", least("in_group", min_id.over(merge_window))
    )


def _assign_blocks(rows: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Return the rows with a deterministic `block` column, and the number of blocks.

    Blocks are assigned by row hash. If a sample shows hundreds of copies of the same id and text,
    the rows are staged with a unique id, which is hashed instead to avoid skew.
    """
    row_hash = xxhash64("id", "text")
    text_bytes = F.sum(octet_length("text") + 1)
    sampled = rows.withColumn("draw", when(rand(0) < _SAMPLE_RATE, row_hash))
    sizes = sampled.groupBy("draw").agg(
        text_bytes.alias("size"), count("draw").alias("copies")
    )
    total_bytes, max_sampled_copies = (
        sizes.agg(F.sum("size"), F.max("copies")).fillna(0).first()
    )
    if max_sampled_copies > _MAX_COPIES * _SAMPLE_RATE:
        rows = stage(rows.withColumn("block", monotonically_increasing_id()))
        row_hash = xxhash64("block")
    block_count = max(
        math.ceil(total_bytes / block_bytes),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    return rows.withColumn("block", pmod(row_hash, lit(block_count))), block_count


class _Block:
    """The word windows of one block. The data it exchanges is independent of row order."""

    def __init__(self, rows: pa.Table, window: int, sketch: ShardedSketch):
        self._rows = rows
        self._window = window
        self._sketch = sketch
        self._texts = rows["text"].combine_chunks()
        self._words = WordSpans.between_spaces(self._texts)
        self._starts = self._words.window_starts(window)
        self.addresses = sketch.addresses(
            rolling_hashes(self._words.hashes(), window)[self._starts]
        )

    def digests(self, sketch_results: pa.Table) -> pa.Table:
        """Return each distinct candidate window's digest and smallest document id in this block."""
        starts, digest_indices, digests = self._suspects(sketch_results)
        digest_halves = digests.view(np.int64).reshape(-1, 2)
        return pa.table(
            {
                "block": pa.repeat(self._rows["block"][0], len(digests)),
                "high": digest_halves[:, 0],
                "low": digest_halves[:, 1],
                "first_id": _min_id_per_group(
                    self._ids_at(starts), digest_indices, len(digests)
                ),
                "digest_no": np.arange(len(digests), dtype=np.int32),
            }
        )

    def cut(self, match_results: pa.Table) -> pa.Table:
        """Remove windows that also occur under a smaller document id, in this or another block."""
        starts, digest_indices, digests = self._suspects(
            match_results.filter(pc.field("shard").is_valid())
        )
        doc_ids = self._ids_at(starts)
        is_local_dup = (
            doc_ids
            > _min_id_per_group(doc_ids, digest_indices, len(digests))[digest_indices]
        )
        is_cross_block_dup = np.isin(
            digest_indices, pc.list_flatten(match_results["beaten"]).to_numpy()
        )
        words = self._words
        drop_mask = window_coverage_mask(
            starts[is_local_dup | is_cross_block_dup], self._window, len(words)
        )
        n_removed = words.totals(drop_mask)
        texts = as_list(self._texts)
        runs = [[] for _ in n_removed]
        for doc_index in np.flatnonzero(n_removed):
            texts[doc_index], runs[doc_index] = _remove_word_runs(
                words, doc_index, drop_mask
            )
        span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
        return pa.table(
            {
                "rest": self._rows["rest"],
                "text": pa.array(texts, self._texts.type),
                "n_words": words.counts,
                "n_removed": n_removed,
                "removed": pa.array(runs, pa.list_(span_type)),
            }
        )

    def _suspects(
        self, sketch_results: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the candidate windows' start positions, digest indices and distinct digests."""
        starts = self._starts[self._sketch.is_repeated(self.addresses, sketch_results)]

        lengths = self._words.ends - self._words.starts + 1
        ends = np.cumsum(lengths)
        normalized = b" ".join(
            b" ".join(as_list(self._texts.cast(pa.large_binary()))).split()
        )
        spans = zip(
            (ends - lengths)[starts].tolist(), ends[starts + self._window - 1].tolist()
        )
        digests = b"".join(
            [
                xxhash.xxh3_128_digest(normalized[start : end - 1])
                for start, end in spans
            ]
        )
        distinct_digests, digest_indices = np.unique(
            np.frombuffer(digests, "S16"), return_inverse=True
        )
        return starts, digest_indices, distinct_digests

    def _ids_at(self, starts: np.ndarray) -> np.ndarray:
        return self._rows["id"].to_numpy()[self._words.owners[starts]]


def _min_id_per_group(
    doc_ids: np.ndarray, group_indices: np.ndarray, group_count: int
) -> np.ndarray:
    min_ids = np.full(group_count, _NULL_ID_SENTINEL)
    np.minimum.at(min_ids, group_indices, doc_ids)
    return min_ids


def _remove_word_runs(
    words: WordSpans, doc_index: int, drop_mask: np.ndarray
) -> tuple[str, list[tuple[int, int]]]:
    """Remove masked word runs and their trailing whitespace; return the text and removed runs."""
    first, last = words.bounds[doc_index : doc_index + 2]
    run_bounds = np.flatnonzero(
        np.diff(drop_mask[first:last], prepend=False, append=False)
    )
    text_start, text_end = words.offsets[doc_index : doc_index + 2]
    offsets = [
        text_start,
        *np.append(words.starts[first:last], text_end)[run_bounds],
        text_end,
    ]
    remaining = b"".join(
        words.data[start:stop].tobytes()
        for start, stop in zip(offsets[::2], offsets[1::2])
    )
    runs = list(zip(run_bounds[::2].tolist(), run_bounds[1::2].tolist()))
    return (remaining.rstrip() if drop_mask[last - 1] else remaining).decode(), runs
