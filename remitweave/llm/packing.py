"""Packing by power-of-two decomposition (Pouransari et al., "Dataset Decomposition", 2024).

A document of 2,600 tokens is split into sequences of 1024, 1024, 512, 32 and 8 tokens. Sequences
are bucketed by length and each training batch is drawn from a single bucket, so no padding is
needed and no sequence crosses a document boundary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from remitweave.llm.frames import broadcast_if_small, sanitize_text
from remitweave.llm.tokens import Encoder, read_tokenizer
from remitweave.llm.words import chunk_batches
from remitweave.scaling.ordered import scan
from remitweave.scaling.scratch import stage

_CHUNK_BYTES = 2 << 20
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary, part long, rank long"


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    *,
    max_length: int = 1024,
    end_id: int = 0,
    batch_tokens: int = 1 << 16,
) -> DataFrame:
    """Tokenize documents and split them into power-of-two sequences, one row per sequence.

    Args:
        tokenizer_file: path to a `tokenizers` file. Executors do not need access to it.
        max_length: the maximum sequence length, a power of two.
        end_id: the end-of-document token id appended to every document.
        batch_tokens: the number of tokens in a full batch, a multiple of `max_length`.

    Returns:
        `doc_id`, `doc_tokens` (including the end token), the sequence's `start` offset in the
        document, its `length` and its token `ids` as little-endian uint32. `sequence_id` is
        consecutive from 0: longest bucket first, in input order within a bucket. `batch` is the
        zero-based batch index within the bucket. Other input columns are dropped.

    Null or empty text produces one sequence holding only the end token. Duplicate rows are packed
    separately. Token ids are staged once; only counts per partition and length are shuffled.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    if batch_tokens < 1 or batch_tokens % max_length:
        raise ValueError("batch_tokens must be a multiple of max_length")
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_file)
    )
    lengths = [max_length >> shift for shift in range(max_length.bit_length())]

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_bc.value)
        partition_id = TaskContext.get().partitionId()
        counts_by_length = dict.fromkeys(lengths, 0)
        for chunk in chunk_batches(batches, _CHUNK_BYTES):
            token_ids, offsets = encoder.encode(chunk["text"])
            token_ids = np.insert(token_ids, offsets[1:], end_id).astype(
                "<u4", copy=False
            )
            offsets = offsets + np.arange(len(offsets))
            doc_tokens = np.diff(offsets)
            for length in lengths:
                doc_indices, starts = _locate_pieces(doc_tokens, length, max_length)
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"].take(doc_indices),
                        "start": starts,
                        "length": np.full(len(doc_indices), length),
                        "doc_tokens": doc_tokens[doc_indices],
                        "ids": _gather_token_ids(
                            token_ids, offsets[doc_indices] + starts, length
                        ),
                        "part": np.full(len(doc_indices), partition_id),
                        "rank": counts_by_length[length] + np.arange(len(doc_indices)),
                    }
                )
                counts_by_length[length] += len(doc_indices)

    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    return _assign_bucket_positions(
        stage(texts.mapInArrow(pack_partition, _PIECE_SCHEMA)), batch_tokens
    )


def write_buckets(sequences: DataFrame, output_dir: str) -> None:
    """Write packed sequences to a new directory as Parquet, partitioned by `length`."""
    sequences.write.partitionBy("length").parquet(output_dir)


def _locate_pieces(
    doc_tokens: np.ndarray, length: int, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and start offset of each sequence of the given length.

    Within a document, longer sequences come first.
    """
    if length < max_length:
        doc_indices = np.flatnonzero(doc_tokens & length)
        return doc_indices, doc_tokens[doc_indices] & -(2 * length)
    doc_indices = np.repeat(np.arange(len(doc_tokens)), doc_tokens // length)
    return (
        doc_indices,
        (np.arange(len(doc_indices)) - np.searchsorted(doc_indices, doc_indices))
        * length,
    )


def _gather_token_ids(
    token_ids: np.ndarray, starts: np.ndarray, length: int
) -> pa.Array:
    buffer = pa.py_buffer(token_ids[starts[:, None] + np.arange(length)].tobytes())
    sequences = pa.Array.from_buffers(
        pa.binary(length * token_ids.itemsize), len(starts), [None, buffer]
    )
    return sequences.cast(pa.binary())


def _assign_bucket_positions(sequences: DataFrame, batch_tokens: int) -> DataFrame:
    """Convert ranks within each partition and length to global sequence ids and batch indices."""
    counts = sequences.groupBy("length", "part").count()
    offsets = scan(counts, order=[-col("length"), "part"], totals={"end": col("count")})
    offsets = stage(
        offsets.select("length", "part", expr("end - count").alias("first"))
    )
    # Small enough to broadcast: one row per power of two.
    bucket_offsets = broadcast(
        offsets.groupBy("length").agg(F.min("first").alias("bucket_first"))
    )
    return (
        sequences.join(broadcast_if_small(offsets), ["length", "part"])
        .join(bucket_offsets, "length")
        .selectExpr(
            "first + rank AS sequence_id",
            "length",
            f"(first + rank - bucket_first) * length DIV {batch_tokens} AS batch",
            "doc_id",
            "start",
            "doc_tokens",
            "ids",
        )
    )
