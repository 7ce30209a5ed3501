"""A segmented inverted index, built in a single pass over the texts without a shuffle.

A term is a run of ASCII letters, digits and any non-ASCII characters, with A-Z lowercased. Each
segment covers a bounded number of documents, so posting lists stay short even for a term that
appears in every document. Posting lists store term frequencies rather than scores, so they remain
valid when the scoring changes or more documents are indexed alongside them.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import partial, reduce
from itertools import starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_extract_all, translate, zeroifnull
from pyspark.sql.pandas.types import from_arrow_schema

from remitweave.llm.frames import sanitize_text
from remitweave.llm.words import (
    CHUNK_BYTES,
    WordSpans,
    split_at_offsets,
    chunk_batches,
    to_utf8_buffers,
)
from remitweave.scaling.scratch import new_scratch_path

SEGMENT_BYTES = 32 << 20

# Sentinel term that never occurs in a text. Its posting list holds every document in the segment,
# along with the document lengths.
ALL_DOCS_TERM = ""

_POSTING_LIST_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "term": pa.string(),
        "holders": pa.int64(),
        "occurrences": pa.int64(),
        "places": pa.list_(pa.int32()),
        "counts": pa.list_(pa.int32()),
        "doc_ids": pa.list_(pa.int64()),
    }
)
_POSTING_LISTS_PER_BATCH = 20_000
_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_IS_TERM_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])


class InvertedIndex(NamedTuple):
    """A persisted inverted index and its corpus statistics.

    Attributes:
        lists: one posting list per `segment` and `term`. `places` holds the ascending ordinals of
            the documents that contain the term, and `counts` the term frequency in each. `holders`
            is the document frequency and `occurrences` the total term frequency. The
            `ALL_DOCS_TERM` row also maps ordinals to `doc_ids`, sorted ascending with nulls last.
        documents: number of documents with at least one term.
        length: total number of term occurrences across those documents.
    """

    lists: DataFrame
    documents: int
    length: int


def build_index(
    docs: DataFrame, path: str | None = None, segment_bytes: int = SEGMENT_BYTES
) -> InvertedIndex:
    """Index the documents and write the result to a new directory, in shared scratch by default.

    Documents with no terms are skipped. A text larger than a segment is still indexed in full.
    """
    path = path or new_scratch_path(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    posting_lists = texts.mapInArrow(
        partial(_index_texts, segment_bytes), from_arrow_schema(_POSTING_LIST_SCHEMA)
    )
    posting_lists.write.parquet(path)
    return open_index(docs.sparkSession, path)


def open_index(spark: SparkSession, path: str, *other_paths: str) -> InvertedIndex:
    """Load one or more `build_index` outputs as a single index over all their documents."""

    def read_posting_lists(path_idx: int, index_path: str) -> DataFrame:
        df = spark.read.schema(from_arrow_schema(_POSTING_LIST_SCHEMA)).parquet(
            index_path
        )
        return df.withColumn(
            "segment", col("segment") * (1 + len(other_paths)) + path_idx
        )

    posting_lists = reduce(
        DataFrame.union, starmap(read_posting_lists, enumerate((path, *other_paths)))
    )
    totals = (zeroifnull(F.sum(name)) for name in ("holders", "occurrences"))
    return InvertedIndex(
        posting_lists,
        *posting_lists.where(col("term") == ALL_DOCS_TERM).agg(*totals).first(),
    )


def extract_terms(text: Column) -> Column:
    """Tokenize a text the same way as the index, preserving order and duplicates."""
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowercased, lit(_TERM_PATTERN), 0)


class _Postings(NamedTuple):
    """Term frequencies for a chunk of documents, with `terms` encoded as `vocabulary` indices."""

    doc_ids: pa.Array
    lengths: np.ndarray
    vocabulary: pa.Array
    terms: np.ndarray
    docs: np.ndarray
    counts: np.ndarray


def _index_texts(
    segment_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    segment_id = TaskContext.get().partitionId() << 32
    buffer = []
    buffered_bytes = 0
    for chunk in chunk_batches(batches, min(segment_bytes, CHUNK_BYTES)):
        if len((postings := _build_postings(chunk)).doc_ids):
            buffer.append(postings)
            buffered_bytes += chunk.nbytes
        if buffered_bytes >= segment_bytes:
            yield from _build_posting_lists(segment_id, buffer)
            segment_id = segment_id + 1
            buffer = []
            buffered_bytes = 0
    if buffer:
        yield from _build_posting_lists(segment_id, buffer)


def _build_postings(batch: pa.RecordBatch) -> _Postings:
    data, offsets = to_utf8_buffers(pc.ascii_lower(batch["text"]))
    term_mask = _IS_TERM_BYTE[data]
    words = WordSpans(data, offsets, term_mask)
    word_lengths = words.ends - words.starts
    encoded = split_at_offsets(
        data[term_mask], np.cumsum(word_lengths) - word_lengths
    ).dictionary_encode()

    has_terms = words.counts > 0
    doc_indices = (np.cumsum(has_terms) - 1)[words.owners]
    term_doc_keys = encoded.indices.to_numpy().astype(np.int64) << 32 | doc_indices
    term_doc_keys, term_freqs = np.unique(term_doc_keys, return_counts=True)
    columns = (
        values.astype(np.int32)
        for values in (term_doc_keys >> 32, term_doc_keys & 0xFFFFFFFF, term_freqs)
    )
    doc_ids = batch["doc_id"].filter(has_terms)
    return _Postings(doc_ids, words.counts[has_terms], encoded.dictionary, *columns)


def _build_posting_lists(
    segment_id: int, chunks: list[_Postings]
) -> Iterator[pa.RecordBatch]:
    """Yield a segment's posting lists: the `ALL_DOCS_TERM` row first, then one row per term."""
    doc_ids, doc_lengths, vocabularies, term_ids, doc_indices, term_freqs = zip(*chunks)
    ids = pa.concat_arrays(doc_ids)
    vocabulary = pa.concat_arrays(vocabularies).dictionary_encode()
    id_order = pc.sort_indices(ids).to_numpy()
    all_docs = (
        np.arange(len(ids)),
        np.concatenate(doc_lengths)[id_order],
        np.array([0, len(ids)]),
    )
    yield _build_posting_list_batch(
        segment_id, [ALL_DOCS_TERM], *all_docs, doc_ids=[ids.take(id_order).to_pylist()]
    )

    term_ids = vocabulary.indices.to_numpy()[_to_global_indices(term_ids, vocabularies)]
    ordinals = np.argsort(id_order).astype(np.int32)[
        _to_global_indices(doc_indices, doc_ids)
    ]
    order = np.argsort(term_ids.astype(np.int64) << 32 | ordinals)
    ordinals = ordinals[order]
    term_freqs = np.concatenate(term_freqs)[order]
    bounds = np.append(0, np.cumsum(np.bincount(term_ids)))
    for start in range(0, len(vocabulary.dictionary), _POSTING_LISTS_PER_BATCH):
        terms = vocabulary.dictionary[start : start + _POSTING_LISTS_PER_BATCH].cast(
            pa.string()
        )
        yield _build_posting_list_batch(
            segment_id,
            terms,
            ordinals,
            term_freqs,
            bounds[start : start + len(terms) + 1],
        )


def _to_global_indices(
    local_indices: tuple[np.ndarray, ...], arrays: tuple[pa.Array, ...]
) -> np.ndarray:
    """Convert per-array indices into indices into the concatenated arrays."""
    offsets = np.cumsum([0, *map(len, arrays)]).tolist()
    return np.concatenate(
        [indices + offset for indices, offset in zip(local_indices, offsets)]
    )


def _build_posting_list_batch(
    segment_id: int,
    terms: pa.Array | list[str],
    ordinals: np.ndarray,
    term_freqs: np.ndarray,
    bounds: np.ndarray,
    doc_ids: list | None = None,
) -> pa.RecordBatch:
    span = slice(bounds[0], bounds[-1])
    offsets = (bounds - bounds[0]).astype(np.int32)
    columns = [
        np.full(len(terms), segment_id),
        terms,
        np.diff(bounds),
        np.add.reduceat(term_freqs[span], offsets[:-1], dtype=np.int64),
        pa.ListArray.from_arrays(offsets, ordinals[span].astype(np.int32)),
        pa.ListArray.from_arrays(offsets, term_freqs[span].astype(np.int32)),
        doc_ids or pa.nulls(len(terms), _POSTING_LIST_SCHEMA.field("doc_ids").type),
    ]
    return pa.record_batch(columns, schema=_POSTING_LIST_SCHEMA)
