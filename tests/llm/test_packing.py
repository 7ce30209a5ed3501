"""Tests that packing preserves every document's token IDs in sequences that need no padding."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from remitweave.llm.jobs import packed_sequences, read_table
from remitweave.llm.packing import pack_documents, write_buckets
from remitweave.llm.tokens import Encoder, read_tokenizer
from tests.llm.corpus import to_multiset, documents, edge_case_rows, generate_text

FRAGMENTS = [
    *"ab1!'s é日 \n\t\r\x1c\x85\u00a0\u2003\u3000",
    "  ",
    "'ll",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(read_tokenizer())


@pytest.fixture(scope="module")
def encoder():
    return Encoder(read_tokenizer())


def get_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@settings(max_examples=300, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=5
    )
)
def test_encoding_by_distinct_words_matches_tokenizer(tokenizer, encoder, texts):
    assert encode_texts(encoder, texts) == [
        get_token_ids(tokenizer, text) for text in texts
    ]


def test_encodes_very_long_whitespace_run(tokenizer, encoder):
    text = "a" + "\n" * 1_100_000 + "b c"
    assert encode_texts(encoder, [text]) == [get_token_ids(tokenizer, text)]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer_json = read_tokenizer(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    texts = ["Two  Words\n", "", generate_text(1, 50)]
    expected = [
        get_token_ids(Tokenizer.from_str(tokenizer_json), text) for text in texts
    ]
    assert encode_texts(Encoder(tokenizer_json), texts) == expected


def test_splits_document_into_power_of_two_chunks(spark):
    chunks = pack_documents(documents(spark, [(7, " a" * 2599)])).orderBy("start")
    expected = [(0, 1024), (1024, 1024), (2048, 512), (2560, 32), (2592, 8)]
    assert [(chunk.start, chunk.length) for chunk in chunks.collect()] == expected


def test_edge_case_rows_round_trip_with_contiguous_sequence_and_batch_ids(
    spark, tokenizer
):
    rows = edge_case_rows() + [(n, generate_text(n, n * 7)) for n in range(40)]
    docs = documents(spark, rows).selectExpr("*", "'clash' AS length", "1 AS part")
    chunks = pack_documents(docs, max_length=64, end_id=9, batch_tokens=256)
    chunks = chunks.orderBy("sequence_id").collect()

    expected, actual = Counter(), Counter()
    for doc_id, text in rows:
        ids = [*get_token_ids(tokenizer, text), 9]
        expected.update(
            (doc_id, len(ids), *indexed_token) for indexed_token in enumerate(ids)
        )
    for chunk in chunks:
        ids = np.frombuffer(chunk.ids, "<u4").tolist()
        assert len(ids) == chunk.length and chunk.length.bit_count() == 1
        actual.update(
            (chunk.doc_id, chunk.doc_tokens, *indexed_token)
            for indexed_token in enumerate(ids, chunk.start)
        )
    assert actual == expected

    assert [chunk.sequence_id for chunk in chunks] == list(range(len(chunks)))
    assert chunks == sorted(chunks, key=lambda chunk: -chunk.length)
    batches_by_length = defaultdict(list)
    for chunk in chunks:
        batches_by_length[chunk.length].append(chunk.batch)
    for length, batch_ids in batches_by_length.items():
        assert batch_ids == [index * length // 256 for index in range(len(batch_ids))]


def test_writes_buckets_partitioned_by_length(spark, tmp_path):
    chunks = pack_documents(documents(spark, [(1, " a" * 4), (2, None)]))
    write_buckets(chunks, str(tmp_path / "packed"))
    assert {path.name for path in tmp_path.glob("packed/length=*")} == {
        "length=4",
        "length=1",
    }
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "packed")).select(chunks.columns)
    ) == to_multiset(chunks)


def test_lengths_must_be_powers_of_two(spark):
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(documents(spark, []), max_length=1000)


def test_job_reports_checksum_for_each_chunk(spark, small_tables, tokenizer):
    docs = read_table(spark, small_tables).collect()
    tokens_by_doc = {
        doc.doc_id: np.array([*get_token_ids(tokenizer, doc.text), 0], "<u4")
        for doc in docs
    }
    chunks = packed_sequences(spark, small_tables).collect()
    assert sum(chunk.length for chunk in chunks) == sum(
        map(len, tokens_by_doc.values())
    )
    for chunk in chunks:
        token_ids = tokens_by_doc[chunk.doc_id]
        assert (chunk.doc_tokens, chunk.offset) == (len(token_ids), 0)
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.start : chunk.start + chunk.length]
        )
