"""Tests for language identification: error-correcting output codes and held-out accuracy."""

import random
import re
import tracemalloc
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from remitweave.llm import language
from remitweave.llm.jobs import document_languages, read_table
from remitweave.llm.language import (
    OutputCodeModel,
    build_codebook,
    fit_language_model,
    hashed_ngrams,
    identify_language,
)
from remitweave.llm.training import collect_examples
from tests.llm.corpus import to_multiset, documents, edge_case_rows, generate_text

LABELLED_DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"


def generate_language_text(lang, seed, num_words):
    """Generate text in a synthetic language defined by its own set of 12 syllables."""
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstжλ" for vowel in "aeiouя"
    ]
    return generate_text(seed, num_words, random.Random(lang).sample(syllables, 12))


@pytest.mark.parametrize(
    ("languages", "distance"), [(2, 1), (4, 4), (6, 16), (7, 14), (100, 20)]
)
def test_codebook_meets_min_hamming_distance_and_has_no_constant_bits(
    languages, distance
):
    codebook = build_codebook(languages)
    assert min((a != b).sum() for a, b in combinations(codebook, 2)) >= distance
    assert (np.abs(codebook.sum(axis=0)) < languages).all()


def test_decoding_corrects_bit_errors_and_weights_bits_by_reliability():
    codebook = build_codebook(6)
    model = OutputCodeModel(
        np.arange(6), codebook, None, np.full(codebook.shape, 1 / 31)
    )
    noisy = 3.0 * codebook
    noisy[:, :7] *= -1
    assert list(model.decode(noisy).argmax(axis=1)) == list(range(6))

    codebook = np.array([[1, 1, 1], [-1, -1, -1]])
    weighted_model = OutputCodeModel(
        np.arange(2), codebook, None, np.array([[0.8, 0.1, 0.1]] * 2)
    )
    assert weighted_model.decode(np.array([[2.0, -2.0, -2.0]])).argmax() == 0


def test_chunked_ngram_hashing_matches_reference(monkeypatch):
    def expected_buckets(text):
        normalized = re.sub(rb"[^a-z\x80-\xff]", b" ", f"  {text.lower()}  ".encode())
        ngrams = (
            (normalized + b"   ")[start : start + size]
            for start in range(len(normalized))
            for size in language.NGRAM_BYTES
        )
        hashes = (
            int.from_bytes(ngram, "little") * 0x9E3779B1 % 2**32 for ngram in ngrams
        )
        return sorted({hashed >> 32 - language.BUCKET_BITS for hashed in hashes})

    monkeypatch.setattr(language, "_SLICE_BYTES", 7)
    texts = [
        "",
        generate_language_text(1, 1, 200),
        "A, b!",
        "",
        generate_language_text(2, 2, 3),
    ]
    rows = hashed_ngrams(pa.array(texts))
    actual = [rows.take(np.array([i])).features.tolist() for i in range(len(texts))]
    assert actual == list(map(expected_buckets, texts))


def test_tie_selects_first_language_and_is_flagged_ambiguous(spark):
    zero_weights = np.zeros((1 << language.BUCKET_BITS, 1))
    model = OutputCodeModel(
        np.array(["aa", "bb"]), build_codebook(2), zero_weights, np.ones((2, 1))
    )
    assert identify_language(documents(spark, [(1, "ok")]), model).first()[2:] == (
        "aa",
        0.5,
        True,
    )


def test_ngrams_are_independent_of_other_texts_in_batch():
    unbatched = hashed_ngrams(pa.array(["Grüße, world"])).to_arrow()
    assert (
        hashed_ngrams(pa.array(["x", "grüße! WORLD", "yz"])).to_arrow()[1]
        == unbatched[0]
    )


def test_identifies_ten_languages_despite_class_imbalance(spark):
    languages = [f"l{n % 10}" if n < 300 else "l0" for n in range(1500)]
    rows = [
        (n, generate_language_text(lang, n, 25), lang)
        for n, lang in enumerate(languages)
    ]
    docs = documents(spark, rows, LABELLED_DOCUMENTS_SCHEMA)
    model = fit_language_model(docs.filter("doc_id >= 100"), max_examples=200)
    predictions = identify_language(docs.filter("doc_id < 100"), model).collect()
    assert all(row.lang_pred == row.lang and not row.ambiguous for row in predictions)

    ambiguous_rows = [
        (
            1,
            f"{generate_language_text('l1', 1, 200)} {generate_language_text('l2', 2, 200)}",
        ),
        (2, "qqq www"),
    ]
    assert all(
        row.ambiguous
        for row in identify_language(documents(spark, ambiguous_rows), model).collect()
    )


def test_handles_edge_case_rows(spark):
    rows = [(*row, "aa") for row in [*edge_case_rows(), (1, "12 + 3 = 15 …")]]
    rows += [(2, generate_language_text("bb", 2, 40), "bb"), (3, "no language", None)]
    docs = documents(spark, rows, LABELLED_DOCUMENTS_SCHEMA).selectExpr(
        "*", "'clash' AS score", "1 AS label"
    )
    predictions = identify_language(docs, fit_language_model(docs))
    assert to_multiset(predictions.select("doc_id", "text", "lang")) == to_multiset(
        rows
    )
    for row in predictions.collect():
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in ("aa", "bb") and 0.5 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.ambiguous) == ("und", 0, True)


@pytest.mark.parametrize(
    ("lang", "expected"), [("aa", ("aa", 1.0)), (None, ("und", 0.0))]
)
def test_handles_zero_or_one_training_language(spark, lang, expected):
    docs = documents(spark, [(1, "some words", lang)], LABELLED_DOCUMENTS_SCHEMA)
    predictions = identify_language(docs, fit_language_model(docs))
    assert predictions.select("lang_pred", "score").first() == expected


def test_hashes_entire_30_mb_text_in_bounded_memory():
    chunk = generate_language_text("aa", 1, 2000) + " "
    texts = pa.array([chunk * (30_000_000 // len(chunk.encode())) + "quixotic"])
    tracemalloc.start()
    try:
        ngrams, (_, peak) = hashed_ngrams(texts), tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        ngrams.to_arrow()
        == hashed_ngrams(pa.array([chunk * 2 + "quixotic"])).to_arrow()
    )
    assert peak < 10 * texts.nbytes


def test_sample_respects_example_and_feature_limits(spark):
    labelled = documents(
        spark, [(generate_text(n, 50), "aa") for n in range(60)], ["text", "label"]
    )
    rows, labels = collect_examples(
        labelled, hashed_ngrams, max_examples=10, max_features=10**6
    )
    assert len(labels) == len(rows.sizes) == 10
    rows, _ = collect_examples(
        labelled, hashed_ngrams, max_examples=60, max_features=1000
    )
    assert 500 < len(rows.features) <= 1000


def test_job_is_accurate_on_held_out_documents(spark, medium_tables):
    docs = read_table(spark, medium_tables).select("doc_id", "lang")
    rows = document_languages(spark, medium_tables).join(docs, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct)
