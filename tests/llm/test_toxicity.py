"""Tests for the factorization machine: scoring, pairwise interactions and held-out accuracy."""

import math
import random
import tracemalloc
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from remitweave.llm import toxicity
from remitweave.llm.jobs import read_table, toxicity_scores
from remitweave.llm.toxicity import (
    NUM_BUCKETS,
    FactorizationMachine,
    fit_toxicity_model,
    hashed_terms,
    score_toxicity,
)
from tests.llm.corpus import to_multiset, documents, edge_case_rows, generate_text

LABELS_SCHEMA = "doc_id long, toxic int"


def test_score_includes_all_pairwise_interactions():
    rng = np.random.default_rng(6)
    model = FactorizationMachine(
        -0.5, rng.normal(size=NUM_BUCKETS), rng.normal(size=(NUM_BUCKETS, 3))
    )
    texts = pa.array(["Some words, some WORDS and others", ""])
    terms = hashed_terms(texts).features
    linear = sum(model.weights[terms]) / len(terms) ** 0.25
    interactions = sum(
        model.factors[a] @ model.factors[b] for a, b in combinations(terms, 2)
    )
    expected = [
        1 / (1 + math.exp(0.5 - logit))
        for logit in (linear + interactions / len(terms), 0)
    ]
    assert list(model.score(texts)) == pytest.approx(expected, rel=1e-4)


@pytest.mark.parametrize("slice_bytes", [1, 7, 200])
def test_hashed_terms_are_independent_of_slice_size(monkeypatch, slice_bytes):
    texts = pa.array(
        ["", "ÉTÉ 1,250.75\t𠮷𠮷 İi", " ", "x" * 500, "y", generate_text(1, 300), ""]
    )
    expected = hashed_terms(texts).to_arrow()
    monkeypatch.setattr(toxicity, "_SLICE_BYTES", slice_bytes)
    assert hashed_terms(texts).to_arrow() == expected


def test_hashes_entire_30_mb_text_with_bounded_memory():
    chunk = generate_text(2, 500) + " "
    texts = pa.array([chunk * (30_000_000 // len(chunk)) + "finale"])
    tracemalloc.start()
    try:
        terms, (_, peak_bytes) = hashed_terms(texts), tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert terms.to_arrow() == hashed_terms(pa.array([chunk + "finale"])).to_arrow()
    assert peak_bytes < 4 * texts.nbytes


def test_pairwise_interactions_outperform_linear_model(spark):
    # Synthetic groups and insults: each insult is toxic for one group and benign for the other.
    rng, rows = random.Random(7), []
    for doc_id in range(2000):
        group, insult = rng.randrange(2), rng.randrange(2)
        words = [
            ["zorbs", "quils"][group],
            generate_text(doc_id, 6),
            ["damp", "loud"][insult],
        ]
        rows.append((doc_id, " ".join(words), int(group == insult)))
    docs = documents(spark, rows, "doc_id long, text string, toxic int")

    def evaluate_accuracy(factors):
        model = fit_toxicity_model(docs, docs.filter("doc_id < 1600"), factors=factors)
        scored = score_toxicity(docs.filter("doc_id >= 1600"), model, threshold=0.5)
        return scored.filter("predicted = toxic").count() / 400

    assert evaluate_accuracy(factors=0) < 0.65
    assert evaluate_accuracy(factors=4) > 0.95


def test_detects_single_unseen_inflection_after_training_on_insult_pairs(spark):
    # Synthetic insults that share a five-letter prefix with benign words.
    def make_text(seed, *stems):
        inflected = [stem + generate_text(f"{stem}{seed}", 1) for stem in stems]
        return " ".join([generate_text(seed, 40), *inflected])

    rows = [(n, make_text(n, "grmpfx", "blorqz"), 1) for n in range(60)]
    rows += [(n, make_text(n, "grmpfo", "blorqu"), 0) for n in range(60, 400)]
    docs = documents(spark, rows, "doc_id long, text string, toxic int")
    held_out_rows = [
        (n, make_text(n, ["grmpfowy", "grmpfxwy"][n % 2])) for n in range(400, 500)
    ]
    scored = score_toxicity(
        documents(spark, held_out_rows), fit_toxicity_model(docs, docs)
    )
    assert scored.filter("predicted = doc_id % 2").count() >= 95


def test_handles_edge_case_rows_and_labels(spark):
    rows = edge_case_rows() + [
        (n, generate_text(n, 30) + " grmpf" * (n % 4 == 0)) for n in range(200)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(160)]
    labels += [(0, 0), (1, None), (None, 1), (5000, 1), (900, 0), (905, 0), (908, 0)]
    docs = documents(spark, rows).selectExpr("*", "'clash' AS score", "1 AS label")
    scored = score_toxicity(
        docs, fit_toxicity_model(docs, documents(spark, labels, LABELS_SCHEMA))
    )
    assert to_multiset(scored.select("doc_id", "text")) == to_multiset(rows)
    for row in scored.collect():
        assert 0 <= row.score <= 1
        assert row.predicted == (row.score >= 0.3)
        if row.doc_id in range(200):
            assert row.predicted == ("grmpf" in row.text)


def test_scores_default_to_one_half_without_labels(spark):
    docs = documents(spark, [(1, "words"), (2, None)])
    model = fit_toxicity_model(docs, documents(spark, [], LABELS_SCHEMA))
    assert [row.score for row in score_toxicity(docs, model).collect()] == [0.5, 0.5]


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, medium_tables, tmp_path
):
    labels = read_table(spark, medium_tables, "labels")
    scores = toxicity_scores(spark, medium_tables)
    assert all(
        r.held_out == (zlib.crc32(b"%d" % r.doc_id) % 4 == 2) for r in scores.collect()
    )
    held_out_rows = scores.filter("held_out").join(labels, "doc_id").collect()
    toxic_scores, clean_scores = (
        [row.score for row in held_out_rows if row.toxic == label] for label in (1, 0)
    )
    assert np.mean(np.subtract.outer(toxic_scores, clean_scores) > 0) > 0.8
    assert sum(row.predicted == row.toxic for row in held_out_rows) > 0.9 * len(
        held_out_rows
    )

    flip_label_expr = (
        "if(crc32(binary(string(doc_id))) % 4 = 2, 1 - toxic, toxic) AS toxic"
    )
    labels.selectExpr("doc_id", flip_label_expr).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    texts = read_table(spark, medium_tables).select("doc_id", "text").repartition(3)
    texts.write.parquet(str(tmp_path / "documents.parquet"))
    assert to_multiset(toxicity_scores(spark, str(tmp_path))) == to_multiset(scores)
