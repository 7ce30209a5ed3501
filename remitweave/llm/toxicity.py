"""Toxicity scoring with a factorization machine (Rendle, 2010) over hashed terms.

Each term has a linear weight and a latent vector, and every pair of terms in a text contributes
the dot product of their vectors. This captures interactions that a linear model cannot express,
such as an insult and a group name that are toxic together but harmless individually. The pairwise
sum is computed in time linear in the number of terms.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, xxhash64

from remitweave.llm.frames import compute_text_metrics
from remitweave.llm.training import (
    AdaGrad,
    SparseRows,
    collect_examples,
    minibatches,
    sigmoid,
)
from remitweave.llm.words import WordSpans, split_at_offsets, to_utf8_buffers

NUM_BUCKETS = 1 << 20
# Word prefixes of these lengths are also features, so inflected forms share parameters.
STEM_BYTES = (4, 5, 6, 7)
THRESHOLD = 0.3

_SLICE_BYTES = 2 << 20
_SPACE = re.compile(rb"\s")
_BATCH_ROWS = 64
_MIN_STEPS = 400
# The term-label G statistic and document frequency at which the regularization scales reach 0.5.
_EVIDENCE_HALF_SATURATION = 50
_SUPPORT_HALF_SATURATION = 20


@dataclass(frozen=True)
class FactorizationMachine:
    """A fitted model with one weight and one latent vector per hash bucket (20 MB by default)."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        rows = hashed_terms(texts)
        linear_scale, pairwise_scale = _length_scales(rows)
        weights = self.weights[rows.features] * linear_scale
        factors = self.factors.take(rows.features, axis=0) * pairwise_scale[:, None]
        return sigmoid(self.bias + _logits(rows, weights, factors).astype(np.float64))


def fit_toxicity_model(
    docs_df: DataFrame,
    labels: DataFrame,
    *,
    factors: int = 4,
    epochs: int = 3,
    dropout: float = 0.3,
    max_examples: int = 30_000,
    max_features: int = 12_000_000,
) -> FactorizationMachine:
    """Train a model on the documents whose `toxic` value in `labels` is 0 or 1.

    Args:
        factors: latent vector dimension; 0 reduces the model to logistic regression.
        dropout: fraction of an example's terms dropped at each step. This makes the model learn
            every insult in a text rather than just one that is enough to predict its label.
        max_examples: maximum number of labeled documents to train on, sampled by hash.
        max_features: maximum total number of terms in the sample, at four bytes each.

    Null labels, null ids and ids with no matching document are ignored. Documents with conflicting
    labels are treated as toxic. With no training examples, every text scores 0.5.
    """
    if not 0 <= dropout < 1:
        raise ValueError(f"dropout must be at least 0 and below 1, not {dropout}")
    valid_labels_df = labels.filter(col("toxic").isin(0, 1) & isnotnull("doc_id"))
    valid_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("label")
    )
    sampled_labels_df = broadcast(
        valid_labels_df.orderBy(xxhash64("doc_id")).limit(max_examples)
    )
    labeled_df = docs_df.select("doc_id", "text").join(sampled_labels_df, "doc_id")
    rows, targets = collect_examples(
        labeled_df, hashed_terms, max_examples, max_features
    )
    return _fit(rows, targets, factors, epochs, dropout)


def score_toxicity(
    docs_df: DataFrame, model: FactorizationMachine, threshold: float = THRESHOLD
) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 if the score is at least `threshold`, else 0).

    Scores depend only on the text. A text with no words gets the model's base rate.
    """
    broadcast_params = docs_df.sparkSession.sparkContext.broadcast(vars(model))

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        return {"score": FactorizationMachine(**broadcast_params.value).score(texts)}

    score = compute_text_metrics(score_batch, "score double")["score"]
    return docs_df.withColumns(
        {"score": score, "predicted": (score >= threshold).cast("int")}
    )


def hashed_terms(texts: pa.Array) -> SparseRows:
    """Return the hash buckets of each text's lowercased words and word prefixes.

    Intermediate arrays are many times larger than the input, so long texts are hashed in slices.
    """
    return reduce(SparseRows.united, map(_extract_hashed_terms, _slices(texts)))


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield slices split at whitespace. Each keeps all rows; those outside its range are empty."""
    (data, offsets), start = to_utf8_buffers(texts), 0
    while True:
        space_match = _SPACE.search(data, start + _SLICE_BYTES)
        end = space_match.start() if space_match else len(data)
        yield split_at_offsets(data[start:end], offsets[:-1].clip(start, end) - start)
        if not space_match:
            return
        start = end


def _extract_hashed_terms(texts: pa.Array) -> SparseRows:
    words = WordSpans.without_punctuation(pc.utf8_lower(texts))
    row_indices = [words.owners]
    hashes = [words.hashes()]
    for prefix_length in STEM_BYTES:
        is_longer = words.ends - words.starts > prefix_length
        row_indices.append(words.owners[is_longer])
        hashes.append(words.hashes(prefix_length)[is_longer])
    return SparseRows.distinct(
        np.concatenate(row_indices),
        np.concatenate(hashes) & (NUM_BUCKETS - 1),
        len(texts),
    )


def _length_scales(rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
    """Return the linear and pairwise length normalization scales for each term.

    The pairwise scale decays faster because the pair count grows faster than the term count.
    """
    pairwise_scale = 1 / np.sqrt(np.maximum(rows.sizes, 1), dtype=np.float32)
    return rows.spread(np.sqrt(pairwise_scale)), rows.spread(pairwise_scale)


def _logits(rows: SparseRows, weights: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Sum the linear weights and pairwise latent vector dot products for each row."""
    squared_norms = np.einsum("ij,ij->i", factors, factors)
    return (
        rows.sums(weights - squared_norms / 2)
        + np.square(rows.sums(factors)).sum(axis=1) / 2
    )


def _fit(
    rows: SparseRows, targets: np.ndarray, num_factors: int, epochs: int, dropout: float
) -> FactorizationMachine:
    """Fit the model by minimizing logistic loss with AdaGrad."""
    weight_scales, factor_scales = _regularization_scales(rows, targets)
    prior_odds = (targets.sum() + 1) / (len(targets) - targets.sum() + 1)
    rng = np.random.default_rng(0)
    initial_factors = rng.standard_normal((NUM_BUCKETS, num_factors), np.float32) / 10
    bias = AdaGrad(np.log([[prior_odds]]), rate=1.0, damping=0.3)
    weights = AdaGrad(np.zeros((NUM_BUCKETS, 1)), rate=8.0, damping=0.3)
    factors = AdaGrad(initial_factors, rate=0.3, damping=0.3)

    for batch_indices in minibatches(len(targets), _BATCH_ROWS, epochs, _MIN_STEPS):
        batch = _apply_dropout(rows.take(batch_indices), weight_scales, dropout, rng)
        terms, (linear_scale, pairwise_scale) = batch.features, _length_scales(batch)
        linear_scale = linear_scale * weight_scales[terms]
        pairwise_scale = (pairwise_scale * factor_scales[terms])[:, None]
        vectors = factors.weights[terms] * pairwise_scale
        logits = bias.weights[0] + _logits(
            batch, weights.weights[terms, 0] * linear_scale, vectors
        )
        errors = (sigmoid(logits) - targets[batch_indices])[:, None]
        bias.step(np.zeros_like(batch_indices), errors)
        weights.step(terms, batch.spread(errors) * linear_scale[:, None])
        if num_factors:
            other_vector_sums = batch.spread(batch.sums(vectors)) - vectors
            factors.step(
                terms, batch.spread(errors) * pairwise_scale * other_vector_sums
            )

    return FactorizationMachine(
        bias.weights.item(),
        weights.weights[:, 0] * weight_scales,
        factors.weights * factor_scales[:, None],
    )


def _apply_dropout(
    rows: SparseRows,
    weight_scales: np.ndarray,
    dropout: float,
    rng: np.random.Generator,
) -> SparseRows:
    """Randomly drop a fraction of each row's terms.

    Rows that would lose all of their most informative terms are left unchanged. Otherwise the
    label would be attributed to the remaining benign terms.
    """
    keep_mask = rng.random(len(rows.features), np.float32) >= dropout
    importance = weight_scales[rows.features]
    max_importance = np.maximum.reduceat(np.append(importance, 0), rows.bounds[:-1])
    informative_mask = keep_mask & (2 * importance >= rows.spread(max_importance))
    return rows.only(
        keep_mask | rows.spread(rows.sums(informative_mask.astype(np.int32)) == 0)
    )


def _regularization_scales(
    rows: SparseRows, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return scales from 0 to 1 for each bucket's weight and factors, to reduce overfitting.

    The weight scale increases with the term's association with the label (G statistic). The factor
    scale depends only on frequency, since a term with no signal alone can matter in interactions.
    """
    counts = np.zeros((2, NUM_BUCKETS))
    for batch_indices in minibatches(
        len(targets), _BATCH_ROWS, epochs=1, least_steps=0
    ):
        batch = rows.take(batch_indices)
        np.add.at(counts, (batch.spread(targets[batch_indices]), batch.features), 1.0)
    doc_freq = counts.sum(axis=0)
    expected = np.outer(counts.sum(axis=1), doc_freq) / max(doc_freq.sum(), 1)
    log_ratio = np.log(
        np.divide(counts, expected, out=np.ones_like(counts), where=counts > 0)
    )
    g_stat = 2 * (counts * log_ratio).sum(axis=0) * (doc_freq > 1)
    return np.float32(g_stat / (g_stat + _EVIDENCE_HALF_SATURATION)), np.float32(
        doc_freq / (doc_freq + _SUPPORT_HALF_SATURATION)
    )
