"""Language identification using error-correcting output codes (Dietterich and Bakiri, 1995).

Each language is assigned a codeword. Each bit splits the languages into two groups and is predicted
by a logistic classifier over hashed byte n-grams. A text is assigned the language whose codeword is
closest to the predicted bits, which tolerates a few bit errors. Decoding is loss-weighted
(Escalera, Pujol and Radeva, 2008): each bit contributes its classifier's loss, weighted by that
classifier's accuracy on the language.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, map_from_arrays, pmod, xxhash64

from remitweave.llm.frames import compute_text_metrics
from remitweave.llm.training import (
    AdaGrad,
    SparseRows,
    collect_examples,
    minibatches,
    sigmoid,
)
from remitweave.llm.words import chunk_texts, to_utf8_buffers

UNDETERMINED = "und"
NGRAM_BYTES = (2, 4)
BUCKET_BITS = 17
MAX_LANGUAGES = 1000
MIN_MARGIN = 0.5

_LETTER_PATTERN = r"\pL"
_BATCH_ROWS = 32
_MIN_TRAINING_STEPS = 300
_CHUNK_BYTES = 1 << 18
_MAX_EXHAUSTIVE_LANGUAGES = 6
_SLICE_BYTES = 2 << 20
_SAMPLING_HASH_RANGE = 1 << 40


@dataclass(frozen=True)
class OutputCodeModel:
    """A fitted output-code model. It uses half a megabyte per bit and has at most 100 bits.

    Attributes:
        codewords: matrix of +1 and -1, with a row per entry in `languages` and a column per bit.
        weights: classifier weights, one column per bit.
        reliability: decoding weight of each bit for each language; each row sums to 1.
    """

    languages: np.ndarray
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the per-language probabilities for each text."""
        chunks = chunk_texts(texts, _CHUNK_BYTES)
        return self.decode(
            np.vstack([_logits(hashed_ngrams(chunk), self.weights) for chunk in chunks])
        )

    def decode(self, logits: np.ndarray) -> np.ndarray:
        """Convert bit logits to probabilities that decrease with each codeword's weighted loss."""
        losses = sum(
            np.logaddexp(0, -sign * logits)
            @ (self.reliability * (self.codewords == sign)).T
            for sign in (1, -1)
        )
        # Two codewords differ in about half their bits, so scaling by 2 gives single-bit odds.
        odds = np.exp(-2 * (losses - losses.min(axis=1, keepdims=True)))
        return odds / odds.sum(axis=1, keepdims=True)


def fit_language_model(
    docs: DataFrame,
    *,
    epochs: int = 2,
    max_examples: int = 8_000,
    max_features: int = 12_000_000,
) -> OutputCodeModel:
    """Train on documents that have a non-null `lang` and at least one letter in `text`.

    Args:
        max_examples: maximum number of training documents, sampled by hash. Each language gets an
            equal quota, so a dominant language does not crowd out the others.
        max_features: maximum total number of n-grams in the sample, at four bytes each.
    """
    labelled = docs.select("doc_id", "text", col("lang").cast("string").alias("label"))
    labelled = labelled.filter(isnotnull("label"))
    label_counts = dict(labelled.groupBy("label").count().take(MAX_LANGUAGES + 1))
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    if label_counts:
        fractions = [
            max_examples / len(label_counts) / count for count in label_counts.values()
        ]
        fraction = map_from_arrays(lit(list(label_counts)), lit(fractions))[
            col("label")
        ]
        sample_key = (
            pmod(xxhash64("doc_id", "text"), lit(_SAMPLING_HASH_RANGE))
            / _SAMPLING_HASH_RANGE
        )
        labelled = labelled.filter(
            (sample_key < fraction) & col("text").rlike(_LETTER_PATTERN)
        )
    return _fit(
        *collect_examples(labelled, hashed_ngrams, max_examples, max_features), epochs
    )


def identify_language(
    docs: DataFrame, model: OutputCodeModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Add the predicted language `lang_pred`, its probability `score`, and an `ambiguous` flag.

    A prediction is ambiguous if it leads the runner-up by less than `min_margin`. Ties go to the
    language that sorts first. Only `text` is used. A text with no letters is labelled `und`, with
    score 0 and the ambiguous flag set, as is every text if the model had no training data.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def predict_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        local_model = OutputCodeModel(**broadcast_model.value)
        predictions = np.full(len(texts), UNDETERMINED, object)
        second_prob, top_prob = np.zeros((2, len(texts)))
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        if has_letter.any() and len(local_model.languages):
            probabilities = local_model.probabilities(texts.filter(has_letter))
            predictions[has_letter] = local_model.languages[
                probabilities.argmax(axis=1)
            ]
            second_prob[has_letter], top_prob[has_letter] = np.sort(
                np.pad(probabilities, [(0, 0), (1, 0)])
            ).T[-2:]
        return {
            "lang_pred": predictions,
            "score": top_prob,
            "ambiguous": top_prob - second_prob < min_margin,
        }

    return docs.withColumns(
        compute_text_metrics(
            predict_batch, "lang_pred string, score double, ambiguous boolean"
        )
    )


def hashed_ngrams(texts: pa.Array) -> SparseRows:
    """Hash each text's byte n-grams, after lowercasing and replacing ASCII non-letters with spaces.

    The intermediate arrays are many times larger than the text, so long texts are hashed in slices.
    """
    space = pa.scalar(" ", texts.type)
    data, offsets = to_utf8_buffers(
        pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, space)
    )
    is_letter = (data >= ord("a")) & (data <= ord("z")) | (data >= 0x80)
    padded = np.where(is_letter, data, np.uint8(ord(" "))).tobytes() + b"   "
    # Each text is padded with two spaces on both sides, so only an n-gram starting at its last
    # byte could include a letter from the next text.
    last_byte_indices = offsets[1:] - 1

    def hash_slice(start: int) -> SparseRows:
        end = min(start + _SLICE_BYTES, len(data))
        four_grams = np.ndarray(end - start, "<u4", padded, start, strides=(1,)).copy()
        text_ends = last_byte_indices[
            (start <= last_byte_indices) & (last_byte_indices < end)
        ]
        four_grams[text_ends - start] = int.from_bytes(b"    ")
        row_indices = np.repeat(
            np.arange(len(texts)), np.diff(offsets.clip(start, end))
        )
        ngrams = np.concatenate(
            [four_grams & np.uint32(256**size - 1) for size in NGRAM_BYTES]
        )
        buckets = ngrams * np.uint32(0x9E3779B1) >> (32 - BUCKET_BITS)
        return SparseRows.distinct(
            np.tile(row_indices, len(NGRAM_BYTES)), buckets, len(texts)
        )

    def merge_slices(*slices: SparseRows) -> SparseRows:
        row_indices = np.concatenate(
            [rows.spread(np.arange(len(texts))) for rows in slices]
        )
        return SparseRows.distinct(
            row_indices, np.concatenate([rows.features for rows in slices]), len(texts)
        )

    return reduce(
        merge_slices, map(hash_slice, range(0, max(len(data), 1), _SLICE_BYTES))
    )


def build_codebook(n_languages: int) -> np.ndarray:
    """Build +1/-1 codewords: exhaustive for a few languages, else the best of 100 random codes."""
    if n_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, (1 << n_languages) // 2)
        return 1 - 2 * (splits >> np.arange(n_languages)[:, None] & 1)
    n_bits = math.ceil(10 * math.log2(n_languages))
    balanced_code = np.tile(np.resize([1.0, -1.0], n_languages)[:, None], n_bits)
    rng = np.random.default_rng(0)
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(100))
    return min(candidates, key=lambda code: np.triu(code @ code.T, 1).max()).astype(int)


def _logits(rows: SparseRows, weights: np.ndarray) -> np.ndarray:
    return rows.sums(weights.take(rows.features, axis=0)) / np.sqrt(rows.sizes)[:, None]


def _fit(rows: SparseRows, labels: np.ndarray, epochs: int) -> OutputCodeModel:
    languages, label_ids, label_counts = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    codewords = build_codebook(len(languages))
    targets = codewords[label_ids] > 0
    sample_weights = len(labels) / (len(label_counts) * label_counts[label_ids])
    optimizer = AdaGrad(
        np.zeros((1 << BUCKET_BITS, codewords.shape[1])), rate=1.0, damping=0.1
    )
    for indices in minibatches(
        len(labels) * (len(label_counts) > 1), _BATCH_ROWS, epochs, _MIN_TRAINING_STEPS
    ):
        batch = rows.take(indices)
        errors = sigmoid(_logits(batch, optimizer.weights)) - targets[indices]
        gradients = errors * (sample_weights[indices] / np.sqrt(batch.sizes))[:, None]
        optimizer.step(batch.features, batch.spread(gradients))

    correct_counts = np.ones(codewords.shape)
    for indices in minibatches(len(labels), _BATCH_ROWS, epochs=1, least_steps=0):
        predicted = _logits(rows.take(indices), optimizer.weights) > 0
        np.add.at(correct_counts, label_ids[indices], predicted == targets[indices])
    reliability = correct_counts / correct_counts.sum(axis=1, keepdims=True)
    return OutputCodeModel(languages, codewords, optimizer.weights, reliability)
