"""Quality filtering with base checks and a likelihood ratio of trusted text to the corpus.

Texts are bags of hashed n-grams, as in Xie et al., "Data Selection for Language Models via
Importance Resampling" (2023). One multinomial is fitted to the trusted documents and one to all
documents. A text's score is its mean log-likelihood ratio per n-gram. Text similar to the trusted
set scores near or above zero; text typical only of the rest scores far below. There is no
resampling: every document is compared with the same threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitweave.llm.frames import (
    broadcast_if_small,
    compute_text_metrics,
    sanitize_text,
)
from remitweave.llm.words import (
    WordSpans,
    as_list,
    chunk_texts,
    window_coverage_mask,
    mix64,
    rolling_hashes,
)
from remitweave.scaling.scratch import run_concurrently, stage

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
SYMBOLS = b"#*$%&|<>"

NUM_HASH_BUCKETS = 1 << 18
# A text fails if its average n-gram is about 1.5 times likelier in the corpus than in trusted text.
LOG_RATIO_THRESHOLD = -0.4
# Added to each trusted count, and proportionally to each corpus count, to keep rare n-grams neutral.
SMOOTHING = 4.0

_REPEAT_MARKER = 1
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, log_ratio double"
)


def score_quality(
    docs: DataFrame, trusted: DataFrame, threshold: float = LOG_RATIO_THRESHOLD
) -> DataFrame:
    """Add the base metrics, `log_ratio` and the `kept` flag to every document.

    `trusted` holds high-quality reference texts, from this corpus or elsewhere. Words are split on
    ASCII whitespace. The new columns are:

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (characters in `SYMBOLS`);
    - `n_dup_lines`: non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: words in 8-word windows that occur more than once in the text;
    - `base_failed`: under 20 words, or over 30% of them in repeated windows;
    - `kept`: the base checks pass and `log_ratio` is at least `threshold`.

    A text without words has all-zero metrics and fails. If `trusted` contains no words, every log
    ratio is zero and only the base checks apply.
    """
    return docs.withColumns(_build_quality_columns(docs, trusted, threshold))


def drop_low_quality(
    docs: DataFrame, trusted: DataFrame, threshold: float = LOG_RATIO_THRESHOLD
) -> DataFrame:
    """Return the documents that `score_quality` marks as `kept`, without adding columns."""
    return docs.where(_build_quality_columns(docs, trusted, threshold)["kept"])


def select_trusted_docs(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return documents labelled `quality` 1 and never 0. Null labels and null ids are ignored."""
    trusted_labels = (
        labels.groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .where("quality = 1")
    )
    return docs.join(
        broadcast_if_small(stage(trusted_labels.select("doc_id"))),
        "doc_id",
        "left_semi",
    )


def compute_log_ratios(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Compute each hash bucket's smoothed log probability ratio of `trusted` to `docs`."""
    raw, target = run_concurrently(
        docs.sparkSession, lambda: _count(docs), lambda: _count(trusted)
    )
    if not (raw.any() and target.any()):
        return np.zeros(NUM_HASH_BUCKETS)
    return np.log((target + SMOOTHING) / (raw * (target.sum() / raw.sum()) + SMOOTHING))


def hashed_ngrams(words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and hash bucket of every n-gram.

    Features are unigrams, bigrams and bigrams of word-final bytes, which capture punctuation and
    case even for unseen words. A word that repeats the previous one becomes `_REPEAT_MARKER`.
    """
    hashes = words.hashes()
    bigram_starts = words.window_starts(2)
    suffix_hashes = mix64(~words.data[words.ends - 1].astype(np.uint64))
    repeat_indices = (
        bigram_starts[hashes[bigram_starts] == hashes[bigram_starts + 1]] + 1
    )
    hashes[repeat_indices] = suffix_hashes[repeat_indices] = _REPEAT_MARKER
    ngrams = [
        hashes,
        rolling_hashes(hashes, 2)[bigram_starts],
        rolling_hashes(suffix_hashes, 2)[bigram_starts],
    ]
    doc_indices = np.concatenate(
        [words.owners, np.tile(words.owners[bigram_starts], 2)]
    )
    return doc_indices, np.concatenate(ngrams).view(np.int64) & (NUM_HASH_BUCKETS - 1)


def _count(docs: DataFrame) -> np.ndarray:
    """Count n-grams per hash bucket across all texts. Each task emits at most one row per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(NUM_HASH_BUCKETS, np.int64)
        for batch in batches:
            for texts in chunk_texts(batch[0]):
                np.add.at(counts, hashed_ngrams(WordSpans.between_spaces(texts))[1], 1)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = docs.select(sanitize_text()).mapInArrow(
        count_partition, "bucket long, count long"
    )
    buckets, sums = partial_counts.groupBy("bucket").sum("count").toArrow().columns
    counts = np.zeros(NUM_HASH_BUCKETS)
    counts[buckets.to_numpy()] = sums.to_numpy()
    return counts


def _build_quality_columns(
    docs: DataFrame, trusted: DataFrame, threshold: float
) -> dict[str, Column]:
    log_ratios_bc = docs.sparkSession.sparkContext.broadcast(
        compute_log_ratios(docs, trusted)
    )

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        words = WordSpans.between_spaces(texts)
        base_metrics = _compute_base_metrics(texts, words)
        doc_indices, buckets = hashed_ngrams(words)
        ngram_counts = np.maximum(np.bincount(doc_indices, minlength=len(texts)), 1)
        log_ratio = (
            np.bincount(doc_indices, log_ratios_bc.value[buckets], len(texts))
            / ngram_counts
        )
        keep_mask = ~base_metrics["base_failed"] & (log_ratio >= threshold)
        return base_metrics | {"log_ratio": log_ratio, "kept": keep_mask}

    return compute_text_metrics(score_batch, _METRICS_SCHEMA)


def _compute_base_metrics(texts: pa.Array, words: WordSpans) -> dict[str, np.ndarray]:
    starts = words.window_starts(REPEAT_WINDOW)
    window_hashes = rolling_hashes(words.hashes(), REPEAT_WINDOW)[starts].view(np.int64)
    is_repeated = pd.Index(window_hashes + words.owners[starts]).duplicated(keep=False)
    n_repeat_words = words.totals(
        window_coverage_mask(starts[is_repeated], REPEAT_WINDOW, len(words))
    )
    n_whitespace = np.diff(words.offsets) - words.totals(words.ends - words.starts)
    encoded = as_list(texts.cast(pa.large_binary()))
    too_repetitive = 100 * n_repeat_words > MAX_REPEAT_PERCENT * words.counts
    return {
        "n_words": words.counts,
        "word_chars": pc.utf8_length(texts).to_numpy() - n_whitespace,
        "n_symbols": np.int64(
            [len(text) - len(text.translate(None, SYMBOLS)) for text in encoded]
        ),
        "n_dup_lines": np.int64([_count_duplicate_lines(text) for text in encoded]),
        "n_repeat_words": n_repeat_words,
        "base_failed": (words.counts < MIN_WORDS) | too_repetitive,
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
