"""Fuzzy join of words to their misspellings, using blocking to avoid an all-pairs comparison.

Two words score above 0.8 only if they have a common subsequence longer than two fifths of their
combined length. This limits how many characters can fall outside the subsequence, so its prefix
must occur near the start of both words. Every possible prefix is used as a blocking key, so no pair
is missed at any word length. The more characters may be skipped, the shorter the prefix, which
keeps the number of keys bounded.
"""

import math
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode, levenshtein

from remitweave.functions.names import name_similarity
from remitweave.scaling.joins import repartition_for_compute, tiled_join
from remitweave.scaling.scratch import run_concurrently, materialize

THRESHOLD = 0.8

_MAX_KEY_LETTERS = 10
_MAX_COMBINATIONS = 250


def similar_words(tokens: DataFrame, words: DataFrame) -> DataFrame:
    """Return the distinct (`token`, `word`) pairs whose name `similarity` is above 0.8."""
    join_inputs = run_concurrently(
        tokens.sparkSession,
        lambda: _explode_blocking_keys(tokens, "token"),
        lambda: _explode_blocking_keys(words, "word"),
    )
    # Each character outside the common subsequence costs at most one edit, so an edit distance
    # filter removes most false candidates before they reach the Python UDF.
    token_length = F.length("token")
    word_length = F.length("word")
    edit_limit = (token_length + word_length) / 5
    is_close = (F.abs(token_length - word_length) < edit_limit) & (
        levenshtein("token", "word") < edit_limit
    )
    candidates = (
        tiled_join(*join_inputs, ["key"]).select("token", "word").filter(is_close)
    )
    similarity = name_similarity(col("token"), col("word"))
    scored = materialize(candidates.distinct().withColumn("similarity", similarity))
    return scored.filter(col("similarity") > THRESHOLD)


def _explode_blocking_keys(rows: DataFrame, column: str) -> DataFrame:
    """Return one row per blocking key for each distinct non-null value of `column`."""

    @arrow_udf("array<bigint>")
    def build_keys(texts: pa.Array) -> pa.Array:
        return _subsequence_keys(texts.to_pylist(), is_token=column == "token")

    texts = repartition_for_compute(rows.select(column).dropna().distinct())
    return materialize(texts.withColumn("key", build_keys(column))).withColumn(
        "key", explode("key")
    )


def _subsequence_keys(texts: list[str], is_token: bool) -> pa.Array:
    """Hash each text's possible subsequence prefixes together with their match requirements."""
    multipliers = np.random.RandomState(0).randint(
        2**63, size=_MAX_KEY_LETTERS, dtype=np.int64
    )
    keys_by_text = {}
    for length, group in groupby(sorted(texts, key=len), key=len):
        group = list(group)
        code_points = np.array([list(map(ord, text)) for text in group], np.int64)
        hashes = [np.zeros((len(group), 0), np.int64)]
        for token_length, min_common in _match_requirements(length, is_token):
            size = _key_length(token_length, min_common)
            indices = np.array(
                list(combinations(range(length - min_common + size), size)), np.int64
            )
            hashed = np.full(
                (len(group), len(indices)), token_length << 32 | min_common
            )
            for positions, multiplier in zip(indices.T, multipliers):
                hashed += code_points[:, positions] * multiplier
            hashes.append(hashed)
        keys_by_text.update(zip(group, map(np.unique, np.hstack(hashes))))
    return pa.array([keys_by_text[text] for text in texts], pa.list_(pa.int64()))


def _match_requirements(length: int, is_token: bool) -> set[tuple[int, int]]:
    """Return (token length, minimum common subsequence length) for each feasible match length."""
    return {
        (length if is_token else other_length, min_common)
        for other_length in range(1, 2 * length)
        if (min_common := (length + other_length) * 2 // 5 + 1)
        <= min(length, other_length)
    }


def _key_length(token_length: int, min_common: int) -> int:
    """Return the number of characters in a blocking key, which is equal for both sides of a pair."""
    max_word_length = (5 * min_common - 1) // 2 - token_length
    max_skips = max(token_length, max_word_length) - min_common
    sizes = range(min(min_common, _MAX_KEY_LETTERS) + 1)
    return max(
        size for size in sizes if math.comb(max_skips + size, size) <= _MAX_COMBINATIONS
    )
