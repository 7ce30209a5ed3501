"""Substring search as an equi-join, where neither tokens nor texts have to fit in memory.

Tokens contain no whitespace, so a match always lies within a single word of a text. Each distinct
word is exploded into substrings of the lengths found among the tokens, which are then joined to the
tokens. The cost scales with the vocabulary size rather than with texts times tokens.

Substring length is capped so that one malformed name cannot inflate the row count. Longer tokens
are joined on their prefix, then checked in full against each candidate word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    collect_set,
    contains,
    explode,
    least,
    left,
    lit,
    lower,
    sha2,
    substring,
    unhex,
)

from remitweave.functions.text import all_matches
from remitweave.scaling.joins import (
    semi_join,
    estimate_broadcast_bytes,
    fits_broadcast,
    lookup,
    repartition_for_compute,
    tiled_join,
)
from remitweave.scaling.scratch import materialize, stage_with_metrics

_MAX_SUBSTRING_LENGTH = 32


def find_first_text_containing(tokens: DataFrame, texts: DataFrame) -> DataFrame:
    """For each matched `token`, return the lowest `seq` whose lowercased `text` contains it."""
    vocabulary = _words(texts).groupBy("word").agg(F.min("seq").alias("seq"))
    return (
        _match_tokens(vocabulary, tokens)
        .groupBy("token")
        .agg(F.min("seq").alias("seq"))
    )


def find_texts_containing_any(tokens: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the `seq` of each row whose lowercased `text` contains at least one `token`."""
    words = _with_digest(_words(texts))
    matches = _match_tokens(words.select("word", "digest").distinct(), tokens)
    return semi_join(words, matches, "digest").select("seq").distinct()


def _words(texts: DataFrame) -> DataFrame:
    words = array_distinct(all_matches(lower("text"), r"\S+"))
    return texts.select("seq", explode(words).alias("word"))


def _with_digest(words: DataFrame) -> DataFrame:
    """Add a fixed-size `digest` for joining substrings back to their word, however long it is."""
    return words.withColumn("digest", unhex(sha2("word", 256)))


def _match_tokens(vocabulary: DataFrame, tokens: DataFrame) -> DataFrame:
    """Replace `word` with one row for each `token` it contains."""
    capped_length = least(F.length("token"), lit(_MAX_SUBSTRING_LENGTH + 1))
    metrics = collect_set(capped_length), estimate_broadcast_bytes("token")
    tokens, (lengths, size_bytes) = stage_with_metrics(
        tokens.select("token").distinct(), *metrics
    )
    if fits_broadcast(tokens.sparkSession, size_bytes):
        return _match_small_token_set(
            vocabulary,
            tokens,
            {min(length, _MAX_SUBSTRING_LENGTH) for length in lengths},
        )
    short_lengths = sorted(
        length for length in lengths if length <= _MAX_SUBSTRING_LENGTH
    )
    matches = lookup(
        _explode_substrings(vocabulary, short_lengths or [1]),
        tokens,
        "token",
        how="left_semi",
    )
    if len(lengths) > len(short_lengths):
        matches = matches.unionByName(
            _match_long_tokens(vocabulary, tokens).select(matches.columns)
        )
    return matches


def _match_small_token_set(
    vocabulary: DataFrame, tokens: DataFrame, lengths: set[int]
) -> DataFrame:
    """Match by broadcast join. Unshuffled substrings can keep their word to verify long tokens."""
    substrings = _explode_substrings(
        vocabulary.withColumn("whole", col("word")), sorted(lengths) or [1]
    )
    prefixes = broadcast(
        tokens.withColumn("start", substring("token", 1, _MAX_SUBSTRING_LENGTH))
    )
    candidates = substrings.withColumnRenamed("token", "start").join(prefixes, "start")
    return candidates.filter("token = start OR contains(whole, token)").drop(
        "start", "whole"
    )


def _match_long_tokens(vocabulary: DataFrame, tokens: DataFrame) -> DataFrame:
    words = materialize(
        _with_digest(vocabulary.filter(F.length("word") > _MAX_SUBSTRING_LENGTH))
    )
    long_tokens = tokens.filter(F.length("token") > _MAX_SUBSTRING_LENGTH)
    prefixes = long_tokens.withColumn(
        "start", substring("token", 1, _MAX_SUBSTRING_LENGTH)
    )
    substrings = _explode_substrings(
        words.select("word", "digest"), [_MAX_SUBSTRING_LENGTH]
    ).toDF("digest", "start")
    prefix_matches = materialize(semi_join(substrings, prefixes, "start").distinct())
    candidates = lookup(
        tiled_join(prefix_matches, prefixes, ["start"]), words, "digest", how="inner"
    )
    return candidates.filter(contains("word", "token"))


def _explode_substrings(vocabulary: DataFrame, lengths: list[int]) -> DataFrame:
    """Replace `word` with one `token` row for each of its substrings of the given lengths."""
    sliding_windows = all_matches("word", f"(?s)(?=(.{{1,{max(lengths)}}})).", group=1)
    return (
        repartition_for_compute(vocabulary)
        .withColumn("stretch", explode(array_distinct(sliding_windows)))
        .withColumn("length", explode(lit(lengths)))
        .filter(col("length") <= F.length("stretch"))
        .withColumn("token", left("stretch", "length"))
        .drop("word", "stretch", "length")
    )
