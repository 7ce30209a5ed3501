"""Near-duplicate text detection using trigram MinHash and LSH banding (Broder, 1997).

Two texts become a candidate pair only if their signatures agree on an entire band. Each candidate
is then verified with its exact Jaccard similarity, so there are no false positives. Identical sets
are always found, and the false negative rate peaks at the threshold, where it is `_MISS_RATE`.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    arrow_udf,
    col,
    explode,
    lower,
    size,
    transform,
    xxhash64,
)

from remitweave.functions.logic import let, filter_without_pushdown
from remitweave.functions.text import all_matches
from remitweave.scaling.joins import (
    semi_join,
    lookup,
    repartition_for_compute,
    tiled_join,
)
from remitweave.scaling.scratch import stage

_HASHES_PER_BAND = 8
_MISS_RATE = 0.002


def similar_texts(texts: DataFrame, threshold: float) -> DataFrame:
    """Return pairs `a` < `b` of distinct texts whose trigram `jaccard` is at least `threshold`."""
    if not 0.5 <= threshold < 1:
        raise ValueError(
            f"the threshold must be at least 0.5 and below 1, not {threshold}"
        )
    num_bands = math.ceil(
        math.log(_MISS_RATE) / math.log1p(-(threshold**_HASHES_PER_BAND))
    )
    trigrams = array_distinct(all_matches(lower("text"), "(?s)(?=(...)).", group=1))
    distinct_texts = repartition_for_compute(texts.toDF("text").dropna().distinct())
    trigram_sets = stage(
        distinct_texts.withColumn("grams", trigrams).filter(size("grams") > 0)
    )

    buckets = stage(
        trigram_sets.select(
            "text", explode(_band_keys("grams", num_bands)).alias("bucket")
        )
    )
    collisions = stage(
        semi_join(
            buckets, buckets.groupBy("bucket").count().filter("count > 1"), "bucket"
        )
    )
    candidates = tiled_join(
        collisions.withColumnRenamed("text", "a"),
        collisions.withColumnRenamed("text", "b"),
        ["bucket"],
    )
    pairs = repartition_for_compute(
        candidates.filter("a < b").select("a", "b").distinct()
    )
    for side in ("a", "b"):
        pairs = lookup(pairs, trigram_sets.toDF(side, f"{side}_grams"), side)
    total_size = size("a_grams") + size("b_grams")
    jaccard = let(
        size(array_intersect("a_grams", "b_grams")),
        lambda overlap: overlap / (total_size - overlap),
    )
    scored = pairs.select("a", "b", jaccard.alias("jaccard"))
    return filter_without_pushdown(scored, col("jaccard") >= threshold)


def _band_keys(ngrams_col: str, num_bands: int) -> Column:
    """Return one LSH bucket key per band. Two sets share it if all the band's MinHashes match."""

    def hash_bands(hashed_sets: pa.Array) -> pa.Array:
        hashes = hashed_sets.flatten().to_numpy().view(np.uint64)
        sizes = hashed_sets.value_lengths().to_numpy()
        starts = np.cumsum(sizes) - sizes
        # Multiplying by an odd number permutes the 64-bit hashes. Every task uses the same seed.
        shape = (num_bands, _HASHES_PER_BAND)
        multipliers = (
            np.random.RandomState(0).randint(2**64, size=shape, dtype=np.uint64) | 1
        )
        keys = np.zeros((len(sizes), num_bands), np.uint64)
        for band, band_multipliers in enumerate(multipliers):
            for multiplier in band_multipliers:
                keys[:, band] += np.minimum.reduceat(hashes * multiplier, starts)
        offsets = np.arange(len(sizes) + 1, dtype=np.int32) * num_bands
        return pa.ListArray.from_arrays(offsets, keys.ravel().view(np.int64))

    return arrow_udf(hash_bands, "array<bigint>")(
        transform(ngrams_col, lambda ngram: xxhash64(ngram))
    )
