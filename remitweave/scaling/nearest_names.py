"""Find each payer's most similar vendors within its group, without generating all pairs.

Large groups use blocking. A payer that matches a vendor name exactly is compared only with names
one edit away, and a misspelled payer only with names containing one of its rarest n-grams. Any
remaining payer searches the group in rounds of increasing size, using its best score so far to set
the pruning threshold for later tiles. Payers in smaller groups are compared with the whole group.

Names are compared in tiles. Within a tile, a cheap upper bound on similarity is computed for all
vendors at once. Vendors are then scored in descending order of that bound until none can reach the
threshold. Pruning never drops a vendor that could qualify.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    length,
    lit,
    log,
    lower,
    overlay,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from remitweave.functions.names import gestalt_ratio
from remitweave.functions.text import all_matches
from remitweave.scaling.joins import (
    cut_into_tiles,
    find_hot_keys,
    lookup,
    repartition_for_compute,
    tiled_join,
)
from remitweave.scaling.scratch import materialize, stage_with_metrics, stage

_WORD_BITS = 64
_SMALL_GROUP_VENDORS = 20
_LARGE_GROUP_VENDORS = 200
_NGRAM_PATTERN = "(?s).{4}"
# The initial probe uses this many n-grams, each found in at most `_RARE_SHARE` of the group.
_PROBE_NGRAMS = 2
_RARE_SHARE = 0.1
_WHOLE_GROUP = 0
_FIRST_ROUND_SIZE = 400
_ROUND_GROWTH_FACTOR = 10.0
_MATCHES_SCHEMA = "array<struct<payer: int, vendor: int, similarity: double>>"


def nearest_names(
    payers: DataFrame, vendors: DataFrame, keys: Sequence[str], margin: float
) -> DataFrame:
    """Join payers to vendors on `keys`, adding the `similarity` of `payer_name` and `vendor`.

    A vendor may be pruned only if it scores more than `margin` below a vendor whose
    `sets_the_bar` flag is true.
    """
    keys, vendors = list(keys), materialize(vendors)
    group_sizes = vendors.groupBy(keys).agg(F.count("*").alias("group_size"))
    large_groups = group_sizes.filter(col("group_size") > _LARGE_GROUP_VENDORS)
    if large_groups.isEmpty():
        return _compare_in_tiles(payers, vendors, keys, margin)

    large_group_vendors = vendors.join(large_groups, keys)
    other_vendors = vendors.join(large_groups, keys, "left_anti")
    queries, vendor_index = _split_large_groups(
        materialize(payers), large_group_vendors, keys, margin
    )
    vendor_index = vendor_index.unionByName(
        other_vendors.withColumn("variant", lit(_WHOLE_GROUP))
    )
    matches = _compare_in_tiles(queries, vendor_index, [*keys, "variant"], margin).drop(
        "variant"
    )
    unblocked = queries.filter(col("variant") == _WHOLE_GROUP).drop("variant")
    fallback_payers, (count,) = stage_with_metrics(
        unblocked.join(large_groups, keys, "left_semi"), F.count("*")
    )
    if count:
        matches = matches.unionByName(
            _search_in_rounds(fallback_payers, large_group_vendors, keys, margin)
        )
    return matches.distinct()


def _search_in_rounds(
    payers: DataFrame, vendors: DataFrame, keys: list[str], margin: float
) -> DataFrame:
    """Return exactly the pairs within `margin` for payers that have no selective blocking key.

    Each round searches a random subset of the group, a fixed multiple of the size of all earlier
    rounds combined. A similarly small number of vendors therefore reaches the current threshold in
    each round, so the number of names scored grows with the number of rounds rather than tiles.
    """
    payer_keys = [*keys, "payer_name"]
    position = pmod(xxhash64("vendor"), "group_size") + 0.5
    vendor_round = ceil(
        log(_ROUND_GROWTH_FACTOR, greatest(position / _FIRST_ROUND_SIZE, lit(1)))
    )
    vendors, (last_round,) = stage_with_metrics(
        vendors.withColumn("wave", vendor_round).drop("group_size"), F.max("wave")
    )

    queries = stage(payers.select(payer_keys).distinct().withColumn("bar", lit(0.0)))
    results = []
    for round_number in range(last_round + 1):
        round_vendors = vendors.filter(col("wave") == round_number).drop("wave")
        matches = stage(_compare_in_tiles(queries, round_vendors, keys, margin))
        thresholds = matches.filter("sets_the_bar").select(
            *payer_keys, col("similarity") - margin
        )
        queries = stage(
            queries.union(thresholds).groupBy(payer_keys).agg(F.max("bar").alias("bar"))
        )
        results.append(matches)
    best_matches = (
        reduce(DataFrame.union, results)
        .join(queries, payer_keys)
        .filter("similarity >= bar")
    )
    return tiled_join(payers, stage(best_matches.drop("bar")), payer_keys)


def _split_large_groups(
    payers: DataFrame, large_group_vendors: DataFrame, keys: list[str], margin: float
) -> tuple[DataFrame, DataFrame]:
    """Add the blocking key `variant` to payers and vendors without losing any qualifying pair.

    Payers with no selective blocking key are assigned `_WHOLE_GROUP`.
    """
    name = col("name")
    whole_group = lit(_WHOLE_GROUP).cast("long")
    vendors = large_group_vendors.drop("group_size")
    positions = sequence(lit(1), length(name) + 1)
    deletion_keys = transform(
        positions, lambda pos: xxhash64(overlay(name, lit(""), pos, 1))
    )
    large_group_vendors = large_group_vendors.withColumn("name", lower("vendor"))
    name_counts = (
        large_group_vendors.filter("sets_the_bar").groupBy(*keys, "name").count()
    )
    # An exact match scores 1. A name two edits away scores at most n / (n + 1), for n characters.
    use_deletion_keys = isnotnull("count") & (1 / (length(name) + 1) > margin)
    queries = payers.withColumn("name", lower("payer_name"))
    queries = queries.join(name_counts, [*keys, "name"], "left")

    ngrams = array_distinct(
        _hash_ngrams_with_keys(
            all_matches(name, f"(?s)(?=({_NGRAM_PATTERN})).", group=1), keys
        )
    )
    ngram_index = large_group_vendors.select(
        *vendors.columns, "group_size", explode(ngrams).alias("variant")
    )
    blocking_ngrams = _select_blocking_ngrams(
        queries.filter(~use_deletion_keys), materialize(ngram_index), keys, margin
    )
    queries = queries.join(blocking_ngrams, [*keys, "payer_name"], "left")
    blocking_keys = coalesce(
        when(use_deletion_keys, deletion_keys), "telling", array(whole_group)
    )
    vendor_index = large_group_vendors.select(
        *vendors.columns, explode(concat(deletion_keys, ngrams)).alias("variant")
    )
    queries = queries.select(*payers.columns, explode(blocking_keys).alias("variant"))
    return materialize(queries), vendor_index


def _select_blocking_ngrams(
    payers: DataFrame, ngram_index: DataFrame, keys: list[str], margin: float
) -> DataFrame:
    """Select n-grams (`telling`) per payer name so every qualifying vendor contains at least one.

    An initial probe on the rarest n-grams sets the score threshold `bar`. To reach it against a
    name of n characters, at most 2n (1 - bar) / bar characters may be inserted or deleted. Each edit
    breaks at most one of the payer's non-overlapping n-grams, so one more n-gram than that is
    enough. Names with too few n-grams are omitted.
    """
    payer_keys = [*keys, "payer_name"]
    ranked = materialize(
        _rank_ngrams_by_rarity(payers.select(payer_keys).distinct(), ngram_index, keys)
    )
    rare_ngrams = F.filter(
        "grams", lambda ngram: (ngram["share"] > 0) & (ngram["share"] <= _RARE_SHARE)
    )
    probe_key = explode(F.slice(rare_ngrams["variant"], 1, _PROBE_NGRAMS)).alias(
        "variant"
    )
    probe_matches = _compare_in_tiles(
        ranked.select(*payer_keys, probe_key),
        ngram_index.filter("sets_the_bar"),
        [*keys, "variant"],
        margin=0,
    )
    thresholds = probe_matches.groupBy(payer_keys).agg(
        (F.max("similarity") - margin).alias("bar")
    )
    # The epsilon stops rounding error from dropping a vendor that is exactly at the threshold.
    max_edits = expr("2 * length(lower(payer_name)) * (1 - bar) / bar + 1e-9").cast(
        "int"
    )
    selected = F.slice("grams", 1, max_edits + 1)
    total_share = aggregate(selected["share"], lit(0.0), lambda acc, x: acc + x)
    return (
        ranked.join(thresholds.filter("bar > 0.5"), payer_keys)
        .filter((max_edits < size("grams")) & (total_share < 1))
        .select(*payer_keys, array_distinct(selected["variant"]).alias("telling"))
    )


def _rank_ngrams_by_rarity(
    names: DataFrame, ngram_index: DataFrame, keys: list[str]
) -> DataFrame:
    """Split payer names into `grams`, sorted by the `share` of group vendors containing each."""
    frequencies = ngram_index.groupBy("variant").agg(
        F.sum(1 / col("group_size")).alias("share")
    )
    ngrams = _hash_ngrams_with_keys(
        all_matches(lower("payer_name"), _NGRAM_PATTERN), keys
    )
    exploded = materialize(names.withColumn("variant", explode(ngrams)))
    hot_keys = find_hot_keys(exploded, "variant")
    joined = lookup(
        exploded, frequencies, "variant", spread_by="payer_name", hot_keys=hot_keys
    )
    ngram = struct(zeroifnull("share").alias("share"), "variant")
    return joined.groupBy(names.columns).agg(
        sort_array(collect_list(ngram)).alias("grams")
    )


def _hash_ngrams_with_keys(ngrams: Column, keys: list[str]) -> Column:
    return transform(ngrams, lambda ngram: xxhash64(*keys, ngram))


def _compare_in_tiles(
    payers: DataFrame, vendors: DataFrame, keys: list[str], margin: float
) -> DataFrame:
    """Return the pairs that reach their tile's score threshold and the payer's `bar`, if any."""
    payers = payers if "bar" in payers.columns else payers.withColumn("bar", lit(0.0))
    payers, vendors, tile_keys = cut_into_tiles(payers, vendors, keys)

    def collect_by_tile(rows: DataFrame, name: str) -> DataFrame:
        row = struct(*(column for column in rows.columns if column not in tile_keys))
        return (
            repartition_for_compute(rows, *tile_keys)
            .groupBy(tile_keys)
            .agg(collect_list(row).alias(name))
        )

    def search_tiles(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            [
                _contenders(*(arg.as_py() for arg in tile), margin)
                for tile in zip(*arrays)
            ]
        )

    def resolve_indices(match: Column) -> Column:
        payer = col("payers")[match["payer"]]
        vendor = col("vendors")[match["vendor"]]
        return match.withField("payer", payer).withField("vendor", vendor)

    matches = arrow_udf(search_tiles, _MATCHES_SCHEMA)(
        "payers.payer_name", "payers.bar", "vendors.vendor", "vendors.sets_the_bar"
    )
    return (
        collect_by_tile(payers, "payers")
        .join(collect_by_tile(vendors, "vendors").hint("merge"), tile_keys)
        .select(*keys, inline(transform(matches, resolve_indices)))
        .select(*keys, "payer.*", "vendor.*", "similarity")
        .drop("bar")
    )


def _contenders(
    payers: list[str],
    bars: list[float],
    vendors: list[str],
    sets_the_bar: list[bool],
    margin: float,
) -> list[dict]:
    vendors = [vendor.lower() for vendor in vendors]
    bounds = SimilarityBounds(vendors) if len(vendors) > _SMALL_GROUP_VENDORS else None

    def find_matches(payer: str, threshold: float) -> list[tuple[int, float]]:
        upper_bounds = bounds.against(payer) if bounds else np.ones(len(vendors))
        scores = []
        for vendor_idx in np.argsort(-upper_bounds).tolist():
            if upper_bounds[vendor_idx] < threshold:
                break
            scores.append(
                (vendor_idx, score := gestalt_ratio(vendors[vendor_idx], payer))
            )
            if sets_the_bar[vendor_idx]:
                threshold = max(threshold, score - margin)
        return [
            (vendor_idx, score) for vendor_idx, score in scores if score >= threshold
        ]

    matches = {
        payer: find_matches(payer.lower(), threshold)
        for payer, threshold in set(zip(payers, bars))
    }
    return [
        {"payer": payer_idx, "vendor": vendor_idx, "similarity": score}
        for payer_idx, payer in enumerate(payers)
        for vendor_idx, score in matches[payer]
    ]


class SimilarityBounds:
    """Upper bounds on the similarity between a query name and each name in a list.

    Matching blocks form a common subsequence, and the length of the longest common subsequence
    (LCS) can be computed in a few bit operations per character (Crochemore et al., 2001).
    Characters beyond one machine word are all counted as matches.
    """

    def __init__(self, names: list[str]):
        self._lengths = np.array([len(name) for name in names])
        self._letters = np.full((min(self._lengths.max(), _WORD_BITS), len(names)), 256)
        for i, name in enumerate(names):
            codes = _letter_codes(name)
            self._letters[: len(codes), i] = codes

    def against(self, name: str) -> np.ndarray:
        """Return an upper bound on the similarity of `name` to each listed name."""
        char_masks = np.zeros(257, np.uint64)
        for pos, code in enumerate(_letter_codes(name)):
            char_masks[code] |= np.uint64(1 << pos)
        unmatched = ~np.zeros(len(self._lengths), np.uint64)
        for masks in char_masks[self._letters]:
            matching = unmatched & masks
            unmatched = (unmatched + matching) | (unmatched - matching)
        overflow = np.maximum(self._lengths - _WORD_BITS, 0) + max(
            len(name) - _WORD_BITS, 0
        )
        return (
            2.0
            * (np.bitwise_count(~unmatched) + overflow)
            / (self._lengths + len(name))
        )


def _letter_codes(name: str) -> list[int]:
    return [ord(char) % 256 for char in name[:_WORD_BITS]]
