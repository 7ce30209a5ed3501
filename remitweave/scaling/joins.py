"""Equi-joins for skewed or frequently null join keys."""

from __future__ import annotations

import math
import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from remitweave.scaling.scratch import materialize, stage_with_metrics

TILE_ROWS = 500
HOT_KEY_ROWS = 10_000
MOST_BROADCAST_BYTES = 32 << 20

_SAMPLED_PER_HOT_KEY = 100
_MAX_HOT_KEYS = 100
_SALTS_PER_TASK = 16
_MAX_BROADCAST_KEYS = 50_000
_ROW_BYTES = 64


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    *,
    spread_by: str | Column | None = None,
    hot_keys: Mapping[str, int] | None = None,
    how: str = "left",
) -> DataFrame:
    """Join rows to a lookup table with at most one row per key. Neither side has to be small.

    The join uses both the key and an optionally salted hash of it:

    - Rows whose key is null or in `hot_keys` are salted by their `spread_by` column, and the
      lookup row for a hot key is replicated once per salt.
    - The lookup table is shuffled even if it was just grouped by the key. Adaptive query execution
      (AQE) needs that shuffle to split skewed partitions for keys not listed in `hot_keys`.
    - Sorting compares hashes rather than IDs with a long common prefix.

    Spark still broadcasts the lookup table if it is small enough.
    """
    row_hash = table_hash = xxhash64(key)
    if hot_keys:
        salt_counts = map_from_arrays(lit(list(hot_keys)), lit(list(hot_keys.values())))
        key_str = col(key).cast("string")
        num_salts = when(key_str.isin(*hot_keys), salt_counts[key_str]).otherwise(1)
        table = table.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
        table_hash = xxhash64(key, "_salt")
        row_hash = xxhash64(key, pmod(F.hash(spread_by), num_salts))
    if spread_by is not None:
        row_hash = when(isnull(key), xxhash64(spread_by)).otherwise(row_hash)
    rows = rows.withColumn("_slot", row_hash)
    table = table.withColumn("_slot", table_hash)
    return rows.join(table, ["_slot", key], how).drop("_slot", "_salt")


def estimate_broadcast_bytes(*texts: str, where: Column | None = None) -> Column:
    """Return an aggregate expression estimating the broadcast size of these string columns.

    File size is not an upper bound, because files store repeated strings only once.
    """
    size = _ROW_BYTES + sum(
        zeroifnull(octet_length(text)).cast("long") for text in texts
    )
    return zeroifnull(F.sum(size if where is None else when(where, size)))


def fits_broadcast(spark: SparkSession, size: int) -> bool:
    """Return whether `size` bytes fit the broadcast limit and auto-broadcast is enabled."""
    is_disabled = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")
    return size <= MOST_BROADCAST_BYTES and not is_disabled


def find_hot_keys(
    rows: DataFrame,
    key: str,
    threshold: int = HOT_KEY_ROWS,
    most_rows: float = math.inf,
) -> dict[str, int]:
    """Map the most frequent keys with over `threshold` rows, as strings, to their salt counts.

    Frequencies are estimated from a sample, and a fixed number of salts is allocated in proportion.
    The result only affects the performance of `lookup`: a missed key is still joined in full.
    `most_rows` is a known upper bound on rows per key; no job runs unless it exceeds `threshold`.
    """
    if most_rows <= threshold:
        return {}
    sample = rows.select(key).sample(_SAMPLED_PER_HOT_KEY / threshold, seed=0).dropna()
    counts = sample.groupBy(col(key).cast("string")).count()
    frequent = counts.filter(col("count") > _SAMPLED_PER_HOT_KEY)
    hot_counts = dict(frequent.orderBy(desc("count")).take(_MAX_HOT_KEYS))
    num_salts = _SALTS_PER_TASK * _shuffle_partitions(rows)
    total = sum(hot_counts.values())
    return {
        value: math.ceil(num_salts * count / total)
        for value, count in hot_counts.items()
    }


def stage_with_hot_keys(rows: DataFrame, key: str) -> tuple[DataFrame, dict[str, int]]:
    """Stage rows and find their hot keys. A count from the write lets small inputs skip sampling."""
    staged, (count,) = stage_with_metrics(rows, F.count(key))
    return staged, find_hot_keys(staged, key, most_rows=count)


def semi_join(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key occurs at least once in `other`."""
    non_null_rows = rows.filter(isnotnull(key))
    return lookup(non_null_rows, other.select(key).distinct(), key, how="left_semi")


def anti_join(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key does not occur in `other`."""
    return lookup(rows, other.select(key).distinct(), key, how="left_anti")


def semi_join_any(
    rows: DataFrame, filters: Mapping[str, DataFrame], *, spread_by: str
) -> DataFrame:
    """Return the rows that match `filters` on at least one column.

    `filters` maps each column name to a single-column DataFrame of values to match.
    """
    flagged = rows
    flag_cols = [f"_has_{column}" for column in filters]
    for flag_col, (column, values) in zip(flag_cols, filters.items()):
        table = values.toDF(column).distinct().withColumn(flag_col, lit(True))
        flagged = lookup(flagged, table, column, spread_by=spread_by)
    return flagged.filter(coalesce(*flag_cols)).select(rows.columns)


def repartition_for_compute(rows: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition rows across all shuffle partitions before a compute-heavy step.

    AQE sizes partitions by bytes, so it would otherwise coalesce a small input into one task.
    """
    return rows.repartition(_shuffle_partitions(rows), *keys)


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    keep_unmatched_left: bool = False,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Run a many-to-many equi-join that splits the output of each hot key across tasks."""
    tiled_left, tiled_right, tile_keys = cut_into_tiles(left, right, keys, tile_rows)
    how = "left" if keep_unmatched_left else "inner"
    # Force a sort-merge join: Spark underestimates exploded row sizes and might broadcast them.
    pairs = repartition_for_compute(tiled_left, *tile_keys).join(
        tiled_right.hint("merge"), tile_keys, how
    )
    if keep_unmatched_left:
        pairs = pairs.unionByName(
            left.filter(~_all_not_null(keys)), allowMissingColumns=True
        )
    return pairs.drop("_down", "_across")


def cut_into_tiles(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Drop null keys, assign rows to tiles, and return both sides with the tile-level join keys.

    The pairs for a key form a matrix of left rows by right rows. Large matrices are split into
    tiles of about `tile_rows` per side, and each row is replicated to every tile it belongs to.
    Both inputs are read twice, so materialize them first if they are expensive to compute.
    """
    keys, left, right = (
        list(keys),
        left.filter(_all_not_null(keys)),
        right.filter(_all_not_null(keys)),
    )
    tile_counts = materialize(_tile_counts(left, right, keys, tile_rows))
    num_tiled_keys = tile_counts.count()
    if num_tiled_keys == 0:
        return left, right, keys
    if num_tiled_keys <= _MAX_BROADCAST_KEYS:
        tile_counts = broadcast(tile_counts)
    return (
        _assign_tiles(left, tile_counts, keys, own_axis="_down", other_axis="_across"),
        _assign_tiles(right, tile_counts, keys, own_axis="_across", other_axis="_down"),
        [*keys, "_down", "_across"],
    )


def _all_not_null(keys: Sequence[str]) -> Column:
    return reduce(operator.and_, map(isnotnull, keys))


def _tile_counts(
    left: DataFrame, right: DataFrame, keys: list[str], tile_rows: int
) -> DataFrame:
    """Return the number of tiles along each axis for keys that need more than one tile."""
    combined = left.select(*keys, lit(True).alias("_left")).unionByName(
        right.select(*keys, lit(False).alias("_left"))
    )
    return (
        combined.groupBy(keys)
        .agg(
            ceil(count_if("_left") / tile_rows).alias("_down_tiles"),
            ceil(count_if(~col("_left")) / tile_rows).alias("_across_tiles"),
        )
        .filter(greatest("_down_tiles", "_across_tiles") > 1)
    )


def _assign_tiles(
    rows: DataFrame,
    tile_counts: DataFrame,
    keys: list[str],
    own_axis: str,
    other_axis: str,
) -> DataFrame:
    """Hash each row to one tile index on `own_axis` and replicate it along `other_axis`."""
    num_own_tiles = greatest(f"{own_axis}_tiles", lit(1))
    num_other_tiles = greatest(f"{other_axis}_tiles", lit(1))
    return rows.join(tile_counts, keys, "left").select(
        *rows.columns,
        pmod(xxhash64(*rows.columns), num_own_tiles).alias(own_axis),
        explode(sequence(lit(0), num_other_tiles - 1)).alias(other_axis),
    )


def _shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
