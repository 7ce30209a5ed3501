"""Shard rows along a Hilbert curve to enable data skipping on any of several columns.

Each dimension is quantized into cells with roughly equal row counts. Rows are sorted by their
cell's Hilbert index and split into contiguous ranges. Consecutive cells on the curve are always
adjacent, so each shard covers a compact range in every dimension.

The implementation uses only DataFrame expressions; nothing runs in Python workers.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    expr,
    get,
    getbit,
    lit,
    struct,
    transform,
    when,
)

from remitweave.scaling.ordered import scan
from remitweave.scaling.scratch import run_concurrently, stage

_ADDED_COLUMNS = ("curve_index", "shard", "slot")


def assign_shards(
    rows: DataFrame, dimensions: Sequence[str], shard_count: int, *, bits: int = 8
) -> DataFrame:
    """Add `curve_index`, `shard` (zero-based) and `slot` (consecutive from 0 within each shard).

    Args:
        dimensions: numeric, string or date columns to cluster by. Nulls sort first.
        shard_count: the number of shards. Their row counts differ by at most one; with fewer rows
            than shards, some are empty.
        bits: each dimension has 2^bits cells.

    Rows within a cell are ordered by their dimensions and then by `doc_id`; remaining ties get
    adjacent slots in arbitrary order. A large cell is split across tasks and shards. `rows` is
    read once per dimension and twice for the sort.
    """
    if shard_count < 1 or not 1 <= bits <= 12 or not 1 <= bits * len(dimensions) <= 63:
        raise ValueError(
            "need a shard, 1 to 12 bits, and 1 to 63 bits over all dimensions"
        )
    value_cols = [f"value_{axis}" for axis in range(len(dimensions))]
    points = rows.select(struct("*"), "doc_id", *dimensions).toDF(
        "row", "doc_id", *value_cols
    )
    total = points.count()
    quantizers = (
        partial(_assign_cell, points, value, total, bits) for value in value_cols
    )
    cells = run_concurrently(rows.sparkSession, *quantizers)
    points = points.withColumn("curve_index", curve_index(cells, bits))

    ranked = scan(
        points, order=["curve_index", *value_cols, "doc_id"], totals={"rank": lit(1)}
    )
    ranked = ranked.withColumn(
        "shard", expr(f"(rank - 1) * {shard_count} DIV {max(total, 1)}")
    )
    shard_offset = expr(f"(shard * {total} + {shard_count - 1}) DIV {shard_count}")
    return ranked.select(
        *(
            col("row")[name].alias(name)
            for name in rows.columns
            if name.lower() not in _ADDED_COLUMNS
        ),
        "curve_index",
        col("shard").cast("int"),
        (col("rank") - 1 - shard_offset).alias("slot"),
    )


def write_shards(sharded_rows: DataFrame, output_dir: str) -> None:
    """Write rows to a new directory, partitioned by `shard`, with a contiguous slot range per file.

    Large shards are written by multiple tasks. Readers can prune files using Parquet statistics.
    """
    sorted_rows = sharded_rows.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_rows.write.partitionBy("shard").parquet(output_dir)


def shard_ranges(sharded_rows: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return per-shard pruning statistics: `rows` and each dimension's `min_` and `max_`."""
    return sharded_rows.groupBy("shard").agg(
        count("*").alias("rows"),
        *(F.min(name).alias(f"min_{name}") for name in dimensions),
        *(F.max(name).alias(f"max_{name}") for name in dimensions),
    )


def curve_index(cells: Sequence[Column], bits: int) -> Column:
    """Compute the Hilbert index of a point whose coordinates are below 2^bits.

    Implements the transform from Skilling, "Programming the Hilbert curve" (2004). Starting at the
    coarsest level, it undoes the curve's reflections and axis swaps, leaving a Gray code.
    """
    steps_sql = ", ".join(
        f"struct({level} AS level, {axis} AS axis, {(1 << level) - 1} AS below)"
        for level in reversed(range(bits))
        for axis in range(len(cells))
    )
    steps = expr(f"array({steps_sql})")

    def reflect_or_swap(point: Column, step: Column) -> Column:
        coordinate = get(point, step.axis)
        is_reflected = getbit(coordinate, step.level) == 1
        differing_bits = coordinate.bitwiseXOR(point[0])

        def build_xor_mask(axis: Column) -> Column:
            swap_mask = when(
                (axis == 0) | (axis == step.axis), differing_bits
            ).otherwise(0)
            reflection_mask = when(axis == 0, step.below).otherwise(0)
            return when(is_reflected, reflection_mask).otherwise(
                swap_mask.bitwiseAND(step.below)
            )

        return transform(
            point, lambda value, axis: value.bitwiseXOR(build_xor_mask(axis))
        )

    def decode_gray_code(point: Column) -> Column:
        def append_bit(index: Column, step: Column) -> Column:
            return 2 * index + (index + getbit(get(point, step.axis), step.level)) % 2

        return aggregate(steps, lit(0).cast("long"), append_bit)

    return aggregate(
        steps, array(*cells).cast("array<int>"), reflect_or_swap, decode_gray_code
    )


def _compute_cell_lower_bounds(
    rows: DataFrame, value: str, total: int, bits: int
) -> list:
    """Compute at most 2^bits cell lower bounds from exact ranks.

    A cell's lower bound is the smallest value in that cell or any later one.
    """
    counts = stage(rows.groupBy(value).count())
    ranked = scan(counts, order=[value], totals={"rank": col("count")}).dropna()
    midrank_cell = expr(f"(2 * rank - count) * {1 << bits} DIV {2 * max(total, 1)}")
    lower_bounds: list = []
    for cell, lower_bound in sorted(
        ranked.groupBy(midrank_cell).agg(F.min(value)).collect()
    ):
        lower_bounds += [lower_bound] * (cell + 1 - len(lower_bounds))
    return lower_bounds


def _assign_cell(rows: DataFrame, value: str, total: int, bits: int) -> Column:
    """Binary search for the last cell whose lower bound is at most the value."""
    lower_bounds = lit(_compute_cell_lower_bounds(rows, value, total, bits))
    lower_bounds = lower_bounds.cast(
        f"array<{rows.schema[value].dataType.simpleString()}>"
    )

    def advance(cell: Column, stride: Column) -> Column:
        return when(
            get(lower_bounds, cell + stride) <= col(value), cell + stride
        ).otherwise(cell)

    return aggregate(
        lit([1 << level for level in reversed(range(bits))]), lit(0), advance
    )
