"""Row numbers, running totals and lag/lead values for groups of any size.

A window function sorts each group in a single task. This module range-partitions the rows instead,
so a large group spans many partitions. Windows run within each partition, and values from a group's
earlier or later partitions are joined in from a carry-over table with at most two rows per partition.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    last,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from remitweave.scaling.scratch import materialize


def number_rows(
    rows: DataFrame,
    name: str,
    *,
    order: Sequence[str | Column],
    per: Sequence[str] = (),
) -> DataFrame:
    """Add consecutive row numbers starting at 1, per group or across the whole table."""
    return scan(rows, order=order, per=per, totals={name: lit(1)})


def scan(
    rows: DataFrame,
    *,
    order: Sequence[str | Column],
    per: Sequence[str] = (),
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running totals and previous or next non-null values within each ordered group.

    Args:
        order: ascending sort keys. Ties are ordered arbitrarily.
        per: grouping columns; null is treated as a regular group key.
        totals: output column -> non-null expression to sum up to and including the current row.
        previous: output column -> expression, taken from the nearest earlier non-null value.
        following: like `previous`, but taken from the nearest later non-null value.
    """
    order = [col(key) if isinstance(key, str) else key for key in order]
    plans = [
        *(
            _plan_running_total(name, value, order)
            for name, value in (totals or {}).items()
        ),
        *(
            _plan_neighbour_value(name, value, order, asc)
            for name, value in (previous or {}).items()
        ),
        *(
            _plan_neighbour_value(name, value, order, desc)
            for name, value in (following or {}).items()
        ),
    ]
    # Range boundaries are sampled. Checkpoint so that both passes see the same partitions.
    partitioned = materialize(
        rows.repartitionByRange(*per, *order).withColumns(
            {"_slice": spark_partition_id(), "_group": struct(lit(0), *per)}
        )
    )
    # Only a partition's first and last groups can span partitions, which bounds the broadcast size.
    carry_over = (
        partitioned.groupBy("_group", "_slice")
        .agg(*(plan.of_slice.alias(plan.name) for plan in plans))
        .select(
            "_group",
            "_slice",
            count("*").over(Window.partitionBy("_group")).alias("_slices"),
            *(plan.from_other_slices.alias(f"_carried_{plan.name}") for plan in plans),
        )
        .filter(col("_slices") > 1)
    )
    return partitioned.join(broadcast(carry_over), ["_group", "_slice"], "left").select(
        *rows.columns, *(plan.result.alias(plan.name) for plan in plans)
    )


class _WindowPlan(NamedTuple):
    """Expressions for one output column: partition aggregate, carry-over and per-row result."""

    name: str
    of_slice: Column
    from_other_slices: Column
    result: Column


def _plan_running_total(name: str, value: Column, order: list[Column]) -> _WindowPlan:
    local_total = F.sum(value).over(_cumulative_window(0, order, "_group", "_slice"))
    carry_over = F.sum(name).over(_cumulative_window(-1, [col("_slice")], "_group"))
    return _WindowPlan(
        name, F.sum(value), carry_over, local_total + zeroifnull(f"_carried_{name}")
    )


def _plan_neighbour_value(
    name: str, value: Column, order: list[Column], direction: Callable
) -> _WindowPlan:
    last_by = max_by if direction is asc else min_by
    boundary_value = last_by(value, when(value.isNotNull(), struct(*order)))
    preceding_rows = _cumulative_window(
        -1, [direction(key) for key in order], "_group", "_slice"
    )
    local_value = last(value, ignorenulls=True).over(preceding_rows)
    carry_over = last(name, ignorenulls=True).over(
        _cumulative_window(-1, [direction("_slice")], "_group")
    )
    return _WindowPlan(
        name, boundary_value, carry_over, coalesce(local_value, f"_carried_{name}")
    )


def _cumulative_window(
    offset: int, order: list[Column], *partition_cols: str
) -> WindowSpec:
    window = Window.partitionBy(*partition_cols).orderBy(*order)
    return window.rowsBetween(Window.unboundedPreceding, offset)
