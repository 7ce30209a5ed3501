"""Helpers for composing column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, lit, transform, when


def holds(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return condition.eqNullSafe(True)


def let(expr: Column, fn: Callable[[Column], Column]) -> Column:
    """Apply `fn` to an expensive expression, evaluated once however often `fn` references it."""
    return transform(array(expr), fn)[0]


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive columns while preventing predicate pushdown.

    Spark pushes a regular filter below the projection that computes its columns, and re-evaluates
    their expressions for every reference in the predicate.
    """
    return df.withColumn("_kept", explode(when(condition, array(lit(1))))).drop("_kept")
