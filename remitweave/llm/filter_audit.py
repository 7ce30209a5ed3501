"""Audit filter interactions by counting the rows removed at each step of every filter order.

Each row is evaluated once to produce a bitmask of the filters it fails. Each mask maps to a packed
integer with one field per count, step and order; five filters have 600 steps. Summing these
integers over a group (`part`) adds all fields at once. Spark pre-aggregates row counts by group
and mask, so only a few rows are summed per group, regardless of its size.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    expr,
    isnull,
    length,
    lit,
    map_from_entries,
    regexp_count,
    regexp_extract_all,
    sha2,
    shiftleft,
    size,
    struct,
    unhex,
)

from remitweave.functions.logic import holds
from remitweave.llm.frames import sanitize_text
from remitweave.scaling.joins import lookup
from remitweave.scaling.scratch import stage

COUNT_COLUMNS = ("kept", "removed", "redundant", "unique_fails", "shapley")

# Six filters have 720 permutations, and the output grows factorially with each additional filter.
MAX_FILTERS = 6

_COUNTER_DTYPE = np.dtype("<i8")


def audit_filters(
    df: DataFrame,
    failure_conditions: Mapping[str, Column],
    group_col: Column,
    losses: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per `part`, `filter_order` and 1-based `step`, with its `filter` and counts.

    - `kept`: rows of the group that remain after the step.
    - `removed`: rows removed by the step.
    - `redundant`: rows that fail this filter but were removed earlier.
    - `unique_fails`: rows that fail only this filter.
    - `shapley`: this filter's `removed`, summed over all orders. Divide by the number of orders to
      get the filter's Shapley value.
    - one column per entry in `losses`: rows removed by the step that meet that condition.

    `failure_conditions` maps each filter's letter to the condition under which a row fails it. Null
    conditions are treated as false. `part` holds the value of `group_col`, with null replaced by an
    empty string. Duplicate rows are all counted. Every group gets all steps, including those with
    zero counts. Empty input produces no rows.
    """
    losses = losses or {}
    if not 0 < len(failure_conditions) <= MAX_FILTERS or any(
        len(letter) != 1 for letter in failure_conditions
    ):
        raise ValueError(
            f"give 1 to {MAX_FILTERS} filters, each named by one character"
        )
    flags = enumerate([*failure_conditions.values(), *losses.values()])
    mask = sum(shiftleft(holds(flag).cast("long"), bit) for bit, flag in flags)
    mask_counts = (
        df.select(
            coalesce(group_col.cast("string"), lit("")).alias("part"),
            mask.alias("mask"),
        )
        .groupBy("part", "mask")
        .count()
        .groupBy("part")
        .agg(map_from_entries(collect_list(struct("mask", "count"))).alias("masks"))
    )
    counts_ddl = ", ".join(f"`{name}` long" for name in (*COUNT_COLUMNS, *losses))
    schema = f"part string, filter_order string, step int, filter string, {counts_ddl}"
    return mask_counts.mapInArrow(
        partial(_build_step_batches, "".join(failure_conditions), list(losses)), schema
    )


def audit_text_filters(
    docs: DataFrame, labels: DataFrame, group_col: str = "source"
) -> DataFrame:
    """Run `audit_filters` with five common document-level filters. A document fails

    - A if it has fewer than 50 words, split on ASCII whitespace,
    - B if under 65% of its words are distinct,
    - C if over 5% of its characters are uppercase A to Z,
    - D if it contains any of `#$%&*|`,
    - E if it duplicates the text of a smaller `doc_id` in any group, even one that is filtered out.

    `good_lost` and `toxic_lost` count the removed documents that have a row in `labels` with
    `quality` or `toxic` equal to 1, respectively. Null text is treated as empty. Documents with a
    null id are excluded from deduplication and have no label. Texts are read once and never
    shuffled.
    """
    tokenized = docs.select(
        "doc_id", docs[group_col].alias("part"), sanitize_text().alias("text")
    )
    tokenized = tokenized.withColumn(
        "words", regexp_extract_all("text", lit(r"[^\x20\x09-\x0D]+"), 0)
    )
    word_count = size("words").cast("long")
    uppercase_count = regexp_count("text", lit("[A-Z]"))
    failure_conditions = {
        "A": word_count < 50,
        "B": 100 * size(array_distinct("words")).cast("long") < 65 * word_count,
        "C": 100 * uppercase_count.cast("long") > 5 * length("text").cast("long"),
        "D": col("text").rlike("[#$%&*|]"),
    }
    digest = unhex(sha2("text", 256))
    flagged_docs = stage(
        tokenized.withColumns({**failure_conditions, "digest": digest}).drop(
            "text", "words"
        )
    )

    # Include the id in the join key to spread duplicates of one text across tasks and avoid skew.
    canonical_docs = flagged_docs.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), lit(False).alias("E")
    )
    label_aggs = expr("bool_or(quality = 1) AS good"), expr(
        "bool_or(toxic = 1) AS toxic"
    )
    doc_labels = labels.groupBy("doc_id").agg(*label_aggs)
    docs_with_id = flagged_docs.dropna(subset="doc_id").join(
        canonical_docs, ["digest", "doc_id"], "left"
    )
    labelled_docs = lookup(docs_with_id.fillna({"E": True}), doc_labels, "doc_id")
    return audit_filters(
        labelled_docs.unionByName(
            flagged_docs.filter(isnull("doc_id")), allowMissingColumns=True
        ),
        {letter: col(letter) for letter in (*failure_conditions, "E")},
        col("part"),
        {"good_lost": col("good"), "toxic_lost": col("toxic")},
    )


class PackedCounters:
    """Packs the `COUNT_COLUMNS` and loss counts for every step of every order into one integer.

    A mask's low bits flag the filters a row fails. Its high bits flag the loss conditions it meets.
    """

    def __init__(self, filters: int, losses: int = 0):
        self.orders = np.array(list(permutations(range(filters))))
        self._loss_bits = range(filters, filters + losses)
        self._packed: dict[int, int] = {}

    def of_mask(self, mask: int) -> int:
        """Return the packed counters for a single row with this mask."""
        if mask not in self._packed:
            fails = (mask >> self.orders & 1).astype(bool)
            cumulative_fails = np.cumsum(fails, axis=1)
            num_failed = int(fails[0].sum())
            removed = fails & (cumulative_fails == 1)
            # Each filter that a row fails is its first failure in the same number of orders.
            shapley = fails * (len(self.orders) // max(num_failed, 1))
            counts = [
                cumulative_fails == 0,
                removed,
                fails & ~removed,
                fails & (num_failed == 1),
                shapley,
            ]
            counts += [removed * (mask >> bit & 1) for bit in self._loss_bits]
            self._packed[mask] = int.from_bytes(
                np.array(counts, _COUNTER_DTYPE).tobytes(), "little"
            )
        return self._packed[mask]

    def total(self, mask_counts: Iterable[tuple[int, int]]) -> np.ndarray:
        """Sum the counters over (mask, row count) pairs and unpack to a (counts, steps) array.

        A row adds at most the number of orders to a field. Raises OverflowError if the total could
        overflow a field, so one field never carries into the next.
        """
        packed = num_rows = 0
        for mask, count in mask_counts:
            packed = packed + count * self.of_mask(mask)
            num_rows = num_rows + count
        if num_rows * len(self.orders) > np.iinfo(_COUNTER_DTYPE).max:
            raise OverflowError(f"the counts of {num_rows} rows do not fit 64 bits")
        shape = len(COUNT_COLUMNS) + len(self._loss_bits), self.orders.size
        buffer = packed.to_bytes(math.prod(shape) * _COUNTER_DTYPE.itemsize, "little")
        return np.frombuffer(buffer, _COUNTER_DTYPE).reshape(shape)


def _build_step_batches(
    letters: str, losses: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counters = PackedCounters(len(letters), len(losses))
    orders = ["".join(letters[index] for index in order) for order in counters.orders]
    step_columns = {
        "filter_order": pa.array([order for order in orders for _ in order]),
        "step": pa.array([*range(1, len(letters) + 1)] * len(orders), pa.int32()),
        "filter": pa.array(list("".join(orders))),
    }
    for batch in batches:
        for group, mask_counts in zip(batch["part"], batch["masks"].to_pylist()):
            counts = dict(zip((*COUNT_COLUMNS, *losses), counters.total(mask_counts)))
            yield pa.record_batch(
                {"part": pa.repeat(group, counters.orders.size)} | step_columns | counts
            )
