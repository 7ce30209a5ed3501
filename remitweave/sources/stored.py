"""Parquet tables that are updated in numbered, atomic commits called steps.

Each write attempt goes to a new directory, which is committed by creating a marker file. A job
that fails midway therefore leaves the table unchanged, and replaying a committed step is a no-op.
Using a stream's batch ID as the step gives exactly-once semantics. Files are never overwritten.
A table supports only one writer at a time.

Indexes do not copy row data. A large step gets a narrow sorted index that maps each lookup value to
its data block, plus *fences*: the min and max key of each index block. A lookup prunes index blocks
using the fences and data blocks using the index, so Parquet can skip the files, row groups and
pages that contain no selected block. Steps of similar size are compacted together.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    max_by,
    monotonically_increasing_id,
    shiftright,
    struct,
)
from pyspark.sql.types import StructType

from remitweave.scaling.joins import semi_join, lookup
from remitweave.scaling.scratch import stage_with_metrics
from remitweave.sources.filesystem import count_names, create_marker, list_names

DELETED = "deleted"

_SMALL_ROW_COUNT = 400
_MIN_INDEXED_ROWS = 16_000
_MAX_BLOCKS = 100_000
_MAX_GAPS = 32
_PARQUET_OPTIONS = {
    "parquet.block.size": 2**20,
    "parquet.page.row.count.limit": 2048,
    "compression": "zstd",
}
_INDEX_SCHEMA = "key string, file int, block long"

# Maps a lookup name to a single-column DataFrame of the values to look up.
LookupKeys = Mapping[str, DataFrame]


class Run(NamedTuple):
    """A data directory covering steps `first` through `last`. Indexed unless `is_plain` is set."""

    name: str
    last: int
    first: int
    rows: int = 0
    is_plain: int = 1


class AppendLog:
    """An append-only table.

    Args:
        lookups: Named string expressions to index rows by. They must not change for the
            lifetime of the table.
        compact_after: Number of similarly sized runs that triggers a compaction.
        condense: Transformation applied to rows during compaction. Keeps all rows by default.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        lookups: Mapping[str, Column] | None = None,
        compact_after: int = 8,
        condense: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._lookups = lookups or {}
        self._compact_after = compact_after
        self._condense = condense
        self._done: list[str] = []

    def steps(self, before: int | None = None) -> list[int]:
        """Return the committed step numbers in ascending order."""
        return sorted(
            {
                run.last
                for run in self._all_runs()
                if before is None or run.last < before
            }
        )

    def next_step(self) -> int:
        """Return the step number that follows the last committed step."""
        return max(self.steps(), default=-1) + 1

    def append(self, df: DataFrame, step: int | None = None) -> None:
        """Append rows as the given step, which defaults to the next step."""
        step = self.next_step() if step is None else step
        if step in self.steps():
            return
        self._write(df, step, step)
        candidates: list[Run] = []
        for run in reversed(self.runs()):
            if (
                candidates
                and run.rows
                > 2 * sum(newer.rows for newer in candidates) + _SMALL_ROW_COUNT
            ):
                break
            candidates.append(run)
        if len(candidates) >= self._compact_after:
            self._write(
                self._condense(self.read_runs(candidates)),
                candidates[-1].first,
                candidates[0].last,
            )

    def read(
        self, before: int | None = None, near: LookupKeys | None = None
    ) -> DataFrame:
        """Read all steps, or only those earlier than `before`.

        `near` prunes blocks by lookup key. All matching rows are returned, possibly with others.
        """
        runs = self.runs(before)
        return self.read_runs(runs, self.blocks_near(runs, near))

    def read_steps(self, steps: Sequence[int]) -> DataFrame:
        """Read the rows written by the given steps."""
        return self.read_runs(
            [run for run in self._all_runs() if run.first == run.last in steps]
        )

    def runs(self, before: int | None = None) -> list[Run]:
        """Return the fewest runs that cover every step earlier than `before`, oldest first."""
        selected_runs = []
        upper_bound = math.inf if before is None else before
        for run in sorted(self._all_runs(), key=lambda run: (-run.last, run.first)):
            if run.last < upper_bound:
                selected_runs.append(run)
                upper_bound = run.first
        return selected_runs[::-1]

    def blocks_near(self, runs: Sequence[Run], near: LookupKeys | None) -> str:
        """Build a SQL predicate matching at least the data blocks that contain a key in `near`."""
        if not near or not (names := [run.name for run in runs if not run.is_plain]):
            return "true"
        key_dfs = (
            values.select(_key(name, values[0])) for name, values in near.items()
        )
        lookup_keys = reduce(DataFrame.union, key_dfs).dropna().distinct()
        # An index block can match only if a lookup key sorts between its min and max fences.
        fences = self._read("fences/", names, f"{_INDEX_SCHEMA}, side int").drop(
            "_block"
        )
        sorted_keys = fences.union(
            lookup_keys.selectExpr("key", "NULL", "NULL", "0")
        ).sort("key", "side")
        by_block = sorted_keys.withColumn(
            "place", monotonically_increasing_id()
        ).groupBy("file", "block")
        candidate_blocks = by_block.agg(
            expr("max(place) - min(place) > 1 AS is_hit")
        ).filter("is_hit")
        index = self._read("index/", names, _INDEX_SCHEMA).filter(
            _build_block_filter(candidate_blocks.dropna())
        )
        return _build_block_filter(
            semi_join(index, lookup_keys, "key").select("file", "block").distinct()
        )

    def read_runs(self, runs: Sequence[Run], block_filter: str = "true") -> DataFrame:
        """Read the given runs, applying `block_filter` (see `blocks_near`) to the indexed ones."""
        names_to_filter = [
            run.name for run in runs if not run.is_plain and block_filter != "true"
        ]
        df = self._read(
            "",
            [run.name for run in runs if run.name not in names_to_filter],
            self._schema,
        )
        df = (
            df.union(self._read("", names_to_filter, self._schema).filter(block_filter))
            if names_to_filter
            else df
        )
        return df.drop("_block")

    def _read(self, part: str, names: Sequence[str], schema: str) -> DataFrame:
        reader = self._spark.read.schema(f"{schema}, _block long")
        df = reader.parquet(*(f"{self._folder}/{part}{name}" for name in names))
        return df if names else df.limit(0)

    def _write(self, df: DataFrame, first: int, last: int) -> None:
        name = (
            f"{'step' if first == last else 'compacted'}-{last:09d}-{uuid.uuid4().hex}"
        )

        def write_blocks(part: str, schema: str, df: DataFrame) -> DataFrame:
            """Write 1,024-row blocks. The step in a block ID's high bits distinguishes runs."""
            block_id = shiftright(monotonically_increasing_id(), 10) + (
                last % 2**19 << 44
            )
            options = _PARQUET_OPTIONS if self._lookups else {}
            folder = f"{self._folder}/{part}{name}"
            df.withColumn("_block", block_id).write.options(**options).parquet(folder)
            location_columns = {
                "file": F.hash("_metadata.file_name"),
                "block": col("_block"),
            }
            return self._read(part, [name], schema).withColumns(location_columns)

        fields = StructType.fromDDL(self._schema)
        df = df.select([col(field.name).cast(field.dataType) for field in fields])
        df = df.sortWithinPartitions(*self._lookups.values()) if self._lookups else df
        written, (row_count,) = stage_with_metrics(
            df, count("*"), store=partial(write_blocks, "", self._schema)
        )
        if not (is_plain := not self._lookups or row_count < _MIN_INDEXED_ROWS):
            keys = array(*(_key(name, value) for name, value in self._lookups.items()))
            entries = written.select(
                explode(keys).alias("key"), "file", "block"
            ).dropna()
            index = write_blocks("index/", _INDEX_SCHEMA, entries.sort("key", "block"))
            bounds_expr = "array(struct(min(key) key, -1 side), struct(max(key) key, 1 side)) AS ends"
            fences = index.groupBy("file", "block").agg(expr(bounds_expr))
            write_blocks(
                "fences/",
                _INDEX_SCHEMA,
                fences.selectExpr("file", "block", "inline(ends)"),
            )
        marker = f"{name}-{first}-{row_count}-{is_plain:d}"
        create_marker(self._spark, f"{self._folder}/_done/{marker}")
        self._done = [*self._done, marker]

    def _all_runs(self) -> list[Run]:
        marker_dir = f"{self._folder}/_done"
        if count_names(self._spark, marker_dir) != len(self._done):
            self._done = list_names(self._spark, marker_dir)
        fields = (marker.split("-") for marker in self._done)
        return [
            Run("-".join(f[:3]), int(f[1]), *map(int, f[3:] or f[1:2])) for f in fields
        ]


class KeyedTable:
    """A merge-on-read table with one row per key, where each step writes only the changed rows.

    Reads merge later runs into the base run. All versions of a row must have the same values
    for `lookups`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        lookups: Mapping[str, Column] | None = None,
        compact_after: int = 8,
    ):
        self._key = struct(*key).alias("_key")
        changelog_schema = f"{schema}, {DELETED} boolean, step bigint"
        self._changes = AppendLog(
            spark,
            f"{folder}/changes",
            changelog_schema,
            lookups,
            compact_after,
            self._newest,
        )

    def steps(self, before: int | None = None) -> list[int]:
        """Return the committed step numbers in ascending order."""
        return self._changes.steps(before)

    def versions(self, before: int | None = None) -> int:
        """Count stored rows, including superseded versions and tombstones, without a Spark job."""
        return sum(run.rows for run in self._changes.runs(before))

    def merge(self, df: DataFrame, step: int | None = None) -> None:
        """Upsert rows by key. A row whose `deleted` column is true deletes its key."""
        step = self._changes.next_step() if step is None else step
        is_deleted = col(DELETED) if DELETED in df.columns else lit(False)
        self._changes.append(
            df.withColumns({DELETED: is_deleted, "step": lit(step)}), step
        )

    def written_in(self, step: int, deleted_too: bool = False) -> DataFrame:
        """Return the rows upserted by a step, plus its tombstones if `deleted_too` is set."""
        changes = self._changes.read_steps([step])
        return changes if deleted_too else _drop_tombstones(changes)

    def read(
        self, before: int | None = None, near: LookupKeys | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding step `before`.

        See `AppendLog.read` for `near`.
        """
        runs = self._changes.runs(before)
        block_filter = self._changes.blocks_near(runs, near)
        base = _drop_tombstones(self._changes.read_runs(runs[:1], block_filter))
        if len(runs) < 2:
            return base
        changes = self._changes.read_runs(runs[1:], block_filter)
        if len(runs) > 2:
            changes = self._newest(changes)
        keyed_base = base.select("*", self._key)
        changed_keys = changes.select(self._key)
        unchanged = lookup(keyed_base, changed_keys, "_key", how="left_anti")
        return unchanged.drop("_key").unionByName(_drop_tombstones(changes))

    def _newest(self, versions: DataFrame) -> DataFrame:
        latest_row = max_by(struct(*versions.columns), "step").alias("row")
        return versions.groupBy(self._key).agg(latest_row).select("row.*")


def column_lookups(*names: str) -> dict[str, Column]:
    """Build lookups that index the named columns directly."""
    return {name: col(name) for name in names}


def _key(name: str, value: Column) -> Column:
    return concat(lit(f"{name}="), value).alias("key")


def _build_block_filter(places: DataFrame) -> str:
    """Build a SQL predicate for the given (file, block) pairs, or "true" above `_MAX_BLOCKS`.

    Parquet page skipping relies on the range predicates that exclude the gaps between blocks.
    """
    locations = places.select("file", "block").take(_MAX_BLOCKS + 1)
    if not 0 < len(locations) <= _MAX_BLOCKS:
        return "true" if locations else "false"
    files, blocks = (sorted(set(ids)) for ids in zip(*locations))
    gaps = sorted(pairwise(blocks), key=lambda gap: gap[0] - gap[1])[:_MAX_GAPS]
    in_lists = {"hash(_metadata.file_name)": files, "_block": blocks}
    predicates = [
        f"{name} IN ({', '.join(map(str, ids))})" for name, ids in in_lists.items()
    ]
    return " AND ".join(
        predicates + [f"(_block <= {low} OR _block >= {high})" for low, high in gaps]
    )


def _drop_tombstones(changes: DataFrame) -> DataFrame:
    return changes.filter(~col(DELETED)).drop(DELETED, "step")
