"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each node is merged into the member of its neighbourhood with the lowest hash. On average this
removes a constant fraction of the nodes, whether the graph is a long chain or one huge star, so the
number of iterations is logarithmic and each is cheaper than the last. Joins on high-degree nodes
and very large components are salted to avoid skew.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from remitweave.scaling.joins import find_hot_keys, lookup, stage_with_hot_keys
from remitweave.scaling.scratch import stage_with_metrics

# A single task solves a graph with up to this many edges in about a second.
SMALL_GRAPH_THRESHOLD = 200_000


def connected_components(
    edges: DataFrame, small_graph: int = SMALL_GRAPH_THRESHOLD
) -> DataFrame:
    """Label each non-isolated `node` with its `component`, identified by its smallest node.

    `edges` must have two non-null columns, both strings or both longs. Edge direction, duplicate
    edges and self-loops are ignored.
    """
    members = _representatives(edges.toDF("a", "b"), small_graph, level=0)
    members, hot_keys = stage_with_hot_keys(members, "representative")
    labels = members.groupBy("representative").agg(F.min("node").alias("component"))
    labelled = lookup(
        members, labels, "representative", spread_by="node", hot_keys=hot_keys
    )
    return labelled.select("node", "component")


def _representatives(edges: DataFrame, small_graph: int, level: int) -> DataFrame:
    """Map each `node` to a `representative` that uniquely identifies its component."""
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    edges, (count,) = stage_with_metrics(
        ordered.filter("a != b").distinct(), F.count("*")
    )
    if count <= small_graph:
        dtype = edges.schema["a"].dataType.simpleString()
        return edges.repartition(1).mapInArrow(
            _union_find, f"node {dtype}, representative {dtype}"
        )

    endpoints = array("a", "b")
    leaders = (
        edges.select(explode(endpoints).alias("node"), "a", "b")
        .select("node", explode(endpoints).alias("near"))
        .groupBy("node")
        .agg(
            min_by("near", struct(xxhash64(lit(level), "near"), "near")).alias("leader")
        )
    )
    leaders, hot_leaders = stage_with_hot_keys(leaders, "leader")
    joined = edges
    for side, other in (("a", "b"), ("b", "a")):
        hot_nodes = find_hot_keys(edges, side, most_rows=count)
        joined = lookup(
            joined,
            leaders.toDF(side, f"{side}_leader"),
            side,
            spread_by=other,
            hot_keys=hot_nodes,
        )
    contracted = joined.selectExpr("a_leader AS a", "b_leader AS b")
    roots = _representatives(contracted, small_graph, level + 1).toDF(
        "leader", "representative"
    )
    return lookup(
        leaders, roots, "leader", spread_by="node", hot_keys=hot_leaders
    ).select("node", coalesce("representative", "leader").alias("representative"))


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parent: dict[Hashable, Hashable] = {}

    def find_root(node: Hashable) -> Hashable:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            parent[find_root(a)] = find_root(b)
    if parent:
        yield pa.record_batch(
            {"node": list(parent), "representative": list(map(find_root, parent))}
        )
