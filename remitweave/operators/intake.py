"""Deduplicate the invoice and payment feeds and reject rows with missing or conflicting IDs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    count,
    every,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from remitweave.scaling.joins import (
    semi_join,
    estimate_broadcast_bytes,
    fits_broadcast,
    lookup,
)
from remitweave.scaling.scratch import materialize, stage
from remitweave.sources.feeds import Feed
from remitweave.sources.stored import DELETED

ACCEPTED = "accepted"
MISSING_ID = "missing_id"
CONFLICTING_ID = "conflicting_id"


def deduplicate_rows(df: DataFrame, feed: Feed) -> DataFrame:
    """Deduplicate rows that differ only in `seq`, keeping the lowest `seq` and a `copies` count."""
    return df.groupBy(*feed.values).agg(
        F.min("seq").alias("seq"), count("*").alias("copies")
    )


def detect_id_conflicts(
    df: DataFrame, feed: Feed, per: Sequence[str] = ()
) -> DataFrame:
    """Return one row per ID with its content, lowest `seq`, `copies` and a `conflicting` flag.

    An ID's rows agree if and only if their min and max content are equal. Both support partial
    aggregation, so each ID shuffles one row per task however many duplicates it has. The `per`
    columns are additional grouping keys; each group is checked separately.
    """
    content = struct(*(name for name in feed.values if name != feed.id_column))
    with_id = df.filter(isnotnull(feed.id_column))
    per_id = with_id.groupBy(feed.id_column, *per).agg(
        F.min("seq").alias("seq"),
        F.min(content).alias("content"),
        count("*").alias("copies"),
        (F.min(content) < F.max(content)).alias("conflicting"),
    )
    return per_id.select(
        feed.id_column, *per, "seq", "content.*", "copies", "conflicting"
    )


def accepted(checked_ids: DataFrame) -> DataFrame:
    """Return the IDs without conflicts. If an ID's rows differ, none of them can be trusted."""
    return checked_ids.filter(~col("conflicting")).drop("conflicting")


def conflict_bytes(feed: Feed) -> Column:
    """Return an aggregate over checked IDs that estimates the conflicting IDs' broadcast size."""
    return estimate_broadcast_bytes(feed.id_column, where=col("conflicting"))


def rejected(
    df: DataFrame, checked_ids: DataFrame, feed: Feed, size: int | None = None
) -> DataFrame:
    """Return the deduplicated rejected rows with all their columns and a `reason`.

    Conflicting IDs are usually few enough to broadcast, which avoids shuffling the feed. Unless
    `size` (from `conflict_bytes`) confirms that they fit, they are staged so that Spark has size
    statistics for them.
    """
    is_missing_id = isnull(feed.id_column)
    can_broadcast = size is not None and fits_broadcast(df.sparkSession, size)
    conflicts = checked_ids.filter("conflicting").select(feed.id_column)
    conflicts = broadcast(conflicts) if can_broadcast else stage(conflicts)
    conflicting_rows = lookup(
        df.filter(~is_missing_id), conflicts, feed.id_column, how="left_semi"
    )
    deduplicated = deduplicate_rows(
        df.filter(is_missing_id).unionByName(conflicting_rows), feed
    )
    return deduplicated.withColumn(
        "reason", when(is_missing_id, MISSING_ID).otherwise(CONFLICTING_ID)
    )


def intake_schema(feed: Feed) -> str:
    """Return the DDL schema of a feed's stored intake table."""
    return f"{feed.schema}, copies bigint, intake_state string"


def intake_lookup_key(feed: Feed) -> Column:
    """Return the key shared by duplicate or conflicting rows: the ID, or a content hash if null."""
    return coalesce(feed.id_column, xxhash64(*feed.values).cast("string"))


def intake_changes(stored: DataFrame, batch: DataFrame, feed: Feed) -> DataFrame:
    """Compute the changes from an incoming batch, ready to merge into the intake table on `seq`.

    An intake table has one row per duplicate group, with its `seq`, `copies` and `intake_state`.
    A second version of an ID also invalidates the previously accepted one. A duplicate with a lower
    `seq` replaces the stored row, which is returned as a tombstone.
    """
    id_column = feed.id_column
    content = struct(*feed.values).alias("content")
    id_matches = semi_join(stored, batch, id_column)
    content_matches = semi_join(
        stored.filter(isnull(id_column)).select("*", content),
        batch.filter(isnull(id_column)).select(content),
        "content",
    ).drop("content")
    versions = materialize(
        id_matches.unionByName(content_matches)
        .withColumn("stored_seq", col("seq"))
        .unionByName(batch.withColumn("copies", lit(1)), allowMissingColumns=True)
        .groupBy(*feed.values)
        .agg(
            F.min("seq").alias("seq"),
            F.min("stored_seq").alias("stored_seq"),
            F.sum("copies").alias("copies"),
            every(col("intake_state").eqNullSafe(CONFLICTING_ID)).alias("unaltered"),
        )
    )
    conflicts = versions.groupBy(id_column).count().filter(col("count") > 1)
    state = (
        when(isnull(id_column), MISSING_ID)
        .when(isnotnull("count"), CONFLICTING_ID)
        .otherwise(ACCEPTED)
    )
    merge_keys = array_distinct(array("seq", coalesce("stored_seq", "seq")))
    return (
        lookup(
            versions.filter(~col("unaltered")), conflicts, id_column, spread_by="seq"
        )
        .withColumn("key", explode(merge_keys))
        .select(
            col("key").alias("seq"),
            *feed.values,
            "copies",
            state.alias("intake_state"),
            (col("key") != col("seq")).alias(DELETED),
        )
    )
