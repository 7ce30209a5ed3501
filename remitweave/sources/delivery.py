"""Persist a file delivery alongside its report, as typed records and quarantined rejects.

Valid records are stored in `records/<feed>` and rejects in `quarantine/files`. A quarantined record
retains its raw text and its file's column layout, so it can be reprocessed without the source file.
In both locations, `replayed` flags reprocessed records. The tables are updated atomically in one
release, so an interruption never leaves a record in both locations or in neither.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from remitweave.scaling.scratch import run_concurrently, stage
from remitweave.sources import uploads
from remitweave.sources.feeds import INVOICES, LEDGER_FEEDS, NOTES, PAYMENTS, Feed
from remitweave.sources.releases import Release, resolve_result_paths

RECORD_KEY_COLUMNS = ["file_id", "record_no"]
QUARANTINE_TABLE = "quarantine/files"


class StoredDelivery:
    """The most recently published delivery in an output directory."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self._spark, self._output_dir = spark, output_dir

    def records(self, feed: Feed) -> DataFrame:
        """Return a feed's valid records, with their position in the source files as `seq`."""
        return _with_seq(self._read(_feed_table_name(feed)))

    def quarantine(self) -> DataFrame:
        """Return the rejected files and records, each with its rejection `reason`."""
        return self._read(QUARANTINE_TABLE)

    def _read(self, table_name: str) -> DataFrame:
        return self._spark.read.parquet(
            *resolve_result_paths(self._spark, self._output_dir, table_name)
        )


def store_delivery(
    release: Release,
    parsed_by_feed: Mapping[str, DataFrame],
    unrecognized_df: DataFrame | None = None,
) -> None:
    """Write parsed files to a release, replacing any previous delivery. The input is read twice."""
    rejected_dfs = [
        uploads.get_rejected_records(parsed_by_feed[feed.name], feed)
        for feed in LEDGER_FEEDS
    ]
    if unrecognized_df is not None:
        rejected_dfs.append(unrecognized_df)
    tables = {
        _feed_table_name(feed): uploads.get_valid_records(parsed_by_feed[feed.name])
        for feed in LEDGER_FEEDS
    }
    tables[QUARANTINE_TABLE] = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), rejected_dfs
    )

    def write_table(name: str) -> None:
        release.table(name, tables[name].withColumn("replayed", lit(False)))

    run_concurrently(release.spark, *(partial(write_table, name) for name in tables))


def reprocess_bad_dates(
    release: Release, date_formats: Sequence[str]
) -> list[DataFrame]:
    """Reparse records quarantined for a bad date, accepting these additional datetime patterns.

    When the release is published, records that now parse move to their feed's table. The rest stay
    in quarantine with an updated reason. Returns the three feeds as they will be after publishing.
    """
    delivery = StoredDelivery(release.spark, release.output_dir)
    quarantine_df = delivery.quarantine()
    has_bad_date = col("reason") == uploads.BAD_DATE

    def reprocess_feed(feed: Feed) -> tuple[DataFrame, DataFrame]:
        bad_date_df = quarantine_df.filter(has_bad_date & (col("kind") == feed.name))
        parsed_df = stage(uploads.reparse_rejects(bad_date_df, feed, date_formats))
        recovered_df = uploads.get_valid_records(parsed_df).withColumn(
            "replayed", lit(True)
        )
        release.extend(_feed_table_name(feed), recovered_df)
        replay_cols = {"replayed": lit(True), "piece": lit(0)}
        rejected_df = (
            uploads.get_rejected_records(parsed_df, feed)
            .withColumns(replay_cols)
            .select(quarantine_df.columns)
        )
        feed_df = delivery.records(feed).unionByName(
            _with_seq(recovered_df), allowMissingColumns=True
        )
        return feed_df, rejected_df

    jobs = (partial(reprocess_feed, feed) for feed in (INVOICES, PAYMENTS))
    feed_dfs, rejected_dfs = zip(*run_concurrently(release.spark, *jobs))
    release.table(
        QUARANTINE_TABLE,
        reduce(DataFrame.union, rejected_dfs, quarantine_df.filter(~has_bad_date)),
    )
    return [*feed_dfs, delivery.records(NOTES)]


def _feed_table_name(feed: Feed) -> str:
    return f"records/{feed.name}"


def _with_seq(df: DataFrame) -> DataFrame:
    return df.withColumn("seq", struct(*RECORD_KEY_COLUMNS))
