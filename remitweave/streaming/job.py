"""Shared streaming utilities for applying micro-batches to stored tables exactly once."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from remitweave.scaling.scratch import materialize


@dataclass(frozen=True)
class StreamJob:
    """A job that applies each micro-batch to the tables under `store` and exposes their result.

    Spark replays an interrupted batch with the same batch ID, and stored tables skip steps that
    are already committed. A job restarted on the same store therefore resumes where it stopped,
    without data loss or duplicates.
    """

    stream: DataFrame
    store: str
    apply_batch: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]

    def start(self, **trigger) -> StreamingQuery:
        """Start the query in the background, passing any kwargs to `DataStreamWriter.trigger`."""
        writer = self.stream.writeStream.outputMode("update").foreachBatch(
            self._on_batch
        )
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.start(checkpointLocation=f"{self.store}/progress")

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the current result."""
        self.start(availableNow=True).awaitTermination()
        return self.result()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # A micro-batch belongs to the stream's own session, where AQE, and therefore skew
        # handling, may be disabled. Pass it to the job's session through a global temp view.
        spark = self.stream.sparkSession
        view_name = f"batch_{uuid.uuid4().hex}"
        materialize(batch_df).createGlobalTempView(view_name)
        try:
            global_temp_db = spark.conf.get("spark.sql.globalTempDatabase")
            self.apply_batch(spark.table(f"{global_temp_db}.{view_name}"), batch_id)
        finally:
            spark.catalog.dropGlobalTempView(view_name)


def deduplicate_stream(stream: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Emit each distinct row of a stream once, in the micro-batch where it first appears.

    There is no watermark because duplicates may arrive months later. Unlike `dropDuplicates`, an
    aggregation combines duplicates before the shuffle, so a frequently repeated row does not
    cause skew. A row is new if it has only been seen at the current batch timestamp.
    """
    return (
        stream.withColumn("batch_time", current_timestamp())
        .groupBy(*columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def deduplicate_by_id(stream: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate a stream by ID, with no watermark. Supports a downstream aggregation.

    `dropDuplicates` alone would shuffle all duplicates of a row to one task, so each Arrow batch
    is first deduplicated map-side.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[id_column].unique(), batch[id_column]))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        [id_column]
    )
