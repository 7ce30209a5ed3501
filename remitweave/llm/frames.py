"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from remitweave.llm.words import chunk_texts

MOST_BROADCAST_BYTES = 32 << 20
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

TextMetricsFn = Callable[[pa.Array], Mapping[str, Sequence]]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at 3 MB for this session, unless a limit is already configured.

    Spark's default suits short rows. With long texts, its off-heap buffers use hundreds of
    megabytes per executor. This setting does not affect results.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, "3m")


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def compute_text_metrics(
    metrics_fn: TextMetricsFn, schema: str, column: str = "text"
) -> dict[str, Column]:
    """Return the columns that `metrics_fn` computes from each text, in one pass with no shuffle.

    `metrics_fn` receives about 1 MB of text at a time and returns one value per text for each
    column in `schema`. Only the text column is serialized to Python.
    """
    result_type = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(result_type))

    def compute_chunk_metrics(texts: pa.Array) -> pa.StructArray:
        values = metrics_fn(texts)
        arrays = [pa.array(values[field.name], field.type) for field in arrow_fields]
        return pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    @arrow_udf(result_type)
    def measure_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute_chunk_metrics(chunk) for chunk in chunk_texts(texts)]
        )

    metrics = measure_texts(sanitize_text(column))
    return {name: metrics[name] for name in result_type.names}


def broadcast_if_small(table: DataFrame, row_bytes: int = 64) -> DataFrame:
    """Count a materialized table of fixed-width rows and add a broadcast hint if it is small."""
    return (
        broadcast(table) if table.count() * row_bytes <= MOST_BROADCAST_BYTES else table
    )


def doc_key_columns(docs: DataFrame) -> list[Column]:
    """Return `doc_id` and `text_key`, a composite key that tolerates duplicate or null ids."""
    return [
        docs["doc_id"].cast("long").alias("doc_id"),
        xxhash64(docs["text"]).alias("text_key"),
    ]


def join_on_doc_key(
    docs: DataFrame, table: DataFrame, how: str, join_keys: Sequence[Column] = ()
) -> DataFrame:
    """Join documents to a materialized table on `join_keys`, which default to `doc_key_columns`."""
    doc_id, text_key = join_keys or doc_key_columns(docs)
    join_condition = doc_id.eqNullSafe(table["doc_id"]) & (
        text_key == table["text_key"]
    )
    return docs.join(broadcast_if_small(table), join_condition, how)
