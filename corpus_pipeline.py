"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory containing
`labels` and `benchmark`. Every stage but the last returns exactly its input columns, whatever their
names. Empty input produces empty output, and long texts are never truncated. Stages can run
independently, so each one lowers the Arrow batch size unless it is already set on the session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from remitweave.llm.decontamination import drop_contaminated
from remitweave.llm.frames import limit_arrow_batch_size
from remitweave.llm.jobs import describe_sequences, read_table
from remitweave.llm.packing import pack_documents
from remitweave.llm.quality import drop_low_quality, select_trusted_docs
from remitweave.llm.repeats import drop_repeated_passages
from remitweave.llm.simhash import drop_near_duplicates
from remitweave.scaling.scratch import stage


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or dissimilar to the trusted documents.

    Null and empty texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    limit_arrow_batch_size(spark)
    return drop_low_quality(
        docs, select_trusted_docs(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group.

    Null ids sort last. Null, empty and blank texts form a single group.
    """
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove 50-word passages that also occur in a document with a smaller id.

    Documents whose entire text is removed are dropped. Null ids sort last, and rows that share an
    id are not deduplicated against each other. Null and empty input texts are kept. If present,
    `n_chars` is updated to the new length.
    """
    limit_arrow_batch_size(spark)
    deduped_df = drop_repeated_passages(docs, window=50)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    limit_arrow_batch_size(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into token id sequences of power-of-two length.

    A null or empty text produces only the end-of-text token.
    """
    limit_arrow_batch_size(spark)
    return describe_sequences(pack_documents(docs, max_length=1024))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeats),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing intermediate results to shared storage."""
    docs = read_table(spark, sf_dir)
    *cleaning_stages, (_, final_stage_fn) = STAGES
    for _, stage_fn in cleaning_stages:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return final_stage_fn(spark, docs, sf_dir)
