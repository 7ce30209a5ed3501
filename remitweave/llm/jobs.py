"""Jobs that run each corpus operator on a directory of Parquet tables with production settings.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality,
toxic), `benchmark` (item_id, text), `pages` (page_id, url, html) and `conversations` (conv_id,
turn, role, text). Most jobs return compact reports with checksums in place of texts and token
ids; call the operators directly for the full output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    inline_outer,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    trim,
)

from remitweave.llm.chat import format_chats, assemble_conversations
from remitweave.llm.chat_layouts import normalize_turns
from remitweave.llm.decontamination import contamination_report
from remitweave.llm.filter_audit import audit_text_filters
from remitweave.llm.inverted_index import build_index
from remitweave.llm.language import fit_language_model, identify_language
from remitweave.llm.licenses import scan_licenses
from remitweave.llm.main_text import extract_main_text
from remitweave.llm.packing import pack_documents
from remitweave.llm.quality import score_quality, select_trusted_docs
from remitweave.llm.repeats import remove_repeated_passages
from remitweave.llm.search import search
from remitweave.llm.sharding import assign_shards
from remitweave.llm.simhash import near_duplicate_groups
from remitweave.llm.toxicity import fit_toxicity_model, score_toxicity
from remitweave.scaling.scratch import stage

SHARDS = 16
SHARD_DIMENSIONS = ("lang", "source", "size")


def read_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of 1, 2, 4, ... 1024 tokens and checksum their token ids."""
    return describe_sequences(pack_documents(read_table(spark, data_dir))).drop("ids")


def describe_sequences(sequences: DataFrame) -> DataFrame:
    """Add `ids_crc32` to packed chunks. Each chunk fills a whole sequence, so `offset` is 0."""
    return sequences.selectExpr(
        *("doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"),
        *("sequence_id", "0L AS offset", "batch", "ids"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per confirmed notice. Documents with none get one row with a null license."""
    scanned = scan_licenses(read_table(spark, data_dir))
    return scanned.select("doc_id", "license_cue", inline_outer("notices")).withColumn(
        "differences", array_join("differences", "; ")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics and verdicts, using documents labelled good as the trusted set."""
    docs = read_table(spark, data_dir)
    trusted_docs = select_trusted_docs(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, trusted_docs).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "log_ratio"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels in the `held_out` quarter are not used in training."""
    docs = read_table(spark, data_dir)
    held_out = _in_fold(2, of=4)
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select("doc_id", held_out, "score", "predicted")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, verbatim or with changed values."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return contamination_report(read_table(spark, data_dir), benchmark)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The `held_out` third is not used in training."""
    docs = read_table(spark, data_dir)
    held_out = _in_fold(1, of=3)
    predictions = identify_language(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select("doc_id", held_out, "lang_pred", "score", "ambiguous")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a slot in one of 16 shards, clustered by language, source and size.

    `law` is the balancing criterion, here row count. Changing the number of shards shifts the
    shard boundaries, so `grown_shard` is always null.
    """
    content = coalesce("text", lit("")).cast("binary")
    doc_metadata = read_table(spark, data_dir).select(
        *("doc_id", "lang", "source"),
        (length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
    )
    return assign_shards(stage(doc_metadata), SHARD_DIMENSIONS, SHARDS).selectExpr(
        *("doc_id", "size", "text_crc32", "'rows' AS law", "shard", "slot"),
        *("int(NULL) AS grown_shard", "curve_index"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, count words in 50-word passages seen in earlier documents; hash the rest."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir).select("doc_id", "text")
    )
    single_spaced = regexp_replace(
        coalesce("text", lit("")), r"\s{2,}|[\x09-\x0D]", " "
    )
    digest = sha2(trim(single_spaced), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir))
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 matching documents for each benchmark item."""
    index = build_index(read_table(spark, data_dir))
    hits = search(index, read_table(spark, data_dir, "benchmark"), k=10)
    return hits.select("item_id", "rank", "doc_id", "score")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per source, what the five text filters remove at each step of every ordering."""
    audit = audit_text_filters(
        read_table(spark, data_dir), read_table(spark, data_dir, "labels")
    )
    return audit.select(
        *(
            "part",
            "filter_order",
            "step",
            "kept",
            "removed",
            "redundant",
            "unique_fails",
        ),
        *("good_lost", "toxic_lost", "shapley", "filter"),
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with the spans of the assistant's responses."""
    records = normalize_turns(read_table(spark, data_dir, "conversations"))
    return format_chats(assemble_conversations(records))


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership by the id's CRC32, reproducible in any tool. Null ids match no fold."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % of).eqNullSafe(fold).alias("held_out")
