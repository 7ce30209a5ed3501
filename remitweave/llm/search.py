"""Exact top-k lexical search with BM25 ranking.

Only the posting lists of query terms are shuffled, to the task that searches their segment with
the Best Position Algorithm. Each segment returns at most `k` documents per query, which Spark
merges. A pilot sample of segments runs first, and its kth scores let the rest terminate early.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    collect_set,
    desc,
    explode,
    floor,
    lit,
    ln,
    pmod,
    row_number,
    sha2,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from remitweave.llm.best_position import ImpactLists
from remitweave.llm.frames import sanitize_text
from remitweave.llm.inverted_index import ALL_DOCS_TERM, InvertedIndex, extract_terms
from remitweave.scaling.joins import repartition_for_compute
from remitweave.scaling.ordered import scan
from remitweave.scaling.scratch import new_scratch_path, stage

BLOCK_TERMS = 100_000

_PILOT_SAMPLE_INTERVAL = 16
_HIT_SCHEMA = pa.schema(dict.fromkeys(("query", "doc_id", "score"), pa.int64()))


@dataclass(frozen=True)
class BM25Scoring:
    """BM25 in integer arithmetic, so rankings do not depend on summation order.

    Attributes:
        saturation: BM25's k1, in tenths.
        length_share: BM25's b, in hundredths.
    """

    saturation: int = 8
    length_share: int = 75

    def weight(self, doc_freq: Column, documents: int) -> Column:
        """Return a term's non-negative inverse document frequency, in thousandths."""
        return floor(1000 * ln((2 * documents + 2) / (2 * doc_freq + 1)))

    def damping(
        self, doc_lengths: np.ndarray, documents: int, total_length: int
    ) -> np.ndarray:
        """Return each document's length normalization term for the impact denominator."""
        scaled = (
            self.length_share * length * documents // total_length
            for length in doc_lengths.tolist()
        )
        return self.saturation * (
            100 - self.length_share + np.fromiter(scaled, np.int64)
        )

    def impacts(self, term_freqs: np.ndarray, length_norms: np.ndarray) -> np.ndarray:
        """Convert term frequencies to impact scores, in millionths of the term weight."""
        term_freqs = term_freqs.astype(np.int64)
        return 1_000_000_000 * term_freqs // (1000 * term_freqs + length_norms)


def search(
    index: InvertedIndex,
    queries: DataFrame,
    k: int = 10,
    scoring: BM25Scoring = BM25Scoring(),
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """Join each row of `queries` to its top `k` documents, adding `rank`, `doc_id` and `score`.

    Every occurrence of a term in a query's `text` contributes to the score. Ties are broken by
    ascending `doc_id`, nulls last. Only positive scores are returned, so a query may have fewer
    than `k` rows. Null or empty query text returns no rows, as does an empty index. Duplicate
    rows and rows with the same text each get the same results.

    Queries are broadcast in blocks of at most `block_terms` terms plus one query, and each block
    reads the index separately. The block size does not affect the results.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    join_key = sha2(sanitize_text(), 256).alias("key")
    distinct_queries = queries.select(
        join_key, extract_terms(sanitize_text()).alias("terms")
    ).distinct()
    running_totals = {"query": lit(1), "end": size("terms") + 1}
    numbered_queries = scan(distinct_queries, order=["key"], totals=running_totals)
    numbered_queries = stage(
        numbered_queries.withColumn("block", floor(col("end") / block_terms))
    )

    scratch_path = new_scratch_path(queries.sparkSession)
    for block_id in numbered_queries.agg(collect_set("block")).first()[0] or [0]:
        hits = _search_block(
            index, numbered_queries.where(col("block") == block_id), k, scoring
        )
        hits.write.parquet(scratch_path, mode="append")
    all_hits = queries.sparkSession.read.schema(hits.schema).parquet(scratch_path)
    all_hits = all_hits.join(numbered_queries.select("query", "key"), "query")

    base_queries = queries.drop("rank", "doc_id", "score")
    keyed_queries = base_queries.select(join_key, struct("*").alias("row"))
    return keyed_queries.join(all_hits, "key").select(
        "row.*", "rank", "doc_id", "score"
    )


def _search_block(
    index: InvertedIndex, block: DataFrame, k: int, scoring: BM25Scoring
) -> DataFrame:
    """Return ranked hits for a block of queries. The block size bounds every broadcast here."""
    spark = block.sparkSession
    query_terms = (
        block.select("query", explode("terms").alias("term"))
        .groupBy("query", "term")
        .count()
    )
    idf_weights = (
        index.lists.join(broadcast(query_terms), "term", "left_semi")
        .groupBy("term")
        .agg(scoring.weight(F.sum("holders"), index.documents).alias("weight"))
    )
    weighted_terms = query_terms.join(idf_weights.where("weight > 0"), "term")
    weighted_terms = weighted_terms.selectExpr(
        "query", "term", "count * weight AS weight"
    ).toArrow()
    required_terms = pa.table(
        {"term": [ALL_DOCS_TERM, *weighted_terms["term"].unique().to_pylist()]}
    )
    postings = index.lists.join(
        broadcast(spark.createDataFrame(required_terms)), "term", "left_semi"
    )
    queries_bc = spark.sparkContext.broadcast(weighted_terms.sort_by("query"))
    length_norm_fn = partial(
        scoring.damping, documents=index.documents, total_length=index.length
    )

    def find_hits(segment_filter: Column, min_scores: dict[int, int]) -> DataFrame:
        def search_segment(rows: pa.Table) -> pa.Table:
            doc_ids, terms, impact_lists = _open_segment(rows, scoring, length_norm_fn)
            return _search_segment(
                doc_ids, terms, impact_lists, queries_bc, min_scores, k
            )

        partitioned = repartition_for_compute(
            postings.where(segment_filter).drop("occurrences"), "segment"
        )
        return partitioned.groupBy("segment").applyInArrow(
            search_segment, from_arrow_schema(_HIT_SCHEMA)
        )

    is_pilot = pmod(xxhash64("segment"), lit(_PILOT_SAMPLE_INTERVAL)) == 0
    pilot_hits = stage(_rank_top_k(find_hits(is_pilot, {}), k))
    min_scores = dict(
        pilot_hits.where(col("rank") == k).select("query", "score").collect()
    )
    return _rank_top_k(
        pilot_hits.drop("rank").union(find_hits(~is_pilot, min_scores)), k
    )


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    """Rank hits and keep the top `k` per query.

    Spark also applies the limit before the shuffle, so a task emits at most `k` rows per query.
    """
    rank_window = Window.partitionBy("query").orderBy(
        desc("score"), asc_nulls_last("doc_id")
    )
    return hits.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= k
    )


def _open_segment(
    rows: pa.Table, scoring: BM25Scoring, length_norm_fn: partial
) -> tuple[pa.Array, pa.Array, ImpactLists]:
    """Load a segment's document ids, terms and impact-ordered posting lists."""
    all_docs_row = pc.index(rows["term"], ALL_DOCS_TERM).as_py()
    doc_lengths = rows["counts"][all_docs_row].values.to_numpy()
    doc_indices, term_freqs = (
        pc.list_flatten(rows[name]).to_numpy() for name in ("places", "counts")
    )
    impacts = scoring.impacts(term_freqs, length_norm_fn(doc_lengths)[doc_indices])
    impact_lists = ImpactLists(rows["holders"].to_numpy(), doc_indices, impacts)
    return (
        rows["doc_ids"][all_docs_row].values,
        rows["term"].combine_chunks(),
        impact_lists,
    )


def _search_segment(
    doc_ids: pa.Array,
    terms: pa.Array,
    impact_lists: ImpactLists,
    queries_bc: Broadcast,
    min_scores: dict[int, int],
    k: int,
) -> pa.Table:
    matched_terms = queries_bc.value.append_column(
        "list", pc.index_in(queries_bc.value["term"], terms)
    )
    matched_terms = matched_terms.select(["query", "list", "weight"]).drop_null()
    query_ids, list_ids, weights = (
        column.to_numpy().astype(np.int64) for column in matched_terms.columns
    )
    unique_query_ids, starts = np.unique(query_ids, return_index=True)
    hits = []
    for query_id, indices in zip(
        unique_query_ids.tolist(), np.split(np.arange(len(query_ids)), starts[1:])
    ):
        top_k = impact_lists.best(
            list_ids[indices], weights[indices], k, min_scores.get(query_id, 1)
        )
        columns = [
            np.full(len(top_k.docs), query_id),
            doc_ids.take(top_k.docs),
            top_k.scores,
        ]
        hits.append(pa.record_batch(columns, schema=_HIT_SCHEMA))
    return pa.Table.from_batches(hits, _HIT_SCHEMA).combine_chunks()
