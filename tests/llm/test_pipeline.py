"""Tests for each pipeline stage, the end-to-end pipeline, and every job on empty tables."""

from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from remitweave.llm import jobs
from remitweave.llm.tokens import read_tokenizer
from remitweave.scaling.scratch import stage
from tests.llm.corpus import to_multiset, documents, edge_case_rows, generate_text

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}
CLEAN_TEXTS = {number: generate_text(number, 400) for number in range(40)}
ITEM = generate_text("item", 25)
PASSAGE = " ".join(CLEAN_TEXTS[4].split()[100:160])
RETAINED_EDGE_CASE_IDS = {
    "quality_rules": [905, 908, 908, 908, None, -5],
    "simhash_near_dedup": [900, 903, 904, 905, 906, 907, 908, 908, None, -5],
}


def write_folder(spark, folder, **tables):
    for name, schema in SCHEMAS.items():
        df = documents(spark, tables.get(name, []), schema)
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    # Synthetic low-quality documents, duplicates and benchmark contamination.
    texts = CLEAN_TEXTS | {
        doc_id: generate_text(doc_id, 300).replace(" ", "### ")
        for doc_id in range(50, 56)
    }
    texts |= {
        60: "too short",
        61: None,
        70: CLEAN_TEXTS[1],
        71: CLEAN_TEXTS[2].replace(" ", "\n", 5),
    }
    texts |= {
        80: f"{generate_text(80, 90)}\n{PASSAGE}",
        81: PASSAGE,
        90: f"{generate_text(90, 90)} {ITEM}",
    }
    return write_folder(
        spark,
        tmp_path_factory.mktemp("planted"),
        documents=[
            (i, text, "xx", None, text and len(text)) for i, text in texts.items()
        ],
        labels=[(doc_id, 1, 0) for doc_id in range(20)],
        benchmark=[(1, ITEM)],
    )


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return write_folder(spark, tmp_path_factory.mktemp("no_rows"))


def test_each_stage_removes_only_its_target_documents(spark, planted):
    docs = jobs.read_table(spark, planted)
    removed_ids_by_stage = [{50, 51, 52, 53, 54, 55, 60, 61}, {70, 71}, {81}, {90}]
    for (_, step), expected in zip(corpus_pipeline.STAGES, removed_ids_by_stage):
        filtered_df = stage(step(spark, docs, planted))
        assert filtered_df.dtypes == docs.dtypes
        assert {r.doc_id for r in docs.collect()} - {
            r.doc_id for r in filtered_df.collect()
        } == expected
        docs = filtered_df
    texts = CLEAN_TEXTS | {80: generate_text(80, 90)}
    assert to_multiset(docs) == to_multiset(
        (i, text, "xx", None, len(text)) for i, text in texts.items()
    )


def test_packed_sequences_decode_to_cleaned_texts(spark, planted):
    tokenizer = Tokenizer.from_str(read_tokenizer())
    tokens_by_doc = {}
    for segment in corpus_pipeline.run(spark, planted).orderBy("start").collect():
        tokens_by_doc.setdefault(segment.doc_id, []).extend(
            np.frombuffer(segment.ids, "<u4").tolist()
        )
    decoded = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    }
    assert decoded == CLEAN_TEXTS | {80: generate_text(80, 90)}


@pytest.mark.parametrize(("name", "step"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_column_name_collisions(
    spark, planted, name, step
):
    colliding_columns = (
        "kept",
        "fingerprint",
        "text_key",
        "n_words",
        "contaminated",
        "ids",
        "`a.b`",
    )
    docs = documents(spark, edge_case_rows()).selectExpr(
        "*", *(f"'mine' AS {c}" for c in colliding_columns)
    )
    result = stage(step(spark, docs, planted))
    ids = [
        row.doc_id for row in result.collect() if name != "packing" or row.start == 0
    ]
    assert Counter(ids) == Counter(
        RETAINED_EDGE_CASE_IDS.get(name) or [row[0] for row in edge_case_rows()]
    )
    if name != "packing":
        assert result.dtypes == docs.dtypes
        assert {tuple(row[2:]) for row in result.collect()} == {
            ("mine",) * len(colliding_columns)
        }


@pytest.mark.parametrize(
    "job",
    [
        jobs.packed_sequences,
        jobs.license_notices,
        jobs.quality_verdicts,
        jobs.toxicity_scores,
        jobs.benchmark_contamination,
        jobs.document_languages,
        jobs.page_texts,
        jobs.document_shards,
        jobs.repeated_passages,
        jobs.simhash_groups,
        jobs.best_documents,
        jobs.filter_interactions,
        jobs.formatted_chats,
        corpus_pipeline.run,
    ],
)
def test_empty_input_produces_empty_output(spark, empty, job):
    result = job(spark, empty)
    assert result.columns and result.collect() == []
