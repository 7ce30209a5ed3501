"""Tests the filter audit against a reference that applies filters sequentially in every order."""

import random
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql.functions import col, lit, when

from remitweave.llm import jobs, statements
from remitweave.llm.filter_audit import (
    PackedCounters,
    audit_filters,
    audit_text_filters,
)
from tests.llm.corpus import (
    query_duckdb,
    to_multiset,
    documents,
    edge_case_rows,
    generate_text,
)

SOURCED_DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def expected_failed_filters(doc_id, text, docs):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    same_text_ids = [
        other_id
        for other_id, other_text, _ in docs
        if (other_text or "") == text and None not in (other_id, doc_id)
    ]
    failures = {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": re.search("[#$%&*|]", text),
        "E": any(other_id < doc_id for other_id in same_text_ids),
    }
    return {filter_id for filter_id, failed in failures.items() if failed}


def expected_audit(docs, labels):
    good_ids, toxic_ids = (
        {row[0] for row in labels if row[n] == 1} - {None} for n in (1, 2)
    )
    evaluated = [
        (source or "", n, expected_failed_filters(n, text or "", docs))
        for n, text, source in docs
    ]
    for group in {source for source, _, _ in evaluated}:
        group_docs, steps, shapley = (
            [row[1:] for row in evaluated if row[0] == group],
            [],
            Counter(),
        )
        for order in map("".join, permutations("ABCDE")):
            remaining = group_docs
            for step, filter_id in enumerate(order, 1):
                removed = [
                    doc_id for doc_id, failed in remaining if filter_id in failed
                ]
                remaining = [doc for doc in remaining if filter_id not in doc[1]]
                redundant = sum(filter_id in failed for _, failed in group_docs) - len(
                    removed
                )
                unique = sum(failed == {filter_id} for _, failed in group_docs)
                removed_by_label = [
                    sum(doc_id in ids for doc_id in removed)
                    for ids in (good_ids, toxic_ids)
                ]
                counts = len(remaining), len(removed), redundant, unique
                steps.append((order, step, filter_id, *counts, removed_by_label))
                shapley[filter_id] += len(removed)
        yield from ((group, *step[:-1], shapley[step[2]], *step[-1]) for step in steps)


def test_job_matches_reference_sql(spark, small_tables):
    expected = query_duckdb(small_tables, statements.FILTER_INTERACTIONS_SQL)
    assert (
        to_multiset(jobs.filter_interactions(spark, small_tables))
        == to_multiset(expected)
        and expected
    )


def test_matches_reference_on_edge_cases_and_threshold_boundaries(wide_spark):
    rng = random.Random(1)
    distinct_words = [f"w{n}" for n in range(100)]
    texts = [" ".join(distinct_words[:count]) for count in (49, 50)]
    texts += [
        " ".join(distinct_words[:count] + ["w0"] * (100 - count)) for count in (64, 65)
    ]
    texts += ["A" + "𝔘" * 19, "A" + "𝔘" * 18, "É" * 20, *"#$%&*|<"]
    texts += [
        (
            generate_text(n, rng.choice([20, 60]))
            + rng.choice([" ", " # ", " " + "Z" * 40])
        )
        * (1 + n % 2)
        for n in range(60)
    ]
    rows = [*enumerate(texts + rng.choices(texts, k=80)), *edge_case_rows()]
    docs = [(*row, rng.choice(["web", "web", "books", "", None])) for row in rows]
    docs.append((2000, " ".join(distinct_words), "faultless"))
    labels = [
        (row[0], *rng.choices([0, 1, None], k=2)) for row in rng.choices(docs, k=150)
    ]
    labels += [(None, 1, 1), (-99, 1, 1)]

    conflicting_columns = dict.fromkeys(
        ("part", "mask", "words", "A", "E", "good", "count"), lit("?")
    )
    input_dfs = documents(wide_spark, docs, SOURCED_DOCUMENTS_SCHEMA), documents(
        wide_spark, labels, LABELS_SCHEMA
    )
    audit = audit_text_filters(
        *(df.withColumns(conflicting_columns) for df in input_dfs)
    )
    assert to_multiset(audit) == to_multiset(expected_audit(docs, labels))


def test_handles_empty_document_and_label_tables(spark):
    empty_labels = documents(spark, [], LABELS_SCHEMA)
    docs = [(1, None, None)]
    assert not audit_text_filters(
        documents(spark, [], SOURCED_DOCUMENTS_SCHEMA), empty_labels
    ).collect()
    audit = audit_text_filters(
        documents(spark, docs, SOURCED_DOCUMENTS_SCHEMA), empty_labels
    )
    assert to_multiset(audit) == to_multiset(expected_audit(docs, []))


def test_audits_custom_predicates(spark):
    failures = {"2": col("id") % 2 == 0, "3": when(col("id") % 3 == 0, True)}
    assert sorted(audit_filters(spark.range(12), failures, lit(7)).collect()) == [
        ("7", "23", 1, "2", 6, 6, 0, 4, 10),
        ("7", "23", 2, "3", 4, 2, 2, 2, 6),
        ("7", "32", 1, "3", 8, 4, 0, 2, 6),
        ("7", "32", 2, "2", 4, 4, 2, 4, 10),
    ]
    with pytest.raises(ValueError, match="1 to 6 filters"):
        audit_filters(spark.range(1), dict.fromkeys("ABCDEFG", lit(True)), lit(""))


def test_packed_counters_reach_max_count_without_overflowing_adjacent_fields():
    counters = PackedCounters(filters=5, losses=2)
    max_count = (2**63 - 1) // 120
    unit_totals = counters.total([(0b1100100, 1)])
    assert unit_totals.shape == (7, 600) and unit_totals.max() == 120
    assert (
        counters.total([(0b1100100, max_count - 1), (0b1100100, 1)])
        == max_count * unit_totals
    ).all()
    with pytest.raises(OverflowError):
        counters.total([(0b1100100, max_count), (0, 1)])
