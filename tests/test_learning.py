"""Test the trained models on single-class labels, nulls and extreme amounts."""

import numpy as np
import pytest
from remitweave.plans import modelling
from tests.support import run_reference_sql, collect_dicts, read_table, write_tables


def write_modified_tables(data_dir, output_dir, table_name, transform_row):
    tables = {
        table: read_table(data_dir, table)
        for table in ("invoices", "payments", "notes")
    }
    return write_tables(
        output_dir,
        {**tables, table_name: map(transform_row, read_table(data_dir, table_name))},
    )


def probabilities(scored_rows):
    return {
        (row["invoice_id"], row["payment_id"]): row["probability"]
        for row in scored_rows
    }


def get_signals_by_pair(data_dir):
    return {
        (r["invoice_id"], r["payment_id"]): r
        for r in run_reference_sql("pair_signals", data_dir)
    }


def get_labels_by_pair(data_dir):
    return {
        (r["invoice_id"], r["payment_id"]): r
        for r in run_reference_sql("labelled_pairs", data_dir)
    }


def fold(label_id):
    return "unlabelled" if label_id is None else "train" if label_id % 5 else "test"


def test_single_class_labels_produce_probabilities_but_no_weights(
    spark, small_tables, tmp_path
):
    data_dir = write_modified_tables(
        small_tables, tmp_path, "match_labels", lambda r: {**r, "is_match": 1}
    )
    assert modelling.confidence_weights(spark, data_dir).isEmpty()
    scored_rows = collect_dicts(modelling.calibrated_confidence(spark, data_dir))
    assert scored_rows and all(0.5 < row["probability"] < 1 for row in scored_rows)


@pytest.mark.parametrize(
    "job", [modelling.calibrated_confidence, modelling.review_approval_model]
)
def test_nulls_and_extreme_amounts_produce_valid_probabilities(
    spark, awkward_tables, job
):
    scored_rows = collect_dicts(job(spark, awkward_tables))
    assert scored_rows and all(0 <= row["probability"] <= 1 for row in scored_rows)
