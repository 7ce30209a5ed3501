"""Training and evaluation jobs. Weights are saved to `model` and test metrics to `quality`."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from remitweave.learning import approval, confidence
from remitweave.ledger import Ledger
from remitweave.operators.assignment import assign_orphans
from remitweave.operators.linking import BY_ID, BY_PO
from remitweave.operators.reviews import valid_events
from remitweave.operators.suggestions import best_invoices
from remitweave.rules import DEFAULT_RULES, Rules
from remitweave.scaling.scratch import run_concurrently, new_scratch_path, stage
from remitweave.sources.feeds import INVOICES, MATCH_LABELS, PAYMENTS, REVIEW_EVENTS
from remitweave.sources.sinks import write_table


def confidence_reliability(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Evaluate rule-based confidence on auditor labels, with precision and recall per threshold."""
    return confidence.reliability(
        _load_labelled_pairs(Ledger.read(spark, data_dir, rules))
    )


def link_accuracy(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute precision and recall for id links, PO links and both orphan matching methods."""
    ledger = Ledger.read(spark, data_dir, rules)
    links = ledger.links
    unmatched_dfs = run_concurrently(
        spark, lambda: stage(ledger.orphans), lambda: stage(ledger.unpaid)
    )
    best_matches, assignments = run_concurrently(
        spark,
        lambda: best_invoices(*unmatched_dfs),
        lambda: assign_orphans(*unmatched_dfs),
    )
    predictions = {
        method: links.filter(links.link_method == method) for method in (BY_ID, BY_PO)
    }
    predictions |= {
        "best_invoice": best_matches.dropna(subset="invoice_id"),
        "assignment": assignments,
    }
    return confidence.accuracy_by_method(predictions, _load_labelled_pairs(ledger))


def confidence_weights(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Tune the weights of the name, currency and amount features on auditor labels."""
    labelled_pairs = _load_labelled_pairs(Ledger.read(spark, data_dir, rules))
    return confidence.tune_weights(
        labelled_pairs, f"{output_dir or new_scratch_path(spark)}/model"
    )


def calibrated_confidence(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Predict a calibrated match probability for linked and labelled payment-invoice pairs."""
    ledger = Ledger.read(spark, data_dir, rules)
    output_dir = output_dir or new_scratch_path(spark)
    scored = confidence.calibrate(
        _load_labelled_pairs(ledger), ledger.linked, rules, f"{output_dir}/model"
    )
    _report_quality(confidence.calibration_error(scored), output_dir)
    return scored.drop("confidence")


def review_approval_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Predict the probability that a reviewer approves each case, without changing its status."""
    cases = Ledger.read(spark, data_dir, rules).cases
    output_dir = output_dir or new_scratch_path(spark)
    events = valid_events(REVIEW_EVENTS.read(spark, data_dir))
    scored = approval.predict_approval(cases, events, rules, f"{output_dir}/model")
    _report_quality(approval.compute_roc_auc(scored), output_dir)
    return scored


def _load_labelled_pairs(ledger: Ledger) -> DataFrame:
    ledger.prepare(INVOICES, PAYMENTS)
    labels = ledger.raw(MATCH_LABELS)
    return confidence.labelled_pairs(
        labels, ledger.invoices, ledger.payments, ledger.rules
    )


def _report_quality(metrics: DataFrame, output_dir: str) -> None:
    metrics_row = write_table(metrics, f"{output_dir}/quality").first()
    logging.getLogger(__name__).info("held-out quality: %s", metrics_row.asDict())
