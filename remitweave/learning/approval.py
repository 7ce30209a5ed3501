"""Predict the probability that a reviewer approves a case, based on past decisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    isnotnull,
    isnull,
    log10,
    struct,
    try_divide,
    zeroifnull,
)

from remitweave.functions import verdicts
from remitweave.functions.logic import holds
from remitweave.learning.confidence import signal_features
from remitweave.learning.logistic import (
    fit_logistic,
    assign_fold,
    load_weights,
    probability,
    save_weights,
)
from remitweave.operators.cases import CASE_KEY
from remitweave.operators.reviews import APPROVE, REJECT
from remitweave.rules import NEEDS_REVIEW, PARTIAL_MATCH, SUSPICIOUS, Rules
from remitweave.scaling.scratch import stage

L2_PENALTY = 0.0005

_SCORE_BINS = 10_000


def case_features(rules: Rules) -> dict[str, Column]:
    """Build the approval model's features, each scaled to roughly [0, 1]."""
    status = col("status")
    amount_diff = verdicts.amount_gap()
    abs_amount = F.abs(
        verdicts.payment_or_invoice_value("payment_amount", "invoice_amount")
    )
    return {
        **signal_features(),
        "suspicious": status == SUSPICIOUS,
        "needs_review": status == NEEDS_REVIEW,
        "partial": status == PARTIAL_MATCH,
        "orphan": isnull("invoice_id"),
        "unpaid": isnull("payment_id"),
        "late": col("is_late"),
        "overpaid": holds(amount_diff < 0),
        "underpaid": holds(amount_diff > 0),
        "unknown_payer": verdicts.unknown_payer(rules),
        "has_note": isnotnull("note_text"),
        "magnitude": zeroifnull(log10(abs_amount + 1) / 5),
    }


def predict_approval(
    cases_df: DataFrame, valid_events_df: DataFrame, rules: Rules, model_dir: str
) -> DataFrame:
    """Fit on the training fold, save the model, and predict each case's approval probability.

    A case's label is its earliest approve or reject decision.
    """
    first_event = F.min(struct("event_time", "event_id", "decision"))
    labels_df = (
        valid_events_df.filter(col("decision").isin(APPROVE, REJECT))
        .groupBy("case_key")
        .agg(
            first_event["event_id"].alias("event_id"),
            (first_event["decision"] == APPROVE).alias("approved"),
        )
    )
    feature_exprs = case_features(rules)
    examples_df = stage(
        cases_df.select(
            *CASE_KEY,
            verdicts.case_key().alias("case_key"),
            *(expr.alias(name) for name, expr in feature_exprs.items()),
        )
        .join(labels_df, "case_key", "left")
        .withColumn("fold", assign_fold("event_id"))
    )
    spark = cases_df.sparkSession
    features = {name: col(name) for name in feature_exprs}
    train_df = examples_df.filter(col("fold") == "train")
    save_weights(
        spark, fit_logistic(train_df, features, "approved", L2_PENALTY), model_dir
    )
    prediction = probability(load_weights(spark, model_dir), features)
    return examples_df.select(
        *CASE_KEY, "fold", "approved", prediction.alias("probability")
    )


def compute_roc_auc(scored_df: DataFrame) -> DataFrame:
    """Return one row with the test fold's ROC AUC, computed from a fine-grained score histogram."""
    histogram_df = (
        scored_df.filter(col("fold") == "test")
        .groupBy(floor(col("probability") * _SCORE_BINS).alias("step"))
        .agg(
            count_if("approved").alias("approved"),
            count_if(~col("approved")).alias("rejected"),
        )
    )
    negatives_below = (
        F.sum("rejected").over(Window.orderBy("step")) - col("rejected") / 2
    )
    concordant_pairs = F.sum(col("approved") * col("outranked"))
    total_pairs = F.sum("approved").cast("double") * F.sum("rejected")
    return histogram_df.withColumn("outranked", negatives_below).agg(
        zeroifnull(F.sum("approved") + F.sum("rejected")).alias("test_cases"),
        try_divide(concordant_pairs, total_pairs).alias("area_under_roc"),
    )
