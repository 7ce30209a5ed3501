"""Evaluate the rule-based confidence against auditor labels and train a calibrated model."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    rint,
    try_divide,
    when,
)

from remitweave.functions.logic import holds
from remitweave.functions.signals import clip_signal
from remitweave.learning.logistic import (
    fit_logistic,
    assign_fold,
    load_weights,
    probability,
    save_weights,
)
from remitweave.operators.cases import join_payments_to_invoices, score
from remitweave.rules import Rules
from remitweave.scaling.joins import lookup
from remitweave.scaling.scratch import stage_with_metrics, stage

PAIR_KEY = ["payment_id", "invoice_id"]
WEIGHT_L2_PENALTY = 0.0005

_EVIDENCE_COLUMNS = ("name_signal", "currency_signal", "amount_signal", "confidence")


def labelled_pairs(
    labels_df: DataFrame, invoices_df: DataFrame, payments_df: DataFrame, rules: Rules
) -> DataFrame:
    """Return the latest label and the signals for each labelled, valid payment-invoice pair."""
    latest_labels_df = (
        labels_df.filter(col("is_match").isin(0, 1))
        .dropna(subset=PAIR_KEY)
        .groupBy(PAIR_KEY)
        .agg(
            F.max("label_id").alias("label_id"),
            max_by("is_match", "label_id").alias("is_match"),
        )
    )
    pairs_df = join_payments_to_invoices(
        lookup(latest_labels_df, payments_df, "payment_id", how="inner"), invoices_df
    )
    scored_df = score(pairs_df.filter(isnotnull("invoice_id")), rules)
    return scored_df.select(*PAIR_KEY, "label_id", "is_match", *_EVIDENCE_COLUMNS)


def accuracy_by_method(
    pairs_by_method: Mapping[str, DataFrame], labelled_df: DataFrame
) -> DataFrame:
    """Count the proposed, labelled and correct pairs for each matching method.

    A label applies only to its own pair. `precision` is the fraction of labelled proposals that are
    correct, and `recall` is the fraction of all positive pairs that the method finds. Each is null
    when its denominator is zero.
    """
    labels_df, (positive_count,) = stage_with_metrics(
        labelled_df.select(*PAIR_KEY, "is_match"), F.sum("is_match")
    )
    method_dfs = (
        pairs_by_method[name].select(lit(name).alias("method"), *PAIR_KEY)
        for name in pairs_by_method
    )
    joined_df = reduce(DataFrame.union, method_dfs).join(labels_df, PAIR_KEY, "left")
    method_names_df = labels_df.sparkSession.range(1).select(
        explode(lit([*pairs_by_method])).alias("method")
    )
    true_positives = count_if(col("is_match") == 1)
    return (
        joined_df.unionByName(method_names_df, allowMissingColumns=True)
        .groupBy("method")
        .agg(
            count("payment_id").alias("proposed_count"),
            count("is_match").alias("judged_count"),
            true_positives.alias("right_count"),
            try_divide(true_positives, count("is_match")).alias("precision"),
            try_divide(true_positives, lit(positive_count or 0)).alias("recall"),
        )
    )


def reliability(labelled_df: DataFrame) -> DataFrame:
    """Compute each 0.01 confidence bin's match rate, and precision and recall at that threshold."""
    confidence_bin = (
        rint(clip_signal(col("confidence")) * 100).cast("int").alias("band")
    )
    bins_df = labelled_df.groupBy(confidence_bin).agg(
        count("*").alias("pair_count"), F.sum("is_match").alias("match_count")
    )
    # These unpartitioned windows run over at most 101 bins, not the individual pairs.
    cumulative_window = Window.orderBy(desc("band"))
    true_positives = F.sum("match_count").over(cumulative_window)
    return bins_df.withColumns(
        {
            "match_rate": col("match_count") / col("pair_count"),
            "precision_from": true_positives
            / F.sum("pair_count").over(cumulative_window),
            "recall_from": try_divide(
                true_positives, F.sum("match_count").over(Window.partitionBy())
            ),
        }
    )


def signal_features() -> dict[str, Column]:
    """Return the three signals clipped to [0, 1], imputing nulls with a neutral 0.5."""
    return {
        name: coalesce(clip_signal(col(f"{name}_signal")), lit(0.5))
        for name in ("name", "currency", "amount")
    }


def calibration_features() -> dict[str, Column]:
    """Return the signals plus threshold, interaction and missing-value features.

    The signals are nonlinear: an exact amount is far more predictive than a close one.
    """
    signals = signal_features()
    same_party = holds(col("name_signal") > 0.8)
    same_amount = holds(col("amount_signal") == 1)
    return {
        **signals,
        "same_party": same_party,
        "same_amount": same_amount,
        "close_amount": signals["amount"] >= 0.95,
        "same_party_and_amount": same_party & same_amount,
        "amount_of_same_party": when(same_party, signals["amount"]).otherwise(0),
        "name_unknown": isnull("name_signal"),
        "amount_unknown": isnull("amount_signal"),
    }


def tune_weights(labelled_df: DataFrame, model_dir: str) -> DataFrame:
    """Fit and save one weight per signal. The result is empty unless both classes are present."""
    spark = labelled_df.sparkSession
    labelled_df = stage(labelled_df)
    pair_count, match_count = labelled_df.selectExpr(
        "count(*)", "count_if(is_match = 1)"
    ).first()
    if match_count in (0, pair_count):
        return spark.createDataFrame(
            [], "term string, weight double, pair_count bigint"
        )
    weights = fit_logistic(
        labelled_df, signal_features(), "is_match", WEIGHT_L2_PENALTY
    )
    weights_df = save_weights(spark, weights, model_dir)
    return weights_df.withColumn("pair_count", lit(pair_count).cast("bigint"))


def calibrate(
    labelled_df: DataFrame, linked_df: DataFrame, rules: Rules, model_dir: str
) -> DataFrame:
    """Fit on the training fold, save the model, and score all linked and labelled pairs."""
    spark = labelled_df.sparkSession
    features = calibration_features()
    labelled_df = stage(labelled_df)
    train_df = labelled_df.filter(assign_fold("label_id") == "train")
    save_weights(
        spark,
        fit_logistic(train_df, features, "is_match", WEIGHT_L2_PENALTY),
        model_dir,
    )

    unlabelled_df = score(linked_df, rules).join(labelled_df, PAIR_KEY, "left_anti")
    pairs_df = labelled_df.unionByName(
        unlabelled_df.select(*PAIR_KEY, *_EVIDENCE_COLUMNS), allowMissingColumns=True
    )
    return pairs_df.select(
        *PAIR_KEY,
        assign_fold("label_id").alias("fold"),
        "is_match",
        probability(load_weights(spark, model_dir), features).alias("probability"),
        "confidence",
    )


def calibration_error(scored_df: DataFrame) -> DataFrame:
    """Return one row with the test fold's Brier score (MSE) for the model and for the rules."""

    def mean_squared_error(prediction: Column) -> Column:
        return avg(F.pow(prediction - col("is_match"), 2))

    return scored_df.filter(col("fold") == "test").agg(
        count("*").alias("test_pairs"),
        mean_squared_error(col("probability")).alias("model_error"),
        mean_squared_error(clip_signal(col("confidence"))).alias("rule_error"),
        avg("probability").alias("mean_probability"),
        avg("is_match").alias("match_rate"),
    )
