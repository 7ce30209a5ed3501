"""Suggest the best-matching unpaid invoice for each orphan payment."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log,
    min_by,
    sequence,
    struct,
    when,
)

from remitweave.functions.names import vendor_token
from remitweave.functions.signals import amount_ratio
from remitweave.scaling.joins import lookup
from remitweave.scaling.nearest_names import nearest_names
from remitweave.scaling.ordered import scan
from remitweave.scaling.scratch import run_concurrently, stage

# Scores are doubles, so at or above this amount invoices one cent apart can get the same score.
_IMPRECISE_AMOUNT_THRESHOLD = 10**13


def best_invoices(
    orphans: DataFrame, unpaid: DataFrame, min_ratio: Decimal = Decimal("0.95")
) -> DataFrame:
    """Return each orphan's `payment_id` with its best `invoice_id` and `score`, or nulls if none.

    A candidate must match the orphan's currency and first name token, and have an amount ratio of
    at least `min_ratio`. Its score is the mean of name similarity and amount ratio. Ties go to the
    earliest invoice.

    Candidate pairs are pruned rather than fully enumerated. The amount has little effect on the
    score, so only the vendor spellings most similar to the payer name can rank first. Within one
    spelling only the amount varies, so only the nearest amounts below and above are scored.
    """
    if not 0 < min_ratio <= Decimal("0.99"):
        raise ValueError(f"min_ratio must be above 0 and at most 0.99, not {min_ratio}")
    query_key = struct("currency", "payer_name", "amount").alias("question")
    queries, invoices = run_concurrently(
        orphans.sparkSession,
        lambda: stage(orphans.select("payment_id", query_key)),
        lambda: stage(_candidate_invoices(unpaid)),
    )
    candidates = _nearest_candidates_by_amount(
        queries.select("question.*"), invoices, min_ratio
    )
    paid = col("amount")
    owed = col("offer.amount")
    best_matches = (
        candidates.filter(least(paid, owed) >= greatest(paid, owed) * lit(min_ratio))
        .withColumn("score", (col("similarity") + amount_ratio(paid, owed)) / 2)
        .groupBy(query_key)
        .agg(
            min_by("offer.invoice_id", struct(-col("score"), "offer.seq")).alias(
                "invoice_id"
            ),
            F.max("score").alias("score"),
        )
    )
    return lookup(queries, best_matches, "question").select(
        "payment_id", "invoice_id", "score"
    )


def _candidate_invoices(unpaid: DataFrame) -> DataFrame:
    """Return the earliest unpaid invoice per currency, vendor spelling and positive amount."""
    amount = col("amount")
    # Treat an amount too large to score precisely as its own spelling, so it is always compared.
    spelling = struct(
        "vendor", when(amount >= _IMPRECISE_AMOUNT_THRESHOLD, amount).alias("blurred")
    )
    return (
        unpaid.filter(amount > 0)
        .groupBy("currency", spelling.alias("spelling"), "amount")
        .agg(F.min(struct("seq", "invoice_id", "amount")).alias("offer"))
    )


def _nearest_candidates_by_amount(
    queries: DataFrame, invoices: DataFrame, min_ratio: Decimal
) -> DataFrame:
    """Find the nearest invoice (`offer`) below and above each query amount, per spelling."""
    probes = _candidate_spellings(queries, invoices, min_ratio)
    with_neighbours = scan(
        invoices.unionByName(probes, allowMissingColumns=True),
        per=["currency", "spelling"],
        order=["amount", "payer_name"],
        previous={"below": col("offer")},
        following={"above": col("offer")},
    )
    neighbours = array_compact(array("below", "above"))
    return with_neighbours.filter(isnull("offer")).withColumn(
        "offer", explode(neighbours)
    )


def _candidate_spellings(
    queries: DataFrame, invoices: DataFrame, min_ratio: Decimal
) -> DataFrame:
    """Pair each query with its candidate vendor spellings and their `similarity` to the payer.

    Amounts are bucketed into log-scale bands slightly wider than half the tolerance. Any candidate
    is therefore at most two bands away, and an invoice in the same band is always a candidate, with
    an amount ratio within one band width of the maximum.
    """
    band_width = 0.001 - math.log(min_ratio) / 2
    band = floor(log("amount") / band_width)
    distinct_queries = queries.filter(col("amount") > 0).distinct()
    distinct_queries = distinct_queries.withColumns(
        {"token": vendor_token("payer_name"), "band": band}
    )
    spellings = (
        invoices.withColumn("band", explode(sequence(band - 2, band + 2)))
        .groupBy("currency", "spelling", "band")
        .agg(bool_or(col("band") == band).alias("sets_the_bar"))
        .withColumns(
            {"vendor": col("spelling.vendor"), "token": vendor_token("spelling.vendor")}
        )
    )
    probes = nearest_names(
        distinct_queries, spellings, ["currency", "token", "band"], margin=band_width
    )
    return stage(
        probes.select("currency", "spelling", "amount", "payer_name", "similarity")
    )
