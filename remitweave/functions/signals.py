"""Numeric match signals for payment-invoice pairs, where 1 means an exact match."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnotnull, lit, try_divide, when

from remitweave.functions.names import name_similarity
from remitweave.functions.verdicts import has_invoice_and_payment, same_currency

SIGNAL_COLUMNS = ("name_signal", "currency_signal", "amount_signal")


def amount_ratio(left: Column, right: Column) -> Column:
    """Divide the smaller amount by the larger; null if either is null or the larger is zero."""
    left = left.cast("double")
    right = right.cast("double")
    return when(left < right, try_divide(left, right)).otherwise(
        try_divide(right, left)
    )


def match_signals() -> dict[str, Column]:
    """Return the three signals keyed by column name. A signal is null if it cannot be computed."""
    return {
        "name_signal": name_similarity(col("vendor"), col("payer_name")),
        "currency_signal": when(
            has_invoice_and_payment(), same_currency().cast("double")
        ),
        "amount_signal": amount_ratio(col("invoice_amount"), col("payment_amount")),
    }


def mean_signal() -> Column:
    """Average the non-null signals, summing them in a fixed order."""
    name, currency, amount = (coalesce(signal, lit(0.0)) for signal in SIGNAL_COLUMNS)
    non_null_count = sum(isnotnull(signal).cast("int") for signal in SIGNAL_COLUMNS)
    return try_divide(name + currency + amount, non_null_count)


def clip_signal(signal: Column) -> Column:
    """A signal held to 0..1, which negative amounts can leave; null stays null."""
    return when(signal < 0, 0.0).when(signal > 1, 1.0).otherwise(signal)
