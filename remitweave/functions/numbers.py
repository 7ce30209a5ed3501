"""Exact monetary sums, amount formatting and deterministic rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, signum, when, zeroifnull

BALANCE_TYPE = "decimal(19,2)"
TOTAL_TYPE = "decimal(38,2)"

# Shown in explanations in place of a null amount or currency.
MISSING_PLACEHOLDER = "nan"

_VELTKAMP_SPLIT_FACTOR = 2.0**27 + 1
_CENT_PRECISION_LIMIT = 2.0**46


def total(amount: Column | str) -> Column:
    """Aggregate the non-null amounts into an exact sum, or 0 if there are none."""
    return zeroifnull(F.sum(amount)).cast(TOTAL_TYPE)


def format_nullable(value: Column | str) -> Column:
    """Replace a null string with a placeholder for display."""
    return coalesce(value, lit(MISSING_PLACEHOLDER))


def printed_amount(amount: Column) -> Column:
    """Format with one or two decimals as needed and no scientific notation: 1490.0, 12.5, 12.55."""
    one_decimal = amount.cast("decimal(18,1)")
    short_form = when(one_decimal == amount, one_decimal.cast("string"))
    return format_nullable(short_form.otherwise(amount.cast("string")))


def round_to_hundredths(value: Column) -> Column:
    """Round the exact binary value of a double to two decimal places, ties to even.

    Spark's built-in rounding uses the shortest decimal representation, so it rounds the double
    0.975, which is just below the tie, up to 0.98. Multiplying by 100 can also produce a false
    tie. Dekker's exact product (1971) recovers the multiplication's rounding error, whose sign
    determines which side of the tie the value is on.

    `value` is referenced several times, so pass a column rather than an expensive expression.
    """
    scaled = value * 100
    split_product = value * _VELTKAMP_SPLIT_FACTOR
    high_part = split_product - (split_product - value)
    error = (high_part * 100 - scaled) + (value - high_part) * 100
    is_tie = F.abs(scaled - rint(scaled)) == 0.5
    rounded = rint(when(is_tie, scaled + signum(error) / 2).otherwise(scaled)) / 100
    return when(F.abs(value) < _CENT_PRECISION_LIMIT, rounded).otherwise(value)
