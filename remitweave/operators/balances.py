"""Running balances, invoice aging, and month-end and per-vendor summaries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_diff,
    isnotnull,
    isnull,
    lit,
    to_date,
    trunc,
    when,
    zeroifnull,
)

from remitweave.functions.numbers import TOTAL_TYPE, total
from remitweave.functions.verdicts import payment_or_invoice_value, same_currency
from remitweave.operators.report import first_case_value
from remitweave.rules import MATCHED, NEEDS_REVIEW, PARTIAL_MATCH, SUSPICIOUS, UNMATCHED
from remitweave.scaling.ordered import scan

# Maximum days overdue (inclusive) for each aging bucket.
AGING_BUCKETS = {"not_due": 0, "1_30": 30, "31_60": 60, "61_90": 90}

_STATUS_COUNTS = {
    "matched_count": MATCHED,
    "partial_count": PARTIAL_MATCH,
    "review_count": NEEDS_REVIEW,
    "suspicious_count": SUSPICIOUS,
    "unpaid_count": UNMATCHED,
}


def cumulative_settlement(linked: DataFrame) -> DataFrame:
    """Compute the invoice balance after each payment, counting only same-currency payments."""
    is_counted = same_currency() & isnotnull("payment_amount")
    instalments = linked.select(
        "payment_id",
        "invoice_id",
        "payment_seq",
        "invoice_amount",
        is_counted.alias("counted"),
        when(is_counted, col("payment_amount")).otherwise(0).alias("credit"),
    )
    running_totals = scan(
        instalments,
        per=["invoice_id"],
        order=["payment_seq"],
        totals={"payment_no": lit(1), "paid_so_far": col("credit")},
    )
    balance = col("invoice_amount") - col("paid_so_far")
    settlement = (
        when(balance > 0, "open")
        .when(balance == 0, "settled")
        .when(balance < 0, "overpaid")
        .otherwise("unknown")
    )
    return running_totals.select(
        "payment_id",
        "invoice_id",
        "payment_no",
        "counted",
        col("paid_so_far").cast(TOTAL_TYPE),
        balance.cast(TOTAL_TYPE).alias("open_balance"),
        settlement.alias("settlement"),
    )


def open_invoice_aging(
    invoices: DataFrame, linked: DataFrame, as_of_date: date
) -> DataFrame:
    """Aggregate open balances on `as_of_date` by vendor, currency and aging bucket."""
    cutoff = lit(as_of_date.isoformat()).cast("date")
    paid_totals = (
        linked.filter(same_currency() & (to_date("payment_date") <= cutoff))
        .groupBy("invoice_id")
        .agg(F.sum("payment_amount").alias("paid"))
    )
    return (
        invoices.filter(to_date("invoice_date") <= cutoff)
        .join(paid_totals, "invoice_id", "left")
        .withColumn("balance", col("amount") - zeroifnull("paid"))
        .filter(col("balance") > 0)
        .groupBy(
            "vendor",
            "currency",
            _aging_bucket(date_diff(cutoff, "due_date")).alias("bucket"),
        )
        .agg(count("*").alias("invoice_count"), total("balance").alias("open_amount"))
    )


def status_summary(cases: DataFrame) -> DataFrame:
    """Aggregate cases by month, currency and status. Unpaid invoices count in their due month."""
    case_date = to_date(payment_or_invoice_value("payment_date", "due_date"))
    return cases.groupBy(
        trunc(case_date, "month").alias("month_start"),
        payment_or_invoice_value("payment_currency", "invoice_currency").alias(
            "currency"
        ),
        "status",
    ).agg(
        count("*").alias("case_count"),
        count_distinct("invoice_id").alias("invoice_count"),
        count_if("is_late").alias("late_count"),
        total("payment_amount").alias("paid_amount"),
        total(when(isnull("payment_id"), col("invoice_amount"))).alias("unpaid_amount"),
    )


def vendor_scorecard(cases: DataFrame) -> DataFrame:
    """Count each vendor's invoices by reported status, along with total and late payments."""
    per_invoice = (
        cases.filter(isnotnull("invoice_id"))
        .groupBy("invoice_id", "vendor")
        .agg(
            first_case_value("status").alias("status"),
            count("payment_id").alias("payments"),
            count_if("is_late").alias("late_payments"),
        )
    )
    per_vendor = per_invoice.groupBy("vendor").agg(
        count("*").alias("invoice_count"),
        *(
            count_if(col("status") == status).alias(name)
            for name, status in _STATUS_COUNTS.items()
        ),
        F.sum("payments").alias("payment_count"),
        F.sum("late_payments").alias("late_payment_count"),
    )
    return per_vendor.withColumn(
        "auto_match_rate", col("matched_count") / col("invoice_count")
    )


def payment_delay_quantiles(
    linked: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Compute exact per-vendor percentiles of days from due date to payment (negative if early).

    Delays are whole days, so even the largest vendor pre-aggregates to a small histogram.
    """
    delays = linked.select(
        "vendor", date_diff("payment_date", "due_date").alias("days")
    )
    histogram = delays.dropna(subset="days").groupBy("vendor", "days").count()
    vendor_window = Window.partitionBy("vendor")
    cumulative_counts = histogram.withColumns(
        {
            "at_or_below": F.sum("count").over(vendor_window.orderBy("days")),
            "payment_count": F.sum("count").over(vendor_window),
        }
    )

    def percentile(percent: int) -> Column:
        reaches_percentile = col("at_or_below") * 100 >= col("payment_count") * percent
        return F.min(when(reaches_percentile, col("days"))).alias(f"p{percent}_days")

    return cumulative_counts.groupBy("vendor", "payment_count").agg(
        *map(percentile, percentiles)
    )


def _aging_bucket(days_overdue: Column) -> Column:
    bucket = when(days_overdue.isNull(), "no_due_date")
    for name, max_days in AGING_BUCKETS.items():
        bucket = bucket.when(days_overdue <= max_days, name)
    return bucket.otherwise("over_90")
