"""Build point-in-time report history for many closes at roughly the cost of one reconciliation.

Closes are indexed from 0, and a *span* is the half-open interval [`since`, `until`) of closes.
Each ID is accepted during a single span. A payment is linked to one invoice for a span, and that
case is assessed once regardless of the span's length. A record changes exactly at the span
boundaries of its cases, so versions are aggregated directly, without a snapshot for each close.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    exists,
    explode,
    get,
    inline,
    isnull,
    least,
    lit,
    map_from_entries,
    max_by,
    min_by,
    sequence,
    size,
    sort_array,
    struct,
    to_date,
    transform,
    try_element_at,
    when,
)

from remitweave.operators import intake, linking
from remitweave.operators.cases import (
    add_unpaid_invoices,
    assess_cases,
    join_payments_to_invoices,
)
from remitweave.operators.notes import choose_notes
from remitweave.operators.report import RECORD_KEY, RECORD_VALUES, roll_up
from remitweave.rules import Rules
from remitweave.scaling.joins import semi_join, find_hot_keys, lookup
from remitweave.scaling.scratch import run_concurrently, stage
from remitweave.sources.feeds import INVOICES, PAYMENTS, Feed


def record_versions(
    invoices: DataFrame,
    payments: DataFrame,
    scoped_notes: DataFrame,
    closing_days: Sequence[date],
    rules: Rules,
) -> DataFrame:
    """Return every version of each report record (SCD Type 2).

    `valid_from` is inclusive; `valid_to` is exclusive, or null for a current version. Each close
    includes all notes and the raw rows dated on or before its closing day. The last close includes
    all rows, even undated ones. Duplicates and conflicts are evaluated within each close's rows.
    """
    days = sorted(set(closing_days))
    if not days:
        raise ValueError("give at least one closing day")
    spark = invoices.sparkSession
    get_accepted_spans = partial(_accepted_spans, days=days)
    invoices = get_accepted_spans(invoices, INVOICES, "invoice_date")
    payment_refs = linking.with_quoted_ids(
        get_accepted_spans(payments, PAYMENTS, "payment_date"), rules
    )
    invoices, payment_refs = run_concurrently(
        spark, partial(stage, invoices), partial(stage, payment_refs)
    )
    routes, note_choices = run_concurrently(
        spark,
        lambda: _route_payments_by_span(payment_refs, invoices),
        lambda: choose_notes(invoices, scoped_notes),
    )

    invoice_periods = _with_periods(note_choices.invoices, routes.payments)
    periods_in_span = F.filter(
        "periods", lambda period: _span_contains(col("span"), period["since"])
    )
    links = join_payments_to_invoices(
        routes.payments, invoice_periods.drop("unpaid"), routes.busy_ids
    )
    links = links.withColumn("periods", coalesce(periods_in_span, array("span")))
    unpaid = (
        invoice_periods.filter("size(unpaid) > 0")
        .withColumn("periods", col("unpaid"))
        .drop("unpaid")
    )
    cases = assess_cases(
        linking.with_note_texts(
            add_unpaid_invoices(links, unpaid), routes, note_choices
        ),
        rules,
    )

    versions = roll_up(cases.withColumn("period", explode("periods")), per=["period"])
    bounds = {"valid_from": "period.since", "valid_to": "period.until"}
    validity_cols = (
        get(lit(days), close).alias(name) for name, close in bounds.items()
    )
    return versions.select(*RECORD_KEY, *validity_cols, *RECORD_VALUES)


def as_of(versions: DataFrame, day: date) -> DataFrame:
    """Return the report for the latest close on or before `day`; empty before the first close."""
    is_effective = (col("valid_from") <= day) & coalesce(
        col("valid_to") > day, lit(True)
    )
    return versions.filter(is_effective).drop("valid_from", "valid_to")


def _accepted_spans(
    rows: DataFrame, feed: Feed, dated_by: str, days: list[date]
) -> DataFrame:
    """Return each ID that is accepted at any close, with its content and validity `span`.

    Rows of one ID that first appear at different closes have different dates, so the later row is
    always a conflict.
    """
    row_date = to_date(dated_by)
    earlier_closes = F.filter(
        lit(days), lambda closing_day: row_date.isNull() | (closing_day < row_date)
    )
    with_first_close = rows.withColumn(
        "since", least(size(earlier_closes), lit(len(days) - 1))
    )
    checked_ids = intake.detect_id_conflicts(with_first_close, feed, per=["since"])
    second_close = get(sort_array(collect_list("since")), 1)
    per_id = checked_ids.groupBy(feed.id_column).agg(
        min_by(struct(*checked_ids.columns), "since").alias("first"),
        coalesce(second_close, lit(len(days))).alias("until"),
    )
    spans = per_id.select("first.*", _span(col("first.since"), col("until")))
    return intake.accepted(spans.drop("since"))


def _route_payments_by_span(
    payment_refs: DataFrame, invoices: DataFrame
) -> linking.Routes:
    """Route payments, with one row per maximal `span` of constant (possibly null) `invoice_id`."""
    with_po = semi_join(
        invoices, payment_refs.selectExpr("quoted_po AS po_number"), "po_number"
    )
    po_owners = (
        with_po.withColumn("close", explode(_closes_in_span(col("span"))))
        .groupBy("po_number", "close")
        .agg(max_by("invoice_id", "seq").alias("owner"))
        .groupBy(col("po_number").alias("quoted_po"))
        .agg(map_from_entries(collect_list(struct("close", "owner"))).alias("owners"))
    )
    invoice_spans = invoices.selectExpr(
        "invoice_id AS quoted_invoice_id", "span AS known"
    )
    salt_options = {
        "spread_by": "seq",
        "hot_keys": linking.find_hot_references(payment_refs),
    }
    candidates = lookup(
        payment_refs.dropna(subset="quoted_po"), po_owners, "quoted_po", **salt_options
    )
    candidates = candidates.unionByName(
        payment_refs.filter(isnull("quoted_po")), allowMissingColumns=True
    )
    candidates = lookup(candidates, invoice_spans, "quoted_invoice_id", **salt_options)

    def resolve_invoice_id(close: Column) -> Column:
        id_match = when(_span_contains(col("known"), close), col("quoted_invoice_id"))
        return coalesce(id_match, try_element_at("owners", close))

    def is_route_change(close: Column) -> Column:
        has_changed = (close == col("span.since")) | ~resolve_invoice_id(
            close
        ).eqNullSafe(resolve_invoice_id(close - 1))
        return _span_contains(col("span"), close) & has_changed

    def build_route_span(close: Column, index: Column) -> Column:
        until = coalesce(get("moves", index + 1), "span.until")
        return struct(
            resolve_invoice_id(close).alias("invoice_id"), _span(close, until)
        )

    id_boundaries = sort_array(
        array_distinct(array("span.since", "known.since", "known.until"))
    )
    candidate_closes = when(isnull("owners"), id_boundaries).otherwise(
        _closes_in_span(col("span"))
    )
    with_changes = candidates.withColumn(
        "moves", F.filter(candidate_closes, is_route_change)
    )
    payment_cols = payment_refs.drop("span").columns
    route_spans = stage(
        with_changes.select(*payment_cols, inline(transform("moves", build_route_span)))
    )
    return linking.Routes(
        route_spans,
        find_hot_keys(route_spans, "invoice_id") if salt_options["hot_keys"] else {},
    )


def _with_periods(invoices: DataFrame, route_spans: DataFrame) -> DataFrame:
    """Split each invoice's span into `periods` with a constant set of payments.

    Periods with no payments are also listed in `unpaid`.
    """
    by_invoice = route_spans.dropna(subset="invoice_id").groupBy("invoice_id")
    with_paid_spans = invoices.join(
        by_invoice.agg(collect_set("span").alias("paid")), "invoice_id", "left"
    )
    boundaries = concat(array("span.since", "span.until"), "paid.since", "paid.until")
    starts = F.slice("ends", 1, size("ends") - 1)

    def is_unpaid(period: Column) -> Column:
        return ~exists("paid", lambda span: _span_contains(span, period["since"]))

    return (
        with_paid_spans.withColumn("paid", coalesce("paid", array()))
        .withColumn("ends", sort_array(array_distinct(boundaries)))
        .withColumn(
            "periods",
            transform(starts, lambda start, i: _span(start, get("ends", i + 1))),
        )
        .withColumn("unpaid", F.filter("periods", is_unpaid))
        .drop("span", "paid", "ends")
        .transform(stage)
    )


def _span(since: Column, until: Column) -> Column:
    return struct(since.alias("since"), until.alias("until")).alias("span")


def _closes_in_span(span: Column) -> Column:
    return sequence(span["since"], span["until"] - 1)


def _span_contains(span: Column, close: Column) -> Column:
    return (span["since"] <= close) & (close < span["until"])
