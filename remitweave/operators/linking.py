"""Link payments to invoices using the identifiers in each payment's reference."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    posexplode_outer,
    size,
    when,
)

from remitweave.functions.identifiers import (
    extract_invoice_ids,
    quoted_invoice_id,
    quoted_po,
)
from remitweave.functions.logic import holds
from remitweave.functions.signals import match_signals
from remitweave.functions.verdicts import case_key
from remitweave.operators.cases import (
    add_unpaid_invoices,
    assess_cases,
    join_payments_to_invoices,
)
from remitweave.operators.notes import NoteChoices
from remitweave.rules import Rules
from remitweave.scaling.joins import semi_join_any, find_hot_keys, lookup, anti_join
from remitweave.scaling.scratch import materialize

BY_ID = "id"
BY_PO = "po"
UNLINKED = "none"


def with_quoted_ids(payments: DataFrame, rules: Rules) -> DataFrame:
    """Add `quoted_invoice_id` and `quoted_po`, extracted from each payment's reference."""
    return payments.withColumns(
        {
            "quoted_invoice_id": quoted_invoice_id("reference", rules.id_digits),
            "quoted_po": quoted_po("reference", rules.id_digits),
        }
    )


def quoted_invoices(payment_refs: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return the invoices referenced by ID or PO, the only ones needed to link these payments."""
    ids = payment_refs.select("quoted_invoice_id")
    po_numbers = payment_refs.select("quoted_po")
    return semi_join_any(
        invoices, {"invoice_id": ids, "po_number": po_numbers}, spread_by="seq"
    )


def latest_invoice_per_po(invoices: DataFrame) -> DataFrame:
    """Return the latest invoice for each PO number, which receives payments matched by that PO."""
    return (
        invoices.filter(isnotnull("po_number"))
        .groupBy("po_number")
        .agg(
            max_by("invoice_id", "seq").alias("invoice_id"),
            count("*").alias("invoice_count"),
        )
    )


class Routes(NamedTuple):
    """Payments with their single candidate `invoice_id`, and the invoice IDs that are hot keys."""

    payments: DataFrame
    busy_ids: dict[str, int]


def find_hot_references(
    payment_refs: DataFrame, payment_count: float = math.inf
) -> dict[str, int]:
    """Find heavily referenced invoice IDs and PO numbers, in the `hot_keys` format of `lookup`."""
    references = payment_refs.select(
        explode(array("quoted_invoice_id", "quoted_po")).alias("quote")
    )
    return find_hot_keys(references, "quote", most_rows=payment_count)


def route_payments(
    payment_refs: DataFrame, invoices: DataFrame, payment_count: float = math.inf
) -> Routes:
    """Resolve each payment's target invoice from the identifiers it references.

    The target is the referenced invoice, which may not exist. If it does not and a PO is
    referenced, the target is that PO's latest invoice, and `po_invoice_count` is the number of
    invoices with that PO. Few payments reference a PO, and only those are shuffled here.
    `payment_refs` is scanned several times; one scan is skipped if `payment_count` is too low for
    a hot key to exist.
    """
    known_ids = invoices.selectExpr(
        "invoice_id AS quoted_invoice_id", "invoice_id AS known_id"
    )
    po_owners = latest_invoice_per_po(invoices).toDF(
        "quoted_po", "po_owner", "po_invoice_count"
    )

    hot_keys = find_hot_references(payment_refs, payment_count)
    with_po = payment_refs.filter(isnotnull("quoted_po"))
    for lookup_df, join_key in (
        (po_owners, "quoted_po"),
        (known_ids, "quoted_invoice_id"),
    ):
        with_po = lookup(
            with_po, lookup_df, join_key, spread_by="seq", hot_keys=hot_keys
        )
    with_po = with_po.withColumn("invoice_id", coalesce("known_id", "po_owner"))
    routed = (
        payment_refs.filter(isnull("quoted_po"))
        .withColumn("invoice_id", col("quoted_invoice_id"))
        .unionByName(
            materialize(with_po.drop("known_id", "po_owner")), allowMissingColumns=True
        )
    )
    return Routes(routed, find_hot_keys(routed, "invoice_id") if hot_keys else {})


def link_payments(routes: Routes, invoices: DataFrame) -> DataFrame:
    """Join each payment to its invoice and add `link_method`: 'id', 'po' or 'none'."""
    method = (
        when(isnull("invoice_id"), UNLINKED)
        .when(col("invoice_id") == col("quoted_invoice_id"), BY_ID)
        .otherwise(BY_PO)
    )
    return join_payments_to_invoices(
        routes.payments, invoices, routes.busy_ids
    ).withColumn("link_method", method)


def unpaid_invoices(routes: Routes, invoices: DataFrame) -> DataFrame:
    """Return the invoices with no linked payment."""
    return anti_join(invoices, routes.payments, "invoice_id")


def assemble_cases(
    routes: Routes, note_choices: NoteChoices, rules: Rules
) -> DataFrame:
    """Build a classified, scored and explained case for each payment and each unpaid invoice."""
    links = link_payments(routes, note_choices.invoices)
    unpaid = unpaid_invoices(routes, note_choices.invoices)
    return assess_cases(
        with_note_texts(add_unpaid_invoices(links, unpaid), routes, note_choices), rules
    )


def with_note_texts(
    cases: DataFrame, routes: Routes, note_choices: NoteChoices
) -> DataFrame:
    """Add the text and source of each case's note."""
    return note_choices.with_busy_invoices(routes.busy_ids).add_texts(
        cases, case_key(), match_signals()
    )


def orphan_payments(links: DataFrame) -> DataFrame:
    """Return the unmatched payments with a `reason`: a missing or unknown identifier."""
    has_no_identifier = isnull("quoted_invoice_id") & isnull("quoted_po")
    reason = when(has_no_identifier, "no_identifier").otherwise("unknown_identifier")
    return links.filter(isnull("invoice_id")).select(
        "payment_id",
        col("payment_seq").alias("seq"),
        "payment_date",
        "payer_name",
        col("payment_currency").alias("currency"),
        col("payment_amount").alias("amount"),
        "reference",
        reason.alias("reason"),
    )


def invoice_mentions(payments: DataFrame, rules: Rules) -> DataFrame:
    """Return one row per payment and referenced `invoice_id`, numbered in order of appearance."""
    mentioned_ids = extract_invoice_ids("reference", rules.id_digits)
    return (
        payments.withColumn("mentioned", mentioned_ids)
        .withColumn("mention_count", size("mentioned"))
        # A non-outer explode makes Spark infer an empty-array filter, running the regex twice more.
        .select("*", posexplode_outer("mentioned").alias("place", "invoice_id"))
        .dropna(subset="invoice_id")
        .withColumn("mention_no", col("place") + 1)
        .drop("mentioned", "place")
    )


def remittance_mentions(routes: Routes, invoices: DataFrame, rules: Rules) -> DataFrame:
    """Return each payment's invoice mentions, flagging whether the invoice exists and is linked."""
    links = link_payments(routes, invoices).withColumnRenamed("invoice_id", "linked_id")
    mentions = invoice_mentions(links, rules)
    known_ids = invoices.select("invoice_id", lit(True).alias("is_known"))
    salt_options = {"spread_by": "payment_id", "hot_keys": routes.busy_ids}
    return lookup(mentions, known_ids, "invoice_id", **salt_options).select(
        "payment_id",
        "invoice_id",
        "mention_no",
        "mention_count",
        holds(col("is_known")).alias("is_known"),
        holds(col("invoice_id") == col("linked_id")).alias("is_linked"),
    )
