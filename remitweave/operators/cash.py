"""Cash application: allocate each payment across the invoices it references.

A claim is a pending allocation from a payment to an invoice. Settling it allocates the smaller of
the payment's `remainder` and the invoice's `balance`. Claims on linked invoices are settled first
and need only a running total. Claims on other referenced invoices depend on each other, but only
within a connected component of the payment-invoice graph, so components are settled in parallel.
A component too large for one task is broken up by settling, in parallel, every claim whose amount
does not depend on earlier open claims.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    lit,
    xxhash64,
    zeroifnull,
)

from remitweave.operators.linking import Routes, invoice_mentions
from remitweave.rules import Rules
from remitweave.scaling.components import connected_components
from remitweave.scaling.joins import find_hot_keys, lookup, repartition_for_compute
from remitweave.scaling.ordered import number_rows, scan
from remitweave.scaling.scratch import stage
from remitweave.sources.feeds import MONEY_TYPE

# Maximum number of claims per group that a task settles sequentially in one pass.
MAX_SEQUENTIAL_CLAIMS = 200_000

_CLAIM_ORDER = ("seq", "mention_no")
_PAIR_KEY = ("payment_id", "invoice_id")
_CLAIM_COLUMNS = (*_PAIR_KEY, *_CLAIM_ORDER, "remainder", "balance")


def apply_cash(
    routes: Routes,
    invoices: DataFrame,
    rules: Rules,
    max_sequential_claims: int = MAX_SEQUENTIAL_CLAIMS,
) -> DataFrame:
    """Return all payment-to-invoice allocations and each payment's unapplied remainder.

    Only positive amounts in matching currencies are allocated. In feed order, all payments are
    applied first to their 'linked' invoice, and then to other 'mentioned' invoices in text order.
    `open_balance` is the invoice balance after all allocations. Any remainder becomes one
    'unapplied' row without an invoice, so a payment's rows sum to its amount.
    `max_sequential_claims` does not affect the result.
    """
    payments = routes.payments.filter("amount > 0")
    balances = invoices.filter("amount > 0").selectExpr(
        "invoice_id", "currency AS owed_in", "amount AS balance"
    )
    linked = stage(_allocate_linked_payments(payments, balances, routes.busy_ids))

    open_payments = _subtract_allocations(
        payments.withColumnRenamed("amount", "remainder"), linked, "payment_id"
    )
    open_payments = open_payments.filter("remainder > 0").withColumnRenamed(
        "invoice_id", "linked_id"
    )
    mentions = invoice_mentions(open_payments, rules).filter(
        "NOT invoice_id <=> linked_id"
    )
    mentions = stage(
        mentions.select(*_PAIR_KEY, *_CLAIM_ORDER, "currency", "remainder")
    )
    skew_options = {"spread_by": "payment_id"}
    skew_options["hot_keys"] = routes.busy_ids | find_hot_keys(mentions, "invoice_id")
    claims = lookup(
        mentions,
        _subtract_allocations(balances, linked, "invoice_id"),
        "invoice_id",
        how="inner",
        **skew_options,
    )
    claims = claims.filter("currency = owed_in AND balance > 0").select(*_CLAIM_COLUMNS)

    mentioned = (
        _with_basis(df, "mentioned")
        for df in _settle_claims(claims, max_sequential_claims, skew_options)
    )
    allocations = reduce(DataFrame.union, mentioned, _with_basis(linked, "linked"))
    closing_balances = _subtract_allocations(
        balances, allocations, "invoice_id"
    ).selectExpr("invoice_id", "owed_in AS currency", "balance AS open_balance")
    remainders = _subtract_allocations(
        payments.withColumnRenamed("amount", "remainder"), allocations, "payment_id"
    )
    unapplied = remainders.filter("remainder > 0").selectExpr(
        "payment_id", "'unapplied' AS basis", "currency", "remainder AS amount"
    )
    return (
        lookup(allocations, closing_balances, "invoice_id", how="inner", **skew_options)
        .unionByName(unapplied, allowMissingColumns=True)
        .select(*_PAIR_KEY, "basis", "currency", "amount", "open_balance")
    )


def _allocate_linked_payments(
    payments: DataFrame, balances: DataFrame, hot_invoice_ids: dict[str, int]
) -> DataFrame:
    linked_payments = payments.filter(isnotnull("invoice_id")).select(
        *_PAIR_KEY, "seq", "currency", "amount"
    )
    pairs = lookup(
        linked_payments,
        balances,
        "invoice_id",
        spread_by="seq",
        hot_keys=hot_invoice_ids,
        how="inner",
    )
    pairs = pairs.filter("currency = owed_in").drop("currency", "owed_in")
    running_totals = scan(
        pairs, per=["invoice_id"], order=["seq"], totals={"paid": col("amount")}
    )
    prior_balance = _remaining_amount("balance", col("paid") - col("amount"))
    return _to_allocations(running_totals, least("amount", prior_balance)).filter(
        "amount > 0"
    )


def _settle_claims(
    claims: DataFrame, max_sequential_claims: int, skew_options: dict
) -> Iterator[DataFrame]:
    """Yield the allocations from each pass. One pass is enough unless a group is very large."""

    def get_open_claims(claims: DataFrame, allocations: DataFrame) -> DataFrame:
        pending = _subtract_allocations(
            claims.join(allocations, list(_PAIR_KEY), "left_anti"),
            allocations,
            "payment_id",
        )
        pending = _subtract_allocations(
            pending, allocations, "invoice_id", **skew_options
        )
        return stage(pending.filter("remainder > 0 AND balance > 0"))

    claims = stage(claims)
    while not claims.isEmpty():
        ranked = number_rows(
            _assign_claim_groups(claims), "place", per=["group"], order=_CLAIM_ORDER
        )
        current_claims = repartition_for_compute(
            ranked.filter(col("place") <= max_sequential_claims), "group"
        )
        schema = f"payment_id string, invoice_id string, amount {MONEY_TYPE}"
        sequential_allocations = stage(
            current_claims.sortWithinPartitions("group", "place").mapInArrow(
                _settle_sequentially, schema
            )
        )
        yield sequential_allocations
        if sequential_allocations.count() == claims.count():
            return
        claims = get_open_claims(claims, sequential_allocations)
        independent_allocations = stage(_order_independent_allocations(claims))
        yield independent_allocations
        claims = get_open_claims(claims, independent_allocations)


def _assign_claim_groups(claims: DataFrame) -> DataFrame:
    """Add each claim's connected component as `group`.

    A hash collision only merges two groups, which does not change any allocation.
    """
    payment_node = xxhash64("payment_id")
    invoice_node = xxhash64("invoice_id", lit("invoice"))
    components = connected_components(claims.select(payment_node, invoice_node))
    grouped = lookup(claims.withColumn("node", payment_node), components, "node")
    return grouped.select(*_CLAIM_COLUMNS, coalesce("component", "node").alias("group"))


def _settle_sequentially(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Settle claims one at a time. The input must be sorted by group and claim order."""
    current_group, remainders, balances = None, {}, {}
    for batch in batches:
        amounts = []
        columns = (
            batch[name].to_pylist()
            for name in ("group", *_PAIR_KEY, "remainder", "balance")
        )
        for group, payment_id, invoice_id, remainder, balance in zip(*columns):
            if group != current_group:
                current_group = group
                remainders = {}
                balances = {}
            remainder = remainders.get(payment_id, remainder)
            balance = balances.get(invoice_id, balance)
            amounts.append(allocated := min(remainder, balance))
            remainders[payment_id], balances[invoice_id] = (
                remainder - allocated,
                balance - allocated,
            )
        yield batch.select(_PAIR_KEY).append_column(
            "amount", pa.array(amounts, batch["balance"].type)
        )


def _order_independent_allocations(claims: DataFrame) -> DataFrame:
    """Return allocations that are the same whether earlier claims get their minimum or maximum.

    These are safe to apply out of order because they only use amounts left by earlier claims.
    This settles an invoice in one step, however many payments reference it.
    """
    prior_mentions = Window.partitionBy("payment_id").orderBy("mention_no")
    prior_mentions = prior_mentions.rowsBetween(Window.unboundedPreceding, -1)
    with_min_remainder = claims.withColumn(
        "least", _remaining_amount("remainder", F.sum("balance").over(prior_mentions))
    )
    totals = {"least_total": col("least"), "most_total": col("remainder")}
    with_bounds = scan(
        with_min_remainder, per=["invoice_id"], order=["seq"], totals=totals
    ).withColumns(
        {
            "least_room": _remaining_amount(
                "balance", col("most_total") - col("remainder")
            ),
            "most_room": _remaining_amount(
                "balance", col("least_total") - col("least")
            ),
        }
    )
    with_bounds = with_bounds.withColumn(
        "most", _remaining_amount("remainder", F.sum("least_room").over(prior_mentions))
    )
    lower_bound = least("least", "least_room")
    upper_bound = least("most", "most_room")
    return _to_allocations(with_bounds.filter(lower_bound == upper_bound), lower_bound)


def _subtract_allocations(
    df: DataFrame, allocations: DataFrame, key: str, **skew_options
) -> DataFrame:
    """Subtract allocations from the payment `remainder` or invoice `balance`, based on `key`."""
    amount_column = "remainder" if key == "payment_id" else "balance"
    allocated_totals = allocations.groupBy(key).agg(F.sum("amount").alias("moved"))
    updated = lookup(df, allocated_totals, key, **skew_options).withColumn(
        amount_column, _remaining_amount(amount_column, col("moved"))
    )
    return updated.select(df.columns)


def _remaining_amount(amount_column: str, allocated: Column) -> Column:
    return greatest(col(amount_column) - zeroifnull(allocated), lit(0)).cast(MONEY_TYPE)


def _to_allocations(claims: DataFrame, amount: Column) -> DataFrame:
    return claims.select(*_PAIR_KEY, amount.cast(MONEY_TYPE).alias("amount"))


def _with_basis(allocations: DataFrame, basis: str) -> DataFrame:
    return allocations.filter("amount > 0").withColumn("basis", lit(basis))
