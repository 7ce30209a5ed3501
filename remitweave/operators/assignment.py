"""One-to-one matching of orphan payments to unpaid invoices, nearest due date first.

The result is equivalent to greedy matching: sort all candidate pairs by gap in days, payment order
and invoice order, and accept a pair if both sides are still unmatched. The candidate pairs are
never materialized.

Rows are grouped into a *pool* by blocking key: currency, amount and first word of the name. Within
a pool, rows with the same side and day differ only in order, so they form a FIFO *queue*. Queues
that are matched against each other at a given gap form a *match group* (the `contest` column).

Most pools are small enough to match in a single task. An oversized pool is never collected.
Instead, one task plans its match groups from the queue sizes, and Spark resolves them in parallel
by joining on rank. The exception is a *chain*, a match group with several queues on both sides.
Each match in a chain depends on the previous one, so a bounded number of its rows are matched
sequentially. Remaining rows are handled in another pass.
"""

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    explode,
    floor,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    to_date,
    unix_date,
)

from remitweave.functions.names import vendor_token
from remitweave.operators.queues import plan, walk
from remitweave.scaling.joins import lookup, stage_with_hot_keys
from remitweave.scaling.ordered import number_rows
from remitweave.scaling.scratch import stage

ROWS_PER_TASK = 50_000

_QUEUE_KEY = ["pool", "day", "is_payment"]
_MATCH_GROUP_KEY = ["pool", "contest", "gap"]
_RANKS_PER_BLOCK = 10_000
_PAIRS_SCHEMA = "array<struct<payment_id: string, invoice_id: string, gap_days: int>>"
_ENTRIES_SCHEMA = """array<struct<
    contest: int, gap: int, is_chain: boolean, day: int, is_payment: boolean,
    first: bigint, last: bigint>>"""


def assign_orphans(
    orphan_payments: DataFrame,
    unpaid_invoices: DataFrame,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return the matched pairs as `payment_id`, `invoice_id` and `gap_days`.

    Pools larger than `rows_per_task` are split across tasks. This does not affect the result.
    """
    pending = _to_queue_rows(
        orphan_payments, True, "payment_id", "payer_name", "payment_date"
    ).unionByName(
        _to_queue_rows(unpaid_invoices, False, "invoice_id", "vendor", "due_date")
    )
    match_dfs = []
    while True:
        pool_rows = _filter_two_sided_pools(pending)
        is_oversized = col("pool_size") > rows_per_task
        match_dfs.append(
            _match_greedily(
                pool_rows.filter(~is_oversized),
                ["pool"],
                last_gap=lit(None).cast("int"),
            )
        )
        oversized = pool_rows.filter(is_oversized).drop("pool_size")
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, match_dfs)
        candidates = stage(_select_candidates(oversized))
        pairs = stage(
            _pair_by_rank(candidates).unionByName(
                _match_chains(candidates, rows_per_task)
            )
        )
        match_dfs.append(pairs)
        id_by_side = create_map(lit(True), "payment_id", lit(False), "invoice_id")
        matched_ids = pairs.select(explode(id_by_side).alias("is_payment", "id"))
        pending = oversized.join(matched_ids, ["is_payment", "id"], "left_anti")


def _to_queue_rows(
    df: DataFrame, is_payment: bool, id_column: str, name_column: str, date_column: str
) -> DataFrame:
    return df.select(
        struct("currency", "amount", vendor_token(name_column).alias("token")).alias(
            "pool"
        ),
        unix_date(to_date(date_column)).alias("day"),
        lit(is_payment).alias("is_payment"),
        "seq",
        col(id_column).alias("id"),
    ).dropna(subset=["pool.currency", "pool.amount", "pool.token", "day"])


def _filter_two_sided_pools(df: DataFrame) -> DataFrame:
    df, hot_keys = stage_with_hot_keys(df, "pool")
    pools = df.groupBy("pool").agg(
        count("*").alias("pool_size"), count_if("is_payment").alias("payments")
    )
    two_sided = pools.filter("0 < payments AND payments < pool_size").drop("payments")
    return stage(
        lookup(df, two_sided, "pool", spread_by="seq", hot_keys=hot_keys, how="inner")
    )


def _match_greedily(
    df: DataFrame, group_columns: list[str], last_gap: Column
) -> DataFrame:
    def match_groups(groups: pa.Array, last_gaps: pa.Array) -> pa.Array:
        return pa.array(
            [walk(rows.as_py(), gap.as_py()) for rows, gap in zip(groups, last_gaps)]
        )

    sorted_rows = sort_array(collect_list(struct("seq", "day", "is_payment", "id")))
    groups = df.groupBy(group_columns).agg(sorted_rows.alias("rows"))
    return groups.select(
        inline(arrow_udf(match_groups, _PAIRS_SCHEMA)("rows", last_gap))
    )


def _select_candidates(df: DataFrame) -> DataFrame:
    """Select the rows to match in this pass, numbered as `turn` per match group and side."""

    def plan_pools(pools: pa.Array) -> pa.Array:
        return pa.array([plan(queue_sizes.as_py()) for queue_sizes in pools])

    queue_sizes = collect_list(struct("day", "is_payment", "count")).alias("sizes")
    pools = df.groupBy(_QUEUE_KEY).count().groupBy("pool").agg(queue_sizes)
    blocks = sequence(_block("first"), _block("last"))
    plan_entries = pools.select(
        "pool", inline(arrow_udf(plan_pools, _ENTRIES_SCHEMA)("sizes"))
    )
    candidates = (
        number_rows(df, "rank", per=_QUEUE_KEY, order=["seq"])
        .withColumn("block", _block("rank"))
        .join(
            stage(plan_entries.withColumn("block", explode(blocks))),
            [*_QUEUE_KEY, "block"],
        )
        .filter("rank BETWEEN first AND last")
    )
    return number_rows(
        candidates, "turn", per=[*_MATCH_GROUP_KEY, "is_payment"], order=["seq"]
    )


def _block(rank_column: str) -> Column:
    return floor(col(rank_column) / _RANKS_PER_BLOCK)


def _pair_by_rank(candidates: DataFrame) -> DataFrame:
    non_chains = candidates.filter("NOT is_chain")
    join_keys = [*_MATCH_GROUP_KEY, "turn"]
    payments = non_chains.filter("is_payment").selectExpr(
        *join_keys, "id AS payment_id"
    )
    invoices = non_chains.filter("NOT is_payment").selectExpr(
        *join_keys, "id AS invoice_id"
    )
    return payments.join(invoices, join_keys).selectExpr(
        "payment_id", "invoice_id", "gap AS gap_days"
    )


def _match_chains(candidates: DataFrame, max_payments: int) -> DataFrame:
    """Greedily match each chain's first payments, capping each day's invoices at their demand."""
    chains = candidates.filter("is_chain")
    day = col("day")
    gap = col("gap")
    payments = chains.filter(col("is_payment") & (col("turn") <= max_payments))
    candidate_days = payments.withColumn("day", explode(array(day - gap, day + gap)))
    demand = candidate_days.groupBy(*_MATCH_GROUP_KEY, "day").agg(
        count("*").alias("demand")
    )
    invoices = chains.join(stage(demand), [*_MATCH_GROUP_KEY, "day"]).filter(
        "rank - first < demand"
    )
    return _match_greedily(
        payments.unionByName(invoices.drop("demand")), _MATCH_GROUP_KEY, last_gap=gap
    )
