"""Tests that compare match suggestions for orphan payments with brute-force results."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from remitweave.functions.names import gestalt_ratio
from remitweave.operators.assignment import assign_orphans
from remitweave.operators.queues import plan, walk
from remitweave.scaling.nearest_names import SimilarityBounds, nearest_names
from tests.support import assert_same_rows, make_feed_df, invoice, payment


def greedy_pairs(payments, invoices):
    def get_blocking_key(row, name_col):
        words = (row[name_col] or "").lower().split()
        return row["currency"], row["amount"], words[0] if words else None

    candidates = sorted(
        (
            abs((p["payment_date"].date() - i["due_date"].date()).days),
            p["seq"],
            i["seq"],
            p,
            i,
        )
        for p in payments
        for i in invoices
        if get_blocking_key(p, "payer_name") == get_blocking_key(i, "vendor")
        and None
        not in (*get_blocking_key(i, "vendor"), p["payment_date"], i["due_date"])
    )
    pairs = []
    matched_invoices = set()
    matched_payments = set()
    for gap, payment_seq, invoice_seq, p, i in candidates:
        if payment_seq not in matched_payments and invoice_seq not in matched_invoices:
            matched_payments.add(payment_seq)
            matched_invoices.add(invoice_seq)
            pairs.append(
                {
                    "payment_id": p["payment_id"],
                    "invoice_id": i["invoice_id"],
                    "gap_days": gap,
                }
            )
    return pairs


def on_day(day_offset):
    return datetime(2024, 1, 1) + timedelta(days=day_offset)


DAYS = st.lists(st.integers(0, 9), max_size=16)


def make_pool(paid_on, due_on):
    """Return one candidate pool's rows in feed order and the expected brute-force matches."""
    payments = [
        payment(f"P{n}", "", seq=n, payment_date=on_day(d))
        for n, d in enumerate(paid_on)
    ]
    invoices = [
        invoice(f"I{n}", seq=n, due_date=on_day(d)) for n, d in enumerate(due_on)
    ]
    rows = [
        {"id": f"P{n}", "day": day, "is_payment": True} for n, day in enumerate(paid_on)
    ]
    rows += [
        {"id": f"I{n}", "day": day, "is_payment": False} for n, day in enumerate(due_on)
    ]
    return rows, greedy_pairs(payments, invoices)


def build_queues(rows):
    queues = defaultdict(list)
    for row in rows:
        queues[row["day"], row["is_payment"]].append(row)
    return queues


def build_plan(rows):
    queues = build_queues(rows).items()
    return plan(
        [{"day": day, "is_payment": side, "count": len(q)} for (day, side), q in queues]
    )


@settings(max_examples=1000, deadline=None, database=None)
@given(DAYS, DAYS)
def test_walk_matches_brute_force(paid_on, due_on):
    rows, expected = make_pool(paid_on, due_on)
    assert_same_rows(walk(rows), expected)
    assert_same_rows(
        walk(rows, last_gap=1), [pair for pair in expected if pair["gap_days"] <= 1]
    )


@settings(max_examples=1000, deadline=None, database=None)
@given(DAYS, DAYS)
def test_plan_from_queue_sizes_yields_subset_of_brute_force_matches(paid_on, due_on):
    rows, expected = make_pool(paid_on, due_on)
    entries = build_plan(rows)
    match_groups = defaultdict(list)
    for entry in (entry for entry in entries if not entry["is_chain"]):
        queue = build_queues(rows)[entry["day"], entry["is_payment"]]
        match_groups[entry["contest"], entry["gap"]] += queue[
            entry["first"] - 1 : entry["last"]
        ]
    assert bool(entries) == bool(expected)
    for (_, gap), group_rows in match_groups.items():
        ordered = sorted(group_rows, key=rows.index)
        sides = (
            [row["id"] for row in ordered if row["is_payment"] == s]
            for s in (True, False)
        )
        for payment_id, invoice_id in zip(*sides):
            assert {
                "payment_id": payment_id,
                "invoice_id": invoice_id,
                "gap_days": gap,
            } in expected


@pytest.mark.parametrize(
    "due_on", [[50] * 100, range(200, 300)], ids=["one day", "a later season"]
)
def test_many_match_groups_are_planned_in_one_pass(due_on):
    rows, _ = make_pool(range(100), due_on)
    assert sum(entry["last"] - entry["first"] + 1 for entry in build_plan(rows)) == len(
        rows
    )


@pytest.mark.parametrize(
    "rows_per_task", [10**6, 120], ids=["one task", "several passes"]
)
def test_assign_orphans_matches_brute_force_for_large_pool_with_ties(
    spark, rows_per_task
):
    rng = random.Random(4)
    payments = [
        payment(f"P{n}", "", seq=n, payment_date=on_day(rng.choice([0, 2.5, 4, 9, 40])))
        for n in range(300)
    ]
    invoices = [
        invoice(f"I{n}", seq=n, due_date=on_day(rng.choice([1, 3, 5.9, 9])))
        for n in range(280)
    ]
    dfs = make_feed_df(spark, "payments", payments), make_feed_df(
        spark, "invoices", invoices
    )
    assert_same_rows(
        assign_orphans(*dfs, rows_per_task), greedy_pairs(payments, invoices)
    )


NAMES = st.text("abcš 𠮷", min_size=1, max_size=40)


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(NAMES, min_size=1, max_size=4), NAMES, st.integers(1, 3), st.integers(1, 3)
)
def test_similarity_never_exceeds_upper_bound(
    vendors, payer, vendor_repeats, payer_repeats
):
    vendors, payer = [
        vendor * vendor_repeats for vendor in vendors
    ], payer * payer_repeats
    for vendor, upper_bound in zip(vendors, SimilarityBounds(vendors).against(payer)):
        assert gestalt_ratio(vendor, payer) <= upper_bound


def test_nearest_names_prunes_large_block_and_keeps_best_matches(spark):
    rng = random.Random(9)
    names = sorted(
        {"The " + "".join(rng.choices("abcdeiklmnorstu ", k=16)) for _ in range(700)}
    )
    payers_df = spark.createDataFrame(
        [(0, name[:-1]) for name in names], "key int, payer_name string"
    )
    vendors_df = spark.createDataFrame(
        [(0, name, True) for name in names],
        "key int, vendor string, sets_the_bar boolean",
    )
    matches_df = nearest_names(payers_df, vendors_df, ["key"], margin=0.03).select(
        "payer_name", "vendor"
    )
    pairs = set(matches_df.collect())
    assert {(name[:-1], name) for name in names} <= pairs
    assert len(pairs) < 0.02 * len(names) ** 2


@pytest.mark.parametrize("margin", [0.01, 0.08])
def test_nearest_names_keeps_all_near_duplicate_vendors_within_margin(
    wide_spark, margin
):
    rng = random.Random(11)
    stems = ["".join(rng.choices("abcdé𠮷 ", k=rng.randint(0, 70))) for _ in range(60)]

    def add_typos(stem):
        for _ in range(rng.randrange(5)):
            pos = rng.randint(0, len(stem))
            stem = (
                stem[:pos]
                + rng.choice(["", "x", "É", "\n"])
                + stem[pos + rng.randrange(2) :]
            )
        return f"A {stem}"

    vendors = {add_typos(stem): rng.random() < 0.7 for stem in stems * 6}
    payers = {add_typos(stem) for stem in stems * 2} | {"A", "A stranger"}
    matches_df = nearest_names(
        wide_spark.createDataFrame(
            [(0, name) for name in payers], ["key", "payer_name"]
        ),
        wide_spark.createDataFrame(
            [(0, *vendor) for vendor in vendors.items()],
            ["key", "vendor", "sets_the_bar"],
        ),
        ["key"],
        margin,
    )
    pairs = set(matches_df.select("payer_name", "vendor", "similarity").collect())
    for payer in payers:
        scores = {
            vendor: gestalt_ratio(vendor.lower(), payer.lower()) for vendor in vendors
        }
        threshold = (
            max(score for vendor, score in scores.items() if vendors[vendor]) - margin
        )
        assert {
            (payer, *item) for item in scores.items() if item[1] >= threshold
        } <= pairs
