"""Tests that the skew-handling utilities match naive implementations and balance partitions."""

import random
from collections import Counter, defaultdict
from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, length, lit, spark_partition_id, when

from remitweave import Ledger
from remitweave.functions.names import gestalt_ratio
from remitweave.operators import exploratory
from remitweave.plans.reconciliation import reconcile_report
from remitweave.scaling import joins, nearest_names, scratch
from remitweave.scaling.components import connected_components
from remitweave.scaling.joins import find_hot_keys, lookup, tiled_join
from remitweave.scaling.ordered import number_rows, scan
from remitweave.scaling.substrings import (
    find_first_text_containing,
    find_texts_containing_any,
)
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    invoice,
    make_ledger,
    note,
    payment,
)


def largest_task_share(df):
    sizes = Counter(row[0] for row in df.select(spark_partition_id(), "*").collect())
    return max(sizes.values()) / sizes.total()


@pytest.fixture
def skew_spark(wide_spark):
    """Return a session whose AQE skew thresholds are lowered to one kilobyte."""
    wide_spark.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    wide_spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    wide_spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    return wide_spark


@pytest.mark.parametrize("hot_key", [7, None])
def test_lookup_distributes_hot_key_across_partitions(skew_spark, hot_key):
    key = when(col("id") % 4 > 0, lit(hot_key)).otherwise(col("id") % 5000)
    df = skew_spark.range(40_000, numPartitions=8).withColumn("key", key)
    lookup_df = skew_spark.range(9000).groupBy((col("id") % 3000).alias("key")).count()
    joined_df = lookup(df, lookup_df, "key", spread_by="id")
    assert_same_rows(joined_df, df.join(lookup_df, "key", "left"))
    assert largest_task_share(joined_df) < 0.2
    assert largest_task_share(df.join(lookup_df, "key", "left")) > 0.7


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_salted_lookup_matches_plain_join(wide_spark, how):
    key = when(col("id") % 4 < 2, "7").when(col("id") % 4 == 2, "absent")
    df = wide_spark.range(60_000).withColumn(
        "key", key.otherwise(col("id").cast("string"))
    )
    lookup_df = wide_spark.range(500).selectExpr("string(id) AS key", "-id AS value")
    hot_keys = find_hot_keys(df, "key")
    assert list(hot_keys) == ["7", "absent"] and hot_keys["7"] > hot_keys["absent"] > 8
    joined_df = lookup(df, lookup_df, "key", spread_by="id", hot_keys=hot_keys, how=how)
    assert_same_rows(joined_df, df.join(lookup_df, "key", how))


def test_payments_for_hot_invoice_are_salted_across_partitions(wide_spark):
    invoices = [invoice(f"INV-{n:04d}") for n in range(2000)]
    payments = [
        payment(f"P{n}", f"INV-{7 if n % 4 else n % 2000:04d}") for n in range(20_000)
    ]
    cases_df = make_ledger(wide_spark, invoices, payments).cases
    assert largest_task_share(cases_df.select("payment_id", "status")) < 0.2


def test_long_note_for_hot_vendor_is_joined_after_last_shuffle_without_skew(wide_spark):
    invoices = [
        invoice(f"INV-{n:04d}", "Acme" if n % 2 else f"V{n}x") for n in range(6000)
    ]
    ledger = make_ledger(wide_spark, invoices, [], [note("Acme " + "x" * 20_000)])
    for df in (ledger.noted_invoices, ledger.cases):
        lengths_df = df.select(length("note_text").alias("length"))
        assert largest_task_share(lengths_df) < 0.2
        assert lengths_df.filter("length = 20005").count() == 3000
        assert "Exchange" not in get_executed_plan(lengths_df).partition("Join")[0]


def test_note_size_selects_broadcast_or_shuffle_join_with_same_result(
    spark, awkward_tables, monkeypatch
):
    broadcast_ledger = Ledger.read(spark, awkward_tables)
    assert broadcast_ledger.note_choices.is_small
    monkeypatch.setattr(joins, "MOST_BROADCAST_BYTES", 1000)
    shuffle_ledger = Ledger.read(spark, awkward_tables)
    assert not shuffle_ledger.note_choices.is_small
    assert_same_rows(shuffle_ledger.cases, broadcast_ledger.cases)


def test_note_text_join_does_not_shuffle_cases_without_notes(wide_spark, small_tables):
    def iter_shuffle_counts(node):
        if node.nodeName().endswith("QueryStage"):
            yield from iter_shuffle_counts(node.plan())
        if node.nodeName() == "Exchange":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        for index in range(node.children().size()):
            yield from iter_shuffle_counts(node.children().apply(index))

    ledger = Ledger.read(wide_spark, small_tables)
    num_with_note = sum(case.note_seq is not None for case in ledger.cases.collect())
    counts = list(
        iter_shuffle_counts(
            ledger.cases._jdf.queryExecution().executedPlan().executedPlan()
        )
    )
    assert num_with_note in counts and max(counts) == ledger.payments.count()
    assert counts.count(max(counts)) == 1


def test_small_ledger_skips_sampling_and_runs_few_jobs(
    spark, small_tables, monkeypatch
):
    monkeypatch.setattr(type(spark.range(0)), "sample", None)
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "small report")
    try:
        reconcile_report(spark, small_tables).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup("small report")) < 40


def test_status_and_explanation_use_whole_stage_codegen(spark, small_tables):
    status_df = Ledger.read(spark, small_tables).cases.select("status", "explanation")
    plan = get_executed_plan(status_df).splitlines()
    for column in status_df.columns:
        nodes = [line for line in plan if f"AS {column}#" in line]
        assert nodes and all("*(" in node.partition("Project")[0] for node in nodes)


def test_id_and_po_matches_are_not_cross_joined_when_duplicates_are_ignored(spark):
    payments = [payment(f"P{n}", "INV-0001 PO-0001") for n in range(1000)]
    payments += [
        payment("A", "INV-0001", amount=None),
        payment("B", "PO-0001", amount="7"),
    ]
    ledger = make_ledger(spark, [invoice("INV-0001", po_number="PO-0001")], payments)
    df = exploratory.payment_candidates(
        ledger.invoices, ledger.payments, ledger.rules, False
    )
    amount_counts = Counter(
        (row.payment_id[0], row.payment_amount) for row in df.collect()
    )
    assert amount_counts == {("P", 100): 1000, ("A", 100): 1, ("A", 7): 1}


def test_only_candidates_with_missing_fields_are_shuffled_by_po_number(
    spark, monkeypatch
):
    left_row_counts = []

    def spy_tiled_join(left, *args, **kwargs):
        left_row_counts.append(left.count())
        return tiled_join(left, *args, **kwargs)

    monkeypatch.setattr(exploratory, "tiled_join", spy_tiled_join)
    monkeypatch.setattr(exploratory, "find_hot_keys", lambda *_: {"INV-0001": 500})
    invoices = [invoice(f"INV-000{n}", po_number=f"PO-000{n}") for n in (1, 2)]
    payments = [payment(f"P{n}", "INV-0001") for n in range(50)] + [
        payment("B", "PO-0002")
    ]
    ledger = make_ledger(spark, [*invoices, invoice("INV-0003")], payments)
    df = exploratory.payment_candidates(
        ledger.invoices, ledger.payments, ledger.rules, False
    )
    expected = [
        *(("INV-0001", f"P{n}") for n in range(50)),
        ("INV-0002", "B"),
        ("INV-0003", None),
    ]
    assert Counter((row.invoice_id, row.payment_id) for row in df.collect()) == Counter(
        expected
    )
    assert left_row_counts == [1]


@pytest.fixture
def meetings(monkeypatch):
    """Record the number of candidate name pairs generated in each search pass."""
    pair_counts = []

    def spy_cut_into_tiles(left, right, keys, original=nearest_names.cut_into_tiles):
        pair_counts.append(left.join(right, keys).count())
        return original(left, right, keys)

    monkeypatch.setattr(nearest_names, "cut_into_tiles", spy_cut_into_tiles)
    return pair_counts


def test_nearest_names_limits_candidate_pairs_for_hot_blocking_key(spark, meetings):
    rng = random.Random(3)
    names = [
        "Grupo " + "".join(rng.choices("abcdefghijklmnop", k=18)) for _ in range(2000)
    ]
    vendors = [("grupo", name, True) for name in [*names, names[0] + "s"]]
    payers = [("grupo", name.upper()) for name in [*names, names[1][:-3]]]
    matches_df = nearest_names.nearest_names(
        spark.createDataFrame(payers, "token string, payer_name string"),
        spark.createDataFrame(
            vendors, "token string, vendor string, sets_the_bar boolean"
        ),
        ["token"],
        margin=0.03,
    )
    expected = {
        *zip(names, names),
        (names[0], names[0] + "s"),
        (names[1][:-3], names[1]),
    }
    pairs = {(row.payer_name.capitalize(), row.vendor) for row in matches_df.collect()}
    assert expected <= pairs
    assert sum(meetings) < 40 * len(names)


def test_nearest_names_limits_candidate_pairs_for_misspelt_payers(spark, meetings):
    rng = random.Random(5)
    names = [
        "Grupo " + "".join(rng.choices("abcdefghijklmnop", k=18)) for _ in range(4000)
    ]
    typos = [(name, rng.randrange(6, len(name))) for name in names]
    misspelt = [f"{name[:pos]}z{name[pos + 1 :]}" for name, pos in typos]
    matches_df = nearest_names.nearest_names(
        spark.createDataFrame(
            [("grupo", name) for name in misspelt], ["token", "payer_name"]
        ),
        spark.createDataFrame(
            [("grupo", name, True) for name in names],
            ["token", "vendor", "sets_the_bar"],
        ),
        ["token"],
        margin=0.03,
    )
    assert set(zip(misspelt, names)) <= set(
        matches_df.select("payer_name", "vendor").collect()
    )
    assert sum(meetings) < 10 * len(names)


def test_dissimilar_payers_reuse_threshold_across_tiles_without_losing_matches(
    spark, monkeypatch
):
    rng = random.Random(8)
    zero_threshold_pairs = spark.sparkContext.accumulator(0)

    def spy_contenders(
        payers, thresholds, vendors, *args, original=nearest_names._contenders
    ):
        zero_threshold_pairs.add(thresholds.count(0) * len(vendors))
        return original(payers, thresholds, vendors, *args)

    monkeypatch.setattr(nearest_names, "_contenders", spy_contenders)

    def generate_name():
        alphabet = rng.choice(["abcdefgh ", "abcdÉİ𠮷"])
        return "Grupo " + "".join(
            rng.choices(alphabet, k=rng.choice([5, 9, 20, 45, 70]))
        )

    vendors = {generate_name(): rng.random() < 0.7 for _ in range(1500)}
    payers = [generate_name() for _ in range(40)]
    matches_df = nearest_names.nearest_names(
        spark.createDataFrame(
            [("grupo", payer, amount) for payer in payers for amount in (1, 2)],
            ["token", "payer_name", "amount"],
        ),
        spark.createDataFrame(
            [("grupo", *vendor) for vendor in vendors.items()],
            ["token", "vendor", "sets_the_bar"],
        ),
        ["token"],
        margin=0.03,
    )
    expected = set()
    for payer in payers:
        scores = {
            vendor: gestalt_ratio(vendor.lower(), payer.lower()) for vendor in vendors
        }
        threshold = (
            max(score for vendor, score in scores.items() if vendors[vendor]) - 0.03
        )
        within_margin = [item for item in scores.items() if item[1] >= threshold]
        expected |= {
            (payer, amount, *item) for item in within_margin for amount in (1, 2)
        }
    pairs = set(
        matches_df.select("payer_name", "amount", "vendor", "similarity").collect()
    )
    assert expected <= pairs and len(pairs) < 1.5 * len(expected)
    assert 0 < zero_threshold_pairs.value < 0.5 * len(payers) * len(vendors)


def test_large_star_component_is_distributed_across_partitions(wide_spark):
    edges_df = wide_spark.range(1, 40_001).selectExpr("id", "0L AS hub")
    components_df = connected_components(edges_df, small_graph=1000)
    assert components_df.groupBy("component").count().collect() == [(0, 40_001)]
    assert largest_task_share(components_df) < 0.25


def test_report_plan_has_no_nested_loop_row_udf_or_single_partition(
    wide_spark, small_tables
):
    plan = get_executed_plan(Ledger.read(wide_spark, small_tables).records)
    for forbidden in (
        "Cartesian",
        "NestedLoop",
        "BatchEvalPython",
        "Broadcast",
        "SinglePartition",
    ):
        assert forbidden not in plan


@pytest.mark.parametrize("how", ["inner", "left"])
def test_tiled_join_matches_plain_join_and_distributes_hot_key(spark, how):
    left_keys = (
        ["hot"] * 150
        + ["tall"] * 40
        + ["wide", "one", "unmatched", None]
        + ["lone"] * 30
    )
    right_keys = ["hot"] * 90 + ["wide"] * 40 + ["tall", "one", None] + ["other"] * 30
    left = spark.createDataFrame(list(enumerate(left_keys)), "a int, key string")
    right = spark.createDataFrame(list(enumerate(right_keys)), "b int, key string")
    joined_df = tiled_join(
        left, right, ["key"], keep_unmatched_left=how == "left", tile_rows=10
    )
    assert_same_rows(joined_df, left.join(right, "key", how))
    assert largest_task_share(joined_df) < 0.3


def test_scan_matches_sequential_computation_per_group(wide_spark):
    rng = random.Random(1)
    groups = (
        ["hot"] * 1500 + [None] * 700 + [f"g{rng.randrange(60)}" for _ in range(300)]
    )
    rows = [
        (group, pos, rng.randint(-5, 5), pos if rng.random() < 0.004 else None)
        for group, pos in zip(groups, rng.sample(range(10**6), len(groups)))
    ]
    expected = []
    for group in set(groups):
        group_rows = sorted(row[1:] for row in rows if row[0] == group)
        markers = [marker for *_, marker in group_rows if marker is not None]
        for (pos, *_), total in zip(
            group_rows, accumulate(value for _, value, _ in group_rows)
        ):
            before = max((marker for marker in markers if marker < pos), default=None)
            after = min((marker for marker in markers if marker > pos), default=None)
            expected.append(
                {"place": pos, "total": total, "before": before, "after": after}
            )

    result_df = scan(
        wide_spark.createDataFrame(
            rows, "group string, place int, value int, mark int"
        ),
        per=["group"],
        order=["place"],
        totals={"total": col("value")},
        previous={"before": col("mark")},
        following={"after": col("mark")},
    )
    assert_same_rows(result_df.select("place", "total", "before", "after"), expected)


def test_global_row_numbering_uses_multiple_partitions(wide_spark):
    wide_spark.conf.set("spark.sql.shuffle.partitions", "32")
    numbered_df = number_rows(wide_spark.range(5000), "place", order=[-col("id")])
    assert all(row.place == 5000 - row.id for row in numbered_df.collect())
    assert largest_task_share(numbered_df) < 0.25


@pytest.mark.parametrize("small_graph", [10**6, 25], ids=["one task", "contracted"])
def test_connected_components_handles_chain_star_and_random_edges(spark, small_graph):
    rng = random.Random(2)
    chain = [f"c{n}" for n in rng.sample(range(400), 400)]
    edges = [
        *zip(chain, chain[1:]),
        *(("hub", f"s{n}") for n in range(300)),
        *((f"r{rng.randrange(200)}", f"r{rng.randrange(200)}") for _ in range(110)),
        ("loop", "loop"),
        ("", "𠮷"),
        ("𠮷", ""),
    ]
    components = defaultdict(set)
    for src, dst in edges:
        merged = components[src] | components[dst] | {src, dst}
        components.update(dict.fromkeys(merged, merged))
    expected = {
        node: min(members) for node, members in components.items() if len(members) > 1
    }
    df = connected_components(
        spark.createDataFrame(edges, "x string, y string"), small_graph
    )
    assert sorted(df.collect()) == sorted(expected.items())


def test_substring_join_matches_brute_force(spark):
    rng = random.Random(3)
    alphabet = "abAB.(𠮷é"
    tokens = {
        "".join(rng.choices(alphabet, k=rng.randint(3, 7))).lower() for _ in range(150)
    }
    texts = [
        "".join(rng.choices(alphabet + " \n", k=rng.randint(0, 14))) for _ in range(300)
    ]
    tokens |= {"x" * 300 + "y", "x" * 300 + "z", "x" * 32, "x" * 33, "q" * 20_000}
    texts += ["x" * 32, "x" * 400, "X" * 5000 + "Y", "q" * 19_999, "Q" * 100_000]
    hits = {
        token: [n for n, text in enumerate(texts) if token in text.lower()]
        for token in tokens
    }

    tokens_df = spark.createDataFrame(
        [(token,) for token in (*tokens, None)], "token string"
    )
    texts_df = spark.createDataFrame(
        list(enumerate([*texts, None])), "seq long, text string"
    )
    first_matches = find_first_text_containing(tokens_df, texts_df).collect()
    assert sorted(first_matches) == sorted(
        (token, seqs[0]) for token, seqs in hits.items() if seqs
    )
    matching_seqs = [
        row.seq for row in find_texts_containing_any(tokens_df, texts_df).collect()
    ]
    assert sorted(matching_seqs) == sorted(set().union(*hits.values()))


def session_stub(master, conf):
    checkpoint_dirs = []
    sc = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=sc, conf=conf), checkpoint_dirs


def test_scratch_path_uses_configured_checkpoint_dir():
    spark, checkpoint_dirs = session_stub(
        "yarn", {"spark.checkpoint.dir": "hdfs:///scratch/"}
    )
    assert scratch.new_scratch_path(spark).startswith("hdfs:///scratch/remitweave-")
    assert checkpoint_dirs == ["hdfs:///scratch/"]


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(session_stub(master, {})[0])
