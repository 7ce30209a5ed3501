"""Streaming jobs for payments. Invoices and notes are static snapshots taken at startup."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    make_dt_interval,
    sequence,
    struct,
    to_date,
    unix_date,
    when,
    xxhash64,
)

from remitweave.functions.numbers import total
from remitweave.operators import linking
from remitweave.operators.cases import classify, score
from remitweave.operators.intake import (
    MISSING_ID,
    intake_changes,
    intake_lookup_key,
    intake_schema,
)
from remitweave.operators.notes import NoteChoices
from remitweave.rules import DEFAULT_RULES, Rules
from remitweave.scaling.joins import semi_join, tiled_join
from remitweave.scaling.scratch import ScratchWorkspace, stage_with_metrics
from remitweave.sources.feeds import PAYMENTS
from remitweave.sources.stored import AppendLog, KeyedTable, column_lookups
from remitweave.streaming.job import StreamJob, deduplicate_stream

CASE_LOG_SCHEMA = """payment_id string, payment_date timestamp_ntz, payment_amount decimal(18,2),
    invoice_id string, status string, confidence double, remaining_balance decimal(19,2),
    suggested_action string"""
DAILY_TOTALS_SCHEMA = """payment_day date, currency string, linked_count bigint, orphan_count bigint,
    linked_amount decimal(38,2), orphan_amount decimal(38,2)"""
ALERTS_SCHEMA = """invoice_id string, currency string, amount decimal(18,2),
    payment_id_a string, payment_id_b string"""

_OCCURRENCES_SCHEMA = """invoice_id string, currency string, amount decimal(18,2), period bigint,
    seen struct<payment_id: string, earliest: timestamp_ntz, latest: timestamp_ntz>"""
_DUPLICATE_KEY_COLUMNS = ["invoice_id", "currency", "amount"]

# For batches below this fraction of the invoice count, prefilter to the referenced invoices.
# This costs one scan and avoids shuffling all invoices for every batch.
_SMALL_BATCH_FRACTION = 0.1


def build_payment_intake_job(payments: DataFrame, store_path: str) -> StreamJob:
    """Build a job that deduplicates payments and marks each as accepted or having an invalid ID."""
    schema = intake_schema(PAYMENTS)
    lookups = {"payment_id": intake_lookup_key(PAYMENTS)}
    table = KeyedTable(
        payments.sparkSession, f"{store_path}/payments", schema, ["seq"], lookups
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        stored = table.read(
            before=batch_id,
            near={"payment_id": batch_df.select(intake_lookup_key(PAYMENTS))},
        )
        table.merge(intake_changes(stored, batch_df, PAYMENTS), batch_id)

    return StreamJob(PAYMENTS.conform(payments), store_path, upsert_batch, table.read)


def build_payment_cases_job(
    payments: DataFrame,
    note_choices: NoteChoices,
    store_path: str,
    rules: Rules = DEFAULT_RULES,
) -> StreamJob:
    """Build a job that classifies and logs each distinct payment once, quarantining null IDs."""
    spark = payments.sparkSession
    link_invoices = _make_invoice_linker(note_choices.invoices, rules)
    case_log = AppendLog(spark, f"{store_path}/cases", CASE_LOG_SCHEMA)
    workspace = ScratchWorkspace(spark)
    quarantine = AppendLog(
        spark, f"{store_path}/quarantine", f"{PAYMENTS.content_schema}, reason string"
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_missing_id = isnull("payment_id")
        quarantine.append(
            batch_df.filter(is_missing_id).withColumn("reason", lit(MISSING_ID)),
            batch_id,
        )
        links = workspace.stage("links", link_invoices(batch_df.filter(~is_missing_id)))
        cases = note_choices.for_batch(links).add_texts(links, "payment_id")
        case_log.append(score(classify(cases, rules), rules), batch_id)

    return StreamJob(
        deduplicate_stream(payments, PAYMENTS.values),
        store_path,
        append_batch,
        case_log.read,
    )


def build_daily_totals_job(
    payments: DataFrame,
    invoices: DataFrame,
    store_path: str,
    rules: Rules = DEFAULT_RULES,
) -> StreamJob:
    """Build a job that counts and sums linked and orphan payments by day and currency."""
    key_columns = ["payment_day", "currency"]
    link_invoices = _make_invoice_linker(invoices, rules)
    table = KeyedTable(
        payments.sparkSession, f"{store_path}/totals", DAILY_TOTALS_SCHEMA, key_columns
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_linked = isnotnull("invoice_id")
        amount = col("payment_amount")
        increments = link_invoices(batch_df).select(
            to_date("payment_date").alias("payment_day"),
            col("payment_currency").alias("currency"),
            is_linked.cast("int").alias("linked_count"),
            (~is_linked).cast("int").alias("orphan_count"),
            when(is_linked, amount).alias("linked_amount"),
            when(~is_linked, amount).alias("orphan_amount"),
            lit(True).alias("is_new"),
        )
        totals = (
            increments.unionByName(
                table.read(before=batch_id), allowMissingColumns=True
            )
            .groupBy(key_columns)
            .agg(
                *(F.sum(name).alias(name) for name in ("linked_count", "orphan_count")),
                *(
                    total(name).alias(name)
                    for name in ("linked_amount", "orphan_amount")
                ),
                bool_or("is_new").alias("has_changed"),
            )
        )
        table.merge(totals.filter("has_changed"), batch_id)

    return StreamJob(
        deduplicate_stream(payments, PAYMENTS.values),
        store_path,
        upsert_batch,
        table.read,
    )


def build_duplicate_alerts_job(
    payments: DataFrame,
    invoices: DataFrame,
    store_path: str,
    rules: Rules = DEFAULT_RULES,
    within_days: int = 7,
) -> StreamJob:
    """Build a job that logs pairs of suspected duplicate payments.

    A pair has the same invoice, currency and amount, and is at most `within_days` apart.
    Payments are bucketed into periods of that length, storing the earliest and latest date per
    payment ID and period. New payments are compared only with the same and adjacent periods, so
    the cost scales with the number of alerts regardless of an invoice's history.
    """
    spark = payments.sparkSession
    lookups = column_lookups("invoice_id")
    occurrences = AppendLog(
        spark, f"{store_path}/sightings", _OCCURRENCES_SCHEMA, lookups
    )
    alerts = AppendLog(spark, f"{store_path}/alerts", ALERTS_SCHEMA, lookups)
    link_invoices = _make_invoice_linker(invoices, rules)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        occurrences.append(
            _build_occurrences(link_invoices(batch_df), within_days), batch_id
        )
        new_df = occurrences.read_steps([batch_id])
        lookup_keys = {"invoice_id": new_df.select("invoice_id")}
        candidates = semi_join(
            occurrences.read(batch_id, lookup_keys), new_df, "invoice_id"
        ).unionByName(new_df)
        pairs = _find_pairs_within_days(new_df, candidates, within_days)
        alerts.append(
            pairs.join(alerts.read(batch_id, lookup_keys), pairs.columns, "left_anti"),
            batch_id,
        )

    valid_payments = payments.dropna(
        subset=["payment_id", "payment_date", "currency", "amount"]
    )
    return StreamJob(valid_payments, store_path, append_batch, alerts.read)


def _make_invoice_linker(
    invoices: DataFrame, rules: Rules
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that joins each payment in a batch to its invoice."""
    workspace = ScratchWorkspace(invoices.sparkSession)
    invoice_count = invoices.count()

    def link_invoices(batch_df: DataFrame) -> DataFrame:
        # These jobs do not depend on payment order. `seq` only distributes rows across tasks.
        salted = batch_df.withColumn("seq", xxhash64(*batch_df.columns))
        payments = linking.with_quoted_ids(salted, rules)
        payments, (payment_count,) = stage_with_metrics(
            payments, count("*"), store=partial(workspace.stage, "payments")
        )
        candidates = invoices
        if payment_count < invoice_count * _SMALL_BATCH_FRACTION:
            candidates = workspace.stage(
                "quoted", linking.quoted_invoices(payments, invoices)
            )
        return linking.link_payments(
            linking.route_payments(payments, candidates, payment_count), candidates
        )

    return link_invoices


def _build_occurrences(links: DataFrame, days: int) -> DataFrame:
    occurrence = struct(
        "payment_id",
        F.min("payment_date").alias("earliest"),
        F.max("payment_date").alias("latest"),
    )
    return (
        links.filter(isnotnull("invoice_id"))
        .withColumnsRenamed(
            {"payment_currency": "currency", "payment_amount": "amount"}
        )
        .withColumn("period", floor(unix_date(to_date("payment_date")) / days))
        .groupBy(*_DUPLICATE_KEY_COLUMNS, "period", "payment_id")
        .agg(occurrence.alias("seen"))
    )


def _find_pairs_within_days(
    new_df: DataFrame, candidates: DataFrame, days: int
) -> DataFrame:
    period = col("period")
    max_gap = make_dt_interval(lit(days))
    probes = new_df.withColumn("period", explode(sequence(period - 1, period + 1)))
    id_columns = ("seen.payment_id", "other.payment_id")
    time_gap = greatest(
        col("seen.earliest") - col("other.latest"),
        col("other.earliest") - col("seen.latest"),
    )
    return (
        tiled_join(
            probes,
            candidates.withColumnRenamed("seen", "other"),
            [*_DUPLICATE_KEY_COLUMNS, "period"],
        )
        .filter((col(id_columns[0]) != col(id_columns[1])) & (time_gap <= max_gap))
        .select(
            *_DUPLICATE_KEY_COLUMNS,
            least(*id_columns).alias("payment_id_a"),
            greatest(*id_columns).alias("payment_id_b"),
        )
        .distinct()
    )
