"""Exploratory reconciliation: all candidate payments and notes for each invoice.

Production selects one invoice per payment and one note per invoice. These operators keep every
candidate, parse identifiers more permissively and use a wider vocabulary, so analysts can see what
the production rules miss. The output is a per-invoice cross product, so the joins are tiled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    bit_or,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    getbit,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from remitweave.functions import verdicts
from remitweave.functions.identifiers import (
    extract_loose_invoice_id,
    quoted_po,
    extract_suffixed_invoice_id,
)
from remitweave.functions.keywords import keyword_status
from remitweave.functions.logic import holds
from remitweave.functions.names import vendor_token
from remitweave.operators.cases import rename_invoice_columns, rename_payment_columns
from remitweave.operators.notes import HOT_NOTE_ROWS, policy_notes
from remitweave.rules import STATUSES, UNMATCHED, Rules
from remitweave.scaling.joins import find_hot_keys, lookup, anti_join, tiled_join
from remitweave.scaling.scratch import run_concurrently, materialize, stage

_PAYMENT_FIELDS = (
    "payment_id",
    "payment_date",
    "payer_name",
    "reference",
    "payment_currency",
    "payment_amount",
)


def payment_candidates(
    invoices: DataFrame, payments: DataFrame, rules: Rules, repeats: bool = True
) -> DataFrame:
    """Return, per invoice, the cross product of payments matched by ID and matched by PO.

    If `repeats` is false, combinations that differ only in `po_payment_id` are generated once.
    """
    payment_refs = rename_payment_columns(payments).select(
        extract_loose_invoice_id("reference", rules.id_digits).alias("invoice_id"),
        quoted_po("reference", rules.id_digits).alias("po_number"),
        struct(*_PAYMENT_FIELDS).alias("candidate"),
    )
    invoice_terms = rename_invoice_columns(invoices).select(
        "invoice_id", "po_number", "due_date", "invoice_currency", "invoice_amount"
    )
    candidates = _join_by_id_and_po(invoice_terms, stage(payment_refs), repeats).select(
        *invoice_terms.columns,
        col("by_id.payment_id").alias("id_payment_id"),
        col("by_po.payment_id").alias("po_payment_id"),
        *(_coalesce_id_and_po(name).alias(name) for name in _PAYMENT_FIELDS),
    )
    return candidates.withColumn("is_late", verdicts.is_late())


def note_candidates(invoices: DataFrame, notes: DataFrame, rules: Rules) -> DataFrame:
    """Return, per invoice, the cross product of notes matched by ID and matched by PO."""
    return _note_candidates(
        invoices, _extract_note_references(notes, rules), repeats=True
    )


def reconcile_exploratory(
    invoices: DataFrame,
    payments: DataFrame,
    notes: DataFrame,
    rules: Rules,
    repeats: bool = True,
) -> DataFrame:
    """Classify each combination of candidate payments and notes, then append orphan payments.

    Unlike in production, the rules also apply to unpaid invoices, and a Matched row keeps its
    amount difference as the balance. If `repeats` is false, every distinct row is still returned,
    but combinations that could only produce duplicates are never generated.
    """

    def classify_payments() -> DataFrame:
        """Compute the data-based status early so dates, names and currencies can be pruned."""
        classified = payment_candidates(invoices, payments, rules, repeats).select(
            *("invoice_id", "payment_id", "po_payment_id"),
            *("invoice_amount", "payment_amount", "reference"),
            verdicts.data_status(rules).alias("by_figures"),
        )
        return stage(classified) if repeats else classified

    invoice_payments, invoice_notes = run_concurrently(
        invoices.sparkSession,
        classify_payments,
        lambda: stage(_notes_or_vendor_policy(invoices, notes, rules, repeats)),
    )
    text_status = keyword_status(verdicts.evidence_text(), rules.exploratory_vocabulary)
    combinations = tiled_join(
        invoice_payments, invoice_notes, ["invoice_id"], keep_unmatched_left=True
    ).select(
        "invoice_id",
        "payment_id",
        "invoice_amount",
        "payment_amount",
        "note_text",
        "note_source",
        coalesce(text_status, "by_figures").alias("status"),
        verdicts.amount_gap().alias("remaining_balance"),
    )
    orphans = anti_join(
        rename_payment_columns(payments), invoice_payments, "payment_id"
    ).select("payment_id", "payment_amount", lit(UNMATCHED).alias("status"))
    return combinations.unionByName(orphans, allowMissingColumns=True)


def disagreements(production: DataFrame, exploratory: DataFrame) -> DataFrame:
    """Return invoices whose statuses or payments differ between the two runs."""
    statuses = lit(sorted(STATUSES))
    # Encode status sets as bitmasks for fixed-size partial aggregation before the shuffle.
    status_bit = F.pow(2, array_position(statuses, col("status")) - 1).cast("int")

    def decode_statuses(mask_col: str) -> Column:
        return F.filter(statuses, lambda _, i: getbit(mask_col, i) == 1)

    id_cols = ("invoice_id", "payment_id")
    mask_cols = ("production", "exploratory")
    combined = production.select(*id_cols, status_bit, lit(0)).union(
        exploratory.select(*id_cols, lit(0), status_bit)
    )
    mask_aggs = [bit_or(name).alias(name) for name in mask_cols]
    per_payment = (
        combined.toDF(*id_cols, *mask_cols)
        .filter(isnotnull("invoice_id"))
        .groupBy(*id_cols)
        .agg(*mask_aggs)
    )
    is_payment = isnotnull("payment_id")
    per_invoice = per_payment.groupBy("invoice_id").agg(
        *mask_aggs,
        count_if(is_payment & (col("exploratory") == 0)).alias("only_production"),
        count_if(is_payment & (col("production") == 0)).alias("only_exploratory"),
    )
    has_mismatch = (
        "production != exploratory OR only_production > 0 OR only_exploratory > 0"
    )
    return per_invoice.filter(has_mismatch).select(
        "invoice_id",
        decode_statuses("production").alias("production_statuses"),
        decode_statuses("exploratory").alias("exploratory_statuses"),
        "only_production",
        "only_exploratory",
    )


def _extract_note_references(notes: DataFrame, rules: Rules) -> DataFrame:
    return stage(
        notes.select(
            extract_suffixed_invoice_id("text", rules.id_digits).alias("invoice_id"),
            quoted_po("text", rules.id_digits).alias("po_number"),
            struct("seq", "text", "source").alias("candidate"),
        )
    )


def _note_candidates(
    invoices: DataFrame, note_refs: DataFrame, repeats: bool
) -> DataFrame:
    invoice_keys = invoices.select("invoice_id", "po_number", "vendor")
    return _join_by_id_and_po(invoice_keys, note_refs, repeats).select(
        "invoice_id",
        "vendor",
        col("by_id.seq").alias("id_note_seq"),
        col("by_po.seq").alias("po_note_seq"),
        _coalesce_id_and_po("text").alias("note_text"),
        _coalesce_id_and_po("source").alias("note_source"),
    )


def _notes_or_vendor_policy(
    invoices: DataFrame, notes: DataFrame, rules: Rules, repeats: bool
) -> DataFrame:
    """Return each invoice's candidate notes, falling back to its vendor's policy note.

    Invoices with neither are omitted.
    """
    note_refs = _extract_note_references(notes, rules)
    loose_notes = note_refs.filter(isnull("invoice_id") & isnull("po_number")).select(
        "candidate.*"
    )
    token = when(isnull("note_text"), vendor_token("vendor"))
    candidates = _note_candidates(invoices, note_refs, repeats).withColumn(
        "token", token
    )
    policies = policy_notes(invoices, loose_notes)
    tokens = invoices.select(vendor_token("vendor").alias("token"))
    hot_keys = find_hot_keys(tokens, "token", HOT_NOTE_ROWS)
    invoice_notes = lookup(
        candidates, policies, "token", spread_by="invoice_id", hot_keys=hot_keys
    ).select(
        "invoice_id",
        "id_note_seq",
        "po_note_seq",
        coalesce("note_text", "policy_note.note_text").alias("note_text"),
        coalesce("note_source", "policy_note.note_source").alias("note_source"),
    )
    return invoice_notes.dropna(subset="note_text")


def _join_by_id_and_po(
    invoices: DataFrame, candidates: DataFrame, repeats: bool
) -> DataFrame:
    """Join each invoice to the cross product of its ID-matched and PO-matched candidates.

    A side with no `candidate` contributes a single null. If `repeats` is false, the result is
    backed by staged tables, so it is cheap to reread.
    """
    by_id = candidates.selectExpr("invoice_id", "candidate AS by_id").dropna(
        subset="invoice_id"
    )
    hot_keys = find_hot_keys(by_id, "invoice_id")
    joined = lookup(
        by_id, invoices, "invoice_id", spread_by="by_id", hot_keys=hot_keys, how="right"
    )
    # A hot invoice ID always has candidates, but some of its salt buckets may be empty.
    is_unmatched_salt = isnull("by_id") & holds(col("invoice_id").isin(*hot_keys))
    with_id_matches = stage(joined.filter(~is_unmatched_salt))
    by_po = candidates.selectExpr("po_number", "candidate AS by_po").dropna(
        subset="po_number"
    )
    if repeats:
        return tiled_join(
            with_id_matches, by_po, ["po_number"], keep_unmatched_left=True
        )
    return _join_distinct_fallbacks(with_id_matches, by_po)


def _join_distinct_fallbacks(with_id_matches: DataFrame, by_po: DataFrame) -> DataFrame:
    """Join each row to the distinct `by_po` fallback values for its null `by_id` fields.

    Rows with no null fields or no PO number pass through without a shuffle.
    """
    fields = by_po.schema["by_po"].dataType.names
    null_mask = array(*(isnull(f"by_id.{f}") for f in fields))
    needs_fallback = array_contains(null_mask, True) & isnotnull("po_number")
    incomplete = with_id_matches.filter(needs_fallback).withColumn("gaps", null_mask)
    masks_by_po = incomplete.groupBy("po_number").agg(collect_set("gaps").alias("gaps"))
    fallback_cols = (
        when(col("gaps")[i], col("by_po")[f]).alias(f) for i, f in enumerate(fields)
    )
    fallbacks = (
        lookup(by_po, masks_by_po, "po_number", how="inner")
        .withColumn("gaps", explode("gaps"))
        .withColumn("by_po", struct(*fallback_cols))
        .distinct()
    )
    join_keys = ["po_number", "gaps"]
    filled = tiled_join(
        incomplete, materialize(fallbacks), join_keys, keep_unmatched_left=True
    )
    complete = with_id_matches.filter(~needs_fallback)
    return stage(filled.drop("gaps")).unionByName(complete, allowMissingColumns=True)


def _coalesce_id_and_po(field: str) -> Column:
    return coalesce(f"by_id.{field}", f"by_po.{field}")
