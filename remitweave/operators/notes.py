"""Attach free-text notes to the invoices they refer to."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from remitweave.functions.identifiers import quoted_invoice_id, quoted_po
from remitweave.functions.logic import filter_without_pushdown
from remitweave.functions.names import vendor_token
from remitweave.rules import Rules
from remitweave.scaling.joins import (
    semi_join,
    estimate_broadcast_bytes,
    find_hot_keys,
    fits_broadcast,
    lookup,
    anti_join,
)
from remitweave.scaling.scratch import run_concurrently, stage
from remitweave.scaling.substrings import (
    find_first_text_containing,
    find_texts_containing_any,
)

INVOICE_SCOPE = "invoice"
PO_SCOPE = "po"
LOOSE_SCOPE = "loose"
NOTE_COLUMNS = ("note_seq", "note_text", "note_source")

# Notes can be pages long, so the hot key row threshold is much lower than usual.
HOT_NOTE_ROWS = 1000


def scope_notes(notes: DataFrame, rules: Rules) -> DataFrame:
    """Add each note's `scope` and `target`: the referenced invoice ID, else the PO, else null."""
    with_invoice_id = notes.withColumn(
        "named_invoice", quoted_invoice_id("text", rules.id_digits)
    )
    with_target = with_invoice_id.withColumn(
        "target", coalesce("named_invoice", quoted_po("text", rules.id_digits))
    )
    scope = (
        when(isnotnull("named_invoice"), INVOICE_SCOPE)
        .when(isnotnull("target"), PO_SCOPE)
        .otherwise(LOOSE_SCOPE)
    )
    return with_target.select(*notes.columns, scope.alias("scope"), "target")


def filter_by_scope(scoped_notes: DataFrame, scope: str) -> DataFrame:
    """Return the notes with the given scope."""
    return scoped_notes.filter(col("scope") == scope)


def vendor_tokens(invoices: DataFrame) -> DataFrame:
    """Return the vendor `token` for each invoice."""
    return invoices.select(vendor_token("vendor").alias("token"))


def note_bytes() -> Column:
    """Return an aggregate estimating note size, which `choose_notes` uses to pick a join strategy."""
    return estimate_broadcast_bytes("text", "source")


def policy_notes(invoices: DataFrame, loose_notes: DataFrame) -> DataFrame:
    """Return the earliest loose note containing each vendor `token`, as a `policy_note` struct."""
    first_matches = find_first_text_containing(vendor_tokens(invoices), loose_notes)
    return first_matches.join(loose_notes, "seq").select(
        "token", _note_struct().alias("policy_note")
    )


def vendor_policy_notes(invoices: DataFrame, scoped_notes: DataFrame) -> DataFrame:
    """Return each vendor with its token and its policy note, if any."""
    vendors = invoices.select("vendor").dropna().distinct()
    policies = policy_notes(invoices, filter_by_scope(scoped_notes, LOOSE_SCOPE))
    return lookup(
        vendors.withColumn("token", vendor_token("vendor")),
        policies,
        "token",
        spread_by="vendor",
    ).select("vendor", "token", "policy_note.*")


class NoteChoices(NamedTuple):
    """Invoices with their selected `note_seq`, the notes, and join strategy metadata.

    Attributes:
        busy_seqs: salt count for each hot `note_seq`, i.e. a note shared by very many invoices.
        is_small: whether the full notes table was measured as small enough to broadcast.
    """

    invoices: DataFrame
    notes: DataFrame
    busy_seqs: dict[str, int]
    is_small: bool = False

    def add_texts(
        self,
        df: DataFrame,
        spread_by: Column | str,
        expensive_cols: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add `note_text` and `note_source` by joining on `note_seq`.

        This copies long texts onto many rows, so it should run after all other joins. Small notes
        tables are broadcast; otherwise only rows with a note are shuffled. In that case the
        branches with and without notes reuse the upstream shuffles, and each computes
        `expensive_cols` for its own rows.
        """
        texts = self.notes.select("seq", "text", "source").toDF(*NOTE_COLUMNS)
        if self.is_small:
            joined = df.join(broadcast(texts), "note_seq", "left")
            return joined.select(*df.columns, *NOTE_COLUMNS[1:])
        with_note, without_note = (
            filter_without_pushdown(df, predicate("note_seq")).withColumns(
                dict(expensive_cols or {})
            )
            for predicate in (isnotnull, isnull)
        )
        salt_options = {"spread_by": spread_by, "hot_keys": self.busy_seqs}
        joined = lookup(with_note, texts.hint("merge"), "note_seq", **salt_options)
        combined = joined.unionByName(without_note, allowMissingColumns=True)
        return combined.select(*df.columns, *NOTE_COLUMNS[1:])

    def for_batch(self, batch: DataFrame) -> NoteChoices:
        """Return choices for a stored batch with `note_seq`, so that only its notes are joined."""
        if self.is_small:
            return self
        batch_notes = semi_join(self.notes, batch.selectExpr("note_seq AS seq"), "seq")
        return NoteChoices(
            batch, batch_notes, find_hot_keys(batch, "note_seq", HOT_NOTE_ROWS)
        )

    def with_busy_invoices(self, hot_ids: dict[str, int]) -> NoteChoices:
        """Extend salting to the notes of invoices that have very many payments."""
        if self.is_small or not hot_ids:
            return self
        hot_invoices = self.invoices.filter(col("invoice_id").isin(*hot_ids)).dropna(
            subset="note_seq"
        )
        salt_counts = Counter(self.busy_seqs)
        for invoice_id, seq in hot_invoices.selectExpr(
            "invoice_id", "string(note_seq)"
        ).collect():
            salt_counts[seq] += hot_ids[invoice_id]
        return self._replace(busy_seqs=dict(salt_counts))


def choose_notes(
    invoices: DataFrame,
    scoped_notes: DataFrame,
    policies: DataFrame | None = None,
    store: Callable[[DataFrame], DataFrame] = stage,
    invoice_count: float = math.inf,
    size: int | None = None,
) -> NoteChoices:
    """Assign each accepted invoice at most one `note_seq`, with the match type in `attached_by`.

    Precedence is the latest note referencing the invoice, then the latest referencing its PO, then
    its vendor's policy note. `policies` optionally supplies the policy note `seq` for each `token`.
    These joins carry sequence numbers rather than note texts, and hot vendors and POs are salted.

    Pass `invoice_count` and the notes' `size` (from `note_bytes`) to avoid extra Spark jobs.
    """
    spark = invoices.sparkSession
    loose_notes = filter_by_scope(scoped_notes, LOOSE_SCOPE)
    with_token = invoices.withColumn("token", vendor_token("vendor"))

    def choose_join_strategy() -> tuple[bool, dict[str, int]]:
        total_bytes = (
            scoped_notes.agg(note_bytes()).first()[0] if size is None else size
        )
        if fits_broadcast(spark, total_bytes):
            return True, {}
        join_keys = with_token.select(explode(array("po_number", "token")).alias("key"))
        return False, find_hot_keys(join_keys, "key", HOT_NOTE_ROWS, invoice_count)

    policies, (can_broadcast, hot_keys) = run_concurrently(
        spark,
        lambda: policies
        or find_first_text_containing(vendor_tokens(invoices), loose_notes),
        choose_join_strategy,
    )

    def join_shared_notes(df: DataFrame) -> DataFrame:
        salt_options = {"spread_by": "invoice_id", "hot_keys": hot_keys}
        po_notes = _latest_notes(scoped_notes, PO_SCOPE).toDF("po_number", "po_seq")
        df = lookup(df, po_notes, "po_number", **salt_options)
        return lookup(
            df,
            policies.selectExpr("token", "seq AS policy_seq"),
            "token",
            **salt_options,
        )

    if can_broadcast:
        candidates = join_shared_notes(with_token)
    else:
        shared_notes = join_shared_notes(
            with_token.select("invoice_id", "po_number", "token")
        )
        shared_notes = shared_notes.drop("po_number", "token").dropna(
            "all", subset=["po_seq", "policy_seq"]
        )
        candidates = invoices.join(shared_notes, "invoice_id", "left")
    invoice_notes = _latest_notes(scoped_notes, INVOICE_SCOPE).toDF(
        "invoice_id", "own_seq"
    )
    candidates = candidates.join(invoice_notes, "invoice_id", "left")
    attached_by = (
        when(isnotnull("own_seq"), INVOICE_SCOPE)
        .when(isnotnull("po_seq"), PO_SCOPE)
        .when(isnotnull("policy_seq"), "vendor")
        .otherwise("none")
    )
    note_seq = coalesce("own_seq", "po_seq", "policy_seq").alias("note_seq")
    invoices_with_notes = store(
        candidates.select(*invoices.columns, attached_by.alias("attached_by"), note_seq)
    )
    hot_seqs = (
        find_hot_keys(invoices_with_notes, "note_seq", HOT_NOTE_ROWS)
        if hot_keys
        else {}
    )
    return NoteChoices(invoices_with_notes, scoped_notes, hot_seqs, can_broadcast)


def unused_notes(
    invoices_with_notes: DataFrame, invoices: DataFrame, scoped_notes: DataFrame
) -> DataFrame:
    """Return unattached notes with a `reason`: 'outranked' if an invoice matched, else 'no_target'."""
    ids = invoices.selectExpr("invoice_id AS target")
    po_numbers = invoices.selectExpr("po_number AS target")
    matching_notes = (
        find_texts_containing_any(
            vendor_tokens(invoices), filter_by_scope(scoped_notes, LOOSE_SCOPE)
        )
        .union(
            semi_join(
                filter_by_scope(scoped_notes, INVOICE_SCOPE), ids, "target"
            ).select("seq")
        )
        .union(
            semi_join(
                filter_by_scope(scoped_notes, PO_SCOPE), po_numbers, "target"
            ).select("seq")
        )
        .withColumn("reason", lit("outranked"))
    )
    unused = anti_join(
        scoped_notes, invoices_with_notes.selectExpr("note_seq AS seq"), "seq"
    )
    return unused.join(matching_notes, "seq", "left").select(
        "seq", "scope", "target", coalesce("reason", lit("no_target")).alias("reason")
    )


def _latest_notes(scoped_notes: DataFrame, scope: str) -> DataFrame:
    return filter_by_scope(scoped_notes, scope).groupBy("target").agg(F.max("seq"))


def _note_struct() -> Column:
    """Pack a note into one struct so its text and source cannot come from different notes."""
    return expr("struct(seq AS note_seq, text AS note_text, source AS note_source)")
