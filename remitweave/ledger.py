"""Library entry point: builds all reconciliation tables from the three input feeds."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitweave.operators import intake, linking
from remitweave.operators.cases import CASE_COLUMNS, assess_cases
from remitweave.operators.notes import (
    NoteChoices,
    choose_notes,
    note_bytes,
    scope_notes,
)
from remitweave.operators.report import RECORD_COLUMNS, roll_up
from remitweave.rules import DEFAULT_RULES, Rules
from remitweave.scaling.scratch import run_concurrently, stage_with_metrics
from remitweave.sources.feeds import INVOICES, NOTES, PAYMENTS, Feed


class _StagedFeed(NamedTuple):
    """A cleaned feed and the metrics collected while staging it.

    Attributes:
        size: bytes of data joined back later: notes for the notes feed, otherwise conflicting ids.
    """

    rows: DataFrame
    count: int
    size: int


class Ledger:
    """Invoices, payments and notes, and the tables derived from them.

    Feeds are loaded on demand. Each is cleaned, scanned for identifiers and staged once in the
    shared scratch directory, because several joins each read a few of its columns. Accessing a
    table therefore triggers these staging jobs; the returned DataFrame itself is lazy.
    """

    def __init__(
        self, spark: SparkSession, loader: Callable[[Feed], DataFrame], rules: Rules
    ):
        self.spark = spark
        self.rules = rules
        self._load = loader
        self._raw: dict[str, DataFrame] = {}
        self._staged: dict[str, _StagedFeed] = {}

    @classmethod
    def of(
        cls,
        invoices: DataFrame,
        payments: DataFrame,
        notes: DataFrame,
        rules: Rules = DEFAULT_RULES,
    ) -> Ledger:
        """Create a ledger from DataFrames. Raises MissingColumnsError if a column is missing."""
        inputs = zip((INVOICES, PAYMENTS, NOTES), (invoices, payments, notes))
        tables = {feed.name: feed.conform(df) for feed, df in inputs}
        return cls(invoices.sparkSession, lambda feed: tables[feed.name], rules)

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
    ) -> Ledger:
        """Create a ledger from the Parquet tables in `data_dir`."""
        return cls(spark, lambda feed: feed.read(spark, data_dir), rules)

    def raw(self, feed: Feed) -> DataFrame:
        """Return the raw feed, loading it on first access."""
        if feed.name not in self._raw:
            self._raw[feed.name] = self._load(feed)
        return self._raw[feed.name]

    def prepare(self, *feeds: Feed) -> Ledger:
        """Eagerly stage the given feeds in parallel instead of sequentially on demand."""
        if pending := [feed for feed in feeds if feed.name not in self._staged]:
            run_concurrently(
                self.spark, *(partial(self._prepared, feed) for feed in pending)
            )
        return self

    def rejected(self, feed: Feed) -> DataFrame:
        """Return the rejected invoice or payment rows with all their columns and a `reason`."""
        staged = self._prepared(feed)
        return intake.rejected(self.raw(feed), staged.rows, feed, staged.size)

    @cached_property
    def invoices(self) -> DataFrame:
        """The accepted invoices."""
        return intake.accepted(self._prepared(INVOICES).rows)

    @cached_property
    def payments(self) -> DataFrame:
        """The accepted payments, with the identifiers they reference."""
        return intake.accepted(self._prepared(PAYMENTS).rows)

    @cached_property
    def notes(self) -> DataFrame:
        """All notes, with their scope and target."""
        return self._prepared(NOTES).rows

    @cached_property
    def note_choices(self) -> NoteChoices:
        """The note selected for each accepted invoice, without the note text."""
        self.prepare(INVOICES, NOTES)
        count = self._prepared(INVOICES).count
        size_bytes = self._prepared(NOTES).size
        return choose_notes(
            self.invoices, self.notes, invoice_count=count, size=size_bytes
        )

    @cached_property
    def noted_invoices(self) -> DataFrame:
        """The accepted invoices, each joined to its selected note, if any."""
        return self.note_choices.add_texts(
            self.note_choices.invoices, spread_by="invoice_id"
        )

    @cached_property
    def links(self) -> DataFrame:
        """The accepted payments left-joined to their invoices. Does not read the notes feed."""
        return linking.link_payments(self.routes, self.invoices)

    @cached_property
    def linked(self) -> DataFrame:
        """The rows of `links` that matched an invoice."""
        return self.links.filter("invoice_id IS NOT NULL")

    @cached_property
    def orphans(self) -> DataFrame:
        """The accepted payments with no matching invoice."""
        return linking.orphan_payments(self.links)

    @cached_property
    def unpaid(self) -> DataFrame:
        """The accepted invoices with no matching payment."""
        return linking.unpaid_invoices(self.routes, self.invoices)

    @cached_property
    def cases(self) -> DataFrame:
        """One classified, scored and explained case per payment and per unpaid invoice."""
        return linking.assemble_cases(*self._both_sides, self.rules)

    @cached_property
    def linked_cases(self) -> DataFrame:
        """The cases that have both an invoice and a payment."""
        routes, note_choices = self._both_sides
        links = linking.link_payments(routes, note_choices.invoices).filter(
            "invoice_id IS NOT NULL"
        )
        return assess_cases(
            linking.with_note_texts(links, routes, note_choices), self.rules
        )

    @cached_property
    def records(self) -> DataFrame:
        """The report: one record per accepted invoice and per orphan payment."""
        return roll_up(self.cases)

    @cached_property
    def routes(self) -> linking.Routes:
        """The accepted payments, each with its single candidate invoice."""
        self.prepare(INVOICES, PAYMENTS)
        return linking.route_payments(
            self.payments, self.invoices, self._prepared(PAYMENTS).count
        )

    @cached_property
    def _both_sides(self) -> tuple[linking.Routes, NoteChoices]:
        """The payment routes and invoice note choices, computed concurrently."""
        self.prepare(INVOICES, PAYMENTS, NOTES)
        run_concurrently(self.spark, lambda: self.routes, lambda: self.note_choices)
        return self.routes, self.note_choices

    def _prepared(self, feed: Feed) -> _StagedFeed:
        if feed.name not in self._staged:
            size_expr = note_bytes() if feed is NOTES else intake.conflict_bytes(feed)
            staged_df, metrics = stage_with_metrics(
                self._cleaned(feed), F.count("*"), size_expr
            )
            self._staged[feed.name] = _StagedFeed(staged_df, *metrics)
        return self._staged[feed.name]

    def _cleaned(self, feed: Feed) -> DataFrame:
        if feed is NOTES:
            return scope_notes(self.raw(feed), self.rules)
        checked_df = intake.detect_id_conflicts(self.raw(feed), feed)
        return (
            linking.with_quoted_ids(checked_df, self.rules)
            if feed is PAYMENTS
            else checked_df
        )


def build_cases(
    invoices: DataFrame,
    payments: DataFrame,
    notes: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build one classified, scored and explained case per payment and per unpaid invoice."""
    return Ledger.of(invoices, payments, notes, rules).cases.select(*CASE_COLUMNS)


def build_report(
    invoices: DataFrame,
    payments: DataFrame,
    notes: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build the report, with one record per invoice and per orphan payment."""
    return Ledger.of(invoices, payments, notes, rules).records.select(*RECORD_COLUMNS)
