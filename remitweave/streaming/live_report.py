"""An incrementally maintained report that recomputes only the records a batch can affect."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, struct

from remitweave.functions.names import vendor_token
from remitweave.operators import linking
from remitweave.operators.intake import (
    ACCEPTED,
    intake_changes,
    intake_lookup_key,
    intake_schema,
)
from remitweave.operators.notes import (
    LOOSE_SCOPE,
    NoteChoices,
    choose_notes,
    filter_by_scope,
    scope_notes,
    vendor_tokens,
)
from remitweave.operators.report import (
    RECORD_COLUMNS,
    RECORD_KEY,
    compare_reports,
    roll_up,
)
from remitweave.rules import DEFAULT_RULES, Rules
from remitweave.scaling.joins import semi_join, semi_join_any, lookup, anti_join
from remitweave.scaling.scratch import (
    ScratchWorkspace,
    run_concurrently,
    stage_with_metrics,
)
from remitweave.scaling.substrings import find_first_text_containing
from remitweave.sources.feeds import INVOICES, LEDGER_FEEDS, NOTES, PAYMENTS, Feed
from remitweave.sources.sinks import REPORT_SCHEMA
from remitweave.sources.stored import DELETED, KeyedTable, column_lookups
from remitweave.streaming.job import StreamJob

LARGE_FRACTION_THRESHOLD = 0.1


class LiveReport:
    """The report over all rows ingested so far, persisted together with the cleaned feeds.

    Batch IDs start at 0. The report table is written last, so a failure at any point leaves the
    previous report intact, and retrying the merge completes the batch.

    A batch that makes up at least `large_share` of the stored rows would touch nearly every
    block. In that case the affected records are found by a full scan, which is cheaper than
    index lookups.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        rules: Rules = DEFAULT_RULES,
        large_share: float = LARGE_FRACTION_THRESHOLD,
    ):
        def make_table(
            name: str, schema: str, key: Sequence[str], **lookups: Column
        ) -> KeyedTable:
            return KeyedTable(spark, f"{store}/{name}", schema, key, lookups)

        self._spark = spark
        self._rules = rules
        self._work = ScratchWorkspace(spark)
        self._large_share = large_share
        self._invoices = make_table(
            "invoices",
            intake_schema(INVOICES),
            ["seq"],
            invoice_id=intake_lookup_key(INVOICES),
            po_number=col("po_number"),
            token=vendor_token("vendor"),
        )
        self._payments = make_table(
            "payments",
            f"{intake_schema(PAYMENTS)}, quoted_invoice_id string, quoted_po string",
            ["seq"],
            payment_id=intake_lookup_key(PAYMENTS),
            **column_lookups("quoted_invoice_id", "quoted_po"),
        )
        notes_schema = f"{NOTES.schema}, scope string, target string"
        self._notes = make_table("notes", notes_schema, ["seq"], target=col("target"))
        # Every vendor token seen so far, with its policy note if it has one.
        policies_schema = f"token string, {notes_schema}"
        self._policies = make_table(
            "policies", policies_schema, ["token"], token=col("token")
        )
        record_schema = f"{REPORT_SCHEMA}, orphan_payment_id string"
        self._report = make_table(
            "report", record_schema, RECORD_KEY, **column_lookups(*RECORD_KEY)
        )

    def merge(
        self, batch_id: int, invoices: DataFrame, payments: DataFrame, notes: DataFrame
    ) -> None:
        """Merge new rows from the three feeds, skipping a batch that is already merged."""
        merged_count = len(self._report.steps())
        if batch_id < merged_count:
            return
        if batch_id > merged_count:
            raise ValueError(
                f"delivery {merged_count} has to be merged before delivery {batch_id}"
            )
        invoices, payments, notes = map(
            Feed.conform, LEDGER_FEEDS, (invoices, payments, notes)
        )
        is_large = not merged_count or self._is_large(
            batch_id, invoices, payments, notes
        )

        def get_changes(table: KeyedTable, df: DataFrame, feed: Feed) -> DataFrame:
            lookup_keys = (
                None
                if is_large
                else {feed.id_column: df.select(intake_lookup_key(feed))}
            )
            return intake_changes(table.read(batch_id, lookup_keys), df, feed)

        def merge_invoices_and_notes() -> None:
            run_concurrently(
                self._spark,
                lambda: self._invoices.merge(
                    get_changes(self._invoices, invoices, INVOICES), batch_id
                ),
                lambda: self._notes.merge(scope_notes(notes, self._rules), batch_id),
            )
            self._merge_policies(batch_id)

        def merge_payments() -> None:
            changes = get_changes(self._payments, payments, PAYMENTS)
            self._payments.merge(
                linking.with_quoted_ids(changes, self._rules), batch_id
            )

        run_concurrently(self._spark, merge_invoices_and_notes, merge_payments)
        if not merged_count:
            revisions = self._all_records()
        elif is_large:
            revisions = _diff_records(*self._stale_and_fresh_by_scan(batch_id))
        else:
            revisions = _diff_records(*self._stale_and_fresh(batch_id))
        self._report.merge(revisions, batch_id)

    def records(self, before: int | None = None) -> DataFrame:
        """Return the current report, or its snapshot before the given batch."""
        return self._report.read(before).select(*RECORD_COLUMNS)

    def changes(self, batch_id: int) -> DataFrame:
        """Return every record with its change type for the given batch."""
        changed = self._report.written_in(batch_id, deleted_too=True)
        return compare_reports(self.records(before=batch_id), changed, DELETED)

    def revisions(self, batch_id: int) -> DataFrame:
        """Return `changes` without the unchanged records, for downstream consumers.

        Previous versions are looked up by index, so the cost scales with the number of changes.
        """
        changed = self._report.written_in(batch_id, deleted_too=True)
        previous = self._records_of(*map(changed.select, RECORD_KEY), before=batch_id)
        return compare_reports(previous, self._report.written_in(batch_id))

    def quarantine(self) -> dict[str, DataFrame]:
        """Return each feed's rows quarantined for an invalid ID, with a `reason` column."""
        return {
            feed.name: table.read()
            .filter(col("intake_state") != ACCEPTED)
            .withColumnRenamed("intake_state", "reason")
            for feed, table in ((INVOICES, self._invoices), (PAYMENTS, self._payments))
        }

    def _is_large(self, batch_id: int, *feeds: DataFrame) -> bool:
        new_count = reduce(DataFrame.union, (df.select(lit(1)) for df in feeds)).count()
        tables = self._invoices, self._payments, self._notes
        return new_count >= self._large_share * (
            new_count + sum(table.versions(batch_id) for table in tables)
        )

    def _merge_policies(self, batch_id: int) -> None:
        """Upsert the earliest policy note for each vendor token.

        New tokens are matched against all loose-scope notes, known tokens only against new ones.
        """
        is_first_batch = not self._policies.steps(before=batch_id)
        invoices = (
            self._invoices.read()
            if is_first_batch
            else self._invoices.written_in(batch_id)
        )
        tokens = vendor_tokens(invoices).dropna().distinct()
        existing = self._policies.read(batch_id, {"token": tokens})
        new_tokens = anti_join(tokens, existing, "token")
        stage_tokens = partial(self._work.stage, "tokens")
        new_tokens, (token_count,) = stage_with_metrics(
            new_tokens, F.count("*"), store=stage_tokens
        )

        changes = existing.limit(0)
        if token_count:
            matches = _find_earliest_notes(
                new_tokens, filter_by_scope(self._notes.read(), LOOSE_SCOPE)
            )
            changes = new_tokens.join(matches, "token", "left")
        new_notes = filter_by_scope(self._notes.written_in(batch_id), LOOSE_SCOPE)
        if not is_first_batch and not new_notes.isEmpty():
            existing = self._policies.read(before=batch_id).selectExpr(
                "token", "seq AS stored_seq"
            )
            matches = _find_earliest_notes(existing.select("token"), new_notes).join(
                existing, "token"
            )
            updates = matches.filter("stored_seq IS NULL OR seq <= stored_seq").drop(
                "stored_seq"
            )
            changes = changes.unionByName(updates)
        self._policies.merge(changes, batch_id)

    def _all_records(self) -> DataFrame:
        invoices = _filter_accepted(self._invoices.read())
        payments = _filter_accepted(self._payments.read())
        routes, note_choices = run_concurrently(
            self._spark,
            lambda: linking.route_payments(
                payments, invoices, self._payments.versions()
            ),
            lambda: self._choose_notes(
                invoices, self._notes.read(), self._policies.read()
            ),
        )
        return roll_up(linking.assemble_cases(routes, note_choices, self._rules))

    def _stale_and_fresh(self, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Return the stored and recomputed versions of the records a batch can affect."""
        affected_payments = self._work.stage("moved", self._moved_payments(batch_id))
        affected_invoices = self._work.stage(
            "affected", self._affected_invoices(batch_id, affected_payments)
        )

        new_invoices = self._invoices.written_in(batch_id)
        invoice_ids = affected_invoices.select("invoice_id").union(
            new_invoices.select("invoice_id")
        )
        orphan_ids = affected_payments.selectExpr("payment_id AS orphan_payment_id")
        stored, recomputed = run_concurrently(
            self._spark,
            partial(self._records_of, invoice_ids, orphan_ids, before=batch_id),
            partial(self._fresh_records, affected_invoices, affected_payments),
        )
        return stored, recomputed

    def _stale_and_fresh_by_scan(self, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Return stored and recomputed records by full scan, excluding unaffected invoices."""
        stage = self._work.stage

        def find_affected_ids() -> DataFrame:
            references = self._moved_payments(batch_id, by_index=False).drop(
                "payment_id"
            )
            affected_invoices = self._affected_invoices(
                batch_id, stage("moved", references), by_index=False
            )
            return stage("affected", affected_invoices.select("invoice_id"))

        # Several joins read each feed, so stage it to resolve the latest row versions only once.
        invoices, payments, affected_ids = run_concurrently(
            self._spark,
            lambda: stage("invoices", _filter_accepted(self._invoices.read())),
            lambda: stage("payments", _filter_accepted(self._payments.read())),
            find_affected_ids,
        )
        unaffected_ids = stage(
            "others",
            anti_join(invoices.select("invoice_id"), affected_ids, "invoice_id"),
        )
        drop_unaffected = partial(
            lookup, table=unaffected_ids, key="invoice_id", how="left_anti"
        )

        def build_routes() -> linking.Routes:
            routed, hot_keys = linking.route_payments(
                payments, invoices, self._payments.versions()
            )
            affected_routes = drop_unaffected(
                routed, spread_by="seq", hot_keys=hot_keys
            )
            return linking.Routes(stage("routed", affected_routes), hot_keys)

        def select_notes() -> NoteChoices:
            affected_invoices = stage(
                "unsettled", semi_join(invoices, affected_ids, "invoice_id")
            )
            return self._choose_notes(
                affected_invoices, self._notes.read(), self._policies.read()
            )

        cases = linking.assemble_cases(
            *run_concurrently(self._spark, build_routes, select_notes), self._rules
        )
        return drop_unaffected(
            self._report.read(), spread_by="orphan_payment_id"
        ), roll_up(cases)

    def _records_of(
        self, invoice_ids: DataFrame, orphan_ids: DataFrame, before: int
    ) -> DataFrame:
        """Return the records for these invoices and orphan payments as stored before a batch."""
        stored = self._report.read(
            before, dict(zip(RECORD_KEY, (invoice_ids, orphan_ids)))
        )
        invoice_records = semi_join(stored, invoice_ids, "invoice_id")
        return invoice_records.unionByName(
            semi_join(stored, orphan_ids, "orphan_payment_id")
        )

    def _moved_payments(self, batch_id: int, by_index: bool = True) -> DataFrame:
        """Return payments that are new or reference a new invoice, so their link may change."""
        reference_keys = _invoice_reference_keys(self._invoices.written_in(batch_id))
        stored = self._payments.read(near=reference_keys if by_index else None)
        referencing_payments = semi_join_any(stored, reference_keys, spread_by="seq")
        affected_payments = self._payments.written_in(batch_id).unionByName(
            referencing_payments
        )
        return affected_payments.select("payment_id", "quoted_invoice_id", "quoted_po")

    def _affected_invoices(
        self, batch_id: int, affected_payments: DataFrame, by_index: bool = True
    ) -> DataFrame:
        """Return accepted invoices that are new or match an affected payment or a new note."""
        new_ids = self._invoices.written_in(batch_id).select("invoice_id")
        targets = self._notes.written_in(batch_id).select("target")
        lookup_keys = {
            "invoice_id": affected_payments.select("quoted_invoice_id")
            .union(targets)
            .union(new_ids),
            "po_number": affected_payments.select("quoted_po").union(targets),
            "token": self._policies.written_in(batch_id)
            .dropna(subset="seq")
            .select("token"),
        }
        invoices = _filter_accepted(
            self._invoices.read(near=lookup_keys if by_index else None)
        )
        with_token = invoices.withColumn("token", vendor_token("vendor"))
        return semi_join_any(with_token, lookup_keys, spread_by="seq").drop("token")

    def _fresh_records(
        self, affected_invoices: DataFrame, affected_payments: DataFrame
    ) -> DataFrame:
        """Recompute records for the affected invoices and payments from only the required rows."""
        routes, note_choices = run_concurrently(
            self._spark,
            lambda: self._routes_to(affected_invoices, affected_payments),
            lambda: self._noted(affected_invoices),
        )
        return roll_up(linking.assemble_cases(routes, note_choices, self._rules))

    def _routes_to(
        self, affected_invoices: DataFrame, affected_payments: DataFrame
    ) -> linking.Routes:
        """Route all payments for the affected invoices, plus any affected orphan payments."""
        lookup_keys = {
            "payment_id": affected_payments.select("payment_id"),
            **_invoice_reference_keys(affected_invoices),
        }
        candidates = semi_join_any(
            _filter_accepted(self._payments.read(near=lookup_keys)),
            lookup_keys,
            spread_by="seq",
        )
        candidates, (count,) = stage_with_metrics(
            candidates, F.count("*"), store=partial(self._work.stage, "nearby")
        )
        invoice_ids = candidates.select("quoted_invoice_id")
        po_numbers = candidates.select("quoted_po")
        invoices = self._invoices.read(
            near={"invoice_id": invoice_ids, "po_number": po_numbers}
        )
        invoice_keys = _filter_accepted(invoices).select(
            "seq", "invoice_id", "po_number"
        )
        referenced = self._work.stage(
            "quoted", linking.quoted_invoices(candidates, invoice_keys)
        )
        routed, hot_keys = linking.route_payments(candidates, referenced, count)
        # A payment can reference an affected invoice's PO and still link to a different invoice.
        unaffected_ids = referenced.select("invoice_id").join(
            affected_invoices, "invoice_id", "left_anti"
        )
        affected_routes = lookup(
            routed,
            unaffected_ids,
            "invoice_id",
            spread_by="seq",
            hot_keys=hot_keys,
            how="left_anti",
        )
        return linking.Routes(affected_routes, hot_keys)

    def _noted(self, affected_invoices: DataFrame) -> NoteChoices:
        targets = affected_invoices.select(
            explode(array("invoice_id", "po_number")).alias("target")
        )
        tokens = affected_invoices.select(vendor_token("vendor").alias("token"))
        policies = semi_join(
            self._policies.read(near={"token": tokens}), tokens, "token"
        )
        policies = self._work.stage("policies", policies.dropna(subset="seq"))
        targeted_notes = semi_join(
            self._notes.read(near={"target": targets}), targets, "target"
        )
        notes = targeted_notes.unionByName(
            policies.drop("token").dropDuplicates(["seq"])
        )
        return self._choose_notes(affected_invoices, notes, policies)

    def _choose_notes(
        self, invoices: DataFrame, notes: DataFrame, policies: DataFrame
    ) -> NoteChoices:
        return choose_notes(
            invoices, notes, policies, partial(self._work.stage, "noted")
        )


def build_live_report_job(
    invoices: DataFrame,
    payments: DataFrame,
    notes: DataFrame,
    store: str,
    rules: Rules = DEFAULT_RULES,
) -> StreamJob:
    """Build a job that updates a `LiveReport` from three streams, with one query and one writer."""
    report = LiveReport(invoices.sparkSession, store, rules)
    tagged_streams = [
        feed.conform(df).select(struct("*").alias(feed.name))
        for feed, df in zip(LEDGER_FEEDS, (invoices, payments, notes))
    ]

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        names = (feed.name for feed in LEDGER_FEEDS)
        report.merge(
            batch_id,
            *(batch_df.dropna(subset=name).select(f"{name}.*") for name in names),
        )

    stream = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_streams
    )
    return StreamJob(stream, store, merge_batch, report.records)


def _diff_records(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Return the records to insert, update or delete."""
    change_type = col("change_type")
    changed = compare_reports(stored, recomputed).filter(change_type != "unchanged")
    return changed.withColumn(DELETED, change_type == "delete")


def _filter_accepted(intake: DataFrame) -> DataFrame:
    return intake.filter(col("intake_state") == ACCEPTED).drop("intake_state")


def _find_earliest_notes(tokens: DataFrame, loose_notes: DataFrame) -> DataFrame:
    return find_first_text_containing(tokens, loose_notes).join(loose_notes, "seq")


def _invoice_reference_keys(invoices: DataFrame) -> dict[str, DataFrame]:
    """Map each payment reference column to the key values that identify these invoices."""
    return {
        "quoted_invoice_id": invoices.select("invoice_id"),
        "quoted_po": invoices.select("po_number"),
    }
