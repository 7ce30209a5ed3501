"""Entity resolution jobs: name similarity, alias groups and clusters of related invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from remitweave.ledger import Ledger
from remitweave.operators import counterparties
from remitweave.rules import DEFAULT_RULES, Rules
from remitweave.sources.feeds import INVOICES, PAYMENTS


def name_similarity(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Score the similarity of linked payer and vendor names, to tell typos from other parties."""
    return counterparties.name_pairs(Ledger.read(spark, data_dir, rules).linked)


def payer_alias_groups(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Group each counterparty's aliases by transitively linking similar names on payments."""
    return counterparties.alias_groups(Ledger.read(spark, data_dir, rules).linked)


def remittance_clusters(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Cluster invoices that are connected by bundled or carried-over payments."""
    ledger = Ledger.read(spark, data_dir, rules).prepare(INVOICES, PAYMENTS)
    return counterparties.remittance_clusters(ledger.invoices, ledger.payments, rules)


def similar_vendor_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of vendor names that are likely duplicates."""
    return counterparties.similar_vendor_names(INVOICES.read(spark, data_dir))


def fuzzy_vendor_notes(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Fuzzy-match notes that have no invoice id or PO number to the vendors they mention."""
    ledger = Ledger.read(spark, data_dir, rules)
    return counterparties.fuzzy_vendor_notes(ledger.raw(INVOICES), ledger.notes)
