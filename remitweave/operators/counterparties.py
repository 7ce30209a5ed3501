"""Entity resolution for company names, and clustering of invoices that must be settled together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    lower,
    zeroifnull,
)

from remitweave.functions.names import name_similarity
from remitweave.functions.text import all_matches
from remitweave.operators.linking import invoice_mentions
from remitweave.operators.notes import LOOSE_SCOPE, filter_by_scope, vendor_tokens
from remitweave.rules import Rules
from remitweave.scaling.components import connected_components
from remitweave.scaling.joins import (
    find_hot_keys,
    lookup,
    stage_with_hot_keys,
    tiled_join,
)
from remitweave.scaling.misspellings import similar_words
from remitweave.scaling.near_duplicates import similar_texts
from remitweave.scaling.scratch import stage


def name_pairs(linked: DataFrame) -> DataFrame:
    """Return the payment count and name similarity for each linked vendor and payer name pair."""
    return (
        linked.dropna(subset=["vendor", "payer_name"])
        .groupBy("vendor", "payer_name")
        .agg(count("*").alias("payment_count"))
        .withColumn("similarity", name_similarity(col("vendor"), col("payer_name")))
    )


def alias_groups(linked: DataFrame, similarity_threshold: float = 0.8) -> DataFrame:
    """Group aliases as connected components of similar vendor and payer names."""
    pairs = stage(name_pairs(linked))
    edges = pairs.filter(col("similarity") > similarity_threshold).select(
        "vendor", "payer_name"
    )
    components = connected_components(edges).toDF("name", "group_name")
    components, hot_keys = stage_with_hot_keys(components, "group_name")
    group_sizes = components.groupBy("group_name").agg(count("*").alias("group_size"))
    members = lookup(
        components, group_sizes, "group_name", spread_by="name", hot_keys=hot_keys
    )
    names = pairs.select(
        explode(array("vendor", "payer_name")).alias("name")
    ).distinct()
    return names.join(members, "name", "left").select(
        "name",
        coalesce("group_name", "name").alias("group_name"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def remittance_clusters(
    invoices: DataFrame, payments: DataFrame, rules: Rules
) -> DataFrame:
    """Cluster invoices that are connected by payments referencing more than one invoice."""
    mentions = invoice_mentions(payments.select("payment_id", "reference"), rules)
    mentions = stage(mentions.select("payment_id", "invoice_id"))
    skew_options = {
        "spread_by": "payment_id",
        "hot_keys": find_hot_keys(mentions, "invoice_id"),
    }
    valid_mentions = lookup(
        mentions,
        invoices.select("invoice_id"),
        "invoice_id",
        how="left_semi",
        **skew_options,
    )
    # Each collected list is bounded by the length of the payment's reference. Linking all of its
    # invoices to one representative gives the same components as generating all pairs.
    invoices_per_payment = stage(
        valid_mentions.groupBy("payment_id").agg(
            F.min("invoice_id").alias("invoice_id"),
            collect_list("invoice_id").alias("ids"),
        )
    )
    edges = invoices_per_payment.select("invoice_id", explode("ids"))
    components = connected_components(edges).toDF("invoice_id", "component")

    payment_counts = invoices_per_payment.groupBy("invoice_id").count()
    members = (
        invoices.join(components, "invoice_id", "left")
        .join(payment_counts, "invoice_id", "left")
        .select(
            "invoice_id",
            coalesce("component", "invoice_id").alias("cluster_id"),
            "count",
        )
    )
    members, hot_keys = stage_with_hot_keys(members, "cluster_id")
    clusters = members.groupBy("cluster_id").agg(
        count("*").alias("invoice_count"),
        zeroifnull(F.sum("count")).alias("payment_count"),
    )
    return lookup(
        members, clusters, "cluster_id", spread_by="invoice_id", hot_keys=hot_keys
    ).select("invoice_id", "cluster_id", "invoice_count", "payment_count")


def similar_vendor_names(invoices: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Find pairs of possible duplicate vendor names by trigram Jaccard similarity."""
    pairs = similar_texts(invoices.select("vendor"), threshold)
    return pairs.toDF("vendor_a", "vendor_b", "jaccard")


def fuzzy_vendor_notes(invoices: DataFrame, scoped_notes: DataFrame) -> DataFrame:
    """Match vendor tokens to loose-scope notes by whole word, allowing close misspellings."""
    words = array_distinct(all_matches(lower("text"), r"\p{L}+"))
    occurrences = stage(
        filter_by_scope(scoped_notes, LOOSE_SCOPE).select(
            col("seq").alias("note_seq"), explode(words).alias("word")
        )
    )
    fuzzy_matches = similar_words(
        stage(vendor_tokens(invoices).distinct()), occurrences
    )
    return (
        tiled_join(occurrences, fuzzy_matches, ["word"])
        .groupBy("token", "note_seq")
        .agg(F.max("similarity").alias("similarity"))
    )
