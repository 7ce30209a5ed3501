"""Mine recurring sentence templates (phrasings) from notes that match no keyword rule.

Notes often repeat the same sentence with a different id, number or company name. As in
log-template mining (Vaarandi, 2003), variable tokens are replaced with wildcards, and sentences
with the same template form a topic. The method is deterministic and uses only counts and joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_if,
    lower,
    min_by,
    posexplode,
    regexp_replace,
    sort_array,
    split,
    struct,
    when,
)

from remitweave.functions.identifiers import strip_invoice_id_prefixes
from remitweave.functions.keywords import keyword_status
from remitweave.functions.text import all_matches, to_jvm_regex, matches
from remitweave.rules import Rules
from remitweave.scaling.joins import (
    lookup,
    repartition_for_compute,
    stage_with_hot_keys,
)
from remitweave.scaling.ordered import number_rows
from remitweave.scaling.scratch import stage

WILDCARD = "*"
NO_TOPIC = "(no recurring phrasing)"

_SENTENCE_BREAK = r"[\r\n]+|(?<=[.!?\p{So}])\s+(?=\p{Lu})"
_WORD = r"[\p{L}\p{N}]++(?:['-][\p{L}\p{N}]++)*+"


def assign_topics(notes: DataFrame, rules: Rules, min_notes: int = 3) -> DataFrame:
    """Label each note with the `phrasing` of its first recurring sentence, or `NO_TOPIC`.

    Notes that match a keyword rule or contain no words are excluded.
    """
    is_unclassified = keyword_status("text", rules.vocabulary).isNull()
    has_words = matches("text", _WORD)
    unclassified = stage(
        repartition_for_compute(
            notes.select("seq", "text").filter(is_unclassified & has_words)
        )
    )
    normalized = unclassified.withColumn(
        "text", strip_invoice_id_prefixes("text", rules.id_digits)
    )
    sentences, hot_keys = stage_with_hot_keys(
        _extract_phrasings(normalized, min_notes), "phrasing"
    )
    recurring = sentences.groupBy("phrasing").count().filter(col("count") >= min_notes)
    first_phrasings = (
        lookup(
            sentences,
            recurring,
            "phrasing",
            spread_by="seq",
            hot_keys=hot_keys,
            how="left_semi",
        )
        .groupBy("seq")
        .agg(min_by("phrasing", "sentence_no").alias("phrasing"))
    )
    return unclassified.join(first_phrasings, "seq", "left").fillna(
        {"phrasing": NO_TOPIC}
    )


def summarize_topics(assignments: DataFrame) -> DataFrame:
    """Return one row per phrasing, ranked by frequency, with its share and earliest note."""
    topics = stage(
        assignments.groupBy("phrasing").agg(
            count("*").alias("note_count"),
            F.min("seq").alias("example_seq"),
            min_by("text", "seq").alias("example_text"),
        )
    )
    share = col("note_count") / topics.select(F.sum("note_count")).scalar()
    return number_rows(
        topics, "topic_no", order=[-col("note_count"), "phrasing"]
    ).select(
        "topic_no",
        "phrasing",
        "note_count",
        share.alias("share"),
        "example_seq",
        "example_text",
    )


def _extract_phrasings(notes: DataFrame, min_frequency: int) -> DataFrame:
    """Return each note's distinct phrasings with the `sentence_no` of their first occurrence."""
    sentence_array = split("text", to_jvm_regex(_SENTENCE_BREAK))
    sentences = notes.select(
        "seq", posexplode(sentence_array).alias("sentence_no", "text")
    )
    words = sentences.select(
        "seq",
        "sentence_no",
        posexplode(all_matches("text", _WORD)).alias("place", "written"),
    ).withColumn("word", when(~matches("written", r"\d"), lower("written")))
    words, hot_keys = stage_with_hot_keys(words, "word")
    tagged_words = lookup(
        words,
        _build_vocabulary(words, min_frequency),
        "word",
        spread_by="seq",
        hot_keys=hot_keys,
    )
    template_token = (
        when(col("is_wording"), col("word")).otherwise(WILDCARD).alias("shown")
    )
    template = array_join(
        sort_array(collect_list(struct("place", template_token)))["shown"], " "
    )
    return (
        tagged_words.groupBy("seq", "sentence_no")
        .agg(regexp_replace(template, r"\*(?: \*)++", WILDCARD).alias("phrasing"))
        .filter(col("phrasing") != WILDCARD)
        .groupBy("seq", "phrasing")
        .agg(F.min("sentence_no").alias("sentence_no"))
    )


def _build_vocabulary(words: DataFrame, min_frequency: int) -> DataFrame:
    """Flag words that are neither rare nor proper nouns (mostly capitalized mid-sentence)."""
    starts_lowercase = matches("written", r"^\p{Ll}")
    is_proper_noun = ~starts_lowercase & (col("place") > 0)
    is_template_word = (count("*") >= min_frequency) & (
        count_if(starts_lowercase) >= count_if(is_proper_noun)
    )
    return (
        words.dropna(subset="word")
        .groupBy("word")
        .agg(is_template_word.alias("is_wording"))
    )
