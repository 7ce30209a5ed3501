"""Detect benchmark questions in documents, even when numbers, names or units were changed.

"Mia walks 3 miles" and "Omar walks 12 km" both become the template "<name> walks <number> <unit>".
Sliding windows over the templates are hashed and joined. Each match is then verified for slot
consistency: if the question names Mia twice, the document must use the same name in both places.
A slot may span several words, such as "Mary Ann" or "twenty-five".

Names are detected by capitalization, so every text is also tokenized without name detection to
catch questions whose case was changed. The `reading` column identifies the tokenization.

A window made up mostly of placeholders is fuzzy (`vague`): with different values it matches any
list or table. It only counts when it extends a passage already anchored by other windows.

Text shared by many different questions, such as an instruction, is a common phrase (`stock`). It
is not evidence for any one question and does not generate candidate pairs. Text shared by only a
few questions is not evidence either if it is as short as an instruction. Longer shared text is
treated as a reading passage.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_max,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    expr,
    flatten,
    isnotnull,
    least,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_type

from remitweave.llm.frames import (
    broadcast_if_small,
    doc_key_columns,
    join_on_doc_key,
    compute_text_metrics,
    sanitize_text,
)
from remitweave.llm.templates import NUMBER, WORD, Templates
from remitweave.llm.words import as_list, chunk_batches
from remitweave.scaling.joins import semi_join, lookup
from remitweave.scaling.scratch import stage

_WINDOW_BYTES = 256
_WINDOW_SCHEMA = (
    "id long, text_key long, key long, words long, start long, places array<long>, "
    "kinds array<tinyint>, values array<long>, reading tinyint, term long, vague boolean"
)
_ASSESSMENT_TYPE = pa.struct(
    {
        "contaminated": pa.bool_(),
        "coverage": pa.float64(),
        "slot_consistency": pa.float64(),
        "changed_slots": pa.int64(),
        "first_word": pa.int64(),
    }
)
_BLOOM_BITS_PER_KEY = 64
_MAX_BLOOM_BITS = 1 << 28


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a question in a document. Case and punctuation are ignored.

    Attributes:
        window: window size in words. A shorter question forms a single window.
        shortest_item: questions with fewer words require a full, exact match. That can happen by
            chance, so they are reported separately and only contaminate if `short_items_count`.
        passage: this many consecutive unchanged words, or the whole question, count as a match.
        coverage: otherwise, matching windows must cover `passage` words and this fraction of the
            question, and also meet `consistency`.
        consistency: minimum fraction of repeated slots that must reuse their earlier value.
        stock_count: a window found in more templates than this is a common phrase. A match must
            cover `passage` of the question's remaining words, or the `coverage` fraction of them.
            If no words remain, it must cover the whole question.
        longest_instruction: up to this many words shared with any other template also count as a
            common phrase, provided the question has at least `shortest_item` words left.
    """

    window: int = 8
    shortest_item: int = 5
    passage: int = 13
    coverage: float = 0.6
    consistency: float = 0.75
    stock_count: int = 16
    longest_instruction: int = 50
    short_items_count: bool = False

    @property
    def drift(self) -> int:
        """Maximum number of words inserted or deleted between two windows of one occurrence."""
        return self.window // 2


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per candidate pair of document and benchmark item (`item_id`, `text`).

    Each row has `doc_id`, `text_key` and `item_id`, and describes the best occurrence: whether it
    makes the document `contaminated`, its `coverage` of the item, its `slot_consistency`, the
    number of `changed_slots` and its `first_word` in the document. Rows with the same id and text
    are deduplicated. `is_short` flags items that are too short for template matching.

    Items with identical text are reported under their smallest id and counted in `copies`. Items
    with the same template form a `family`, whose size is `members`. Windows shared by many items
    only generate candidates for a family's first item, whose `copies` then counts the whole family.
    A Bloom filter of at most 32 MB prunes windows that appear in no item before the join.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", "text").distinct().groupBy("text")
    items = items.agg(F.min("item_id").alias("doc_id"), count("*").alias("copies"))
    item_windows = _texts(items).mapInArrow(
        partial(_item_windows, matching), _WINDOW_SCHEMA
    )
    item_windows = stage(item_windows.join(_assign_item_families(items), "text_key"))
    sizes = [
        size for (size,) in item_windows.select(F.size("kinds")).distinct().collect()
    ]
    bloom_filter = spark.sparkContext.broadcast(_build_bloom_filter(item_windows))

    def extract_doc_windows(df: DataFrame, vague: bool) -> DataFrame:
        extract_fn = partial(_doc_windows, sizes, bloom_filter, vague, matching)
        windows = _texts(df).mapInArrow(extract_fn, _WINDOW_SCHEMA)
        position_exprs = ["places[0] AS place", "term AS doc_term"]
        return windows.selectExpr(
            "id AS doc_id", "text_key", "key", *position_exprs, "values AS found"
        )

    @arrow_udf(from_arrow_type(_ASSESSMENT_TYPE))
    def assess_matches(
        matches: pa.Array, item_words: pa.Array, own_words: pa.Array
    ) -> pa.Array:
        pairs = zip(
            map(_unpack_matches, matches),
            map(_ItemSize, as_list(item_words), as_list(own_words)),
        )
        return pa.array(
            [
                _assess_best_occurrence(pair_matches, size, matching)
                for pair_matches, size in pairs
            ],
            _ASSESSMENT_TYPE,
        )

    column_renames = {"id": "item_id", "text_key": "item_key", "values": "asked"}
    flagged_windows = _flag_common_phrases(
        item_windows.withColumnsRenamed(column_renames), matching
    )
    anchor_windows = flagged_windows.where("NOT vague")
    fuzzy_windows = flagged_windows.where("vague")
    window_matches = _join_windows(
        extract_doc_windows(docs, vague=False), anchor_windows
    )
    if not fuzzy_windows.isEmpty():
        window_matches = stage(window_matches)
        anchors = stage(_find_anchors(window_matches, fuzzy_windows))
        anchored_docs = join_on_doc_key(
            docs, anchors.select("doc_id", "text_key"), "left_semi"
        )
        fuzzy_matches = _join_fuzzy_windows(
            extract_doc_windows(anchored_docs, vague=True),
            fuzzy_windows,
            anchors,
            matching,
        )
        window_matches = window_matches.union(
            fuzzy_matches.select(window_matches.columns)
        )

    match_struct = expr(
        "struct(place - places[0] AS shift, places, kinds, asked, found, "
        "stock, start, reading, doc_term - term AS term_shift, vague)"
    )
    can_contaminate = ~col("is_short") | lit(matching.short_items_count)
    pair_columns = ("doc_id", "text_key", "item_id", "family", "members")
    return (
        window_matches.groupBy(*pair_columns, "item_key", "words", "own_words")
        .agg(
            collect_set(match_struct).alias("matches"), F.max("copies").alias("copies")
        )
        .withColumn("best", assess_matches("matches", "words", "own_words"))
        .withColumn("is_short", col("words") < matching.shortest_item)
        .select(*pair_columns, "copies", "is_short", "best.*")
        .withColumn("contaminated", col("contaminated") & can_contaminate)
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag and the matched item count for each row of `docs`.

    `item_id`, `coverage` and `changed_slots` describe the item with the highest coverage, with ties
    broken by smallest id, and are null for clean documents. `n_short_items` counts the short items
    that appear verbatim. Null or empty texts are clean, as is every document if the benchmark is
    empty. Items with no words never match. Other input columns are dropped.
    """
    matches = stage(find_benchmark_matches(docs, benchmark, matching))
    ranking_struct = struct(-col("coverage"), "item_id", "coverage", "changed_slots")
    doc_summary = (
        matches.where("contaminated OR is_short")
        .groupBy("doc_id", "text_key", "family", "members")
        .agg(
            expr("least(sum(if(contaminated, copies, 0)), members) AS n"),
            expr("sum(if(is_short, copies, 0)) AS n_short"),
            F.min(when(col("contaminated"), ranking_struct)).alias("best"),
        )
        .groupBy("doc_id", "text_key")
        .agg(
            F.sum("n").alias("n"),
            F.sum("n_short").alias("n_short"),
            F.min("best").alias("best"),
        )
    )
    keys = docs.select(doc_key_columns(docs))
    return join_on_doc_key(
        keys, stage(doc_summary), "left", [keys["doc_id"], keys["text_key"]]
    ).select(
        keys["doc_id"],
        isnotnull("best").alias("contaminated"),
        zeroifnull("n").alias("n_items"),
        "best.item_id",
        "best.coverage",
        "best.changed_slots",
        zeroifnull("n_short").alias("n_short_items"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the documents that `contamination_report` considers clean, with the input schema."""
    matches = stage(find_benchmark_matches(docs, benchmark, matching)).where(
        "contaminated"
    )
    return join_on_doc_key(docs, matches.select("doc_id", "text_key"), "left_anti")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(*doc_key_columns(docs), sanitize_text()).toDF(
        "id", "text_key", "text"
    )


def _assign_item_families(items: DataFrame) -> DataFrame:
    """Return each item's `text_key`, `copies`, `family`, `members` count and `first` flag."""

    def compute_families(texts: pa.Array) -> dict[str, list[int]]:
        return {"family": Templates.readings(texts)[0].families()}

    family = compute_text_metrics(compute_families, "family long")["family"].alias(
        "family"
    )
    items = stage(items.select(*doc_key_columns(items), "copies", family))
    first_key = F.min(struct("doc_id", "text_key"))["text_key"]
    family_stats = items.groupBy("family").agg(
        F.sum("copies").alias("members"), first_key.alias("first")
    )
    return lookup(items, family_stats, "family").selectExpr(
        "text_key", "copies", "family", "members", "text_key = first AS first"
    )


def _flag_common_phrases(item_windows: DataFrame, matching: MatchConfig) -> DataFrame:
    """Add the `leads`, `stock` and `own_words` columns to the item windows.

    `leads` flags windows used for candidate generation, `stock` lists the window's word positions
    inside common phrases, and `own_words` counts the item's words outside them. For the first item
    of a family, `leads` is set on every window that is not a common phrase, and on the rarest one.
    """
    frequency_aggs = [
        count_distinct(name).alias(f"{name}_count") for name in ("item_key", "family")
    ]
    is_hot_key = zeroifnull("item_key_count") > matching.stock_count
    is_common_phrase, is_shared = (
        zeroifnull("family_count") > n for n in (matching.stock_count, 1)
    )
    frequent_keys = item_windows.where("NOT vague").groupBy("key").agg(*frequency_aggs)
    frequent_keys = stage(frequent_keys.where(is_hot_key | is_shared))
    if frequent_keys.isEmpty():
        empty_array_expr = "CAST(array() AS array<long>) AS stock"
        return item_windows.selectExpr(
            "*", "true AS leads", empty_array_expr, "words AS own_words"
        )

    annotated_windows = lookup(item_windows, frequent_keys, "key")
    word_positions = sequence("start", array_max("places"))
    common_positions, shared_positions = (
        array_distinct(flatten(collect_list(when(condition, word_positions))))
        for condition in (is_common_phrase, is_shared)
    )
    max_shared_words = least(
        lit(matching.longest_instruction), F.max("words") - matching.shortest_item
    )
    excluded_positions = when(
        F.size(shared_positions) <= max_shared_words, shared_positions
    ).otherwise(common_positions)
    rarity_rank = struct("vague", zeroifnull("family_count"), "reading", "key")
    item_stats = annotated_windows.groupBy("item_key").agg(
        excluded_positions.alias("stock_words"),
        F.min(rarity_rank)["key"].alias("rarest"),
    )
    represents_family = (
        is_hot_key & col("first") & (~is_common_phrase | (col("key") == col("rarest")))
    )
    new_columns = {
        "leads": ~is_hot_key | represents_family,
        "stock": array_intersect(word_positions, "stock_words"),
        "own_words": col("words") - F.size("stock_words"),
    }
    copies = when(represents_family, col("members")).otherwise(col("copies"))
    annotated_windows = annotated_windows.join(item_stats, "item_key").withColumns(
        {**new_columns, "copies": copies}
    )
    return stage(annotated_windows.select(*item_windows.columns, *new_columns))


def _join_windows(doc_windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return all matching windows for each document-item pair that shares a `leads` window."""
    seed_windows = item_windows.where("leads")
    deferred_windows = item_windows.where("NOT leads")
    if deferred_windows.isEmpty():
        return doc_windows.join(broadcast_if_small(item_windows, _WINDOW_BYTES), "key")

    doc_windows = stage(doc_windows)
    seed_matches = doc_windows.join(
        broadcast_if_small(seed_windows, _WINDOW_BYTES), "key"
    )
    candidates = seed_matches.select("doc_id", "text_key", "item_key").distinct()
    candidate_windows = candidates.join(
        broadcast_if_small(deferred_windows, _WINDOW_BYTES), "item_key"
    )
    join_key = struct("doc_id", "text_key", "key").alias("in_document")
    deferred_matches = candidate_windows.select("*", join_key).join(
        doc_windows.select("place", "doc_term", "found", join_key), "in_document"
    )
    return seed_matches.union(deferred_matches.select(seed_matches.columns))


def _find_anchors(window_matches: DataFrame, vague: DataFrame) -> DataFrame:
    """Return the term offsets of the non-fuzzy matches, for items that have fuzzy windows."""
    shifts = window_matches.selectExpr(
        "doc_id", "text_key", "item_key", "reading", "doc_term - term AS term_shift"
    )
    return semi_join(shifts, vague, "item_key").distinct()


def _join_fuzzy_windows(
    doc_windows: DataFrame, vague: DataFrame, anchors: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Match fuzzy windows that occur within `matching.drift` terms of an anchor's offset.

    The position is part of the join key, which avoids fan-out when a long table in a document
    matches each window of a list many times.
    """
    shift_range_expr = f"explode(sequence(term_shift - {matching.drift}, term_shift + {matching.drift}))"
    shifts = anchors.withColumn("term_shift", expr(shift_range_expr)).distinct()
    candidate_windows = shifts.join(
        broadcast_if_small(vague, _WINDOW_BYTES), ["item_key", "reading"]
    )
    candidate_windows = candidate_windows.withColumn(
        "doc_term", expr("term + term_shift")
    )
    join_key = struct("doc_id", "text_key", "key", "doc_term").alias("in_document")
    return candidate_windows.select("*", join_key).join(
        doc_windows.select("place", "found", join_key), "in_document"
    )


def _item_windows(
    matching: MatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches):
        for templates in Templates.readings(batch["text"]):
            window_sizes = np.minimum(templates.text_sizes(), matching.window)
            for size, vague in product(np.unique(window_sizes).tolist(), (False, True)):
                starts, keys = _extract_windows(templates, size, vague, matching)
                size_mask = window_sizes[starts] == size
                yield _build_window_batch(
                    batch, templates, starts[size_mask], keys[size_mask], size, vague
                )


def _doc_windows(
    sizes: Sequence[int],
    known: Broadcast,
    vague: bool,
    matching: MatchConfig,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches):
        for templates, size in product(Templates.readings(batch["text"]), sizes):
            starts, keys = _extract_windows(templates, size, vague, matching)
            for shift in (0, 32):
                bits = keys >> shift & 64 * len(known.value) - 1
                in_bloom_filter = known.value[bits >> 6] >> (bits & 63) & 1 == 1
                starts = starts[in_bloom_filter]
                keys = keys[in_bloom_filter]
            if size < matching.shortest_item:
                row_indices = templates.words.owners[templates.places[starts]]
                _, first_indices = np.unique(
                    np.stack([row_indices, keys]), axis=1, return_index=True
                )
                starts = starts[first_indices]
                keys = keys[first_indices]
            yield _build_window_batch(batch, templates, starts, keys, size, vague)


def _extract_windows(
    templates: Templates, size: int, vague: bool, matching: MatchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return window starts and hash keys. Windows below `shortest_item` use literal words only."""
    is_short = size < matching.shortest_item
    if is_short and (vague or templates.reading == 0):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return templates.windows(size, vague, literal=is_short)


def _build_window_batch(
    batch: pa.RecordBatch,
    templates: Templates,
    starts: np.ndarray,
    keys: np.ndarray,
    size: int,
    vague: bool,
) -> pa.RecordBatch:
    row_indices = templates.words.owners[templates.places[starts]]
    term_indices = (starts[:, None] + np.arange(size)).ravel()
    positions = templates.places[term_indices] - np.repeat(
        templates.words.bounds[row_indices], size
    )
    offsets = np.arange(len(starts) + 1, dtype=np.int32) * size
    return pa.record_batch(
        {
            "id": batch["id"].take(row_indices),
            "text_key": batch["text_key"].take(row_indices),
            "key": keys,
            "words": templates.words.counts[row_indices],
            "start": np.append(0, templates.places + 1)[starts]
            - templates.words.bounds[row_indices],
            "places": pa.ListArray.from_arrays(offsets, positions),
            "kinds": pa.ListArray.from_arrays(offsets, templates.kinds[term_indices]),
            "values": pa.ListArray.from_arrays(
                offsets, templates.values[term_indices].view(np.int64)
            ),
            "reading": np.full(len(starts), templates.reading, np.int8),
            "term": starts
            - np.searchsorted(templates.places, templates.words.bounds[row_indices]),
            "vague": np.full(len(starts), vague),
        }
    )


def _build_bloom_filter(windows: DataFrame) -> np.ndarray:
    """Build a Bloom filter as an array of 64-bit words. Each half of a key sets one bit."""
    num_bits = min(
        1 << (_BLOOM_BITS_PER_KEY * (windows.count() + 1)).bit_length(), _MAX_BLOOM_BITS
    )
    key_halves = windows.selectExpr("explode(array(key, shiftright(key, 32))) AS half")
    bits = key_halves.selectExpr(f"half & {num_bits - 1} AS bit")
    nonzero_words = bits.groupBy(expr("bit >> 6")).agg(
        expr("bit_or(shiftleft(1L, int(bit & 63)))")
    )
    indices, values = nonzero_words.toDF("place", "value").toArrow().columns
    bitset = np.zeros(num_bits // 64, np.int64)
    bitset[indices.to_numpy()] = values.to_numpy()
    return bitset


class _ItemSize(NamedTuple):
    """An item's word count in total (`words`) and excluding common phrases (`own_words`)."""

    words: int
    own_words: int


class _WindowMatch(NamedTuple):
    """An item window with terms at `places`, matched in a document at an offset of `shift` words.

    `term_shift` is that offset counted in terms of the given `reading`, so multi-word values do not
    affect it. `start` is the position of the window's first word in the item, and `stock` lists the
    positions of its words that belong to common phrases.
    """

    shift: int
    places: list[int]
    kinds: list[int]
    asked: list[int]
    found: list[int]
    stock: list[int]
    start: int
    reading: int
    term_shift: int
    vague: bool

    def starts(self) -> set[tuple[str, int, int]]:
        """Return the keys that identify this window within the item and within the document."""
        first_position = self.places[0]
        return {
            ("item", self.reading, first_position),
            ("document", self.reading, first_position + self.shift),
        }


def _unpack_matches(matches: pa.ListScalar) -> list[_WindowMatch]:
    def to_nested_lists(list_array: pa.ListArray) -> list[list[int]]:
        values = as_list(list_array.flatten())
        offsets = list_array.offsets.to_numpy()
        return [
            values[start:end]
            for start, end in pairwise((offsets - offsets[0]).tolist())
        ]

    columns = matches.values.flatten()
    fields = (
        to_nested_lists(column) if pa.types.is_list(column.type) else as_list(column)
        for column in columns
    )
    return sorted(map(_WindowMatch, *fields))


def _assess_best_occurrence(
    matches: list[_WindowMatch], size: _ItemSize, matching: MatchConfig
) -> tuple:
    """Assess each occurrence of an item in a document and return the best assessment.

    Windows with similar offsets are grouped into one occurrence, which tolerates a few inserted or
    deleted words. Each occurrence is assessed with and without the fuzzy windows that extend it,
    so they can produce a match but never invalidate one.
    """
    occurrences, fuzzy_by_shift = [], defaultdict(list)
    for match in matches:
        if match.vague:
            fuzzy_by_shift[match.reading, match.term_shift].append(match)
        elif occurrences and match.shift - occurrences[-1][-1].shift <= matching.drift:
            occurrences[-1].append(match)
        else:
            occurrences.append([match])
    if fuzzy_by_shift:
        occurrences += [
            _extend_occurrence(occurrence, fuzzy_by_shift, matching.drift)
            for occurrence in occurrences
        ]
    assessments = (
        _assess_occurrence(occurrence, size, matching) for occurrence in occurrences
    )
    return max(assessments, key=lambda assessment: assessment[:3])


def _extend_occurrence(
    occurrence: list[_WindowMatch],
    vague: dict[tuple[int, int], list[_WindowMatch]],
    drift: int,
) -> list[_WindowMatch]:
    """Extend an occurrence with the fuzzy windows that align with it, nearest offset first.

    Each window is used at most once, so a short list cannot cover a long one. Matches with equal
    values but no literal word, such as the numbers 1 to 8, do not act as anchors.
    """
    alignments = Counter(
        (m.reading, m.term_shift) for m in occurrence if WORD in m.kinds
    ).most_common()
    extended = list(occurrence)
    used_starts = {start for m in occurrence for start in m.starts()}
    for delta, ((reading, shift), _) in product(
        sorted(range(-drift, drift + 1), key=abs), alignments
    ):
        for match in vague.get((reading, shift + delta), ()):
            if used_starts.isdisjoint(match.starts()):
                used_starts.update(match.starts())
                extended.append(match)
    return extended


def _assess_occurrence(
    matches: list[_WindowMatch], size: _ItemSize, matching: MatchConfig
) -> tuple:
    shift_counts = Counter(match.shift for match in matches)
    aligned, kinds, covered = {}, {}, set()
    # Later windows overwrite earlier ones: prefer the most frequent shift, then unchanged values.
    for match in sorted(
        matches, key=lambda m: (shift_counts[m.shift], m.asked == m.found)
    ):
        covered.update(range(match.start, match.places[-1] + 1))
        for pos, kind, item_value, doc_value in zip(
            match.places, match.kinds, match.asked, match.found
        ):
            aligned[pos], kinds[pos] = (item_value, doc_value), max(
                kind, kinds.get(pos, WORD)
            )

    run_lengths: dict[int, int] = {}
    for pos, (item_value, doc_value) in sorted(aligned.items()):
        if item_value == doc_value:
            run_lengths[pos] = run_lengths.get(pos - 1, 0) + 1
    min_words = min(matching.passage, size.words)
    coverage = len(covered) / size.words
    consistency = _slot_consistency(
        (kinds[pos], *aligned[pos]) for pos in sorted(aligned) if kinds[pos] != WORD
    )
    contaminated = max(run_lengths.values(), default=0) >= min_words or (
        len(covered) >= min_words
        and coverage >= matching.coverage
        and consistency >= matching.consistency
    )
    own_words_covered = len(covered.difference(*(match.stock for match in matches)))
    min_own_words = min(matching.passage, matching.coverage * size.own_words)
    contaminated &= (
        own_words_covered >= min_own_words if size.own_words else coverage == 1
    )
    first_word = min(match.shift + match.places[0] for match in matches)
    return (
        contaminated,
        coverage,
        consistency,
        len(aligned) - len(run_lengths),
        first_word,
    )


def _slot_consistency(slots: Iterable[tuple[int, int, int]]) -> float:
    """Return the fraction of repeated slot values that reuse their first replacement.

    Distinct names or units must also stay distinct. Distinct numbers may map to the same value.
    """
    item_to_doc, doc_to_item, checks = {}, {}, []
    for kind, item_value, doc_value in slots:
        if item_value in item_to_doc or doc_value in doc_to_item:
            checks.append(item_to_doc.get(item_value) == doc_value)
        item_to_doc.setdefault(item_value, doc_value)
        if kind != NUMBER:
            doc_to_item.setdefault(doc_value, item_value)
    return sum(checks) / len(checks) if checks else 1.0
