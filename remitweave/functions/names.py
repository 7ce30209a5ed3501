"""Vendor token extraction and fuzzy matching for company names."""

from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lower, when

from remitweave.functions.text import first_match

# Once the second name reaches this length, difflib's autojunk heuristic excludes its most frequent
# characters from the search for matching blocks. Delegate those cases to difflib.
_LONG_NAME_LENGTH = 200
_PAIR_CACHE_SIZE = 100_000


def vendor_token(name: Column | str) -> Column:
    """Return the lowercased first word, which notes use to refer to a vendor; null if blank."""
    return lower(first_match(name, r"^\s*(\S+)", group=1))


def gestalt_ratio(left: str, right: str) -> float:
    """Compute the gestalt pattern matching similarity (Ratcliff and Metzener, 1988).

    This is the fraction of characters in matching blocks, taking the longest block first.
    """
    if left == right:
        return 1.0
    if len(right) >= _LONG_NAME_LENGTH:
        return SequenceMatcher(a=left, b=right).ratio()
    matched_chars, stack = 0, [(left, right)]
    while stack:
        a, b = stack.pop()
        start = size = 0
        for i in range(len(a) if b else 0):
            while i + size < len(a) and a[i : i + size + 1] in b:
                start, size = i, size + 1
        if size:
            matched_chars += size
            before, _, after = b.partition(a[start : start + size])
            stack += [(a[:start], before), (a[start + size :], after)]
    return 2.0 * matched_chars / (len(left) + len(right))


def _score_batches(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    @lru_cache(_PAIR_CACHE_SIZE)
    def score_pair(left: str, right: str) -> float:
        return gestalt_ratio(left.lower(), right.lower())

    for batch in batches:
        pairs = zip(*(names.to_numpy(zero_copy_only=False) for names in batch))
        yield pa.array(
            [None if a is None else score_pair(a, b) for a, b in pairs], pa.float64()
        )


def name_similarity(vendor: Column, payer: Column) -> Column:
    """Compute case-insensitive name similarity from 0 to 1; null if either name is null.

    A typo scores about 0.95 and an unrelated name about 0.2. Spark has no built-in for this metric,
    so it runs as an Arrow UDF. Only names that differ are passed to the UDF, and each task caches
    the scores of repeated pairs, which avoids a shuffle on the heavily skewed name pair.
    """
    names_differ = vendor != payer
    similarity_udf = arrow_udf(_score_batches, "double")
    return when(~names_differ, 1.0).otherwise(
        similarity_udf(when(names_differ, vendor), when(names_differ, payer))
    )
