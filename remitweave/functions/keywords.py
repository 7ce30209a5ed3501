"""Case-insensitive matching of text against ordered keyword rules.

Most keywords are literals. A substring search on case-folded text is several times faster than
running the rule's regex, and gives the same result.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, replace, when

from remitweave.functions.logic import let
from remitweave.functions.text import matches
from remitweave.rules import UNMATCHED, Vocabulary, split_alternatives

# Characters that match an ASCII letter in a case-insensitive regex but are not mapped by `lower`.
_ASCII_LOOKALIKES = {"İ": "i", "ı": "i", "ſ": "s"}


def fold(text: Column | str) -> Column:
    """Case-fold the text. Store the result in its own column, as every keyword check reads it."""
    for char, ascii_char in _ASCII_LOOKALIKES.items():
        text = replace(text, lit(char), lit(ascii_char))
    return lower(text)


def with_casefolded(text: Column | str, fn: Callable[[Column], Column]) -> Column:
    """Apply `fn` to the case-folded text in a single expression, at the cost of losing codegen."""
    return let(fold(text), fn)


def has_keyword(folded_text: Column, pattern: str) -> Column:
    """Check whether case-folded text matches any pattern alternative; null for null input."""
    return reduce(
        operator.or_,
        (
            _matches_keyword(folded_text, keyword)
            for keyword in split_alternatives(pattern)
        ),
    )


def first_matching_rule_status(folded_text: Column, vocabulary: Vocabulary) -> Column:
    """Return the status of the first rule that matches the case-folded text, or null."""
    rule_statuses = [
        when(has_keyword(folded_text, rule.pattern), rule.status) for rule in vocabulary
    ]
    return coalesce(*rule_statuses, lit(None).cast("string"))


def keyword_status(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Case-fold raw text and apply `first_matching_rule_status`."""
    return with_casefolded(
        text, lambda folded_text: first_matching_rule_status(folded_text, vocabulary)
    )


def keyword_status_or_unmatched(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Return `keyword_status`, defaulting to Unmatched when no rule matches."""
    return coalesce(keyword_status(text, vocabulary), lit(UNMATCHED))


def _matches_keyword(folded_text: Column, keyword: str) -> Column:
    words = re.split(r"\\b|\.\*", keyword)
    if not re.fullmatch(r"[A-Za-z0-9 ]+", "".join(words)):
        return matches(folded_text, f"(?i){keyword}")
    has_words = reduce(
        operator.and_, (folded_text.contains(word.lower()) for word in words if word)
    )
    if len(words) == 1:
        return has_words
    # Only each part's first occurrence in a line matters. Atomic groups avoid backtracking through
    # the others, which takes quadratic time.
    line_pattern = "".join(f"(?>.*?{part})" for part in keyword.split(".*"))
    return has_words & matches(folded_text, f"(?im)^{line_pattern}")
