"""Unicode-aware regex matching and string templating, evaluated in the JVM."""

from __future__ import annotations

import re
from collections.abc import Mapping
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import concat, get, lit, regexp_extract_all, rlike

# Java lookbehind steps by whole code points only if the pattern itself contains one above U+FFFF,
# so the character class lists one explicitly even though \p{L} already covers it.
_WORD_CHARACTER = "[\\p{L}\\p{N}_\U00010000]"

# Regex escapes whose semantics differ between Java and Python.
_JVM_REGEX_REPLACEMENTS = {
    r"\b": "(?:(?<={w})(?!{w})|(?<!{w})(?={w}))".format(w=_WORD_CHARACTER),
    r"\s": r"[\s\x1c-\x1f]",
    r"\S": r"[^\s\x1c-\x1f]",
}


def to_jvm_regex(pattern: str) -> str:
    """Translate a Python `re` pattern into an equivalent Java regex for Spark.

    Digits, whitespace, word boundaries and case matching follow Unicode rules, and the dot
    matches everything except a line feed.
    """

    def translate_escape(match: re.Match) -> str:
        next_letter = match[1]
        # A lookahead for the next letter skips the word boundary check at nearly every position.
        lookahead = f"(?={next_letter})" if match[0] == r"\b" and next_letter else ""
        return lookahead + _JVM_REGEX_REPLACEMENTS.get(match[0], match[0])

    return "(?Ud)" + re.sub(r"\\.(?=([A-Za-z](?![?*{]))?)", translate_escape, pattern)


def matches(text: Column | str, pattern: str) -> Column:
    """Check whether the pattern matches anywhere in the text; null for null input."""
    return rlike(text, lit(to_jvm_regex(pattern)))


def first_match(text: Column | str, pattern: str, group: int = 0) -> Column:
    """Extract a capture group verbatim from the first match, or null if there is no match."""
    # Avoid regexp_substr, which evaluates the regex twice when used inside a condition.
    return get(all_matches(text, pattern, group), 0)


def all_matches(text: Column | str, pattern: str, group: int = 0) -> Column:
    """Extract a capture group from every match, from left to right."""
    return regexp_extract_all(text, lit(to_jvm_regex(pattern)), group)


def fill_template(template: str, values: Mapping[str, Column]) -> Column:
    """Substitute columns for `{name}` placeholders. A null value makes the result null."""
    parts = []
    for literal_text, field_name, _, _ in Formatter().parse(template):
        if literal_text:
            parts.append(lit(literal_text))
        if field_name:
            parts.append(values[field_name])
    return concat(*parts)
