"""Extract invoice ids and purchase order (PO) numbers from free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat,
    length,
    lit,
    regexp_replace,
    sort_array,
    transform,
    when,
)

from remitweave.functions.logic import holds
from remitweave.functions.text import all_matches, first_match, to_jvm_regex, matches

INVOICE_ID_PREFIX = "INV-"

# Identifier patterns. {n} is a placeholder for the digit count.
PREFIXED_ID_PATTERN = r"(?i)\bINV-?(\d{n})\b"
SPELLED_OUT_ID_PATTERN = r"(?i)\binvoice\s+(\d{n})\b"
INVOICE_ID_PATTERN = r"(?i)\b(?:INV-?|invoice\s+)(\d{n})\b"
PO_NUMBER_PATTERN = r"PO-\d{n}"

# Permissive patterns used by the exploratory jobs.
SUFFIXED_ID_PATTERN = r"(?i)\bINV-?(\d{n})(?!\d)"
INVOICE_WORD_PATTERN = r"(?i)\binvoice\b"
ISOLATED_DIGITS_PATTERN = r"(?<!\d)(\d{n})(?!\d)"

# Formats compared when profiling payment references.
CANDIDATE_FORMATS = {
    "dashed_id": r"INV-\d{n}",
    "bare_number": r"\b\d{n}\b",
    "po_number": PO_NUMBER_PATTERN,
    "invoice_word": INVOICE_WORD_PATTERN,
    "compact_id": r"(?i)\bINV\d{n}\b",
}


def extract_first_identifier(
    text: Column | str, pattern: str, num_digits: int, group: int = 0
) -> Column:
    """Return the first match of an identifier pattern from this module, or null."""
    return first_match(text, _with_digit_count(pattern, num_digits), group)


def quoted_invoice_id(text: Column | str, num_digits: int) -> Column:
    """Extract the first id like INV-1001 or inv1001, falling back to the 'invoice 1001' format."""
    return coalesce(
        _extract_invoice_id(text, PREFIXED_ID_PATTERN, num_digits),
        _extract_invoice_id(text, SPELLED_OUT_ID_PATTERN, num_digits),
    )


def quoted_po(text: Column | str, num_digits: int) -> Column:
    """Extract the first PO number. Matching is case-sensitive and ignores word boundaries."""
    return extract_first_identifier(text, PO_NUMBER_PATTERN, num_digits)


def extract_invoice_ids(text: Column | str, num_digits: int) -> Column:
    """Extract all distinct invoice ids, in order of first occurrence."""
    numbers = array_distinct(
        all_matches(text, _with_digit_count(INVOICE_ID_PATTERN, num_digits), group=1)
    )
    return transform(numbers, lambda number: concat(lit(INVOICE_ID_PREFIX), number))


def invoice_id_lengths(text: Column | str) -> Column:
    """Return the distinct digit counts of all candidate invoice ids, in ascending order."""
    numbers = all_matches(text, INVOICE_ID_PATTERN.replace("{n}", "+"), group=1)
    return sort_array(array_distinct(transform(numbers, lambda number: length(number))))


def strip_invoice_id_prefixes(text: Column | str, num_digits: int) -> Column:
    """Replace each invoice id in the text with its digits, regardless of prefix format."""
    return regexp_replace(
        text, to_jvm_regex(_with_digit_count(INVOICE_ID_PATTERN, num_digits)), "$1"
    )


def extract_suffixed_invoice_id(text: Column | str, num_digits: int) -> Column:
    """Extract the first id like INV-1001, allowing trailing letters as in INV-1001A."""
    return _extract_invoice_id(text, SUFFIXED_ID_PATTERN, num_digits)


def has_invoice_word(text: Column | str) -> Column:
    """Check whether the text contains 'invoice' as a whole word."""
    return holds(matches(text, INVOICE_WORD_PATTERN))


def has_isolated_digits(text: Column | str, num_digits: int) -> Column:
    """Check whether the text contains a run of exactly `num_digits` digits."""
    return holds(matches(text, _with_digit_count(ISOLATED_DIGITS_PATTERN, num_digits)))


def extract_loose_invoice_id(text: Column | str, num_digits: int) -> Column:
    """Extract an invoice id using the permissive patterns.

    If the text contains the word 'invoice', prefer the first number with `num_digits` digits.
    """
    bare_number_id = when(
        has_invoice_word(text),
        _extract_invoice_id(text, ISOLATED_DIGITS_PATTERN, num_digits),
    )
    return coalesce(bare_number_id, extract_suffixed_invoice_id(text, num_digits))


def _extract_invoice_id(text: Column | str, pattern: str, num_digits: int) -> Column:
    return concat(
        lit(INVOICE_ID_PREFIX),
        extract_first_identifier(text, pattern, num_digits, group=1),
    )


def _with_digit_count(pattern: str, num_digits: int) -> str:
    return pattern.replace("{n}", f"{{{num_digits}}}")
