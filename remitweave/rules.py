"""Business rules shared by all jobs: statuses, actions and keyword lists."""

from __future__ import annotations

import re
from dataclasses import dataclass
from typing import NamedTuple

MATCHED = "Matched"
PARTIAL_MATCH = "Partial Match"
NEEDS_REVIEW = "Needs Review"
SUSPICIOUS = "Suspicious"
UNMATCHED = "Unmatched"
STATUSES = (MATCHED, PARTIAL_MATCH, NEEDS_REVIEW, SUSPICIOUS, UNMATCHED)

# Suggested operator action for each case status.
ACTIONS = {
    MATCHED: "Auto-match",
    PARTIAL_MATCH: "Keep invoice open",
    NEEDS_REVIEW: "Manual review required",
    SUSPICIOUS: "Manual review required",
    UNMATCHED: "Investigate unmatched payment",
}


class KeywordRule(NamedTuple):
    """A status and the regex that triggers it, matched case-insensitively anywhere in the text."""

    status: str
    pattern: str


def split_alternatives(pattern: str) -> list[str]:
    """Split a regex into keywords on each unescaped `|` outside groups and character classes."""
    keywords, depth = [""], 0
    for token in re.findall(r"(?s)\\.|\[(?:\\.|[^]])*]|.", pattern):
        depth += (token == "(") - (token == ")")
        if token == "|" and depth == 0:
            keywords.append("")
        else:
            keywords[-1] += token
    return keywords


Vocabulary = tuple[KeywordRule, ...]

# Keyword rules that classify a case by its payment reference or note. The first match wins.
PRODUCTION_VOCABULARY: Vocabulary = (
    KeywordRule(SUSPICIOUS, r"twice|duplicate|same payment|accidentally"),
    KeywordRule(NEEDS_REVIEW, r"verify|manually review|\bEUR\b|mismatch"),
    KeywordRule(PARTIAL_MATCH, r"partial|remaining balance|installment"),
    KeywordRule(MATCHED, r"confirmed|discount|payment applied|invoice.*paid"),
)

# Broader keyword rules used by the exploratory jobs.
EXPLORATORY_VOCABULARY: Vocabulary = (
    KeywordRule(SUSPICIOUS, r"twice|duplicate|same payment|accidentally|doble|double"),
    KeywordRule(
        NEEDS_REVIEW,
        r"verify|manually review|review before|EUR.*payment|any.*EUR|mismatch",
    ),
    KeywordRule(
        PARTIAL_MATCH, r"partial|remaining balance|balance will be paid|installment"
    ),
    KeywordRule(MATCHED, r"confirmed|applied.*discount|payment applied|invoice.*paid"),
)

# Pattern that marks a note as a review policy, which explanations cite before any other reason.
REVIEW_POLICY = r"verify|manually review|review before|\bEUR\b"


@dataclass(frozen=True)
class Rules:
    """Reconciliation settings that vary by organisation.

    Attributes:
        id_digits: the number of digits in an invoice id or PO number.
        vocabulary: the keyword rules that classify cases, in priority order.
        exploratory_vocabulary: the keyword rules that the exploratory jobs use instead.
        review_policy: the pattern that marks a note as a review policy.
        unknown_payers: the placeholder names a bank uses when the payer is unknown.
        unmatched_confidence: the confidence of a case that lacks an invoice or a payment.
    """

    id_digits: int = 8
    vocabulary: Vocabulary = PRODUCTION_VOCABULARY
    exploratory_vocabulary: Vocabulary = EXPLORATORY_VOCABULARY
    review_policy: str = REVIEW_POLICY
    unknown_payers: tuple[str, ...] = ("Unknown Vendor",)
    unmatched_confidence: float = 0.2

    def __post_init__(self) -> None:
        for name in ("vocabulary", "exploratory_vocabulary", "unknown_payers"):
            if not isinstance(getattr(self, name), tuple):
                raise TypeError(f"{name} must be a tuple")
        if self.id_digits < 1:
            raise ValueError(f"id_digits must be at least 1, not {self.id_digits}")
        for rule in (*self.vocabulary, *self.exploratory_vocabulary):
            if rule.status not in STATUSES or rule.status == UNMATCHED:
                raise ValueError(
                    f"a keyword rule cannot give the status {rule.status!r}"
                )


DEFAULT_RULES = Rules()
