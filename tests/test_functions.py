"""Test column expressions for parity with the equivalent Python built-ins."""

import math
import random
import re
from difflib import SequenceMatcher

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from remitweave import KeywordRule, Rules
from remitweave.functions import identifiers
from remitweave.functions.keywords import keyword_status_or_unmatched
from remitweave.functions.names import gestalt_ratio, name_similarity, vendor_token
from remitweave.functions.numbers import printed_amount, round_to_hundredths
from remitweave.rules import (
    ACTIONS,
    EXPLORATORY_VOCABULARY,
    PRODUCTION_VOCABULARY,
    STATUSES,
    split_alternatives,
)
from tests.support import money

SEPARATORS = [*" _-x\n\r\u00a0\u2028\u0085\x1f\u200d\u0301²‿é𠮷👍", "", ""]


def evaluate(spark, values, data_type, expression):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expression(col("value"))).collect()]


def generate_garbled_texts(tokens, count=3000):
    """Generate reproducible synthetic strings from random tokens and separators."""
    rng = random.Random(5)
    return [
        "".join(
            rng.choice(SEPARATORS) + rng.choice(tokens)
            for _ in range(rng.randint(0, 4))
        )
        for _ in range(count)
    ]


@pytest.mark.parametrize(
    "pattern",
    [
        identifiers.PREFIXED_ID_PATTERN,
        identifiers.SPELLED_OUT_ID_PATTERN,
        identifiers.INVOICE_ID_PATTERN,
        identifiers.SUFFIXED_ID_PATTERN,
        identifiers.ISOLATED_DIGITS_PATTERN,
        *identifiers.CANDIDATE_FORMATS.values(),
    ],
)
def test_identifier_extraction_matches_python_regex(spark, pattern):
    texts = generate_garbled_texts(
        ["INV-1001", "inv2002", "İnvoice", "invoice", "3003", "４００４", "PO-50055"]
    )
    compiled = re.compile(pattern.replace("{n}", "{4}"))
    expected = [
        result[0] if (result := compiled.search(text)) else None for text in texts
    ]
    assert any(expected)
    result = evaluate(
        spark,
        texts,
        "string",
        lambda v: identifiers.extract_first_identifier(v, pattern, 4),
    )
    assert result == expected


def test_prefixed_id_takes_precedence_over_earlier_spelled_out_id(spark):
    texts = ["invoice 9999 inv2001", "Invoice  0042", "INV-20011", "INV 2001", None]
    actual = evaluate(
        spark, texts, "string", lambda v: identifiers.quoted_invoice_id(v, 4)
    )
    assert actual == ["INV-2001", "INV-0042", None, None, None]


CUSTOM_KEYWORD_RULES = (
    KeywordRule("Suspicious", r"(?:tw|thr)ice|a[|]b"),
    KeywordRule("Matched", r"\bPAID\s|é\S|^any"),
)


@pytest.mark.parametrize(
    "vocabulary",
    [PRODUCTION_VOCABULARY, EXPLORATORY_VOCABULARY, CUSTOM_KEYWORD_RULES, ()],
)
def test_keyword_status_matches_python_regex(spark, vocabulary):
    words = "TWİCE verıfy miſmatch conﬁrmed twi\u0307ce EUR eur Invoice paid any applied discount"
    texts = generate_garbled_texts(
        [*words.split(), "a|b", "same", "payment", "Partial"]
    )
    expected = [
        next(
            (s for s, pattern in vocabulary if re.search(f"(?i){pattern}", text)),
            "Unmatched",
        )
        for text in texts
    ]
    assert (
        evaluate(
            spark, texts, "string", lambda v: keyword_status_or_unmatched(v, vocabulary)
        )
        == expected
    )


def test_long_repetitive_note_is_fully_scanned_in_linear_time(spark):
    long_prefix = "invoice " * 500_000
    texts = [f"{long_prefix}\npaid", f"{long_prefix}paid"]
    statuses = evaluate(
        spark,
        texts,
        "string",
        lambda v: keyword_status_or_unmatched(v, PRODUCTION_VOCABULARY),
    )
    assert statuses == ["Unmatched", "Matched"]


def test_vendor_token_is_lowercased_first_word(spark):
    names = generate_garbled_texts(
        ["Quill", "ΟΔΟΣ", "İzmir", "Straße", "A+B"], count=500
    )
    expected = [name.split()[0].lower() if name.split() else None for name in names]
    assert evaluate(spark, [*names, None], "string", vendor_token) == [*expected, None]


def test_rounding_uses_exact_binary_value(spark):
    rng = random.Random(3)
    ties = [step / 200 for step in range(-400, 401)]
    values = [
        *ties,
        *(math.nextafter(tie, direction) for tie in ties for direction in (-9, 9)),
        *((a / 100 + b / 100) / 2 for a in range(101) for b in range(a)),
        *(rng.uniform(-1, 1) * 10 ** rng.uniform(0, 18) for _ in range(5000)),
    ]
    assert evaluate(spark, values, "double", round_to_hundredths) == [
        round(v, 2) for v in values
    ]


def test_amounts_are_formatted_without_exponent_or_extra_trailing_zero(spark):
    amounts = map(money, ["1490", "12.5", "-12.55", "0", "10000000", None])
    formatted = evaluate(spark, amounts, "decimal(18,2)", printed_amount)
    assert formatted == ["1490.0", "12.5", "-12.55", "0.0", "10000000.0", "nan"]


@settings(max_examples=2000, deadline=None, database=None)
@given(
    st.text("abc 𠮷", max_size=30),
    st.text("abc 𠮷", max_size=30),
    st.sampled_from([1, 1, 7, 9]),
)
def test_gestalt_ratio_matches_difflib(first, second, repeats):
    second *= repeats
    assert gestalt_ratio(first, second) == SequenceMatcher(a=first, b=second).ratio()


def test_name_similarity_distinguishes_typos_from_unrelated_names(spark):
    payers = ["Quill Paper", "QUILL PAPER", "Quil Paper", "Ombra Foods", "", None]
    exact, uppercase, typo, unrelated, empty, missing = evaluate(
        spark,
        payers,
        "string",
        lambda payer: name_similarity(lit("Quill Paper"), payer),
    )
    assert (exact, uppercase, empty, missing) == (1.0, 1.0, 0.0, None)
    assert typo > 0.9 and unrelated < 0.5


def test_every_status_has_an_action():
    assert set(ACTIONS) == set(STATUSES)


def test_split_alternatives_preserves_groups_character_classes_and_escapes():
    assert split_alternatives(r"a|(b|c)d|[|(]|e\|f") == ["a", "(b|c)d", "[|(]", r"e\|f"]


@pytest.mark.parametrize(
    "changes", [{"id_digits": 0}, {"vocabulary": (KeywordRule("Unmatched", "lost"),)}]
)
def test_invalid_rules_raise_value_error(changes):
    with pytest.raises(ValueError):
        Rules(**changes)
