"""Validate rewritten explanations against the rewriter's inputs before they reach users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    regexp_extract_all,
    replace,
    rtrim,
    size,
    sort_array,
    transform,
    when,
)

PASSED = "passed"

_NUMBER_PATTERN = r"[0-9]++(?:,[0-9]{3}(?![0-9]))*+(?:\.[0-9]++)?"


def extract_numbers(text: Column) -> Column:
    """Extract all numbers from the text, including those inside IDs.

    Signs, thousands separators and trailing decimal zeros are stripped.
    """

    def normalize_number(number: Column) -> Column:
        trimmed = rtrim(rtrim(number, lit("0")), lit("."))
        return replace(when(number.contains("."), trimmed).otherwise(number), lit(","))

    return transform(
        regexp_extract_all(text, lit(_NUMBER_PATTERN), 0), normalize_number
    )


def validate_rewrites(rewrites: DataFrame) -> DataFrame:
    """Validate each row's `ai_explanation`. The input must include a `case_key`.

    `invented_figures` lists numbers found in none of the key, the rule-based explanation or the
    note. `dropped_figures` lists numbers from the rule-based explanation that the rewrite omits.
    The `verdict` is 'blank', 'invented' or 'passed'; omitted numbers do not fail validation.
    `checked_explanation` is the rewrite if it passed, otherwise the rule-based explanation.
    """
    number_cols = {
        "said": extract_numbers(col("ai_explanation")),
        "reasoned": extract_numbers(col("explanation")),
        "told": extract_numbers(concat_ws(" ", "case_key", "note_text")),
    }
    diff_cols = {
        "invented_figures": sort_array(
            array_except("said", concat("reasoned", "told"))
        ),
        "dropped_figures": sort_array(array_except("reasoned", "said")),
    }
    verdict = (
        when(~col("ai_explanation").rlike(r"\P{IsWhite_Space}"), "blank")
        .when(size("invented_figures") > 0, "invented")
        .otherwise(PASSED)
    )
    valid_rewrite = when(col("verdict") == PASSED, col("ai_explanation"))
    return (
        rewrites.withColumns(number_cols)
        .withColumns(diff_cols)
        .drop(*number_cols)
        .withColumn("verdict", verdict)
        .withColumn("checked_explanation", coalesce(valid_rewrite, "explanation"))
    )
