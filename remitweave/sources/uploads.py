"""Parsers for uploaded files: CSV with a header for invoices and payments, JSON arrays for notes.

Uploads are rows of (`file_id`, `kind`, `body`). Spark's built-in CSV reader is unsuitable because
column order can vary between files, and every record needs its position in the file and, if it
is rejected, a reason. The parsers below are column expressions that run in the JVM.

Each parser returns one row per record, or one row with `record_no` 0 for an unparseable file.
`reason` and the `raw` content are set if and only if a row is rejected. A rejected CSV record also
includes its file's `layout` as JSON, so that it can be reparsed.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    expr,
    forall,
    from_json,
    get,
    is_valid_utf8,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    make_valid_utf8,
    md5,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substring,
    to_json,
    transform,
    try_element_at,
    when,
)

from remitweave.functions.logic import holds, let, filter_without_pushdown
from remitweave.scaling.joins import repartition_for_compute
from remitweave.sources.feeds import TIMESTAMP_TYPE, MONEY_TYPE, NOTES, Feed

BAD_FILE = "bad_file"
BAD_DATE = "bad_date"

# Strings that spreadsheets and data tools use to represent a missing CSV value.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "-NaN",
    "nan",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Maps each data type to its validation regex and the rejection reason for invalid values.
_TYPE_VALIDATION_RULES = {
    TIMESTAMP_TYPE: (r"\A(?!0000)\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?\z", BAD_DATE),
    MONEY_TYPE: (r"\A-?\d{1,16}(\.\d{1,2})?\z", "bad_amount"),
}

# Only a leading quote starts a quoted field. Quantifiers never backtrack, so long input is safe.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_CSV_RECORD_PATTERN = rf"\G(?:\A\uFEFF)?+(?:\r?\n)*+(?!\z)({_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+)"

# Splitting a file is cheap. Above this size, its records are repartitioned to parallelize casting.
_LARGE_FILE_BYTES = 1 << 20

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}


def parse_uploads(
    uploads: DataFrame, feed: Feed, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Parse the uploads whose `kind` matches the feed name.

    Dates are expected as 2024-01-31 or 2024-01-31 10:00:00. Other values fall back to the first
    matching Spark datetime pattern in `date_formats`.
    """
    files = uploads.filter(col("kind") == feed.name)
    if feed is NOTES:
        return parse_note_files(files, in_lines=lit(False))
    is_large = octet_length("body") > _LARGE_FILE_BYTES
    small_file_records = _split_csv_files(files.filter(~is_large), feed)
    large_file_records = repartition_for_compute(
        _split_csv_files(files.filter(is_large), feed), "file_id", "record_no"
    )
    return type_csv_records(
        small_file_records.union(large_file_records), feed, date_formats
    )


def parse_csv_files(
    files: DataFrame, feed: Feed, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Parse moderately sized CSV files (`file_id`, `body`) in one pass, without a shuffle."""
    return type_csv_records(_split_csv_files(files, feed), feed, date_formats)


def parse_note_files(files: DataFrame, in_lines: Column) -> DataFrame:
    """Parse note files (`file_id`, `body`) as JSON arrays, or JSON Lines where `in_lines` is true.

    A malformed record rejects the whole file for a JSON array, but only its line for JSON Lines.
    """

    def build_entry(note: Column, reason: Column, raw: Column) -> Column:
        return struct(note.alias("note"), reason.alias("reason"), raw.alias("raw"))

    def parse_line(line: Column) -> Column:
        def validate_line(notes: Column) -> Column:
            return build_entry(
                get(notes, 0), when(~holds(size(notes) == 1), "bad_json"), line
            )

        wrapped_json = concat(lit("["), line, lit("]"))
        return when(
            line.rlike(r"\S"), let(_parse_notes_array(wrapped_json), validate_line)
        )

    null, body = lit(None), col("body")
    line_entries = transform(
        split(regexp_replace(body, r"\A\uFEFF", ""), "\n"), parse_line
    )
    array_entries = transform(
        _parse_notes_array(body), lambda note: build_entry(note, null, null)
    )
    parsed = when(
        is_valid_utf8(body), when(in_lines, line_entries).otherwise(array_entries)
    )
    entries = coalesce(parsed, array(build_entry(null, lit(BAD_FILE), body)))
    records = (
        files.select("file_id", posexplode_outer(entries).alias("place", "entry"))
        .dropna(subset="entry")
        .select("file_id", "place", "entry.*")
        .withColumn("record_no", expr(f"if(reason = '{BAD_FILE}', 0, place + 1)"))
    )
    return _select_parsed_columns(
        records, {name: col("note")[name] for name in NOTES.values}
    )


def reparse_rejects(
    rejects: DataFrame, feed: Feed, date_formats: Sequence[str]
) -> DataFrame:
    """Reparse CSV records returned by `get_rejected_records` with additional date formats."""
    layout_schema = ", ".join(f"{name} int" for name in ("width", *feed.values))
    layout = from_json("layout", layout_schema).alias("layout")
    records = rejects.select("file_id", "record_no", layout, "raw")
    return type_csv_records(records, feed, date_formats)


def get_valid_records(parsed: DataFrame) -> DataFrame:
    """Return the valid, typed records with their `file_id` and `record_no`."""
    return parsed.filter(isnull("reason")).drop("reason", "raw", "layout")


def get_rejected_records(parsed: DataFrame, feed: Feed) -> DataFrame:
    """Return the rejected files and records with their rejection reason and raw content."""
    optional_columns = {"piece"}.intersection(parsed.columns)
    return filter_without_pushdown(parsed, isnotnull("reason")).select(
        "file_id",
        "record_no",
        lit(feed.name).alias("kind"),
        "reason",
        "raw",
        "layout",
        *optional_columns,
    )


def as_feed(parsed: DataFrame) -> DataFrame:
    """Return the valid records as a feed, with `seq` ordering them by file and record number."""
    return get_valid_records(parsed).withColumn("seq", struct("file_id", "record_no"))


def csv_layout(header: Column, feed: Feed) -> Column:
    """Return the header's `width` and each feed column's position, or null if any is missing."""

    def build_layout(names: Column) -> Column:
        positions = [
            array_position(names, name).cast("int").alias(name) for name in feed.values
        ]
        return when(
            least(*positions) > 0, struct(size(names).alias("width"), *positions)
        )

    return let(_split_csv_fields(header), build_layout)


def type_csv_records(
    records: DataFrame, feed: Feed, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Validate rows of `file_id`, `record_no`, `layout` and `raw` text and cast their fields.

    Record 0 is the header, or represents the whole file if the file has no layout.
    """
    records = records.filter(isnull("layout") == (col("record_no") == 0))
    tokenized = records.withColumn(
        "fields", when(isnotnull("layout"), _split_csv_fields(col("raw")))
    )
    raw_values = {
        name: try_element_at("fields", f"layout.{name}") for name in feed.values
    }
    normalized = tokenized.withColumns(
        {
            name: when(~text.isin(*NULL_MARKERS), text)
            for name, text in raw_values.items()
        }
    )

    values = {name: col(name) for name in feed.values}
    reason = when(isnull("layout"), BAD_FILE)
    reason = reason.when(size("fields") != col("layout.width"), "field_count")
    for data_type, (regex, reject_reason) in _TYPE_VALIDATION_RULES.items():
        names = [name for name in feed.values if feed.values[name] == data_type]
        for name in names:
            values[name] = when(col(name).rlike(regex), col(name).try_cast(data_type))
            if data_type == TIMESTAMP_TYPE and date_formats:
                fallbacks = (
                    _parse_timestamp(name, pattern) for pattern in date_formats
                )
                values[name] = coalesce(values[name], *fallbacks)
        cast_failures = (isnotnull(name) & values[name].isNull() for name in names)
        reason = reason.when(reduce(operator.or_, cast_failures), reject_reason)
    return _select_parsed_columns(
        normalized.withColumn("reason", reason), values, to_json("layout")
    )


def _split_csv_files(files: DataFrame, feed: Feed) -> DataFrame:
    split_files = files.withColumn(
        "records", regexp_extract_all("body", lit(_CSV_RECORD_PATTERN), 1)
    )
    layout = when(is_valid_utf8("body"), csv_layout(get("records", 0), feed))
    raw_records = when(isnull("layout"), array("body")).otherwise(col("records"))
    return split_files.withColumn("layout", layout).select(
        "file_id", "layout", posexplode(raw_records).alias("record_no", "raw")
    )


def _parse_timestamp(column_name: str, pattern: str) -> Column:
    """Parse a string column as a timestamp, returning null on failure.

    Uses `from_json` because `try_to_timestamp` would apply the session time zone.
    """
    as_json = to_json(struct(col(column_name).alias("moment")))
    parsed = from_json(
        as_json, f"moment {TIMESTAMP_TYPE}", {"timestampNTZFormat": pattern}
    )
    return when(
        col(column_name).rlike(_date_format_to_regex(pattern)), parsed["moment"]
    )


def _date_format_to_regex(pattern: str) -> str:
    """Build a regex that validates the year and the case of literals, which Spark does not."""
    special_tokens = {"yyyy": r"(?!0000)\d{4}", "[": "(?:", "]": ")?", "''": "'"}

    def translate_token(token: re.Match) -> str:
        if token[1] and token[0] not in special_tokens:
            return r"\d+" if token[1] in "dMHms" and len(token[0]) <= 2 else ".*"
        literal = token[0][1:-1].replace("''", "'") if len(token[0]) > 1 else token[0]
        return special_tokens.get(token[0], re.escape(literal))

    return (
        r"\A"
        + re.sub(r"'(?:[^']|'')*'|([A-Za-z])\1*|.", translate_token, pattern)
        + r"\z"
    )


def _split_csv_fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(
            field
        )

    fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_CSV_FIELD_PATTERN}),"), 1
    )
    has_quotes = record.contains('"')
    return when(has_quotes, transform(fields, unquote)).otherwise(split(record, ","))


def _parse_notes_array(text: Column) -> Column:
    """Parse a JSON array of note objects, returning null for any other input."""
    sentinel = md5(text)

    def extract_valid_notes(values: Column) -> Column:
        notes = get(values, 0)
        parsed_sentinel = get(get(values, 1), 0)["text"]
        is_well_formed = (size(values) == 2) & (parsed_sentinel == sentinel)
        return when(is_well_formed & forall(notes, isnotnull), notes)

    # from_json accepts a single object as an array and ignores anything after the first value.
    # Wrapping the text in an outer array with a trailing sentinel makes both cases an error. The
    # sentinel is the text's own hash, which the text cannot contain.
    wrapped_json = concat(lit("["), text, lit(',[{"text":"'), sentinel, lit('"}]]'))
    schema = "array<array<struct<source: string, text: string>>>"
    return let(
        from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS), extract_valid_notes
    )


def _select_parsed_columns(
    records: DataFrame, values: dict[str, Column], layout: Column | None = None
) -> DataFrame:
    return records.select(
        "file_id",
        col("record_no").cast("bigint"),
        *(value.alias(name) for name, value in values.items()),
        "reason",
        when(isnotnull("reason"), make_valid_utf8("raw")).alias("raw"),
        when(isnotnull("reason"), layout).cast("string").alias("layout"),
    )
