"""Normalize chat records of different layouts into a list of turns, each with a role and text.

A record's fingerprint is a hash of its non-null nested field paths, such as `messages[].role`.
The fingerprint selects a `Layout`, which maps those fields to turns. Sources with different
layouts can therefore be read or unioned into one DataFrame and converted row by row in a single
pass, using only column expressions. Sources with conflicting types for the same field must be read
and converted separately, since Spark would read that field as a string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    exists,
    lit,
    make_valid_utf8,
    map_from_arrays,
    sha2,
    struct,
    substring,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"

# Alternative names that chat datasets use for the standard roles.
ROLE_ALIASES = {
    "human": USER,
    "prompter": USER,
    "gpt": ASSISTANT,
    "bot": ASSISTANT,
    "model": ASSISTANT,
}

_FINGERPRINT_DIGITS = 16
_CONVERTED_SCHEMA = (
    "struct<layout: string, turns: array<struct<role: string, text: string>>>"
)


class FixedRoleTurn:
    """A turn with a fixed role, omitted if all its source fields are null.

    Its text is the non-empty field values, separated by a blank line.
    """

    def __init__(self, role: str, *paths: str):
        self.role, self.paths = role, paths

    def turns(self, schema_paths: set[str]) -> Column:
        """Return this turn as an array column, given the paths present in the schema."""
        texts = array_compact(
            array(*(_text_at(path, schema_paths) for path in self.paths))
        )
        turn = _build_turn(lit(self.role), array_join(array_remove(texts, ""), "\n\n"))
        return array_compact(array(when(F.size(texts) > 0, turn)))


class FieldRoleTurns:
    """Turns whose role is read from a field: one turn, or one per element if it is in an array.

    A null role or text becomes an empty string. Text in a nested array is joined with newlines.
    Roles are mapped through `role_aliases`; unmapped roles are left unchanged.
    """

    def __init__(
        self, role: str, text: str, role_aliases: Mapping[str, str] | None = None
    ):
        self.paths = (role, text)
        self.speakers = role_aliases or {}

    def turns(self, schema_paths: set[str]) -> Column:
        """Return these turns as an array column, given the paths present in the schema."""
        outer, sep, _ = self.paths[0].partition("[].")

        def extract_turn(element: Column | None) -> Column:
            prefix = f"{outer}{sep}" if sep else ""
            role, text = (
                _text_at(path, schema_paths, element, prefix) for path in self.paths
            )
            aliases = map_from_arrays(
                lit([*self.speakers]), lit([*self.speakers.values()])
            )
            mapped_role = (
                coalesce(try_element_at(aliases, role), role) if self.speakers else role
            )
            return _build_turn(mapped_role, text)

        if not sep:
            return array(extract_turn(None))
        return coalesce(transform(_get_field(None, outer), extract_turn), array())


@dataclass(frozen=True)
class Layout:
    """A mapping from a record's fields to conversation turns.

    Attributes:
        turns: the turn definitions, in order.
        marks: discriminator paths, at least one of which must be non-null; defaults to turn paths.
        ignores: paths from other layouts that may be populated but do not produce turns here.
    """

    name: str
    turns: Sequence[FixedRoleTurn | FieldRoleTurns]
    marks: Sequence[str] = ()
    ignores: Sequence[str] = ()

    @property
    def paths(self) -> set[str]:
        """All paths that records of this layout may populate."""
        return {path for source in self.turns for path in source.paths} | set(
            self.ignores
        )

    def fingerprints(self, schema_paths: set[str]) -> Iterator[str]:
        """Yield the fingerprints that match this layout, given the paths present in the schema."""
        if any(
            set(source.paths) - schema_paths
            for source in self.turns
            if isinstance(source, FieldRoleTurns)
        ):
            return
        paths = self.paths & schema_paths
        discriminators = set(self.marks or self.paths - set(self.ignores))
        for size in range(1, len(paths) + 1):
            yield from (
                fingerprint(subset)
                for subset in combinations(paths, size)
                if discriminators & {*subset}
            )


def _turn_list_layout(
    name: str, role: str, text: str, role_aliases: Mapping[str, str] | None = None
) -> Layout:
    """Build a turn list layout with an optional system prompt, ignoring any redundant `prompt`."""
    turns = [FixedRoleTurn(SYSTEM, "system"), FieldRoleTurns(role, text, role_aliases)]
    return Layout(name, turns, marks=[role, text], ignores=["prompt"])


def _question_answer_layout(
    name: str, question_paths: Sequence[str], answer_path: str
) -> Layout:
    """Build a layout for one question-answer pair with an optional system prompt."""
    return Layout(
        name,
        [
            FixedRoleTurn(SYSTEM, "system"),
            FixedRoleTurn(USER, *question_paths),
            FixedRoleTurn(ASSISTANT, answer_path),
        ],
    )


# Layouts of common public instruction and chat datasets.
LAYOUTS = (
    Layout("turn", [FieldRoleTurns("role", "text")]),
    _turn_list_layout("messages", "messages[].role", "messages[].content"),
    _turn_list_layout("message_parts", "messages[].role", "messages[].content[].text"),
    _turn_list_layout(
        "content_parts", "contents[].role", "contents[].parts[].text", ROLE_ALIASES
    ),
    _turn_list_layout(
        "speakers", "conversations[].from", "conversations[].value", ROLE_ALIASES
    ),
    _question_answer_layout("prompt_completion", ["prompt"], "completion"),
    _question_answer_layout("prompt_response", ["prompt"], "response"),
    _question_answer_layout("instruction_output", ["instruction", "input"], "output"),
    _question_answer_layout(
        "instruction_response", ["instruction", "context"], "response"
    ),
    _question_answer_layout("question_answer", ["question"], "answer"),
)


def normalize_turns(df: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Add each record's `fingerprint`, matching `layout` name and normalized `turns`.

    Fingerprints include only paths that a layout declares, so extra fields are ignored. If several
    layouts match, the first takes precedence. Matching is strict: a record that mixes layouts, or
    populates none of their paths, is kept with null `layout` and `turns`.
    """
    schema_paths = set(field_paths(df.schema)) & set().union(
        *(layout.paths for layout in layouts)
    )
    fingerprint_expr, layout_lookup = (
        _fingerprint_paths(_populated_paths(schema_paths)),
        {},
    )
    for layout in reversed(layouts):
        layout_lookup |= dict.fromkeys(layout.fingerprints(schema_paths), layout)

    converted = lit(None).cast(_CONVERTED_SCHEMA)
    for layout in layouts:
        if fingerprints := [
            key for key in layout_lookup if layout_lookup[key] is layout
        ]:
            turns = concat(*(source.turns(schema_paths) for source in layout.turns))
            result = struct(lit(layout.name).alias("layout"), turns.alias("turns"))
            converted = when(col("fingerprint").isin(fingerprints), result).otherwise(
                converted
            )
    return df.withColumn("fingerprint", fingerprint_expr).withColumns(
        {"layout": converted["layout"], "turns": converted["turns"]}
    )


def profile_layouts(df: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Count records by their populated `paths`, `fingerprint` and `layout`.

    Rows with a null layout show which mappings still need to be defined.
    """
    paths_df = df.withColumn("paths", _populated_paths(field_paths(df.schema)))
    return (
        normalize_turns(paths_df, layouts)
        .groupBy("paths", "fingerprint", "layout")
        .count()
    )


def field_paths(data_type: DataType, path: str = "") -> Iterator[str]:
    """Yield the path of every leaf field, skipping fields with `.` or `[]` in their name."""
    if isinstance(data_type, StructType):
        for field in data_type:
            if "." not in field.name and "[]" not in field.name:
                yield from field_paths(
                    field.dataType, f"{path}.{field.name}".removeprefix(".")
                )
    elif isinstance(data_type, ArrayType):
        yield from field_paths(data_type.elementType, f"{path}[]")
    else:
        yield path


def fingerprint(paths: Iterable[str]) -> str:
    """Return an order-independent fingerprint of a record's populated paths."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[
        :_FINGERPRINT_DIGITS
    ]


def _fingerprint_paths(sorted_paths: Column) -> Column:
    return substring(sha2(array_join(sorted_paths, "\n"), 256), 1, _FINGERPRINT_DIGITS)


def _populated_paths(paths: Iterable[str]) -> Column:
    populated = (when(_is_populated(None, path), path) for path in sorted(paths))
    return array_compact(array(*populated).cast("array<string>"))


def _is_populated(parent: Column | None, path: str) -> Column:
    outer, sep, inner = path.partition("[]")
    if sep:
        return exists(
            _get_field(parent, outer), lambda element: _is_populated(element, inner)
        )
    return _get_field(parent, path).isNotNull()


def _text_at(
    path: str, schema_paths: set[str], parent: Column | None = None, prefix: str = ""
) -> Column:
    """Return the text at `path`, or null. `parent` is the value that `prefix` resolves to."""
    if path not in schema_paths:
        return lit(None).cast("string")
    outer, sep, _ = path.removeprefix(prefix).partition("[]")
    if not sep:
        return _get_field(parent, outer).cast("string")
    element_prefix = f"{prefix}{outer}{sep}"
    texts = transform(
        _get_field(parent, outer),
        lambda element: _text_at(path, schema_paths, element, element_prefix),
    )
    return array_join(texts, "\n")


def _get_field(parent: Column | None, path: str) -> Column:
    """Resolve a dotted path relative to `parent`, or to the record root if `parent` is None."""
    for name in filter(None, path.split(".")):
        parent = col(f"`{name.replace('`', '``')}`") if parent is None else parent[name]
    return parent


def _build_turn(role: Column, text: Column) -> Column:
    role, text = (make_valid_utf8(coalesce(value, lit(""))) for value in (role, text))
    return struct(role.alias("role"), text.alias("text"))
