"""Format conversations as training text with delimited turns and loss spans.

`chat_layouts.normalize_turns` extracts the turns. `assemble_conversations` merges conversations
that span multiple records, `format_chats` renders the text and `parse_chats` parses it back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    flatten,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from remitweave.llm.chat_layouts import ASSISTANT
from remitweave.llm.frames import broadcast_if_small
from remitweave.llm.words import as_list
from remitweave.scaling.joins import find_hot_keys, lookup
from remitweave.scaling.ordered import scan
from remitweave.scaling.scratch import stage

PART_BYTES = 8 << 20

_TURN_BYTES = 64
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_TURNS_TYPE = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))
_FORMATTED_CHAT_TYPE = pa.struct({"text": pa.string(), "loss_spans": _SPANS_TYPE})
_PARSED_CHAT_TYPE = pa.struct({"turns": _TURNS_TYPE, "loss_text": pa.string()})


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters and loss masking settings. Defaults to the ChatML format.

    Turn text is escaped to prevent control token injection: a backslash is inserted after the first
    character of each control token, even if it is already escaped. All other text is unchanged.

    Attributes:
        start: token that opens a turn, followed by the role, `after_role` and the text.
        end: token that closes a turn, followed by `after_turn`.
        reserved: additional control tokens, such as any used in `after_role`.
        learned_roles: roles whose text is included in the loss.
        learn_end: whether the loss also includes their `end` token, so the model learns to stop.
    """

    start: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>"
    after_turn: str = "\n"
    reserved: tuple[str, ...] = ("<|endoftext|>",)
    learned_roles: tuple[str, ...] = (ASSISTANT,)
    learn_end: bool = False

    def __post_init__(self) -> None:
        special_chars = {"\\", *(token[:1] for token in self.controls)}
        if any(
            len(token) < 2 or token[0] == "\\" or special_chars & {*token[1:]}
            for token in self.controls
        ):
            raise ValueError(
                "control strings must not be able to overlap, or hold a backslash"
            )
        if not re.match(r"[^\w.~%-]", self.after_role, re.ASCII):
            raise ValueError("after_role must not begin like a role")

    @property
    def controls(self) -> tuple[str, ...]:
        """The control tokens, which only the template itself may emit."""
        return self.start, self.end, *self.reserved

    def escape(self, text: str) -> str:
        """Escape all control tokens in `text`."""
        return self._before_escapes.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        """Reverse `escape` to restore the original text."""
        return self._with_escape.sub(r"\1", text)

    def render(self, turns: Sequence[dict]) -> tuple[str, list[tuple[int, int]]]:
        """Render the turns and return the text with its loss spans as code point offsets."""
        chunks, spans, offset = [], [], 0
        for turn in turns:
            header = (
                f"{self.start}{quote(turn['role'] or '', safe='')}{self.after_role}"
            )
            body = self.escape(turn["text"] or "")
            if turn["role"] in self.learned_roles:
                span_start = offset + len(header)
                spans.append(
                    (
                        span_start,
                        span_start + len(body) + self.learn_end * len(self.end),
                    )
                )
            chunks.append(f"{header}{body}{self.end}{self.after_turn}")
            offset += len(chunks[-1])
        return "".join(chunks), spans

    def parse(self, text: str) -> list[tuple[str, str]]:
        """Parse `render` output into (role, text) pairs. Raises ValueError for any other text."""
        *chunks, rest = text.split(f"{self.end}{self.after_turn}")
        if rest or not all(
            chunk.startswith(self.start) and self.after_role in chunk
            for chunk in chunks
        ):
            raise ValueError("the text was not written with this template")
        fields = (
            chunk.removeprefix(self.start).partition(self.after_role)
            for chunk in chunks
        )
        return [(unquote(role), self.unescape(body)) for role, _, body in fields]

    @cached_property
    def _before_escapes(self) -> re.Pattern:
        patterns = (
            rf"{re.escape(token[0])}(?=\\*+{re.escape(token[1:])})"
            for token in self.controls
        )
        return re.compile("|".join(patterns))

    @cached_property
    def _with_escape(self) -> re.Pattern:
        return re.compile(rf"({self._before_escapes.pattern})\\")


def assemble_conversations(
    df: DataFrame, order_col: str = "turn", part_bytes: int = PART_BYTES
) -> DataFrame:
    """Concatenate the `turns` of records that share a `conv_id`, in one shuffle.

    Records are sorted by `order_col`, nulls last, then by role and text. Duplicates are kept.
    Records with a null id form one conversation. Those with null `turns` are counted in `unread`.

    Returns `conv_id`, `part`, `is_whole`, `unread` and `turns`. Each conversation is one row with
    `part` 0 unless it exceeds `part_bytes`, in which case it is split at record boundaries into
    ascending parts of about that size, distributed across tasks. `df` is scanned multiple times.
    """
    size_expr = aggregate(
        "turns",
        lit(_TURN_BYTES).cast("long"),
        lambda acc, turn: acc + _TURN_BYTES + zeroifnull(octet_length(turn["text"])),
    )
    sort_key = struct(df[order_col].isNull(), df[order_col]).alias("place")
    turns = coalesce("turns", array()).alias("turns")
    sized_df = df.select("conv_id", sort_key, turns, isnull("turns").alias("unread"))
    sized_df = sized_df.withColumns({"size": size_expr, "key": xxhash64("conv_id")})
    totals_df = sized_df.groupBy("key").agg(F.sum("size").alias("size"))
    oversized_keys = stage(totals_df.where(col("size") > part_bytes).select("key"))

    def concat_turns(records_df: DataFrame, *keys: str) -> DataFrame:
        sorted_records = sort_array(collect_list(struct("place", "turns")))
        all_turns = flatten(sorted_records["turns"]).alias("turns")
        return records_df.groupBy(*keys).agg(
            count_if("unread").alias("unread"), all_turns
        )

    def assemble_unsplit(records_df: DataFrame) -> DataFrame:
        columns = ("conv_id", "0L AS part", "true AS is_whole", "unread", "turns")
        return concat_turns(records_df, "conv_id").selectExpr(*columns)

    if oversized_keys.isEmpty():
        return assemble_unsplit(sized_df)
    salt_options = {
        "spread_by": struct("place", "turns"),
        "hot_keys": find_hot_keys(sized_df, "key"),
    }
    join_oversized = partial(
        lookup, sized_df, broadcast_if_small(oversized_keys), "key", **salt_options
    )
    # Duplicate records are interchangeable, so any unique id can spread them out to avoid skew.
    oversized_df = stage(
        join_oversized(how="left_semi").withColumn(
            "copy", monotonically_increasing_id()
        )
    )
    scan_options = {"per": ["conv_id"], "order": ["place", "turns", "copy"]}
    offsets_df = scan(oversized_df, totals={"end": col("size")}, **scan_options)
    offsets_df = offsets_df.withColumn("part", expr(f"(end - size) div {part_bytes:d}"))
    parts_df = concat_turns(offsets_df, "conv_id", "part").withColumn(
        "is_whole", lit(False)
    )
    return assemble_unsplit(join_oversized(how="left_anti")).unionByName(parts_df)


def format_chats(df: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Replace each row's `turns` with the training `text` and its `loss_spans`.

    Each span has a `start` and an exclusive `end`, as zero-based code point offsets. Empty or null
    `turns` produce empty text. Concatenating the parts of a split conversation gives its full text.
    """

    @arrow_udf(from_arrow_type(_FORMATTED_CHAT_TYPE))
    def render(chats: pa.Array) -> pa.Array:
        return pa.array(
            [template.render(turns or ()) for turns in chats.to_pylist()],
            _FORMATTED_CHAT_TYPE,
        )

    rendered = render(array_compact("turns"))
    return df.withColumns(
        {name: rendered[name] for name in _FORMATTED_CHAT_TYPE.names}
    ).drop("turns")


def parse_chats(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add the `turns` parsed from the formatted `text`, and its spans' unescaped `loss_text`."""

    def parse_row(text: str, spans: list[dict]) -> tuple[list, str]:
        loss_texts = (
            template.unescape(text[span["start"] : span["end"]]) for span in spans
        )
        return template.parse(text), "".join(loss_texts)

    @arrow_udf(from_arrow_type(_PARSED_CHAT_TYPE))
    def parse(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            list(map(parse_row, as_list(texts), spans.to_pylist())), _PARSED_CHAT_TYPE
        )

    parsed = parse("text", "loss_spans")
    return formatted_df.withColumns(
        {name: parsed[name] for name in _PARSED_CHAT_TYPE.names}
    )


def chat_digests(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse each assembled and formatted conversation and compute its counts and checksums.

    `turns_sha256` hashes the role and text of all `n_turns` turns, each followed by a newline.
    `loss_sha256` and `loss_chars` describe the loss text; `formatted_chars` is the total length.
    Hashing is order-dependent, so all parts of a split conversation stream through a single task.
    """
    count_fields = dict.fromkeys(
        ("n_turns", "loss_chars", "formatted_chars"), pa.int64()
    )
    checksum_fields = dict.fromkeys(("turns_sha256", "loss_sha256"), pa.string())
    schema = from_arrow_schema(pa.schema({**count_fields, **checksum_fields}))
    schema.add("conv_id", formatted_df.schema["conv_id"].dataType)

    def compute_digests(df: DataFrame) -> DataFrame:
        parsed_df = parse_chats(df, template).withColumn(
            "formatted_chars", length("text")
        )
        parsed_df = parsed_df.select(
            "conv_id", "part", "turns", "loss_text", "formatted_chars"
        )
        return parsed_df.mapInArrow(_digest_parts, schema)

    parts_df = formatted_df.where("NOT is_whole").repartition("conv_id")
    sorted_df = parts_df.sortWithinPartitions("conv_id", "part")
    digests_df = compute_digests(formatted_df.where("is_whole")).union(
        compute_digests(sorted_df)
    )
    return digests_df.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
    )


class _Digest:
    """Running counts and checksums for one conversation, updated one part at a time."""

    def __init__(self, conv_id: object):
        self.conv_id = conv_id
        self.turns = hashlib.sha256()
        self.loss = hashlib.sha256()
        self.counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}

    def add(self, part: dict) -> None:
        for turn in part["turns"]:
            self.turns.update(f"{turn['role']}\n{turn['text']}\n".encode())
        self.loss.update(part["loss_text"].encode())
        self.counts["n_turns"] += len(part["turns"])
        self.counts["loss_chars"] += len(part["loss_text"])
        self.counts["formatted_chars"] += part["formatted_chars"]

    def row(self) -> dict:
        checksums = {
            "turns_sha256": self.turns.hexdigest(),
            "loss_sha256": self.loss.hexdigest(),
        }
        return self.counts | checksums


def _digest_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def to_record_batch(completed: list[_Digest]) -> pa.RecordBatch:
        ids = pa.array([digest.conv_id for digest in completed], batch["conv_id"].type)
        return pa.RecordBatch.from_pylist(
            [digest.row() for digest in completed]
        ).append_column("conv_id", ids)

    digests: list[_Digest] = []
    for batch in batches:
        for part in batch.to_pylist():
            if part["part"] == 0:
                digests.append(_Digest(part["conv_id"]))
            digests[-1].add(part)
        if len(digests) > 1:
            yield to_record_batch(digests[:-1])
            del digests[:-1]
    if digests:
        yield to_record_batch(digests)
