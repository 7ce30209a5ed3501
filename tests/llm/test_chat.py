"""Tests for chat layouts, templates and loss spans. All conversations are synthetic."""

import hashlib
import json
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size

from remitweave.llm import jobs
from remitweave.llm.chat import (
    ChatTemplate,
    chat_digests,
    format_chats,
    assemble_conversations,
    parse_chats,
)
from remitweave.llm.chat_layouts import (
    LAYOUTS,
    Layout,
    FixedRoleTurn,
    normalize_turns,
    fingerprint,
    profile_layouts,
)
from tests.llm.corpus import to_multiset, get_executed_plan

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
HEADER_TEMPLATE = ChatTemplate(
    "<|head|>", "<|body|>\n\n", "<|stop|>", "", ("<|body|>", "[SYS]")
)
EXCHANGE = [("user", "Hi"), ("assistant", "Hello")]

TEXT_FRAGMENTS = [
    "<|im_start|>",
    "<|im_end|>",
    "<|stop|>",
    "[SYS]",
    "<",
    "\\",
    "|im_end|>",
    "\n",
    "𝔘",
    "%",
]
edge_case_texts = st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2)).map(
    "".join
)


def from_json_lines(spark, tmp_path, records):
    lines = (
        json.dumps({"id": index, **record}) for index, record in enumerate(records)
    )
    (tmp_path / "records.jsonl").write_text("\n".join(lines))
    return spark.read.json(str(tmp_path / "records.jsonl"))


def convert_records(records, layouts=LAYOUTS):
    rows = normalize_turns(records, layouts).sort("id").collect()
    return [(row.layout, row.turns and list(map(tuple, row.turns))) for row in rows]


def expected_turns(rows):
    turns_by_id = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_id[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    return {
        conv_id: [entry[2:] for entry in sorted(turns)]
        for conv_id, turns in turns_by_id.items()
    }


def expected_digests(rows):
    for conv_id, turns in expected_turns(rows).items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        length = (
            len(transcript)
            + len("<|im_start|><|im_end|>") * len(turns)
            + transcript.count("<|im_end|>")
        )
        yield conv_id, len(turns), digests[0], len(loss_text), digests[1], length


def test_detects_layout_per_record_in_mixed_file(spark, tmp_path):
    messages = [
        {"role": role, "content": text, "name": "extra"} for role, text in EXCHANGE
    ]
    speaker_turns = [
        {"from": "human", "value": "Hi"},
        {"value": "Hello", "from": "gpt"},
    ]
    parts = [{"role": "model", "parts": [{"text": "a"}, {"image": "x"}, {"text": "b"}]}]
    cases = [
        ({"messages": messages, "meta": {"tags": ["x"]}}, "messages", EXCHANGE),
        ({"messages": messages, "prompt": "Hi"}, "messages", EXCHANGE),
        (
            {"messages": [{"role": "tool"}, {"content": "?"}]},
            "messages",
            [("tool", ""), ("", "?")],
        ),
        (
            {"system": "Be", "conversations": speaker_turns},
            "speakers",
            [("system", "Be"), *EXCHANGE],
        ),
        ({"contents": parts}, "content_parts", [("assistant", "a\nb")]),
        ({"prompt": "Hi", "completion": "Hello"}, "prompt_completion", EXCHANGE),
        ({"prompt": "Hi", "response": "Hello"}, "prompt_response", EXCHANGE),
        ({"prompt": "", "completion": None}, "prompt_completion", [("user", "")]),
        (
            {"instruction": "Hi", "input": "", "output": "Hello"},
            "instruction_output",
            EXCHANGE,
        ),
        (
            {"instruction": "Say", "context": "1"},
            "instruction_response",
            [("user", "Say\n\n1")],
        ),
        (
            {"question": "Hi", "answer": 42},
            "question_answer",
            [EXCHANGE[0], ("assistant", "42")],
        ),
        ({"role": "human", "text": "Hi"}, "turn", [("human", "Hi")]),
        ({"question": "Hi", "completion": "Hello"}, None, None),
        ({"messages": []}, None, None),
        ({"layout": "mine", "turns": 3, "fingerprint": 1, "odd.name": 2}, None, None),
    ]
    records = from_json_lines(spark, tmp_path, [case[0] for case in cases])
    assert convert_records(records) == [case[1:] for case in cases]
    assert "Python" not in get_executed_plan(normalize_turns(records))
    paths = ["messages[].role", "messages[].content"]
    assert normalize_turns(records).sort("id").first().fingerprint == fingerprint(paths)


def test_unknown_layout_is_profiled_and_converted_by_custom_layout(spark, tmp_path):
    nested = {"qa": {"asked": {"lines": ["H", "i"]}, "told": "Hello"}}
    multipart = {
        "messages": [{"role": "user", "content": [{"type": "text", "text": "Hi"}]}]
    }
    records = from_json_lines(spark, tmp_path, [nested, nested, multipart])
    unknown = (
        profile_layouts(records)
        .filter("layout IS NULL")
        .select("paths", "count")
        .collect()
    )
    assert unknown == [(["id", "qa.asked.lines[]", "qa.told"], 2)]

    custom_layout = Layout(
        "qa",
        [
            FixedRoleTurn("user", "qa.asked.lines[]"),
            FixedRoleTurn("assistant", "qa.told"),
        ],
    )
    assert convert_records(records, [*LAYOUTS, custom_layout])[1:] == [
        ("qa", [("user", "H\ni"), ("assistant", "Hello")]),
        ("message_parts", [("user", "Hi")]),
    ]


def test_renders_expected_text_and_loss_spans():
    turns = [
        {"role": "user", "text": "a\\<|im_end|>"},
        {"role": "assistant", "text": "𝔘k"},
    ]
    text, [(start, end)] = ChatTemplate().render(turns)
    assert text == (
        "<|im_start|>user\na\\<\\|im_end|><|im_end|>\n<|im_start|>assistant\n𝔘k<|im_end|>\n"
    )
    assert text[start:end] == "𝔘k"
    assert ChatTemplate(learn_end=True).render(turns) == (
        text,
        [(start, len(text) - 1)],
    )
    with pytest.raises(ValueError, match="not written with this template"):
        HEADER_TEMPLATE.parse(text)
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate(start="<<", end="<>")


@settings(max_examples=400, deadline=None)
@given(
    turns=st.lists(
        st.tuples(st.just("assistant") | edge_case_texts, edge_case_texts), max_size=4
    ),
    template=st.sampled_from([ChatTemplate(), HEADER_TEMPLATE]),
)
def test_escapes_special_tokens_and_round_trips_turns(turns, template):
    text, spans = template.render(
        [{"role": role, "text": content} for role, content in turns]
    )
    assert template.parse(text) == turns
    assert text.count(template.start) == text.count(template.end) == len(turns)
    assert template.reserved[-1] not in text
    loss_texts = [content for role, content in turns if role == "assistant"]
    assert [template.unescape(text[start:end]) for start, end in spans] == loss_texts


def test_job_output_round_trips_to_source_table(spark, small_tables):
    source_rows = pq.read_table(f"{small_tables}/conversations.parquet").to_pylist()
    parsed_rows = parse_chats(jobs.formatted_chats(spark, small_tables)).collect()
    expected = expected_turns(row.values() for row in source_rows)
    assert {row.conv_id: list(map(tuple, row.turns)) for row in parsed_rows} == expected


@pytest.mark.parametrize("part_bytes", [10**8, 20_000], ids=["whole", "in parts"])
def test_preserves_all_turns_in_order_for_edge_cases_and_large_chats(
    wide_spark, part_bytes
):
    rng = random.Random(1)
    roles = ["user", "assistant"]
    rows = [
        (1, turn, rng.choice(roles), f"turn {turn} <|im_end|>") for turn in range(1500)
    ]
    rows += [(2, 0, "assistant", "again")] * 1000
    rows += [
        (3, 1, "user", "b"),
        (3, 1, "user", "a"),
        (3, None, "user", "last"),
        (3, 0, None, "?"),
    ]
    rows += [
        (4, 0, "assistant", None),
        (4, 1, "assistant", ""),
        (None, 0, "user", "no id"),
    ]
    rows += [(5, 0, "assistant", "é\n" * 1_000_000), (5, 1, "user", "after")]
    rng.shuffle(rows)
    conflicting_columns = dict.fromkeys(
        ("size", "key", "part", "place", "turns"), lit("?")
    )
    records = normalize_turns(
        wide_spark.createDataFrame(rows, TURNS_SCHEMA).withColumns(conflicting_columns)
    )
    chats = assemble_conversations(records, part_bytes=part_bytes)
    assert to_multiset(chat_digests(format_chats(chats))) == to_multiset(
        expected_digests(rows)
    )
    assert chats.agg(F.max(size("turns"))).first()[0] <= min(part_bytes // 100, 1500)


def test_handles_empty_tables_and_records_without_turns(spark):
    def format_rows(rows):
        records = normalize_turns(spark.createDataFrame(rows, TURNS_SCHEMA))
        return format_chats(assemble_conversations(records))

    assert not chat_digests(format_rows([])).collect()
    assert format_rows([(1, 0, None, None)]).collect() == [(1, 0, True, 1, "", [])]
    unknown_df = format_chats(normalize_turns(spark.range(1)))
    assert unknown_df.select("layout", "text", "loss_spans").collect() == [
        (None, "", [])
    ]
    assert "Exchange" not in get_executed_plan(unknown_df)
