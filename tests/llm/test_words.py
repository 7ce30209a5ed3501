"""Tests for vectorized word splitting and hashing against a per-text reference."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from remitweave.llm.words import WordSpans, chunk_texts, rolling_hashes

TEXTS = st.lists(st.text("ab é\n\t\x0b\x00\u00a0日", max_size=60), max_size=6)


def decode_words(spans):
    data = spans.data.tobytes()
    words = [data[start:end].decode() for start, end in zip(spans.starts, spans.ends)]
    return [words[start:end] for start, end in zip(spans.bounds, spans.bounds[1:])]


@settings(deadline=None)
@given(TEXTS)
def test_splits_on_ascii_whitespace_and_text_boundaries(texts):
    words = WordSpans.between_spaces(pa.array(["left out", *texts], pa.string())[1:])
    assert decode_words(words) == [
        re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts
    ]


@settings(deadline=None)
@given(
    st.lists(st.text("a\x00", min_size=1, max_size=20), max_size=40), st.integers(1, 4)
)
def test_rolling_hashes_match_iff_windows_match(words, size):
    hashes = rolling_hashes(
        WordSpans.between_spaces(pa.array([" ".join(words)])).hashes(), size
    )
    windows = list(zip(*(words[offset:] for offset in range(size))))
    assert len(hashes) == len(windows)
    assert len(set(zip(hashes, windows))) == len(set(hashes)) == len(set(windows))


def test_splits_on_unicode_punctuation_except_within_numbers():
    words = WordSpans.without_punctuation(
        pa.array(["“Émile’s” 1,250.75—or 3.", "4 İ_x", "", "!"])
    )
    assert decode_words(words) == [
        ["Émile", "s", "1,250.75", "or", "3"],
        ["4", "İ", "x"],
        [],
        [],
    ]
    assert decode_words(words.lowered())[0][0] == "émile"
    assert list(words.lowered().counts) == list(words.counts)


def test_chunking_preserves_text_boundaries_and_order():
    texts = ["a" * 7, "", "b" * 50, "c", "d" * 9, ""]
    chunks = [chunk.to_pylist() for chunk in chunk_texts(pa.array(texts), size=10)]
    assert len(chunks) > 2
    assert sum(chunks, []) == texts
