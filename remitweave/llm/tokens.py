"""Batch tokenization that encodes each distinct word only once per batch."""

from __future__ import annotations

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from remitweave.llm.words import as_list, split_at_offsets, is_space, to_utf8_buffers

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Pre-tokenization pattern that a byte-level tokenizer applies before BPE merges.
_BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_MAX_FAST_PATH_WORD_LENGTH = 1000
_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer's JSON definition, defaulting to the byte-level BPE in `TOKENIZER_DIR`."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        "utf-8"
    )


class Encoder:
    """Fast batch encoder producing the ids of `Tokenizer.encode(text, add_special_tokens=False)`.

    A standard byte-level BPE never merges a word with the whitespace that follows it, so texts are
    split at those boundaries and each distinct segment is encoded once. Eligible segments take a
    fast path: a single call to `tiktoken`, loaded with the same vocabulary. The rest fall back to
    the original tokenizer. Other tokenizer types encode each text without splitting.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._added = [token["content"] for token in config.get("added_tokens", ())]
        self._merger = None
        if _is_plain_byte_bpe(config):
            ranks = _byte_ranks(config["model"]["vocab"], self._added)
            self._merger = tiktoken.Encoding(
                "words",
                pat_str=_BYTE_LEVEL_SPLIT,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
            self._token_bytes[list(ranks.values())] = list(map(len, ranks))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text start offsets, ending with the total count."""
        if self._merger is None:
            encoded = self._one_by_one(texts)
            return encoded.values.to_numpy(), encoded.offsets.to_numpy()
        data, offsets = to_utf8_buffers(texts)
        is_start = np.zeros(len(data) + 1, bool)
        space_offsets = np.flatnonzero(is_space(data))
        is_start[space_offsets] = _is_word_end(data, space_offsets)
        is_start[offsets] = True
        starts = np.flatnonzero(is_start[:-1])
        segments = split_at_offsets(data, starts).dictionary_encode()
        encoded = self._encode_distinct(segments.dictionary).take(segments.indices)
        token_offsets = encoded.offsets.to_numpy()[np.searchsorted(starts, offsets)]
        return encoded.values.to_numpy(), token_offsets

    def _encode_distinct(self, segments: pa.Array) -> pa.Array:
        data, offsets = to_utf8_buffers(segments)
        use_fast_path = is_space(data[offsets[:-1]]) & _is_word_end(data, offsets[1:])
        use_fast_path &= np.diff(offsets) <= _MAX_FAST_PATH_WORD_LENGTH
        for token in self._added:
            use_fast_path &= ~pc.match_substring(segments, token).to_numpy(
                zero_copy_only=False
            )
        encoded = [
            self._all_at_once(segments.filter(use_fast_path)),
            self._one_by_one(segments.filter(~use_fast_path)),
        ]
        indices = (
            np.where(
                use_fast_path,
                np.cumsum(use_fast_path),
                use_fast_path.sum() + np.cumsum(~use_fast_path),
            )
            - 1
        )
        return pa.concat_arrays(encoded).take(indices)

    def _all_at_once(self, segments: pa.Array) -> pa.Array:
        """Encode concatenated segments. Each must start with whitespace and end at a word end."""
        data, offsets = to_utf8_buffers(segments)
        ids = self._merger.encode_to_numpy(data.tobytes().decode())
        token_ends = np.cumsum(self._token_bytes[ids])
        return pa.LargeListArray.from_arrays(
            np.searchsorted(token_ends, offsets, "right"), ids
        )

    def _one_by_one(self, segments: pa.Array) -> pa.Array:
        encode = self._tokenizer.encode
        ids = [
            np.uint32(encode(segment, add_special_tokens=False).ids)
            for segment in as_list(segments)
        ]
        return pa.array(ids, _TOKEN_IDS_TYPE)


def _is_plain_byte_bpe(config: dict) -> bool:
    """Check for a byte-level BPE with standard pre-tokenization and merges in token id order."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or any(map(model.get, unsupported_options))
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token["rstrip"] or any(map(str.isspace, token["content"]))
            for token in config.get("added_tokens", ())
        )
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return merged_ids == sorted(merged_ids) and all(
        chr(code_point) in model["vocab"] for code_point in _unicode_to_byte_map()
    )


def _unicode_to_byte_map() -> dict[int, int]:
    """Map each code point in a byte-level vocabulary to the byte it represents."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(0x100)) - set(printable))
    return dict(zip(printable, printable)) | dict(enumerate(non_printable, start=0x100))


def _byte_ranks(
    vocabulary: dict[str, int], added_tokens: list[str]
) -> dict[bytes, int]:
    byte_decoder = _unicode_to_byte_map()
    return {
        token.translate(byte_decoder).encode("latin-1"): token_id
        for token, token_id in vocabulary.items()
        if token not in added_tokens
    }


def _is_word_end(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of offsets whose preceding character is guaranteed not to be whitespace."""
    last_byte = data.take(offsets - 1, mode="clip")
    is_end = last_byte > 0x20
    non_ascii_indices = np.flatnonzero(last_byte >= 0x80)
    # All non-ASCII whitespace has a UTF-8 lead byte of C2, E1, E2 or E3.
    second_last, third_last = (
        data.take(offsets[non_ascii_indices] - lookback, mode="clip")
        for lookback in (2, 3)
    )
    is_end[non_ascii_indices] = (second_last != 0xC2) & (
        (third_last < 0xE1) | (third_last > 0xE3)
    )
    return is_end
