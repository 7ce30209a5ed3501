"""The words of many texts at once, as NumPy arrays over their UTF-8 bytes. For use inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 1 << 20

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\pL\pN\pM]"


def chunk_texts(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Runs of whole texts of about `size` bytes, which keeps a task's working arrays small."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // size)) + 1
    for first, last in pairwise([0, *cuts.tolist(), len(texts)]):
        yield texts[first:last]
    # Workers outlive their tasks, and would each sit on the most memory that they ever needed.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def chunk_batches(
    batches: Iterator[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """As `chunks`, for rows with a `text` column."""
    for batch in batches:
        done = 0
        for texts in chunk_texts(batch["text"], size):
            yield batch.slice(done, len(texts))
            done += len(texts)


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each text begins, followed by where the last one ends."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_list(texts: pa.Array) -> list:
    """Strings or binary values as Python objects, far faster than `to_pylist`."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def split_at_offsets(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The strings that run from each start to the next, without copying the bytes."""
    offsets = pa.py_buffer(np.append(starts, len(data)))
    return pa.LargeStringArray.from_buffers(len(starts), offsets, pa.py_buffer(data))


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII white space."""
    return (data == 0x20) | _in_char_range(data, "\t", "\r")


def is_digit(data: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII digits."""
    return _in_char_range(data, "0", "9")


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, with the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def rolling_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every `size` consecutive hashes, at a cost that does not depend on `size`."""
    count = max(len(hashes) - size + 1, 0)
    powers = np.cumprod(np.full(len(hashes), _HASH_MULTIPLIER, np.uint64))
    inverse_powers = np.cumprod(
        np.full(count, pow(_HASH_MULTIPLIER, -1, 1 << 64), np.uint64)
    )
    sums = np.append(np.uint64(0), np.cumsum(hashes * powers))
    return mix64((sums[size:] - sums[:count]) * inverse_powers)


def window_coverage_mask(
    window_starts: np.ndarray, size: int, total: int
) -> np.ndarray:
    """Which of `total` words lie in at least one of the windows."""
    reach = np.zeros(total, np.int64)
    reach[window_starts] = window_starts + size
    return np.maximum.accumulate(reach) > np.arange(total)


class WordSpans:
    """Where the words of some texts lie. They are numbered through, from text to text.

    Attributes:
        data: the bytes of the texts, and `offsets` where each text begins in them.
        starts: each word's first byte, and `ends` the byte after its last.
        bounds: the number of each text's first word, followed by the number of words.
        counts: how many words each text has, and `owners` which text each word is in.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray):
        follows = np.zeros(len(data) + 1, bool)
        follows[1:-1] = in_word[1:] & in_word[:-1]
        follows[offsets] = False
        self.data, self.offsets = data, offsets
        self.starts = np.flatnonzero(in_word & ~follows[:-1])
        self.ends = np.flatnonzero(in_word & ~follows[1:]) + 1
        self.bounds = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.bounds)
        self.owners = np.repeat(np.arange(len(self.counts)), self.counts)

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> WordSpans:
        """Whatever stands between ASCII white space, unchanged."""
        data, offsets = to_utf8_buffers(texts)
        return cls(data, offsets, ~is_space(data))

    @classmethod
    def without_punctuation(cls, texts: pa.Array) -> WordSpans:
        """Runs of letters and digits of any script. A number like 1,250.75 is one word."""
        return cls._between_ascii_marks(
            pc.replace_substring_regex(texts, _NON_ASCII_PUNCTUATION, " ")
        )

    def lowered(self) -> WordSpans:
        """The words of `without_punctuation` in lower case, under the same numbers."""
        return self._between_ascii_marks(
            pc.utf8_lower(split_at_offsets(self.data, self.offsets[:-1]))
        )

    @classmethod
    def _between_ascii_marks(cls, texts: pa.Array) -> WordSpans:
        data, offsets = to_utf8_buffers(texts)
        digits = is_digit(data)
        in_number = np.zeros(len(data) + 1, bool)
        in_number[1:-2] = digits[:-2] & digits[2:]
        in_number[offsets] = in_number[offsets - 1] = False
        separators = in_number[:-1] & ((data == ord(".")) | (data == ord(",")))
        letters = _in_char_range(data | 0x20, "a", "z") | (data >= 0x80)
        return cls(data, offsets, letters | digits | separators)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self, leading_bytes: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of its first bytes."""
        starts, ends = self.starts, self.ends
        if leading_bytes:
            ends = np.minimum(ends, starts + leading_bytes)
        lengths = ends - starts
        padded = self.data.tobytes() + bytes(8)
        eight_from = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        hashes = mix64(eight_from[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        longer = np.flatnonzero(lengths > 8)
        hashes[longer] = mix64(hashes[longer] ^ eight_from[ends[longer] - 8])
        longest = np.flatnonzero(lengths > 16)
        spans = zip(starts[longest].tolist(), ends[longest].tolist())
        hashes[longest] = [
            xxhash.xxh3_64_intdigest(padded[start:end]) for start, end in spans
        ]
        return hashes + lengths.view(np.uint64) * np.uint64(_HASH_MULTIPLIER)

    def window_starts(self, size: int) -> np.ndarray:
        """The words at which `size` consecutive words of one text begin."""
        return np.flatnonzero(
            np.arange(len(self)) + size <= self.bounds[1:][self.owners]
        )

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Per text, the sum of one whole number or flag per word."""
        return np.diff(np.append(0, np.cumsum(values))[self.bounds])


def _in_char_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return (data >= ord(first)) & (data <= ord(last))
