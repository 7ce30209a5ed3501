"""Find record boundaries in a byte range for every possible initial parser state.

Whether a comma or line feed ends a record depends on all preceding bytes: it may be inside a quoted
field, a string or a nested object. Since the parser has only a few states, each task scans its
range once per state, and `segments` then chains the scan results across the file. This module does
not parse values or validate records.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

CSV = "csv"
JSON_ARRAY = "json"
JSON_LINES = "jsonl"

# A record must stay within Spark's 2 GB limit per value, including while it is being decoded.
LONGEST_RECORD = 1 << 30

# Parser state for a file that is known to be unreadable.
INVALID_STATE = -1

BYTE_ORDER_MARK = "\ufeff".encode()

_LOOKAHEAD_BYTES = 1 << 16

# Prefixes that put the JSON scanner in each state: between values, in a string, and in an escape.
_JSON_STATE_PREFIXES = (b"", b'"', b'"\\')
_DEPTH_CHANGE = np.array([(byte in b"[{") - (byte in b"]}") for byte in range(256)])
_IS_STRUCTURAL_BYTE = np.array([byte in b"[]{}," for byte in range(256)])


class ScanResult(NamedTuple):
    """The result of scanning a byte range from one initial state.

    Attributes:
        state: the parser state at the end of the range; `depth` is the net change in nesting depth.
        count: the number of record starts; `first` and `second` are the first two file offsets.
        level: the nesting depth of those records, relative to the start of the range.
    """

    state: int
    count: int = 0
    first: int | None = None
    second: int | None = None
    depth: int = 0
    level: int = 0


class RangeScan(NamedTuple):
    """The scan results for a byte range, indexed by initial state.

    An unterminated CSV quote is treated as a literal character, so `at_last` holds the results to
    use when no later range has `can_close` set.
    """

    by_state: list[ScanResult]
    at_last: list[ScanResult] | None = None
    can_close: bool = False


def scan_range(form: str, file: pa.NativeFile, start: int, end: int) -> RangeScan:
    """Scan the byte range [`start`, `end`) of a file in the given format."""
    if form == JSON_ARRAY:
        return _scan_json_array(file.read_at(end - start, start), start)
    start, end = _align_to_lines(file, start, end)
    if end - start > LONGEST_RECORD:
        return RangeScan([ScanResult(INVALID_STATE)] * 2)
    data = file.read_at(end - start, start)
    if form == JSON_LINES:
        return RangeScan(
            [
                _build_scan_result(
                    0, start + _find_line_starts(np.frombuffer(data, np.uint8))
                )
            ]
        )
    if start == 0 and data.startswith(BYTE_ORDER_MARK):
        data = data.removeprefix(BYTE_ORDER_MARK)
        start = len(BYTE_ORDER_MARK)
    return _scan_csv(np.frombuffer(data, np.uint8), start)


def read_utf8_range(file: pa.NativeFile, start: int, end: int) -> bytes:
    """Read the complete UTF-8 characters that start within a byte range."""

    def next_char_boundary(offset: int) -> int:
        lookahead = (
            file.read_at(min(3, file.size() - offset), offset) if offset else b""
        )
        return offset + len(lookahead) - len(lookahead.lstrip(bytes(range(0x80, 0xC0))))

    start = next_char_boundary(start)
    return file.read_at(next_char_boundary(end) - start, start)


def _scan_json_array(content: bytes, start: int) -> RangeScan:
    """Scan a range of a JSON array, treating the comma before each element as its start."""
    if start == 0 and content.lstrip()[:1] not in b"[":
        return RangeScan([ScanResult(INVALID_STATE)])
    results = []
    for prefix in _JSON_STATE_PREFIXES:
        data = np.frombuffer(prefix + content, np.uint8)
        _, escaped = _find_odd_length_runs(data == ord("\\"))
        quotes = np.setdiff1d(
            np.flatnonzero(data == ord('"')), escaped, assume_unique=True
        )
        token_offsets = np.flatnonzero(_IS_STRUCTURAL_BYTE[data])
        token_offsets = token_offsets[np.searchsorted(quotes, token_offsets) % 2 == 0]
        depth_deltas = _DEPTH_CHANGE[data[token_offsets]]
        # Only commas at the minimum depth can separate top-level array elements.
        commas = token_offsets[depth_deltas == 0]
        levels = np.cumsum(depth_deltas)[depth_deltas == 0]
        level = int(levels.min()) if len(levels) else 0
        state = len(quotes) % 2 and 1 + (len(data) in escaped[-1:])
        result = _build_scan_result(
            state, start - len(prefix) + commas[levels == level]
        )
        results.append(result._replace(depth=int(depth_deltas.sum()), level=level))
    return RangeScan(results)


def _scan_csv(data: np.ndarray, start: int) -> RangeScan:
    """Scan a CSV range from both states: outside (0) and inside (1) a quoted field.

    Paired quotes do not change the state. An odd-length run of quotes toggles it after a comma or
    line feed. Anywhere else, the run resets it to 0, whether it closes a field or is a stray quote.
    """
    line_starts = _find_line_starts(data)
    padded = np.append(data, np.uint8(0))
    nonempty_starts = line_starts[
        padded[line_starts + (data[line_starts] == ord("\r"))] != ord("\n")
    ]
    run_starts, _ = _find_odd_length_runs(data == ord('"'))
    is_toggle = (run_starts == 0) | np.isin(data[run_starts - 1], list(b",\n"))
    toggles = np.cumsum(is_toggle)
    runs_before = np.searchsorted(run_starts, nonempty_starts)

    scan = RangeScan([], [], can_close=len(run_starts) > 0)
    for in_quotes in (0, 1):
        toggles_since_reset = toggles - np.maximum.accumulate(
            np.where(is_toggle, -in_quotes, toggles)
        )
        states = np.append(in_quotes, toggles_since_reset % 2)
        scan.by_state.append(
            _build_scan_result(
                states[-1], start + nonempty_starts[states[runs_before] == 0]
            )
        )
        states[-1] = 0
        scan.at_last.append(
            _build_scan_result(0, start + nonempty_starts[states[runs_before] == 0])
        )
    return scan


def _align_to_lines(file: pa.NativeFile, start: int, end: int) -> tuple[int, int]:
    """Return the start and end offsets of the lines that begin within a byte range."""

    def next_line_start(offset: int, limit: int) -> int:
        for pos in range(offset - 1, limit, _LOOKAHEAD_BYTES):
            if (
                index := file.read_at(min(_LOOKAHEAD_BYTES, limit - pos), pos).find(
                    b"\n"
                )
            ) >= 0:
                return pos + index + 1
        return limit

    start = start and next_line_start(start, end)
    limit = min(file.size(), end + LONGEST_RECORD)
    return start, next_line_start(end, limit) if start < end else end


def _find_line_starts(data: np.ndarray) -> np.ndarray:
    starts = np.append(0, np.flatnonzero(data == ord("\n")) + 1)
    return starts[starts < len(data)]


def _find_odd_length_runs(mask: np.ndarray) -> np.ndarray:
    """Return the start and exclusive end index of each odd-length run of True values."""
    runs = np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)
    return runs[(runs[:, 1] - runs[:, 0]) % 2 == 1].T


def _build_scan_result(state: int, record_starts: np.ndarray) -> ScanResult:
    return ScanResult(int(state), len(record_starts), *record_starts[:2].tolist())
