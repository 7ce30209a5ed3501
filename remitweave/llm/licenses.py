"""License notice detection using conditional compression.

Text compresses better when the compressor is primed with similar text. Each block near a cue
keyword is compressed once per license template, with the template as a raw Zstandard dictionary,
and the templates are ranked by bytes saved. This is fast and tolerant of edits, but it barely
distinguishes version 2 from version 3, and a short notice can rank far below templates that
resemble the surrounding text. The ranking therefore only sets the order in which templates are
confirmed word by word. A template is skipped only if the block lacks its required words, or if it
cannot outscore an already confirmed notice.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from remitweave.llm.frames import compute_text_metrics
from remitweave.llm.license_texts import (
    AUXILIARIES,
    CONJUNCTIONS,
    CUE_PATTERN,
    DECISIVE_WORDS,
    CLAUSE_NEGATIONS,
    FILLERS,
    NEGATIONS,
    SYNONYMS,
    TEMPLATES,
)

MIN_SIMILARITY = 0.75

_COMPRESSION_LEVEL = 6
_CONTEXT_CHARS = 250
_BLOCK_WORDS = 400
_SLACK_WORDS = 12
_ONE_LINE_WORDS = 12
_FIXED_PHRASE_WORDS = 3
# Matches a list number at the start of a line (which is skipped), a word or a version number.
_WORD = re.compile(
    r"^\W{0,8}\d[.)]\s|([^\W\d_]+(['’][tT]\b)?|\d+(?:\.\d+)*)", re.MULTILINE
)
_CLAUSE_END = re.compile(r"[.,;:!?()]|\n\W*\n|\n\W*[A-Z][a-z]")
_PARENTHETICAL = re.compile(r"\s*(?:,[^.,;:!?()]{1,60},|\([^.;:!?()]{1,60}\))")
_SPDX_TAG = re.compile(r"SPDX-Licen[sc]e-Identifier:?", re.IGNORECASE)
_SPDX_ID = re.compile(
    r"[\s(]*(\w+(?:[.-]\w+)*)\+?(?: +WITH +[\w.-]+)?[ )]*(OR\b|AND\b)?", re.I
)
_RESULT_SCHEMA = (
    "license string, license_cue boolean, notices array<struct<license: string, start: long, "
    "end: long, saved_bytes: int, similarity: double, differences: array<string>>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    cue_pattern: str = CUE_PATTERN,
) -> DataFrame:
    """Add all confirmed `notices` in text order, the document's `license`, and `license_cue`.

    Args:
        templates: (license name, template text) pairs. A license may have several templates.
        cue_pattern: a case-insensitive regex that must match part of every template.

    Each notice has a `license`, `start` and `end` offsets in code points, `saved_bytes`, its
    word-level `similarity` to the template, and `differences` formatted as "template -> found".
    The document's license comes from its longest notice, with ties going to the first. It is null
    if there are no notices, as with null or empty text; `license_cue` then indicates whether the
    document is worth reviewing.
    """

    def scan_batch(texts: pa.Array) -> dict[str, list]:
        scanner = _Scanner(templates, cue_pattern)
        has_cue = pc.match_substring_regex(
            texts, cue_pattern, ignore_case=True
        ).to_pylist()
        notices = [
            scanner.scan(text.as_py()) if cue else []
            for text, cue in zip(texts, has_cue)
        ]
        longest = [
            max(doc_notices, key=lambda n: n.end - n.start, default=[None])
            for doc_notices in notices
        ]
        return {
            "license": [n[0] for n in longest],
            "license_cue": has_cue,
            "notices": notices,
        }

    return docs.withColumns(compute_text_metrics(scan_batch, _RESULT_SCHEMA))


class _Notice(NamedTuple):
    license: str
    start: int
    end: int
    saved_bytes: int
    similarity: float
    differences: list[str]


class _Word(str):
    """A normalized word. `opens` is true if it starts a clause."""

    def __new__(cls, value: str, opens: bool = False) -> _Word:
        word = super().__new__(cls, value)
        word.opens = opens
        return word


class _Template:
    """A license template's normalized words and a compressor that uses them as its dictionary."""

    def __init__(
        self, name: str, wording: str, baseline_compressor: zstandard.ZstdCompressor
    ):
        self.name = name
        self.words = _words(wording, 0, len(wording))[0]
        content = " ".join(self.words).encode()
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        self.compress = zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL, dict_data=dictionary
        ).compress
        self.most_saved = max(
            len(baseline_compressor.compress(content)) - len(self.compress(content)), 1
        )
        self.is_one_line = len(self.words) <= _ONE_LINE_WORDS
        self.decisive = set(filter(_is_decisive, self.words))
        self.decisive |= set(self.words) - FILLERS if self.is_one_line else set()

    def may_be_among(self, vocabulary: set[str]) -> bool:
        """Return False only if no text built from `vocabulary` can match this template."""
        if not self.decisive <= vocabulary:
            return False
        n_shared = sum(word in vocabulary for word in self.words)
        return (
            n_shared > 0
            and 2 * n_shared / (len(self.words) + n_shared) >= MIN_SIMILARITY
        )


class _Scanner:
    def __init__(self, templates: Sequence[tuple[str, str]], cue_pattern: str):
        self._cues = re.compile(cue_pattern, re.IGNORECASE)
        self._plain = zstandard.ZstdCompressor(_COMPRESSION_LEVEL)
        self._templates = [
            _Template(name, wording, self._plain) for name, wording in templates
        ]
        self._overlap = (
            max((len(t.words) for t in self._templates), default=0) + 2 * _SLACK_WORDS
        )

    def scan(self, text: str) -> list[_Notice]:
        """Return the notices in a text, keeping the higher-scoring one when two overlap."""
        notices = []
        for start, end in self._regions(text):
            words, spans = _words(text, start, end)
            candidates = [
                notice
                for offset in range(0, len(words), _BLOCK_WORDS)
                for notice in self._scan_block(
                    words, offset, offset + _BLOCK_WORDS + self._overlap
                )
            ]
            covered: set[int] = set()
            for notice in sorted(candidates, key=_score_notice, reverse=True):
                if covered.isdisjoint(range(notice.start, notice.end)):
                    covered.update(range(notice.start, notice.end))
                    first_span = spans[notice.start]
                    last_span = spans[notice.end - 1]
                    notices.append(
                        notice._replace(start=first_span[0], end=last_span[1])
                    )
        return sorted(notices, key=lambda notice: notice.start)

    def _regions(self, text: str) -> list[list[int]]:
        """Return the character ranges around cue matches, merging any that overlap or touch."""
        regions: list[list[int]] = []
        for cue in self._cues.finditer(text):
            start = max(cue.start() - _CONTEXT_CHARS, 0)
            end = cue.end() + _CONTEXT_CHARS
            if regions and start <= regions[-1][1]:
                regions[-1][1] = end
            else:
                regions.append([start, end])
        return regions

    def _scan_block(self, words: list[str], start: int, end: int) -> Iterator[_Notice]:
        """Yield the best confirmed notice in `words[start:end]`, then repeat on each side of it."""
        stack = [(start, min(end, len(words)))]
        while stack:
            start, end = stack.pop()
            best, best_score = None, 0.0
            for saved_bytes, template in self._rank(words[start:end]):
                # A template's word count is an upper bound on the score of its notices.
                if len(template.words) > best_score:
                    notice = _find_notice(template, saved_bytes, words, start, end)
                    if notice and _score_notice(notice) > best_score:
                        best, best_score = notice, _score_notice(notice)
            if best:
                yield best
                stack += [(start, best.start), (best.end, end)]

    def _rank(self, words: list[str]) -> list[tuple[int, _Template]]:
        """Rank candidate templates by bytes saved times the fraction of their maximum savings."""
        text, vocabulary = " ".join(words), set(words)
        if not self._cues.search(text):
            return []
        block = text.encode()
        baseline_size = len(self._plain.compress(block))
        candidates = (
            template
            for template in self._templates
            if template.may_be_among(vocabulary)
        )
        savings = [
            (baseline_size - len(template.compress(block)), template)
            for template in candidates
        ]
        return sorted(
            savings, key=lambda pair: -pair[0] * abs(pair[0]) / pair[1].most_saved
        )


def _words(
    text: str, start: int, end: int
) -> tuple[list[_Word], list[tuple[int, int]]]:
    """Tokenize a range of text into normalized words and their character spans."""
    words = []
    spans = []
    prev_end = start
    parenthetical_end = start
    while match := _WORD.search(text, start, end):
        start = match.end()
        if tag := _SPDX_TAG.match(text, match.start()):
            tokens = list(_tokenize_spdx_expression(text, tag))
        else:
            normalized = (
                "not" if match[2] else (match[1] or "").lower().removesuffix(".0")
            )
            gap = max(prev_end, parenthetical_end), min(match.start() + 2, match.end())
            clause_end = _CLAUSE_END.search(text, *gap)
            word = _Word(
                SYNONYMS.get(normalized, normalized),
                bool(clause_end) or normalized in CONJUNCTIONS,
            )
            tokens = [(word, match.span())] if word else []
            negates_verb = word in CLAUSE_NEGATIONS and (
                match[2] or not AUXILIARIES.isdisjoint(words[-1:])
            )
            if negates_verb and (
                parenthetical := _PARENTHETICAL.match(text, match.end())
            ):
                parenthetical_end = parenthetical.end()
        for word, span in tokens:
            words.append(word)
            spans.append(span)
            start = prev_end = span[1]
    return words, spans


def _tokenize_spdx_expression(
    text: str, tag: re.Match
) -> Iterator[tuple[_Word, tuple[int, int]]]:
    """Tokenize an SPDX expression as if each id had its own tag. Each id is a single token."""
    start = tag.start()
    id_match = _SPDX_ID.match(text, tag.end())
    while id_match:
        spdx_id = id_match[1].lower().removesuffix("-only").removesuffix("-or-later")
        for word in (
            _Word("spdx", opens=True),
            _Word("license"),
            _Word(f"id:{spdx_id}"),
        ):
            yield word, (start, id_match.end(1))
        id_match = id_match[2] and _SPDX_ID.match(text, id_match.end())
        start = id_match and id_match.start(1)


def _is_negated(words: list[_Word], start: int) -> bool:
    """Return whether the notice at word index `start` is negated earlier in its clause."""
    for i in range(start, max(start - _SLACK_WORDS, 0), -1):
        if words[i].opens:
            break
        if words[i - 1] in (
            NEGATIONS | CLAUSE_NEGATIONS if i == start else CLAUSE_NEGATIONS
        ):
            return True
    return False


def _score_notice(notice: _Notice) -> float:
    return (notice.end - notice.start) * notice.similarity**2


def _is_decisive(word: str) -> bool:
    return word in DECISIVE_WORDS or word[0].isdigit()


def _find_notice(
    template: _Template, saved_bytes: int, words: list[str], start: int, end: int
) -> _Notice | None:
    """Try to confirm a template around its longest match; on failure, search either side of it."""
    expected, stack = template.words, [(start, end)]
    while stack:
        low, high = stack.pop()
        if not template.may_be_among(set(words[low:high])):
            continue
        anchor = SequenceMatcher(
            None, expected, words[low:high], autojunk=False
        ).find_longest_match()
        slack = min(len(expected), _SLACK_WORDS) if anchor.size < len(expected) else 0
        aligned_start = low + anchor.b - anchor.a
        window_start = max(aligned_start - slack, start)
        window_end = min(aligned_start + len(expected) + slack, end)
        if notice := _confirm_notice(
            template, saved_bytes, words, window_start, window_end
        ):
            return notice
        stack += [(low + anchor.b + anchor.size, high), (low, low + anchor.b)]
    return None


def _confirm_notice(
    template: _Template, saved_bytes: int, words: list[str], start: int, end: int
) -> _Notice | None:
    """Align a template with `words[start:end]` and return a notice if the match is valid."""
    expected = template.words
    window = words[start:end]
    opcodes = SequenceMatcher(None, expected, window, autojunk=False).get_opcodes()
    equal_spans = [(low, high) for op, _, _, low, high in opcodes if op == "equal"]
    if not equal_spans:
        return None

    match_start = equal_spans[0][0]
    match_end = equal_spans[-1][1]
    changes = [
        (expected[a:b], window[max(c, match_start) : min(d, match_end)])
        for _, a, b, c, d in opcodes
    ]
    changes = [(old, new) for old, new in changes if old != new]
    similarity = (
        2
        * sum(b - a for a, b in equal_spans)
        / (len(expected) + match_end - match_start)
    )
    changed_words = {word for old, new in changes for word in old + new}
    is_altered = any(map(_is_decisive, changed_words))
    is_altered |= any(template.decisive.intersection(old) for old, _ in changes)
    if template.is_one_line:
        # A truncated license name must end its clause; otherwise it is a prefix of another name.
        clause_continues = any(
            not word.opens for word in words[start + match_end : start + match_end + 1]
        )
        is_altered |= clause_continues and window[match_end - 1] != expected[-1]
        is_altered |= len(expected) <= _FIXED_PHRASE_WORDS and bool(changes)
    can_be_negated = template.is_one_line or expected[0] == "licensed"
    is_negated = can_be_negated and _is_negated(words, start + match_start)
    if similarity < MIN_SIMILARITY or is_altered or is_negated:
        return None
    differences = [
        f"{' '.join(old)} -> {' '.join(new)}".strip() for old, new in changes
    ]
    return _Notice(
        template.name,
        start + match_start,
        start + match_end,
        saved_bytes,
        similarity,
        differences,
    )
