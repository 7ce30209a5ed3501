"""Normalize texts into templates with typed placeholders for numbers, units and names."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from remitweave.llm.stop_words import STOP_WORDS
from remitweave.llm.words import (
    WordSpans,
    split_at_offsets,
    is_digit,
    mix64,
    to_utf8_buffers,
    rolling_hashes,
)

WORD, NUMBER, UNIT, NAME = range(4)

# Spelled-out numbers. Any word that starts with a digit is also treated as a number.
NUMBER_WORDS = (
    """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion""".split()
)

# Units of length, mass, volume, time, currency and ratio. Plurals with an "s" suffix also match.
UNITS = """mm cm km millimeter millimetre centimeter centimetre meter metre kilometer kilometre
    inch inches foot feet ft yard mile mph
    mg kg gram kilogram ounce oz pound lb ton tonne
    ml liter litre cup pint quart gallon
    second minute hour day week month year
    cent dollar euro yen rupee peso usd eur gbp
    percent degree""".split()

# Gendered pronouns, which can change when a name is substituted.
PRONOUNS = "he she him her his hers himself herself".split()

# Chinese and Japanese are not space-delimited, so each character is tokenized as a word.
_UNSPACED_SCRIPT_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}]"
_MIN_UNSPACED_LEAD_BYTE = 0xE2


class Templates(NamedTuple):
    """A batch of texts tokenized into terms, each a single word or a multi-word placeholder.

    Attributes:
        places: index into `words` of each term's last word.
        kinds: type of each term (`WORD`, `NUMBER`, `UNIT` or `NAME`).
        values: hash of each lowercased term.
        reading: index of the tokenization variant returned by `readings`. Window keys never
            match across variants.
    """

    words: WordSpans
    places: np.ndarray
    kinds: np.ndarray
    values: np.ndarray
    reading: int

    @classmethod
    def readings(cls, texts: pa.Array) -> tuple[Templates, Templates]:
        """Return two tokenizations: fully templated, and word-level with names as ordinary words.

        A name is a sequence of capitalized words other than stop words, regardless of sentence
        position, so a passage has the same template standalone or embedded in another text. Names
        are identified by their last word, since the first may be capitalized only because it starts
        the sentence. Numbers are merged with subsequent number words ("twenty-five", "3 million").
        """
        if to_utf8_buffers(texts)[0].max(initial=0) >= _MIN_UNSPACED_LEAD_BYTE:
            texts = pc.replace_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN, r" \0 ")
        words = WordSpans.without_punctuation(texts)
        hashes = words.lowered().hashes()
        is_number_word = _is_in_vocabulary(hashes, NUMBER_WORDS)
        kinds = np.full(len(hashes), WORD, np.int8)
        kinds[_is_in_vocabulary(hashes, [*UNITS, *(f"{unit}s" for unit in UNITS)])] = (
            UNIT
        )
        kinds[is_digit(words.data[words.starts]) | is_number_word] = NUMBER
        word_level_templates = cls(
            words, np.arange(len(hashes)), kinds, hashes, reading=1
        )

        is_name = pc.utf8_is_title(split_at_offsets(words.data, words.starts)).to_numpy(
            zero_copy_only=False
        )
        is_name[is_name] = ~_is_in_vocabulary(hashes[is_name], STOP_WORDS)
        is_name &= kinds == WORD
        number_continuations = _is_continuation(words, kinds == NUMBER, is_number_word)
        is_term_end = np.ones(len(hashes), bool)
        is_term_end[
            np.append(_is_continuation(words, is_name, is_name), number_continuations)
            - 1
        ] = False
        term_ends = np.flatnonzero(is_term_end)

        is_name |= _is_in_vocabulary(hashes, PRONOUNS) & (kinds == WORD)
        term_kinds = np.where(is_name, np.int8(NAME), kinds)[term_ends]
        term_hashes = hashes[term_ends]
        np.add.at(
            term_hashes,
            np.searchsorted(term_ends, number_continuations),
            mix64(hashes[number_continuations - 1]),
        )
        return (
            cls(words, term_ends, term_kinds, term_hashes, reading=0),
            word_level_templates,
        )

    def text_sizes(self) -> np.ndarray:
        """Return, for each term, the term count of the text that contains it."""
        counts = np.diff(np.searchsorted(self.places, self.words.bounds))
        return np.repeat(counts, counts)

    def families(self) -> list[int]:
        """Return a hash per text, shared by consistent substitutions into the same template."""
        hashes = []
        for start, end in pairwise(np.searchsorted(self.places, self.words.bounds)):
            kinds = self.kinds[start:end]
            values = self.values[start:end]
            _, first_indices, inverse = np.unique(
                values, return_index=True, return_inverse=True
            )
            terms = np.where(
                kinds == WORD, values, first_indices[inverse].astype(np.uint64)
            )
            hashes.append(
                xxhash.xxh3_64_intdigest(kinds.tobytes() + terms.tobytes()) >> 1
            )
        return hashes

    def windows(
        self, size: int, ambiguous_only: bool = False, literal: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash key of each sliding window of `size` terms.

        Windows of mostly placeholders would match any list or table, so they are hashed by their
        literal values. With `ambiguous_only`, only those windows are returned, hashed by their
        placeholders instead. With `literal`, all windows are hashed by their literal values.
        """
        is_placeholder = self.kinds != WORD
        placeholder_hashes = mix64(np.arange(NAME + 1, dtype=np.uint64))
        keys = rolling_hashes(
            np.where(is_placeholder, placeholder_hashes[self.kinds], self.values), size
        )
        placeholder_cumsum = np.append(0, np.cumsum(is_placeholder))
        is_ambiguous = (
            2 * (placeholder_cumsum[size:] - placeholder_cumsum[: len(keys)]) > size + 2
        ) | literal
        row_indices = self.words.owners[self.places]
        starts = np.flatnonzero(row_indices[: len(keys)] == row_indices[size - 1 :])
        if ambiguous_only:
            starts = starts[is_ambiguous[starts]]
        elif is_ambiguous.any():
            keys[is_ambiguous] = rolling_hashes(self.values, size)[is_ambiguous]
        return starts, keys[starts].view(np.int64) ^ self.reading


def _is_continuation(
    words: WordSpans, before: np.ndarray, after: np.ndarray
) -> np.ndarray:
    """Return indices of `after` words joined to a preceding `before` word by a space or hyphen."""
    indices = np.flatnonzero(before[:-1] & after[1:]) + 1
    prev_ends = words.ends[indices - 1]
    is_adjacent = (words.starts[indices] == prev_ends + 1) & (
        words.owners[indices] == words.owners[indices - 1]
    )
    return indices[is_adjacent & np.isin(words.data[prev_ends], list(b" -"))]


def _is_in_vocabulary(word_hashes: np.ndarray, vocabulary: Iterable[str]) -> np.ndarray:
    vocabulary_hashes = WordSpans.between_spaces(
        pa.array([" ".join(vocabulary)])
    ).hashes()
    return pc.is_in(word_hashes, pa.array(vocabulary_hashes)).to_numpy(
        zero_copy_only=False
    )
