"""Vectorised NumPy hashing of words and n-grams over batches of texts."""

import sys
import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

# Kana and Han ideographs. These scripts have no spaces between words, so each character is a word.
_CJK_RANGES = ((0x3040, 0x30FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF))
_SINGLE_CHAR_WORD_FLAG = 1 << 24


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values with the bijective SplitMix64 output function."""
    values = values + _GOLDEN_GAMMA
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each sliding window of `length` consecutive hashes, indexed by start position."""
    count = max(len(hashes) - length + 1, 0)
    ngrams = np.zeros(count, np.uint64)
    for offset in range(length):
        ngrams *= _GOLDEN_GAMMA
        ngrams += hashes[offset : offset + count]
    return splitmix64(ngrams)


def to_code_points(text: str) -> np.ndarray:
    """Convert the text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.int32)


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run over which all key arrays are constant."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges given by `starts` and `lengths`."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


class CharacterLookupTable:
    """A lazily populated lookup table that memoises a character-to-non-negative-integer function."""

    def __init__(self, value_of: Callable[[str], int]):
        self._value_of = value_of
        self._values = None

    def __reduce__(self):
        return type(self), (self._value_of,)

    def __call__(self, text: str) -> np.ndarray:
        if self._values is None:
            self._values = np.full(sys.maxunicode + 1, -1, np.int32)
        code_points = to_code_points(text)
        values = self._values.take(code_points)
        if values.min(initial=0) >= 0:
            return values
        for code_point in np.unique(code_points[values < 0]).tolist():
            self._values[code_point] = self._value_of(chr(code_point))
        return self._values.take(code_points)


def _encode_word_character(character: str) -> int:
    if unicodedata.category(character)[0] not in "LMN":
        return 0
    is_cjk = any(low <= ord(character) <= high for low, high in _CJK_RANGES)
    return ord(character.casefold()[0]) + is_cjk * _SINGLE_CHAR_WORD_FLAG


_word_character_table = CharacterLookupTable(_encode_word_character)


@dataclass(frozen=True)
class Words:
    """The tokenised words of a batch of texts, stored in flat arrays.

    A word is a case-insensitive run of letters, marks and digits. Word `i` has hash `hashes[i]` and
    spans code points `starts[i]` to `ends[i]` (exclusive) of text `owners[i]`. The words of text
    `t` have indices `bounds[t]` to `bounds[t + 1]` (exclusive).
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> "Words":
        """Tokenise the texts and hash each word."""
        char_codes = _word_character_table(f" {' '.join(texts)} ")
        is_word_char = char_codes > 0
        is_joinable = is_word_char & (char_codes < _SINGLE_CHAR_WORD_FLAG)
        is_boundary = ~(is_joinable[1:] & is_joinable[:-1])
        starts = np.flatnonzero(is_word_char[1:] & is_boundary)
        ends = np.flatnonzero(is_word_char[:-1] & is_boundary)

        # A word's hash is derived from the sum of the hashes of its (position, character) pairs.
        lengths = ends - starts
        word_offsets = np.cumsum(lengths) - lengths
        positions = np.arange(lengths.sum()) - np.repeat(word_offsets, lengths)
        packed_chars = (positions << 32 | char_codes[is_word_char]).view(np.uint64)
        hashes = splitmix64(np.add.reduceat(splitmix64(packed_chars), word_offsets))

        text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        bounds = np.searchsorted(starts, text_starts)
        text_indices = np.repeat(np.arange(len(texts)), np.diff(bounds))
        return cls(
            hashes,
            starts - text_starts[text_indices],
            ends - text_starts[text_indices],
            text_indices,
            bounds,
        )

    def in_text(self, text: int) -> np.ndarray:
        """Return the word hashes of the text at index `text`."""
        return self.hashes[self.bounds[text] : self.bounds[text + 1]]

    def grams(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and start index of every n-gram of `length` words within a single text."""
        hashes = ngram_hashes(self.hashes, length)
        start_indices = np.flatnonzero(
            self.owners[: len(hashes)] == self.owners[length - 1 :]
        )
        return hashes[start_indices], start_indices
