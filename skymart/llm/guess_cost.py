"""Estimate password guess counts by minimum-cost segmentation into patterns (Wheeler, 2016).

Costs are log10 of the number of guesses, so they are additive across consecutive segments.
"""

import re
from collections.abc import Iterator, Sequence
from math import comb, inf, log10
from typing import NamedTuple

# Common passwords and documentation placeholders, in roughly descending order of likelihood.
COMMON_WORDS = tuple("""
    password admin qwerty secret welcome login letmein test user pass root guest default changeme
    example sample dummy placeholder redacted hidden your my the here goes insert enter none null
    true false empty string value token key api required optional incorrect invalid missing wrong
    iloveyou monkey dragon master sunshine princess football baseball shadow summer winter hello
    """.split())

# US keyboard rows, unshifted and shifted. Each row is offset half a key right of the one above.
_KEYBOARD_ROWS = (
    ("1234567890-=", "!@#$%^&*()_+"),
    ("qwertyuiop[]", "QWERTYUIOP{}"),
    ("asdfghjkl;'", 'ASDFGHJKL:"'),
    ("zxcvbnm,./", "ZXCVBNM<>?"),
)
_KEY_POSITIONS = {
    key: (row, column, shifted)
    for row, layers in enumerate(_KEYBOARD_ROWS)
    for shifted, keys in enumerate(layers)
    for column, key in enumerate(keys)
}
_ADJACENT_KEY_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}

# Maps common leetspeak substitutions back to letters.
_LEET_TRANSLATION = str.maketrans("@4310$5!7", "aaeiossit")
_SEPARATORS = ("_", "-", ".", " ")

_YEAR = r"(?:19|20)\d\d"
_MONTH = r"(?:0[1-9]|1[0-2])"
_DAY = r"(?:0[1-9]|[12]\d|3[01])"
_DATE_PATTERN_TEMPLATE = (
    r"{y}([-/._]?){m}\1{d}|{d}([-/._]?){m}\2{y}|{m}([-/._]?){d}\3{y}"
)
# Date regexes, each paired with the number of values an attacker would try.
_DATE_PATTERNS = (
    (re.compile(_YEAR, re.ASCII), 200),
    (
        re.compile(
            _DATE_PATTERN_TEMPLATE.format(y=r"\d\d", m=_MONTH, d=_DAY), re.ASCII
        ),
        3 * 366 * 100,
    ),
    (
        re.compile(_DATE_PATTERN_TEMPLATE.format(y=_YEAR, m=_MONTH, d=_DAY), re.ASCII),
        3 * 366 * 200,
    ),
)

MAX_WORD_LENGTH = 20
_MAX_REPEAT_UNIT_LENGTH = 16
_MAX_KEYBOARD_WALK_LENGTH = 16

# Per-segment penalty: an attacker has to guess which of the five patterns comes next.
SEGMENT_COST = log10(5)


class Segment(NamedTuple):
    """A substring that matches a single pattern, with its guess cost."""

    pattern: str
    start: int
    end: int
    cost: float


def brute_force_cost(character: str) -> float:
    """Return the cost of brute-forcing one character, based on its character class."""
    if not character.isascii():
        return 2.0
    if character.isalpha():
        return log10(26 if character.islower() else 52)
    return 1.0 if character.isdigit() else log10(33)


class GuessCostEstimator:
    """Estimates guess costs using a ranked dictionary of `COMMON_WORDS` followed by `words`."""

    def __init__(self, words: Sequence[str] = ()):
        vocabulary = dict.fromkeys((*COMMON_WORDS, *words))
        self._ranks = {word: rank for rank, word in enumerate(vocabulary, 1)}

    def cheapest(self, value: str) -> tuple[float, list[str]]:
        """Return the cost and patterns of the minimum-cost segmentation, in linear time."""
        segments_by_start = [[] for _ in value]
        for segment in self.segments(value):
            segments_by_start[segment.start].append(segment)

        # best[i] holds the minimum cost of value[:i] and the start and pattern of its last segment.
        best = [(0.0, 0, "")] + [(inf, 0, "")] * len(value)
        brute_force_total, brute_force_start = inf, 0
        for position, character in enumerate(value):
            base_cost = best[position][0] + SEGMENT_COST
            if base_cost < brute_force_total:
                brute_force_total = base_cost
                brute_force_start = position
            brute_force_total += brute_force_cost(character)
            best[position + 1] = min(
                best[position + 1],
                (brute_force_total, brute_force_start, "brute_force"),
            )
            for pattern, _, end, cost in segments_by_start[position]:
                best[end] = min(best[end], (base_cost + cost, position, pattern))

        patterns, end = [], len(value)
        while end:
            _, end, pattern = best[end]
            patterns.append(pattern)
        return best[-1][0], patterns[::-1]

    def segments(self, value: str) -> Iterator[Segment]:
        """Yield all word, date, repeat and keyboard walk matches in the value. They may overlap."""
        for start in range(len(value)):
            yield from self._words(value, start)
            yield from _match_dates(value, start)
            yield from _match_keyboard_walks(value, start)
        yield from self._repeats(value)

    def _words(self, value: str, start: int) -> Iterator[Segment]:
        substring = value[start : start + MAX_WORD_LENGTH]
        normalised = substring.lower().translate(_LEET_TRANSLATION)
        for length in range(2, len(substring) + 1):
            if rank := self._ranks.get(normalised[:length]):
                word = substring[:length]
                substitutions = sum(not character.isalpha() for character in word)
                guesses = rank * _count_case_variants(word) * 2**substitutions
                yield Segment("word", start, start + length, log10(guesses))
                if value.startswith(_SEPARATORS, start + length):
                    guesses *= len(_SEPARATORS)
                    yield Segment("word", start, start + length + 1, log10(guesses))

    def _repeats(self, value: str) -> Iterator[Segment]:
        for length in range(1, min(_MAX_REPEAT_UNIT_LENGTH, len(value) // 2) + 1):
            for match in re.finditer(rf"(.{{{length}}})\1+", value, re.DOTALL):
                unit_cost = self.cheapest(match[1])[0] - SEGMENT_COST
                yield Segment(
                    "repeat", *match.span(), unit_cost + log10(len(match[0]) // length)
                )


def _count_case_variants(word: str) -> int:
    uppercase_count = sum(character.isupper() for character in word)
    if not uppercase_count:
        return 1
    if word.isupper() or (uppercase_count == 1 and word[0].isupper()):
        return 2
    return comb(len(word), uppercase_count)


def _match_dates(value: str, start: int) -> Iterator[Segment]:
    for regex, guesses in _DATE_PATTERNS:
        if match := regex.match(value, start):
            separator_variants = 1 if match[0].isdigit() else 4
            yield Segment(
                "date", start, match.end(), log10(guesses * separator_variants)
            )


def _match_keyboard_walks(value: str, start: int) -> Iterator[Segment]:
    """Yield keyboard walks, scored by starting key, length, direction changes and shift toggles."""
    guesses, direction = len(_KEY_POSITIONS), None
    for end in range(start + 2, min(start + _MAX_KEYBOARD_WALK_LENGTH, len(value)) + 1):
        prev_key = _KEY_POSITIONS.get(value[end - 2])
        next_key = _KEY_POSITIONS.get(value[end - 1])
        step = (
            prev_key
            and next_key
            and (next_key[0] - prev_key[0], next_key[1] - prev_key[1])
        )
        if step not in _ADJACENT_KEY_OFFSETS:
            return
        guesses *= (len(_ADJACENT_KEY_OFFSETS) if step != direction else 1) * (
            2 if prev_key[2] != next_key[2] else 1
        )
        direction = step
        if end - start >= 3:
            yield Segment("walk", start, end, log10(guesses * (end - start)))
