"""Secret detection based on regex patterns and estimated guessing cost.

Matches of the three base patterns are always reported. In addition, a value in a credential
context, such as after "the password is", is reported if it is hard to guess. The attack dictionary
contains the corpus's most frequent words, so prose and placeholders in any of its languages get a
low guessing cost.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.llm.batches import map_values
from skymart.llm.expressions import sanitise_text
from skymart.llm.guess_cost import MAX_WORD_LENGTH, GuessCostEstimator
from skymart.operators.materialize import materialize

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "credential")

_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_MIN_VALUE_LENGTH = 6
_TOKEN_PATTERNS = {
    "access": re.compile("AKIA[A-Z0-9]{16,}"),
    "hex": re.compile("[0-9a-f]{24,}"),
}

# Credential context regexes, valid in both Python and Java. Only one group matches: the value.
_KEY_NAME_PATTERN = "(?:pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|(?:api|access|private)[_-]?key)"
_SEPARATOR_PATTERN = (
    r"""(?:[_-]?key)?["']?(?:[ \t]*+(?::=|=>|[:=])[ \t]*+|[ ](?:is|was):?[ ])"""
)
_VALUE_PATTERN = r"""(?:"([^"\n]++)"|'([^'\n]++)'|([^\s"']++))"""
_URL_PASSWORD_PATTERN = r"://[^\s:/@]++:([^\s/@]++)@"
_CONTEXT_PATTERN = re.compile(
    f"(?i)(?:{_KEY_NAME_PATTERN}{_SEPARATOR_PATTERN}|--{_KEY_NAME_PATTERN} |bearer ){_VALUE_PATTERN}|{_URL_PASSWORD_PATTERN}",
    re.ASCII,
)

# Fast prefilter: every context or assignment match contains one of these substrings.
_CONTEXT_KEYWORDS = (
    "pass",
    "pwd",
    "secret",
    "token",
    "credential",
    "key",
    "bearer",
    "://",
)

# Values that only reference a secret: variables, template placeholders, function calls and URLs.
_REFERENCE_PATTERN = re.compile(
    r"\$\{.*|\$[A-Z_]+|\{.*|<.*|%\w+%|[\w.]+[(\[].*|\w+://.*", re.ASCII
)

_SPAN_SCHEMA = "struct<kind: string, start: int, end: int, log10_guesses: double, patterns: array<string>>"


@dataclass(frozen=True)
class _SecretScanner:
    pricing: GuessCostEstimator
    min_log10_guesses: float

    def spans(self, text: str) -> list[tuple]:
        secret_spans = [
            (kind, *match.span(), None, None)
            for kind, pattern in _TOKEN_PATTERNS.items()
            for match in pattern.finditer(text)
        ]
        lowercase_text = text.lower()
        if any(keyword in lowercase_text for keyword in _CONTEXT_KEYWORDS):
            secret_spans += self._in_context(text)
        return sorted(secret_spans, key=lambda span: (span[1], KINDS.index(span[0])))

    def _in_context(self, text: str) -> Iterator[tuple]:
        assignment_ends = {}
        for match in _ASSIGNMENT_PATTERN.finditer(text):
            if len(match[2]) >= _MIN_VALUE_LENGTH:
                assignment_ends[match.start(2)] = match.end(2)
                yield "assign", *match.span(), *self.pricing.cheapest(match[2])
        for match in _CONTEXT_PATTERN.finditer(text):
            start = match.start(match.lastindex)
            value = match[match.lastindex]
            if match.end(match.lastindex) == match.end():
                value = value.rstrip(".,;:)")
            end = start + len(value)
            if len(value) < _MIN_VALUE_LENGTH or end <= assignment_ends.get(start, 0):
                continue
            log10_guesses, patterns = self.pricing.cheapest(value)
            if (
                log10_guesses >= self.min_log10_guesses
                and not _REFERENCE_PATTERN.fullmatch(value)
            ):
                yield "credential", start, end, log10_guesses, patterns


def get_frequent_words(
    docs: DataFrame, max_words: int = 30_000, text: str = "text"
) -> list[str]:
    """Return up to `max_words` of the most frequent words, lowercased, in descending frequency.

    Ties are included or excluded together, so a frequency cutoff can filter words on the executors.
    Values in a credential context are not counted, to keep widely copied passwords out of the list.
    """
    prose = F.lower(
        F.regexp_replace(sanitise_text(text), _CONTEXT_PATTERN.pattern, " ")
    )
    words = docs.select(F.explode(F.split(prose, r"\P{L}+")).alias("word"))
    word_counts = (
        words.filter(F.length("word").between(2, MAX_WORD_LENGTH))
        .groupBy("word")
        .count()
    )
    word_counts = materialize(word_counts)
    histogram = word_counts.groupBy(F.col("count").alias("frequency")).count()
    cutoff, cumulative_words = 0, 0
    for frequency, num_words in histogram.orderBy(F.desc("frequency")).take(
        max_words + 1
    ):
        cumulative_words += num_words
        if cumulative_words > max_words:
            cutoff = frequency
            break
    frequent_words = word_counts.filter(F.col("count") > cutoff).orderBy(
        F.desc("count"), "word"
    )
    return [row.word for row in frequent_words.take(max_words)]


def find_secrets(
    docs: DataFrame,
    words: Sequence[str] = (),
    min_log10_guesses: float = 7.0,
    text: str = "text",
    output: str = "secrets",
) -> DataFrame:
    """Add an array of the secrets in each full text, sorted by start offset and then `KINDS` order.

    Each secret has a `kind`, a `start` and an exclusive `end` in code points. An `assign` span
    covers the key name and the value; a `credential` span covers only the value. Both also have
    `log10_guesses` and the `patterns` of the lowest-cost segmentation, assuming a dictionary attack
    that tries `words` in order.

    All rows are preserved, including duplicates, and no shuffle is needed. Null or empty texts have
    no secrets. Runtime is linear in text length. An existing `output` column is overwritten.
    """
    scanner = _SecretScanner(GuessCostEstimator(words), min_log10_guesses)
    return docs.withColumn(
        output, map_values(sanitise_text(text), scanner.spans, f"array<{_SPAN_SCHEMA}>")
    )
