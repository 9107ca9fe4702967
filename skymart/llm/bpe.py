"""Byte-level BPE encoding and decoding, implemented as tree reductions.

Encodings form a monoid: the product of two encodings is the encoding of their concatenated bytes.
Each piece of text is therefore split in half recursively, and the encodings are joined bottom-up.

A join only changes tokens near the boundary, and can verify where the changes end. Two tokens are
*stable* if re-encoding their bytes yields the same two tokens. A sequence in which every adjacent
pair is stable is the encoding of its bytes: the first merge to cross a boundary between two of its
tokens would also be the best merge when that pair is encoded in isolation.
"""

import base64
import os
import re
import sys
from collections.abc import Callable, Mapping
from functools import partial
from heapq import heappop, heappush
from itertools import repeat
from operator import add
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame

from skymart.llm.batches import map_values
from skymart.llm.expressions import sanitise_text

# Pre-tokenization pattern of the public byte-level vocabularies. Each match is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_LEAF_BYTES = 6
_MAX_LEAF_TOKENS = 1024
_MAX_LINEAR_SCAN_BYTES = 64
_MAX_CACHE_BYTES = 2**25
_BYTES_PER_ENTRY = 110
_BYTES_PER_CHAR = 6

_NO_RANK = sys.maxunicode + 1
_SINGLE_BYTES = [bytes([value]) for value in range(256)]

# Token ids stored as a string's code points, which is compact and fast to slice, join and look up.
Tokens = str


def read_ranks(filename: str, directory: str | None = None) -> dict[bytes, int]:
    """Read a file with one base64 token and rank per line. `directory` defaults to $TOKENIZER_DIR."""
    lines = (
        Path(directory or os.environ["TOKENIZER_DIR"], filename)
        .read_bytes()
        .splitlines()
    )
    pairs = (line.split() for line in lines if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


def _build_pretokenizer(pattern: "regex.Pattern") -> Callable[[str], list[str]]:
    """Build a function that returns all matches of the pattern in a text.

    `re` is faster than `regex` but does not support Unicode properties. For `SPLIT_PATTERN`, they
    are expanded into explicit ranges using the definitions in `regex`. This fast path covers only
    the Basic Multilingual Plane (the first 65,536 code points), which `re` stores in a bitmap.
    """
    regex_findall = partial(pattern.findall, concurrent=False)
    if pattern.pattern != SPLIT_PATTERN:
        return regex_findall
    bmp_chars = "".join(map(chr, range(2**16)))
    letters, digits, spaces = (
        "".join(
            rf"\u{m.start():04x}-\u{m.end() - 1:04x}"
            for m in regex.finditer(char_class, bmp_chars)
        )
        for char_class in (r"\p{L}+", r"\p{N}+", r"\s+")
    )
    fast_findall = re.compile(
        f" [{letters}]+|[{letters}]+|'(?:s|t|re|ve|m|ll|d)| ?[{digits}]+"
        f"| ?[^{spaces}{letters}{digits}]+|[{spaces}]+(?![^{spaces}])|[{spaces}]+"
    ).findall

    def pretokenize(text: str) -> list[str]:
        if text.isascii() or len(text.encode("utf-16-le", "surrogatepass")) == 2 * len(
            text
        ):
            return fast_findall(text)
        return regex_findall(text)

    return pretokenize


class _BoundedCache(dict):
    """A memoization cache with a memory limit.

    When full, it evicts the newest half, since frequent keys tend to be among the first inserted.
    """

    def __init__(self, func: Callable):
        self._compute, self._bytes = func, 0

    def __missing__(self, key):
        if self._bytes > _MAX_CACHE_BYTES:
            while self._bytes > _MAX_CACHE_BYTES // 2:
                self._bytes -= _BYTES_PER_ENTRY + _BYTES_PER_CHAR * len(
                    self.popitem()[0]
                )
        self._bytes += _BYTES_PER_ENTRY + _BYTES_PER_CHAR * len(key)
        self[key] = value = self._compute(key)
        return value


class Tokenizer:
    """A byte-level BPE tokenizer. A token's id is also its rank, and lower ranks merge first."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each single byte."
            )
        if max(ranks.values()) > sys.maxunicode:
            raise ValueError(f"Ranks may not exceed {sys.maxunicode}.")
        self._ranks = dict(ranks)
        self._spellings = {rank: token for token, rank in ranks.items()}
        bytes_by_id = map(self._spellings.get, range(max(self._spellings) + 1))
        self._spellings_by_id = pa.array(bytes_by_id, pa.binary())
        self._pattern = regex.compile(pattern)
        self._split = _build_pretokenizer(self._pattern)
        self._leaves = _BoundedCache(self._merge)
        self._windows = _BoundedCache(self._merge_anew)
        self._pieces = _BoundedCache(self._encode_piece)

    def __reduce__(self):
        return type(self), (self._ranks, self._pattern.pattern)

    def ids_of(self, text: str) -> np.ndarray:
        """Encode text to token ids, with no handling of special tokens."""
        tokens = "".join(map(self._pieces.__getitem__, self._split(text)))
        return np.frombuffer(tokens.encode("utf-32-le", "surrogatepass"), "<i4")

    def bytes_of(self, ids: np.ndarray | None) -> bytes | None:
        """Decode token ids to bytes. Return None if `ids` is None or any id is null or unknown."""
        if ids is None:
            return None
        try:
            return self._concatenate(pa.array(ids, pa.int32()))
        except (LookupError, pa.ArrowInvalid):
            return None

    def reduce(self, data: bytes) -> Tokens:
        """Encode a byte string by recursively encoding each half and joining the results."""
        if len(data) <= _MAX_LEAF_BYTES:
            return self._leaves[data]
        middle = len(data) // 2
        if len(data) <= 2 * _MAX_LEAF_BYTES:
            return self.join(self._leaves[data[:middle]], self._leaves[data[middle:]])
        return self.join(self.reduce(data[:middle]), self.reduce(data[middle:]))

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Combine two encodings (the monoid product).

        Re-encodes a window around the boundary, doubling its size until both ends are stable.
        """
        reencoded, radius = self._windows, 1
        while True:
            window = left[-radius:] + right[:radius]
            merged = reencoded[window]
            if merged == window:
                return left + right
            prefix, suffix = left[:-radius], right[radius:]
            left_pair = prefix[-1:] + merged[0]
            right_pair = merged[-1] + suffix[:1]
            if (
                reencoded[left_pair] == left_pair
                and reencoded[right_pair] == right_pair
            ):
                return prefix + merged + suffix
            radius *= 2

    def _merge_anew(self, tokens: Tokens) -> Tokens:
        merged = self._merge(
            b"".join([self._spellings[ord(token)] for token in tokens])
        )
        return tokens if merged == tokens else merged

    def _merge(self, data: bytes) -> Tokens:
        """Run standard BPE: merge the lowest-ranked adjacent pair, leftmost first, until none remain."""
        if len(data) > _MAX_LINEAR_SCAN_BYTES:
            return self._merge_by_heap(data)
        get_rank = self._ranks.get
        parts = [_SINGLE_BYTES[value] for value in data]
        ranks = [*map(get_rank, map(add, parts, parts[1:]), repeat(_NO_RANK)), _NO_RANK]
        while (min_rank := min(ranks)) != _NO_RANK:
            idx = ranks.index(min_rank)
            parts[idx] = merged = parts[idx] + parts.pop(idx + 1)
            del ranks[idx]
            if idx:
                ranks[idx - 1] = get_rank(parts[idx - 1] + merged, _NO_RANK)
            if idx + 1 < len(parts):
                ranks[idx] = get_rank(merged + parts[idx + 1], _NO_RANK)
        return "".join(map(chr, map(get_rank, parts)))

    def _merge_by_heap(self, data: bytes) -> Tokens:
        """Run BPE with a min-heap, for inputs where a linear scan per merge would be too slow."""
        get_rank, size = self._ranks.get, len(data)
        token_end = list(range(1, size + 1))
        prev_start = list(range(-1, size))
        pairs = (
            (get_rank(data[start : start + 2]), start, start + 2)
            for start in range(size - 1)
        )
        heap = sorted(pair for pair in pairs if pair[0] is not None)
        while heap:
            _, start, end = heappop(heap)
            middle = token_end[start]
            if not start < middle < end or token_end[middle] != end:
                continue
            token_end[start], token_end[middle], prev_start[end] = end, 0, start
            if start and (rank := get_rank(data[prev_start[start] : end])) is not None:
                heappush(heap, (rank, prev_start[start], end))
            if (
                end < size
                and (rank := get_rank(data[start : token_end[end]])) is not None
            ):
                heappush(heap, (rank, start, token_end[end]))
        return "".join(
            [
                chr(get_rank(data[start:end]))
                for start, end in enumerate(token_end)
                if end
            ]
        )

    def _encode_piece(self, piece: str) -> Tokens:
        # A piece found in the vocabulary is a single token, even if no merge sequence produces it.
        data = piece.encode()
        return chr(self._ranks[data]) if data in self._ranks else self.reduce(data)

    def _concatenate(self, ids: pa.Array) -> bytes:
        if len(ids) <= _MAX_LEAF_TOKENS:
            # Arrow's `take` writes the selected values contiguously into a single buffer.
            token_bytes = self._spellings_by_id.take(ids)
            if token_bytes.null_count:
                raise LookupError("The vocabulary lacks one of these ids.")
            return token_bytes.buffers()[2][
                : token_bytes.total_values_length
            ].to_pybytes()
        middle = len(ids) // 2
        return self._concatenate(ids[:middle]) + self._concatenate(ids[middle:])


class _PickleByValue:
    """A wrapper that unpickles to the wrapped value, even where its class is not installed."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return cloudpickle.loads, (self._pickled,)


def _broadcast_tokenizer(rows: DataFrame, tokenizer: Tokenizer) -> Broadcast:
    """Broadcast the tokenizer so that each worker reuses it and its caches across tasks."""
    return rows.sparkSession.sparkContext.broadcast(_PickleByValue(tokenizer))


def encode(
    docs: DataFrame, tokenizer: Tokenizer, text: str = "text", output: str = "token_ids"
) -> DataFrame:
    """Add a column with the token ids of each document, without a shuffle.

    All rows are preserved, including duplicates. Null or empty text yields an empty array. An
    existing `output` column is overwritten. Memory usage scales only with the longest document.
    """
    tokenizer_bc = _broadcast_tokenizer(docs, tokenizer)
    ids = map_values(
        sanitise_text(text),
        lambda value: tokenizer_bc.value.ids_of(value),
        "array<int>",
    )
    return docs.withColumn(output, ids)


def decode(
    rows: DataFrame,
    tokenizer: Tokenizer,
    ids: str = "token_ids",
    output: str = "decoded",
) -> DataFrame:
    """Add a column of decoded bytes, which is null if the array is null or has a null or unknown id."""
    tokenizer_bc = _broadcast_tokenizer(rows, tokenizer)
    decoded = map_values(
        rows[ids], lambda value: tokenizer_bc.value.bytes_of(value), "binary"
    )
    return rows.withColumn(output, decoded)


def round_trip(
    docs: DataFrame, tokenizer: Tokenizer, text: str = "text", output: str = "tokens"
) -> DataFrame:
    """Encode and decode each document in one pass, handling edge cases as `encode` does.

    `output` is a struct with the fields `count`, `packed` (the ids as little-endian unsigned 32-bit
    integers, the format that training jobs memory-map) and `decoded`.
    """
    tokenizer_bc = _broadcast_tokenizer(docs, tokenizer)

    def encode_and_decode(value: str) -> tuple[int, bytes, bytes]:
        ids = tokenizer_bc.value.ids_of(value)
        return len(ids), ids.astype("<u4").tobytes(), tokenizer_bc.value.bytes_of(ids)

    result_schema = "struct<count: bigint, packed: binary, decoded: binary>"
    return docs.withColumn(
        output, map_values(sanitise_text(text), encode_and_decode, result_schema)
    )
