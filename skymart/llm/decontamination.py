"""Detect benchmark items in documents by approximate matching on word-level edit distance.

An item that allows k edits is split into k + 1 pieces, so any match contains one piece unchanged.
Exact hits on the pieces locate candidate windows, and Myers's bit-parallel algorithm (1999)
computes the edit distance within them. No match within the edit limit is missed. Edits insert,
delete or substitute whole words; case, punctuation and whitespace are ignored.

Thousands of items may share a piece, such as an instruction, so candidates first go through a
bigram count filter: one edit breaks at most two of an item's word bigrams, so a text missing more
than 2k of them cannot contain the item (Jokinen and Ukkonen, 1991).
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymart.llm.batches import map_slices
from skymart.llm.expressions import sanitise_text
from skymart.llm.hashing import Words, ngram_hashes, expand_ranges
from skymart.operators.materialize import materialize

_PIECE_HASH_BITS = 22
_BIGRAM_HASH_BITS = 20
_LEAKS_SCHEMA = (
    "array<struct<item_id: bigint, edits: int, item_words: int, start: int, end: int>>"
)

# Maps a piece hash to the word indices at which that piece starts in one text.
Hits = dict[int, list[int]]


def iter_edit_distances(
    pattern: Sequence[int], text: Sequence[int], anchored: bool = False
) -> Iterator[int]:
    """Yield the minimum edit distance from `pattern` to a substring ending at each `text` position.

    If `anchored`, the substring must start at the first symbol. The bit vectors `vp` and `vn` mark
    vertical deltas of +1 and -1 in the current column of the edit distance matrix. `hp` and `hn`
    mark the horizontal deltas, and `d0` marks diagonal deltas of zero.
    """
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    vp, vn, distance = full_mask, 0, len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        d0 = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
        hp, hn = vn | ~(d0 | vp), d0 & vp
        distance += bool(hp & high_bit) - bool(hn & high_bit)
        hp, hn = hp << 1 | anchored, hn << 1
        vp = (hn | ~(d0 | hp)) & full_mask
        vn = d0 & hp & full_mask
        yield distance


def _hash_to_slots(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


def _bigram_slots(word_hashes: np.ndarray) -> np.ndarray:
    return _hash_to_slots(ngram_hashes(word_hashes, 2), _BIGRAM_HASH_BITS).astype(
        np.int32
    )


def _pieces(word_hashes: np.ndarray, max_edits: int) -> Iterator[tuple[int, int, int]]:
    """Split an item into `max_edits` + 1 pieces and yield the hash, offset and length of each."""
    boundaries = [len(word_hashes) * i // (max_edits + 1) for i in range(max_edits + 2)]
    for start, end in pairwise(boundaries):
        yield int(
            ngram_hashes(word_hashes[start:end], end - start)[0]
        ), start, end - start


class _BenchmarkBlock:
    """Index over a block of benchmark items, with pieces sorted by hash and a flat bigram array."""

    def __init__(self, items: Sequence[tuple[int | None, str]], error_rate: float):
        tokenised_items = (
            (item_id, Words.of([text]).hashes) for item_id, text in items
        )
        self._items = [
            (item_id, word_hashes, int(round(error_rate * len(word_hashes), 9)))
            for item_id, word_hashes in tokenised_items
            if len(word_hashes)
        ]
        pieces = (
            (piece_hash, item_index, length)
            for item_index, (_, word_hashes, max_edits) in enumerate(self._items)
            for piece_hash, _, length in _pieces(word_hashes, max_edits)
        )
        pieces = np.sort(
            np.fromiter(pieces, [("hash", "u8"), ("item", "i4"), ("length", "i4")])
        )
        self._hashes = pieces["hash"].copy()
        self._owners = pieces["item"].copy()
        self._lengths = np.unique(pieces["length"]).tolist()
        self._maybe_piece = np.zeros(2**_PIECE_HASH_BITS, bool)
        self._maybe_piece[_hash_to_slots(self._hashes, _PIECE_HASH_BITS)] = True

        bigrams = [_bigram_slots(word_hashes) for _, word_hashes, _ in self._items]
        self._pairs = np.concatenate([np.empty(0, np.int32), *bigrams])
        self._pair_bounds = np.cumsum([0, *map(len, bigrams)])
        self._budgets = np.array([max_edits for _, _, max_edits in self._items], int)

    def leaks(self, texts: Sequence[str]) -> list[list[tuple]]:
        """Return, for each text, the best match of every item it contains."""
        words = Words.of(texts)
        leaks_by_text = [[] for _ in texts]
        for text_index, hits in self._hits(words).items():
            for item_index in self._suspects(words.in_text(text_index), hits):
                if leak := self._verify(words, text_index, item_index, hits):
                    leaks_by_text[text_index].append(leak)
        return leaks_by_text

    def _hits(self, words: Words) -> dict[int, Hits]:
        """Return exact piece hits keyed by text index, omitting texts that have none."""
        hits = defaultdict(lambda: defaultdict(list))
        for length in self._lengths:
            ngrams, starts = words.grams(length)
            maybe_hit = self._maybe_piece[_hash_to_slots(ngrams, _PIECE_HASH_BITS)]
            ngrams = ngrams[maybe_hit]
            starts = starts[maybe_hit]
            is_hit = (
                self._hashes.take(np.searchsorted(self._hashes, ngrams), mode="clip")
                == ngrams
            )
            for piece_hash, start in zip(
                ngrams[is_hit].tolist(), starts[is_hit].tolist(), strict=True
            ):
                hits[words.owners[start]][piece_hash].append(start)
        return hits

    def _suspects(self, word_hashes: np.ndarray, hits: Hits) -> list[int]:
        """Return the indices of items that have a piece hit and pass the bigram count filter."""
        piece_hashes = np.fromiter(hits, np.uint64)
        lows, highs = (
            np.searchsorted(self._hashes, piece_hashes, side)
            for side in ("left", "right")
        )
        candidates = np.unique(self._owners[expand_ranges(lows, highs - lows)])
        # Hash collisions can only undercount missing bigrams, so they cause no false negatives.
        is_missing = np.ones(2**_BIGRAM_HASH_BITS, bool)
        is_missing[_bigram_slots(word_hashes)] = False
        starts = self._pair_bounds[candidates]
        sizes = self._pair_bounds[candidates + 1] - starts
        cumulative_missing = np.append(
            0, np.cumsum(is_missing[self._pairs[expand_ranges(starts, sizes)]])
        )
        missing_counts = np.diff(cumulative_missing[np.cumsum(sizes)], prepend=0)
        return candidates[missing_counts <= 2 * self._budgets[candidates]].tolist()

    def _verify(
        self, words: Words, text_index: int, item_index: int, hits: Hits
    ) -> tuple | None:
        item_id, item_hashes, max_edits = self._items[item_index]
        candidate_starts = {
            hit_start - offset
            for piece_hash, offset, _ in _pieces(item_hashes, max_edits)
            for hit_start in hits.get(piece_hash, ())
        }
        pattern, (text_start, text_end) = (
            item_hashes.tolist(),
            words.bounds[text_index : text_index + 2].tolist(),
        )
        windows = []
        for candidate_start in sorted(candidate_starts):
            start, end = max(candidate_start - max_edits, text_start), min(
                candidate_start + len(pattern) + max_edits, text_end
            )
            if windows and start <= windows[-1][1]:
                start = windows.pop()[0]
            windows.append((start, end))
        edits, last_word = min(
            (distance, position)
            for start, end in windows
            for position, distance in enumerate(
                iter_edit_distances(pattern, words.hashes[start:end].tolist()), start
            )
        )
        if edits > max_edits:
            return None
        reversed_window = words.hashes[
            max(last_word - len(pattern) - max_edits, text_start) : last_word + 1
        ][::-1]
        start = last_word - list(
            iter_edit_distances(pattern[::-1], reversed_window.tolist(), True)
        ).index(edits)
        return item_id, edits, len(pattern), words.starts[start], words.ends[last_word]


def _split_into_blocks(
    items: DataFrame, block_chars: int, depth: int = 0
) -> Iterator[list]:
    """Collect items in blocks of at most `block_chars` characters, or of one oversized item."""
    item_count, total_chars = items.agg(
        F.count("*"), F.sum(F.length("text") + 1)
    ).first()
    if item_count <= 1 or total_chars <= block_chars:
        yield items.collect()
        return
    num_buckets = total_chars // block_chars + 1
    bucket = F.pmod(F.xxhash64(F.lit(depth), "item_id", "text"), num_buckets)
    for bucket_id in range(num_buckets):
        yield from _split_into_blocks(
            items.filter(bucket == bucket_id), block_chars, depth + 1
        )


def _process_leaks_by_block(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float,
    block_chars: int,
    text: str,
    handle_leaks: Callable[[DataFrame, Column], DataFrame],
) -> DataFrame:
    """Apply `handle_leaks` per block, materializing in between so only one block is in memory."""
    if not 0 <= error_rate < 1:
        raise ValueError("The error rate must be at least 0 and below 1.")
    items = items.select(
        F.col("item_id").cast("long"), sanitise_text("text").alias("text")
    ).distinct()
    for block_index, block in enumerate(_split_into_blocks(items, block_chars)):
        leaks = map_slices(
            sanitise_text(text), _BenchmarkBlock(block, error_rate).leaks, _LEAKS_SCHEMA
        )
        docs = handle_leaks(materialize(docs) if block_index else docs, leaks)
    return docs


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float = 0.2,
    block_chars: int = 2**24,
    text: str = "text",
    output: str = "leaks",
) -> DataFrame:
    """Add the benchmark `items` (`item_id`, `text`) found anywhere in each text, sorted by id.

    An item of n words allows floor(`error_rate` * n) edits. Each leak reports the minimum number of
    `edits`, and the `start` and exclusive `end` of the best match in code points. Ties go to the
    match that ends first, and then to the shortest.

    Items are sized and sent to the executors in blocks of `block_chars`, so documents are never
    shuffled. All rows are preserved, including duplicates. Texts and items that are null, empty or
    have no words never match. Duplicate items count once, and an item without an id is reported
    with a null id. An existing `output` column is overwritten.
    """

    def append_leaks(df: DataFrame, leaks: Column) -> DataFrame:
        return df.withColumn(output, F.sort_array(F.concat(output, leaks)))

    docs = docs.withColumn(output, F.array().cast(_LEAKS_SCHEMA))
    return _process_leaks_by_block(
        docs, items, error_rate, block_chars, text, append_leaks
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float = 0.2,
    block_chars: int = 2**24,
    text: str = "text",
) -> DataFrame:
    """Drop rows in which `find_leaks` would report a leak, leaving the rest unchanged."""

    def filter_uncontaminated(df: DataFrame, leaks: Column) -> DataFrame:
        return df.filter(F.size(leaks) == 0)

    return _process_leaks_by_block(
        docs, items, error_rate, block_chars, text, filter_uncontaminated
    )
