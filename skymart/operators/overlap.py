"""Bloom filter pruning that avoids shuffling most of a large table in merges and deduplication."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymart.operators.materialize import get_broadcast_limit

# Size of a 64-bit word, including its overhead in the hash table Spark builds for a broadcast join.
_BYTES_PER_WORD = 32
_BITS_PER_KEY = 4
_KEYS_PER_WORD = 5

KEY_HASH = "_key_hash"


def split_by_overlap(
    existing: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `existing` into rows whose keys may be in the batch and rows whose keys are not.

    The batch's keys are broadcast as a blocked Bloom filter, where each key sets four bits in one
    word. The false positive rate is about 1%. The broadcast limit caps the number of words, so at
    the default limit the rate starts to rise at ten million batch rows and reaches 15% at thirty
    million. The batch is read twice, so cache it. Null keys compare equal.
    """
    max_words = get_broadcast_limit(existing.sparkSession) // _BYTES_PER_WORD
    num_words = max(min(batch.count() // _KEYS_PER_WORD, max_words), 1)
    # Cast first, because equal values of different types can hash differently.
    hashed = F.xxhash64(
        *(F.col(key).cast(existing.schema[key].dataType) for key in keys)
    )
    word_index = F.pmod(F.shiftright(hashed, 6 * _BITS_PER_KEY), num_words)
    shifts = range(0, 6 * _BITS_PER_KEY, 6)
    bit_positions = (
        F.shiftright(hashed, shift).bitwiseAND(63).cast("int") for shift in shifts
    )
    one = F.lit(1).cast("long")
    mask = reduce(
        _bitwise_or,
        (F.call_function("shiftleft", one, position) for position in bit_positions),
    )

    bloom = (
        batch.groupBy(word_index.alias("_word"))
        .agg(F.bit_or(mask).alias("_bits"))
        .hint("broadcast")
    )
    might_match = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return existing.join(bloom, might_match, "left_semi"), existing.join(
        bloom, might_match, "left_anti"
    )


def key_hash(keys: Sequence[str]) -> Column:
    """Return a 64-bit hash of the keys. Equal keys of the same types match; collisions are rare."""
    return F.xxhash64(*keys).alias(KEY_HASH)


def find_duplicate_hashes(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each `key_hash` shared by multiple rows. Only hashes are held in memory and shuffled."""
    return (
        rows.groupBy(key_hash(keys)).count().filter(F.col("count") > 1).select(KEY_HASH)
    )


def split_by_hashes(
    rows: DataFrame, hashes: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split the rows into those whose `key_hash` may be in `hashes` and those whose hash is not.

    Rows with equal keys end up in the same output. `hashes` is read twice, so cache or materialize it.
    """
    candidates, unmatched = split_by_overlap(
        rows.select("*", key_hash(keys)), hashes, [KEY_HASH]
    )
    return candidates.drop(KEY_HASH), unmatched.drop(KEY_HASH)


def _bitwise_or(left: Column, right: Column) -> Column:
    return left.bitwiseOR(right)
