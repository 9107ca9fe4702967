"""Helpers for building native Spark expressions over strings and arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCAN_BLOCK_SIZE = 128


def sanitise_text(column: str) -> Column:
    """Sanitise text input for all operators: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the text."""
    return F.unhex(F.sha2(text, 256))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` once no matter how often it is referenced."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the exclusive prefix scan of an integer array using `combine`, starting from 0.

    Appending copies the array, so a naive scan would be quadratic. This scans in blocks instead.
    """

    def append_prefix(acc: Column, item: Column) -> Column:
        return F.concat(acc, F.array(combine(F.element_at(acc, -1), item)))

    def scan(items: Column, initial: Column) -> Column:
        return F.slice(
            F.aggregate(items, F.array(initial), append_prefix), 1, F.size(items)
        )

    def reduce_block(block: Column) -> Column:
        return F.aggregate(block, F.lit(0), lambda acc, item: combine(acc, item))

    def scan_blocks(blocks: Column) -> Column:
        carries = let(
            F.transform(blocks, reduce_block), lambda totals: scan(totals, F.lit(0))
        )
        return F.flatten(F.zip_with(blocks, carries, scan))

    def split_into_blocks(items: Column) -> Column:
        offsets = F.sequence(F.lit(0), F.size(items), F.lit(_SCAN_BLOCK_SIZE))
        return F.transform(
            offsets, lambda offset: F.slice(items, offset + 1, _SCAN_BLOCK_SIZE)
        )

    return let(let(values, split_into_blocks), scan_blocks)
