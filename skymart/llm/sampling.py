"""Deterministic, size-bounded sampling for model fitting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def draw(key: str, seed: int) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on the key and the seed."""
    return F.pmod(F.xxhash64(key, F.lit(seed)), 2**53) / 2**53


def bounded_sample(
    rows: DataFrame, key: str, row_count: int, max_rows: int, seed: int = 0
) -> DataFrame:
    """Sample at most `max_rows` rows from a DataFrame of `row_count` rows with unique keys.

    A limit alone would fetch `max_rows` rows from every partition, so most rows are filtered out
    first.
    """
    random_value = draw(key, seed)
    return (
        rows.filter(random_value < 1.2 * max_rows / max(row_count, 1))
        .orderBy(random_value, key)
        .limit(max_rows)
    )
