"""Deduplicate to one row per key.

These use aggregates rather than ranking windows, so partial aggregation reduces a hot key to a
single row per task before the shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, sorted by `order_by`. Null keys compare equal."""
    return _pick_row_per_key(rows, keys, order_by, F.min)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, sorted by `order_by`. Null keys compare equal."""
    return _pick_row_per_key(rows, keys, order_by, F.max)


def _pick_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregate: Callable[[Column], Column],
) -> DataFrame:
    value_columns = [name for name in rows.columns if name not in (*keys, *order_by)]
    deduplicated = rows.groupBy(*keys).agg(
        aggregate(F.struct(*order_by, *value_columns)).alias("_row")
    )
    return deduplicated.select(*keys, "_row.*").select(*rows.columns)
