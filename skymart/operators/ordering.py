"""Row numbers and running maxima over groups that are too large for one task.

A plain window sends a whole group to one task. These operators instead split the 64-bit ordering id
into three bit ranges. Rows that share the upper two form a block, and blocks that share the top one
form a span. Ids are unique within a group, so regardless of their distribution, a window partition
holds at most 2^16 rows, 2^24 block totals or 2^24 span totals. The rows are shuffled once and
nothing is sampled, so results are deterministic across task retries.
"""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skymart.operators.materialize import broadcast_if_small

_BLOCK_BITS = 16
_SPAN_BITS = 24

# The window already needs the rows partitioned by block, so the join shares that shuffle.
_BLOCK_JOIN_HINT = "shuffle_hash"


def preceding_rows_window(*order_by: str, within: tuple[str, ...] = ()) -> WindowSpec:
    """Return a window over all preceding rows in the partition, excluding the current row."""
    return (
        Window.partitionBy(*within)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def id_block(id_column: str) -> Column:
    """Return the block number of each row's id."""
    # A nullable block would give each use of the block totals its own null filter and its own scan.
    row_id = F.coalesce(F.col(id_column).cast("long"), F.lit(0))
    return F.shiftright(row_id, _BLOCK_BITS).alias("_block")


def with_position(
    rows: DataFrame,
    output_column: str,
    *,
    within: str,
    by: str,
    below: int | None = None,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Add a 0-based row number per non-null group `within`, ordered by the unique id `by`.

    If `below` is set, only lower positions are kept, and later blocks are pruned before the shuffle.
    To save a scan, pass precomputed counts as `counted`, with a `rows` column per group and
    `id_block`.
    """
    with_blocks = _with_block(rows, by)
    counts = with_blocks.withColumn("rows", F.lit(1)) if counted is None else counted
    offsets = _block_prefix_aggregates(
        counts, within, F.col("rows"), F.sum, _null_safe_add
    )
    if below is None:
        offsets = offsets.hint(_BLOCK_JOIN_HINT)
    else:
        offsets = broadcast_if_small(offsets.filter(F.col("_carried") < below))
    index_in_block = (
        F.row_number().over(Window.partitionBy(within, "_block").orderBy(by)) - 1
    )
    numbered = with_blocks.join(offsets, [within, "_block"]).select(
        *rows.columns, (F.col("_carried") + index_in_block).alias(output_column)
    )
    return numbered if below is None else numbered.filter(F.col(output_column) < below)


def with_preceding_max(
    rows: DataFrame, output_column: str, value: str, *, within: str, by: str
) -> DataFrame:
    """Add the maximum `value` over the group's rows with a lower id, or null for the first row."""
    with_blocks = _with_block(rows, by)
    prefix_maxima = _block_prefix_aggregates(
        with_blocks, within, F.col(value), F.max, F.greatest
    )
    max_in_block = F.max(value).over(
        preceding_rows_window(by, within=(within, "_block"))
    )
    return with_blocks.join(
        prefix_maxima.hint(_BLOCK_JOIN_HINT), [within, "_block"]
    ).select(*rows.columns, F.greatest("_carried", max_in_block).alias(output_column))


def compute_id_ranges(
    rows: DataFrame, id_column: str, num_ranges: int
) -> list[tuple[int, int]]:
    """Split the id space into at most `num_ranges` inclusive ranges with similar row counts."""
    fractions = [index / num_ranges for index in range(num_ranges)]
    quantiles = (
        rows.agg(F.percentile_approx(id_column, fractions, 50 * num_ranges)).first()[0]
        or []
    )
    boundaries = sorted({-(2**63), *quantiles[1:], 2**63})
    return [(start, next_start - 1) for start, next_start in pairwise(boundaries)]


def _with_block(rows: DataFrame, id_column: str) -> DataFrame:
    return rows.select("*", id_block(id_column))


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))


def _block_prefix_aggregates(
    with_blocks: DataFrame,
    group_key: str,
    value: Column,
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Return one row per block, with `value` aggregated over all preceding blocks as `_carried`."""
    blocks = (
        with_blocks.groupBy(group_key, "_block")
        .agg(aggregate(value).alias("_own"))
        .withColumn("_span", F.shiftright("_block", _SPAN_BITS))
    )
    span_prefix = aggregate("_own").over(
        preceding_rows_window("_span", within=(group_key,))
    )
    spans = (
        blocks.groupBy(group_key, "_span")
        .agg(aggregate("_own").alias("_own"))
        .select(group_key, "_span", span_prefix.alias("_earlier_spans"))
    )
    block_prefix = aggregate("_own").over(
        preceding_rows_window("_block", within=(group_key, "_span"))
    )
    return blocks.join(spans, [group_key, "_span"]).select(
        group_key,
        "_block",
        combine(F.col("_earlier_spans"), block_prefix).alias("_carried"),
    )
