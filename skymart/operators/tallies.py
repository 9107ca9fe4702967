"""Count the rows matching multiple conditions in a single pass."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by_condition(
    rows: DataFrame,
    conditions: Mapping[str, Column],
    label_column: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count matching rows per group and condition, including zeros. `label_column` names the condition."""
    counts = [
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    return unpivot_counts(rows.groupBy(*by).agg(*counts), label_column, by)


def unpivot_counts(
    counts: DataFrame, label_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot count columns into rows of `label_column` and `row_count`, filling nulls with 0."""
    return counts.unpivot(list(by), None, label_column, "row_count").fillna(
        0, ["row_count"]
    )
