"""Multiple graphs stored in a single edge table.

Only the reduction to distinct edges scales with the size of the fact table. The algorithms then
iterate over those edges with joins, materializing each step in the shared scratch directory.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from skymart.operators.materialize import materialize


@dataclass(frozen=True)
class Graphs:
    """Distinct directed edges from `source` to `target`. The `by` columns identify the graph."""

    links: DataFrame
    by: tuple[str, ...] = ()

    @classmethod
    def of(cls, edges: DataFrame, by: Sequence[str] = ()) -> "Graphs":
        """Build graphs from the edges, materializing them because every iteration rereads them."""
        return cls(materialize(edges), tuple(by))

    def both_ways(self) -> DataFrame:
        """Return each edge in both directions as `node` and `neighbour`, with a `forward` flag."""
        return self.links.selectExpr(
            *self.by,
            "stack(2, source, target, true, target, source, false) AS (node, neighbour, forward)",
        )
