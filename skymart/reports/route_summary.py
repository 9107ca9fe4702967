"""A per-route summary table, refreshed incrementally one source year at a time."""

from pyspark.sql import DataFrame, SparkSession

from skymart.schemas import DOUBLE, INT, LONG, ROUTE_KEYS, layout
from skymart.sources.tables import ParquetTable, table_path
from skymart.warehouse.totals import (
    avg_arrival_delay,
    cancellation_rate,
    aggregate_facts,
    rollup_aggregates,
)

_ADDITIVE_MEASURES = (
    "flights",
    "cancellations",
    "total_distance",
    "arrival_minutes",
    "arrivals_measured",
)
_YEAR_TOTALS_SCHEMA = layout(
    source_year=INT, **dict.fromkeys((*ROUTE_KEYS, *_ADDITIVE_MEASURES), LONG)
)
_SUMMARY_SCHEMA = layout(
    origin_airport_key=LONG,
    dest_airport_key=LONG,
    flights=LONG,
    cancellations=LONG,
    total_distance=LONG,
    avg_arrival_delay=LONG,
    cancellation_rate=DOUBLE,
)


class RouteSummary:
    """The route summary table and the per-year aggregates it is built from.

    A refresh overwrites one year's aggregates and rolls up all years again. Refreshes are therefore
    idempotent, pick up corrections to a reloaded year, and never read facts from other years.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.summary = ParquetTable(
            spark, table_path(folder, "route_summary"), _SUMMARY_SCHEMA
        )
        self.year_totals = ParquetTable(
            spark,
            table_path(folder, "route_year_totals"),
            _YEAR_TOTALS_SCHEMA,
            ("source_year",),
        )

    def create(self) -> "RouteSummary":
        """Create an empty summary table if none exists."""
        self.summary.create()
        return self

    def refresh(self, facts: DataFrame, year: int) -> None:
        """Update the summary with the facts of one source_year."""
        self.year_totals.replace_exactly(
            [year], aggregate_facts(facts, "source_year", *ROUTE_KEYS)
        )
        totals = (
            self.year_totals.read()
            .groupBy(*ROUTE_KEYS)
            .agg(*rollup_aggregates(_ADDITIVE_MEASURES))
        )
        self.summary.overwrite(
            totals.select("*", avg_arrival_delay(), cancellation_rate())
        )

    def read(self) -> DataFrame:
        """Return the stored summary."""
        return self.summary.read()
