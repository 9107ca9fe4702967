"""Additive fact measures used to build the reports.

Facts are aggregated by their integer keys before being joined to the dimensions. Partial
aggregation reduces a skewed key, such as a hub or a large airline, to one row per task before any
shuffle, and no strings are hashed per fact row. Spark prunes unused measures down to the scan.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymart.functions.measures import mean, percentage
from skymart.warehouse.star import Star

MEASURES = {
    "flights": "count(*)",
    "cancellations": "count_if(cancelled_flag != 0)",
    "total_distance": "sum(distance)",
    "arrival_minutes": "sum(arrival_delay)",
    "arrivals_measured": "count(arrival_delay)",
    "departure_minutes": "sum(departure_delay)",
    "departures_measured": "count(departure_delay)",
}


def fact_aggregates(measures: Iterable[str] = MEASURES) -> list[Column]:
    """Return the aggregate expressions that compute the given measures from fact rows."""
    return [F.expr(f"{MEASURES[name]} AS {name}") for name in measures]


def aggregate_facts(facts: DataFrame, *keys: str) -> DataFrame:
    """Group the facts by `keys` and compute all measures."""
    return facts.groupBy(*keys).agg(*fact_aggregates())


def rollup_aggregates(measures: Iterable[str] = MEASURES) -> list[Column]:
    """Return the aggregate expressions that roll totals up to a coarser grain."""
    return [F.sum(name).alias(name) for name in measures]


def roll_up_totals(star: Star, totals: DataFrame, *attributes: str) -> DataFrame:
    """Roll up totals by dimension attributes. Keys with equal attributes form one group."""
    agg_exprs = rollup_aggregates(name for name in MEASURES if name in totals.columns)
    return star.describe(totals, *attributes).groupBy(*attributes).agg(*agg_exprs)


def avg_arrival_delay(exact: bool = False) -> Column:
    """Compute the mean non-null arrival delay from totals, in whole minutes unless `exact`."""
    return mean("arrival_minutes", "arrivals_measured", exact).alias(
        "avg_arrival_delay"
    )


def avg_departure_delay(exact: bool = False) -> Column:
    """Compute the mean non-null departure delay from totals, in whole minutes unless `exact`."""
    return mean("departure_minutes", "departures_measured", exact).alias(
        "avg_departure_delay"
    )


def cancellation_rate() -> Column:
    """Compute the percentage of cancelled flights from totals."""
    return percentage("cancellations", "flights").alias("cancellation_rate")
