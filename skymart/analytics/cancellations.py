"""Cancellation analytics: rates, reasons and disruption streaks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skymart.functions.labels import CANCELLATION_REASONS
from skymart.functions.measures import percentage
from skymart.schemas import ROUTE_KEYS
from skymart.warehouse.star import Star
from skymart.warehouse.totals import (
    cancellation_rate,
    aggregate_facts,
    rollup_aggregates,
)

_COUNT_COLUMNS = ("flights", "cancellations")


def cube(star: Star) -> DataFrame:
    """Compute cancellation rates by year, origin state and destination state, with all subtotals.

    rolled_up is the grouping ID, which distinguishes a subtotal from an unknown state. It is a
    bitmask of the rolled-up dimensions: 4 for year, 2 for origin state and 1 for destination state.
    """
    dimensions = ("year", "origin_state", "dest_state")
    route_totals = aggregate_facts(
        star.describe(star.facts, "year"), "year", *ROUTE_KEYS
    )
    return (
        star.describe(route_totals, "origin_state", "destination_state")
        .withColumnRenamed("destination_state", "dest_state")
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            *rollup_aggregates(_COUNT_COLUMNS),
        )
        .select("rolled_up", *dimensions, *_COUNT_COLUMNS, cancellation_rate())
    )


def count_cancellations_by_reason(star: Star) -> DataFrame:
    """Count cancellations per airline and month, with a column per known reason plus `other`."""
    is_cancelled = F.col("cancelled_flag") != 0
    reason_columns = {
        reason.lower().replace(" ", "_"): reason
        for reason in CANCELLATION_REASONS.values()
    }
    daily_counts = star.facts.groupBy("airline_key", "date_key").agg(
        F.count("*").alias("flights"),
        F.count_if(is_cancelled).alias("cancellations"),
        *(
            F.count_if(is_cancelled & (F.col("cancel_reason") == reason)).alias(name)
            for name, reason in reason_columns.items()
        ),
    )
    grain = ("airline_code", "year", "month")
    return (
        star.describe(daily_counts, *grain)
        .groupBy(*grain)
        .agg(*rollup_aggregates((*_COUNT_COLUMNS, *reason_columns)))
        .withColumn("other", F.col("cancellations") - sum(map(F.col, reason_columns)))
    )


def compute_rolling_weekly_counts(star: Star) -> DataFrame:
    """Compute daily counts per origin, with rolling totals over that day and the six days before."""
    week_window = (
        Window.partitionBy("origin_code")
        .orderBy(F.unix_date("flight_date"))
        .rangeBetween(-6, 0)
    )
    return (
        _aggregate_by_origin_day(star)
        .withColumns(
            {f"{name}_7d": F.sum(name).over(week_window) for name in _COUNT_COLUMNS}
        )
        .withColumn("rate_7d", percentage("cancellations_7d", "flights_7d"))
    )


def find_disruption_streaks(star: Star, min_percent: float = 10) -> DataFrame:
    """Find runs of consecutive days when an origin's cancellation rate was at least `min_percent`."""
    disrupted_days = _aggregate_by_origin_day(star).filter(
        F.col("cancellations") * 100 >= F.col("flights") * min_percent
    )
    # Gaps and islands: the date minus the row number is constant across consecutive days.
    row_number = F.row_number().over(
        Window.partitionBy("origin_code").orderBy("flight_date")
    )
    return (
        disrupted_days.withColumn("spell", F.unix_date("flight_date") - row_number)
        .groupBy("origin_code", "spell")
        .agg(
            F.min("flight_date").alias("first_date"),
            F.max("flight_date").alias("last_date"),
            F.count("*").cast("int").alias("days"),
            *rollup_aggregates(_COUNT_COLUMNS),
        )
        .drop("spell")
    )


def _aggregate_by_origin_day(star: Star) -> DataFrame:
    """Aggregate to one row per origin and valid date, so hubs do not skew window partitions."""
    totals = aggregate_facts(star.facts, "origin_airport_key", "date_key")
    return (
        star.on_real_dates(star.describe(totals, "origin_code"))
        .groupBy("origin_code", "flight_date")
        .agg(*rollup_aggregates(_COUNT_COLUMNS))
    )
