"""Delay analytics: worst routes, punctuality by time of day and delay percentiles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skymart.functions.measures import mean, percentage
from skymart.functions.numbers import integer_divide
from skymart.functions.times import day_period, minute_of_day
from skymart.schemas import ROUTE_KEYS
from skymart.warehouse.star import Star
from skymart.warehouse.totals import aggregate_facts, rollup_aggregates

PERCENTILES = (50, 90, 99)


def rank_worst_routes(star: Star, top_n: int = 5) -> DataFrame:
    """Return the `top_n` routes per airline and year, ranked by total minutes of late arrival."""
    late_flights = star.describe(star.facts.filter(F.col("arrival_delay") > 0), "year")
    totals = aggregate_facts(late_flights, "airline_key", "year", *ROUTE_KEYS)
    route_columns = ("origin_code", "destination_code")
    airline_year_window = Window.partitionBy("airline_code", "year")
    rank = F.row_number().over(
        airline_year_window.orderBy(F.desc("late_minutes"), *route_columns)
    )
    return (
        star.describe(totals, "airline_code", *route_columns)
        .groupBy("airline_code", "year", *route_columns)
        .agg(
            F.sum("flights").alias("late_flights"),
            F.sum("arrival_minutes").alias("late_minutes"),
        )
        .withColumns(
            {
                "route_rank": rank,
                "all_minutes": F.sum("late_minutes").over(airline_year_window),
            }
        )
        .filter(F.col("route_rank") <= top_n)
        .select(
            "airline_code",
            "year",
            "route_rank",
            *route_columns,
            "late_flights",
            "late_minutes",
            percentage("late_minutes", "all_minutes").alias("share_pct"),
        )
    )


def compute_punctuality_by_day_period(star: Star, on_time_below: int = 15) -> DataFrame:
    """Compute departure punctuality per origin for the morning, afternoon, evening and night."""
    hour = integer_divide(minute_of_day(F.col("departure_time")), 60).alias("hour")
    hourly_totals = star.flown.groupBy("origin_airport_key", hour).agg(
        F.count("*").alias("flights"),
        F.count("departure_delay").alias("measured"),
        F.sum("departure_delay").alias("minutes"),
        F.count_if(F.col("departure_delay") < on_time_below).alias("on_time"),
    )
    return (
        star.describe(hourly_totals, "origin_code")
        .groupBy("origin_code", day_period(F.col("hour")).alias("period"))
        .agg(*rollup_aggregates(("flights", "measured", "minutes", "on_time")))
        .withColumn("avg_departure_delay", mean("minutes", "measured"))
        .withColumn("on_time_pct", percentage("on_time", "measured"))
        .drop("minutes", "on_time")
    )


def compute_monthly_percentiles(star: Star) -> DataFrame:
    """Compute exact nearest-rank percentiles of arrival delay per airline and month.

    Delays are whole minutes, so a histogram avoids sorting the fact table. Each window partition
    has one row per distinct delay, regardless of how many flights the airline has.
    """
    facts_with_delay = star.describe(
        star.facts.filter(F.col("arrival_delay").isNotNull()), "year", "month"
    )
    histogram = facts_with_delay.groupBy(
        "airline_key", "year", "month", "arrival_delay"
    ).count()
    grain = ("airline_code", "year", "month")
    month_window = Window.partitionBy(*grain)
    delay = F.col("arrival_delay")
    cumulative_count = F.col("up_to_here")
    total = F.col("total")
    return (
        star.describe(histogram, "airline_code")
        .withColumn("up_to_here", F.sum("count").over(month_window.orderBy(delay)))
        .withColumn("total", F.sum("count").over(month_window))
        .groupBy(*grain)
        .agg(
            F.sum("count").alias("measured"),
            *(
                F.min(F.when(cumulative_count * 100 >= total * p, delay)).alias(f"p{p}")
                for p in PERCENTILES
            ),
            F.max(delay).alias("max_delay"),
        )
    )


def estimate_route_quantiles(facts: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate arrival delay percentiles per route, with relative rank error at most 1/accuracy."""
    estimates = F.percentile_approx(
        "arrival_delay", [p / 100 for p in PERCENTILES], accuracy
    )
    return (
        facts.filter(F.col("arrival_delay").isNotNull())
        .groupBy(*ROUTE_KEYS)
        .agg(
            F.count("*").alias("measured"),
            *(estimates[i].alias(f"p{p}") for i, p in enumerate(PERCENTILES)),
        )
    )
