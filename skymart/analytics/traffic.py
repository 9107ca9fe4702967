"""Traffic analytics by period, airline, airport and market."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skymart.functions.measures import percentage
from skymart.schemas import ROUTE_KEYS
from skymart.warehouse.star import Star
from skymart.warehouse.totals import (
    avg_arrival_delay,
    aggregate_facts,
    rollup_aggregates,
    roll_up_totals,
)


def rollup(star: Star) -> DataFrame:
    """Roll up flights, cancellations, distance and delay at total, year, month and airline level."""
    drill_path = ("year", "month", "airline")
    level = (
        F.when(F.grouping("year") == 1, "total")
        .when(F.grouping("month") == 1, "year")
        .when(F.grouping("airline") == 1, "month")
        .otherwise("airline")
    )
    return (
        star.describe(
            aggregate_facts(star.facts, "airline_key", "date_key"), *drill_path
        )
        .rollup(*drill_path)
        .agg(level.alias("level"), *rollup_aggregates())
        .select(
            "level",
            *drill_path,
            "flights",
            "cancellations",
            "total_distance",
            avg_arrival_delay(),
        )
    )


def compute_year_over_year(star: Star) -> DataFrame:
    """Compare each airline's month with the same month of the latest prior year that has data."""
    grain = ("airline_code", "year", "month")
    monthly_totals = roll_up_totals(
        star, aggregate_facts(star.facts, "airline_key", "date_key"), *grain
    )
    same_month_window = Window.partitionBy("airline_code", "month").orderBy("year")
    lag_columns = ("year", "flights", "avg_arrival_delay")
    return (
        monthly_totals.select(*grain, "flights", avg_arrival_delay())
        .withColumns(
            {
                f"prior_{name}": F.lag(name).over(same_month_window)
                for name in lag_columns
            }
        )
        .withColumn("change", F.col("flights") - F.col("prior_flights"))
        .withColumn("flights_change_pct", percentage("change", "prior_flights"))
        .drop("change")
    )


def compute_airport_traffic(star: Star) -> DataFrame:
    """Count flown departures and arrivals, and distinct destinations and airlines, per airport.

    Airports are ranked by the sum of departures and arrivals.
    """
    route_counts = star.flown.groupBy("airline_key", *ROUTE_KEYS).count()
    unpivoted = route_counts.selectExpr(
        "airline_key",
        "stack(2, origin_airport_key, dest_airport_key, count, 0L,"
        " dest_airport_key, NULL, 0L, count) AS (airport_key, flies_to, departures, arrivals)",
    )
    traffic = unpivoted.groupBy("airport_key").agg(
        F.sum("departures").alias("departures"),
        F.sum("arrivals").alias("arrivals"),
        F.count_distinct("flies_to").alias("destinations"),
        F.count_distinct("airline_key").alias("airlines"),
    )
    count_columns = traffic.columns[1:]
    # An unpartitioned window is safe here: it has one row per airport, whatever the fact table size.
    rank_window = Window.orderBy(F.desc(F.col("departures") + F.col("arrivals")))
    return (
        star.airports.join(traffic, "airport_key", "left")
        .fillna(0, count_columns)
        .select(
            "iata_code",
            "airport",
            *count_columns,
            F.rank().over(rank_window).alias("traffic_rank"),
        )
    )


def compute_market_shares(star: Star) -> DataFrame:
    """Compute each airline's share of the flights flown between two airports, in either direction.

    concentration is the Herfindahl-Hirschman index of the market: 10,000 for a single airline.
    """
    route_totals = aggregate_facts(star.flown, "airline_key", *ROUTE_KEYS)
    route_columns = ("origin_code", "destination_code")
    market_window = Window.partitionBy("airport_a", "airport_b")
    return (
        star.describe(route_totals, "airline_code", *route_columns)
        .filter(F.col("origin_airport_key") != F.col("dest_airport_key"))
        .groupBy(
            F.least(*route_columns).alias("airport_a"),
            F.greatest(*route_columns).alias("airport_b"),
            "airline_code",
        )
        .agg(F.sum("flights").alias("flights"))
        .withColumn("market_flights", F.sum("flights").over(market_window))
        .withColumn("share_pct", percentage("flights", "market_flights"))
        .withColumn("concentration", F.sum(F.col("share_pct") ** 2).over(market_window))
    )
