"""Analytics queries over a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from skymart.analytics import aircraft, cancellations, delays, peaks, traffic
from skymart.functions.draws import DEFAULT_SEED
from skymart.operators.sampling import frequent_combinations, stratified_sample
from skymart.schemas import CANONICAL_COLUMNS
from skymart.sources.tables import read_table
from skymart.warehouse.star import Star


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drill down traffic from the grand total to year, month and airline."""
    return traffic.rollup(Star.read(spark, data_dir))


def airline_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each airline's month with the same month of its previous loaded year."""
    return traffic.compute_year_over_year(Star.read(spark, data_dir))


def airport_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures, arrivals, destinations and airlines per airport, and rank by traffic."""
    return traffic.compute_airport_traffic(Star.read(spark, data_dir))


def route_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute airline market shares and market concentration per airport pair."""
    return traffic.compute_market_shares(Star.read(spark, data_dir))


def airport_peak_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sliding hour with the most departures per airport and month."""
    return peaks.peak_departures(Star.read(spark, data_dir))


def cancellation_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cancellation rates by year, origin state and destination state, with all subtotals."""
    return cancellations.cube(Star.read(spark, data_dir))


def cancellation_reason_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each airline's monthly cancellations by reason."""
    return cancellations.count_cancellations_by_reason(Star.read(spark, data_dir))


def rolling_airport_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each airport's daily cancellations, with a trailing seven-day rate."""
    return cancellations.compute_rolling_weekly_counts(Star.read(spark, data_dir))


def disruption_spells(
    spark: SparkSession, data_dir: str, min_percent: float = 10
) -> DataFrame:
    """Find streaks of days when at least `min_percent` of an airport's departures were cancelled."""
    return cancellations.find_disruption_streaks(
        Star.read(spark, data_dir), min_percent
    )


def worst_routes_per_airline(
    spark: SparkSession, data_dir: str, top: int = 5
) -> DataFrame:
    """Return the routes with the most total arrival delay per airline and year."""
    return delays.rank_worst_routes(Star.read(spark, data_dir), top)


def delay_by_day_period(
    spark: SparkSession, data_dir: str, on_time_below: int = 15
) -> DataFrame:
    """Compute departure punctuality per airport and time of day."""
    return delays.compute_punctuality_by_day_period(
        Star.read(spark, data_dir), on_time_below
    )


def delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact p50, p90 and p99 arrival delays per airline and month."""
    return delays.compute_monthly_percentiles(Star.read(spark, data_dir))


def approx_route_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 arrival delays per route."""
    return delays.estimate_route_quantiles(Star.read(spark, data_dir).facts)


def delay_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay each leg inherited from its aircraft's earlier legs, and the root leg."""
    return aircraft.compute_propagated_delays(read_table(spark, data_dir, "flights"))


def rotation_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find legs not departing from where their aircraft last landed, suggesting a missing flight."""
    return aircraft.find_rotation_breaks(read_table(spark, data_dir, "flights"))


def aircraft_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute legs, distance, active days and longest idle gap per aircraft and year."""
    return aircraft.compute_utilisation(read_table(spark, data_dir, "flights"))


def approx_active_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct aircraft departing each airport per month, per year and overall."""
    return aircraft.estimate_active_aircraft(read_table(spark, data_dir, "flights"))


def approx_busiest_routes(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find airline routes that account for at least `min_share` of all flight records."""
    route_columns = ("airline", "origin_airport", "destination_airport")
    busiest_routes = frequent_combinations(
        read_table(spark, data_dir, "flights"), route_columns, min_share
    )
    return busiest_routes.withColumnRenamed("count", "flights")


def sample_flights_by_airline(
    spark: SparkSession, data_dir: str, one_in: int = 100, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a reproducible sample of flights, stratified by source year and airline.

    This is more representative than taking the first rows of a file.
    """
    flights = read_table(spark, data_dir, "flights")
    sample = stratified_sample(
        flights, ("source_year", "airline"), "record_id", one_in, seed
    )
    return sample.select("record_id", "source_year", "stratum_rows", *CANONICAL_COLUMNS)
