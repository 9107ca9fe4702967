"""Per-aircraft analytics. These read flight records, since the warehouse has no tail numbers.

A placeholder tail number such as UNKNOWN can cause heavy data skew. Every window here therefore
runs on aggregated rows, so partition size is bounded by the number of distinct times or dates.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skymart.functions.dates import flight_date
from skymart.functions.labels import is_flag_set
from skymart.functions.times import is_clock_time
from skymart.operators.versions import last_per_key

_AIRCRAFT_DAY_KEYS = ["tail_number", "year", "month", "day"]

# Values that source feeds use for an unknown tail number.
PLACEHOLDER_TAIL_NUMBERS = ("", "0", "NAN", "UNKNOWN")


def filter_flown_legs(flights: DataFrame) -> DataFrame:
    """Return flights that have a tail number and are not flagged as cancelled."""
    return flights.filter(
        F.col("tail_number").isNotNull() & ~is_flag_set(F.col("cancelled"))
    )


def _get_timed_legs(flights: DataFrame, *extra_columns: str) -> DataFrame:
    """Return flown legs with a date and valid departure time, with airports and `extra_columns`.

    Records are deduplicated by aircraft, date and time, keeping the latest, so an aircraft has at
    most 86,400 legs per day.
    """
    leg_keys = [*_AIRCRAFT_DAY_KEYS, "departure_time"]
    value_columns = (
        "record_id",
        "origin_airport",
        "destination_airport",
        *extra_columns,
    )
    timed_legs = (
        filter_flown_legs(flights)
        .dropna(subset=leg_keys)
        .filter(is_clock_time(F.col("departure_time")))
    )
    return last_per_key(
        timed_legs.select(*leg_keys, *value_columns), leg_keys, ["record_id"]
    )


def _aircraft_day_window() -> WindowSpec:
    return Window.partitionBy(*_AIRCRAFT_DAY_KEYS).orderBy("departure_time")


def compute_propagated_delays(flights: DataFrame) -> DataFrame:
    """Compute the departure delay each leg inherited from its aircraft's previous leg that day.

    root_record_id identifies the leg that started the delay chain.
    """
    legs = _get_timed_legs(flights, "departure_delay", "arrival_delay")
    day_window = _aircraft_day_window()
    prev_arrival_delay = F.lag("arrival_delay").over(day_window)
    departure_delay = F.col("departure_delay")
    is_connected = F.lag("destination_airport").over(day_window) == F.col(
        "origin_airport"
    )
    inherited_delay = F.when(
        is_connected & (prev_arrival_delay > 0) & (departure_delay > 0),
        F.least(prev_arrival_delay, departure_delay),
    )
    chain_start_id = F.when(F.col("inherited_delay") == 0, F.col("record_id"))
    return (
        legs.withColumns(
            {
                "previous_record_id": F.lag("record_id").over(day_window),
                "inherited_delay": inherited_delay.otherwise(0),
            }
        )
        .withColumn(
            "root_record_id", F.last(chain_start_id, ignorenulls=True).over(day_window)
        )
        .select(
            "record_id",
            "tail_number",
            "previous_record_id",
            "inherited_delay",
            "root_record_id",
        )
    )


def find_rotation_breaks(flights: DataFrame) -> DataFrame:
    """Find legs whose origin differs from their aircraft's previous destination that day.

    A break means that either the feed is missing a flight or one of the two records has a wrong
    airport code or tail number. Null airports are inconclusive and are not reported. Placeholder
    tail numbers are excluded because many aircraft share them.
    """
    day_window = _aircraft_day_window()
    return (
        _get_timed_legs(
            flights.filter(
                ~F.upper(F.trim("tail_number")).isin(*PLACEHOLDER_TAIL_NUMBERS)
            )
        )
        .select(
            "record_id",
            F.lag("record_id").over(day_window).alias("previous_record_id"),
            *_AIRCRAFT_DAY_KEYS,
            F.lag("destination_airport").over(day_window).alias("landed_at"),
            F.col("origin_airport").alias("left_from"),
        )
        .filter(F.col("landed_at") != F.col("left_from"))
    )


def compute_utilisation(flights: DataFrame) -> DataFrame:
    """Compute legs, distance, active days, max daily legs and longest idle gap per aircraft-year."""
    daily_totals = (
        filter_flown_legs(flights)
        .groupBy(*_AIRCRAFT_DAY_KEYS)
        .agg(F.count("*").alias("legs"), F.sum("distance").alias("distance"))
        .withColumn("date", flight_date())
        .dropna(subset="date")
    )
    previous_date = F.lag("date").over(
        Window.partitionBy("tail_number", "year").orderBy("date")
    )
    return (
        daily_totals.withColumn(
            "idle_days", F.zeroifnull(F.datediff("date", previous_date) - 1)
        )
        .groupBy("tail_number", "year")
        .agg(
            F.sum("legs").alias("legs"),
            F.sum("distance").alias("total_distance"),
            F.count("*").alias("active_days"),
            F.max("legs").alias("max_legs_per_day"),
            F.max("idle_days").alias("longest_idle_days"),
        )
    )


def estimate_active_aircraft(flights: DataFrame, log2_registers: int = 13) -> DataFrame:
    """Estimate the distinct aircraft departing each airport per month, per year and in total.

    Flights are scanned once to build monthly HyperLogLog sketches, which are merged for the coarser
    levels. The default sketch size gives a standard error of about 1.1%.
    """
    grain = ["origin_airport", "year", "month"]
    # Hash the tail number first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("tail_number"), log2_registers)
    monthly_sketches = (
        flights.dropna(subset=[*grain, "tail_number"])
        .groupBy(*grain)
        .agg(F.count("*").alias("flights"), sketch.alias("tails"))
    )
    level = F.when(F.col("year").isNull(), "total").when(
        F.col("month").isNull(), "year"
    )
    return (
        monthly_sketches.groupingSets([grain, grain[:2], grain[:1]], *grain)
        .agg(
            F.sum("flights").alias("flights"),
            F.hll_sketch_estimate(F.hll_union_agg("tails")).alias("aircraft"),
        )
        .withColumn("level", level.otherwise("month"))
        .select("origin_airport", "level", "year", "month", "flights", "aircraft")
    )
