"""Backfill the streaming jobs from a data directory, writing to the shared scratch directory."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.schemas import ROUTE_KEYS
from skymart.session import new_scratch_path
from skymart.sources.tables import read_table
from skymart.staging.deliveries import Deliveries
from skymart.streaming.ingest import (
    CleanedFeed2015,
    DistinctFlights,
    StagedFlights,
    StreamedFacts,
)
from skymart.streaming.live_tables import (
    AircraftPositions,
    DailyCancellations,
    RouteDelayReport,
)
from skymart.streaming.replay import replay
from skymart.warehouse.star import Star
from skymart.warehouse.store import Warehouse


def stream_clean_2015(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean incoming files in the 2015 schema, appending each record exactly once."""
    job = CleanedFeed2015(spark, new_scratch_path(spark, "cleaned-2015"))
    replay(read_table(spark, data_dir, "feed_2015"), "row_id", job.start)
    return job.read()


def stream_dedupe_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream of flight records."""
    job = DistinctFlights(spark, new_scratch_path(spark, "distinct-flights"))
    replay(read_table(spark, data_dir, "flights"), "record_id", job.start)
    return job.read()


def stream_stage_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate incoming flights against the lookups and append them to staging exactly once."""
    source = Deliveries.in_folder(spark, data_dir)
    job = StagedFlights(
        new_scratch_path(spark, "staged-flights"), source.airlines, source.airports
    )
    replay(source.flights, "record_id", job.start)
    return job.read()


def stream_load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load incoming flights into the star schema, flagging facts whose date was newly inserted."""
    source = Star.read(spark, data_dir)
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    warehouse.copy_from(replace(source, facts=source.facts.limit(0)))
    replay(
        read_table(spark, data_dir, "flights"),
        "record_id",
        StreamedFacts(warehouse).start,
    )

    loaded = warehouse.star()
    existing_dates = source.dates.select("date_key", F.lit(False).alias("new_date"))
    return (
        loaded.facts.join(loaded.dates, "date_key")
        .join(existing_dates, "date_key", "left")
        .fillna({"new_date": True})
        .select(
            "record_id",
            "source_year",
            "date_key",
            "new_date",
            "airline_key",
            *ROUTE_KEYS,
            "distance",
            "arrival_delay",
            "departure_delay",
            "cancelled_flag",
        )
    )


def stream_route_avg_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the route delay report from a stream of facts."""
    star = Star.read(spark, data_dir)
    job = RouteDelayReport(new_scratch_path(spark, "route-delays"), star)
    replay(
        star.facts.select("flight_id", *ROUTE_KEYS, "arrival_delay"),
        "flight_id",
        job.start,
    )
    return job.read()


def stream_daily_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily cancellation counts per airport, updating past dates for late records."""
    job = DailyCancellations(spark, new_scratch_path(spark, "daily-cancellations"))
    columns = ("record_id", "year", "month", "day", "origin_airport", "cancelled")
    replay(
        read_table(spark, data_dir, "flights").select(*columns), "record_id", job.start
    )
    return job.read()


def stream_aircraft_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each aircraft's last known airport and running totals."""
    job = AircraftPositions(spark, new_scratch_path(spark, "aircraft-positions"))
    departure_columns = (
        "record_id",
        "tail_number",
        "year",
        "month",
        "day",
        "departure_time",
    )
    columns = (*departure_columns, "destination_airport", "distance", "cancelled")
    replay(
        read_table(spark, data_dir, "flights").select(*columns), "record_id", job.start
    )
    return job.read()
