"""Data quality jobs over a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.cleaning.queries import union_feeds
from skymart.operators.ordering import compute_id_ranges
from skymart.quality.codes import (
    build_airport_history,
    repair_flight_codes,
    find_unknown_codes,
)
from skymart.quality.corrections import LatestFlights
from skymart.quality.distances import fill_distances, find_too_short_flights
from skymart.quality.integrity import check_star_integrity, find_name_collisions
from skymart.quality.losses import count_outcomes
from skymart.quality.records import (
    find_late_records,
    find_date_gaps,
    profile_columns,
    find_duplicate_records,
)
from skymart.session import new_scratch_path
from skymart.sources.tables import read_table
from skymart.staging.deliveries import Deliveries
from skymart.warehouse.star import Star


def check_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the star schema for orphaned keys, unused members, invalid dates and duplicates."""
    return check_star_integrity(Star.read(spark, data_dir))


def shared_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the airlines and airports that the reports merge because they have the same name."""
    return find_name_collisions(Star.read(spark, data_dir))


def feed_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw feed rows that a run would drop, by reason, without loading them."""
    lookups = (read_table(spark, data_dir, name) for name in ("airlines", "airports"))
    return count_outcomes(Deliveries(union_feeds(spark, data_dir), *lookups))


def unknown_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the codes that cause staging to drop flights, with suggested repairs."""
    return find_unknown_codes(Deliveries.in_folder(spark, data_dir))


def repair_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the flights that are dropped only because of a padded or lowercase code."""
    return repair_flight_codes(Deliveries.in_folder(spark, data_dir))


def airport_attribute_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the airport attribute changes that the insert-only dimension ignores."""
    deliveries = Deliveries.in_folder(spark, data_dir)
    return build_airport_history(deliveries.airports, deliveries.flights)


def duplicate_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate flight records, which the load double-counts."""
    return find_duplicate_records(read_table(spark, data_dir, "flights"))


def upsert_flight_corrections(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Upsert all flights into a latest-version table in batches, replaying the last batch."""
    flights = read_table(spark, data_dir, "flights")
    latest_flights = LatestFlights(
        spark, new_scratch_path(spark, "latest-flights")
    ).create()
    id_ranges = compute_id_ranges(flights, "record_id", num_batches)
    for first_id, last_id in id_ranges + id_ranges[-1:]:
        latest_flights.merge(
            flights.filter(F.col("record_id").between(first_id, last_id))
        )
    return latest_flights.read()


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every canonical column of every delivery."""
    return profile_columns(read_table(spark, data_dir, "flights"))


def late_records(
    spark: SparkSession, data_dir: str, more_than_days: int = 7
) -> DataFrame:
    """Find late-arriving records, to help determine when a day's data is complete."""
    return find_late_records(read_table(spark, data_dir, "flights"), more_than_days)


def delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates missing from each yearly delivery, to detect incomplete years."""
    return find_date_gaps(read_table(spark, data_dir, "flights"))


def impossible_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flights whose distance is below the great-circle distance between their airports."""
    flights = read_table(spark, data_dir, "flights")
    return find_too_short_flights(flights, read_table(spark, data_dir, "airports"))


def fill_2023_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute 2023 distances from known routes instead of the cleaning step's random values."""
    feed = read_table(spark, data_dir, "feed_2023")
    return fill_distances(feed, read_table(spark, data_dir, "flights"))
