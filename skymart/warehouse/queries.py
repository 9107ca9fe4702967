"""Warehouse jobs that use a data directory's flights and lookups as staging tables.

Each job uses a new warehouse, or a copy of the existing one, in the shared scratch directory.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.schemas import FACT_VALUE_COLUMNS, INT, LONG, layout
from skymart.session import new_scratch_path
from skymart.sources.tables import ParquetTable, create_small_df, read_table
from skymart.staging.deliveries import Deliveries
from skymart.warehouse.dimensions import merge_dates, merge_members
from skymart.warehouse.facts import FACT_KEYS, find_unresolved_flights
from skymart.warehouse.star import Star
from skymart.warehouse.store import Warehouse
from skymart.warehouse.totals import aggregate_facts

_CODE_COLUMN_RENAMES = {
    "airline_code": "airline",
    "origin_code": "origin_airport",
    "destination_code": "destination_airport",
}


def merge_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge flight dates into a copy of the date dimension and flag the newly inserted rows."""
    existing_df = Warehouse(spark, data_dir).dates.read()
    flights = read_table(spark, data_dir, "flights")
    merged_df = _merge_into_copy(
        _create_scratch_warehouse(spark).dates, existing_df, merge_dates, flights
    )
    existing_keys = existing_df.select("date_key", F.lit(False).alias("is_new"))
    return merged_df.join(existing_keys, "date_key", "left").fillna({"is_new": True})


def merge_dim_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge airlines from all years into a copy of the airline dimension."""
    existing_df = Warehouse(spark, data_dir).airlines.read()
    lookup = read_table(spark, data_dir, "airlines")
    return _merge_into_copy(
        _create_scratch_warehouse(spark).airlines, existing_df, merge_members, lookup
    )


def merge_dim_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge airports from all years into a copy of the airport dimension."""
    existing_df = Warehouse(spark, data_dir).airports.read()
    lookup = read_table(spark, data_dir, "airports")
    return _merge_into_copy(
        _create_scratch_warehouse(spark).airports, existing_df, merge_members, lookup
    )


def unresolved_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flights that the warehouse load skips, flagging each unresolved key."""
    return find_unresolved_flights(Deliveries.in_folder(spark, data_dir))


def _create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def _facts_with_codes(star: Star) -> DataFrame:
    return star.describe(star.facts, *_CODE_COLUMN_RENAMES).withColumnsRenamed(
        _CODE_COLUMN_RENAMES
    )


def _merge_into_copy(
    target: ParquetTable,
    existing_df: DataFrame,
    merge_fn: Callable[[ParquetTable, DataFrame], None],
    incoming_df: DataFrame,
) -> DataFrame:
    """Copy existing rows to `target`, then merge twice to simulate a retry (which is a no-op)."""
    target.append(existing_df)
    merge_fn(target, incoming_df)
    merge_fn(target, incoming_df)
    return target.read()
