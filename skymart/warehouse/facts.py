"""Build facts from staged flights by resolving dimension keys and assigning flight ids."""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymart.functions.dates import date_key
from skymart.functions.labels import is_flag_set
from skymart.functions.times import time_to_millis
from skymart.operators.materialize import broadcast_if_small
from skymart.operators.ordering import with_position
from skymart.staging.deliveries import DIMENSION_ROLES, Deliveries

FACT_KEYS = ["date_key", *(role.fact_key for role in DIMENSION_ROLES)]

_MIN_YEAR = -(2**31)

# Record ids that differ only in this many low-order bits belong to the same block.
BLOCK_BITS = 24


def build_key_lookup(
    dimension: DataFrame,
    staged_lookup: DataFrame | None = None,
    committed_years: Collection[int] = (),
) -> DataFrame:
    """Map each iata_code to its surrogate `key` and the first year it is valid (`known_from`).

    During a load, `staged_lookup` holds the rows being loaded. Members inserted by a completed load
    are valid for all years; others are valid only from the first year that lists them. This makes
    multi-year and restarted loads produce the same result as loading the years sequentially.
    """
    key = F.col(dimension.columns[0]).alias("key")
    if staged_lookup is None:
        return dimension.select("iata_code", key, F.lit(_MIN_YEAR).alias("known_from"))
    added_year = F.col("added_year")
    valid_from = F.when(
        added_year.isNull() | added_year.isin(list(committed_years)), _MIN_YEAR
    ).otherwise(added_year)
    return (
        dimension.select("iata_code", key, valid_from.alias("source_year"))
        .unionByName(
            staged_lookup.select("iata_code", "source_year"), allowMissingColumns=True
        )
        .groupBy("iata_code")
        .agg(F.max("key").alias("key"), F.min("source_year").alias("known_from"))
    )


def with_dimension_keys(
    flights: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Add the four dimension keys using two `build_key_lookup` tables. Unresolved keys are null."""
    key_lookups = {"airlines": airlines, "airports": airports}
    for role in DIMENSION_ROLES:
        code_matches = F.col(role.column) == F.col("iata_code")
        valid_for_year = F.col("known_from") <= F.col("source_year")
        flights = (
            flights.join(
                key_lookups[role.lookup], code_matches & valid_for_year, "left"
            )
            .withColumnRenamed("key", role.fact_key)
            .drop("iata_code", "known_from")
        )
    return flights.withColumn("date_key", date_key())


def to_facts(flights: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Add every fact column except flight_id, dropping flights with unresolved keys."""
    return (
        with_dimension_keys(flights, airlines, airports)
        .filter(" AND ".join(f"{key} IS NOT NULL" for key in FACT_KEYS))
        .withColumns(
            {
                "cancelled_flag": is_flag_set(F.col("cancelled")).cast("int"),
                "departure_time": time_to_millis(F.col("departure_time")),
                "cancel_reason": F.col("cancellation_reason"),
            }
        )
    )


def find_unresolved_flights(staged: Deliveries) -> DataFrame:
    """Return the flights that a load into an empty warehouse skips, flagging each missing key."""
    airline_years, airport_years = (
        lookup.select("source_year").distinct()
        for lookup in (staged.airlines, staged.airports)
    )

    def filter_loadable_years(df: DataFrame) -> DataFrame:
        df = df.join(airline_years, "source_year", "left_semi")
        return df.join(airport_years, "source_year", "left_semi")

    airlines, airports = (
        filter_loadable_years(lookup)
        .groupBy("iata_code")
        .agg(F.min("row_id").alias("key"), F.min("source_year").alias("known_from"))
        for lookup in (staged.airlines, staged.airports)
    )
    flags = {
        "no_date": "date_key",
        **{f"no_{role.name}": role.fact_key for role in DIMENSION_ROLES},
    }
    return (
        with_dimension_keys(filter_loadable_years(staged.flights), airlines, airports)
        .select(
            "record_id",
            "source_year",
            *(role.column for role in DIMENSION_ROLES),
            *(F.col(key).isNull().alias(flag) for flag, key in flags.items()),
        )
        .filter(" OR ".join(flags))
    )


def record_block() -> Column:
    """Return the block number of a flight's record_id."""
    return F.shiftright("record_id", BLOCK_BITS).alias("block")


class IdRange(NamedTuple):
    """The range of flight ids reserved for one load of one year."""

    source_year: int
    first_id: int
    last_id: int

    @classmethod
    def after(
        cls, last_id: int, source_year: int, num_flights: int, num_blocks: int
    ) -> "IdRange":
        """Allocate the next range after `last_id`, sized for `num_blocks` blocks of record ids."""
        size = max(num_blocks, 1) << BLOCK_BITS
        available_ids = 2**63 - 1 - last_id
        if size > available_ids:
            raise OverflowError(
                f"Only {available_ids} flight ids are left for {num_flights} flights."
            )
        return cls(source_year, last_id + 1, last_id + size)


def assign_block_first_ids(
    blocks: DataFrame, id_ranges: Collection[IdRange]
) -> DataFrame:
    """Assign each non-empty block a `first_id`, packing blocks contiguously in the year's range."""
    year = F.col("source_year")
    range_start = F.coalesce(
        *(F.when(year == r.source_year, r.first_id) for r in id_ranges), F.lit(0)
    )
    distinct_blocks = blocks.select(year, "block").distinct()
    indexed_blocks = with_position(
        distinct_blocks, "place", within="source_year", by="block"
    )
    first_id = (range_start + F.shiftleft("place", BLOCK_BITS)).alias("first_id")
    return broadcast_if_small(indexed_blocks.select(year, "block", first_id))


def with_flight_ids(flights: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add flight_id, computed as the block's `first_id` plus the low-order bits of record_id.

    The ids preserve file order and are deterministic across retries, even for sparse record ids.
    """
    flight_id = F.col("first_id") + F.col("record_id").bitwiseAND(2**BLOCK_BITS - 1)
    joined_df = flights.select("*", record_block()).join(
        blocks, ["source_year", "block"]
    )
    return joined_df.withColumn("flight_id", flight_id).drop("block", "first_id")
