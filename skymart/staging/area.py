"""Staging tables and the loads that populate them.

All years in a load share the same few Spark jobs, but each is accepted or rejected independently.
Restaging a year overwrites it. If the new delivery is rejected, the year's staged flights and their
lookups are left unchanged.
"""

import logging
from collections.abc import Collection, Mapping
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skymart import schemas
from skymart.operators.materialize import materialize
from skymart.operators.ordering import id_block, with_position
from skymart.operators.overlap import split_by_overlap
from skymart.session import run_concurrently
from skymart.sources.files import Source, read_records
from skymart.sources.tables import ParquetTable, table_path, unsorted_writes
from skymart.staging.deliveries import (
    DIMENSION_ROLES,
    Deliveries,
    unknown_code_reason,
    source_years,
)
from skymart.staging.row_window import RowWindow
from skymart.staging.rules import (
    flight_rules,
    normalize_for_staging,
    count_lookup_violations,
)

log = logging.getLogger(__name__)


class StagingError(ValueError):
    """Raised when a delivery violates the constraints of the staging schema."""


class LookupCheck(NamedTuple):
    """Total and invalid (key or length violation) row counts for a year's two lookup files."""

    source_year: int
    airline_rows: int
    airport_rows: int
    bad_airlines: int
    bad_airports: int

    @property
    def airlines_load(self) -> bool:
        """Whether airlines can be loaded: both files have rows and all airlines are valid."""
        return (
            self.airline_rows > 0 and self.airport_rows > 0 and self.bad_airlines == 0
        )

    @property
    def airports_load(self) -> bool:
        """Whether airports can be loaded: airlines can be loaded and all airports are valid."""
        return self.airlines_load and self.bad_airports == 0

    def __str__(self) -> str:
        return (
            f"{self.bad_airlines} bad of {self.airline_rows} airlines, "
            f"{self.bad_airports} bad of {self.airport_rows} airports"
        )


class FlightCheck(NamedTuple):
    """The result of a single validation pass over delivered flights.

    Only matched flights, whose codes are all in their year's lookups, are counted. `violations`
    maps every year with flights to a summary of its violation counts per rule. `blocks` holds the
    row count per ID block, which is all that flight ID assignment needs.
    """

    violations: dict[int, str]
    blocks: DataFrame

    @classmethod
    def of(cls, deliveries: Deliveries) -> "FlightCheck":
        """Validate flights against the rules and their own year's lookups."""
        is_matched = ~F.greatest(*(role.unlisted for role in DIMENSION_ROLES))
        rules = flight_rules()
        count_exprs = (
            F.count_if(is_matched & is_violated).alias(rule)
            for rule, is_violated in rules.items()
        )
        blocks = deliveries.flagged_flights().groupBy(
            "source_year", id_block("record_id")
        )
        blocks = materialize(
            blocks.agg(F.count_if(is_matched).alias("rows"), *count_exprs)
        )
        yearly_counts = blocks.groupBy("source_year").agg(
            *(F.sum(rule).alias(rule) for rule in rules)
        )
        violations = {
            row.source_year: ", ".join(
                f"{row[rule]} break {rule}" for rule in rules if row[rule]
            )
            for row in yearly_counts.collect()
        }
        return cls(violations, blocks)


class StagingArea:
    """Airline, airport and flight staging tables in one directory, partitioned by source_year.

    flight_id is unique within a year and increases in file order. With `renumber` it is consecutive
    from 1, which costs one shuffle of all flights. Otherwise it equals record_id.
    """

    def __init__(
        self, spark: SparkSession, staging_dir: str, renumber: bool = True
    ) -> None:
        self.spark = spark
        self.folder = staging_dir
        self.renumber = renumber
        self.airlines = self._table("airlines", schemas.AIRLINE)
        self.airports = self._table("airports", schemas.AIRPORT)
        self.flights = self._table("flights", schemas.STAGED_FLIGHT)
        self.quarantine = self._table("quarantine", schemas.QUARANTINED_FLIGHT)

    def _table(self, name: str, schema: StructType) -> ParquetTable:
        return ParquetTable(
            self.spark, table_path(self.folder, name), schema, ("source_year",)
        )

    def create(self) -> "StagingArea":
        """Create the airline, airport and flight tables if they do not exist."""
        run_concurrently(
            self.spark, self.airlines.create, self.airports.create, self.flights.create
        )
        return self

    def extract(self) -> Deliveries:
        """Read all staged flights and lookups."""
        return Deliveries(
            self.flights.read(), self.airlines.read(), self.airports.read()
        )

    def stage_lookups(self, deliveries: Deliveries) -> list[LookupCheck]:
        """Validate the keys and lengths of each lookup file, then stage it in full or reject it.

        A year with staged flights keeps the lookups that those flights were validated against.
        """
        checks = _check_lookups(deliveries)
        self._write_checked_lookups(
            deliveries, checks, [check.source_year for check in checks]
        )
        return checks

    def stage(self, deliveries: Deliveries) -> dict[int, str]:
        """Validate the deliveries, then stage the lookups and matched flights of valid years.

        Returns the rejection reason for each year whose flights were rejected.
        """
        checks, (violations, block_counts) = run_concurrently(
            self.spark,
            lambda: _check_lookups(deliveries),
            lambda: FlightCheck.of(deliveries),
        )
        checks_by_year = {check.source_year: check for check in checks}
        rejected = {year: reason for year, reason in violations.items() if reason}
        rejected |= {
            year: "no lookups were delivered"
            for year in violations
            if year not in checks_by_year
        }
        rejected |= {
            year: str(check)
            for year, check in checks_by_year.items()
            if not check.airports_load
        }
        _warn_rejected_years(rejected)
        self._write_checked_lookups(deliveries, checks, rejected)
        self._write_flights(
            deliveries.listed_flights(),
            checks_by_year.keys() - rejected.keys(),
            block_counts,
        )
        return rejected

    def append(self, flights: DataFrame) -> dict[int, str]:
        """Append one file per year, continuing from that year's maximum flight ID.

        Each file is validated against the staged lookups. The whole file is rejected if a matched
        flight violates a rule or if any of its record IDs is already staged. Returns the rejection
        reason for each rejected year.
        """
        delivery = replace(self.extract(), flights=flights)
        (violations, block_counts), airline_years, airport_years = run_concurrently(
            self.spark,
            lambda: FlightCheck.of(delivery),
            lambda: source_years(delivery.airlines),
            lambda: source_years(delivery.airports),
        )
        stored_df = self.flights.read().filter(
            F.col("source_year").isin(list(violations))
        )
        max_ids, years_with_duplicates = run_concurrently(
            self.spark,
            lambda: dict(stored_df.groupBy("source_year").max("flight_id").collect()),
            lambda: source_years(_match_stored_ids(stored_df, flights)),
        )
        years_with_lookups = set(airline_years) & set(airport_years)
        rejected = {year: reason for year, reason in violations.items() if reason}
        rejected |= dict.fromkeys(
            years_with_duplicates, "some record ids are staged already"
        )
        rejected |= dict.fromkeys(
            violations.keys() - years_with_lookups, "its lookups are not staged"
        )
        _warn_rejected_years(rejected)

        years = violations.keys() - rejected.keys()
        numbered_df = _assign_flight_ids(
            _prepare_accepted_flights(delivery.listed_flights(), years), block_counts
        )
        id_offsets = (
            F.when(F.col("source_year") == year, max_id)
            for year, max_id in max_ids.items()
        )
        flight_id = F.col("flight_id") + F.coalesce(*id_offsets, F.lit(0))
        self.flights.append_counted(
            years, numbered_df.withColumn("flight_id", flight_id)
        )
        return rejected

    def stage_unchecked(self, deliveries: Deliveries, years: Collection[int]) -> None:
        """Stage the lookups and matched flights of `years` without validation.

        Input record IDs are not required. New IDs are generated in the write tasks, so a retried
        task replaces its IDs together with its files.
        """
        self.write_lookups(deliveries, years, years)
        flights = _prepare_accepted_flights(deliveries.listed_flights(), years)
        flights = flights.withColumn("record_id", F.monotonically_increasing_id())
        with unsorted_writes(flights.sparkSession):
            self.flights.replace_exactly(
                years, flights.withColumn("flight_id", F.col("record_id"))
            )

    def stage_or_quarantine(self, deliveries: Deliveries) -> None:
        """Stage valid flights and quarantine invalid ones with the first applicable reason.

        No flight is dropped and no year is rejected. Lookups are staged without validation.
        """
        rules = flight_rules()
        reason = F.coalesce(
            unknown_code_reason(),
            F.when(rules["flight_too_long"], "too_long"),
            F.when(rules["time_out_of_range"], "time_out_of_range"),
        )
        flagged_df = deliveries.flagged_flights().withColumn("reason", reason)
        is_invalid = F.col("reason").isNotNull()
        years = deliveries.years()
        run_concurrently(
            self.spark,
            lambda: self.write_lookups(deliveries, years, years),
            lambda: self._write_flights(flagged_df.filter(~is_invalid), years),
            lambda: self.quarantine.create().replace_exactly(
                years, flagged_df.filter(is_invalid)
            ),
        )

    def write_lookups(
        self,
        deliveries: Deliveries,
        airline_years: Collection[int],
        airport_years: Collection[int],
    ) -> None:
        """Stage the airlines and airports of the given years without validation."""
        run_concurrently(
            self.spark,
            lambda: self.airlines.replace_exactly(airline_years, deliveries.airlines),
            lambda: self.airports.replace_exactly(airport_years, deliveries.airports),
        )

    def _write_checked_lookups(
        self,
        deliveries: Deliveries,
        checks: list[LookupCheck],
        retained_years: Collection[int],
    ) -> None:
        retained_df = self.flights.read().filter(
            F.col("source_year").isin(list(retained_years))
        )
        years_in_use = source_years(retained_df) if retained_years else ()
        writable_checks = [
            check for check in checks if check.source_year not in years_in_use
        ]
        self.write_lookups(
            deliveries,
            airline_years=[
                check.source_year for check in writable_checks if check.airlines_load
            ],
            airport_years=[
                check.source_year for check in writable_checks if check.airports_load
            ],
        )

    def _write_flights(
        self,
        flights: DataFrame,
        years: Collection[int],
        block_counts: DataFrame | None = None,
    ) -> None:
        accepted_df = _prepare_accepted_flights(flights, years).withColumn(
            "flight_id", F.col("record_id")
        )
        if self.renumber:
            accepted_df = _assign_flight_ids(accepted_df, block_counts)
        self.flights.replace_exactly(years, accepted_df)


def stage_year(
    spark: SparkSession,
    staging_dir: str,
    year: int,
    flights: Source,
    airlines: Source,
    airports: Source,
    window: RowWindow | None = None,
    quarantine: bool = False,
    renumber: bool = True,
) -> None:
    """Stage one year from three tables, Parquet paths or CSV paths.

    `window` restricts the load to selected row positions of the flight file. Raises `StagingError`
    if the year is rejected. With `quarantine`, invalid flights are quarantined instead and the year
    is never rejected.
    """
    delivery = Deliveries.read(spark, flights, airlines, airports, year)
    if window:
        delivery = replace(delivery, flights=window.apply(delivery.flights))
    area = StagingArea(spark, staging_dir, renumber).create()
    area.flights.require_layout()
    if quarantine:
        area.stage_or_quarantine(delivery)
    elif rejected := area.stage(delivery):
        raise StagingError(f"No flights of {year} were staged: {rejected[year]}.")


def append_to_year(
    spark: SparkSession, staging_dir: str, year: int, flights: Source
) -> None:
    """Append a table, Parquet path or CSV path to a staged year. Raises `StagingError` if rejected.

    If the input has no record IDs, they are generated to continue from the year's maximum.
    """
    area = StagingArea(spark, staging_dir)
    year_filter = F.col("source_year") == year
    area.flights.require_layout()
    next_id = (
        area.flights.read().filter(year_filter).agg(F.max("record_id") + 1).first()[0]
        or 0
    )
    incoming_df = read_records(
        spark, flights, schemas.DELIVERED_FLIGHT, next_id, source_year=year
    )
    if rejected := area.append(incoming_df.filter(year_filter)):
        raise StagingError(f"No flights were added to {year}: {rejected[year]}.")


def _check_lookups(deliveries: Deliveries) -> list[LookupCheck]:
    violation_counts = count_lookup_violations(deliveries).select(*LookupCheck._fields)
    return [LookupCheck(*row) for row in sorted(violation_counts.collect())]


def _warn_rejected_years(rejected: Mapping[int, str]) -> None:
    for year, reason in sorted(rejected.items()):
        log.warning("No flights of %d were staged: %s.", year, reason)


def _match_stored_ids(stored_df: DataFrame, flights: DataFrame) -> DataFrame:
    join_keys = ["source_year", "record_id"]
    return split_by_overlap(stored_df, flights, join_keys)[0].join(flights, join_keys)


def _prepare_accepted_flights(flights: DataFrame, years: Collection[int]) -> DataFrame:
    return normalize_for_staging(flights.filter(F.col("source_year").isin(list(years))))


def _assign_flight_ids(flights: DataFrame, block_counts: DataFrame | None) -> DataFrame:
    indexed_df = with_position(
        flights, "place", within="source_year", by="record_id", counted=block_counts
    )
    return indexed_df.withColumn("flight_id", F.col("place") + 1)
