"""Yearly deliveries of flights and lookup tables, and the joins between them."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart import schemas
from skymart.session import run_concurrently
from skymart.sources.files import Source, read_records
from skymart.sources.tables import create_small_df, table_path


@dataclass(frozen=True)
class DimensionRole:
    """A flight's reference to a dimension: its code column, lookup table and fact table key."""

    name: str
    column: str
    lookup: str
    fact_key: str

    @property
    def unlisted(self) -> str:
        """The name of this role's unmatched-code flag column in `Deliveries.flagged_flights`."""
        return f"{self.name}_unlisted"


DIMENSION_ROLES = (
    DimensionRole("airline", "airline", "airlines", "airline_key"),
    DimensionRole("origin", "origin_airport", "airports", "origin_airport_key"),
    DimensionRole("destination", "destination_airport", "airports", "dest_airport_key"),
)


@dataclass(frozen=True)
class Deliveries:
    """The flights, airlines and airports of one or more years, each with a source_year column.

    Codes are joined on exact equality, so nulls never match. The joins have no hints: Spark
    broadcasts a lookup if its files are small enough, and otherwise shuffles and splits skewed
    partitions.
    """

    flights: DataFrame
    airlines: DataFrame
    airports: DataFrame

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        flights: Source,
        airlines: Source,
        airports: Source,
        year: int | None = None,
    ) -> "Deliveries":
        """Read three tables, Parquet paths or CSV paths, keeping only the columns in their schemas.

        Inputs without a source_year column are assigned `year`; inputs with one are filtered to it.
        Raises `MissingColumnsError` if a required column is missing.
        """
        read_source = partial(
            read_records, spark, **({} if year is None else {"source_year": year})
        )
        dfs = run_concurrently(
            spark,
            partial(read_source, flights, schemas.DELIVERED_FLIGHT),
            partial(read_source, airlines, schemas.AIRLINE),
            partial(read_source, airports, schemas.AIRPORT),
        )
        return cls(*dfs) if year is None else cls(*dfs).of_years([year])

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> "Deliveries":
        """Read the flights, airlines and airports tables in a directory, such as a staging area."""
        paths = (
            table_path(data_dir, name) for name in ("flights", "airlines", "airports")
        )
        return cls.read(spark, *paths)

    @classmethod
    def empty(cls, spark: SparkSession) -> "Deliveries":
        """Return an instance with three empty tables."""
        table_schemas = (schemas.DELIVERED_FLIGHT, schemas.AIRLINE, schemas.AIRPORT)
        return cls(*(create_small_df(spark, [], schema) for schema in table_schemas))

    def union(self, other: "Deliveries") -> "Deliveries":
        """Union these deliveries with those of other years."""
        return Deliveries(
            self.flights.unionByName(other.flights),
            self.airlines.unionByName(other.airlines),
            self.airports.unionByName(other.airports),
        )

    def years(self) -> list[int]:
        """Return the years present in any of the three tables, in ascending order."""
        return source_years(self.flights, self.airlines, self.airports)

    def of_years(self, years: Iterable[int]) -> "Deliveries":
        """Filter all three tables to the given years."""
        year_filter = F.col("source_year").isin(list(years))
        return Deliveries(
            self.flights.filter(year_filter),
            self.airlines.filter(year_filter),
            self.airports.filter(year_filter),
        )

    def codes(self, role: DimensionRole) -> DataFrame:
        """Return the lookup's join keys: source_year and the code, aliased to the flight column."""
        lookup_df = getattr(self, role.lookup)
        return lookup_df.select("source_year", F.col("iata_code").alias(role.column))

    def listed_flights(self) -> DataFrame:
        """Return the matched flights: those whose three codes are all in their year's lookups."""
        matched_df = self.flights
        for role in DIMENSION_ROLES:
            matched_df = matched_df.join(
                self.codes(role), ["source_year", role.column], "left_semi"
            )
        return matched_df.select(*self.flights.columns)

    def flagged_flights(self) -> DataFrame:
        """Return all flights with airline_unlisted, origin_unlisted and destination_unlisted."""
        flagged_df = self.flights
        for role in DIMENSION_ROLES:
            codes_df = (
                self.codes(role).distinct().withColumn(role.unlisted, F.lit(False))
            )
            flagged_df = flagged_df.join(codes_df, ["source_year", role.column], "left")
        return flagged_df.fillna(True, [role.unlisted for role in DIMENSION_ROLES])


def unknown_code_reason() -> Column:
    """Map a flight's flags to unknown_airline, unknown_origin, unknown_destination or null."""
    return F.coalesce(
        *(
            F.when(F.col(role.unlisted), f"unknown_{role.name}")
            for role in DIMENSION_ROLES
        )
    )


def source_years(*dfs: DataFrame) -> list[int]:
    """Return the distinct source_year values across the DataFrames, in ascending order."""
    years_df = reduce(DataFrame.union, (df.select("source_year") for df in dfs))
    return sorted(year for (year,) in years_df.distinct().collect())
