"""A snapshot of the star schema, with helpers for joining dimension attributes."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skymart import schemas
from skymart.functions.dates import flight_date
from skymart.sources.tables import ParquetTable, table_path

# Fact foreign key -> (dimension, dimension primary key, {output attribute: dimension column}).
_DIMENSION_JOINS = {
    "date_key": ("dates", "date_key", {"year": "year", "month": "month", "day": "day"}),
    "airline_key": (
        "airlines",
        "airline_key",
        {"airline_code": "iata_code", "airline": "airline"},
    ),
    "origin_airport_key": (
        "airports",
        "airport_key",
        {
            "origin_code": "iata_code",
            "origin": "airport",
            "origin_city": "city",
            "origin_state": "state",
        },
    ),
    "dest_airport_key": (
        "airports",
        "airport_key",
        {
            "destination_code": "iata_code",
            "destination": "airport",
            "destination_city": "city",
            "destination_state": "state",
        },
    ),
}


@dataclass(frozen=True)
class Star:
    """The fact table and its three dimensions. Their files are listed once, at read time."""

    facts: DataFrame
    dates: DataFrame
    airlines: DataFrame
    airports: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, warehouse_dir: str) -> "Star":
        """Read the star schema stored in `warehouse_dir`."""

        def load_table(name: str, schema: StructType) -> DataFrame:
            return ParquetTable(spark, table_path(warehouse_dir, name), schema).read()

        return cls(
            load_table("fact_flight", schemas.FACT_FLIGHT),
            load_table("dim_date", schemas.DIM_DATE),
            load_table("dim_airline", schemas.DIM_AIRLINE),
            load_table("dim_airport", schemas.DIM_AIRPORT),
        )

    @property
    def flown(self) -> DataFrame:
        """The facts for flights that were not cancelled."""
        return self.facts.filter(F.col("cancelled_flag") == 0)

    def describe(self, rows: DataFrame, *attributes: str) -> DataFrame:
        """Join dimension attributes onto rows that contain the fact table's foreign keys.

        Supported attributes are year, month, day, airline_code, airline, origin and destination,
        plus the _code, _city and _state variants of the last two. Only the required dimensions are
        joined. These are inner joins, so rows with an unmatched key are dropped.
        """
        unknown = set(attributes).difference(
            *(column_map for _, _, column_map in _DIMENSION_JOINS.values())
        )
        if unknown:
            raise ValueError(
                f"No dimension has these attributes: {', '.join(sorted(unknown))}"
            )
        for fact_key, (dimension, dim_key, column_map) in _DIMENSION_JOINS.items():
            columns = [
                F.col(column_map[name]).alias(name)
                for name in attributes
                if name in column_map
            ]
            if columns:
                dim_df = getattr(self, dimension).select(
                    F.col(dim_key).alias(fact_key), *columns
                )
                rows = rows.join(dim_df, fact_key)
        return rows

    def on_real_dates(self, rows: DataFrame) -> DataFrame:
        """Keep rows whose date_key is a valid calendar date, and add that date as `flight_date`."""
        dates = self.dates.select("date_key", flight_date().alias("flight_date"))
        return rows.join(dates.dropna(), "date_key")
