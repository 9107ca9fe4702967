"""Schemas for the canonical flight record and the staging and warehouse tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
BOOLEAN = BooleanType()


def layout(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of `schema` with the given columns appended."""
    return StructType([*schema, *layout(**columns)])


_CANONICAL_TYPES = {
    "year": INT,
    "month": INT,
    "day": INT,
    "airline": TEXT,
    "tail_number": TEXT,
    "origin_airport": TEXT,
    "destination_airport": TEXT,
    "distance": INT,
    "arrival_delay": INT,
    "departure_delay": INT,
    "departure_time": TEXT,
    "cancelled": INT,
    "cancellation_reason": TEXT,
}

# Output schema of every cleaner and input schema of the staging load.
CANONICAL = layout(**_CANONICAL_TYPES)
CANONICAL_COLUMNS = tuple(CANONICAL.names)
CLEANED_FLIGHT = layout(row_id=LONG, **_CANONICAL_TYPES)

# Columns the cleaner requires from Parquet files in the 2015 format. Times are HHMM numbers.
RAW_2015 = layout(
    row_id=LONG,
    **_CANONICAL_TYPES
    | dict.fromkeys(("arrival_delay", "departure_delay", "departure_time"), DOUBLE),
)

# A delivery is one source_year of flights plus its two lookup tables. IDs increase in file order.
DELIVERED_FLIGHT = layout(record_id=LONG, source_year=INT, **_CANONICAL_TYPES)
STAGED_FLIGHT = layout(
    record_id=LONG, source_year=INT, flight_id=LONG, **_CANONICAL_TYPES
)
QUARANTINED_FLIGHT = layout(
    record_id=LONG, source_year=INT, reason=TEXT, **_CANONICAL_TYPES
)
AIRLINE = layout(row_id=LONG, source_year=INT, iata_code=TEXT, airline=TEXT)
AIRPORT = layout(
    row_id=LONG, source_year=INT, iata_code=TEXT, airport=TEXT, city=TEXT, state=TEXT
)

# Maximum length, in code points, of each string column in staging.
AIRLINE_MAX_LENGTHS = {"iata_code": 10, "airline": 100}
AIRPORT_MAX_LENGTHS = {"iata_code": 10, "airport": 100, "city": 50, "state": 50}
FLIGHT_MAX_LENGTHS = {
    "airline": 10,
    "tail_number": 20,
    "origin_airport": 10,
    "destination_airport": 10,
    "cancellation_reason": 50,
}

# added_year and record_id track lineage back to a delivery. They are null in rows loaded elsewhere.
DIM_DATE = layout(date_key=LONG, year=INT, month=INT, day=INT)
DIM_AIRLINE = layout(airline_key=LONG, iata_code=TEXT, airline=TEXT, added_year=INT)
DIM_AIRPORT = layout(
    airport_key=LONG,
    iata_code=TEXT,
    airport=TEXT,
    city=TEXT,
    state=TEXT,
    added_year=INT,
)
FACT_FLIGHT = layout(
    flight_id=LONG,
    source_year=INT,
    date_key=LONG,
    airline_key=LONG,
    origin_airport_key=LONG,
    dest_airport_key=LONG,
    distance=INT,
    arrival_delay=INT,
    departure_delay=INT,
    cancelled_flag=INT,
    departure_time=TEXT,
    cancel_reason=TEXT,
    record_id=LONG,
)
ROUTE_KEYS = ("origin_airport_key", "dest_airport_key")
FACT_VALUE_COLUMNS = (
    "distance",
    "arrival_delay",
    "departure_delay",
    "cancelled_flag",
    "departure_time",
    "cancel_reason",
)
