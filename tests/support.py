"""Helpers for building small test inputs and comparing results."""

import math
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from skymart import schemas
from skymart.sources.tables import create_small_df
from skymart.staging.deliveries import Deliveries

VALID_FLIGHT = {
    "source_year": 2015,
    "year": 2015,
    "month": 1,
    "day": 2,
    "airline": "AA",
    "tail_number": "N1",
    "origin_airport": "AAA",
    "destination_airport": "BBB",
    "distance": 100,
    "arrival_delay": 5,
    "departure_delay": 7,
    "departure_time": "09:30:00",
    "cancelled": 0,
    "cancellation_reason": "No Cancellation",
}


def make_df(spark, schema: str | StructType, rows) -> DataFrame:
    parsed_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return create_small_df(spark, rows, parsed_schema)


def make_flights(spark, overrides: list[dict]) -> DataFrame:
    """Build one flight per dict in `overrides`, using `VALID_FLIGHT` for the default values."""
    records = (
        {"record_id": i, **VALID_FLIGHT, **override}
        for i, override in enumerate(overrides, 1)
    )
    schema = schemas.DELIVERED_FLIGHT
    return make_df(
        spark, schema, [[row[name] for name in schema.names] for row in records]
    )


def make_deliveries(
    spark, overrides: list[dict], airlines=None, airports=None
) -> Deliveries:
    """Build flights along with airline and airport lookup tables.

    Lookup rows are (year, code, name) tuples. By default, each source year has airline AA and
    airports AAA and BBB.
    """
    years = sorted({override.get("source_year", 2015) for override in overrides})
    if airlines is None:
        airlines = [(year, "AA", "Acme") for year in years]
    if airports is None:
        airports = [
            (year, code, code.title()) for year in years for code in ("AAA", "BBB")
        ]
    return Deliveries(
        make_flights(spark, overrides),
        make_df(spark, schemas.AIRLINE, [(i, *row) for i, row in enumerate(airlines)]),
        make_df(
            spark,
            schemas.AIRPORT,
            [(i, *row, "City", "X") for i, row in enumerate(airports)],
        ),
    )


def collect_sorted(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, selecting only `columns` if given."""
    return _sort_rows((rows.select(*columns) if columns else rows).collect())


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def data_file_mtimes(directory) -> dict[Path, int]:
    """Map each part file under `directory` to its modification time in nanoseconds."""
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")}


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows are equal ignoring order, comparing floats within `tolerance`."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _is_close(a, b, tolerance) for a, b in pairs
        ), f"{actual_row} is not {expected_row}"


def _sort_rows(rows) -> list[tuple]:
    def sort_key(row):
        floats_last = sorted(row, key=lambda value: isinstance(value, float))
        return [(value is None, type(value).__name__, value) for value in floats_last]

    return sorted(map(tuple, rows), key=sort_key)


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
