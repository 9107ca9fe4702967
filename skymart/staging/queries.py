"""Staging jobs over a directory of tables. Each staging area is a new scratch directory."""

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.functions.times import shaped_time
from skymart.schemas import CANONICAL_COLUMNS, INT, LONG, layout
from skymart.session import new_scratch_path
from skymart.sources.database import Database
from skymart.sources.tables import create_small_df
from skymart.staging.area import StagingArea
from skymart.staging.deliveries import Deliveries, source_years
from skymart.staging.resumable import ResumableLoad
from skymart.staging.row_window import PARTIAL_LOAD, RowWindow
from skymart.staging.rules import count_violations

_LOOKUP_CHECK_SCHEMA = layout(
    source_year=INT,
    airline_rows=LONG,
    airport_rows=LONG,
    bad_airlines=LONG,
    bad_airports=LONG,
)


def _create_staging_area(spark: SparkSession, renumber: bool = True) -> StagingArea:
    return StagingArea(spark, new_scratch_path(spark, "staging"), renumber).create()


def stage_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each year's lookup files and return the delivered, invalid and staged row counts."""
    area = _create_staging_area(spark)
    checks = area.stage_lookups(Deliveries.in_folder(spark, data_dir))
    report_df = create_small_df(spark, checks, _LOOKUP_CHECK_SCHEMA)
    for count_col, table in (
        ("airlines_staged", area.airlines),
        ("airports_staged", area.airports),
    ):
        staged_counts = (
            table.read().groupBy("source_year").agg(F.count("*").alias(count_col))
        )
        report_df = report_df.join(staged_counts, "source_year", "left")
    return report_df.fillna(0)


def stage_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every year that passes validation, and return its flights with their new IDs."""
    area = _create_staging_area(spark)
    area.stage(Deliveries.in_folder(spark, data_dir))
    return area.flights.read()


def append_staged_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each year in three appends with consecutive IDs: late rows, months 1-6, the rest."""
    deliveries = Deliveries.in_folder(spark, data_dir)
    area = _create_staging_area(spark)
    years = source_years(deliveries.airlines, deliveries.airports)
    area.write_lookups(deliveries, years, years)
    is_late = F.col("year") < F.col("source_year")
    in_first_half = F.col("month").between(1, 6)
    file_no_col = F.when(is_late, 1).when(in_first_half, 2).otherwise(3)
    for file_no in (1, 2, 3):
        area.append(deliveries.flights.filter(file_no_col == file_no))
    return area.flights.read().select(
        "record_id",
        "source_year",
        file_no_col.alias("file_no"),
        "flight_id",
        *CANONICAL_COLUMNS,
    )


def stage_row_window(
    spark: SparkSession, data_dir: str, window: RowWindow = PARTIAL_LOAD
) -> DataFrame:
    """Return the flights that a load limited to a window of row positions would stage."""
    deliveries = Deliveries.in_folder(spark, data_dir)
    selected_df = replace(
        deliveries, flights=window.apply(deliveries.flights)
    ).listed_flights()
    return selected_df.select(
        "record_id",
        "source_year",
        "row_pos",
        "airline",
        "origin_airport",
        "destination_airport",
    )


def resume_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a restart: stop a staging load after one commit, resume it, then rerun it."""
    deliveries = Deliveries.in_folder(spark, data_dir)
    load = ResumableLoad(spark, new_scratch_path(spark, "staging"))
    load.run(deliveries, max_commits=1)
    load.run(deliveries)
    load.run(deliveries)
    return (
        load.flights.read()
        .groupBy("source_year", "airline")
        .agg(
            F.count("*").alias("flights"),
            F.count_distinct("record_id").alias("records"),
            F.sum("distance").alias("total_distance"),
        )
    )


def quarantine_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the valid flights and return the quarantined ones with their rejection reasons."""
    area = _create_staging_area(spark, renumber=False)
    area.stage_or_quarantine(Deliveries.in_folder(spark, data_dir))
    return area.quarantine.read()


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each delivery's violations of the staging schema's constraints."""
    return count_violations(Deliveries.in_folder(spark, data_dir))


def database_roundtrip(
    spark: SparkSession, data_dir: str, url: str | None = None, connections: int = 8
) -> DataFrame:
    """Write the matched flights to a new relational database table and read them back."""
    flights = Deliveries.in_folder(spark, data_dir).listed_flights()
    flights = flights.withColumn("departure_time", shaped_time(F.col("departure_time")))
    database = Database(spark, url) if url else Database.of_session(spark)
    database = replace(database, connections=connections)
    table_name = f"staged_flights_{uuid.uuid4().hex[:12]}"
    database.append(flights, table_name)
    return database.extract(table_name, id_column="record_id")
