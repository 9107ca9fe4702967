"""Tests for loading from externally populated staging databases that use native SQL types."""

import uuid
from unittest.mock import patch

import pytest

from skymart.cli import main
from skymart.sources.database import URL_SETTING, Database
from skymart.staging.area import StagingArea, stage_year
from skymart.warehouse.from_databases import load_databases
from skymart.warehouse.store import Warehouse
from tests.support import make_deliveries, collect_sorted

# Spark cannot create a TIME column, so departure_time and the cancelled flag are added with raw SQL.
NATIVE_COLUMN_DDL = (
    "ALTER TABLE flight ADD COLUMN departure_time TIME",
    "ALTER TABLE flight ADD COLUMN cancelled BOOLEAN",
    "UPDATE flight SET departure_time = '23:30:00', cancelled = true WHERE flight_id = 1",
)


@pytest.fixture(scope="module")
def address(spark):
    """Return the JDBC URL template for the per-year databases.

    Only the 2015 database exists, and one of its flights has an unknown airline.
    """
    url_template = f"jdbc:derby:memory:{uuid.uuid4().hex}_{{year}}"
    url = url_template.format(year=2015)
    deliveries = make_deliveries(spark, [{}, {}, {"airline": "ZZ"}])
    create_url = f"{url};create=true"
    flights_df = deliveries.flights.drop("departure_time", "cancelled")
    tables = {
        "flight": flights_df,
        "airline": deliveries.airlines,
        "airport": deliveries.airports,
    }
    for name, df in tables.items():
        table_df = df.withColumnRenamed("record_id", "FLIGHT_ID").drop(
            "row_id", "source_year"
        )
        Database(spark, create_url).append(table_df, name)
    connection = spark._jvm.java.sql.DriverManager.getConnection(url)
    for statement in NATIVE_COLUMN_DDL:
        connection.createStatement().execute(statement)
    connection.close()
    return url_template


def test_missing_database_does_not_block_other_years(spark, address, tmp_path):
    databases = {
        year: Database(spark, address.format(year=year)) for year in (2014, 2015)
    }
    warehouse = Warehouse(spark, str(tmp_path)).create()
    assert collect_sorted(load_databases(databases, warehouse)) == [
        (2014, "failed", 0, 0, 0, 0, 0, "Could not read FLIGHT in the database."),
        (2015, "loaded", 3, 2, 1, 2, 2, None),
    ]
    facts = collect_sorted(
        warehouse.facts.read(), "record_id", "departure_time", "cancelled_flag"
    )
    assert facts == [(1, "23:30:00.000", 1), (2, None, 0)]


def test_staging_preserves_time_values_regardless_of_session_time_zone(
    spark, address, tmp_path, set_conf
):
    set_conf("spark.sql.session.timeZone", "Asia/Tokyo")
    database = Database(spark, address.format(year=2015))
    lookups = (database.read("airline"), database.read("airport"))
    stage_year(
        spark, str(tmp_path), 2015, database.read("flight", "flight_id"), *lookups
    )
    staged_df = StagingArea(spark, str(tmp_path)).flights.read()
    assert collect_sorted(staged_df, "departure_time", "cancelled") == [
        ("23:30:00", 1),
        (None, None),
    ]


def test_load_db_command_resolves_jdbc_url_by_year(
    spark, address, tmp_path, set_conf, caplog
):
    command = ["load-db", str(tmp_path), "--years", "2015"]
    assert main(command) == 1
    assert URL_SETTING in caplog.text
    set_conf(URL_SETTING, address)
    assert main(command) == 0
    with patch.object(Database, "read", side_effect=AssertionError):
        assert main([*command, "--mode", "resume"]) == 0
    assert Warehouse(spark, str(tmp_path)).facts_per_year() == {2015: 2}
