from dataclasses import replace
from unittest.mock import patch

import pytest

from skymart.operators.columns import MissingColumnsError
from skymart.schemas import CANONICAL_COLUMNS
from skymart.sources.database import Database
from skymart.sources.tables import ParquetTable
from skymart.staging.area import StagingArea, StagingError, stage_year
from skymart.staging.deliveries import Deliveries
from skymart.staging.resumable import ResumableLoad
from skymart.staging.row_window import RowWindow
from tests.support import (
    data_file_mtimes,
    make_deliveries,
    make_flights,
    collect_sorted,
)


@pytest.fixture
def area(spark, tmp_path):
    return StagingArea(spark, str(tmp_path / "staging")).create()


@pytest.fixture
def csv_delivery(tmp_path):
    """Write CSVs for ten flights (days 1-10) and their lookups; day 1 has an unknown airline."""
    header = ",".join(CANONICAL_COLUMNS).upper()
    flight_lines = (
        f"x,2015,1,{day},{'AA' if day > 1 else 'ZZ'},N1,AAA,BBB,100.0,,3,9:30,2,Weather\n"
        for day in range(1, 11)
    )
    file_contents = {
        "flights.csv": f"EXTRA,{header}\n" + "".join(flight_lines),
        "airlines.csv": "AIRLINE,IATA_CODE\nAcme,AA\n",
        "airports.csv": 'IATA_CODE,AIRPORT,CITY,STATE,LATITUDE\nAAA,"A, Intl",C,X,1\nBBB,B,,Y,2\n',
    }
    for name, text in file_contents.items():
        (tmp_path / name).write_text(text)
    return [str(tmp_path / name) for name in file_contents]


def test_stages_year_from_csv_files(spark, area, csv_delivery):
    stage_year(spark, area.folder, 2015, *csv_delivery)
    staged = area.extract()
    assert collect_sorted(staged.flights, "flight_id", "day") == [
        (day - 1, day) for day in range(2, 11)
    ]
    values = collect_sorted(
        staged.flights, "distance", "arrival_delay", "departure_time", "cancelled"
    )
    assert set(values) == {(100, None, None, 1)}
    assert collect_sorted(staged.airlines) == [(0, 2015, "AA", "Acme")]
    assert collect_sorted(staged.airports, "airport", "city") == [
        ("A, Intl", "C"),
        ("B", None),
    ]


def test_stages_year_from_database_tables_without_internal_ids(spark, area):
    deliveries = make_deliveries(spark, [{"day": 1}, {"day": 2}, {"airline": "ZZ"}])
    database = Database(spark, "jdbc:derby:memory:staging_source;create=true")
    database.append(
        deliveries.flights.withColumnRenamed("record_id", "FLIGHT_ID"), "flight"
    )
    database.append(deliveries.airlines.drop("row_id", "source_year"), "airline")
    database.append(deliveries.airports.drop("row_id", "source_year"), "airport")
    lookups = (database.read("airline"), database.read("airport"))
    stage_year(
        spark, area.folder, 2015, database.extract("flight", "FLIGHT_ID"), *lookups
    )
    assert collect_sorted(area.flights.read(), "day") == [(1,), (2,)]
    assert collect_sorted(area.flights.read(), "flight_id") == [(1,), (2,)]


def test_flight_id_equals_record_id_without_renumbering(spark, area, csv_delivery):
    stage_year(spark, area.folder, 2015, *csv_delivery, renumber=False)
    assert collect_sorted(area.flights.read(), "record_id", "flight_id") == [
        (n, n) for n in range(1, 10)
    ]
    row_window = RowWindow(excluded=(2, 8))
    stage_year(
        spark,
        area.folder,
        2015,
        *csv_delivery,
        row_window,
        quarantine=True,
        renumber=False,
    )
    assert collect_sorted(area.flights.read(), "flight_id") == [(1,), (9,)]
    assert collect_sorted(area.quarantine.read(), "record_id", "reason") == [
        (0, "unknown_airline")
    ]


def test_row_window_assigns_positions_before_filtering(spark, area, csv_delivery):
    stage_year(
        spark, area.folder, 2015, *csv_delivery, RowWindow(max_rows=8, excluded=(2, 3))
    )
    assert collect_sorted(area.flights.read(), "day") == [(2,), (5,), (6,), (7,), (8,)]


def test_row_window_applies_per_source_year(spark):
    flights_df = make_flights(
        spark, [{"source_year": 2015 + index % 2} for index in range(20)]
    )
    filtered_df = RowWindow(max_rows=8, excluded=(2, 3)).apply(flights_df)
    expected = [
        (year, row_pos) for year in (2015, 2016) for row_pos in (0, 1, 4, 5, 6, 7)
    ]
    assert collect_sorted(filtered_df, "source_year", "row_pos") == expected


def test_missing_columns_raise_before_any_write(spark, tmp_path):
    deliveries = make_deliveries(spark, [{}])
    flights_df = deliveries.flights.drop("day", "distance")
    with pytest.raises(MissingColumnsError, match="day, distance"):
        stage_year(
            spark,
            str(tmp_path),
            2015,
            flights_df,
            deliveries.airlines,
            deliveries.airports,
        )
    assert not list(tmp_path.iterdir())


def test_constraint_violation_rejects_only_affected_year(spark, area):
    overrides = [
        {"source_year": 2015},
        {"source_year": 2015, "airline": "ZZ", "tail_number": "x" * 21},
        {"source_year": 2016},
        {"source_year": 2016, "departure_time": "99:99:99", "tail_number": "x" * 21},
        {"source_year": 2017},
    ]
    airlines = [(year, "AA", "Acme") for year in (2015, 2016, 2017, 2017)]
    assert area.stage(make_deliveries(spark, overrides, airlines)) == {
        2016: "1 break flight_too_long, 1 break time_out_of_range",
        2017: "2 bad of 2 airlines, 0 bad of 2 airports",
    }
    assert collect_sorted(area.flights.read(), "record_id") == [(1,)]
    assert collect_sorted(area.airlines.read(), "source_year") == [(2015,), (2016,)]


def test_restaging_overwrites_year_unless_validation_fails(spark, area):
    def stage_flights(*overrides):
        deliveries = make_deliveries(spark, list(overrides))
        stage_year(
            spark,
            area.folder,
            2015,
            deliveries.flights,
            deliveries.airlines,
            deliveries.airports,
        )

    stage_flights({"day": 1}, {"day": 2})
    stage_flights({"day": 3})
    with pytest.raises(StagingError, match="time_out_of_range"):
        stage_flights({"day": 4}, {"departure_time": "24:00:00"})
    assert collect_sorted(area.flights.read(), "flight_id", "day") == [(1, 3)]


def test_append_preserves_existing_files_and_rejects_duplicate_ids(spark, area):
    deliveries = make_deliveries(spark, [{}] * 4)
    area.stage(
        replace(deliveries, flights=deliveries.flights.filter("record_id IN (2, 4)"))
    )
    mtimes_before = data_file_mtimes(area.folder)
    assert area.append(deliveries.flights) == {
        2015: "some record ids are staged already"
    }
    assert data_file_mtimes(area.folder) == mtimes_before
    assert area.append(deliveries.flights.filter("record_id IN (1, 3)")) == {}
    assert mtimes_before.items() < data_file_mtimes(area.folder).items()
    ids = collect_sorted(area.flights.read(), "flight_id", "record_id")
    assert ids == [(1, 2), (2, 4), (3, 1), (4, 3)]


def test_every_flight_is_staged_or_quarantined_once(spark, area, folders):
    deliveries = Deliveries.in_folder(spark, folders["awkward"])
    for _ in range(2):
        area.stage_or_quarantine(deliveries)
    staged = collect_sorted(area.flights.read(), "record_id")
    quarantined = collect_sorted(area.quarantine.read(), "record_id")
    assert sorted(staged + quarantined) == collect_sorted(
        deliveries.flights, "record_id"
    )


def test_resumed_load_preserves_committed_chunks(spark, tmp_path):
    deliveries = make_deliveries(spark, [{}] * 40)
    initial_load = ResumableLoad(spark, str(tmp_path), pieces=4)
    assert initial_load.run(deliveries, max_commits=1) == 1
    assert 0 < initial_load.flights.read().count() < 40
    committed_mtimes = data_file_mtimes(tmp_path)

    resumed_load = ResumableLoad(spark, str(tmp_path), pieces=9)
    assert resumed_load.run(deliveries) == 3
    final_mtimes = data_file_mtimes(tmp_path)
    assert committed_mtimes.items() <= final_mtimes.items()
    assert resumed_load.run(deliveries) == 0
    assert data_file_mtimes(tmp_path) == final_mtimes
    assert collect_sorted(resumed_load.flights.read().drop("piece")) == collect_sorted(
        deliveries.flights
    )


def test_written_but_uncommitted_chunk_is_not_duplicated_on_retry(spark, tmp_path):
    deliveries = make_deliveries(spark, [{}] * 40)
    load = ResumableLoad(spark, str(tmp_path))
    load.run(deliveries, max_commits=1)
    with patch.object(
        ParquetTable, "append_values", side_effect=OSError
    ), pytest.raises(OSError):
        load.run(deliveries)
    assert load.run(deliveries) == 2
    assert collect_sorted(load.flights.read().drop("piece")) == collect_sorted(
        deliveries.flights
    )


def test_chunk_count_scales_with_row_count(spark, tmp_path):
    load = ResumableLoad(spark, str(tmp_path), rows_per_piece=10)
    load.run(make_deliveries(spark, [{}] * 61), max_commits=0)
    assert load.planned.read().count() == 7


def test_backfill_rejects_changed_input(spark, tmp_path):
    load = ResumableLoad(spark, str(tmp_path), pieces=1)
    original_input = make_deliveries(spark, [{}] * 9)
    load.run(original_input)
    with pytest.raises(
        StagingError, match="planned for 9 flights .* now has 18 flights"
    ):
        load.run(make_deliveries(spark, [{}] * 9 + [{"source_year": 2016}] * 9))
    with pytest.raises(StagingError, match="new folder"):
        load.run(make_deliveries(spark, [{}] * 9, [(2015, "BB", "Bee")]))
    assert load.run(original_input) == 0
