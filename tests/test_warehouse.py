import re
from dataclasses import replace

import pytest
from skymart.warehouse import queries
from skymart.warehouse.dimensions import merge_dates, merge_members
from skymart.warehouse.store import Warehouse
from tests.support import data_file_mtimes, make_deliveries, collect_sorted

TIME_PATTERN = re.compile(r"(\d\d:\d\d:\d\d)(?:\.(\d{1,7}))?", re.ASCII)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse")).create()


@pytest.fixture
def two_years(spark):
    """Build input where a 2015 flight uses airline NEW, listed only in 2016, and 2016 renames AA."""
    overrides = [
        {},
        {"airline": "NEW"},
        {"source_year": 2016, "year": 2016, "airline": "NEW"},
    ]
    airlines = [
        (2015, "AA", "Acme"),
        (2016, "AA", "Renamed"),
        (2016, "NEW", "Newcomer"),
    ]
    return make_deliveries(spark, overrides, airlines)


def get_iata_codes(rows, year=None):
    return {row["iata_code"] for row in rows if year in (None, row.get("source_year"))}


def expected_facts(flights, year, airline_codes, airport_codes):
    """Return one year's expected fact rows keyed by record_id, given the codes known at load time."""
    facts = {}
    for row in flights:
        codes = {
            name: row[name]
            for name in ("airline", "origin_airport", "destination_airport")
        }
        airline, *route_airports = codes.values()
        has_keys = None not in (row["year"], row["month"], row["day"], *codes.values())
        if (
            row["source_year"] == year
            and has_keys
            and airline in airline_codes
            and airport_codes >= {*route_airports}
        ):
            time_match = TIME_PATTERN.fullmatch(row["departure_time"] or "")
            facts[row["record_id"]] = codes | {
                "date_key": row["year"] * 10_000 + row["month"] * 100 + row["day"],
                **{
                    name: row[name]
                    for name in ("distance", "arrival_delay", "departure_delay")
                },
                "cancelled_flag": int(bool(row["cancelled"])),
                "departure_time": time_match
                and f"{time_match[1]}.{time_match[2] or ''}000"[:12],
                "cancel_reason": row["cancellation_reason"],
            }
    return facts


def assert_facts(facts, expected):
    assert sorted(fact.record_id for fact in facts) == sorted(expected)
    assert all(
        expected[fact.record_id].items() <= fact.asDict().items() for fact in facts
    )
    assert len({fact.flight_id for fact in facts}) == len(facts)


def test_repeated_dimension_merge_writes_no_files(warehouse, two_years):
    def merge_and_get_mtimes():
        merge_dates(warehouse.dates, two_years.flights)
        merge_members(warehouse.airports, two_years.airports)
        return data_file_mtimes(warehouse.folder)

    assert merge_and_get_mtimes() == merge_and_get_mtimes()
    assert collect_sorted(warehouse.dates.read(), "date_key") == [
        (20150102,),
        (20160102,),
    ]
