"""Small test cases with expected results computed by hand, independently of any SQL."""

from dataclasses import replace
from datetime import date

from pyspark.sql import functions as F

from skymart import schemas
from skymart.analytics.aircraft import find_rotation_breaks, compute_propagated_delays
from skymart.analytics.cancellations import find_disruption_streaks
from skymart.analytics.delays import compute_monthly_percentiles
from skymart.analytics.peaks import peak_departures
from skymart.quality.codes import repair_flight_codes
from skymart.quality.distances import find_too_short_flights
from skymart.quality.integrity import find_name_collisions
from skymart.quality.losses import count_outcomes
from skymart.quality.records import find_date_gaps
from skymart.warehouse.star import Star
from tests.support import (
    assert_same_rows,
    make_deliveries,
    make_flights,
    make_df,
    collect_sorted,
)

DEFAULT_FACT = {
    "date_key": 20150101,
    "airline_key": 1,
    "origin_airport_key": 1,
    "dest_airport_key": 3,
    "cancelled_flag": 0,
}


def make_star(spark, overrides: list[dict]) -> Star:
    """Build a star schema with one fact row per dict in `overrides`, based on `DEFAULT_FACT`.

    Airlines AA and AB share a name, as do airports AAA and AAB.
    """
    facts = [DEFAULT_FACT | override for override in overrides]
    date_keys = {fact["date_key"] for fact in facts}
    airports = [(1, "AAA", "Field"), (2, "AAB", "Field"), (3, "BBB", "Bay")]
    fact_rows = [
        [fact.get(name) for name in schemas.FACT_FLIGHT.names] for fact in facts
    ]
    return Star(
        make_df(spark, schemas.FACT_FLIGHT, fact_rows),
        make_df(
            spark,
            schemas.DIM_DATE,
            [(k, k // 10_000, k // 100 % 100, k % 100) for k in date_keys],
        ),
        make_df(
            spark,
            schemas.DIM_AIRLINE,
            [(1, "AA", "Acme", None), (2, "AB", "Acme", None)],
        ),
        make_df(
            spark,
            schemas.DIM_AIRPORT,
            [(*airport, None, None, None) for airport in airports],
        ),
    )


def make_leg(time: str, route: str, **overrides) -> dict:
    origin, destination = route.split("-")
    route_fields = {
        "origin_airport": origin or None,
        "destination_airport": destination,
    }
    return {"departure_time": f"{time}:00", **route_fields, **overrides}


def test_repairs_only_flights_whose_normalized_codes_match_lookups(spark):
    overrides = [
        {},
        {"airline": " aa"},
        {"origin_airport": "aaa ", "destination_airport": "Bbb"},
        {"airline": "aa", "origin_airport": "zzz"},
        {"airline": None},
    ]
    repaired_df = repair_flight_codes(make_deliveries(spark, overrides))
    codes = collect_sorted(
        repaired_df, "record_id", "airline", "origin_airport", "destination_airport"
    )
    assert codes == [(2, "AA", "AAA", "BBB"), (3, "AA", "AAA", "BBB")]


def test_date_gaps_include_start_and_end_of_leap_year(spark):
    dates = [(2016, 1, 3), (2016, 1, 4), (2016, 3, 1), (2016, 2, 30), (2015, 12, 31)]
    overrides = [
        {"source_year": 2016, "year": y, "month": m, "day": d} for y, m, d in dates
    ]
    assert collect_sorted(find_date_gaps(make_flights(spark, overrides))) == [
        (2016, date(2016, 1, 1), date(2016, 1, 2), 2),
        (2016, date(2016, 1, 5), date(2016, 2, 29), 56),
        (2016, date(2016, 3, 2), date(2016, 12, 31), 305),
    ]


def test_flags_distances_below_great_circle_distance_minus_tolerance(spark):
    deliveries = make_deliveries(
        spark, [{"distance": miles} for miles in (656, 657, -1, None)]
    )
    longitude = F.when(F.col("iata_code") == "AAA", 175.0).otherwise(-175.0)
    airports_df = deliveries.airports.withColumns(
        {"latitude": F.lit(0.0), "longitude": longitude}
    )
    actual = collect_sorted(
        find_too_short_flights(deliveries.flights, airports_df),
        "distance",
        "direct_miles",
    )
    assert_same_rows(actual, [(656, 690.94), (-1, 690.94)], tolerance=1e-5)


def test_dropped_row_is_counted_under_first_matching_reason(spark):
    overrides = [
        {"arrival_delay": 1},
        {"arrival_delay": 4},
        {"airline": "ZZ", "origin_airport": "ZZZ", "day": None, "arrival_delay": 60},
        {"destination_airport": None, "arrival_delay": None},
        {"month": None},
    ]
    assert collect_sorted(count_outcomes(make_deliveries(spark, overrides))) == [
        (2015, "loaded", 2, 40.0, 2.5),
        (2015, "undated", 1, 20.0, 5.0),
        (2015, "unknown_airline", 1, 20.0, 60.0),
        (2015, "unknown_destination", 1, 20.0, None),
    ]


def test_name_collisions_ignore_dimension_rows_without_facts(spark):
    star = make_star(spark, [{}, {}, {"origin_airport_key": 2, "dest_airport_key": 1}])
    assert collect_sorted(find_name_collisions(star)) == [
        ("airport", "Field", "AAA", 3, 75.0),
        ("airport", "Field", "AAB", 1, 25.0),
    ]
    assert find_name_collisions(
        replace(star, facts=star.facts.filter("origin_airport_key = 1"))
    ).isEmpty()


def test_finds_rotation_breaks_between_disconnected_legs_of_known_aircraft(spark):
    overrides = [
        make_leg("12:00", "CCC-DDD"),
        make_leg("08:00", "AAA-BBB"),
        make_leg("10:00", "BBB-CCC", cancelled=1),
        make_leg("14:00", "-EEE"),
        make_leg("06:00", "FFF-AAA", day=3),
        *(
            make_leg(time, "AAA-BBB", tail_number="UNKNOWN")
            for time in ("08:00", "09:00")
        ),
    ]
    breaks = collect_sorted(find_rotation_breaks(make_flights(spark, overrides)))
    assert breaks == [(1, 2, "N1", 2015, 1, 2, "BBB", "CCC")]


def test_delay_propagates_along_connected_legs(spark):
    overrides = [
        make_leg("08:00", "AAA-BBB", departure_delay=40, arrival_delay=99),
        make_leg("08:00", "AAA-BBB", departure_delay=40, arrival_delay=30),
        make_leg("10:00", "BBB-CCC", departure_delay=45, arrival_delay=20),
        make_leg("12:00", "CCC-DDD", departure_delay=8, arrival_delay=50),
        make_leg("14:00", "EEE-AAA", departure_delay=50, arrival_delay=-5),
        make_leg("16:00", "AAA-BBB", departure_delay=10),
    ]
    assert collect_sorted(
        compute_propagated_delays(make_flights(spark, overrides)).drop("tail_number")
    ) == [
        (2, None, 0, 2),
        (3, 2, 30, 2),
        (4, 3, 8, 2),
        (5, 4, 0, 5),
        (6, 5, 0, 6),
    ]


def test_peak_hour_window_spans_month_boundary(spark):
    times_by_date = {
        20150131: ["09:00", "09:59", "23:30", "23:59"],
        20150201: ["00:29", "00:30", "01:30"],
    }
    overrides = [
        {"date_key": date_key, "departure_time": f"{time}:59.000"}
        for date_key in times_by_date
        for time in times_by_date[date_key]
    ]
    overrides.append(
        {"date_key": 20150201, "departure_time": "00:40:00.000", "cancelled_flag": 1}
    )
    assert collect_sorted(peak_departures(make_star(spark, overrides))) == [
        ("AAA", 2015, 1, 3, date(2015, 1, 31), "23:30"),
        ("AAA", 2015, 2, 2, date(2015, 2, 1), "00:29"),
    ]


def test_disruption_streak_ends_below_ten_percent_cancelled_or_on_day_without_flights(
    spark,
):
    flight_counts = {20150227: 10, 20150228: 1, 20150229: 1, 20150301: 2, 20150302: 11}
    flight_counts |= {20150303: 1, 20150305: 1}
    overrides = [
        {"date_key": date_key, "cancelled_flag": int(i == 0)}
        for date_key, count in flight_counts.items()
        for i in range(count)
    ]
    assert collect_sorted(find_disruption_streaks(make_star(spark, overrides))) == [
        ("AAA", date(2015, 2, 27), date(2015, 3, 1), 3, 13, 3),
        ("AAA", date(2015, 3, 3), date(2015, 3, 3), 1, 1, 1),
        ("AAA", date(2015, 3, 5), date(2015, 3, 5), 1, 1, 1),
    ]


def test_percentiles_use_nearest_rank(spark):
    delays = [300, -5, 0, 0, 2, 3, 7, 8, 20, 45, 90, None]
    overrides = [{"arrival_delay": delay} for delay in delays]
    overrides += [{"airline_key": 2, "arrival_delay": delay} for delay in (-3, 4)]
    assert collect_sorted(compute_monthly_percentiles(make_star(spark, overrides))) == [
        ("AA", 2015, 1, 11, 7, 90, 300, 300),
        ("AB", 2015, 1, 2, -3, 4, 4, 4),
    ]
