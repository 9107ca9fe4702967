import datetime
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skymart.functions import dates, draws, labels, measures, numbers, times
from tests.support import make_df


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(request, spark, set_conf):
    """Return a helper that asserts an expression maps each input to its expected value.

    Tests using this fixture run with ANSI mode both enabled and disabled.
    """
    set_conf("spark.sql.ansi.enabled", request.param)

    def assert_cases(column_fn, input_types: str, cases: dict) -> None:
        fields = [
            f"c{i} {data_type}" for i, data_type in enumerate(input_types.split())
        ]
        inputs = [case if isinstance(case, tuple) else (case,) for case in cases]
        df = make_df(spark, ", ".join(fields), inputs).coalesce(1)
        results = df.select(column_fn(*map(F.col, df.columns))).collect()
        assert dict(zip(cases, (row[0] for row in results), strict=True)) == cases

    return assert_cases


def test_parse_number_accepts_only_ascii_decimals(check):
    valid = {
        "03": 3,
        "12.0": 12,
        "+6": 6,
        ".5": 0.5,
        "5.": 5,
        "1e2": 100,
        " -7.5 ": -7.5,
    }
    invalid = [
        None,
        "",
        " ",
        "inf",
        "NaN",
        "1,204",
        "1d",
        "0x1F",
        "\t3",
        "3\n",
        "٣",
        "−4",
        ".",
    ]
    check(numbers.parse_number, "string", valid | dict.fromkeys(invalid))


def test_truncate_to_int_returns_null_outside_int32_range(check):
    valid = {
        -3.7: -3,
        12.9: 12,
        -0.5: 0,
        2**31 - 0.1: 2**31 - 1,
        -(2**31) - 0.9: -(2**31),
    }
    invalid = [None, math.nan, math.inf, -math.inf, 2.0**31, -(2.0**31) - 1]
    check(numbers.truncate_to_int, "double", valid | dict.fromkeys(invalid))


def test_missing_value_markers_must_match_exactly(check):
    cases = {
        "NA": None,
        "": None,
        "#N/A N/A": None,
        " NA": " NA",
        "na": "na",
        None: None,
    }
    check(numbers.null_if_missing, "string", cases)


def test_hhmm_wraps_without_carry(check):
    cases = {
        None: "00:00:00",
        5: "00:05:00",
        930: "09:30:00",
        1275: "12:15:00",
        2359: "23:59:00",
        2400: "00:00:00",
        -5: "00:05:00",
        -130: "23:30:00",
        -(2**31): "04:48:00",
    }
    check(times.hhmm_to_time, "int", cases)


def test_staging_validates_time_format_but_not_range(check):
    invalid = [None, "9:30:00", "09:30:00.1", "09:30:00\n", "٠٩:٣٠:٠٠"]
    valid = {"09:30:00": "09:30:00", "99:99:99": "99:99:99"}
    check(times.shaped_time, "string", valid | dict.fromkeys(invalid))


def test_detects_out_of_range_times(check):
    out_of_range = dict.fromkeys(["24:00:00", "12:60:00", "08:15:60"], True)
    check(
        times.is_out_of_range,
        "string",
        out_of_range | dict.fromkeys([None, "23:59:59", "99:99"], False),
    )


def test_warehouse_times_have_millisecond_precision(check):
    valid = {
        "09:30:00": "09:30:00.000",
        "09:30:00.5": "09:30:00.500",
        "09:30:00.9999999": "09:30:00.999",
    }
    invalid = [None, "", "null", " 09:30:00", "09:30:00.", "09:30:00.12345678"]
    check(times.time_to_millis, "string", valid | dict.fromkeys(invalid))


def test_decodes_cancellation_reasons(check):
    cases = {
        (0, "A"): "No Cancellation",
        (1, "C"): "National Air System",
        (2, "D"): "Security",
        (None, "B"): "Weather",
        (1, "a"): "Unknown Reason",
        (1, None): "Unknown Reason",
    }
    check(labels.decode_cancellation_reason, "int string", cases)


def test_formats_delay_labels(check):
    cases = {
        "-5": "5 minutes early",
        "1": "1 minutes late",
        "12.9": "12 minutes late",
        "-0.5": "0 minutes early",
        "1e18": "1000000000000000000 minutes late",
    }
    cases |= dict.fromkeys([None, "", "NaN", "0", "-0.0"], "On time")
    cases |= dict.fromkeys(["abc", "inf", " ", "1e19", "1e400"], "Unknown")
    check(labels.delay_label, "string", cases)


def test_date_validation_matches_python_datetime(check):
    def date_or_none(*parts):
        try:
            return datetime.date(*parts)
        except (TypeError, ValueError):
            return None

    years = (None, 0, 1, 1582, 1900, 2000, 2023, 9999, 10_000)
    months = (None, 0, 2, 4, 10, 13)
    days = (None, -(2**31), 0, 10, 28, 29, 30, 31, 32, 2**31 - 1)
    inputs = [(year, month, day) for year in years for month in months for day in days]
    check(dates.real_date, "int int int", {ymd: date_or_none(*ymd) for ymd in inputs})


def test_parse_date_accepts_only_valid_year_month_day_strings(check):
    valid = dict.fromkeys(["2023-01-05", "2023-1-5"], datetime.date(2023, 1, 5))
    invalid = [
        None,
        "2023-02-29",
        "2023-01-05 10:00",
        "23-01-05",
        "0000-01-01",
        "20230105",
    ]
    check(dates.parse_date, "string", valid | dict.fromkeys(invalid))


def test_mean_truncates_toward_zero(check):
    cases = {(-37, 10): -3, (19, 10): 1, (None, 0): None, (2**62 + 1, 1): 2**62 + 1}
    check(lambda *_: measures.mean("c0", "c1"), "long long", cases)


@pytest.fixture(scope="module")
def invented(spark):
    rng = draws.SeededRandom(F.col("id"))
    cancelled = draws.generate_cancelled_flag(rng)
    periods = (*times.DAYTIME_HOURS, times.NIGHT)
    columns = {
        "tail": draws.generate_tail_number(F.lit("AA"), rng),
        "cancelled": cancelled,
        "reason": draws.generate_cancellation_reason(cancelled, rng),
        **{
            label: draws.generate_distance(F.lit(label), rng)
            for label in draws.HAUL_DISTANCE_RANGES
        },
        **{
            label: draws.generate_departure_time(F.lit(label), rng) for label in periods
        },
    }
    return spark.range(60_000).withColumns(columns).toArrow().to_pydict()


def assert_uniform(values, domain) -> None:
    counts, domain = Counter(values), set(domain)
    assert set(counts) == domain
    expected = counts.total() / len(domain)
    degrees_of_freedom = len(domain) - 1
    chi_squared = sum((count - expected) ** 2 / expected for count in counts.values())
    assert chi_squared < degrees_of_freedom + 6 * math.sqrt(2 * degrees_of_freedom)


def test_synthetic_distances_are_uniform_within_each_range(invented):
    assert_uniform(invented["Short Haul >1500Mi"], range(100, 151))
    assert_uniform(invented["Medium Haul <3000Mi"], range(100, 251))
    assert_uniform(invented["Long Haul <6000Mi"], range(200, 451))


def test_synthetic_departure_hours_are_uniform_within_each_range(invented):
    periods = ("Morning", "Afternoon", "Evening", "Night")
    hours = {period: [int(time[:2]) for time in invented[period]] for period in periods}
    assert_uniform(hours["Morning"], range(5, 12))
    assert_uniform(hours["Afternoon"], range(12, 17))
    assert_uniform(hours["Evening"], range(17, 21))
    assert_uniform([hour > 4 for hour in hours["Night"]], [True, False])
    assert_uniform([hour for hour in hours["Night"] if hour > 4], range(21, 24))
    assert_uniform([hour for hour in hours["Night"] if hour <= 4], range(5))


def test_random_components_are_independent(invented):
    seconds = [int(time[3:5]) * 60 + int(time[6:]) for time in invented["Morning"]]
    assert_uniform(seconds, range(3600))
    assert_uniform([int(tail[1:3], 36) for tail in invented["tail"]], range(36**2))
    assert_uniform([int(tail[2:4], 36) for tail in invented["tail"]], range(36**2))


def test_synthetic_cancellation_rate_is_ten_percent_with_uniform_reasons(invented):
    assert sum(invented["cancelled"]) == pytest.approx(6000, abs=300)
    pairs = list(zip(invented["cancelled"], invented["reason"], strict=True))
    assert {reason for cancelled, reason in pairs if not cancelled} == {
        "No Cancellation"
    }
    assert_uniform(
        [reason for cancelled, reason in pairs if cancelled],
        labels.CANCELLATION_REASONS.values(),
    )
