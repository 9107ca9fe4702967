import csv
import datetime
import math
import re
from pathlib import Path

import pytest

from skymart.cleaning import feeds, jobs, queries
from skymart.operators.columns import MissingColumnsError
from skymart.schemas import CANONICAL_COLUMNS, CLEANED_FLIGHT
from skymart.sources.tables import read_table
from tests.support import make_df, collect_sorted, read_table_rows

CANCELLATION_REASONS = {
    "A": "Carrier",
    "B": "Weather",
    "C": "National Air System",
    "D": "Security",
}
HOUR_RANGES = {
    "Morning": range(5, 12),
    "Afternoon": range(12, 17),
    "Evening": range(17, 21),
    "Night": (21, 22, 23, 0, 1, 2, 3, 4),
}
DISTANCE_RANGES = {
    "Short Haul >1500Mi": range(100, 151),
    "Medium Haul <3000Mi": range(100, 251),
    "Long Haul <6000Mi": range(200, 451),
}


def truncate_to_int(number):
    fits_int32 = (
        number is not None
        and math.isfinite(number)
        and -(2**31) <= math.trunc(number) < 2**31
    )
    return math.trunc(number) if fits_int32 else None


def assert_synthetic_tail_number(tail_number, airline):
    suffix = airline[-2:] if len(airline or "") >= 2 else "XX"
    assert re.fullmatch("N[A-Z0-9]{3}" + re.escape(suffix), tail_number)


def index_by_row_id(df):
    assert df.schema.simpleString() == CLEANED_FLIGHT.simpleString()
    rows = df.collect()
    assert len(rows) == len({row.row_id for row in rows})
    return {row.row_id: row for row in rows}


def read_csv_rows(csv_dir) -> list[list[str]]:
    """Return the header shared by the CSV files in `csv_dir`, followed by all their data rows."""
    files = []
    for path in sorted(Path(csv_dir).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            files.append(list(csv.reader(csv_file)))
    assert all(file[0] == files[0][0] for file in files)
    return [files[0][0], *(row for file in files for row in file[1:])]


def test_clean_2015_matches_python_reference(spark, data_dir):
    cleaned_by_id = index_by_row_id(queries.clean_2015(spark, data_dir))
    for raw in read_table_rows(data_dir, "feed_2015"):
        row = cleaned_by_id.pop(raw["row_id"])
        hhmm = truncate_to_int(raw["departure_time"]) or 0
        reason = CANCELLATION_REASONS.get(raw["cancellation_reason"], "Unknown Reason")
        expected = {name: raw[name] for name in CLEANED_FLIGHT.names} | {
            "arrival_delay": truncate_to_int(raw["arrival_delay"]),
            "departure_delay": truncate_to_int(raw["departure_delay"]),
            "departure_time": f"{math.trunc(hhmm / 100) % 24:02}:{abs(hhmm) % 100 % 60:02}:00",
            "cancellation_reason": (
                "No Cancellation" if raw["cancelled"] == 0 else reason
            ),
        }
        if raw["tail_number"] is None:
            assert_synthetic_tail_number(row.tail_number, raw["airline"])
            expected["tail_number"] = row.tail_number
        assert row.asDict() == expected
    assert not cleaned_by_id


def parse_date_parts(text):
    match = re.fullmatch("([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", text or "")
    try:
        return (
            datetime.date(*map(int, match.groups())).timetuple()[:3]
            if match
            else (None,) * 3
        )
    except ValueError:
        return (None,) * 3


def test_clean_2023_matches_python_reference(spark, data_dir):
    cleaned_by_id = index_by_row_id(queries.clean_2023(spark, data_dir))
    carrier_codes = {
        row["airline_name"]: row["iata_code"]
        for row in read_table_rows(data_dir, "carrier_names")
    }
    for raw in read_table_rows(data_dir, "feed_2023"):
        row = cleaned_by_id.pop(raw["row_id"])
        assert (row.year, row.month, row.day) == parse_date_parts(raw["flightdate"])
        assert row.airline == carrier_codes.get(raw["airline"])
        assert row.origin_airport == raw["dep_airport"]
        assert row.destination_airport == raw["arr_airport"]
        assert row.arrival_delay == truncate_to_int(raw["arr_delay"])
        assert row.departure_delay == truncate_to_int(raw["dep_delay"])
        assert row.distance in DISTANCE_RANGES.get(raw["distance_type"], [None])
        hour = (
            row.departure_time and datetime.time.fromisoformat(row.departure_time).hour
        )
        assert hour in HOUR_RANGES.get(raw["deptime_label"], [None])
        assert (
            row.cancellation_reason
            in [["No Cancellation"], CANCELLATION_REASONS.values()][row.cancelled]
        )
        if raw["tail_number"] in (None, "", "0", "NaN"):
            assert_synthetic_tail_number(row.tail_number, row.airline)
        else:
            assert row.tail_number == raw["tail_number"]
    assert not cleaned_by_id


@pytest.mark.parametrize(
    ("table", "clean"),
    [("feed_2015", feeds.conform_2015), ("feed_2023", feeds.conform_2023)],
)
def test_synthetic_values_depend_on_seed_not_partitioning(spark, folders, table, clean):
    feed_df = read_table(spark, folders["small"], table)
    assert collect_sorted(clean(feed_df, seed=1)) == collect_sorted(
        clean(feed_df.repartition(7), seed=1)
    )
    assert collect_sorted(clean(feed_df, seed=1)) != collect_sorted(
        clean(feed_df, seed=2)
    )


@pytest.mark.parametrize(
    ("table", "clean"),
    [
        ("feed_2015", feeds.conform_2015),
        ("feed_2022", feeds.conform_2022),
        ("feed_2023", feeds.conform_2023),
    ],
)
def test_error_lists_missing_columns(spark, folders, table, clean):
    feed_df = read_table(spark, folders["small"], table).drop("airline", "tail_number")
    with pytest.raises(MissingColumnsError, match="airline, tail_number"):
        clean(feed_df)


def test_clean_2015_from_csv_overwrites_output(spark, tmp_path):
    raw_path = tmp_path / "raw.csv"
    raw_path.write_text(
        "CANCELLED,Note.1, YEAR ,MONTH,DAY,AIRLINE,TAIL_NUMBER,ORIGIN_AIRPORT,DESTINATION_AIRPORT,"
        "DISTANCE,ARRIVAL_DELAY,DEPARTURE_DELAY,DEPARTURE_TIME,CANCELLATION_REASON\r\n"
        '0,"two\r\nlines, ""quoted""",2015,1,2,AA,N1,AAA,BBB,100,-3.7,12.0,930.0,\r\n'
        "1,,2015,1,3,AA,NA,AAA,BBB,100,,NaN,,B\r\n"
    )
    for _ in range(2):
        cleaned_df = jobs.clean_2015_feed(
            spark, str(raw_path), str(tmp_path / "cleaned")
        )
    header, completed_line, cancelled_line = map(
        ",".join, read_csv_rows(tmp_path / "cleaned")
    )
    assert header == ",".join(CANONICAL_COLUMNS)
    assert (
        completed_line == "2015,1,2,AA,N1,AAA,BBB,100,-3,12,09:30:00,0,No Cancellation"
    )
    assert re.fullmatch(
        "2015,1,3,AA,N...AA,AAA,BBB,100,,,00:00:00,1,Weather", cancelled_line
    )
    assert collect_sorted(cleaned_df, "row_id", "day") == [(0, 2), (1, 3)]


@pytest.mark.parametrize("clean", [jobs.clean_2015_feed, jobs.clean_2022_feed])
def test_cleaned_files_preserve_input_row_order(spark, tmp_path, set_conf, clean):
    (tmp_path / "raw").mkdir()
    for filename, row_numbers in (("a.csv", range(100)), ("b.csv", range(100, 3000))):
        lines = [f"2015,1,2,AA,N{n},AAA,BBB,{n},0,0,930,0," for n in row_numbers]
        (tmp_path / "raw" / filename).write_text(
            "\n".join([",".join(CANONICAL_COLUMNS), *lines])
        )
    set_conf("spark.sql.files.maxPartitionBytes", "20000")
    clean(spark, str(tmp_path / "raw"), str(tmp_path / "cleaned"))
    assert [int(row[7]) for row in read_csv_rows(tmp_path / "cleaned")[1:]] == list(
        range(3000)
    )


def test_clean_2023_from_csv_defaults_to_us_carriers(spark, tmp_path):
    raw_path = tmp_path / "raw.csv"
    raw_path.write_text(
        "FlightDate,Airline,Tail_Number,Dep_Airport,Arr_Airport,Distance_type,Arr_Delay,Dep_Delay,"
        "DepTime_label\n"
        "2023-1-5,Delta Air Lines Inc,N1,AAA,BBB,Other,4,5,Dawn\n"
        "2023-1-6,Delta Air Lines Inc.,N1,AAA,BBB,Other,4,5,Dawn\n"
    )
    jobs.clean_2023_feed(spark, str(raw_path), str(tmp_path / "cleaned"))
    assert [row[:11] for row in read_csv_rows(tmp_path / "cleaned")[1:]] == [
        ["2023", "1", "5", "DL", "N1", "AAA", "BBB", "", "4", "5", ""],
        ["2023", "1", "6", "", "N1", "AAA", "BBB", "", "4", "5", ""],
    ]


def test_labelling_trims_headers_and_preserves_other_columns(spark, tmp_path):
    raw_path = tmp_path / "raw.csv"
    raw_path.write_text(
        ' Arrival_Delay ,Departure_Delay\t, Note\n-5,NA,NA\n3,x," a, ""b""\nc "\n'
    )
    jobs.label_2022_feed(spark, str(raw_path), str(tmp_path / "labelled"))
    assert read_csv_rows(tmp_path / "labelled") == [
        ["Arrival_Delay", "Departure_Delay", "Note"],
        ["5 minutes early", "On time", "NA"],
        ["3 minutes late", "Unknown", ' a, "b"\nc '],
    ]


def test_labelling_warns_and_skips_missing_column(spark, caplog):
    labelled_df = feeds.label_delays(
        make_df(spark, "arrival_delay double", [(2.5,), (math.nan,)])
    )
    assert collect_sorted(labelled_df) == [("2 minutes late",), ("On time",)]
    assert "no departure_delay column" in caplog.text
