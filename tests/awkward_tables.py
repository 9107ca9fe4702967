"""Small edge-case tables that satisfy only the hard constraints: unique ids and non-null keys.

All data is synthetic, including the deliberately corrupted CSV lines. Most values are typical, so
that joins match and thresholds are met; the rest are the most extreme edge cases that the column
types allow.
"""

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from skymart.schemas import CANONICAL_COLUMNS

_ARROW_TYPES = {
    "int": pa.int32(),
    "long": pa.int64(),
    "double": pa.float64(),
    "text": pa.string(),
}
_SCHEMAS = {
    "flights": "record_id long, source_year int, year int, month int, day int, airline text,"
    " tail_number text, origin_airport text, destination_airport text, distance int,"
    " arrival_delay int, departure_delay int, departure_time text, cancelled int,"
    " cancellation_reason text",
    "feed_2015": "row_id long, year int, month int, day int, airline text, flight_number int,"
    " tail_number text, origin_airport text, destination_airport text, scheduled_departure int,"
    " departure_time double, departure_delay double, distance int, arrival_delay double,"
    " cancelled int, cancellation_reason text, remarks text",
    "feed_2022": "year text, month text, day text, airline text, flight_number text,"
    " tail_number text, origin_airport text, destination_airport text, distance text,"
    " arrival_delay text, departure_delay text, departure_time text, cancelled text,"
    " cancellation_reason text, remarks text",
    "feed_2023": "row_id long, flightdate text, airline text, tail_number text, dep_airport text,"
    " deptime_label text, dep_delay double, arr_airport text, arr_delay double,"
    " flight_duration int, distance_type text, remarks text",
    "csv_lines": "file_name text, line_no long, line_text text",
    "carrier_names": "airline_name text, iata_code text",
    "airlines": "row_id long, source_year int, iata_code text, airline text",
    "airports": "row_id long, source_year int, iata_code text, airport text, city text, state text,"
    " latitude double, longitude double",
    "fact_flight": "flight_id long, source_year int, date_key long, airline_key long,"
    " origin_airport_key long, dest_airport_key long, distance int, arrival_delay int,"
    " departure_delay int, cancelled_flag int, departure_time text, cancel_reason text",
    "dim_date": "date_key long, year int, month int, day int",
    "dim_airline": "airline_key long, iata_code text, airline text",
    "dim_airport": "airport_key long, iata_code text, airport text, city text, state text",
}

_EDGE_CASE_INTS = [None, None, 0, -1, 2**31 - 1, -(2**31)]
_EDGE_CASE_DOUBLES = [None, math.nan, math.inf, -math.inf, -0.5]
_EDGE_CASE_DOUBLES += [2**31 - 0.1, 2.0**31, -(2.0**31) - 0.9, 1e300]
_EDGE_CASE_CODES = [
    None,
    "",
    " ",
    "aa",
    " AAA",
    "aaa ",
    "NA",
    "ZZ",
    "É",
    "𝔸",
    "ＡＡ",
    "ELEVENCHARS",
    "AA\n",
]
_EDGE_CASE_STRINGS = [
    None,
    "",
    " pad ",
    "NA",
    'say "hi", \\',
    "two\nlines",
    "cr\rlf\r\n",
    "#1",
    "遅延𝔸",
    '"',
]
_EDGE_CASE_TIMES = [
    None,
    "",
    "9:30",
    "null",
    "09:30:00\n",
    " 09:30:00",
    "09:30:00.1239",
    "09:30:00.5",
]
_EDGE_CASE_TIMES += ["09:30:00.12345678", "09:30:00.", "٠٩:٣٠:٠٠"]
_EDGE_CASE_NUMBERS = [
    None,
    "",
    " ",
    "NA",
    " NA",
    "#N/A N/A",
    "12.0",
    " 7.0 ",
    "1e2",
    "-0.5",
    "+6",
    ".5",
]
_EDGE_CASE_NUMBERS += [
    "5.",
    "inf",
    "1,204",
    "1d",
    "0x1F",
    "\t3",
    "3\n",
    "٣",
    "1e400",
    "1e-400",
    "-0",
]
_EDGE_CASE_NUMBERS += [
    "9.3e18",
    "9.2e18",
    "2147483648",
    "-2147483648.9",
    ".",
    "e5",
    "--1",
]
_EDGE_CASE_DATES = [
    None,
    "",
    "2023-1-5",
    "2023-02-29",
    "2024-02-29",
    "0000-01-01",
    "0001-01-01",
    "23-01-05",
]
_EDGE_CASE_DATES += [
    "2023-01-05 ",
    "2023-01-05\n",
    "2023-13-01",
    "2023-01-00",
    "+2023-01-05",
    "1582-10-10",
]
_AIRLINES = ["AA", "BB"]
_AIRPORTS = ["AAA", "BBB", "CCC"]


class _TableGenerator:
    def __init__(self) -> None:
        self.random = random.Random(7)

    def pick(self, typical_values, edge_cases=(), edge_case_rate=0.08):
        use_edge_case = edge_cases and self.random.random() < edge_case_rate
        return self.random.choice(edge_cases if use_edge_case else list(typical_values))

    def ids(self, count: int) -> list[int]:
        """Return shuffled unique ids: a dense range around zero plus others spanning 64 bits."""
        ids = {-(2**63), 2**63 - 1, *range(-count // 4, count // 4)}
        while len(ids) < count:
            ids.add(self.random.randrange(-(2**63), 2**63) >> self.pick([0, 20, 38]))
        return self.random.sample(sorted(ids), count)

    def numbered(self, rows: list[tuple]) -> list[tuple]:
        return [
            (row_id, *row)
            for row_id, row in zip(self.ids(len(rows)), rows, strict=True)
        ]

    def record(self, year: int, faulty: bool = False) -> tuple:
        pick = self.pick
        oversized_values, invalid_times = (
            (["x" * 51], ["24:00:00", "12:60:00"]) if faulty else ([], [])
        )
        return (
            pick([year], [*_EDGE_CASE_INTS, year - 1, year + 1, 1, 9999, 10_000]),
            pick([11, 11, 12, 2], [*_EDGE_CASE_INTS, 13]),
            pick([1, 2, 3, 15, 29, 30, 31], [*_EDGE_CASE_INTS, 101]),
            pick(_AIRLINES, [*_EDGE_CASE_CODES, "CC", "CC", "DD"]),
            pick(
                ["N1", "N2", "UNKNOWN"], [None, "", "n1", "𝔸" * 20, *oversized_values]
            ),
            pick(_AIRPORTS, [*_EDGE_CASE_CODES, "DDD", "DDD"]),
            pick(_AIRPORTS, [*_EDGE_CASE_CODES, "DDD", "DDD"]),
            pick([100, 200, 300], _EDGE_CASE_INTS),
            pick(range(-20, 60), _EDGE_CASE_INTS),
            pick(range(-10, 60), _EDGE_CASE_INTS),
            pick(
                [f"{hour:02}:15:00" for hour in range(24)],
                _EDGE_CASE_TIMES + invalid_times,
                0.2,
            ),
            pick([0, 0, 0, 1], [None, 2, -1]),
            pick(["No Cancellation", "Weather"], _EDGE_CASE_STRINGS + oversized_values),
        )

    def flights(self) -> list[tuple]:
        rows_per_year = {
            2015: 500,
            2016: 150,
            2017: 20,
            2019: 20,
            2021: 60,
            2022: 300,
            2023: 400,
        }
        rows = [
            (year, *self.record(year, faulty=year == 2016))
            for year, row_count in rows_per_year.items()
            for _ in range(row_count)
        ]
        duplicates = [
            (self.pick(rows_per_year), *self.pick(rows[:20])[1:]) for _ in range(100)
        ]
        return self.numbered(rows + duplicates + [(2015, *[None] * 13)] * 2)

    def airlines(self) -> list[tuple]:
        years = (2015, 2016, 2018, 2019, 2021, 2022, 2023)
        rows = [
            (year, code, self.pick(_EDGE_CASE_STRINGS))
            for year in years
            for code in _AIRLINES
        ]
        rows += [
            (2019, "DD", "Only in a failed year"),
            (2022, "CC", "𝔸" * 100),
            (2023, "", ""),
        ]
        rows += [
            (2021, code, "x" * 101)
            for code in (None, None, "AA", "ELEVENCHARS", "É", "É")
        ]
        return self.numbered(rows)

    def airports(self) -> list[tuple]:
        def make_row(year: int, code: str | None) -> tuple:
            name = self.pick([code], _EDGE_CASE_STRINGS, 0.3)
            state = self.pick(["X"], [None], 0.3)
            latitude = self.pick([40.0, 41.5, 43.0], [None, math.nan, -90.0], 0.2)
            return (year, code, name, None, state, latitude, self.pick([179.0, -179.5]))

        years = (2015, 2016, 2018, 2021, 2022, 2023)
        keys = [(year, code) for year in years for code in _AIRPORTS]
        keys += [(2020, "AAA"), (2020, "ZZ"), (2022, "DDD"), (2023, "𝔸"), (2023, "")]
        keys += [(2021, code) for code in (None, "AAA", "AAA", "ELEVENCHARS")]
        return self.numbered(
            [make_row(*key) for key in keys] + [(2015, "NUL", *[None] * 5)]
        )

    def feed_2015(self) -> list[tuple]:
        def make_row() -> tuple:
            *date, airline, tail_number, origin, destination, distance = self.record(
                2015
            )[:8]
            hhmm = self.pick(
                [5.0, 930.0, 2359.9],
                [*_EDGE_CASE_DOUBLES, 1275.0, 2400.0, -130.0, -5.0],
                0.4,
            )
            arr_delay, dep_delay = (
                self.pick([-3.7, 12.9, 40.0], _EDGE_CASE_DOUBLES) for _ in range(2)
            )
            cancelled = self.pick([0, 1, None, 2])
            reason_code = self.pick([*"ABCDXa", None, "A "])
            schedule = (
                *date,
                airline,
                1,
                self.pick([tail_number, None]),
                origin,
                destination,
                900,
            )
            return (
                *schedule,
                hhmm,
                dep_delay,
                distance,
                arr_delay,
                cancelled,
                reason_code,
                self.pick(_EDGE_CASE_STRINGS),
            )

        return self.numbered([make_row() for _ in range(500)])

    def text_record(self) -> list:
        fields = [None if value is None else str(value) for value in self.record(2022)]
        return [
            self.pick(
                [field], _EDGE_CASE_NUMBERS, 0.3 if name.endswith("delay") else 0.05
            )
            for name, field in zip(CANONICAL_COLUMNS, fields, strict=True)
        ]

    def feed_2022(self) -> list[tuple]:
        records = (self.text_record() for _ in range(500))
        rows = [
            (*record[:4], "1", *record[4:], self.pick(_EDGE_CASE_STRINGS))
            for record in records
        ]
        return rows + rows[:20] + [(None,) * 15]

    def feed_2023(self) -> list[tuple]:
        pick = self.pick
        distance_types = [
            "Short Haul >1500Mi",
            "Medium Haul <3000Mi",
            "Long Haul <6000Mi",
        ]
        rows = [
            (
                pick(["2023-03-04"], _EDGE_CASE_DATES, 0.2),
                pick(
                    ["Acme", "Bolt"], [None, "acme", "Acme ", "Solo", "Acme Too"], 0.2
                ),
                pick(["N1"], [None, "", "0", "NaN", "nan", " "], 0.4),
                pick(_AIRPORTS, _EDGE_CASE_CODES),
                pick(["Morning", "Afternoon", "Evening", "Night"], [None, "night", ""]),
                pick([1.9, -1.9], _EDGE_CASE_DOUBLES),
                pick(_AIRPORTS, _EDGE_CASE_CODES),
                pick([7.5, -20.0], _EDGE_CASE_DOUBLES),
                60,
                pick(distance_types, [None, "Short Haul"]),
                pick(_EDGE_CASE_STRINGS),
            )
            for _ in range(500)
        ]
        return self.numbered(rows)

    def carrier_names(self) -> list[tuple]:
        return [("Acme", "AA"), ("Acme Too", "AA"), ("Bolt", "BB"), ("Solo", "S")]

    def csv_lines(self) -> list[tuple]:
        def quote(value: str) -> str:
            return '"' + value.replace('"', '""') + '"'

        def make_line() -> str:
            values = [value or "" for value in self.text_record()] + [
                "more",
                "x" * 3000,
            ]
            values = values[: self.pick([13], [1, 5, 14, 15], 0.3)]
            should_quote = [
                bool({'"', ","} & set(value)) or self.pick([0, 0, 1])
                for value in values
            ]
            line = ",".join(
                quote(v) if q else v for v, q in zip(values, should_quote, strict=True)
            )
            malformed_lines = [
                "",
                " ",
                ",",
                '""',
                '"cut off',
                'a"b,c',
                '"a"b',
                '"a" ,b',
                '"a""',
                canonical_header,
            ]
            return self.pick([line], malformed_lines, 0.25)

        canonical_header = ",".join(CANONICAL_COLUMNS)
        headers = [
            canonical_header.upper(),
            ",".join(quote(f" {name.title()} ") for name in CANONICAL_COLUMNS),
            ",".join(reversed(CANONICAL_COLUMNS)) + ',"a, ""b""",',
            canonical_header + ",YEAR",
            canonical_header.replace("airline", "aİrline").replace("day", "day\t"),
            '"' + canonical_header,
            "",
        ]
        rows = [("only header.csv", 5, canonical_header)]
        for file_index, header in enumerate(headers):
            lines = [header, *(make_line() for _ in range(60))]
            rows += [
                (f"{file_index}.csv", 3 * i - file_index, line)
                for i, line in enumerate(lines)
            ]
        return self.random.sample(rows, len(rows))

    def dim_date(self) -> list[tuple]:
        dates = [
            (2013, 12, 30),
            (2013, 12, 31),
            (2013, 2, 29),
            (2011, 1, 5),
            (0, 1, 1),
            (1, 1, 1),
        ]
        dates += [(2014, 1, day) for day in (1, 2, 3, 8, 9, 31)] + [
            (2014, 2, 1),
            (2014, 13, 1),
        ]
        rows = [
            (year * 10_000 + month * 100 + day, year, month, day)
            for year, month, day in dates
        ]
        return rows + [
            (-7, 2014, 1, 2),
            (99991231, 9999, 12, 31),
            (20151101, 2015, 11, 1),
        ]

    def dim_airline(self) -> list[tuple]:
        return [
            (-3, "AA", "Acme"),
            (0, "XX", "Acme"),
            (2**40, "", None),
            (9, "IDLE", ""),
        ]

    def dim_airport(self) -> list[tuple]:
        return [
            (-1, "AAA", "Alpha", 'say "hi", \\', "X"),
            (0, "BBB", "Alpha", "cr\rlf\r\n", "X"),
            (2**53 + 1, "ＡＡ", "Alpha ", "", None),
            (4, "𝔸", None, "NA", ""),
            (5, "IDLE", "Idle", " pad ", "Y"),
        ]

    def fact_flight(self) -> list[tuple]:
        pick = self.pick
        date_keys = [row[0] for row in self.dim_date()[:-1]]
        airport_keys = [row[0] for row in self.dim_airport()[:-1]]
        times = [
            "00:00",
            "00:58",
            "00:59",
            "04:59",
            "05:00",
            "12:00",
            "17:00",
            "23:00",
            "23:59",
        ]
        rows = [
            (
                pick([2013, 2014]),
                pick(date_keys, [404]),
                pick([-3, -3, 0, 2**40], [404]),
                pick(airport_keys, [404, 405]),
                pick(airport_keys, [404, 406]),
                pick([100, 250, 700], _EDGE_CASE_INTS),
                pick(range(-30, 25), _EDGE_CASE_INTS),
                pick(range(-10, 40), _EDGE_CASE_INTS),
                pick([0] * 8 + [1], [2, -1], 0.02),
                pick(
                    [f"{time}:30.000" for time in times],
                    [*_EDGE_CASE_TIMES, "24:00:00.000", "99:99:99"],
                ),
                pick(
                    ["Carrier", "Weather", "National Air System", "Security"],
                    _EDGE_CASE_STRINGS,
                    0.3,
                ),
            )
            for _ in range(2000)
        ]
        # Leave headroom: an incremental load assigns new ids above the current maximum.
        return [
            fact for fact in self.numbered(rows + rows[:30]) if fact[0] < 2**63 - 10_000
        ]


def _write_table(output_dir: Path, table_name: str, rows: list[tuple]) -> None:
    columns = [column.split() for column in _SCHEMAS[table_name].split(",")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[type_name]) for column, type_name in columns]
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema), output_dir / f"{table_name}.parquet"
    )


def write_edge_case_tables(output_dir: Path) -> str:
    generator = _TableGenerator()
    for table_name in _SCHEMAS:
        _write_table(output_dir, table_name, getattr(generator, table_name)())
    return str(output_dir)


def write_empty_tables(output_dir: Path) -> str:
    for table_name in _SCHEMAS:
        _write_table(output_dir, table_name, [])
    return str(output_dir)
