"""End-to-end tests of multi-year pipeline runs, with separate input files for each year."""

import pytest

from skymart.cli import main
from skymart.plans.queries import run_listed_years
from skymart.quality.queries import feed_losses
from skymart.schemas import CANONICAL_COLUMNS
from skymart.sources.tables import read_table
from skymart.warehouse.store import Warehouse
from tests.support import VALID_FLIGHT, collect_sorted, read_table_rows


@pytest.fixture
def year_files(tmp_path):
    def write_year_files(
        year: int,
        flights: list[dict],
        airlines: str,
        airports: str = "AAA,,,\nBBB,,,\n",
    ):
        rows = (VALID_FLIGHT | overrides for overrides in flights)
        records = ([str(row[name]) for name in CANONICAL_COLUMNS] for row in rows)
        file_contents = {
            f"feed_{year}.csv": "\n".join(map(",".join, [CANONICAL_COLUMNS, *records])),
            f"airlines_{year}.csv": f"IATA_CODE,AIRLINE\n{airlines}",
            f"airports_{year}.csv": f"IATA_CODE,AIRPORT,CITY,STATE\n{airports}",
        }
        for name, text in file_contents.items():
            (tmp_path / name).write_text(text)
        return ["--year", str(year), *(str(tmp_path / name) for name in file_contents)]

    return write_year_files


def test_years_load_in_argument_order(spark, year_files, tmp_path):
    run_dir = str(tmp_path / "run")
    args_2018 = year_files(
        2018, [{"day": 1}, {"airline": "ZZ"}, {"day": ""}], "AA,Later name\n"
    )
    args_2016 = year_files(
        2016, [{"day": 1}, {"day": 2, "departure_time": 930}], "AA,Old\nBB,Bee\n"
    )
    assert (
        main(["run", run_dir, *args_2018, *args_2016, "--layout", "2016", "2015"]) == 0
    )
    assert collect_sorted(read_table(spark, run_dir, "audit")) == [
        (2016, "loaded", 2, 2, 2, 1, 1, 0, None),
        (2018, "loaded", 3, 2, 1, 1, 1, 2, None),
    ]
    report = read_table(spark, f"{run_dir}/reports", "airline_monthly_flights")
    assert collect_sorted(report) == [("Later name", 2015, 1, 3)]


def test_failed_year_is_reported_and_not_marked_finished(
    spark, year_files, tmp_path, caplog
):
    run_dir = tmp_path / "run"
    no_airports_args = year_files(2016, [{}], "XX,Never added\n", airports="")
    # The unterminated quote is synthetic, added to make CSV parsing fail.
    malformed_args = year_files(
        2017, [{"cancellation_reason": '"cut off'}, {}], "YY,Never added\n"
    )
    valid_args = year_files(2018, [{}], "AA,Acme\n")
    assert (
        main(["run", str(run_dir), *no_airports_args, *malformed_args, *valid_args])
        == 1
    )
    assert "2016: no airports are staged" in caplog.text and "line 2 of" in caplog.text
    assert collect_sorted(
        read_table(spark, str(run_dir), "audit"), "source_year", "status", "facts"
    ) == [
        (2016, "failed", 0),
        (2017, "failed", 0),
        (2018, "loaded", 1),
    ]
    warehouse = Warehouse(spark, str(run_dir / "warehouse"))
    assert warehouse.progress().finished_years == {2018}
    assert collect_sorted(warehouse.airlines.read(), "iata_code") == [("AA",)]
    assert not (run_dir / "reports").exists()


def test_append_continues_flight_id_sequence_of_staged_year(
    spark, year_files, tmp_path
):
    *year_args, feed, airlines, airports = year_files(
        2015, [{"day": 1}, {"day": 2}], "AA,Acme\n"
    )
    staging_dir = str(tmp_path / "staging")
    warehouse_dir = str(tmp_path / "warehouse")
    assert main(["stage", feed, airlines, airports, staging_dir, *year_args]) == 0
    year_files(2015, [{"day": 3}, {"tail_number": "x" * 21}], "")
    assert main(["append", feed, staging_dir, *year_args]) == 1
    year_files(2015, [{"airline": "ZZ"}, {"day": 4}, {"day": 5}], "")
    assert main(["append", feed, staging_dir, "--year", "2016"]) == 1
    assert main(["append", feed, staging_dir, *year_args]) == 0
    staged_df = read_table(spark, staging_dir, "flights")
    assert collect_sorted(staged_df, "flight_id", "day") == [
        (1, 1),
        (2, 2),
        (3, 4),
        (4, 5),
    ]

    assert main(["load", staging_dir, warehouse_dir]) == 0
    date_keys = dict(
        collect_sorted(
            read_table(spark, warehouse_dir, "fact_flight"), "flight_id", "date_key"
        )
    )
    assert [key % 100 for key in date_keys.values()] == [1, 2, 4, 5]


def test_audit_counts_reconcile_for_every_listed_year(spark, data_dir):
    audit = {
        row.source_year: row for row in run_listed_years(spark, data_dir).collect()
    }
    losses = feed_losses(spark, data_dir).collect()
    seen_codes = {"airlines": set(), "airports": set()}
    assert list(audit) == [2015, 2019, 2022, 2023]
    for year, row in audit.items():
        outcome_counts = {
            loss.outcome: loss.flights for loss in losses if loss.source_year == year
        }
        lookups = {name: read_table_rows(data_dir, name) for name in seen_codes}
        codes = {
            name: {
                entry["iata_code"] for entry in lookup if entry["source_year"] == year
            }
            for name, lookup in lookups.items()
        }
        if not (outcome_counts and all(codes.values())):
            assert row.error and row[1:-1] == ("failed", 0, 0, 0, 0, 0, 0)
            continue
        fact_count = outcome_counts.get("loaded", 0)
        undated_count = outcome_counts.get("undated", 0)
        assert row[1:5] == (
            "loaded",
            sum(outcome_counts.values()),
            fact_count + undated_count,
            fact_count,
        )
        for name, year_codes in codes.items():
            assert row[f"new_{name}"] == len(year_codes - seen_codes[name] - {None})
            seen_codes[name] |= year_codes
