"""CLI tests for the pipeline from raw CSV files to reports, run step by step and end to end."""

import datetime

import pytest

from skymart.catalog import discover_queries, bind_parameters
from skymart.cleaning.queries import clean_2015
from skymart.cli import main
from skymart.plans.queries import feeds_to_route_delays
from skymart.reports.standard import REPORT_NAMES
from skymart.schemas import CANONICAL_COLUMNS
from skymart.sources.files import write_csv
from skymart.sources.tables import read_table
from skymart.staging.resumable import ResumableLoad
from skymart.warehouse.store import Warehouse
from tests.support import VALID_FLIGHT, make_deliveries, collect_sorted

YEARS = (2015, 2022, 2023)
INPUT_TABLES = ("feed_2015", "feed_2022", "feed_2023", "airlines", "airports")


def skymart(*args) -> int:
    return main([str(arg) for arg in args])


@pytest.fixture(scope="module")
def raw(spark, folders, tmp_path_factory):
    raw_dir = tmp_path_factory.mktemp("raw")
    for name in (*INPUT_TABLES, "carrier_names"):
        write_csv(read_table(spark, folders["medium"], name), str(raw_dir / name))
    return raw_dir


@pytest.fixture(scope="module")
def whole_run(raw, tmp_path_factory):
    run_dir = tmp_path_factory.mktemp("run")
    lookups = raw / "airlines", raw / "airports"
    year_args = (
        arg
        for year in YEARS
        for arg in ("--year", year, raw / f"feed_{year}", *lookups)
    )
    assert skymart("run", run_dir, *year_args, "--carriers", raw / "carrier_names") == 0
    return run_dir


def test_run_from_csv_matches_query_on_parquet_tables(spark, folders, whole_run):
    output_names = {path.name for path in whole_run.iterdir()}
    assert output_names == {
        "cleaned",
        "staging",
        "warehouse",
        "reports",
        "audit.parquet",
    }
    report_rows = collect_sorted(
        read_table(spark, f"{whole_run}/reports", "route_avg_delay")
    )
    assert report_rows and report_rows == collect_sorted(
        feeds_to_route_delays(spark, folders["medium"])
    )


def test_individual_steps_produce_same_reports_as_full_run(
    spark, raw, whole_run, tmp_path
):
    staging_dir, warehouse_dir, reports_dir = (
        tmp_path / step for step in ("staging", "warehouse", "reports")
    )
    for year in YEARS:
        cleaned_dir = tmp_path / str(year)
        lookups = (raw / "airlines", raw / "airports")
        options = ("--layout", year, "--carriers", raw / "carrier_names")
        assert skymart("clean", raw / f"feed_{year}", cleaned_dir, *options) == 0
        assert skymart("stage", cleaned_dir, *lookups, staging_dir, "--year", year) == 0
    assert skymart("load", staging_dir, warehouse_dir) == 0
    assert skymart("report", warehouse_dir, reports_dir) == 0
    for name in REPORT_NAMES:
        expected = collect_sorted(read_table(spark, f"{whole_run}/reports", name))
        assert collect_sorted(read_table(spark, str(reports_dir), name)) == expected


def test_scanned_files_can_be_staged(spark, tmp_path):
    values = [str(VALID_FLIGHT[name]) for name in CANONICAL_COLUMNS]
    (tmp_path / "drop").mkdir()
    for name, step in (("forward.csv", 1), ("backward.csv", -1)):
        lines = (",".join(CANONICAL_COLUMNS[::step]), ",".join(values[::step]), "", "")
        (tmp_path / "drop" / name).write_text("\n".join(lines))
    (tmp_path / "airlines.csv").write_text("iata_code,airline\nAA,Acme\n")
    (tmp_path / "airports.csv").write_text(
        "iata_code,airport,city,state\nAAA,,,\nBBB,,,\n"
    )

    assert skymart("scan", tmp_path / "drop", tmp_path) == 0
    assert (
        collect_sorted(read_table(spark, str(tmp_path), "left_out"), "reason")
        == [("empty_line",)] * 2
    )
    input_paths = (
        tmp_path / name for name in ("records.parquet", "airlines.csv", "airports.csv")
    )
    assert skymart("stage", *input_paths, tmp_path / "staging", "--year", 2015) == 0
    staged_rows = collect_sorted(
        read_table(spark, f"{tmp_path}/staging", "flights"), *VALID_FLIGHT
    )
    assert staged_rows == [tuple(VALID_FLIGHT.values())] * 2


def test_query_and_sql_commands_run_on_loaded_warehouse(
    spark, whole_run, tmp_path, capsys
):
    warehouse_dir = whole_run / "warehouse"
    output_dir = tmp_path / "checks"
    assert (
        skymart("query", warehouse_dir, "check_warehouse", "--output", output_dir) == 0
    )
    checks = dict(spark.read.parquet(str(output_dir)).collect())
    assert not any(count for name, count in checks.items() if name.startswith("orphan"))
    assert skymart("sql", warehouse_dir, "SELECT count(*) FROM FactFlight") == 0
    assert str(checks["facts"]) in capsys.readouterr().out


def test_invalid_input_and_failed_years_return_nonzero_exit_code(
    raw, whole_run, tmp_path, caplog
):
    assert (
        skymart("clean", raw / "feed_2023", tmp_path / "cleaned", "--layout", 2015) == 1
    )
    assert "lacks required columns: year, month, day" in caplog.text
    assert (
        skymart("load", whole_run / "staging", tmp_path / "warehouse", "--years", 1999)
        == 1
    )
    assert "1999: no airlines are staged" in caplog.text
    assert skymart("report", tmp_path / "nowhere", tmp_path / "reports") == 1
    assert "Path does not exist" in caplog.text


def test_query_parameters_can_be_set(spark, folders, tmp_path, caplog):
    command = ("query", folders["small"], "limit_scan", "--output", tmp_path / "some")
    assert (
        skymart(*command, "--set", "rows=7")
        == skymart(*command, "--set", "limit=few")
        == 1
    )
    assert (
        "takes limit, not rows" in caplog.text and "Bad value for limit" in caplog.text
    )
    assert skymart(*command, "--set", "limit=7") == 0
    assert spark.read.parquet(str(tmp_path / "some")).count() == 7
    forecast_query = bind_parameters(
        discover_queries()["forecast_airport_traffic"], ["cut_off=2015-06-01"]
    )
    assert forecast_query.keywords == {"cut_off": datetime.date(2015, 6, 1)}


def test_streaming_clean_matches_batch_job(spark, folders, tmp_path):
    input_dir, output_dir, checkpoint_dir = (
        tmp_path / name for name in ("inbox", "output", "progress")
    )
    read_table(spark, folders["awkward"], "feed_2015").repartition(2).write.parquet(
        str(input_dir)
    )
    assert (
        skymart(
            "stream",
            "clean_2015",
            input_dir,
            output_dir,
            checkpoint_dir,
            "--files-per-batch",
            1,
        )
        == 0
    )
    assert {path.name for path in checkpoint_dir.glob("commits/[0-9]*")} == {"0", "1"}
    expected = collect_sorted(clean_2015(spark, folders["awkward"]))
    assert collect_sorted(spark.read.parquet(str(output_dir))) == expected


@pytest.fixture
def given(spark, tmp_path):
    """Build two valid flights, one flight with an unknown airline, and their lookup tables.

    The tables are also written to `tmp_path` as Parquet.
    """
    deliveries = make_deliveries(spark, [{"day": 1}, {"day": 2}, {"airline": "ZZ"}])
    for name in ("flights", "airlines", "airports"):
        getattr(deliveries, name).write.parquet(f"{tmp_path}/{name}.parquet")
    return deliveries


def test_backfill_can_be_loaded_only_after_completion(spark, given, tmp_path):
    assert skymart("backfill", tmp_path, tmp_path) == 1
    ResumableLoad(spark, str(tmp_path / "staging")).run(given, max_commits=1)
    assert skymart("load", tmp_path / "staging", tmp_path / "warehouse") == 1
    assert skymart("backfill", tmp_path, tmp_path / "staging") == 0
    assert skymart("load", tmp_path / "staging", tmp_path / "warehouse") == 0
    assert Warehouse(spark, str(tmp_path / "warehouse")).facts_per_year() == {2015: 2}
    input_paths = (
        tmp_path / f"{name}.parquet" for name in ("flights", "airlines", "airports")
    )
    assert skymart("stage", *input_paths, tmp_path / "staging", "--year", 2015) == 1
