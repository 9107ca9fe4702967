"""Tests for the physical plan properties that let the jobs scale to large, skewed data."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from skymart.catalog import discover_queries
from skymart.operators.materialize import BROADCAST_LIMIT_SETTING
from skymart.quality.records import find_duplicate_records
from skymart.sources.csv_lines import CsvLines
from skymart.sources.tables import read_table
from skymart.staging.deliveries import Deliveries
from skymart.warehouse.facts import (
    IdRange,
    assign_block_first_ids,
    build_key_lookup,
    record_block,
    to_facts,
    with_flight_ids,
)
from skymart.warehouse.star import Star
from tests.support import assert_same_rows, make_flights, collect_sorted

QUERIES = discover_queries()


@pytest.fixture
def plan_of(capsys, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", "1000")

    def get_final_plan(df) -> str:
        """Execute the DataFrame and return the final plan chosen by adaptive query execution."""
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_final_plan


def test_report_prunes_columns_and_aggregates_before_join(spark, folders, plan_of):
    plan = plan_of(QUERIES["route_avg_delay"](spark, folders["medium"]))
    assert (
        "struct<origin_airport_key:bigint,dest_airport_key:bigint,arrival_delay:int>"
        in plan
    )
    assert plan.rindex("Join") < plan.index("partial_sum(arrival_delay")


def test_filters_are_pushed_down_to_scan(spark, folders, plan_of):
    plan = plan_of(QUERIES["route_market_share"](spark, folders["medium"]))
    assert "EqualTo(cancelled_flag,0)" in plan


@pytest.mark.parametrize("name", ["clean_2015", "clean_2022", "clean_2023", "csv_scan"])
def test_cleaning_and_parsing_do_not_shuffle(spark, folders, plan_of, name):
    assert "ShuffleQueryStage" not in plan_of(QUERIES[name](spark, folders["small"]))


def test_fact_key_lookup_and_id_assignment_do_not_shuffle(spark, folders, plan_of):
    star = Star.read(spark, folders["small"])
    flights = Deliveries.in_folder(spark, folders["small"]).flights
    blocks = assign_block_first_ids(
        flights.select("source_year", record_block()), [IdRange(2015, 1, 2**40)]
    )
    flights_with_ids = with_flight_ids(flights, blocks)
    facts = to_facts(
        flights_with_ids,
        build_key_lookup(star.airlines),
        build_key_lookup(star.airports),
    )
    assert "ShuffleQueryStage" not in plan_of(facts)


def test_staging_scans_flights_twice(spark, folders, monkeypatch):
    write_plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args):
        write_plans.append(writer._df._jdf.queryExecution().optimizedPlan().toString())
        original_parquet(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    QUERIES["stage_flights"](spark, folders["small"])
    assert "".join(write_plans).count("Relation [record_id") == 2


def test_header_check_does_not_sort_data_lines(spark, folders, plan_of):
    plan = plan_of(
        CsvLines(read_table(spark, folders["small"], "csv_lines")).check_headers()
    )
    assert "Sort" not in plan[plan.index("BroadcastHashJoin") :]


def test_running_max_window_is_partitioned_by_block(spark, folders, plan_of):
    plan = plan_of(QUERIES["late_records"](spark, folders["medium"]))
    partition_specs = re.findall(r"windowspecdefinition\(([^(]*), record_id", plan)
    assert partition_specs and all("_block" in spec for spec in partition_specs)
    assert "SinglePartition" not in plan
    assert plan.count("FileScan") == 2


@pytest.mark.parametrize(
    "name",
    ["csv_scan", "stage_flights", "fill_2023_distance", "export_flat_flights"],
)
def test_results_are_unchanged_with_broadcast_disabled(
    spark, folders, set_conf, plan_of, name
):
    expected = QUERIES[name](spark, folders["awkward"]).collect()
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf(BROADCAST_LIMIT_SETTING, "0")
    result = QUERIES[name](spark, folders["awkward"])
    assert "Broadcast" not in plan_of(result)
    assert_same_rows(result.collect(), expected)


def test_duplicate_source_year_count_handles_more_than_64_years(spark, plan_of):
    overrides = [{"source_year": 1900 + i // 2, "day": i % 3} for i in range(300)]
    duplicates_df = find_duplicate_records(make_flights(spark, overrides * 2))
    assert collect_sorted(duplicates_df, "copies", "source_years") == [(200, 100)] * 3
    assert plan_of(duplicates_df).count("ShuffleQueryStage") == 1
