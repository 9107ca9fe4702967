"""Tests that loads and exports do not concentrate rows or sorts in a single task."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from skymart.catalog import discover_queries
from skymart.sources.tables import MAX_OPEN_FILES_SETTING, unsorted_writes
from skymart.warehouse.store import Warehouse
from tests.support import collect_sorted

QUERIES = discover_queries()


@pytest.fixture
def writes(monkeypatch) -> list[tuple[str, str, int]]:
    """Record the path, physical plan and per-task open file limit of each write."""
    recorded_writes = []

    def record_calls(write_method):
        def wrapper(writer, path):
            plan = writer._df._jdf.queryExecution().executedPlan().toString()
            max_open_files = writer._df.sparkSession.conf.get(MAX_OPEN_FILES_SETTING)
            recorded_writes.append((path, plan, int(max_open_files)))
            write_method(writer, path)

        return wrapper

    for name in ("parquet", "save"):
        monkeypatch.setattr(
            DataFrameWriter, name, record_calls(getattr(DataFrameWriter, name))
        )
    return recorded_writes


def assert_member_selection_is_parallel(writes):
    plans = [plan for path, plan, _ in writes if "/dim_" in path and "Sort" in plan]
    assert plans and not any(
        re.search(r"Coalesce 1.*Sort", plan, re.DOTALL) for plan in plans
    )


def assert_facts_are_not_sorted(writes):
    limits = [
        limit for path, plan, limit in writes if "/fact_" in path and "FileScan" in plan
    ]
    assert limits and min(limits) > 1


def test_unsorted_writes_keeps_default_limit_and_respects_explicit_config(
    spark, set_conf
):
    with pytest.raises(OSError), unsorted_writes(spark):
        raise OSError("made-up crash")
    assert spark.conf.get(MAX_OPEN_FILES_SETTING, None) == "16"
    set_conf(MAX_OPEN_FILES_SETTING, "0")
    with unsorted_writes(spark):
        assert spark.conf.get(MAX_OPEN_FILES_SETTING) == "0"
    assert spark.conf.get(MAX_OPEN_FILES_SETTING, None) == "0"


LOADING_QUERIES = [
    "feeds_to_route_delays",
    "run_listed_years",
    "stream_load_warehouse",
]


@pytest.mark.parametrize("name", LOADING_QUERIES)
def test_load_query_avoids_single_task_sorts(spark, folders, writes, name):
    QUERIES[name](spark, folders["awkward"])
    assert_member_selection_is_parallel(writes)
    assert_facts_are_not_sorted(writes)


def test_date_merge_selects_new_members_in_parallel(spark, folders, writes):
    QUERIES["merge_dim_date"](spark, folders["awkward"])
    assert_member_selection_is_parallel(writes)


def test_flat_export_does_not_sort(spark, folders, writes):
    QUERIES["export_flat_flights"](spark, folders["awkward"])
    [(_, plan, max_open_files)] = writes
    assert "Sort" not in plan and max_open_files > 120


@pytest.fixture
def no_open_files_limit(spark, set_conf):
    """Unset the open file limit, as in a session that has not run a load yet."""
    set_conf(MAX_OPEN_FILES_SETTING, "0")
    spark.conf.unset(MAX_OPEN_FILES_SETTING)


def assert_staged_flights_are_not_sorted(writes):
    staging_writes = [
        (plan, limit) for path, plan, limit in writes if "/staging/flights" in path
    ]
    limits = [limit for plan, limit in staging_writes if "FileScan" in plan]
    assert limits and min(limits) > 3


def test_feeds_to_route_delays_stages_without_sorting(
    spark, folders, writes, no_open_files_limit
):
    QUERIES["feeds_to_route_delays"](spark, folders["awkward"])
    assert_staged_flights_are_not_sorted(writes)


@pytest.mark.parametrize(("facts_per_task", "tasks"), [(2, 4), (5, 2)])
def test_ids_per_year_repartitions_and_counts_exactly(
    spark, tmp_path, capsys, facts_per_task, tasks
):
    warehouse = Warehouse(spark, str(tmp_path)).create()
    ids = [
        (2015, 1),
        (2015, 2),
        (2015, 1),
        (2015, None),
        (2022, 1),
        (2022, 2**62),
        (2023, None),
    ]
    facts = [{"source_year": year, "flight_id": flight_id} for year, flight_id in ids]
    columns = warehouse.facts.schema.names
    warehouse.facts.append_values(
        [fact.get(column) for column in columns] for fact in facts
    )
    counts_df = warehouse.ids_per_year(facts_per_task)
    counts_df.explain()
    assert f", {tasks}), REPARTITION_BY_NUM" in capsys.readouterr().out
    assert collect_sorted(counts_df) == [(2015, 4, 2), (2022, 2, 2), (2023, 1, 0)]


def test_run_listed_years_stages_without_sorting(
    spark, folders, writes, no_open_files_limit
):
    QUERIES["run_listed_years"](spark, folders["awkward"])
    assert_staged_flights_are_not_sorted(writes)
