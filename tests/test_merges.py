"""Tests for merging small batches into larger stored tables."""

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from skymart.operators.materialize import BROADCAST_LIMIT_SETTING
from skymart.operators.overlap import split_by_overlap
from skymart.quality.corrections import FLIGHT_NATURAL_KEY, LatestFlights
from skymart.quality.records import find_duplicate_records
from skymart.schemas import CANONICAL_COLUMNS
from skymart.sources.tables import ParquetTable, read_table
from skymart.streaming.ingest import DistinctFlights
from tests.support import (
    assert_same_rows,
    data_file_mtimes,
    make_flights,
    make_df,
    collect_sorted,
    read_table_rows,
)


@pytest.fixture
def stored(spark):
    return make_df(
        spark, "day int, code string", [(1, "a"), (2, None), (3, "c"), (None, None)]
    )


@pytest.fixture
def batch(spark):
    return make_df(spark, "day long, code string", [(1, "a"), (2, None), (3, "C")])


def test_split_by_overlap_is_exact_for_small_batch(stored, batch):
    overlapping_df, remaining_df = split_by_overlap(stored, batch, ["day", "code"])
    assert collect_sorted(overlapping_df) == [(1, "a"), (2, None)]
    assert collect_sorted(remaining_df) == [(3, "c"), (None, None)]


@pytest.mark.parametrize(("limit", "most_needless"), [("32000", 2000), ("0", 90_000)])
def test_split_by_overlap_bounds_false_positives_for_large_batch(
    spark, set_conf, limit, most_needless
):
    set_conf(BROADCAST_LIMIT_SETTING, limit)
    overlapping_df, remaining_df = split_by_overlap(
        spark.range(95_000), spark.range(5000), ["id"]
    )
    assert overlapping_df.filter("id < 5000").count() == 5000
    assert (
        overlapping_df.count() == 95_000 - remaining_df.count() <= 5000 + most_needless
    )


@pytest.fixture
def batches(spark, folders):
    """Split the edge-case flights into one large batch and two small ones, replaying one of those."""
    flights = read_table(spark, folders["awkward"], "flights")
    batch_id = F.least(F.pmod("record_id", 10), F.lit(2))
    return [flights.filter(batch_id == i) for i in (2, 1, 0, 1)]


def test_incremental_merge_keeps_latest_version_of_each_flight(
    spark, folders, batches, tmp_path
):
    latest = LatestFlights(spark, str(tmp_path / "latest")).create()
    for batch_df in batches:
        latest.merge(batch_df)
    flights = sorted(
        read_table_rows(folders["awkward"], "flights"), key=lambda row: row["record_id"]
    )
    expected = {
        tuple(row[name] for name in FLIGHT_NATURAL_KEY): row.values() for row in flights
    }
    assert_same_rows(latest.read().collect(), expected.values())


def test_incremental_add_deduplicates_across_batches(spark, folders, batches, tmp_path):
    distinct = DistinctFlights(spark, str(tmp_path / "distinct"))
    distinct.table.create()
    for batch_df in batches:
        distinct.add(batch_df)
    flights = read_table_rows(folders["awkward"], "flights")
    expected = {tuple(row[name] for name in CANONICAL_COLUMNS) for row in flights}
    assert_same_rows(distinct.read().collect(), expected)


@pytest.fixture
def versions(spark, tmp_path):
    """Return four records and a table holding the first three, which span two days.

    The fourth record is a correction of the first and has not been merged yet.
    """
    overrides = [{}, {"tail_number": "N2"}, {"day": 3}, {"arrival_delay": 99}]
    flights = make_flights(spark, overrides)
    latest = LatestFlights(spark, str(tmp_path / "latest")).create()
    latest.merge(flights.filter("record_id < 4"))
    return flights, latest


def test_merge_rewrites_only_affected_partition_and_replay_is_noop(versions):
    flights, latest = versions
    unaffected_mtimes = data_file_mtimes(
        f"{latest.table.path}/flight_month=201501/flight_day=3"
    )
    latest.merge(flights)
    merged_mtimes = data_file_mtimes(latest.table.path)
    assert unaffected_mtimes and unaffected_mtimes.items() <= merged_mtimes.items()
    latest.merge(flights)
    assert data_file_mtimes(latest.table.path) == merged_mtimes
    assert collect_sorted(latest.read(), "record_id") == [(2,), (3,), (4,)]


def test_restart_recovers_partition_lost_during_overwrite(spark, versions):
    flights, latest = versions
    replace_partitions = ParquetTable.replace_partitions

    def truncate_partition_and_fail(table, df):
        if table is not latest.table:
            return replace_partitions(table, df)
        partition_path = f"{table.path}/flight_month=201501/flight_day=2"
        flights.limit(0).write.parquet(partition_path, "overwrite")
        raise OSError("made-up crash")

    with patch.object(
        ParquetTable, "replace_partitions", truncate_partition_and_fail
    ), pytest.raises(OSError):
        latest.merge(flights.filter("record_id = 4"))
    assert collect_sorted(latest.read(), "record_id") == [(3,)]
    restarted = LatestFlights(spark, latest.table.path).create()
    assert collect_sorted(restarted.read(), "record_id") == [(2,), (3,), (4,)]


def test_late_record_reads_only_its_partition_and_replay_is_noop(spark, tmp_path):
    distinct = DistinctFlights(spark, str(tmp_path / "distinct"))
    distinct.table.create()
    distinct.add(make_flights(spark, [{"day": 2}, {"day": 3}]))
    # Deliberately corrupt the other partition so that any read of it fails.
    for path in data_file_mtimes(
        tmp_path / "distinct" / "flight_month=201501" / "flight_day=3"
    ):
        path.write_bytes(b"not a Parquet file")
    mtimes_before = data_file_mtimes(tmp_path)
    late_df = make_flights(spark, [{}, {"tail_number": "N2"}])
    distinct.add(late_df)
    mtimes_after = data_file_mtimes(tmp_path)
    assert [
        path.parent.name for path in mtimes_after.keys() - mtimes_before.keys()
    ] == ["flight_day=2"]
    distinct.add(late_df)
    assert data_file_mtimes(tmp_path) == mtimes_after


@pytest.fixture
def fleet(spark):
    """Return 500 distinct flights plus a duplicate of the first."""
    return make_flights(spark, [{"tail_number": f"N{i % 500}"} for i in range(501)])


@pytest.fixture
def compared(fleet, monkeypatch) -> list[int]:
    """Record the input row count of each groupBy whose keys include tail_number."""
    row_counts = []
    original_group_by = type(fleet).groupBy

    def group_by_spy(df, *keys):
        if "tail_number" in map(str, keys):
            row_counts.append(df.count())
        return original_group_by(df, *keys)

    monkeypatch.setattr(type(fleet), "groupBy", group_by_spy)
    return row_counts


@pytest.fixture
def hashed_alike(spark):
    """Return two distinct flights with a hash collision, plus a duplicate of the first.

    The hashes collide because xxhash64 skips nulls.
    """
    first = {"month": None, "day": 1}
    second = {"month": 1, "day": None}
    flights = make_flights(spark, [first, second, first])
    assert flights.select(F.xxhash64(*CANONICAL_COLUMNS)).distinct().count() == 1
    return flights


def test_add_groups_only_duplicate_candidates(spark, fleet, compared, tmp_path):
    distinct = DistinctFlights(spark, str(tmp_path / "distinct"))
    distinct.table.create()
    distinct.add(fleet)
    assert distinct.read().count() == 500
    assert 2 <= max(compared) < 25


def test_add_inserts_record_despite_hash_collision(spark, hashed_alike, tmp_path):
    distinct = DistinctFlights(spark, str(tmp_path / "distinct"))
    distinct.table.create()
    distinct.add(hashed_alike.filter("record_id = 1"))
    distinct.add(hashed_alike.filter("record_id > 1"))
    assert collect_sorted(distinct.read(), "month", "day") == [(1, None), (None, 1)]


def test_merge_groups_only_flights_with_multiple_versions(
    spark, fleet, compared, tmp_path
):
    latest = LatestFlights(spark, str(tmp_path / "latest")).create()
    latest.merge(fleet)
    latest.merge(fleet)
    assert collect_sorted(latest.read(), "record_id") == [
        (record_id,) for record_id in range(2, 502)
    ]
    assert 2 <= max(compared) < 25


def test_merge_inserts_flight_despite_hash_collision_with_newer_record(
    spark, hashed_alike, tmp_path
):
    latest = LatestFlights(spark, str(tmp_path / "latest")).create()
    latest.merge(hashed_alike.filter("record_id = 3"))
    latest.merge(hashed_alike)
    assert collect_sorted(latest.read(), "record_id") == [(2,), (3,)]


def test_find_duplicate_records_groups_only_candidates(fleet, compared):
    assert collect_sorted(
        find_duplicate_records(fleet), "first_record_id", "last_record_id"
    ) == [(1, 501)]
    assert 2 <= max(compared) < 25


def test_find_duplicate_records_ignores_hash_collisions(hashed_alike):
    assert collect_sorted(
        find_duplicate_records(hashed_alike), "first_record_id", "copies"
    ) == [(1, 2)]
