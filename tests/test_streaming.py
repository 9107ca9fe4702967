"""Tests for stream restarts and batch replays. Final output is compared with SQL elsewhere."""

from dataclasses import dataclass, replace
from functools import partial
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from skymart.cleaning.queries import clean_2015
from skymart.schemas import INT, layout
from skymart.sources.tables import read_table
from skymart.staging.deliveries import Deliveries
from skymart.streaming.change_log import ChangeLog
from skymart.streaming.ingest import (
    CleanedFeed2015,
    DistinctFlights,
    StagedFlights,
    StreamedFacts,
)
from skymart.streaming.live_tables import (
    AircraftPositions,
    DailyCancellations,
    RouteDelayReport,
)
from skymart.streaming.queries import stream_clean_2015
from skymart.streaming.sinks import StreamRun
from skymart.warehouse.star import Star
from skymart.warehouse.store import Warehouse
from tests.support import data_file_mtimes, make_flights, make_df, collect_sorted


@dataclass(frozen=True)
class CrashingStreamRunner(StreamRun):
    """Fails after writing a micro-batch but before the checkpoint commit, forcing a replay."""

    def each_batch(self, rows, write_batch, mode="append"):
        def write_and_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise OSError("made-up crash")

        return super().each_batch(rows, write_and_crash, mode)


def run_streaming_job(job, rows, base_dir, runner_factory=StreamRun):
    rows.write.mode("append").parquet(f"{base_dir}/inbox")
    stream_df = rows.sparkSession.readStream.schema(rows.schema).parquet(
        f"{base_dir}/inbox"
    )
    job.start(stream_df, runner_factory(f"{base_dir}/progress")).awaitTermination()


def streamed_facts(spark, path, data_dir):
    star = Star.read(spark, data_dir)
    dimensions_only = replace(star, facts=star.facts.limit(0))
    return StreamedFacts(Warehouse(spark, path).copy_from(dimensions_only))


def staged_flights(spark, path, data_dir):
    deliveries = Deliveries.in_folder(spark, data_dir)
    return StagedFlights(path, deliveries.airlines, deliveries.airports)


def route_delays(spark, path, data_dir):
    return RouteDelayReport(path, Star.read(spark, data_dir))


def plain(job_cls):
    return lambda spark, path, _data_dir: job_cls(spark, path)


@pytest.mark.parametrize(
    ("make_job", "table", "stores_batches_itself"),
    [
        pytest.param(plain(CleanedFeed2015), "feed_2015", False, id="cleaning"),
        pytest.param(staged_flights, "flights", False, id="staging"),
        pytest.param(plain(DistinctFlights), "flights", True, id="distinct"),
        pytest.param(streamed_facts, "flights", True, id="facts"),
        pytest.param(route_delays, "fact_flight", True, id="route_delays"),
        pytest.param(plain(DailyCancellations), "flights", True, id="cancellations"),
        pytest.param(plain(AircraftPositions), "flights", True, id="aircraft"),
    ],
)
def test_result_is_independent_of_arrival_order_batching_and_crashes(
    spark, folders, tmp_path, make_job, table, stores_batches_itself
):
    df = read_table(spark, folders["awkward"], table)
    single_run_job = make_job(spark, f"{tmp_path}/at_once/output", folders["awkward"])
    run_streaming_job(single_run_job, df, tmp_path / "at_once")

    is_later_half = F.col(df.columns[0]) >= 0
    incremental_job = make_job(spark, f"{tmp_path}/in_parts/output", folders["awkward"])
    if stores_batches_itself:
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            run_streaming_job(
                incremental_job,
                df.filter(is_later_half),
                tmp_path / "in_parts",
                CrashingStreamRunner,
            )
    else:
        run_streaming_job(
            incremental_job, df.filter(is_later_half), tmp_path / "in_parts"
        )
    assert not incremental_job.read().isEmpty()
    run_streaming_job(incremental_job, df.filter(~is_later_half), tmp_path / "in_parts")
    assert collect_sorted(incremental_job.read()) == collect_sorted(
        single_run_job.read()
    )


def test_streaming_cleaning_matches_batch_job(spark, data_dir):
    assert collect_sorted(stream_clean_2015(spark, data_dir)) == collect_sorted(
        clean_2015(spark, data_dir)
    )


def test_late_record_rewrites_only_its_month_partition(spark, tmp_path):
    job = DailyCancellations(spark, f"{tmp_path}/days")
    run_streaming_job(
        job,
        make_flights(spark, [{"month": 1}, {"month": 1, "day": 9}, {"month": 6}]),
        tmp_path,
    )
    june_mtimes = data_file_mtimes(tmp_path / "days" / "flight_month=201506")
    run_streaming_job(
        job, make_flights(spark, [{"month": 1, "cancelled": 1}]), tmp_path
    )
    assert [row[2:] for row in collect_sorted(job.read())] == [
        (2, 1, 50.0),
        (1, 0, 0.0),
        (1, 0, 0.0),
    ]
    assert (
        june_mtimes
        and data_file_mtimes(tmp_path / "days" / "flight_month=201506") == june_mtimes
    )


def test_partition_lost_during_upsert_is_recovered_on_restart(spark, tmp_path):
    job = DailyCancellations(spark, f"{tmp_path}/days")
    run_streaming_job(job, make_flights(spark, [{"day": 1}, {"day": 2}]), tmp_path)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        run_streaming_job(
            job, make_flights(spark, [{"day": 2}]), tmp_path, CrashingStreamRunner
        )
    job.table.replace_exactly([201501], job.table.read().limit(0))
    assert job.read().isEmpty()

    run_streaming_job(job, make_flights(spark, [{"day": 3}]), tmp_path)
    assert [row[2] for row in collect_sorted(job.read())] == [1, 2, 1]


def test_change_log_writes_only_deltas_between_compactions(spark, tmp_path):
    schema, expected = layout(key=INT, value=INT), {}
    change_log = ChangeLog(spark, f"{tmp_path}/log", schema, ["key"], compact_every=3)
    change_log.table.create()
    for batch_id in (0, 1, 1, 2, 3, 3, 4, 5, 6, 7):
        changes = dict.fromkeys(range(50) if batch_id == 0 else [batch_id], batch_id)
        change_log.upsert(make_df(spark, schema, changes.items()), batch_id)
        expected |= changes
        assert dict(change_log.read().collect()) == expected
    assert dict(change_log.table.read().groupBy("slot").count().collect()) == {
        -2: 50,
        -1: 50,
        1: 1,
        2: 1,
    }
    change_log.table.replace_exactly([-2, 2], change_log.table.no_rows())
    assert dict(change_log.read().collect()) == expected


def test_starting_aggregation_does_not_modify_session_config(spark, tmp_path, set_conf):
    set_conf("spark.sql.shuffle.partitions", "77")
    job = AircraftPositions(spark, f"{tmp_path}/aircraft")
    with patch.object(spark.conf, "set", side_effect=AssertionError):
        run_streaming_job(
            job,
            make_flights(spark, [{}]),
            tmp_path,
            partial(StreamRun, state_partitions=2),
        )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "77"
    assert {path.name for path in tmp_path.glob("progress/state/0/[0-9]*")} == {
        "0",
        "1",
    }


def test_query_with_trigger_interval_stays_active(spark, tmp_path):
    input_dir = f"{tmp_path}/inbox"
    job = DistinctFlights(spark, f"{tmp_path}/distinct")
    first_df = make_flights(spark, [{}, {}])
    second_df = make_flights(spark, [{}, {"day": None}])
    first_df.write.parquet(input_dir)
    stream_df = spark.readStream.schema(first_df.schema).parquet(input_dir)
    query = job.start(
        stream_df, StreamRun(f"{tmp_path}/progress", interval="200 milliseconds")
    )
    try:
        query.processAllAvailable()
        second_df.write.mode("append").parquet(input_dir)
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert collect_sorted(job.read(), "day") == [(2,), (None,)]
