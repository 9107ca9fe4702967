import time
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from skymart.operators.materialize import (
    delete_materialized,
    materialize,
    materialize_with_cleanup,
)
from skymart.session import build_session, run_concurrently, new_scratch_path
from skymart.sources.database import Database, DatabaseError


def make_mock_session(master: str, **settings: str) -> Mock:
    """Return a mock SparkSession whose context has no checkpoint directory until one is set."""
    session = Mock(conf={"spark.master": master, "spark.app.id": "app", **settings})
    checkpoint_dirs = [None]
    session.sparkContext.setCheckpointDir = checkpoint_dirs.append
    session.sparkContext.getCheckpointDir = lambda: checkpoint_dirs[-1]
    return session


def test_local_shuffle_partitions_scale_with_cores_unless_configured(spark, set_conf):
    conf_key = "spark.sql.shuffle.partitions"
    set_conf(conf_key, "77")
    assert build_session().conf.get(conf_key) == "77"
    spark.conf.unset(conf_key)
    assert build_session().conf.get(conf_key) == str(
        2 * spark.sparkContext.defaultParallelism
    )


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    cluster_session = make_mock_session(
        "yarn", **{"spark.checkpoint.dir": "hdfs:///scratch/"}
    )
    first, second = (new_scratch_path(cluster_session, "step") for _ in range(2))
    assert first.startswith("hdfs:///scratch/skymart/app/step-")
    assert first != second


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir_and_jdbc_url(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_mock_session(master), "step")
    with pytest.raises(DatabaseError, match="spark.skymart.jdbc.url"):
        Database.of_session(make_mock_session(master))


def test_local_mode_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert new_scratch_path(make_mock_session("local[2]"), "step").startswith(
        str(tmp_path)
    )


def test_delete_materialized_accepts_only_materialized_dataframes(spark):
    materialized_df = materialize(spark.range(3))
    output_dir = Path(urlparse(materialized_df.inputFiles()[0]).path).parent
    with pytest.raises(KeyError):
        delete_materialized(spark.read.parquet(str(output_dir)))
    assert output_dir.exists()
    delete_materialized(materialized_df)
    assert not output_dir.exists()


def test_materialize_with_cleanup_deletes_only_its_own_intermediates(spark):
    def get_output_dir(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent

    existing_df = materialize(spark.range(3))
    intermediate_dirs = []

    def compute():
        delete_materialized(materialize(existing_df))
        doubled_df = materialize(existing_df.union(existing_df))
        nested_df = materialize_with_cleanup(lambda: doubled_df.filter("id > 0"))
        intermediate_dirs.extend(map(get_output_dir, (doubled_df, nested_df)))
        return nested_df.union(doubled_df)

    assert materialize_with_cleanup(compute).count() == 10
    assert get_output_dir(existing_df).exists()
    assert [path.exists() for path in intermediate_dirs] == [False, False]


def test_concurrent_jobs_inherit_the_job_description(spark):
    sc = spark.sparkContext
    sc.setJobDescription("nightly load")
    try:
        results = run_concurrently(
            spark, lambda: sc.getLocalProperty("spark.job.description"), int
        )
    finally:
        sc.setJobDescription(None)
    assert results == ["nightly load", 0]


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    completed = []

    def slow_job():
        time.sleep(0.3)
        completed.append("slow")

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, slow_job)
    assert completed == ["slow"]
