"""Cache or materialize intermediate results in ways that tolerate executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skymart.session import new_scratch_path

BROADCAST_LIMIT_SETTING = "spark.skymart.broadcast.maxBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024**2

# Maps each DataFrame returned by `materialize` to its scratch directory.
_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

# Paths written by `materialize` within this thread's innermost `materialize_with_cleanup` call.
_INTERMEDIATE_PATHS: ContextVar[list[str]] = ContextVar("on_the_way")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a `with` block. Keeps lineage and leaves no files."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def materialize(rows: DataFrame) -> DataFrame:
    """Write to the shared scratch directory as Parquet and read back, truncating the lineage."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    _INTERMEDIATE_PATHS.get([]).append(path)
    rows.write.parquet(path)
    materialized = spark.read.schema(rows.schema).parquet(path)
    _MATERIALIZED_PATHS[materialized] = path
    return materialized


def delete_materialized(*dataframes: DataFrame) -> None:
    """Delete the files backing results of `materialize`. They must not be read afterwards."""
    for df in dataframes:
        _delete_folder(df.sparkSession, _MATERIALIZED_PATHS.pop(df))


def _delete_folder(spark: SparkSession, path: str) -> None:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
        hadoop_path, True
    )


def materialize_with_cleanup(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `compute`, then delete the intermediate results it materialized.

    Results materialized earlier or by other threads are kept. Cleanup is skipped on failure.
    """
    intermediate_paths = []
    token = _INTERMEDIATE_PATHS.set(intermediate_paths)
    try:
        rows = compute()
    finally:
        _INTERMEDIATE_PATHS.reset(token)
    materialized = materialize(rows)
    for path in intermediate_paths:
        _delete_folder(materialized.sparkSession, path)
    return materialized


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Return the materialized DataFrame and its row count, which is observed during the write."""
    observation = Observation()
    materialized = materialize(
        rows.observe(observation, F.count(F.lit(1)).alias("rows"))
    )
    return materialized, observation.get["rows"]


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size in bytes for broadcasting a derived table."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize the derived side of a join and broadcast it if it is within the size limit.

    Spark cannot tell that an aggregate of a large table is small until it has already shuffled the
    other side. Above the limit no hint is added, so Spark uses a shuffle join and adaptive query
    execution splits the skewed partitions.
    """
    materialized = materialize(rows)
    size_bytes = (
        materialized.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
        or 0
    )
    return (
        F.broadcast(materialized)
        if size_bytes <= get_broadcast_limit(rows.sparkSession)
        else materialized
    )
