"""Spark session setup, shared scratch paths and concurrent submission of independent jobs."""

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Raised by failed Spark actions: PySpark converts some JVM errors and propagates the rest as is.
SPARK_ERRORS = (PySparkException, Py4JJavaError)

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site for every expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Each sort, window and hash table in a task first zeroes a memory page, up to 64 MB by default.
_LOCAL_MODE_SETTINGS = {"spark.buffer.pageSize": "4m"}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If `master` is omitted, it is taken from spark-submit."""
    builder = SparkSession.builder.appName("skymart")
    if _is_local_master(master or ""):
        builder = builder.config(map=_LOCAL_MODE_SETTINGS)
    builder = builder.config(map={**_DEFAULT_SETTINGS, **(settings or {})})
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local_mode(spark):
        _tune_for_local_mode(spark)
    return spark


def _tune_for_local_mode(spark: SparkSession) -> None:
    """Scale shuffle partitions to the core count and read even small files in parallel.

    Settings that are already configured are not overridden.
    """
    local_defaults = {
        "spark.sql.shuffle.partitions": 2 * spark.sparkContext.defaultParallelism,
        "spark.sql.files.openCostInBytes": "512k",
    }
    for name, value in local_defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def summarize_error(error: BaseException) -> str:
    """Return the first line of an error message, without any JVM stack trace."""
    return str(getattr(error, "java_exception", error)).partition("\n")[0]


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    return _is_local_master(spark.conf.get("spark.master"))


def _is_local_master(master: str) -> bool:
    return master == "local" or master.startswith("local[")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path accessible to all executors, grouped by application for easy cleanup."""
    app_id = spark.conf.get("spark.app.id")
    return f"{_shared_folder(spark).rstrip('/')}/skymart/{app_id}/{label}-{uuid.uuid4().hex}"


def _shared_folder(spark: SparkSession) -> str:
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if configured_dir:
        return configured_dir
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="skymart-"))
    return sc.getCheckpointDir()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order.

    Waits for all jobs to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
