"""Start a streaming job by name, reading Parquet files as they arrive in an input directory."""

from collections.abc import Callable
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from skymart import schemas
from skymart.sources.tables import read_table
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
from skymart.streaming.sinks import StreamRun
from skymart.warehouse.dimensions import merge_members
from skymart.warehouse.star import Star
from skymart.warehouse.store import Warehouse


class StreamingJob(Protocol):
    """A job that maintains an output table from a stream."""

    def start(self, rows: DataFrame, runner: StreamRun, /) -> StreamingQuery:
        """Start writing the stream to the output, resuming from the runner's checkpoint if any."""

    def read(self) -> DataFrame:
        """Return the current contents of the output table."""


class MissingTablesError(ValueError):
    """Raised when a job requires static tables but no directory was provided for them."""


class JobSpec(NamedTuple):
    """A job's input schema, its factory, and a description of the static tables it requires.

    `build` takes the session and the output path, plus the static tables directory if required.
    """

    arriving: StructType
    build: Callable[..., StreamingJob]
    needs: str | None = None


def _build_staged_flights_job(
    spark: SparkSession, output: str, tables: str
) -> StreamingJob:
    airlines, airports = (
        read_table(spark, tables, name) for name in ("airlines", "airports")
    )
    return StagedFlights(output, airlines, airports)


def _build_streamed_facts_job(
    spark: SparkSession, output: str, tables: str
) -> StreamingJob:
    """Merge lookup codes added since the last run into the dimensions, then build the job."""
    warehouse = Warehouse(spark, output).create()
    merge_members(warehouse.airlines, read_table(spark, tables, "airlines"))
    merge_members(warehouse.airports, read_table(spark, tables, "airports"))
    return StreamedFacts(warehouse)


def _build_route_delay_job(
    spark: SparkSession, output: str, tables: str
) -> StreamingJob:
    return RouteDelayReport(output, Star.read(spark, tables))


JOB_SPECS = {
    "clean_2015": JobSpec(schemas.RAW_2015, CleanedFeed2015),
    "dedupe_flights": JobSpec(schemas.CANONICAL, DistinctFlights),
    "stage_flights": JobSpec(
        schemas.DELIVERED_FLIGHT, _build_staged_flights_job, "airlines and airports"
    ),
    "load_warehouse": JobSpec(
        schemas.DELIVERED_FLIGHT, _build_streamed_facts_job, "airlines and airports"
    ),
    "route_avg_delay": JobSpec(
        schemas.FACT_FLIGHT, _build_route_delay_job, "a warehouse"
    ),
    "daily_cancellations": JobSpec(schemas.CANONICAL, DailyCancellations),
    "aircraft_position": JobSpec(schemas.DELIVERED_FLIGHT, AircraftPositions),
}


def start_streaming_job(
    spark: SparkSession,
    name: str,
    input_dir: str,
    output: str,
    runner: StreamRun,
    tables: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start the job registered under `name` in `JOB_SPECS`.

    `files_per_batch` splits a backlog into micro-batches, so a restart reprocesses at most one.
    """
    spec = JOB_SPECS[name]
    if spec.needs and not tables:
        raise MissingTablesError(
            f"The job {name} needs a folder of tables with {spec.needs}."
        )
    job = spec.build(spark, output, tables) if spec.needs else spec.build(spark, output)
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    stream_df = (
        spark.readStream.schema(spec.arriving).options(**options).parquet(input_dir)
    )
    return job.start(stream_df, runner)
