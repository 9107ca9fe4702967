"""Denormalized CSV export of facts and dimension attributes, for tools that cannot join."""

from pyspark.sql import DataFrame

from skymart.schemas import FACT_VALUE_COLUMNS
from skymart.sources.files import read_written_csv, write_csv
from skymart.sources.tables import unsorted_writes
from skymart.warehouse.star import Star

_DATE_COLUMNS = ("year", "month", "day")
_DIMENSION_COLUMNS = (
    "airline_code",
    "airline",
    "origin_code",
    "origin",
    "origin_city",
    "origin_state",
    "destination_code",
    "destination",
    "destination_city",
    "destination_state",
)

# CSV writers use only a small buffer, so a task can keep one open per month for ten years of data.
_MAX_OPEN_FILES = 128


def export_flat(star: Star, output_dir: str) -> DataFrame:
    """Overwrite `output_dir` with CSV partitioned by year and month, and read the export back.

    There is no shuffle, so a large month is written by all the tasks that read it. Each task writes
    rows directly to their partition's file, because sorting rows this wide would spill to disk.
    """
    enriched = star.describe(star.facts, *_DATE_COLUMNS, *_DIMENSION_COLUMNS)
    export_df = enriched.select(
        "flight_id", *_DATE_COLUMNS, *_DIMENSION_COLUMNS, *FACT_VALUE_COLUMNS
    )
    with unsorted_writes(export_df.sparkSession, _MAX_OPEN_FILES):
        write_csv(export_df, output_dir, partition_by=("year", "month"))
    return read_written_csv(export_df.sparkSession, output_dir, export_df.schema)
