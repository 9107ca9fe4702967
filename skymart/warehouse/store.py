"""Access to the tables in a warehouse directory."""

from collections.abc import Iterable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skymart import schemas
from skymart.session import run_concurrently
from skymart.sources.tables import ParquetTable, table_path, unsorted_writes
from skymart.warehouse.facts import IdRange
from skymart.warehouse.star import Star

# A load logs each year twice: when it reserves flight ids, and again after writing the facts.
# For an append, `appends_from` is the first id reserved by any attempt of that load.
LOAD_LOG_SCHEMA = schemas.layout(
    source_year=schemas.INT,
    last_flight_id=schemas.LONG,
    finished=schemas.BOOLEAN,
    appends_from=schemas.LONG,
)


class LoadProgress(NamedTuple):
    """The status of previous loads.

    `finished_years` holds the years whose latest load completed, and `settled_years` those with any
    completed load. `open_appends` maps each year whose latest load is an incomplete append to the
    first id reserved for that append.
    """

    finished_years: set[int]
    settled_years: set[int]
    open_appends: dict[int, int]
    last_flight_id: int


class Warehouse:
    """Three dimension tables, a fact table partitioned by source_year, and a load log."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.dates = self._table("dim_date", schemas.DIM_DATE)
        self.airlines = self._table("dim_airline", schemas.DIM_AIRLINE)
        self.airports = self._table("dim_airport", schemas.DIM_AIRPORT)
        self.facts = self._table("fact_flight", schemas.FACT_FLIGHT, "source_year")
        self.load_log = self._table("load_log", LOAD_LOG_SCHEMA)

    def _table(self, name: str, schema: StructType, *partition_by: str) -> ParquetTable:
        return ParquetTable(
            self.spark, table_path(self.folder, name), schema, partition_by
        )

    def create(self) -> "Warehouse":
        """Create any tables that do not exist yet."""
        tables = (self.dates, self.airlines, self.airports, self.facts, self.load_log)
        run_concurrently(self.spark, *(table.create for table in tables))
        return self

    def copy_from(self, star: Star) -> "Warehouse":
        """Populate a new warehouse from `star`, preserving surrogate keys and flight ids."""
        with unsorted_writes(star.facts.sparkSession):
            run_concurrently(
                self.spark,
                partial(self.dates.append, star.dates),
                partial(self.airlines.append, star.airlines),
                partial(self.airports.append, star.airports),
                partial(self.facts.append, star.facts),
                self.load_log.create,
            )
        return self

    def star(self) -> Star:
        """Return a snapshot of the current star schema."""
        return Star.read(self.spark, self.folder)

    def facts_per_year(self) -> dict[int, int]:
        """Count the facts per source_year. Reads only the Parquet footers."""
        return dict(self.facts.read().groupBy("source_year").count().collect())

    def ids_per_year(self, facts_per_task: int = 500_000) -> DataFrame:
        """Count the `facts` and distinct `flight_ids` per source_year.

        Ids are almost all unique, so partial aggregation would hold every id of a file split in
        memory. The facts are repartitioned first, with the partition count based on the row count.
        """
        num_partitions = sum(self.facts_per_year().values()) // facts_per_task + 1
        repartitioned_df = self.facts.read().repartition(
            num_partitions, "source_year", "flight_id"
        )
        return repartitioned_df.groupBy("source_year").agg(
            F.count("*").alias("facts"),
            F.count_distinct("flight_id").alias("flight_ids"),
        )

    def log_load(
        self,
        id_ranges: Iterable[IdRange],
        append_start_ids: Mapping[int, int],
        finished: bool,
    ) -> None:
        """Record the start or completion of a load for each year in `id_ranges`."""
        entries = (
            (year, last_id, finished, append_start_ids.get(year))
            for year, _, last_id in id_ranges
        )
        self.load_log.append_values(entries)

    def progress(self) -> LoadProgress:
        """Read progress from the load log. Scans the facts for the max id only if it is empty."""
        entries = self.load_log.read().collect()
        if not entries:
            max_id = (
                self.facts.read()
                .agg(F.greatest(F.max("flight_id"), F.lit(0)))
                .first()[0]
            )
            return LoadProgress(set(), set(), {}, max_id)
        # Every attempt reserves new ids, so sorting by id orders the entries chronologically.
        entries.sort(key=lambda entry: (entry.last_flight_id, entry.finished))
        latest = {entry.source_year: entry for entry in entries}
        unfinished = {
            year: entry for year, entry in latest.items() if not entry.finished
        }
        return LoadProgress(
            finished_years=latest.keys() - unfinished.keys(),
            settled_years={entry.source_year for entry in entries if entry.finished},
            open_appends={
                year: entry.appends_from
                for year, entry in unfinished.items()
                if entry.appends_from
            },
            last_flight_id=entries[-1].last_flight_id,
        )
