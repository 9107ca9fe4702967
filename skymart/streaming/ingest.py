"""Streaming jobs that clean, deduplicate, stage and load flights.

Each job manages its own output table: `start` writes a stream to it and `read` returns it.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skymart.cleaning.feeds import conform_2015
from skymart.functions.dates import DAY_PARTITION_COLUMNS, day_partition_values
from skymart.functions.draws import DEFAULT_SEED
from skymart.operators.materialize import cached
from skymart.operators.overlap import (
    find_duplicate_hashes,
    split_by_hashes,
    split_by_overlap,
)
from skymart.schemas import (
    CANONICAL,
    CANONICAL_COLUMNS,
    CLEANED_FLIGHT,
    DELIVERED_FLIGHT,
    FACT_FLIGHT,
    INT,
    LONG,
    extend_schema,
)
from skymart.sources.tables import ParquetTable, unsorted_writes
from skymart.staging.deliveries import Deliveries
from skymart.staging.rules import normalize_for_staging
from skymart.streaming.sinks import StreamRun
from skymart.warehouse.dimensions import merge_dates
from skymart.warehouse.facts import build_key_lookup, to_facts
from skymart.warehouse.store import Warehouse


class CleanedFeed2015:
    """Conform the 2015 feed to the canonical schema, with the same random values as the batch job."""

    def __init__(
        self, spark: SparkSession, path: str, seed: int = DEFAULT_SEED
    ) -> None:
        self.table = ParquetTable(spark, path, CLEANED_FLIGHT)
        self.seed = seed

    def start(self, feed: DataFrame, runner: StreamRun) -> StreamingQuery:
        return runner.append(conform_2015(feed, self.seed), self.table)

    def read(self) -> DataFrame:
        return self.table.read()


class DistinctFlights:
    """Deduplicate canonical records, regardless of how often or how late duplicates arrive.

    A state store would have to retain a second copy of every record indefinitely, and would shuffle
    all duplicates of a record to a single task. Each batch is checked against the output table
    instead: row hashes are counted across the batch and the existing records in its day partitions.
    A batch record with a unique hash is new. Only records with duplicate hashes are grouped by all
    columns, where partial aggregation collapses duplicates before the shuffle. Retries are
    idempotent, because all records of a replayed batch already exist in the output.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = extend_schema(CANONICAL, **dict.fromkeys(DAY_PARTITION_COLUMNS, INT))
        self.table = ParquetTable(spark, path, schema, DAY_PARTITION_COLUMNS)

    def start(self, flights: DataFrame, runner: StreamRun) -> StreamingQuery:
        self.table.create()
        return runner.each_batch(
            flights, lambda batch_df, _batch_id: self.add(batch_df)
        )

    def add(self, flights: DataFrame) -> None:
        """Append the batch's records that are not in the table. Scans the batch several times."""
        incoming_df = flights.select(*CANONICAL_COLUMNS).withColumns(
            day_partition_values()
        )
        existing_df = self.table.partitions_touched_by(incoming_df)
        combined_df = incoming_df.withColumn("is_stored", F.lit(False)).unionByName(
            existing_df.withColumn("is_stored", F.lit(True))
        )
        with cached(find_duplicate_hashes(combined_df, CANONICAL_COLUMNS)) as hashes:
            candidates_df, unique_df = split_by_hashes(
                combined_df, hashes, CANONICAL_COLUMNS
            )
            self.table.append(
                candidates_df.groupBy(*incoming_df.columns)
                .agg(F.bool_or("is_stored").alias("is_stored"))
                .unionByName(unique_df)
                .filter(~F.col("is_stored"))
                .hint("rebalance", *DAY_PARTITION_COLUMNS)
            )

    def read(self) -> DataFrame:
        return self.table.read().drop(*DAY_PARTITION_COLUMNS)


class StagedFlights:
    """Stage incoming flights whose codes exist in the static lookups, partitioned by source_year."""

    def __init__(self, path: str, airlines: DataFrame, airports: DataFrame) -> None:
        self.table = ParquetTable(
            airlines.sparkSession, path, DELIVERED_FLIGHT, ("source_year",)
        )
        self.airlines = airlines
        self.airports = airports

    def start(self, flights: DataFrame, runner: StreamRun) -> StreamingQuery:
        valid_df = Deliveries(flights, self.airlines, self.airports).listed_flights()
        return runner.append(normalize_for_staging(valid_df), self.table)

    def read(self) -> DataFrame:
        return self.table.read()


class StreamedFacts:
    """Load the fact table from a single stream. The airline and airport dimensions are static.

    Facts are partitioned by source_year and batch_id, so a retried batch overwrites its own output.
    Reports can read this partition layout as usual, but batch loads reject it.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.table = replace(
            warehouse.facts,
            schema=extend_schema(FACT_FLIGHT, batch_id=LONG),
            partition_by=("source_year", "batch_id"),
        )

    def start(self, flights: DataFrame, runner: StreamRun) -> StreamingQuery:
        self.table.require_layout()
        return runner.each_batch(flights, self.load_batch)

    def load_batch(self, flights: DataFrame, batch_id: int) -> None:
        """Insert the batch's new dates, then write its facts using record_id as flight_id."""
        warehouse = self.warehouse
        merge_dates(warehouse.dates, flights)
        airlines = warehouse.airlines.read()
        airports = warehouse.airports.read()
        facts = to_facts(
            flights, build_key_lookup(airlines), build_key_lookup(airports)
        )
        with unsorted_writes(facts.sparkSession):
            self.table.replace_partitions(
                facts.withColumns(
                    {"flight_id": F.col("record_id"), "batch_id": F.lit(batch_id)}
                )
            )

    def read(self) -> DataFrame:
        return self.table.read().drop("batch_id")
