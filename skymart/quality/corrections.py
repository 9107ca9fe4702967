"""Upsert flight corrections into a table that holds the latest version of each flight."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.functions.dates import DAY_PARTITION_COLUMNS, day_partition_values
from skymart.operators.materialize import (
    delete_materialized,
    materialize,
    materialize_with_count,
)
from skymart.operators.overlap import key_hash, split_by_hashes, split_by_overlap
from skymart.schemas import DELIVERED_FLIGHT, INT, extend_schema
from skymart.sources.tables import ParquetTable

FLIGHT_NATURAL_KEY = (
    "tail_number",
    "departure_time",
    "year",
    "month",
    "day",
    "airline",
    "origin_airport",
    "destination_airport",
)


class LatestFlights:
    """A table with one row per `FLIGHT_NATURAL_KEY`: the highest record_id merged so far.

    All versions of a flight have the same day, so the table is partitioned by day. A merge reads
    only the partitions its batch touches, and shuffles key hashes and ids to find the flights that
    need a full comparison. New flights are appended, and a partition is rewritten only if one of
    its stored flights is superseded.

    Replacing a partition deletes the old one first, so rewritten partitions are saved to a hidden
    directory beforehand. `create` and `merge` use that copy to finish an interrupted replacement.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = extend_schema(
            DELIVERED_FLIGHT, **dict.fromkeys(DAY_PARTITION_COLUMNS, INT)
        )
        self.table = ParquetTable(spark, path, schema, DAY_PARTITION_COLUMNS)
        # All rows go into a single partition, so writes to this table are atomic.
        prepared_schema = extend_schema(schema, slot=INT)
        self.prepared = ParquetTable(
            spark, f"{path}/_prepared", prepared_schema, ("slot",)
        )

    def create(self) -> "LatestFlights":
        """Create an empty table if none exists."""
        self.table.create()
        self.prepared.create()
        self._publish()
        return self

    def merge(self, batch: DataFrame) -> None:
        """Upsert a batch. The operation is idempotent and independent of batch order.

        The batch is read several times, so materialize it first if it is expensive to compute or
        nondeterministic.
        """
        self._publish()
        incoming = (
            batch.select(*DELIVERED_FLIGHT.names)
            .to(DELIVERED_FLIGHT)
            .filter(F.col("record_id").isNotNull())
            .withColumns(
                {**day_partition_values(), "stored_id": F.lit(None).cast("long")}
            )
        )
        existing = self.table.partitions_touched_by(incoming)
        versions = incoming.unionByName(
            existing.withColumn("stored_id", F.col("record_id"))
        )
        hashes = materialize(_classify_key_hashes(versions))
        new_count, known_count = hashes.agg(
            F.count_if("is_new"), F.count_if("is_known")
        ).first()
        # Only a Bloom filter's negatives are certain, so use it to exclude the larger group.
        candidate_hashes = hashes.filter(
            ~F.col("is_new" if new_count > known_count else "is_known")
        )
        candidates, _ = split_by_hashes(versions, candidate_hashes, FLIGHT_NATURAL_KEY)
        upserts, upsert_count = materialize_with_count(
            _find_new_latest_versions(candidates)
        )
        if new_count > known_count:
            _, inserts = split_by_hashes(incoming, candidate_hashes, FLIGHT_NATURAL_KEY)
            self._store(upserts.unionByName(inserts))
        elif upsert_count:
            self._store(upserts)
        delete_materialized(hashes, upserts)

    def _store(self, upserts: DataFrame) -> None:
        superseded_id = F.col("stored_id")
        superseded = upserts.filter(superseded_id.isNotNull()).select(
            superseded_id.alias("record_id"), *DAY_PARTITION_COLUMNS
        )
        if not superseded.isEmpty():
            # At most one row per calendar day, so this is small enough to broadcast.
            affected_days = F.broadcast(
                superseded.select(*DAY_PARTITION_COLUMNS).distinct()
            )
            existing = self.table.partitions_touched_by(superseded)
            candidates, retained = split_by_overlap(existing, superseded, ["record_id"])
            retained = retained.unionByName(
                candidates.join(superseded, "record_id", "left_anti")
            )
            new_rows = upserts.drop("stored_id").join(
                affected_days, list(DAY_PARTITION_COLUMNS), "left_semi"
            )
            self.prepared.replace_partitions(
                retained.unionByName(new_rows).withColumn("slot", F.lit(0))
            )
            self._publish()
            upserts = upserts.join(
                affected_days, list(DAY_PARTITION_COLUMNS), "left_anti"
            )
        self.table.append(upserts.hint("rebalance", *DAY_PARTITION_COLUMNS))

    def _publish(self) -> None:
        pending = self.prepared.read()
        if not pending.isEmpty():
            self.table.replace_partitions(
                pending.hint("rebalance", *DAY_PARTITION_COLUMNS)
            )
            self.prepared.overwrite(self.prepared.no_rows())

    def read(self) -> DataFrame:
        """Return the stored flights."""
        return self.table.read().drop(*DAY_PARTITION_COLUMNS)


def _classify_key_hashes(versions: DataFrame) -> DataFrame:
    """Classify each natural key hash in the batch by the record ids of its rows.

    A hash `is_new` if it has only one row, and `is_known` if all its rows are the same stored
    record. Flights whose hashes collide have different ids, so their hash is neither.
    """
    row_count = F.count("*")
    stored_count = F.count("stored_id")
    return (
        versions.groupBy(key_hash(FLIGHT_NATURAL_KEY))
        .agg(
            (row_count > stored_count).alias("in_batch"),
            (row_count == 1).alias("is_new"),
            ((stored_count > 0) & (F.min("record_id") == F.max("record_id"))).alias(
                "is_known"
            ),
        )
        .filter("in_batch")
        .drop("in_batch")
    )


def _find_new_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the batch rows that become the latest version, with the `stored_id` each replaces."""
    value_columns = [
        name
        for name in versions.columns
        if name not in (*FLIGHT_NATURAL_KEY, "stored_id")
    ]
    return (
        versions.groupBy(*FLIGHT_NATURAL_KEY)
        .agg(
            F.max(F.struct(*value_columns)).alias("latest"),
            F.max("stored_id").alias("stored_id"),
        )
        .select(*FLIGHT_NATURAL_KEY, "latest.*", "stored_id")
        .filter(~F.col("record_id").eqNullSafe(F.col("stored_id")))
    )
