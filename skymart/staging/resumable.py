"""A staging load that commits in chunks, so that a restart reprocesses at most one chunk."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.operators.ordering import compute_id_ranges
from skymart.schemas import DELIVERED_FLIGHT, INT, LONG, TEXT, extend_schema, layout
from skymart.session import run_concurrently
from skymart.sources.tables import ParquetTable, table_path
from skymart.staging.area import StagingArea, StagingError
from skymart.staging.deliveries import Deliveries
from skymart.staging.rules import normalize_for_staging

_CHUNK_SCHEMA = layout(piece=INT, first_id=LONG, last_id=LONG, input=TEXT)


class ResumableLoad:
    """A checkpointed load that stores lookups, matched flights, plan and progress in one directory.

    The input is split into record_id ranges of roughly equal size: `pieces` chunks, or more if they
    would exceed `rows_per_piece`. IDs increase in file order, so Parquet statistics let each chunk
    skip most of the input. The ranges are persisted before the first write, and a chunk is marked
    as committed only after its partitions are written. A written but uncommitted chunk is
    overwritten by the next run, never duplicated. Lookups are written after the last flights, so
    the warehouse cannot pick up a partial load.

    The plan stores a fingerprint of its input. If that changes, a run fails rather than skip rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        staging_dir: str,
        pieces: int = 3,
        rows_per_piece: int = 10**10,
    ) -> None:
        self.spark = spark
        self.pieces = pieces
        self.rows_per_piece = rows_per_piece
        self.area = StagingArea(spark, staging_dir)
        staged_schema = extend_schema(DELIVERED_FLIGHT, piece=INT)
        self.flights = ParquetTable(
            spark,
            table_path(staging_dir, "flights"),
            staged_schema,
            ("piece", "source_year"),
        )
        self.planned = ParquetTable(
            spark, table_path(staging_dir, "planned_pieces"), _CHUNK_SCHEMA
        )
        self.committed = ParquetTable(
            spark, table_path(staging_dir, "committed_pieces"), _CHUNK_SCHEMA
        )

    def run(self, deliveries: Deliveries, max_commits: int | None = None) -> int:
        """Commit the pending chunks, up to `max_commits`, and return the number committed."""
        (flight_count, fingerprint), _, planned, committed = run_concurrently(
            self.spark,
            lambda: _count_and_fingerprint(deliveries),
            lambda: self.flights.create().require_layout(),
            lambda: self.planned.create().read().collect(),
            lambda: self.committed.create().read().collect(),
        )
        if planned and planned[0].input != fingerprint:
            raise StagingError(
                f"This load was planned for {planned[0].input}, but its input now has {fingerprint}. "
                "Stage the changed input into a new folder."
            )
        plan = planned or self._plan(deliveries.flights, flight_count, fingerprint)
        pending_chunks = sorted(set(plan) - set(committed))[:max_commits]
        for chunk_id, first_id, last_id, _ in pending_chunks:
            chunk_df = deliveries.listed_flights().filter(
                F.col("record_id").between(first_id, last_id)
            )
            self.flights.replace_partitions(
                normalize_for_staging(chunk_df).withColumn("piece", F.lit(chunk_id))
            )
            if chunk_id == len(plan) - 1:
                self._store_lookups(deliveries)
            self.committed.append_values([(chunk_id, first_id, last_id, fingerprint)])
        return len(pending_chunks)

    def _plan(
        self, flights: DataFrame, flight_count: int, fingerprint: str
    ) -> list[tuple]:
        num_chunks = max(self.pieces, math.ceil(flight_count / self.rows_per_piece))
        id_ranges = compute_id_ranges(flights, "record_id", num_chunks)
        plan = [
            (chunk_id, *id_range, fingerprint)
            for chunk_id, id_range in enumerate(id_ranges)
        ]
        self.planned.append_values(plan)
        return plan

    def _store_lookups(self, deliveries: Deliveries) -> None:
        run_concurrently(
            self.spark,
            lambda: self.area.airlines.replace_partitions(deliveries.airlines),
            lambda: self.area.airports.replace_partitions(deliveries.airports),
        )


def _count_and_fingerprint(deliveries: Deliveries) -> tuple[int, str]:
    """Return the flight count and a fingerprint of the record IDs and lookup codes."""
    id_stats = deliveries.flights.agg(
        F.count("*"),
        F.min("record_id"),
        F.max("record_id"),
        F.bit_xor(F.xxhash64("record_id")),
    )
    code_stats = deliveries.airlines.unionByName(
        deliveries.airports, allowMissingColumns=True
    ).agg(F.count("*"), F.sum(F.hash("source_year", "iata_code")))
    (flight_count, min_id, max_id, id_hash), (code_count, code_hash) = (
        id_stats.first(),
        code_stats.first(),
    )
    checksum = ((id_hash or 0) ^ (code_hash or 0)) % 2**64
    return (
        flight_count,
        f"{flight_count} flights ({min_id} to {max_id}) and {code_count} codes ({checksum:x})",
    )
