"""Streaming sinks with exactly-once semantics across restarts."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skymart.operators.materialize import cached
from skymart.schemas import INT, LONG, extend_schema
from skymart.session import run_concurrently
from skymart.sources.tables import ParquetTable

BatchWriter = Callable[[DataFrame, int], None]

DEFAULT_STATE_PARTITIONS = 8


@dataclass(frozen=True)
class StreamRun:
    """Start streaming queries with a given checkpoint location and trigger.

    With an `interval` such as '1 minute', the query runs until stopped. Without one, it processes
    the available data and exits, which suits a scheduler. `state_partitions` cannot be changed
    after an aggregation first starts, so size it for the expected number of grouping keys (routes,
    airport-date pairs or aircraft).
    """

    checkpoint: str
    interval: str | None = None
    state_partitions: int = DEFAULT_STATE_PARTITIONS

    def append(self, rows: DataFrame, table: ParquetTable) -> StreamingQuery:
        """Append a stream to a table. The commit log hides files from uncommitted batches."""
        writer = rows.select(*table.schema.names).writeStream.format("parquet")
        return self._start(
            writer.option("path", table.path).partitionBy(*table.partition_by)
        )

    def each_batch(
        self, rows: DataFrame, write_batch: BatchWriter, mode: str = "append"
    ) -> StreamingQuery:
        """Call `write_batch` with each micro-batch and its id. A restart may replay a batch."""
        return self._start(rows.writeStream.outputMode(mode).foreachBatch(write_batch))

    def aggregate(
        self, agg_df: DataFrame, write_batch: BatchWriter, mode: str
    ) -> StreamingQuery:
        """Like `each_batch`, but for a streaming aggregation.

        By default the state store would use the shuffle partition count sized for the full flight
        data, and every state partition is checkpointed in every batch. The query therefore runs in
        a separate session that copies the caller's configuration and overrides only that count.
        """
        spark = agg_df.sparkSession
        stream_session = spark.newSession()
        for name, value in (
            spark.conf.getAll.items() - stream_session.conf.getAll.items()
        ):
            stream_session.conf.set(name, value)
        stream_session.conf.set("spark.sql.shuffle.partitions", self.state_partitions)
        view = f"totals_{uuid.uuid4().hex}"
        agg_df.createGlobalTempView(view)
        try:
            database = spark.conf.get("spark.sql.globalTempDatabase")
            return self.each_batch(
                stream_session.readStream.table(f"{database}.{view}"), write_batch, mode
            )
        finally:
            spark.catalog.dropGlobalTempView(view)

    def upsert(
        self, agg_df: DataFrame, table: ParquetTable, keys: Sequence[str]
    ) -> StreamingQuery:
        """Upsert a streaming aggregation into a table, rewriting only the affected partitions.

        Overwriting a partition deletes the old data first. Each batch's merged partitions are
        therefore staged in the checkpoint directory, and a retried batch publishes the staged copy.
        """
        schema = extend_schema(table.schema, batch_id=LONG, slot=INT)
        # All rows go to a single partition, so writes to the staging table are atomic.
        staging = ParquetTable(
            table.spark, f"{self.checkpoint}/prepared", schema, ("slot",)
        )
        run_concurrently(table.spark, table.create, staging.create)

        def stage_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Spark 4.1 fails to cache a batch that comes directly from a sort-based aggregation.
            with cached(batch_df.repartition(*keys)) as updates_df:
                unchanged_df = table.partitions_touched_by(updates_df).join(
                    updates_df, list(keys), "left_anti"
                )
                metadata = {"batch_id": F.lit(batch_id).cast("long"), "slot": F.lit(0)}
                staging.replace_partitions(
                    unchanged_df.unionByName(updates_df).withColumns(metadata)
                )

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if staging.read().filter(F.col("batch_id") == batch_id).isEmpty():
                stage_batch(batch_df, batch_id)
            else:
                # Force evaluation: the state store only advances if the batch is computed.
                batch_df.count()
            table.replace_partitions(
                staging.read().hint("rebalance", *table.partition_by)
            )

        return self.aggregate(agg_df, write_batch, "update")

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )
