"""A keyed, merge-on-read table whose upsert cost scales with batch size rather than table size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skymart.operators.versions import last_per_key
from skymart.schemas import INT, LONG, extend_schema
from skymart.sources.tables import ParquetTable


class ChangeLog:
    """A snapshot plus the changes from recent batches, deduplicated to the latest row on read.

    Every `compact_every` batches, compaction overwrites the older of two snapshots, and subsequent
    batches reuse the partitions of the previous cycle. A write therefore only overwrites rows that
    are already in a completed snapshot or that came from its own earlier attempt, so an interrupted
    write loses no data. `compact_every` must not change between runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        compact_every: int = 64,
    ) -> None:
        self.table = ParquetTable(
            spark, path, extend_schema(schema, batch_id=LONG, slot=INT), ("slot",)
        )
        self.keys = keys
        self.compact_every = compact_every

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch with one row per key. Batch IDs start at 0; the latest may be replayed."""
        cycle, slot = divmod(batch_id, self.compact_every)
        output_df = changes_df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        if not slot:
            slot = -1 - cycle % 2
            stored_df = self.table.read().filter(F.col("slot") != slot).drop("slot")
            output_df = last_per_key(
                stored_df.unionByName(output_df), self.keys, ["batch_id"]
            )
        self.table.replace_partitions(output_df.withColumn("slot", F.lit(slot)))

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return last_per_key(self.table.read(), self.keys, ["batch_id"]).drop(
            "batch_id", "slot"
        )
