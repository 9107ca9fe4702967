"""Backfill a streaming job from an existing table."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skymart.operators.ordering import compute_id_ranges
from skymart.session import new_scratch_path
from skymart.streaming.sinks import StreamRun


def replay(
    source_df: DataFrame,
    id_column: str,
    start_query: Callable[[DataFrame, StreamRun], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Replay `source_df` through a streaming job as batches of files, in id order.

    The job is started after each batch is written and runs until it has caught up, as it would
    under a scheduler. Each run after the first resumes from the previous run's checkpoint.
    """
    spark = source_df.sparkSession
    scratch_dir = new_scratch_path(spark, "replay")
    input_dir = f"{scratch_dir}/inbox"
    runner = StreamRun(f"{scratch_dir}/progress")
    for first_id, last_id in compute_id_ranges(source_df, id_column, num_batches):
        batch_df = source_df.filter(F.col(id_column).between(first_id, last_id))
        batch_df.write.mode("append").parquet(input_dir)
        start_query(
            spark.readStream.schema(source_df.schema).parquet(input_dir), runner
        ).awaitTermination()
