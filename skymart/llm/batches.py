"""Helpers for applying Python functions to documents in size-limited Arrow batches."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Intermediate arrays are many times larger than the input text, so process each batch in slices.
MAX_SLICE_BYTES = 2**17

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size limit from 64 MB to 4 MB, unless the session already sets it.

    Spark's default suits small rows, which never reach the limit. Batches of documents do, and
    each task holds several off-heap copies of a batch. The setting does not affect results.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, 2**22)


def _split_batch(batch: pa.Array | pa.RecordBatch) -> Iterator:
    if len(batch) > 1 and batch.nbytes > MAX_SLICE_BYTES:
        yield from _split_batch(batch[: len(batch) // 2])
        yield from _split_batch(batch[len(batch) // 2 :])
    else:
        yield batch


def iter_slices(batches: Iterator[pa.Array | pa.RecordBatch]) -> Iterator:
    """Yield a task's rows in order, in slices of at most `MAX_SLICE_BYTES` or a single larger row."""
    # Python workers are reused, and Arrow's pool would otherwise retain memory freed by earlier tasks.
    pa.default_memory_pool().release_unused()
    for batch in batches:
        yield from _split_batch(batch)


def map_slices(
    values: Column, func: Callable[[Sequence], Sequence], result_type: str
) -> Column:
    """Apply `func` to slices of a column in an Arrow UDF. It must return one result per value."""
    configure_arrow_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch_slice in iter_slices(batches):
            yield pa.array(func(batch_slice.to_numpy(zero_copy_only=False)), arrow_type)

    return F.arrow_udf(process_batches, spark_type)(values)


def map_values(values: Column, func: Callable, result_type: str) -> Column:
    """Apply `func` to each value of a column in an Arrow UDF."""
    return map_slices(
        values, lambda batch_slice: [func(value) for value in batch_slice], result_type
    )
