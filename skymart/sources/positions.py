"""Row positions and input split metadata for file scans."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.operators.materialize import broadcast_if_small, materialize
from skymart.operators.ordering import preceding_rows_window

SPLIT_COLUMNS = ["_file", "_split_start"]


def with_file_position(
    scan_df: DataFrame, column_name: str, *, per_file: bool = False
) -> DataFrame:
    """Add a zero-based row number to a file scan, ordered by file name and position in the file.

    Each split is read in order, so its rows only need an offset: the row count of the preceding
    splits. The data is not shuffled, and the only window runs over one row per split.
    Parquet exposes a row index, so each file is treated as one split. Text input is materialized
    first, so that it is parsed once and its split boundaries stay fixed.
    """
    metadata = F.col("_metadata")
    if "row_index" in scan_df.select(metadata).schema[0].dataType.names:
        position_columns = {
            "_split_start": F.lit(0),
            "_sequence": metadata["row_index"],
        }
        tagged_df = scan_df.withColumns(
            {"_file": metadata["file_path"], **position_columns}
        )
    else:
        tagged_df = materialize(with_split_metadata(scan_df))
    preceding_window = preceding_rows_window(
        *SPLIT_COLUMNS, within=("_file",) if per_file else ()
    )
    offset = F.zeroifnull(F.sum("_rows").over(preceding_window)) - F.col("_first")
    split_offsets = (
        tagged_df.groupBy(*SPLIT_COLUMNS)
        .agg(F.count("*").alias("_rows"), F.min("_sequence").alias("_first"))
        .select(*SPLIT_COLUMNS, offset.alias("_shift"))
    )
    return (
        tagged_df.join(broadcast_if_small(split_offsets), SPLIT_COLUMNS)
        .withColumn(column_name, F.col("_sequence") + F.col("_shift"))
        .drop(*SPLIT_COLUMNS, "_sequence", "_shift")
    )


def with_split_metadata(scan_df: DataFrame) -> DataFrame:
    """Add each row's _file and _split_start, and a _sequence that is consecutive within a split.

    Two jobs may split the same files differently, so materialize or cache the result before reuse.
    """
    metadata = F.col("_metadata")
    sequence = F.monotonically_increasing_id()
    position_columns = {
        "_split_start": metadata["file_block_start"],
        "_sequence": sequence,
    }
    return scan_df.withColumns({"_file": metadata["file_path"], **position_columns})
