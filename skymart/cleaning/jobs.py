"""Cleaning jobs that read a feed from a table or CSV and overwrite a directory of cleaned CSV.

Each job returns the rows it wrote. If a feed has no row_id column, ids are assigned in file order.

Staging can select rows by position, so by default the cleaned files preserve the feed's row order,
which requires a sort. If no row range is selected downstream, disable `keep_order` to avoid the
shuffle.
"""

from pyspark.sql import DataFrame, SparkSession

from skymart.cleaning import feeds
from skymart.functions.draws import DEFAULT_SEED
from skymart.schemas import CANONICAL_COLUMNS, CLEANED_FLIGHT
from skymart.sources.files import Source, read_input, read_records, write_csv


def clean_2015_feed(
    spark: SparkSession,
    feed: Source,
    output: str,
    seed: int = DEFAULT_SEED,
    keep_order: bool = True,
) -> DataFrame:
    """Write a 2015-format feed as canonical records."""
    raw_records = read_records(spark, feed, feeds.REQUIRED_SCHEMA_2015)
    return _write_canonical(feeds.conform_2015(raw_records, seed), output, keep_order)


def clean_2022_feed(
    spark: SparkSession, feed: Source, output: str, keep_order: bool = True
) -> DataFrame:
    """Write a 2022-format feed as canonical records, with numeric delays."""
    if keep_order:
        records = feeds.conform_2022(
            read_records(spark, feed, CLEANED_FLIGHT), keep=("row_id",)
        )
    else:
        records = feeds.conform_2022(read_input(spark, feed, keep_markers=True))
    return _write_canonical(records, output, keep_order)


def label_2022_feed(spark: SparkSession, feed: Source, output: str) -> DataFrame:
    """Write a 2022-format feed with all its columns, converting delays to text labels."""
    labelled = feeds.label_delays(read_input(spark, feed, keep_markers=True))
    write_csv(labelled, output)
    return labelled


def clean_2023_feed(
    spark: SparkSession,
    feed: Source,
    output: str,
    carriers: Source | None = None,
    seed: int = DEFAULT_SEED,
    keep_order: bool = True,
) -> DataFrame:
    """Write a 2023-format feed as canonical records. Some of the values are synthetic."""
    raw_records = read_records(spark, feed, feeds.REQUIRED_SCHEMA_2023)
    carriers_df = None if carriers is None else read_input(spark, carriers)
    return _write_canonical(
        feeds.conform_2023(raw_records, carriers_df, seed), output, keep_order
    )


def _write_canonical(records: DataFrame, path: str, keep_order: bool) -> DataFrame:
    output_df = records.orderBy("row_id") if keep_order else records
    write_csv(output_df.select(*CANONICAL_COLUMNS), path)
    return records
