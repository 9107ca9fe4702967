"""Insert-only dimensions (SCD Type 0): members keep the values they were first loaded with.

The number of new members in a merge is bounded by the number of calendar days or lookup codes.
They are written as a single file so that the insert is atomic, and empty writes are skipped.
This uses `repartition(1)` because `coalesce(1)` would move the upstream deduplication into the
same task, which would then run one sort for each of the session's shuffle partitions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skymart.functions.dates import date_key
from skymart.operators.materialize import cached
from skymart.operators.versions import first_per_key
from skymart.sources.tables import ParquetTable


def merge_dates(dimension: ParquetTable, flights: DataFrame) -> None:
    """Insert flight dates that are missing from the dimension, including invalid calendar dates.

    If two dates map to the same key, the first by source_year and record_id is kept.
    """
    dates_df = (
        flights.groupBy("source_year", "year", "month", "day")
        .agg(F.min("record_id").alias("record_id"))
        .dropna(subset=["year", "month", "day"])
        .withColumn("date_key", date_key())
    )
    unmatched_df = dates_df.join(dimension.read(), "date_key", "left_anti")
    deduped_df = first_per_key(unmatched_df, ["date_key"], ["source_year", "record_id"])
    with cached(deduped_df.repartition(1)) as new_members:
        if new_members.count():
            dimension.append(new_members)


def merge_members(dimension: ParquetTable, lookup: DataFrame) -> None:
    """Insert new codes from a lookup table into the airline or airport dimension.

    Each code takes its attributes from its first row by year and file order. Surrogate keys (the
    dimension's first column) are assigned in that order, without gaps, after the current maximum.
    """
    key_column = dimension.schema.names[0]
    year = F.col("source_year")
    existing_df = dimension.read()
    unmatched_df = lookup.dropna(subset="iata_code").join(
        existing_df, "iata_code", "left_anti"
    )
    deduped_df = first_per_key(unmatched_df, ["iata_code"], ["source_year", "row_id"])
    with cached(deduped_df.repartition(1)) as new_members:
        year_counts = new_members.groupBy(year).count().collect()
        if not year_counts:
            return
        surrogate_key = (
            F.zeroifnull(existing_df.select(F.max(key_column)).scalar())
            + sum(
                F.when(year > other_year, count).otherwise(0)
                for other_year, count in year_counts
            )
            + F.row_number().over(Window.partitionBy(year).orderBy("row_id"))
        )
        dimension.append(
            new_members.withColumns({key_column: surrogate_key, "added_year": year})
        )
