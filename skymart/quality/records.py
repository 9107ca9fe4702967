"""Record-level checks: column profiles, duplicates, late-arriving records and date gaps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skymart.functions.dates import flight_date, real_date
from skymart.operators.materialize import broadcast_if_small, cached, materialize
from skymart.operators.ordering import with_preceding_max
from skymart.operators.overlap import find_duplicate_hashes, split_by_hashes
from skymart.schemas import CANONICAL, CANONICAL_COLUMNS, TEXT
from skymart.staging.deliveries import source_years


def find_duplicate_records(flights: DataFrame) -> DataFrame:
    """Return one row per canonical record that is duplicated within or across years.

    Most records are unique, so grouping them all would make each task hold its entire input.
    Instead, hashes are counted first, and only records whose hash may be duplicated are compared
    in full.
    """
    with cached(find_duplicate_hashes(flights, CANONICAL_COLUMNS)) as hashes:
        candidates = materialize(split_by_hashes(flights, hashes, CANONICAL_COLUMNS)[0])
    return (
        candidates.groupBy(*CANONICAL_COLUMNS)
        .agg(
            F.min("record_id").alias("first_record_id"),
            F.max("record_id").alias("last_record_id"),
            F.count("*").alias("copies"),
            _count_distinct_years(source_years(candidates)).alias("source_years"),
        )
        .filter(F.col("copies") > 1)
        .select(
            "first_record_id",
            "last_record_id",
            "copies",
            "source_years",
            *CANONICAL_COLUMNS
        )
    )


def _count_distinct_years(years: list[int]) -> Column:
    """Count a group's distinct years using bitmasks of 64 years each.

    `count_distinct` would shuffle every record a second time, and `collect_set` would sort them.
    """
    count = F.lit(0).cast("long")
    for start in range(0, len(years), 64):
        bit_index = (
            F.array_position(F.lit(years[start : start + 64]), F.col("source_year")) - 1
        )
        bitmask = F.when(
            bit_index >= 0,
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_index),
        )
        count += F.bit_count(F.bit_or(bitmask.otherwise(0)))
    return count


def profile_columns(flights: DataFrame) -> DataFrame:
    """Compute the null count, exact distinct count, min and max per canonical column and year.

    For string columns, min and max are lengths. All statistics are derived from value counts
    computed in a single pass.
    """
    stack_args = []
    for index, field in enumerate(CANONICAL):
        null_int = F.lit(None).cast("int")
        null_string = F.lit(None).cast("string")
        value_pair = (
            (null_int, field.name)
            if field.dataType == TEXT
            else (field.name, null_string)
        )
        stack_args += [F.lit(index), *value_pair]
    stacked = F.stack(F.lit(len(CANONICAL)), *stack_args).alias(
        "place", "number", "text"
    )
    value_counts = (
        flights.select("source_year", stacked)
        .groupBy("source_year", "place", "number", "text")
        .count()
    )
    value_or_length = F.coalesce("number", F.length("text"))
    column_name = F.get(F.lit(list(CANONICAL_COLUMNS)), "place").alias("column_name")
    return value_counts.groupBy("source_year", column_name).agg(
        F.sum("count").alias("row_count"),
        F.sum(F.when(value_or_length.isNull(), F.col("count")).otherwise(0)).alias(
            "null_count"
        ),
        F.count(value_or_length).alias("distinct_count"),
        F.min(value_or_length).alias("min_value"),
        F.max(value_or_length).alias("max_value"),
    )


def find_late_records(flights: DataFrame, more_than_days: int = 7) -> DataFrame:
    """Return records dated over `more_than_days` days before their delivery's running max date.

    Dates after the source year are ignored; otherwise one typo would make all later records late.
    """
    dated_records = flights.filter(F.col("year") <= F.col("source_year")).select(
        "record_id", "source_year", flight_date().alias("flight_date")
    )
    candidates = materialize(
        _filter_late_record_candidates(dated_records, more_than_days)
    )
    return (
        with_preceding_max(
            candidates,
            "newest_date",
            "flight_date",
            within="source_year",
            by="record_id",
        )
        .withColumn("days_late", F.datediff("newest_date", "flight_date"))
        .filter(F.col("days_late") > more_than_days)
    )


def _filter_late_record_candidates(
    dated_records: DataFrame, more_than_days: int
) -> DataFrame:
    """Keep the records that are late or may advance the running max date; only they need sorting.

    A date's deadline is the lowest record_id among dates over `more_than_days` days after it.
    Records are filtered against a deadline lookup with one row per delivery and date.
    """
    day_keys = ["source_year", "flight_date"]
    record_id = F.col("record_id")
    date_desc_window = Window.partitionBy("source_year").orderBy(
        F.unix_date("flight_date").desc()
    )
    deadline_window = date_desc_window.rangeBetween(
        Window.unboundedPreceding, -more_than_days - 1
    )
    deadlines = (
        dated_records.groupBy(*day_keys)
        .agg(F.min(record_id).alias("first_id"))
        .withColumn("deadline", F.min("first_id").over(deadline_window))
    )
    return (
        dated_records.join(broadcast_if_small(deadlines), day_keys)
        .filter((record_id == F.col("first_id")) | (record_id > F.col("deadline")))
        .select(*dated_records.columns)
    )


def find_date_gaps(flights: DataFrame) -> DataFrame:
    """Return the date ranges in each delivery's source year that have no records.

    A file that was truncated or loaded with a row limit shows up as a gap at the end of the year.
    """
    source_year = F.col("source_year")
    dates = flights.select(source_year, "year", "month", "day").distinct()
    year_start = real_date(source_year, F.lit(1), F.lit(1))
    # Add sentinel days just outside the year so that leading and trailing gaps are detected too.
    day_numbers = F.array(
        F.lit(0),
        F.when(F.col("year") == source_year, F.dayofyear(flight_date())),
        F.dayofyear(real_date(source_year, F.lit(12), F.lit(31))) + 1,
    )
    next_day_number = F.lead("mark").over(
        Window.partitionBy(source_year).orderBy("mark")
    )
    return (
        dates.select(source_year, F.explode(day_numbers).alias("mark"))
        .distinct()
        .withColumn("days", next_day_number - F.col("mark") - 1)
        .filter(F.col("days") > 0)
        .select(
            source_year,
            F.date_add(year_start, "mark").alias("first_date"),
            F.date_add(year_start, F.col("mark") + F.col("days") - 1).alias(
                "last_date"
            ),
            "days",
        )
    )
