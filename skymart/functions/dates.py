"""Calendar dates and date keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

DAY_PARTITION_COLUMNS = ("flight_month", "flight_day")


def real_date(year: Column, month: Column, day: Column) -> Column:
    """Build a date from its parts, or null if it is invalid or outside the years 1 to 9999."""
    month_start = F.make_date(
        F.when(year.between(1, 9999), year),
        F.when(month.between(1, 12), month),
        F.lit(1),
    )
    is_valid_day = (day >= 1) & (
        (day <= 28) | (day <= F.dayofmonth(F.last_day(month_start)))
    )
    return F.date_add(month_start, F.when(is_valid_day, day) - 1)


def flight_date() -> Column:
    """Build a date from the year, month and day columns, or null if it is invalid."""
    return real_date(F.col("year"), F.col("month"), F.col("day"))


def parse_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd date, allowing a one-digit month or day. Return null for anything else."""
    parts = F.split(F.when(text.rlike(_DATE_PATTERN), text), "-").cast("array<int>")
    return real_date(parts[0], parts[1], parts[2])


def date_key() -> Column:
    """Build a yyyymmdd key from the year, month and day columns, without validating the date."""
    return (
        F.col("year").cast("long") * 10_000
        + F.col("month").cast("long") * 100
        + F.col("day")
    )


def month_key() -> Column:
    """Build a yyyymm key that is safe to partition by, using 0 for an invalid year or month."""
    year, month = F.col("year"), F.col("month")
    return F.when(
        year.between(1, 9999) & month.between(1, 12), year * 100 + month
    ).otherwise(0)


def day_partition_values() -> dict[str, Column]:
    """Map `DAY_PARTITION_COLUMNS` to `month_key` and the day, using 0 for a day not in 1 to 31."""
    day = F.when(F.col("day").between(1, 31), F.col("day")).otherwise(0)
    return dict(zip(DAY_PARTITION_COLUMNS, (month_key(), day), strict=True))
