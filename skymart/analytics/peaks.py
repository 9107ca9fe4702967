"""Peak departure hour per airport."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skymart.functions.numbers import integer_divide
from skymart.functions.times import minute_of_day
from skymart.warehouse.star import Star

_MINUTES_PER_HOUR = 60
_MINUTES_PER_DAY = 24 * _MINUTES_PER_HOUR


def peak_departures(star: Star) -> DataFrame:
    """Find the sliding hour with the most departures per origin and month; ties go to the earliest.

    Departures are pre-aggregated per minute, so each origin-month window partition has at most
    44,699 rows. An hour can cross a month boundary, so the first 59 minutes of each month are also
    copied into the previous month's partition.
    """
    minute = minute_of_day(F.col("departure_time")).alias("minute")
    minute_counts = star.flown.groupBy("origin_airport_key", "date_key", minute).count()
    date = F.col("flight_date")
    epoch_minute = F.col("moment")
    month_start = F.trunc(date, "month")
    is_in_overlap = (date == month_start) & (F.col("minute") < _MINUTES_PER_HOUR - 1)
    overlap_months = F.when(
        is_in_overlap, F.array(month_start, F.add_months(month_start, -1))
    )
    month_window = Window.partitionBy("origin_code", "period").orderBy(epoch_minute)
    peaks = (
        star.on_real_dates(star.describe(minute_counts, "origin_code"))
        .withColumn(
            "moment",
            F.unix_date(date).cast("long") * _MINUTES_PER_DAY + F.col("minute"),
        )
        .withColumn("period", F.explode(overlap_months.otherwise(F.array(month_start))))
        .withColumn(
            "load",
            F.sum("count").over(month_window.rangeBetween(0, _MINUTES_PER_HOUR - 1)),
        )
        .filter(epoch_minute.isNotNull() & (F.col("period") == month_start))
        .groupBy("origin_code", "period")
        .agg(
            F.max(F.struct("load", -epoch_minute, "flight_date", "minute")).alias(
                "peak"
            )
        )
    )
    start_minute = F.col("peak.minute")
    return peaks.select(
        "origin_code",
        F.year("period").alias("year"),
        F.month("period").alias("month"),
        F.col("peak.load").alias("peak_departures"),
        F.col("peak.flight_date").alias("peak_date"),
        F.format_string(
            "%02d:%02d",
            integer_divide(start_minute, _MINUTES_PER_HOUR),
            start_minute % _MINUTES_PER_HOUR,
        ).alias("peak_time"),
    )
