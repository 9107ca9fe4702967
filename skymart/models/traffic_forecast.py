"""Forecast daily departures per airport over a four-week horizon."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.functions.dates import flight_date
from skymart.operators.materialize import materialize

HORIZON_DAYS = 28

# Weekday seasonality is shrunk by half at this many weeks of history, or this many flights per week.
_SHRINKAGE_WEEKS = 4
_SHRINKAGE_WEEKLY_FLIGHTS = 100


def forecast_departures(flights: DataFrame, cut_off: datetime.date) -> DataFrame:
    """Return `forecast` and `actual` departures from `cut_off` on for each recently active origin.

    The forecast is the airport's daily mean over the previous four weeks, multiplied by a
    network-wide weekday factor estimated from all earlier weeks. Data on or after the cut-off does
    not affect the forecast.
    """
    offset = F.col("offset")
    daily_counts = materialize(
        flights.filter(F.col("year") <= cut_off.year + 1)
        .groupBy("origin_airport", "year", "month", "day")
        .count()
        .withColumn("offset", F.datediff(flight_date(), F.lit(cut_off)))
        .select("origin_airport", "offset", "count")
        .filter(offset < HORIZON_DAYS)
        .dropna()
    )
    weekday_factor = F.get(
        F.lit(_weekday_factors(daily_counts.filter(offset < 0))), offset % 7
    )
    return (
        daily_counts.filter(offset.between(-HORIZON_DAYS, -1))
        .groupBy("origin_airport")
        .agg((F.sum("count") / HORIZON_DAYS).alias("level"))
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.lit(HORIZON_DAYS - 1))))
        .join(daily_counts, ["origin_airport", "offset"], "left")
        .select(
            "origin_airport",
            F.date_add(F.lit(cut_off), offset).alias("flight_date"),
            F.zeroifnull("count").alias("actual"),
            (F.col("level") * weekday_factor).alias("forecast"),
        )
    )


def _weekday_factors(history: DataFrame) -> list[float]:
    """Return seven seasonal factors with a mean of 1, starting at the cut-off's weekday.

    Each is based on the weekday's median share of weekly flights, which is robust to outlier days.
    Weeks are weighted by flight count so that sparse dates outside the loaded years do not dominate.
    """
    offset = F.col("offset")
    weekdays = [f"weekday_{index}" for index in range(7)]
    shares = (
        (
            F.sum(F.when(F.pmod(offset, 7) == index, F.col("count"))) / F.sum("count")
        ).alias(name)
        for index, name in enumerate(weekdays)
    )
    by_week = history.groupBy(F.floor(offset / 7)).agg(
        F.sum("count").alias("flights"), *shares
    )
    median_exprs = (
        F.percentile(name, 0.5, F.col("flights")) for name in ("flights", *weekdays)
    )
    num_weeks, weekly_flights, *medians = (
        by_week.fillna(0, weekdays).agg(F.count("*"), *median_exprs).first()
    )
    if not any(medians):
        return [1.0] * 7
    weight = num_weeks / (num_weeks + _SHRINKAGE_WEEKS)
    weight *= weekly_flights / (weekly_flights + _SHRINKAGE_WEEKLY_FLIGHTS)
    return [1 + weight * (7 * median / sum(medians) - 1) for median in medians]
