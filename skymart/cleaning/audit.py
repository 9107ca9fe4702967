"""Audit counts of the values that cleaning synthesizes, defaults or loses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.cleaning.feeds import (
    REQUIRED_SCHEMA_2015,
    decode_2023,
    is_tail_missing_2023,
)
from skymart.functions.draws import HAUL_DISTANCE_RANGES
from skymart.functions.labels import UNKNOWN_REASON, decode_cancellation_reason
from skymart.functions.times import DAYTIME_HOURS, NIGHT, hhmm_overflows
from skymart.operators.columns import conform_to_schema
from skymart.operators.tallies import count_by_condition


def audit_2015(feed: DataFrame) -> DataFrame:
    """Count all 2015 feed rows, and those whose tail number, time or reason is imputed or fixed."""
    reason = decode_cancellation_reason(
        F.col("cancelled"), F.col("cancellation_reason")
    )
    conditions = {
        "total": F.lit(True),
        "tail_filled": F.col("tail_number").isNull(),
        "time_defaulted": F.col("departure_time").isNull(),
        "time_wrapped": hhmm_overflows(F.col("departure_time")),
        "reason_unknown": reason == UNKNOWN_REASON,
    }
    counts = count_by_condition(
        conform_to_schema(feed, REQUIRED_SCHEMA_2015), conditions, "measure"
    )
    return counts.select(F.lit(2015).alias("feed_year"), "*")


def audit_2023(feed: DataFrame, carriers: DataFrame | None = None) -> DataFrame:
    """Count all 2023 feed rows, and those with an imputed tail number or an unmappable value."""
    conditions = {
        "total": F.lit(True),
        "tail_filled": is_tail_missing_2023(),
        "date_lost": F.col("date").isNull(),
        "airline_lost": F.col("iata_code").isNull(),
        "distance_lost": ~F.col("distance_type")
        .isin(*HAUL_DISTANCE_RANGES)
        .eqNullSafe(True),
        "time_lost": ~F.col("deptime_label")
        .isin(*DAYTIME_HOURS, NIGHT)
        .eqNullSafe(True),
    }
    counts = count_by_condition(decode_2023(feed, carriers), conditions, "measure")
    return counts.select(F.lit(2023).alias("feed_year"), "*")
