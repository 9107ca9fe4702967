"""Count the rows dropped before the fact table and check whether their loss biases the reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skymart.functions.dates import date_key
from skymart.functions.measures import mean, percentage
from skymart.staging.deliveries import Deliveries, unknown_code_reason
from skymart.warehouse.totals import fact_aggregates


def count_outcomes(deliveries: Deliveries) -> DataFrame:
    """Count each year's flights by outcome: the first rejection reason, or 'loaded'.

    Staging rejects flights as unknown_airline, unknown_origin or unknown_destination, and the
    warehouse load skips undated ones. If the mean delay of dropped flights differs from that of
    loaded flights, the delay reports are biased.
    """
    outcome = F.coalesce(
        unknown_code_reason(), F.when(date_key().isNull(), "undated"), F.lit("loaded")
    )
    return (
        deliveries.flagged_flights()
        .groupBy("source_year", outcome.alias("outcome"))
        .agg(*fact_aggregates(("flights", "arrival_minutes", "arrivals_measured")))
        .withColumn(
            "delivered", F.sum("flights").over(Window.partitionBy("source_year"))
        )
        .select(
            "source_year",
            "outcome",
            "flights",
            percentage("flights", "delivered").alias("share_pct"),
            mean("arrival_minutes", "arrivals_measured", exact=True).alias(
                "mean_arrival_delay"
            ),
        )
    )
