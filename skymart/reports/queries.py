"""Report jobs over a directory of warehouse tables. Output is written to the scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from skymart.reports.flat_export import export_flat
from skymart.reports.publish import publish_report_tables
from skymart.reports.route_summary import RouteSummary
from skymart.reports.standard import Reports
from skymart.session import new_scratch_path
from skymart.staging.deliveries import source_years
from skymart.warehouse.star import Star


def route_avg_delay(
    spark: SparkSession, data_dir: str, flight_threshold: int = 50
) -> DataFrame:
    """Return the mean arrival delay per route above `flight_threshold`, highest first."""
    return Reports.of(Star.read(spark, data_dir)).route_avg_delay(flight_threshold)


def route_total_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total distance per route, highest first."""
    return Reports.of(Star.read(spark, data_dir)).route_total_distance()


def route_cancellation_rate(
    spark: SparkSession, data_dir: str, flight_threshold: int = 50
) -> DataFrame:
    """Return the cancellation rate per route above `flight_threshold`, highest first."""
    return Reports.of(Star.read(spark, data_dir)).route_cancellation_rate(
        flight_threshold
    )


def airline_monthly_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean arrival and departure delay per airline and month."""
    return Reports.of(Star.read(spark, data_dir)).airline_monthly_delay()


def airline_monthly_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of flights per airline and month."""
    return Reports.of(Star.read(spark, data_dir)).airline_monthly_flights()


def airline_monthly_cancellation_rate(
    spark: SparkSession, data_dir: str, flight_threshold: int = 100
) -> DataFrame:
    """Return the cancellation rate per airline and month above `flight_threshold`."""
    return Reports.of(Star.read(spark, data_dir)).airline_monthly_cancellation_rate(
        flight_threshold
    )


def state_cancellation_rate(
    spark: SparkSession, data_dir: str, flight_threshold: int = 50
) -> DataFrame:
    """Return the cancellation rate per destination state above `flight_threshold`, highest first."""
    return Reports.of(Star.read(spark, data_dir)).state_cancellation_rate(
        flight_threshold
    )


def daily_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cancellations per day of the month across all months and years, highest first."""
    return Reports.of(Star.read(spark, data_dir)).daily_cancellations()


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all eight reports as tables and return their row counts."""
    return publish_report_tables(
        Star.read(spark, data_dir), new_scratch_path(spark, "reports")
    )


def export_flat_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export denormalized facts as CSV partitioned by year and month, and read the export back."""
    return export_flat(
        Star.read(spark, data_dir), new_scratch_path(spark, "flat-flights")
    )


def refresh_route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a route summary table incrementally by year, replaying the last year."""
    facts = Star.read(spark, data_dir).facts
    years = source_years(facts)
    summary = RouteSummary(spark, new_scratch_path(spark, "route-summary")).create()
    for year in years + years[-1:]:
        summary.refresh(facts, year)
    return summary.read()
