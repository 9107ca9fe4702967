"""Publish all standard reports as tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.operators.materialize import materialize
from skymart.reports.standard import REPORT_NAMES, Reports
from skymart.session import run_concurrently
from skymart.sources.tables import ParquetTable, table_path
from skymart.warehouse.star import Star


def publish_report_tables(star: Star, output_dir: str) -> DataFrame:
    """Overwrite the eight report tables in `output_dir`; return each one's name and row count.

    Materializing two aggregates from the same files avoids scanning the fact table eight times.
    """
    spark = star.facts.sparkSession
    lazy_reports = Reports.of(star)
    aggregates = run_concurrently(
        spark,
        partial(materialize, lazy_reports.by_route),
        partial(materialize, lazy_reports.by_airline_day),
    )
    reports = Reports(star, *aggregates)

    def write_report(name: str) -> DataFrame:
        report = getattr(reports, name)()
        table = ParquetTable(spark, table_path(output_dir, name), report.schema)
        table.overwrite(report)
        return table.read().agg(
            F.lit(name).alias("report"), F.count("*").alias("row_count")
        )

    row_counts = run_concurrently(
        spark, *(partial(write_report, name) for name in REPORT_NAMES)
    )
    return reduce(DataFrame.union, row_counts)
