"""Query entry points that run the source readers on a directory of tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from skymart.session import new_scratch_path
from skymart.sources.csv_lines import CsvLines
from skymart.sources.tables import read_table

log = logging.getLogger(__name__)


def csv_scan(
    spark: SparkSession, data_dir: str, report_path: str | None = None
) -> DataFrame:
    """Read CSV files with differing headers as canonical records, and write a report of rejects."""
    csv_lines = CsvLines(read_table(spark, data_dir, "csv_lines"))
    report_path = report_path or new_scratch_path(spark, "csv-left-out")
    csv_lines.left_out().write.parquet(report_path)
    log.info("The files and lines that were left out are listed in %s.", report_path)
    return csv_lines.records()


def csv_left_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files and lines that `csv_scan` rejects, for reporting back to the data provider."""
    return CsvLines(read_table(spark, data_dir, "csv_lines")).left_out()


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each CSV file for the canonical columns and list any that are missing."""
    return CsvLines(read_table(spark, data_dir, "csv_lines")).check_headers()


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each CSV file to detect schema drift between deliveries."""
    return CsvLines(read_table(spark, data_dir, "csv_lines")).infer_types()


def limit_scan(
    spark: SparkSession, data_dir: str, limit: int | None = 1000
) -> DataFrame:
    """Return up to `limit` arbitrary flights as a preview, or all flights if `limit` is None."""
    return read_table(spark, data_dir, "flights", limit)
