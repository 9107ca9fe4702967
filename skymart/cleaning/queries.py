"""Cleaning queries over a directory of tables. CSV output goes to the shared scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from skymart.cleaning import audit, feeds, jobs
from skymart.session import new_scratch_path
from skymart.sources.tables import read_table, table_path


def clean_2015(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the 2015 feed into canonical records and write them as CSV."""
    output = new_scratch_path(spark, "cleaned-2015")
    return jobs.clean_2015_feed(
        spark, table_path(data_dir, "feed_2015"), output, keep_order=False
    )


def clean_2022(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the 2022 feed's delays to text labels and write the feed as CSV."""
    output = new_scratch_path(spark, "labelled-2022")
    return jobs.label_2022_feed(spark, table_path(data_dir, "feed_2022"), output)


def clean_2023(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the 2023 feed, synthesizing the values it lacks, and write it as CSV."""
    feed = table_path(data_dir, "feed_2023")
    carriers = table_path(data_dir, "carrier_names")
    output = new_scratch_path(spark, "cleaned-2023")
    return jobs.clean_2023_feed(spark, feed, output, carriers, keep_order=False)


def conform_2022(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the 2022 feed to the canonical schema so that it can be staged."""
    return feeds.conform_2022(read_table(spark, data_dir, "feed_2022"))


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the columns shared by all three feeds, tagging each row with its source year."""
    carriers = read_table(spark, data_dir, "carrier_names")
    records_by_year = {
        2015: feeds.conform_2015(read_table(spark, data_dir, "feed_2015")),
        2022: feeds.conform_2022(read_table(spark, data_dir, "feed_2022")),
        2023: feeds.conform_2023(read_table(spark, data_dir, "feed_2023"), carriers),
    }
    return feeds.union_years(records_by_year, feeds.SHARED_COLUMNS)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that the 2015 and 2023 cleaners synthesize, default or lose."""
    carriers = read_table(spark, data_dir, "carrier_names")
    return audit.audit_2015(read_table(spark, data_dir, "feed_2015")).unionByName(
        audit.audit_2023(read_table(spark, data_dir, "feed_2023"), carriers)
    )
