"""End-to-end jobs over a directory of tables. Output goes to the shared scratch directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from skymart.plans.end_to_end import FEED_LAYOUT_YEARS, Run, YearInputs
from skymart.session import new_scratch_path
from skymart.sources.tables import table_path


def _create_pipeline_run(spark: SparkSession, data_dir: str) -> Run:
    carriers_path = table_path(data_dir, "carrier_names")
    return Run(spark, new_scratch_path(spark, "run"), carriers_path, keep_cleaned=False)


def feeds_to_route_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the three raw feeds, load the star schema and return the route delay report."""
    year_inputs = [YearInputs.in_folder(data_dir, year) for year in FEED_LAYOUT_YEARS]
    return _create_pipeline_run(spark, data_dir).route_delays(year_inputs)


def run_listed_years(
    spark: SparkSession, data_dir: str, years: Sequence[int] = (2015, 2019, 2022, 2023)
) -> DataFrame:
    """Clean, stage and load the years; return an audit row for each, even if it has no inputs."""
    return _create_pipeline_run(spark, data_dir).load(
        [YearInputs.in_folder(data_dir, year) for year in years]
    )
