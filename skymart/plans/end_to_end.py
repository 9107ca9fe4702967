"""End-to-end pipeline for any list of years: clean, stage, load the warehouse and publish reports.

A run writes to the cleaned, staging, warehouse and reports subfolders of one folder, and records
each year's outcome in the audit table. Flight IDs are assigned during staging to avoid a shuffle.
"""

import logging
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.cleaning import feeds
from skymart.functions.draws import DEFAULT_SEED
from skymart.operators.columns import MissingColumnsError
from skymart.reports.publish import publish_report_tables
from skymart.reports.standard import Reports
from skymart.schemas import CANONICAL, CANONICAL_COLUMNS, INT, LONG, TEXT, layout
from skymart.session import SPARK_ERRORS, summarize_error, run_concurrently
from skymart.sources.csv_pieces import BrokenCsvError
from skymart.sources.files import (
    Source,
    read_input,
    read_records,
    read_written_csv,
    write_csv,
)
from skymart.sources.tables import ParquetTable, create_small_df, table_path
from skymart.staging.area import StagingArea
from skymart.staging.deliveries import Deliveries
from skymart.warehouse.dimensions import merge_members
from skymart.warehouse.load import load_deliveries, require_complete
from skymart.warehouse.star import Star
from skymart.warehouse.store import Warehouse

log = logging.getLogger(__name__)

FEED_LAYOUT_YEARS = (2015, 2022, 2023)

_AUDIT_COUNT_COLUMNS = (
    "cleaned",
    "staged",
    "facts",
    "new_dates",
    "new_airlines",
    "new_airports",
)
RUN_AUDIT_SCHEMA = layout(
    source_year=INT,
    status=TEXT,
    **dict.fromkeys(_AUDIT_COUNT_COLUMNS, LONG),
    error=TEXT,
)


@dataclass(frozen=True)
class YearInputs:
    """One year's feed and lookup tables. Lookups with a source_year column are filtered to `year`.

    `layout` selects the feed schema by year and defaults to `year`. Years without a schema of their
    own use the canonical 2022 schema.
    """

    year: int
    feed: Source
    airlines: Source
    airports: Source
    layout: int | None = None

    @classmethod
    def in_folder(cls, folder: str, year: int) -> "YearInputs":
        """Build the inputs from the feed_YEAR, airlines and airports tables in `folder`."""
        table_names = (f"feed_{year}", "airlines", "airports")
        return cls(year, *(table_path(folder, name) for name in table_names))


class Run:
    """Runs the pipeline in one folder. With `keep_cleaned`, staging reads cleaned CSV files."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        carriers: Source | None = None,
        seed: int = DEFAULT_SEED,
        keep_cleaned: bool = True,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.carriers = carriers
        self.seed = seed
        self.keep_cleaned = keep_cleaned
        self.area = StagingArea(spark, f"{folder}/staging", renumber=False)
        self.warehouse = Warehouse(spark, f"{folder}/warehouse")
        self.audit = ParquetTable(spark, table_path(folder, "audit"), RUN_AUDIT_SCHEMA)

    def load(self, years: Sequence[YearInputs]) -> DataFrame:
        """Clean, stage and load the years in order; return one `RUN_AUDIT_SCHEMA` row per year.

        A year with unreadable inputs, or with no feed rows, airlines or airports, fails and adds
        no rows; the other years still load. Only a flight's codes are validated, so a single
        over-length value does not fail a whole year.
        """
        return self._load(years, *self._stage(years))

    def all_reports(self, years: Sequence[YearInputs]) -> DataFrame:
        """Load the years and publish all eight reports; return the name and row count of each.

        Raises `IncompleteLoadError` instead of publishing if a year failed.
        """
        require_complete(self.load(years))
        return publish_report_tables(self.warehouse.star(), f"{self.folder}/reports")

    def route_delays(self, years: Sequence[YearInputs]) -> DataFrame:
        """Load the years and return the average delay per route, excluding failed years.

        An airport's name comes from the earliest year that lists it, even if that year fails.
        """
        cleaned_counts, errors = self._stage(years)
        merge_members(self.warehouse.airports, self.area.airports.read())
        self._load(years, cleaned_counts, errors)
        return Reports.of(self.warehouse.star()).route_avg_delay()

    def _clean(self, inputs: YearInputs) -> DataFrame:
        spark = self.spark
        feed_layout = inputs.layout or inputs.year
        if feed_layout == 2015:
            feed_df = read_records(spark, inputs.feed, feeds.REQUIRED_SCHEMA_2015)
            cleaned_df = feeds.conform_2015(feed_df, self.seed)
        elif feed_layout == 2023:
            feed_df = read_records(spark, inputs.feed, feeds.REQUIRED_SCHEMA_2023)
            carriers_df = (
                None if self.carriers is None else read_input(spark, self.carriers)
            )
            cleaned_df = feeds.conform_2023(feed_df, carriers_df, self.seed)
        else:
            cleaned_df = feeds.conform_2022(
                read_input(spark, inputs.feed, keep_markers=True)
            )
        cleaned_df = cleaned_df.select(*CANONICAL_COLUMNS)
        if not self.keep_cleaned:
            return cleaned_df
        path = f"{self.folder}/cleaned/{inputs.year}"
        write_csv(cleaned_df, path)
        return read_written_csv(spark, path, CANONICAL)

    def _stage(
        self, years: Sequence[YearInputs]
    ) -> tuple[dict[int, int], dict[int, str]]:
        """Clean and stage the years; return cleaned row counts and errors, both keyed by year."""
        if len({inputs.year for inputs in years}) < len(years):
            raise ValueError("A run takes each year only once.")
        cleaned_counts, errors = {}, {}

        def read_delivery(inputs: YearInputs) -> Deliveries:
            try:
                flights_df = self._clean(inputs).withColumn("record_id", F.lit(None))
                lookups = (inputs.airlines, inputs.airports)
                delivery = Deliveries.read(
                    self.spark, flights_df, *lookups, inputs.year
                )
                cleaned_counts[inputs.year] = flights_df.count()
                return delivery
            except (BrokenCsvError, MissingColumnsError, *SPARK_ERRORS) as error:
                errors[inputs.year] = summarize_error(error)
                return Deliveries.empty(self.spark)

        tasks = (
            self.area.create,
            self.warehouse.create,
            *(partial(read_delivery, inputs) for inputs in years),
        )
        deliveries = run_concurrently(self.spark, *tasks)[2:]
        combined_deliveries = reduce(
            Deliveries.union, deliveries, Deliveries.empty(self.spark)
        )
        self.area.stage_unchecked(combined_deliveries, cleaned_counts)
        errors |= {
            year: "the feed has no rows"
            for year, count in cleaned_counts.items()
            if not count
        }
        for year, error in errors.items():
            log.warning("The run leaves out %d: %s", year, error)
        return cleaned_counts, errors

    def _load(
        self,
        years: Sequence[YearInputs],
        cleaned_counts: dict[int, int],
        errors: dict[int, str],
    ) -> DataFrame:
        star_before, load_results = self.warehouse.star(), {}
        for year_batch in _split_ascending_runs(
            [inputs.year for inputs in years if inputs.year not in errors]
        ):
            load_audit_df = load_deliveries(
                self.area.extract(), self.warehouse, year_batch
            )
            load_results |= {row.source_year: row for row in load_audit_df.collect()}
        errors = errors | {
            year: result.error for year, result in load_results.items() if result.error
        }
        new_member_counts = _count_new_members(
            star_before,
            self.warehouse.star(),
            [y for y in load_results if y not in errors],
        )

        def build_audit_row(year: int) -> tuple:
            if year in errors:
                return year, "failed", *[0] * len(_AUDIT_COUNT_COLUMNS), errors[year]
            member_counts = (
                new_member_counts[year, name]
                for name in ("dates", "airlines", "airports")
            )
            row_counts = (
                cleaned_counts[year],
                load_results[year].staged,
                load_results[year].inserted,
            )
            return year, "loaded", *row_counts, *member_counts, None

        run_audit_df = create_small_df(
            self.spark,
            (build_audit_row(inputs.year) for inputs in years),
            RUN_AUDIT_SCHEMA,
        )
        self.audit.overwrite(run_audit_df.coalesce(1))
        return run_audit_df


def _split_ascending_runs(years: Sequence[int]) -> Iterator[Sequence[int]]:
    """Split `years` into ascending runs, because each batch is loaded in ascending year order."""
    start = 0
    for end in range(1, len(years) + 1):
        if end == len(years) or years[end] < years[end - 1]:
            yield years[start:end]
            start = end


def _count_new_members(before: Star, after: Star, loaded_years: list[int]) -> Counter:
    """Count new members by year and dimension. A date counts toward the first year to load it."""
    load_order = F.lit(loaded_years).cast("array<int>")
    load_position = F.array_position(load_order, F.col("source_year"))
    dates = after.facts.filter(F.col("source_year").isin(loaded_years)).groupBy(
        "date_key"
    )
    dates = dates.agg(F.min_by("source_year", load_position).alias("added_year"))
    new_members = {
        "dates": dates.join(before.dates, "date_key", "left_anti"),
        "airlines": after.airlines.join(before.airlines, "iata_code", "left_anti"),
        "airports": after.airports.join(before.airports, "iata_code", "left_anti"),
    }
    tagged_dfs = (
        df.select("added_year", F.lit(name).alias("kind"))
        for name, df in new_members.items()
    )
    counts_df = (
        reduce(DataFrame.union, tagged_dfs).groupBy("added_year", "kind").count()
    )
    return Counter({(year, name): count for year, name, count in counts_df.collect()})
