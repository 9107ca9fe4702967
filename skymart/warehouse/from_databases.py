"""Load the warehouse from relational staging databases, one per year.

Each database has AIRLINE, AIRPORT and FLIGHT tables. FLIGHT has the primary key FLIGHT_ID.
"""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.operators.columns import MissingColumnsError
from skymart.operators.materialize import materialize
from skymart.session import SPARK_ERRORS, summarize_error
from skymart.sources.database import Database, DatabaseError
from skymart.staging.deliveries import Deliveries
from skymart.warehouse.load import Mode, load_deliveries
from skymart.warehouse.store import Warehouse

log = logging.getLogger(__name__)


def extract_year(database: Database, year: int) -> Deliveries:
    """Snapshot the three staging tables to the shared scratch directory.

    The database is read once, so both passes of the load see the same rows even if it changes.
    """
    flights = database.read("FLIGHT", "FLIGHT_ID").withColumn(
        "record_id", F.col("FLIGHT_ID")
    )
    lookups = (database.read("AIRLINE"), database.read("AIRPORT"))
    return Deliveries.read(database.spark, materialize(flights), *lookups, year)


def load_databases(
    databases: Mapping[int, Database], warehouse: Warehouse, mode: Mode = Mode.REPLACE
) -> DataFrame:
    """Load each year from its database and return the audit report from `load_deliveries`.

    If extraction fails, that year is reported as failed and keeps its existing facts. The other
    years are still loaded.
    """
    finished_years = (
        warehouse.progress().finished_years if mode == Mode.RESUME else set()
    )
    years = sorted(databases.keys() - finished_years)
    staged = Deliveries.empty(warehouse.spark)
    error_col = F.col("error")
    for year in years:
        try:
            staged = staged.union(extract_year(databases[year], year))
        except (DatabaseError, MissingColumnsError, *SPARK_ERRORS) as exc:
            log.warning(
                "Extracting %d failed: %s", year, summarize_error(exc.__cause__ or exc)
            )
            error_col = F.when(
                F.col("source_year") == year, summarize_error(exc)
            ).otherwise(error_col)
    return load_deliveries(staged, warehouse, years, mode).withColumn(
        "error", error_col
    )
