"""Key, length and time constraints of the staging schema, which Parquet cannot enforce itself."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymart.functions.labels import normalise_flag
from skymart.functions.times import is_out_of_range, shaped_time
from skymart.operators.tallies import unpivot_counts
from skymart.schemas import AIRLINE_MAX_LENGTHS, AIRPORT_MAX_LENGTHS, FLIGHT_MAX_LENGTHS
from skymart.staging.deliveries import DIMENSION_ROLES, Deliveries


def exceeds_max_length(max_lengths: Mapping[str, int]) -> Column:
    """Return a condition that is true if any column exceeds its maximum length in code points."""
    return reduce(
        or_, (F.length(name) > limit for name, limit in max_lengths.items())
    ).eqNullSafe(True)


def flight_rules() -> dict[str, Column]:
    """Return the violation condition for each row-level flight rule, keyed by rule name."""
    return {
        "flight_too_long": exceeds_max_length(FLIGHT_MAX_LENGTHS),
        "time_out_of_range": is_out_of_range(F.col("departure_time")),
    }


def normalize_for_staging(flights: DataFrame) -> DataFrame:
    """Set departure times not in dd:dd:dd format to null and convert `cancelled` to a bit."""
    return flights.withColumns(
        {
            "departure_time": shaped_time(F.col("departure_time")),
            "cancelled": normalise_flag(F.col("cancelled")),
        }
    )


def count_lookup_violations(deliveries: Deliveries) -> DataFrame:
    """Count constraint violations in the lookups, returning one row per year that has a lookup.

    Columns hold the total rows (airline_rows), the violations per rule (airline_code_null,
    airline_code_repeated, airline_too_long) and the rows that violate any rule (bad_airlines),
    with equivalent columns for airports.
    """
    airline_counts = _count_violations_for_lookup(
        deliveries.airlines, "airline", AIRLINE_MAX_LENGTHS
    )
    airport_counts = _count_violations_for_lookup(
        deliveries.airports, "airport", AIRPORT_MAX_LENGTHS
    )
    return airline_counts.join(airport_counts, "source_year", "full").fillna(0)


def _count_violations_for_lookup(
    lookup_df: DataFrame, entity: str, max_lengths: Mapping[str, int]
) -> DataFrame:
    code_counts = lookup_df.groupBy("source_year", "iata_code").agg(
        F.count("*").alias("rows"),
        F.count_if(exceeds_max_length(max_lengths)).alias("too_long"),
    )
    row_count = F.col("rows")
    is_null_code = F.col("iata_code").isNull()
    invalid_count = F.when(is_null_code | (row_count > 1), row_count).otherwise(
        F.col("too_long")
    )
    return code_counts.groupBy("source_year").agg(
        F.sum(row_count).alias(f"{entity}_rows"),
        F.sum(F.when(is_null_code, row_count)).alias(f"{entity}_code_null"),
        F.sum(F.when(~is_null_code & (row_count > 1), row_count)).alias(
            f"{entity}_code_repeated"
        ),
        F.sum("too_long").alias(f"{entity}_too_long"),
        F.sum(invalid_count).alias(f"bad_{entity}s"),
    )


def count_violations(deliveries: Deliveries) -> DataFrame:
    """Count the violations of each of the eleven rules per year, including zero counts.

    As with a foreign key constraint, a null code on a flight is not a violation.
    """
    foreign_key_rules = {
        f"unknown_{role.name}": F.col(role.column).isNotNull() & F.col(role.unlisted)
        for role in DIMENSION_ROLES
    }
    count_exprs = (
        F.count_if(is_violated).alias(rule)
        for rule, is_violated in (foreign_key_rules | flight_rules()).items()
    )
    flight_violations = (
        deliveries.flagged_flights().groupBy("source_year").agg(*count_exprs)
    )
    lookup_violations = count_lookup_violations(deliveries).drop(
        "airline_rows", "airport_rows", "bad_airlines", "bad_airports"
    )
    yearly_counts = lookup_violations.join(flight_violations, "source_year", "full")
    return unpivot_counts(yearly_counts, "rule", by=["source_year"]).withColumnRenamed(
        "row_count", "violations"
    )
