"""Integrity checks for a stored star schema."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skymart.functions.dates import flight_date
from skymart.functions.measures import percentage
from skymart.operators.tallies import unpivot_counts
from skymart.schemas import FACT_VALUE_COLUMNS, ROUTE_KEYS
from skymart.warehouse.facts import FACT_KEYS
from skymart.warehouse.star import Star


def check_star_integrity(star: Star) -> DataFrame:
    """Count facts, orphaned keys, unused dimension members, invalid dates and duplicate facts."""
    return unpivot_counts(_check_foreign_keys(star), "check_name").union(
        unpivot_counts(_repeats(star), "check_name")
    )


def find_name_collisions(star: Star) -> DataFrame:
    """Return the airlines and airports that get merged when the reports group by name.

    Only members referenced by facts are considered, and null names also collide. `facts` counts an
    airport as both origin and destination, and share_pct is the member's share of all facts under
    that name.
    """
    airline_route_counts = star.facts.groupBy("airline_key", *ROUTE_KEYS).count()
    unpivot_expr = (
        "stack(3, 'airline', airline_key, 'airport', origin_airport_key,"
        " 'airport', dest_airport_key) AS (dimension, key)"
    )
    fact_counts = (
        airline_route_counts.selectExpr(unpivot_expr, "count")
        .groupBy("dimension", "key")
        .agg(F.sum("count").alias("facts"))
    )
    airlines = star.airlines.select(
        F.lit("airline"), "airline_key", "airline", "iata_code"
    )
    airports = star.airports.select(
        F.lit("airport"), "airport_key", "airport", "iata_code"
    )
    members = airlines.union(airports).toDF("dimension", "key", "name", "iata_code")
    name_window = Window.partitionBy("dimension", "name")
    return (
        fact_counts.join(members, ["dimension", "key"])
        .withColumns(
            {
                "codes": F.count("*").over(name_window),
                "all": F.sum("facts").over(name_window),
            }
        )
        .filter(F.col("codes") > 1)
        .withColumn("share_pct", percentage("facts", "all"))
        .select("dimension", "name", "iata_code", "facts", "share_pct")
    )


def _check_foreign_keys(star: Star) -> DataFrame:
    """Count facts per foreign key in one pass, then join the counts to all dimensions at once."""
    role = F.col("role")
    dimension = F.when(role == "date_key", "dates").when(
        role == "airline_key", "airlines"
    )
    fact_counts = (
        star.facts.unpivot([], FACT_KEYS, "role", "key")
        .groupBy("role", "key")
        .agg(F.count("*").alias("facts"))
        .withColumn("dimension", dimension.otherwise("airports"))
    )
    dimension_keys = reduce(
        DataFrame.union,
        (
            _select_dimension_keys(
                star.dates, "dates", "date_key", flight_date().isNotNull()
            ),
            _select_dimension_keys(
                star.airlines, "airlines", "airline_key", F.lit(True)
            ),
            _select_dimension_keys(
                star.airports, "airports", "airport_key", F.lit(True)
            ),
        ),
    )

    def count_facts_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("facts")))

    orphan_check_names = (
        "orphan_date",
        "orphan_airline",
        "orphan_origin",
        "orphan_destination",
    )
    return fact_counts.join(dimension_keys, ["dimension", "key"], "full").agg(
        count_facts_where(role == "date_key").alias("facts"),
        *(
            count_facts_where((role == key) & F.col("is_real").isNull()).alias(name)
            for name, key in zip(orphan_check_names, FACT_KEYS, strict=True)
        ),
        *(
            F.count_if((F.col("dimension") == name) & role.isNull()).alias(
                f"unused_{name}"
            )
            for name in ("dates", "airlines", "airports")
        ),
        count_facts_where(~F.col("is_real")).alias("impossible_date_facts"),
    )


def _select_dimension_keys(
    dimension: DataFrame, name: str, key_column: str, is_valid: Column
) -> DataFrame:
    return dimension.select(F.lit(name), key_column, is_valid).toDF(
        "dimension", "key", "is_real"
    )


def _repeats(star: Star) -> DataFrame:
    row_counts = star.facts.groupBy(
        "source_year", *FACT_KEYS, *FACT_VALUE_COLUMNS
    ).count()
    return row_counts.agg(F.sum(F.col("count") - 1).alias("repeated_facts"))
