"""Detect and repair unknown airline and airport codes, and track airport attribute changes."""

import string
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skymart.operators.versions import first_per_key
from skymart.staging.deliveries import DIMENSION_ROLES, Deliveries

_AIRPORT_ATTRIBUTES = ("airport", "city", "state")


def find_unknown_codes(deliveries: Deliveries) -> DataFrame:
    """Return the codes that cause staging to drop flights, per year and role, with repair hints.

    listed_other_year indicates whether another year's lookup contains the code. suggested_code is
    the trimmed, uppercased code, if that value is in the same year's lookup.
    """
    keys = ["source_year", "role", "code"]
    role_columns = [F.col(role.column).alias(role.name) for role in DIMENSION_ROLES]
    code_counts = (
        deliveries.flights.unpivot("source_year", role_columns, "role", "code")
        .groupBy(*keys)
        .agg(F.count("*").alias("flights"))
    )
    role_lookups = (
        deliveries.codes(role)
        .select("source_year", F.lit(role.name), role.column)
        .toDF(*keys)
        for role in DIMENSION_ROLES
    )
    lookup_codes = reduce(DataFrame.union, role_lookups).distinct()
    any_year_codes = lookup_codes.select(
        "role", "code", F.lit(True).alias("listed_other_year")
    ).distinct()
    suggestions = lookup_codes.withColumnRenamed("code", "tidy").withColumn(
        "suggested_code", F.col("tidy")
    )
    return (
        code_counts.join(lookup_codes, keys, "left_anti")
        .join(any_year_codes, ["role", "code"], "left")
        .withColumn("tidy", _normalize_code("code"))
        .join(suggestions, ["source_year", "role", "tidy"], "left")
        .select(*keys, "flights", "listed_other_year", "suggested_code")
        .fillna({"listed_other_year": False})
    )


def repair_flight_codes(deliveries: Deliveries) -> DataFrame:
    """Return the rejected flights that pass staging once their unknown codes are normalized.

    The result has the normalized codes and is ready to stage. Known codes are never changed.
    """
    unknown_flags = {role.column: F.col(role.unlisted) for role in DIMENSION_ROLES}
    repairs = {
        name: F.coalesce(F.when(is_unknown, _normalize_code(name)), name)
        for name, is_unknown in unknown_flags.items()
    }
    rejected = deliveries.flagged_flights().filter(F.greatest(*unknown_flags.values()))
    normalized = rejected.withColumns(repairs).select(*deliveries.flights.columns)
    return replace(deliveries, flights=normalized).listed_flights()


def _normalize_code(column_name: str) -> Column:
    return F.translate(
        F.trim(column_name), string.ascii_lowercase, string.ascii_uppercase
    )


def build_airport_history(airports: DataFrame, flights: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of airport name, city and state, with departures per version.

    The airport dimension keeps only the first version. valid_to is exclusive, and null for the
    current version.
    """
    history_window = Window.partitionBy("iata_code").orderBy("source_year")
    attributes = F.struct(*_AIRPORT_ATTRIBUTES)
    versions = (
        first_per_key(
            airports.dropna(subset="iata_code"),
            ["iata_code", "source_year"],
            ["row_id"],
        )
        .withColumn(
            "unchanged", attributes.eqNullSafe(F.lag(attributes).over(history_window))
        )
        .filter(~F.col("unchanged"))
        .select(
            "iata_code",
            F.row_number().over(history_window).alias("version"),
            *_AIRPORT_ATTRIBUTES,
            F.col("source_year").alias("valid_from"),
            F.lead("source_year").over(history_window).alias("valid_to"),
        )
    )
    departures = flights.groupBy("origin_airport", "source_year").count()
    join_condition = F.expr(
        "origin_airport = iata_code"
        " AND source_year >= valid_from AND (valid_to IS NULL OR source_year < valid_to)"
    )
    return (
        versions.join(departures, join_condition, "left")
        .groupBy(*versions.columns)
        .agg(F.zeroifnull(F.sum("count")).alias("departures"))
    )
