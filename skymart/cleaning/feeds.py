"""One cleaner per feed schema. Each maps rows one to one without a shuffle, in batch or streaming.

Columns are resolved by name and may be typed or all strings, so a feed can be a table or CSV.
"""

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.functions.dates import parse_date
from skymart.functions.draws import (
    DEFAULT_SEED,
    HAUL_DISTANCE_RANGES,
    SeededRandom,
    generate_cancellation_reason,
    generate_cancelled_flag,
    generate_departure_time,
    generate_distance,
    generate_tail_number,
)
from skymart.functions.labels import decode_cancellation_reason, delay_label
from skymart.functions.times import hhmm_to_time
from skymart.operators.columns import (
    conform_to_schema,
    find_column,
    nullify_missing_markers,
    trim_column_names,
)
from skymart.schemas import CANONICAL, CANONICAL_COLUMNS, INT, LONG, TEXT, layout
from skymart.sources.tables import create_small_df

log = logging.getLogger(__name__)

# The columns that each cleaner reads from its feed, and their types.
REQUIRED_SCHEMA_2015 = layout(
    row_id=LONG,
    **{field.name: field.dataType for field in CANONICAL} | {"departure_time": INT},
)
REQUIRED_SCHEMA_2023 = layout(
    row_id=LONG,
    flightdate=TEXT,
    airline=TEXT,
    tail_number=TEXT,
    dep_airport=TEXT,
    arr_airport=TEXT,
    distance_type=TEXT,
    arr_delay=INT,
    dep_delay=INT,
    deptime_label=TEXT,
)
CARRIER_SCHEMA = layout(airline_name=TEXT, iata_code=TEXT)

# US carrier names, as spelled in the public 2023 on-time data, mapped to their IATA codes.
US_CARRIERS = {
    "Endeavor Air": "9E",
    "American Airlines Inc.": "AA",
    "Alaska Airlines Inc.": "AS",
    "JetBlue Airways": "B6",
    "Delta Air Lines Inc": "DL",
    "Frontier Airlines Inc.": "F9",
    "Allegiant Air": "G4",
    "Hawaiian Airlines Inc.": "HA",
    "American Eagle Airlines Inc.": "MQ",
    "Spirit Air Lines": "NK",
    "Southwest Airlines Co.": "WN",
    "Republic Airways": "YX",
    "PSA Airlines": "OH",
    "Skywest Airlines Inc.": "OO",
    "United Air Lines Inc.": "UA",
}

# Canonical columns that all three feeds provide, so they never contain synthetic values.
SHARED_COLUMNS = (
    "year",
    "month",
    "day",
    "airline",
    "origin_airport",
    "destination_airport",
    "arrival_delay",
    "departure_delay",
)


def conform_2015(feed: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Conform a 2015 feed to row_id plus the canonical columns.

    Converts HHMM integers to clock times, decodes cancellation reason codes and fills null tail
    numbers with synthetic ones.
    """
    synthetic_tail = generate_tail_number(
        F.col("airline"), SeededRandom(F.col("row_id"), seed)
    )
    return conform_to_schema(feed, REQUIRED_SCHEMA_2015).withColumns(
        {
            "tail_number": F.coalesce("tail_number", synthetic_tail),
            "departure_time": hhmm_to_time(F.col("departure_time")),
            "cancellation_reason": decode_cancellation_reason(
                F.col("cancelled"), F.col("cancellation_reason")
            ),
        }
    )


def conform_2022(feed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cast an all-string 2022 feed to the canonical schema, preceded by the `keep` columns."""
    return nullify_missing_markers(
        conform_to_schema(feed, CANONICAL, keep), CANONICAL_COLUMNS
    )


def label_delays(feed: DataFrame) -> DataFrame:
    """Convert a feed's two delay columns to text labels and pass all other columns through.

    The result is for display only. The warehouse needs numeric delays, which `conform_2022` keeps.
    """
    labelled = trim_column_names(feed)
    for delay_column in ("arrival_delay", "departure_delay"):
        resolved_name = find_column(labelled, delay_column)
        if resolved_name is None:
            log.warning("The feed has no %s column to label.", delay_column)
        else:
            labelled = labelled.withColumn(
                resolved_name, delay_label(F.col(resolved_name).cast("string"))
            )
    return labelled


def conform_2023(
    feed: DataFrame,
    carriers: DataFrame | None = None,
    seed: int = DEFAULT_SEED,
    distances: dict[str, tuple[int, int]] = HAUL_DISTANCE_RANGES,
) -> DataFrame:
    """Conform a 2023 feed to row_id plus the canonical columns.

    The feed has only category labels for distance and departure time, and no cancellation data.
    Those values are randomly generated, so reports on them do not reflect actual 2023 operations.
    """
    rng = SeededRandom(F.col("row_id"), seed)
    synthetic_tail = generate_tail_number(F.col("iata_code"), rng)
    cancelled = generate_cancelled_flag(rng)
    return decode_2023(feed, carriers).select(
        "row_id",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        F.col("iata_code").alias("airline"),
        F.when(is_tail_missing_2023(), synthetic_tail)
        .otherwise(F.col("tail_number"))
        .alias("tail_number"),
        F.col("dep_airport").alias("origin_airport"),
        F.col("arr_airport").alias("destination_airport"),
        generate_distance(F.col("distance_type"), rng, distances).alias("distance"),
        F.col("arr_delay").alias("arrival_delay"),
        F.col("dep_delay").alias("departure_delay"),
        generate_departure_time(F.col("deptime_label"), rng).alias("departure_time"),
        cancelled.alias("cancelled"),
        generate_cancellation_reason(cancelled, rng).alias("cancellation_reason"),
    )


def decode_2023(feed: DataFrame, carriers: DataFrame | None = None) -> DataFrame:
    """Select the required 2023 columns and add the parsed `date` and the airline's `iata_code`.

    Unparseable dates and unmatched airlines yield nulls. `carriers` maps airline_name, which must
    be unique, to iata_code. It defaults to `US_CARRIERS`.
    """
    carriers = (
        create_us_carriers_df(feed.sparkSession) if carriers is None else carriers
    )
    carrier_codes = conform_to_schema(carriers, CARRIER_SCHEMA).withColumnRenamed(
        "airline_name", "airline"
    )
    typed_feed = conform_to_schema(feed, REQUIRED_SCHEMA_2023)
    return typed_feed.join(carrier_codes, "airline", "left").withColumn(
        "date", parse_date(F.col("flightdate"))
    )


def is_tail_missing_2023() -> Column:
    """Return true where the 2023 feed's tail number is null or a placeholder value."""
    return F.col("tail_number").isNull() | F.col("tail_number").isin("0", "", "NaN")


def create_us_carriers_df(spark: SparkSession) -> DataFrame:
    """Create a DataFrame of airline_name and iata_code from `US_CARRIERS`."""
    return create_small_df(spark, US_CARRIERS.items(), CARRIER_SCHEMA)


def union_years(
    records_by_year: dict[int, DataFrame], columns: tuple[str, ...]
) -> DataFrame:
    """Union the given columns across all years, keeping duplicates and adding source_year."""
    tagged_dfs = (
        df.select(F.lit(year).alias("source_year"), *columns)
        for year, df in records_by_year.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)
