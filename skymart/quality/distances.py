"""Impute missing flight distances from known routes and detect impossible distances."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.operators.materialize import broadcast_if_small
from skymart.operators.versions import first_per_key, last_per_key

_ROUTE_COLUMNS = ["dep_airport", "arr_airport"]
_EARTH_RADIUS_MILES = 3958.8


def compute_route_distances(flights: DataFrame) -> DataFrame:
    """Return the dep_airport to arr_airport distance for routes flown in either direction.

    Uses the route's most frequent positive distance, breaking ties by the smallest. `basis` is
    'route', or 'reverse' if only the opposite direction has a distance.
    """
    distance_counts = (
        flights.filter(F.col("distance") > 0)
        .groupBy("origin_airport", "destination_airport", "distance")
        .agg(F.count("*").alias("votes"))
        .dropna()
    )
    bidirectional_counts = distance_counts.selectExpr(
        "stack(2, origin_airport, destination_airport, true,"
        " destination_airport, origin_airport, false) AS (dep_airport, arr_airport, as_flown)",
        "votes",
        "-distance AS shortness",
        "distance",
    )
    basis = F.when(F.col("as_flown"), "route").otherwise("reverse")
    route_distances = last_per_key(
        bidirectional_counts, _ROUTE_COLUMNS, ["as_flown", "votes", "shortness"]
    )
    return route_distances.select(*_ROUTE_COLUMNS, "distance", basis.alias("basis"))


def fill_distances(feed: DataFrame, flights: DataFrame) -> DataFrame:
    """Look up the route distance for each row of a 2023 feed; `basis` is 'none' if unknown."""
    return (
        feed.join(
            broadcast_if_small(compute_route_distances(flights)), _ROUTE_COLUMNS, "left"
        )
        .select("row_id", *_ROUTE_COLUMNS, "distance", "basis")
        .fillna({"basis": "none"})
    )


def find_too_short_flights(
    flights: DataFrame, airports: DataFrame, tolerance: float = 0.05
) -> DataFrame:
    """Return flights whose distance is more than `tolerance` below the great-circle distance.

    Such a distance is impossible, so it must be a placeholder or synthetic. Coordinates come from
    each airport code's first row in the flight's source year. Flights with missing coordinates for
    either airport are excluded.
    """
    coordinates = first_per_key(
        airports, ["source_year", "iata_code"], ["row_id"]
    ).select("source_year", "iata_code", F.radians("latitude"), F.radians("longitude"))
    origins = coordinates.toDF("source_year", "origin_airport", "lat1", "lon1")
    destinations = coordinates.toDF(
        "source_year", "destination_airport", "lat2", "lon2"
    )
    haversine = F.expr(
        "pow(sin((lat2 - lat1) / 2), 2) + cos(lat1) * cos(lat2) * pow(sin((lon2 - lon1) / 2), 2)"
    )
    great_circle_miles = 2 * _EARTH_RADIUS_MILES * F.asin(F.sqrt(haversine))
    return (
        flights.join(origins, ["source_year", "origin_airport"])
        .join(destinations, ["source_year", "destination_airport"])
        .select(
            "record_id",
            "source_year",
            "origin_airport",
            "destination_airport",
            "distance",
            F.nanvl(great_circle_miles, F.lit(None)).alias("direct_miles"),
        )
        .filter(F.col("distance") < F.col("direct_miles") * (1 - tolerance))
    )
