"""Route network queries over the warehouse in a data directory. Cancelled flights are excluded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.network.components import connected_components
from skymart.network.graphs import Graphs
from skymart.network.page_rank import page_rank
from skymart.network.paths import shortest_paths
from skymart.warehouse.star import Star

_ROUTE_TO_EDGE_COLUMNS = {"origin_airport_key": "source", "dest_airport_key": "target"}
_PATH_TO_ROUTE_COLUMNS = {
    "start": "origin_airport_key",
    "end": "dest_airport_key",
    "length": "miles",
}


def airport_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's PageRank per source year, weighted by flight count."""
    flights = Star.read(spark, data_dir).flown.withColumnsRenamed(
        _ROUTE_TO_EDGE_COLUMNS
    )
    edges = flights.groupBy("source_year", "source", "target").agg(
        F.count("*").alias("weight")
    )
    return page_rank(Graphs.of(edges, ["source_year"])).withColumnRenamed(
        "node", "airport_key"
    )


def network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each airline's monthly route network."""
    star = Star.read(spark, data_dir)
    graph_keys = ["airline_key", "year", "month"]
    flights = star.describe(star.flown, "year", "month").withColumnsRenamed(
        _ROUTE_TO_EDGE_COLUMNS
    )
    edges = flights.select(*graph_keys, "source", "target").distinct()
    return connected_components(Graphs.of(edges, graph_keys)).withColumnRenamed(
        "node", "airport_key"
    )


def fewest_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum number of legs for each airport pair reachable on a single airline."""
    flights = Star.read(spark, data_dir).flown.withColumnsRenamed(
        _ROUTE_TO_EDGE_COLUMNS
    )
    edges = flights.select("airline_key", "source", "target").distinct()
    paths = shortest_paths(
        Graphs.of(edges.withColumn("weight", F.lit(1)), ["airline_key"])
    )
    return paths.drop("length").withColumnsRenamed(_PATH_TO_ROUTE_COLUMNS)


def shortest_route_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest flown distance for each reachable airport pair, across all airlines."""
    flights = Star.read(spark, data_dir).flown.withColumnsRenamed(
        _ROUTE_TO_EDGE_COLUMNS
    )
    valid_flights = flights.filter(F.col("distance") > 0)
    edges = valid_flights.groupBy("source", "target").agg(
        F.min("distance").alias("weight")
    )
    return shortest_paths(Graphs.of(edges)).withColumnsRenamed(_PATH_TO_ROUTE_COLUMNS)
