"""All-pairs shortest paths."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.network.graphs import Graphs
from skymart.operators.materialize import cached
from skymart.session import new_scratch_path
from skymart.sources.tables import ParquetTable


def shortest_paths(graphs: Graphs) -> DataFrame:
    """Return the shortest path `length` from each `start` to every other reachable `end`.

    Edge weights must be positive. `legs` is the minimum hop count among paths of that length. Uses
    Bellman-Ford: each iteration extends the paths improved by the previous one, and writes only
    those that are shorter than all known paths for the same pair.
    """
    spark = graphs.links.sparkSession
    graph_keys = graphs.by
    pair_keys = [*graphs.by, "start", "end"]
    frontier = graphs.links.filter("source != target").selectExpr(
        *graph_keys,
        "source AS start",
        "target AS end",
        "bigint(weight) AS length",
        "1 AS legs",
    )
    scratch_dir = new_scratch_path(spark, "paths")
    paths_table = ParquetTable(
        spark, scratch_dir, frontier.schema.toNullable(), ("legs",)
    )
    with cached(
        graphs.links.withColumnRenamed("source", "end").repartition(*graph_keys, "end")
    ) as edges:
        legs = 1
        while paths_table.append_counted([legs], frontier)[legs]:
            known_paths = paths_table.read()
            candidates = (
                known_paths.filter(F.col("legs") == legs)
                .join(edges, [*graph_keys, "end"])
                .filter("start != target")
                .groupBy(*graph_keys, "start", F.col("target").alias("end"))
                .agg(F.min(F.col("length") + F.col("weight")).alias("length"))
            )
            join_conditions = [
                F.expr(f"new.`{name}` = old.`{name}`") for name in pair_keys
            ]
            join_conditions.append(F.col("old.length") <= F.col("new.length"))
            legs += 1
            frontier = (
                candidates.alias("new")
                .join(known_paths.alias("old"), join_conditions, "left_anti")
                .withColumn("legs", F.lit(legs))
            )
    # Each new path for a pair is strictly shorter, so min length and max legs come from the same row.
    aggregates = F.min("length").alias("length"), F.max("legs").alias("legs")
    return paths_table.read().groupBy(*pair_keys).agg(*aggregates)
