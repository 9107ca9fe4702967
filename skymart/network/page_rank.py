"""Weighted PageRank (Brin and Page, 1998)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.network.graphs import Graphs
from skymart.operators.materialize import delete_materialized, materialize


def page_rank(graphs: Graphs, iterations: int = 20, damping: float = 0.85) -> DataFrame:
    """Compute each node's `score` over a fixed number of iterations. Scores sum to 1 per graph.

    A node distributes its score in proportion to the `weight` of its outgoing edges. A dangling
    node, which has no outgoing edges, distributes it uniformly across all nodes.
    """
    graph_keys = list(graphs.by)
    node_keys = [*graphs.by, "node"]
    out_weights = graphs.links.groupBy(*graph_keys, "source").agg(
        F.sum("weight").alias("outgoing")
    )
    transitions = materialize(
        graphs.links.join(out_weights, [*graph_keys, "source"]).selectExpr(
            *graph_keys, "source AS node", "target", "weight / outgoing AS share"
        )
    )
    nodes = (
        graphs.both_ways()
        .groupBy(*node_keys)
        .agg((~F.bool_or("forward")).alias("dead_end"))
    )
    nodes = materialize(nodes.join(nodes.groupBy(*graph_keys).count(), graph_keys))

    uniform = 1 / F.col("count")
    scores = materialize(nodes.withColumn("score", uniform))
    for _ in range(iterations):
        contributions = (
            scores.join(transitions, node_keys)
            .groupBy(*graph_keys, F.col("target").alias("node"))
            .agg(F.sum(F.col("score") * F.col("share")).alias("passed"))
        )
        dangling_mass = (
            scores.filter("dead_end")
            .groupBy(*graph_keys)
            .agg(F.sum("score").alias("stranded"))
        )
        incoming = F.zeroifnull("passed") + F.zeroifnull("stranded") * uniform
        previous_scores = scores
        scores = materialize(
            nodes.join(contributions, node_keys, "left")
            .join(dangling_mass, graph_keys, "left")
            .select(
                *nodes.columns,
                ((1 - damping) * uniform + damping * incoming).alias("score")
            )
        )
        delete_materialized(previous_scores)
    return scores.select(*node_keys, "score")
