"""Connected components, treating edges as undirected."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.network.graphs import Graphs
from skymart.operators.materialize import (
    delete_materialized,
    materialize,
    materialize_with_count,
)


def component_labels(graphs: Graphs) -> DataFrame:
    """Label each `node` with the smallest node id reachable from it, as `component`.

    Each iteration propagates the smaller label of an edge to both endpoints and to the nodes that
    label them. Pointer jumping then replaces each label with that label's own label, so a long
    chain converges in a few iterations rather than one per edge. Joins that may have a hot key run
    between materialized tables, which lets Spark split the skewed partitions.
    """
    graph_keys = graphs.by
    node_keys = [*graphs.by, "node"]
    component_keys = [*graphs.by, "component"]
    edges = graphs.both_ways()
    initial_label = F.min(F.least("node", "neighbour")).alias("component")
    labels = materialize(edges.groupBy(*node_keys).agg(initial_label))
    while True:
        updates, update_count = materialize_with_count(
            edges.join(
                labels.toDF(*graph_keys, "neighbour", "offer"),
                [*graph_keys, "neighbour"],
            )
            .groupBy(*node_keys)
            .agg(F.min("offer").alias("offer"))
            .join(labels, node_keys)
            .filter(F.col("offer") < F.col("component"))
        )
        if not update_count:
            return labels
        merged = materialize(
            labels.union(updates.select(*node_keys, "offer"))
            .union(updates.select(*component_keys, "offer"))
            .groupBy(*node_keys)
            .agg(F.min("component").alias("component"))
        )
        join_keys = [*graph_keys, "via"]
        compressed = merged.toDF(*node_keys, "via").join(
            merged.toDF(*join_keys, "component"), join_keys
        )
        previous_labels = labels
        labels = materialize(compressed.select(*node_keys, "component"))
        delete_materialized(previous_labels, updates, merged)


def connected_components(graphs: Graphs) -> DataFrame:
    """Return the result of `component_labels` with a `component_size` column."""
    labels = component_labels(graphs)
    component_keys = [*graphs.by, "component"]
    sizes = labels.groupBy(*component_keys).agg(F.count("*").alias("component_size"))
    return labels.join(sizes, component_keys).select(
        *graphs.by, "node", "component", "component_size"
    )
