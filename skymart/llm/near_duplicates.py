"""Group near-duplicate documents by the similarity of their TF-IDF weighted shingles.

Exact duplicates are removed first. The weighted MinHash signatures of the remaining texts are split
into LSH bands, and texts that collide in a band are compared by exact weighted Jaccard similarity.
Pairs that meet the threshold become edges, whose connected components are the duplicate classes.

Buckets are never expanded into all pairs. Each member is compared with the bucket's lowest-weight
member, the hub, which resolves a group of near duplicates in linear time. If members still belong
to different classes, those outside the largest class are compared with all other members, so no
match is lost. Both passes operate on tiles of bounded size, regardless of bucket size.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymart.llm.batches import map_values
from skymart.llm.expressions import digest, sanitise_text
from skymart.llm.hashing import expand_ranges
from skymart.llm.shingle_weights import build_shingle_vectors
from skymart.llm.weighted_minhash import band_keys, bands_needed
from skymart.network.components import component_labels
from skymart.network.graphs import Graphs
from skymart.operators.materialize import (
    broadcast_if_small,
    materialize,
    materialize_with_cleanup,
    materialize_with_count,
)

# Features per side of a tile. When the hub is the only probe, small tiles replicate little data.
_HUB_TILE = 2**14
_SQUARE_TILE = 2**15

# Weights are stored in single precision; rounding must not push a pair below the threshold.
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate matching settings. `miss_rate` is the LSH false negative rate at `threshold`."""

    threshold: float = 0.8
    shingle_words: int = 5
    band_rows: int = 5
    miss_rate: float = 1e-4


def _find_tile_edges(tile: pa.Table, threshold: float) -> pa.Table:
    """Compare a tile's probes with its members and return the edges that merge two classes."""
    nodes, total_weights, max_match_weights, labels, is_probe, is_member = (
        tile[name].to_numpy()
        for name in ("node", "weight", "reach", "label", "probe", "member")
    )
    features, weights = tile["vector"].combine_chunks().flatten()
    sizes = features.value_lengths().to_numpy()
    weights = weights.flatten().to_numpy()
    starts = np.cumsum(sizes) - sizes
    unique_features, feature_indices = np.unique(
        features.flatten().to_numpy(), return_inverse=True
    )
    dense_probe = np.zeros(len(unique_features))
    labels = labels.copy()
    edges = []
    for probe in np.flatnonzero(is_probe):
        in_weight_range = (total_weights <= max_match_weights[probe]) & (
            total_weights[probe] <= max_match_weights
        )
        candidates = np.flatnonzero(
            is_member & in_weight_range & (labels != labels[probe])
        )
        probe_slice = slice(starts[probe], starts[probe] + sizes[probe])
        positions = expand_ranges(starts[candidates], sizes[candidates])
        dense_probe[feature_indices[probe_slice]] = weights[probe_slice]
        min_weights = np.minimum(
            dense_probe[feature_indices[positions]], weights[positions]
        )
        dense_probe[feature_indices[probe_slice]] = 0
        overlap = np.add.reduceat(
            min_weights, np.cumsum(sizes[candidates]) - sizes[candidates]
        )
        matches = candidates[
            overlap
            >= threshold * (total_weights[probe] + total_weights[candidates] - overlap)
        ]
        merged_labels, first_indices = np.unique(labels[matches], return_index=True)
        labels[np.isin(labels, merged_labels)] = labels[probe]
        edges += [(nodes[probe], node) for node in nodes[matches[first_indices]]]
    sources, targets = np.array(edges, np.int64).reshape(-1, 2).T.copy()
    return pa.table({"source": sources, "target": targets})


def _find_edges(
    stars_df: DataFrame, vectors_df: DataFrame, threshold: float, tile_side: int
) -> DataFrame:
    """Find edges in each `hub`'s star by comparing every `probe` with nodes of another `label`."""

    def count_tiles(size: Column) -> Column:
        return F.ceil(F.sum(size) / tile_side)

    def make_tile_key(row: Column, column: Column) -> Column:
        return F.struct(row.alias("row"), column.alias("column"))

    grids_df = stars_df.groupBy("hub").agg(
        count_tiles(F.when(F.col("probe"), F.col("size"))).alias("rows"),
        count_tiles(F.col("size")).alias("columns"),
        F.count("*").alias("nodes"),
    )
    grid_shape = F.col("rows"), F.col("columns")
    node_row, node_column = (F.pmod(F.xxhash64("node"), dim) for dim in grid_shape)
    all_rows, all_columns = (F.sequence(F.lit(0), dim - 1) for dim in grid_shape)
    member_tiles = F.transform(all_rows, lambda row: make_tile_key(row, node_column))
    probe_tiles = F.transform(
        all_columns, lambda column: make_tile_key(node_row, column)
    )
    tiles = F.when(F.col("probe"), F.array_union(member_tiles, probe_tiles)).otherwise(
        member_tiles
    )
    return (
        stars_df.join(broadcast_if_small(grids_df.filter("nodes > 1")), "hub")
        .join(vectors_df.select("node", "weight", "reach", "vector"), "node")
        .select("*", F.inline(tiles))
        .withColumn("probe", F.col("probe") & (F.col("row") == node_row))
        .withColumn("member", F.col("column") == node_column)
        .groupBy("hub", "row", "column")
        .applyInArrow(
            lambda tile: _find_tile_edges(tile, threshold), "source long, target long"
        )
    )


def _build_candidate_stars(vectors_df: DataFrame) -> DataFrame:
    """Pair each hub with its buckets' members, pruning those whose weight bound rules out a match."""
    banded_df = vectors_df.select(
        "node", "weight", "reach", "size", F.explode("bands").alias("band")
    )
    hubs_df = (
        banded_df.groupBy("band")
        .agg(
            F.min(F.struct("weight", "node")).alias("lightest"),
            F.count("*").alias("members"),
        )
        .filter("members > 1")
        .selectExpr("band", "lightest.node AS hub", "lightest.weight AS hub_weight")
    )
    members_df = banded_df.join(materialize(hubs_df), "band").filter(
        "reach >= hub_weight OR node = hub"
    )
    return materialize(members_df.select("hub", "node", "size").distinct())


def _filter_unresolved_stars(
    stars_df: DataFrame, components_df: DataFrame
) -> DataFrame:
    """Return stars that span multiple classes, marking members outside the largest as probes."""
    members_df = stars_df.filter("node != hub").join(components_df, "node", "left")
    members_df = members_df.selectExpr(
        "hub", "node", "size", "coalesce(component, node) AS label"
    )
    largest_class_df = (
        members_df.groupBy("hub", "label")
        .count()
        .groupBy("hub")
        .agg(
            F.max(F.struct("count", "label")).label.alias("largest"),
            F.count("*").alias("labels"),
        )
        .filter("labels > 1")
    )
    unresolved_df = members_df.join(broadcast_if_small(largest_class_df), "hub")
    return unresolved_df.selectExpr(
        "hub", "node", "size", "label", "label != largest AS probe"
    )


def _find_text_components(
    vectors_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the connected `component` of each `node` that has at least one edge."""
    threshold = similarity.threshold - _ROUNDING_TOLERANCE
    band_rows = similarity.band_rows
    num_bands = bands_needed(similarity.threshold**band_rows, similarity.miss_rate)
    lsh_keys = map_values(
        F.col("vector"),
        partial(band_keys, bands=num_bands, rows=band_rows),
        "array<long>",
    )
    # Overlap is at most `shared`, which bounds both the similarity and a match's weight (`reach`).
    vectors_df = materialize(
        vectors_df.filter(F.col("shared") > threshold * F.col("weight"))
        .withColumn("reach", F.col("shared") * (1 + 1 / threshold) - F.col("weight"))
        .withColumn("size", F.size("vector.features"))
        .withColumn("bands", lsh_keys)
    )
    stars_df = _build_candidate_stars(vectors_df)
    hub_pass_df = stars_df.selectExpr("*", "node AS label", "node = hub AS probe")
    components_df = component_labels(
        Graphs.of(_find_edges(hub_pass_df, vectors_df, threshold, _HUB_TILE))
    )
    extra_edges_df = _find_edges(
        _filter_unresolved_stars(stars_df, components_df),
        vectors_df,
        threshold,
        _SQUARE_TILE,
    )
    extra_edges_df, edge_count = materialize_with_count(extra_edges_df)
    return (
        component_labels(Graphs(extra_edges_df.union(components_df)))
        if edge_count
        else components_df
    )


def _assign_class_ids(
    docs: DataFrame, similarity: SimilarityConfig, doc_id: str, text: str
) -> DataFrame:
    """Return each row's `doc`, `digest` and `class_id`. A text's `node` is its lowest document id."""
    texts_df = docs.select(
        F.col(doc_id).cast("long").alias("doc"), sanitise_text(text).alias("text")
    )
    texts_df = texts_df.withColumn("digest", digest(F.col("text")))
    digests_df = materialize(
        texts_df.select("doc", "digest", F.octet_length("text").alias("bytes"))
    )
    distinct_texts = digests_df.filter("doc IS NOT NULL").groupBy("digest", "bytes")
    distinct_texts = distinct_texts.agg(
        F.min("doc").alias("node"), F.count("*").alias("rows")
    )
    text_count, total_bytes = distinct_texts.agg(
        F.count("*"), F.zeroifnull(F.sum("bytes"))
    ).first()
    duplicates_df = broadcast_if_small(
        distinct_texts.filter("rows > 1").select("digest", "node")
    )

    valid_df = texts_df.filter("doc IS NOT NULL")
    unique_df = valid_df.join(duplicates_df, "digest", "left_anti").selectExpr(
        "doc AS node", "text"
    )
    canonical_df = (
        valid_df.join(duplicates_df, "digest")
        .filter("doc = node")
        .select("node", "text")
        .distinct()
    )

    def compute_components() -> DataFrame:
        vectors_df = build_shingle_vectors(
            unique_df.union(canonical_df),
            text_count,
            total_bytes,
            similarity.shingle_words,
        )
        return _find_text_components(vectors_df, similarity)

    return (
        digests_df.join(duplicates_df, "digest", "left")
        .withColumn("node", F.nvl2("doc", F.coalesce("node", "doc"), F.lit(None)))
        .join(materialize_with_cleanup(compute_components), "node", "left")
        .selectExpr("doc", "digest", "coalesce(component, node) AS class_id")
    )


def find_duplicate_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's integer id and `class_id`, the lowest id among its exact and near duplicates.

    Document frequencies are computed over distinct texts. Null and empty texts are duplicates of
    each other, a text without words can only have exact duplicates, and a text shorter than a
    shingle forms a single shingle. Rows with a null id are excluded from matching and get a null
    class. Duplicate rows are preserved in the result, and different texts with the same id are
    matched as one document. Other columns are not read. Memory use scales only with the longest text.
    """
    classified_df = _assign_class_ids(docs, similarity, doc_id, text)
    return classified_df.select(F.col("doc").alias(doc_id), "class_id")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep rows whose id is null or equals their `class_id` from `find_duplicate_classes`.

    All columns are preserved, regardless of their names. Rows with the same id and text are
    deduplicated to one row.
    """
    decisions_df = (
        _assign_class_ids(docs, similarity, doc_id, text)
        .groupBy("doc", "digest", F.expr("doc = class_id AS stays"))
        .count()
        .filter("doc IS NOT NULL AND (NOT stays OR count > 1)")
    )
    decisions_df = broadcast_if_small(decisions_df.drop("count"))
    join_keys = ["doc", "digest"]
    keyed_df = docs.select(
        F.col(doc_id).cast("long").alias("doc"),
        digest(sanitise_text(text)).alias("digest"),
        F.struct("*").alias("row"),
    )
    duplicate_groups = keyed_df.join(
        decisions_df.filter("stays"), join_keys, "left_semi"
    ).groupBy(*join_keys)
    deduplicated_df = duplicate_groups.agg(
        F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    )
    return (
        keyed_df.join(decisions_df, join_keys, "left_anti")
        .unionByName(deduplicated_df)
        .select("row.*")
    )
