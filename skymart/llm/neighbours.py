"""Approximate nearest neighbour search with a hierarchical k-means tree (Muja and Lowe, 2009).

The tree is fitted on a bounded sample, and every row is then assigned to a leaf. Queries visit
leaves in best-bin-first order. The number of visits is calibrated by increasing it until a sample
of the queries reaches the target recall against exact search.

Rows are ordered by leaf and partitioned into shards of roughly equal size, so a skewed leaf is split
across tasks. Queries are routed to the shards that hold their leaves, in blocks of bounded size.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skymart.llm.batches import map_slices, map_values
from skymart.llm.hashing import find_runs, expand_ranges
from skymart.llm.sampling import bounded_sample
from skymart.operators.materialize import materialize, materialize_with_count

_KMEANS_ITERATIONS = 10
_MIN_SPLIT_SIZE = 8
_WIDENING_FACTOR = 1.1

# Maximum number of vector components a task holds in memory, for indexed rows and for queries.
_MAX_SHARD_VALUES = 2**17
_MAX_QUERY_VALUES = 2**21


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids**2).sum(axis=1) - 2 * points @ centroids.T).argmin(axis=1)


def _fit_kmeans(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Return up to `num_clusters` centroids, dropping empty clusters."""
    centroids = points[rng.choice(len(points), num_clusters, replace=False)]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _find_nearest_centroids(points, centroids)
        centroids = np.array(
            [
                points[assignments == cluster].mean(axis=0)
                for cluster in np.unique(assignments)
            ]
        )
    return centroids[np.unique(_find_nearest_centroids(points, centroids))]


@dataclass(frozen=True)
class KMeansTree:
    """A hierarchical k-means tree, with nodes numbered depth first from the root (0).

    `branches` maps each internal node to its children and their centroids.
    """

    branches: dict[int, tuple[list[int], np.ndarray]]
    size: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, branching: int, max_leaf_size: int, seed: int
    ) -> "KMeansTree":
        """Split nodes until each has at most `max_leaf_size` points or k-means finds no split."""
        rng, branches = np.random.default_rng(seed), {}
        stack, num_nodes = [(sample, [])], 0
        while stack:
            points, siblings = stack.pop()
            siblings.append(num_nodes)
            num_clusters = min(branching, math.ceil(len(points) / max_leaf_size))
            if (
                num_clusters > 1
                and len(centroids := _fit_kmeans(points, num_clusters, rng)) > 1
            ):
                assignments, children = _find_nearest_centroids(points, centroids), []
                branches[num_nodes] = children, centroids
                stack += [
                    (points[assignments == i], children)
                    for i in range(len(centroids))[::-1]
                ]
            num_nodes += 1
        return cls(branches, num_nodes)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        points = np.stack(vectors).astype(float)
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            leaves[indices] = node
            if node in self.branches and len(indices):
                children, centroids = self.branches[node]
                assignments = _find_nearest_centroids(points[indices], centroids)
                stack += [
                    (child, indices[assignments == i])
                    for i, child in enumerate(children)
                ]
        return leaves

    def best_bins_first(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves, always expanding the queued node with the centroid nearest the query."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if node not in self.branches:
                yield node
                continue
            children, centroids = self.branches[node]
            for entry in zip(
                ((centroids - query) ** 2).sum(axis=1).tolist(), children, strict=True
            ):
                heapq.heappush(queue, entry)


def _route_query(
    query: np.ndarray,
    tree: KMeansTree,
    bounds: np.ndarray,
    shard_rows: int,
    visits: int,
    k: int,
) -> list[tuple[int, np.ndarray]]:
    """Return the (shard, leaves) pairs to search, exceeding `visits` if needed to cover > `k` rows."""
    visited, row_count = [], 0
    for leaf in tree.best_bins_first(query):
        if len(visited) >= visits and row_count > k:
            break
        visited.append(leaf)
        row_count += bounds[leaf + 1] - bounds[leaf]
    leaves = np.sort(visited).astype(np.int32)
    first_shards = bounds[leaves] // shard_rows
    shard_counts = (bounds[leaves + 1] - 1) // shard_rows - first_shards + 1
    shards, leaves = expand_ranges(first_shards, shard_counts), np.repeat(
        leaves, shard_counts
    )
    return [
        (shards[start], leaves[start : start + length])
        for start, length in zip(*find_runs(shards), strict=True)
    ]


def _to_matrix(vectors: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return (
        vectors.combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, dimensions)
        .astype(float)
    )


def _search_shard(
    rows: pa.Table, queries: pa.Table, dimensions: int, k: int
) -> pa.Table:
    rows = rows.sort_by("leaf")
    ids = rows["id"].to_numpy()
    leaves = rows["leaf"].to_numpy()
    points = _to_matrix(rows["vector"], dimensions)
    query_ids = []
    neighbour_indices = []
    scores = []
    query_columns = (
        queries["id"].to_numpy(),
        _to_matrix(queries["vector"], dimensions),
        queries["leaves"],
    )
    for query_id, query, query_leaves in zip(*query_columns, strict=True):
        starts, ends = (
            np.searchsorted(leaves, query_leaves.values, side)
            for side in ("left", "right")
        )
        candidates = expand_ranges(starts, ends - starts)
        candidates = candidates[ids[candidates] != query_id]
        diffs = points[candidates]
        diffs -= query
        distances = np.sqrt(np.square(diffs, out=diffs).sum(axis=1))
        top_k = np.lexsort((ids[candidates], distances))[:k]
        query_ids += [query_id] * len(top_k)
        neighbour_indices += candidates[top_k].tolist()
        scores += distances[top_k].tolist()
    columns = (
        np.array(query_ids, np.int64),
        ids[neighbour_indices],
        np.array(scores, float),
        leaves[neighbour_indices],
    )
    return pa.table(list(columns), ["query_id", "vec_id", "score", "leaf"])


def _filter_valid_vectors(rows: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """Keep finite, non-zero vectors and deduplicate to one `vector` per non-null `id`."""
    rows = rows.select(
        F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("vector")
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    return rows.filter(is_valid).groupBy("id").agg(F.min("vector").alias("vector"))


@dataclass(frozen=True)
class TreeIndex:
    """An index of `rows` by `leaf`. Leaf `n` contains `bounds[n + 1] - bounds[n]` rows."""

    tree: KMeansTree
    rows: DataFrame
    bounds: np.ndarray
    dimensions: int
    columns: tuple[str, str]

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        vec_id: str = "vec_id",
        vector: str = "embedding",
        branching: int = 16,
        leaf_rows: int = 64,
        max_sample_values: int = 2**21,
        seed: int = 0,
    ) -> "TreeIndex":
        """Index all rows using a tree fitted on at most `max_sample_values` vector components.

        Rows with a null id are excluded, as are vectors that are null or zero, have a null or
        non-finite component, or differ from the most common length. Rows are deduplicated by id,
        keeping the vector that sorts first. Other columns are not read.
        """
        rows = materialize(_filter_valid_vectors(vectors, vec_id, vector))
        length_counts_df = rows.groupBy(F.size("vector").alias("length")).count()
        dimensions, row_count = length_counts_df.orderBy(
            F.desc("count"), "length"
        ).first() or (1, 0)
        rows = rows.filter(F.size("vector") == dimensions)

        max_sample_rows = max(max_sample_values // dimensions, 1)
        sample = bounded_sample(rows, "id", row_count, max_sample_rows, seed).toArrow()
        max_leaf_size = max(
            leaf_rows * len(sample) // max(row_count, 1), _MIN_SPLIT_SIZE
        )
        unique_points = np.unique(_to_matrix(sample["vector"], dimensions), axis=0)
        tree = KMeansTree.fit(unique_points, branching, max_leaf_size, seed)

        rows = materialize(
            rows.withColumn("leaf", map_slices(rows.vector, tree.leaves_of, "int"))
        )
        leaf_sizes = dict(rows.groupBy("leaf").count().collect())
        bounds = np.cumsum([0, *(leaf_sizes.get(node, 0) for node in range(tree.size))])
        return cls(tree, rows, bounds, dimensions, (vec_id, vector))

    def search(
        self, queries: DataFrame, k: int = 10, visits: int | None = None
    ) -> DataFrame:
        """Return each query's `k` approximate nearest neighbours.

        The output columns are `query_id`, `rank` (1-based), `vec_id` and `score`. The score is the
        exact Euclidean distance, with ties broken by lowest id. The row with the query's own id is
        excluded; if fewer than `k` other rows exist, all are returned. Queries use the same columns
        and validation rules as the indexed rows. An empty index or query set gives an empty result.
        The number of leaf `visits` is calibrated automatically if not provided.
        """
        visits = visits or self.calibrate(queries, k)
        return self._visit(
            *materialize_with_count(self._fitting(queries)), k, visits
        ).drop("leaf")

    def calibrate(
        self,
        queries: DataFrame,
        k: int = 10,
        recall: float = 0.95,
        max_queries: int = 200,
    ) -> int:
        """Return the leaf visits at which sample recall minus two standard errors reaches `recall`."""
        queries = self._fitting(queries)
        sample_df = materialize(
            bounded_sample(queries, "id", queries.count(), max_queries)
        )
        vectors_by_id = dict(sample_df.collect())
        exact_df = self._visit(sample_df, len(vectors_by_id), k, self.tree.size)
        visit_ranks = []
        for query_id, leaves in (
            exact_df.groupBy("query_id").agg(F.collect_list("leaf")).collect()
        ):
            visit_order = self.tree.best_bins_first(np.array(vectors_by_id[query_id]))
            rank_by_leaf = {leaf: rank for rank, leaf in enumerate(visit_order)}
            visit_ranks.append(np.array([rank_by_leaf[leaf] for leaf in leaves]))
        visits = 1
        while visit_ranks:
            recalls = np.array([(ranks < visits).mean() for ranks in visit_ranks])
            if recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls)) >= min(
                recall, 1
            ):
                break
            visits = math.ceil(visits * _WIDENING_FACTOR)
        return visits

    def _fitting(self, queries: DataFrame) -> DataFrame:
        return _filter_valid_vectors(queries, *self.columns).filter(
            F.size("vector") == self.dimensions
        )

    def _visit(
        self, queries: DataFrame, query_count: int, k: int, visits: int
    ) -> DataFrame:
        dimensions = self.dimensions
        shard_rows = max(_MAX_SHARD_VALUES // self.dimensions, 1)
        num_blocks = max(math.ceil(query_count * dimensions / _MAX_QUERY_VALUES), 1)
        route = partial(
            _route_query,
            tree=self.tree,
            bounds=self.bounds,
            shard_rows=shard_rows,
            visits=visits,
            k=k,
        )
        routes = map_values(
            queries.vector, route, "array<struct<shard: long, leaves: array<int>>>"
        )
        query_block = F.pmod(F.hash("id"), num_blocks).alias("block")
        grouped_queries = queries.select("*", query_block, F.inline(routes)).groupBy(
            "shard", "block"
        )

        bounds = F.from_json(F.lit(str(self.bounds.tolist())), "array<long>")
        leaf_start = bounds[F.col("leaf")]
        leaf_end = bounds[F.col("leaf") + 1]
        position = leaf_start + F.pmod(F.xxhash64("id"), leaf_end - leaf_start)
        sharded_rows = self.rows.withColumn("shard", F.floor(position / shard_rows))
        sharded_rows = sharded_rows.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
        )
        sharded_rows = sharded_rows.groupBy("shard", "block")

        candidates_df = sharded_rows.cogroup(grouped_queries).applyInArrow(
            lambda rows, query_batch: _search_shard(rows, query_batch, dimensions, k),
            "query_id long, vec_id long, score double, leaf int",
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        ranked_df = candidates_df.select(
            "query_id", rank.alias("rank"), "vec_id", "score", "leaf"
        )
        return ranked_df.filter(F.col("rank") <= k)
