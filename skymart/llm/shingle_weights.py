"""TF-IDF weights for word shingles, using exact document frequencies over the whole corpus.

Most shingles occur in only one text and cannot contribute to an intersection. They are dropped
right after counting, and their combined weight is kept as a single feature unique to that text.
This preserves weighted Jaccard similarity and leaves far less data to shuffle, sample and compare.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymart.llm.batches import configure_arrow_batch_size, iter_slices
from skymart.llm.hashing import Words, ngram_hashes, splitmix64, find_runs
from skymart.operators.materialize import broadcast_if_small, materialize

# One posting per (shingle, text) pair. `holders` is its contribution to the document frequency.
_POSTING_DTYPE = np.dtype(
    [("shingle", "<i8"), ("node", "<i8"), ("tf", "<f4"), ("holders", "<i4")]
)
_COUNTED_POSTINGS_SCHEMA = (
    "shingle bigint, node bigint, tf float, holders int, df bigint"
)

# Sentinel shingle value for the posting that stores the sum of a text's term frequencies.
_TOTAL_SENTINEL = 0

_POSTINGS_PER_BLOCK = 2**18
_BUCKET_BYTES = 2**22
_CROWD = 16


def hash_shingles(texts: Sequence[str], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's positive 56-bit hash and the index of its text.

    A text with at least one but fewer than `length` words is treated as a single shingle.
    """
    words = Words.of(texts)
    hashes, first_word_indices = words.grams(length)
    word_counts = np.diff(words.bounds)
    short_text_indices = np.flatnonzero((word_counts > 0) & (word_counts < length))
    short_text_hashes = (
        ngram_hashes(words.in_text(i), word_counts[i]) for i in short_text_indices
    )
    truncated_hashes = (
        np.concatenate([hashes, *short_text_hashes]) >> np.uint64(8)
    ).view(np.int64)
    return np.maximum(truncated_hashes, 1), np.concatenate(
        [words.owners[first_word_indices], short_text_indices]
    )


def _build_postings(batch: pa.RecordBatch, length: int) -> np.ndarray:
    nodes = batch["node"].to_numpy()
    shingles, text_indices = hash_shingles(
        batch["text"].to_numpy(zero_copy_only=False), length
    )
    order = np.argsort(
        splitmix64(shingles.view(np.uint64)) + text_indices.view(np.uint64)
    )
    shingles = shingles[order]
    text_indices = text_indices[order]
    starts, counts = find_runs(shingles, text_indices)
    tf = (1 + np.log(counts)).astype(np.float32)
    postings = np.empty(len(starts) + len(nodes), _POSTING_DTYPE)
    postings["shingle"] = np.concatenate(
        [shingles[starts], np.full(len(nodes), _TOTAL_SENTINEL)]
    )
    postings["node"] = np.concatenate([nodes[text_indices[starts]], nodes])
    postings["tf"] = np.concatenate(
        [tf, np.bincount(text_indices[starts], tf, len(nodes))]
    )
    postings["holders"] = postings["shingle"] != _TOTAL_SENTINEL
    return postings


def _pack_postings_by_bucket(postings: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Hash-partition a block's postings by shingle and pack them into one binary value per bucket.

    Hot shingles are pre-aggregated to avoid skew: one posting carries the count for the whole block
    to the shingle's bucket, and the rest are partitioned by text instead.
    """
    shingles = postings["shingle"]
    doc_counts = postings["holders"]
    order = np.argsort(shingles)
    starts, counts = find_runs(shingles[order])
    is_hot = (counts > _CROWD) & (shingles[order[starts]] != _TOTAL_SENTINEL)
    doc_counts[order[np.repeat(is_hot, counts)]] = 0
    doc_counts[order[starts[is_hot]]] = counts[is_hot]

    bucket_ids = (
        splitmix64(np.where(doc_counts > 0, shingles, postings["node"]).view(np.uint64))
        % buckets
    )
    order = np.argsort(bucket_ids.astype(np.min_scalar_type(buckets)), kind="stable")
    starts, _ = find_runs(bucket_ids[order])
    # Transpose the bytes (byte stream split) so that every field except the hashes compresses well.
    posting_bytes = (
        postings.view(np.uint8).reshape(-1, _POSTING_DTYPE.itemsize).take(order, axis=0)
    )
    packed = [chunk.T.tobytes() for chunk in np.split(posting_bytes, starts[1:])]
    return pa.record_batch(
        {"bucket": bucket_ids[order[starts]].astype(np.int64), "cell": packed}
    )


def _partition_postings(
    batches: Iterator[pa.RecordBatch], length: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    block = []
    for batch_slice in iter_slices(batches):
        block.append(_build_postings(batch_slice, length))
        if sum(map(len, block)) >= _POSTINGS_PER_BLOCK:
            yield _pack_postings_by_bucket(np.concatenate(block), buckets)
            block = []
    if block:
        yield _pack_postings_by_bucket(np.concatenate(block), buckets)


def _count_document_frequencies(bucket: pa.Table) -> pa.Table:
    """Add document frequency (`df`) to a bucket's postings and drop shingles unique to one text.

    Hot-shingle postings that were partitioned by text get their correct `df` from a later join.
    """
    chunks = (np.frombuffer(cell.as_buffer(), np.uint8) for cell in bucket["cell"])
    posting_bytes = np.concatenate(
        [chunk.reshape(_POSTING_DTYPE.itemsize, -1).T.ravel() for chunk in chunks]
    )
    postings = posting_bytes.view(_POSTING_DTYPE)
    order = np.argsort(postings["shingle"])
    doc_counts = postings["holders"][order]
    starts, counts = find_runs(postings["shingle"][order])
    df = np.repeat(np.add.reduceat(doc_counts, starts, dtype=np.int64), counts)
    keep_mask = (df > 1) | (doc_counts == 0)
    filtered = postings[order[keep_mask]]
    return pa.table(
        {name: filtered[name].copy() for name in _POSTING_DTYPE.names}
        | {"df": df[keep_mask]}
    )


def inverse_document_frequency(df: Column, num_texts: int) -> Column:
    """Return log(num_texts / df), rescaled from 1 (shingle in every text) to 2 (in a single text).

    Without the lower bound, shingles shared by many duplicates would have negligible weight next to
    their small differences, and the largest near-duplicate clusters would go undetected.
    """
    return 2 - F.log(df) / math.log(max(num_texts, 2))


def build_shingle_vectors(
    texts: DataFrame, num_texts: int, size: int, length: int
) -> DataFrame:
    """Build TF-IDF shingle vectors for `num_texts` texts (`node`, `text`) totalling `size` bytes.

    A shingle that occurs n times has weight (1 + ln n) times its `inverse_document_frequency`. Each
    `node` gets its total `weight`, the portion `shared` with other texts, and a `vector` of
    `features` and their `weights`.
    """
    configure_arrow_batch_size(texts.sparkSession)
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(math.ceil(size / _BUCKET_BYTES), 3 * num_partitions)
    partition_fn = partial(_partition_postings, length=length, buckets=buckets)
    # Sort so that a retried task forms the same blocks and assigns postings to the same buckets.
    packed_postings = texts.sortWithinPartitions("node", "text").mapInArrow(
        partition_fn, "bucket long, cell binary"
    )
    counted_postings = materialize(
        packed_postings.groupBy("bucket").applyInArrow(
            _count_document_frequencies, _COUNTED_POSTINGS_SCHEMA
        )
    )

    hot_shingles = (
        counted_postings.filter("holders > 1")
        .selectExpr("shingle", "df AS crowd")
        .distinct()
    )
    postings = counted_postings.join(
        broadcast_if_small(hot_shingles), "shingle", "left"
    )

    tf = F.col("tf").cast("double")
    is_total = F.col("shingle") == _TOTAL_SENTINEL
    weight = F.when(
        ~is_total, tf * inverse_document_frequency(F.coalesce("crowd", "df"), num_texts)
    )
    singleton_tf = F.sum(F.when(is_total, tf).otherwise(-tf))
    node_features = postings.groupBy("node").agg(
        F.collect_list(F.when(~is_total, F.col("shingle"))).alias("features"),
        F.collect_list(weight.cast("float")).alias("weights"),
        F.zeroifnull(F.sum(weight)).alias("shared"),
        F.greatest(
            singleton_tf * inverse_document_frequency(F.lit(1), num_texts), F.lit(0.0)
        ).alias("private"),
    )
    singleton_feature = F.xxhash64("node").bitwiseOR(F.lit(-(2**63)))
    vector = F.struct(
        F.array_append("features", singleton_feature).alias("features"),
        F.array_append("weights", F.col("private").cast("float")).alias("weights"),
    )
    total_weight = F.col("shared") + F.col("private")
    return node_features.select(
        "node", "shared", total_weight.alias("weight"), vector.alias("vector")
    )
