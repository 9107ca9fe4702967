import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import regex

from skymart.llm import near_duplicates, shingle_weights
from skymart.llm.near_duplicates import drop_near_duplicates, find_duplicate_classes
from skymart.llm.queries import near_duplicate_classes
from skymart.llm.weighted_minhash import bands_needed, compute_minhash_samples
from skymart.operators.materialize import BROADCAST_LIMIT_SETTING
from tests.llm.support import documents, make_edge_case_documents, generate_text
from tests.support import make_df, collect_sorted, read_table_rows


def brute_force_clusters(texts: dict[int, str]) -> list[tuple[int, int]]:
    """Compare all texts that share a shingle and label each id with its cluster's minimum id."""
    ids_by_text = defaultdict(set)
    shingle_counts = {}
    inverted_index = defaultdict(list)
    for doc_id, text in texts.items():
        ids_by_text[text].add(doc_id)
    for text in ids_by_text:
        words = regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower())
        starts = range(max(len(words) - 4, bool(words)))
        shingle_counts[text] = Counter(
            tuple(words[start : start + 5]) for start in starts
        )
        for shingle in shingle_counts[text]:
            inverted_index[shingle].append(text)

    def tf_idf(shingle, count):
        return (1 + math.log(count)) * (
            2 - math.log(len(inverted_index[shingle]), len(ids_by_text))
        )

    vectors = {
        text: {s: tf_idf(s, n) for s, n in counts.items()}
        for text, counts in shingle_counts.items()
    }
    totals = {text: sum(vector.values()) for text, vector in vectors.items()}
    clusters = {text: {text} for text in ids_by_text}
    posting_lists = set(map(tuple, inverted_index.values()))
    for a, b in {
        pair for postings in posting_lists for pair in combinations(postings, 2)
    }:
        overlap = sum(
            min(vectors[a][s], vectors[b][s]) for s in vectors[a].keys() & vectors[b]
        )
        if overlap >= 0.8 * (totals[a] + totals[b] - overlap) and b not in clusters[a]:
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return sorted(
        (i, min(min(ids_by_text[member]) for member in clusters[text]))
        for i, text in texts.items()
    )


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    """Replace random words, using few positions and replacements so that copies share edits."""
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(0, len(words), 6)] = rng.choice(["x", "y"])
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus() -> list[str]:
    """Build many near-threshold variants, a chain, pairs, repetitive texts and a shared passage."""
    rng = random.Random(5)
    texts = [
        apply_random_edits(generate_text(0, 90), rng.randrange(5), rng)
        for _ in range(150)
    ]
    chain_words = generate_text(1, 400).split()
    texts += [" ".join(chain_words[start : start + 120]) for start in range(0, 200, 10)]
    for seed in range(2, 40):
        texts += [
            apply_random_edits(generate_text(seed, 100), num_edits, rng)
            for num_edits in (0, seed % 4)
        ]
    texts += [
        f"{generate_text(40, 12)} " * repeats for repeats in (1, 2, 3, 4, 9, 10, 40)
    ]
    texts += [
        f"{generate_text(seed, 50)} {generate_text(41, 60)}" for seed in range(42, 90)
    ]
    texts += ["One two.", "one, TWO", "two one"]
    return rng.sample(texts, len(texts))


def test_minhash_collision_rate_approximates_weighted_jaccard_similarity():
    rng = np.random.default_rng(0)
    features = rng.integers(-(2**62), 2**62, 300)
    weights_a = rng.uniform(0.1, 9, 300).astype(np.float32)
    for keep_rate in (1.0, 0.9, 0.4):
        scale_factors = rng.uniform(0.7, 1.4, 300) * (rng.random(300) < keep_rate)
        weights_b = (weights_a * scale_factors).astype(np.float32)
        collisions = compute_minhash_samples(
            features, weights_a, 5000
        ) == compute_minhash_samples(features[::-1], weights_b[::-1], 5000)
        similarity = (
            np.minimum(weights_a, weights_b).sum()
            / np.maximum(weights_a, weights_b).sum()
        )
        assert collisions.mean() == pytest.approx(similarity, abs=0.02)


def test_band_count_is_minimal_for_target_false_negative_rate():
    num_bands = bands_needed(0.8**5, 1e-4)
    assert (1 - 0.8**5) ** num_bands <= 1e-4 < (1 - 0.8**5) ** (num_bands - 1)


def test_clusters_match_brute_force(spark, corpus):
    expected = brute_force_clusters(dict(enumerate(corpus)))
    assert 100 < len({label for _, label in expected}) < len(set(corpus)) - 50
    assert (
        collect_sorted(find_duplicate_classes(documents(spark, corpus).coalesce(2)))
        == expected
    )


def test_clusters_are_unchanged_with_small_tiles_and_broadcast_disabled(
    spark, corpus, monkeypatch, set_conf
):
    monkeypatch.setattr(near_duplicates, "_HUB_TILE", 700)
    monkeypatch.setattr(near_duplicates, "_SQUARE_TILE", 700)
    monkeypatch.setattr(shingle_weights, "_CROWD", 2)
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf(BROADCAST_LIMIT_SETTING, "0")
    expected = brute_force_clusters(dict(enumerate(corpus)))
    assert collect_sorted(find_duplicate_classes(documents(spark, corpus))) == expected


def test_documents_table_clusters_match_brute_force(spark, folders):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_table_rows(folders["medium"], "documents")
    }
    assert collect_sorted(
        near_duplicate_classes(spark, folders["medium"])
    ) == brute_force_clusters(texts)


def test_edge_case_rows_have_well_defined_clusters(spark):
    min_id, max_id = -(2**63), 2**63 - 1
    assert collect_sorted(find_duplicate_classes(make_edge_case_documents(spark))) == [
        *[
            (min_id, min_id),
            (1, 1),
            (2, 1),
            (3, 3),
            (4, 4),
            (5, 5),
            (5, 5),
            (max_id, max_id),
        ],
        *[(None, None)] * 2,
    ]


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(spark):
    docs_df = make_edge_case_documents(spark)
    near_duplicate_df = make_df(
        spark, "doc_id long, text string", [(6, generate_text(2, 40) + " more")]
    )
    deduplicated_df = drop_near_duplicates(
        docs_df.unionByName(near_duplicate_df, allowMissingColumns=True)
    )
    assert deduplicated_df.dtypes == docs_df.dtypes
    ids = [doc_id for (doc_id,) in collect_sorted(deduplicated_df, "doc_id")]
    assert ids == [-(2**63), 1, 3, 4, 5, 2**63 - 1, None, None]


def test_empty_input_returns_no_clusters(spark):
    assert find_duplicate_classes(documents(spark, [])).collect() == []
