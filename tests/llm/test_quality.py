import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from skymart.llm.quality import (
    estimate_prior,
    fit_quality_model,
    score_quality,
    extract_text_features,
)
from skymart.llm.queries import document_quality
from skymart.sources.tables import read_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows, collect_sorted, read_table_rows


@pytest.fixture(scope="module")
def model(spark):
    # The low-quality text is synthetic: uppercased prose with "$$" after each word.
    clean_texts = [generate_text(seed, 20 + seed % 100) for seed in range(600)]
    noisy_texts = [text.upper().replace(" ", "$$ ") for text in clean_texts[:130]]
    return fit_quality_model(
        documents(spark, clean_texts[:300]),
        documents(spark, clean_texts[300:] + noisy_texts),
    )


@pytest.mark.parametrize("prior", [0.2, 0.5, 0.85])
def test_estimates_class_prior_without_negative_labels(prior):
    rng = np.random.default_rng(1)
    positive, unlabelled = rng.normal(size=(2, 4000, 3))
    unlabelled[rng.random(4000) > prior] += 3
    assert estimate_prior(positive, unlabelled, rng) == pytest.approx(prior, abs=0.04)


def test_learns_to_detect_low_quality_text_from_unlabelled_data(model):
    clean_text = generate_text(1000, 80)
    clean_score, noisy_score = model.scores(
        [clean_text, clean_text.upper().replace(" ", "$$ ")]
    )
    assert model.prior == pytest.approx(0.7, abs=0.06)
    assert noisy_score < 0.1 and clean_score > 0.9


def test_noise_at_end_of_long_text_lowers_score(model):
    clean_text = generate_text(1001, 200)
    assert (
        model.scores([clean_text + clean_text.upper().replace(" ", "$$ ") * 30])[0]
        < 0.3
    )


def test_features_are_independent_of_batching():
    texts = ["a a", "a b a b a b", "", "b"]
    unbatched_features = np.vstack([extract_text_features([text]) for text in texts])
    assert extract_text_features(texts) == pytest.approx(unbatched_features)


def test_classifies_held_out_documents_without_label_leakage(spark, folders, tmp_path):
    true_labels = {
        row["doc_id"]: row["quality"]
        for row in read_table_rows(folders["medium"], "labels")
    }
    rows = document_quality(spark, folders["medium"]).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    for label, min_recall in ((1, 0.98), (0, 0.9)):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean(np.equal(predictions, label)) >= min_recall

    is_held_out = F.col("doc_id").isin([row.doc_id for row in rows if row.held_out])
    labels_df = read_table(spark, folders["medium"], "labels")
    labels_df = labels_df.filter(is_held_out | (F.col("quality") == 1))
    flipped_label = F.when(is_held_out, 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df = read_table(spark, folders["medium"], "documents")
    docs_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(document_quality(spark, str(tmp_path)).collect(), rows)


def test_scores_edge_case_documents(spark):
    docs_df = make_edge_case_documents(spark)
    scored_df = score_quality(
        docs_df, fit_quality_model(docs_df, docs_df), output="score"
    )
    assert scored_df.columns == docs_df.columns
    rows = scored_df.collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(0 <= row.score <= bool((row.text or "").strip()) for row in rows)


def test_score_is_neutral_without_positive_examples(spark):
    empty_df = documents(spark, [])
    docs_df = documents(spark, ["Any text."])
    assert collect_sorted(
        score_quality(docs_df, fit_quality_model(empty_df, docs_df)), "quality_score"
    ) == [(0.5,)]
    assert (
        score_quality(empty_df, fit_quality_model(empty_df, empty_df)).collect() == []
    )
