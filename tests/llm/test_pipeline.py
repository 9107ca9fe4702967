import struct

from pyspark.sql import functions as F

import corpus_pipeline
from skymart.llm.bpe import Tokenizer, read_ranks
from skymart.llm.queries import VOCABULARY_FILE
from skymart.operators.materialize import materialize
from skymart.sources.tables import read_table
from tests.llm.support import make_edge_case_documents
from tests.support import make_df, read_table_rows


def test_each_stage_handles_injected_cases_and_keeps_clean_documents(spark, folders):
    input_dir = folders["medium"]
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(input_dir, "documents")
    }
    high_quality_texts = [
        texts[row["doc_id"]]
        for row in read_table_rows(input_dir, "labels")
        if row["quality"]
    ]
    inner_sentences = (
        part for text in high_quality_texts for part in text.split(". ")[1:-1]
    )
    sentences = [part for part in inner_sentences if part.replace(" ", "").isalpha()]
    clean_texts = [". ".join(sentences[offset::97][:30]) + "." for offset in range(4)]
    # The low-quality text and the email address are synthetic test data.
    injected_docs = {
        10_000: clean_texts[0],
        10_001: clean_texts[0],
        10_002: clean_texts[0] + " One more.",
        10_003: "### ".join(clean_texts[1].split()),
        10_004: f"{clean_texts[2]} {read_table_rows(input_dir, 'benchmark')[0]['text']}",
        10_005: f"{clean_texts[3]} jo@example.org",
    }
    docs_df = read_table(spark, input_dir, "documents").filter("doc_id > 5")
    for extra_df in (
        make_edge_case_documents(spark),
        make_df(spark, "doc_id long, text string", injected_docs.items()),
    ):
        docs_df = docs_df.unionByName(extra_df, allowMissingColumns=True)

    input_dtypes = docs_df.dtypes
    retained_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, input_dir))
        injected_df = docs_df.filter(F.col("doc_id").isin(*injected_docs))
        retained_by_stage[name] = {row.doc_id: row for row in injected_df.collect()}
    assert {
        name: sorted(doc_id - 10_000 for doc_id in rows)
        for name, rows in retained_by_stage.items()
    } == {
        "quality": [0, 1, 2, 4, 5],
        "near_duplicates": [0, 4, 5],
        "decontamination": [0, 5],
        "personal_data": [0, 5],
        "tokens": [0, 5],
    }
    tokenizer = Tokenizer(read_ranks(VOCABULARY_FILE))
    for doc_id, text in (
        (10_000, clean_texts[0]),
        (10_005, f"{clean_texts[3]} <EMAIL>"),
    ):
        row, ids = retained_by_stage["tokens"][doc_id], tokenizer.ids_of(text)
        assert (row.text, row.n_chars, row.n_tokens) == (text, len(text), len(ids))
        assert row.token_ids == struct.pack(f"<{len(ids)}I", *ids)
    assert docs_df.filter("NOT lossless").isEmpty()
    assert docs_df.count() > 0.7 * len(texts)


def test_run_leaves_only_final_output_in_shared_directory(
    spark, folders, monkeypatch, tmp_path
):
    monkeypatch.setattr("skymart.session._shared_folder", lambda _: str(tmp_path))
    assert corpus_pipeline.run(spark, folders["small"]).count() > 100
    assert len(list(tmp_path.glob("skymart/*/*"))) == 1


def test_empty_input_returns_no_documents(spark, folders, tmp_path):
    for table_name in ("documents", "labels", "benchmark"):
        empty_df = read_table(spark, folders["small"], table_name).limit(0)
        empty_df.write.parquet(f"{tmp_path}/{table_name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
