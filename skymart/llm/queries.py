"""Queries that run the training-data operators on a directory of Parquet tables.

The tables are `documents` (doc_id, text, lang), `labels` (doc_id, quality), `benchmark` (item_id,
text), `conversations` (conv_id, turn, role, text) and `embeddings` (vec_id, embedding).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.llm import personal_spans, secret_scan
from skymart.llm.bpe import Tokenizer, read_ranks, round_trip
from skymart.llm.chats import format_chats
from skymart.llm.decontamination import find_leaks
from skymart.llm.language import fit_language_model, identify_languages
from skymart.llm.licenses import find_licenses
from skymart.llm.near_duplicates import find_duplicate_classes
from skymart.llm.neighbours import TreeIndex
from skymart.llm.personal_data import find_personal_data, fit_span_model
from skymart.llm.personal_examples import generate_synthetic_examples
from skymart.llm.quality import QualityModel, fit_quality_model, score_quality
from skymart.llm.sampling import bounded_sample
from skymart.operators.materialize import materialize_with_count
from skymart.sources.tables import read_table

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
MIN_QUALITY_SCORE = 0.3


def _is_in_fold(fold: int, num_folds: int) -> Column:
    """Check whether `doc_id` hashes (CRC32) to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _format_structs(structs: Column, *fields: str) -> Column:
    entries = F.transform(
        structs, lambda struct: F.concat_ws(":", *(struct[name] for name in fields))
    )
    return F.array_join(entries, ",")


def _span_report_columns(
    spans: Column, base_spans: Column, base_kinds: Sequence[str]
) -> list[Column]:
    def count_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span.kind == kind)).cast("long")

    return [
        *(count_spans(kind).alias(f"n_{kind}") for kind in base_kinds),
        F.sha2(_format_structs(base_spans, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_structs(spans, "kind", "start", "end").alias("spans"),
    ]


def fit_quality_model_from_labels(
    docs: DataFrame, labels: DataFrame, max_examples: int = 10_000
) -> QualityModel:
    """Fit on up to `max_examples` positive documents and up to as many sampled regardless of label.

    One fifth of the documents is held out, and negative labels (quality = 0) are ignored.
    """
    train_docs = docs.filter(~_is_in_fold(0, 5))
    positive_ids = labels.filter("quality = 1").join(
        train_docs.select("doc_id"), "doc_id", "left_semi"
    )
    positive_ids, positive_count = materialize_with_count(
        positive_ids.select("doc_id").distinct()
    )
    sampled_ids = bounded_sample(positive_ids, "doc_id", positive_count, max_examples)
    positive_docs = train_docs.join(F.broadcast(sampled_ids), "doc_id", "left_semi")
    return fit_quality_model(positive_docs, train_docs, max_examples=max_examples)


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    tokenizer = Tokenizer(read_ranks(VOCABULARY_FILE, tokenizer_dir))
    return round_trip(read_table(spark, data_dir, "documents"), tokenizer).select(
        "doc_id",
        F.col("tokens.count").alias("n_tokens"),
        F.sha2("tokens.packed", 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the lowest id in its cluster of exact and near duplicates."""
    return find_duplicate_classes(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(2, 4)
    return identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("language.likeliest").alias("lang_pred"),
        F.col("language.score").alias("score"),
        F.col("language.code").alias("lang_accepted"),
    )


def rendered_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations for training, dropping any that are a prefix of another."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality_model_from_labels(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, model, output="score").select(
        "doc_id",
        _is_in_fold(0, 5).alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the matches as item:edits:start:end."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, items).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        _format_structs(F.col("leaks"), "item_id", "edits", "start", "end").alias(
            "leaks"
        ),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses whose text appears in each document."""
    return find_licenses(read_table(spark, data_dir, "documents"))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII as kind:start:end, with counts and a digest of the base spans."""
    model = fit_span_model(generate_synthetic_examples(spark))
    pii_df = find_personal_data(read_table(spark, data_dir, "documents"), model)

    def with_sort_key(span: Column) -> Column:
        kind_rank = F.array_position(F.lit(list(personal_spans.KINDS)), span.kind)
        return F.struct(kind_rank, span.alias("span"))

    sorted_spans = F.sort_array(F.transform("personal_data", with_sort_key)).span
    spans = F.col("spans")
    base_spans = F.filter("spans", lambda span: span.base)
    report_columns = _span_report_columns(spans, base_spans, personal_spans.BASE_KINDS)
    return pii_df.select("doc_id", sorted_spans.alias("spans")).select(
        "doc_id", *report_columns
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return TreeIndex.build(vectors).search(vectors.filter(F.col("vec_id") % 100 == 0))


def secrets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as kind:start:end, with counts and a digest of the base spans."""
    docs = read_table(spark, data_dir, "documents")
    base_spans = F.filter(
        "secrets", lambda span: span.kind.isin(*secret_scan.BASE_KINDS)
    )
    report_columns = _span_report_columns(
        F.col("secrets"), base_spans, secret_scan.BASE_KINDS
    )
    secrets_df = secret_scan.find_secrets(docs, secret_scan.get_frequent_words(docs))
    return secrets_df.select("doc_id", *report_columns)
