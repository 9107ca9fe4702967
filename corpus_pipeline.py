"""Pipeline from raw documents to training tokens: filter, deduplicate, decontaminate, redact, tokenize.

Each stage takes a session, the previous stage's output and the table directory. See the operators'
docstrings for how nulls, duplicates and very long texts are handled. Extra columns pass through
all stages, and empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.llm.bpe import Tokenizer, read_ranks, round_trip
from skymart.llm.decontamination import drop_contaminated
from skymart.llm.expressions import sanitise_text
from skymart.llm.near_duplicates import drop_near_duplicates
from skymart.llm.personal_data import fit_span_model, redact_personal_data
from skymart.llm.personal_examples import generate_synthetic_examples
from skymart.llm.quality import quality_score
from skymart.llm.queries import (
    MIN_QUALITY_SCORE,
    VOCABULARY_FILE,
    fit_quality_model_from_labels,
)
from skymart.operators.materialize import delete_materialized, materialize_with_cleanup
from skymart.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects, including null and blank ones."""
    model = fit_quality_model_from_labels(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(quality_score(model) >= MIN_QUALITY_SCORE)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, even a lightly edited one."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data with placeholders and recompute `n_chars`."""
    redacted = redact_personal_data(
        docs, fit_span_model(generate_synthetic_examples(spark))
    )
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids` as little-endian 32-bit integers, `n_tokens` and `lossless`.

    `lossless` is true if the ids decode back to the text. Existing columns with these three names
    are overwritten.
    """
    tokens = F.col("token_ids")
    return round_trip(
        docs, Tokenizer(read_ranks(VOCABULARY_FILE)), output="token_ids"
    ).withColumns(
        {
            "token_ids": tokens["packed"],
            "n_tokens": tokens["count"],
            "lossless": tokens["decoded"] == sanitise_text("text").cast("binary"),
        }
    )


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("personal_data", redact),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table.

    Each stage's output is materialized, then deleted once the next one has been materialized.
    """
    docs = read_table(spark, sf_dir, "documents")
    materialized = []
    for _, stage in STAGES:
        docs = materialize_with_cleanup(partial(stage, spark, docs, sf_dir))
        delete_materialized(*materialized)
        materialized = [docs]
    return docs
