"""Detect license text anywhere in a document, using only built-in Spark functions.

Each document is split into overlapping windows of word shingles. A window's MinHash bands retrieve
candidate templates that collide in at least one band. Candidates are then verified by computing
the exact fraction of the template's shingles that occur around that window.

Recall bound: suppose a document contains a fraction t of a template's shingles, and take one window
of w shingles around each. Shared shingles make up at least 1 / (1/t + w - 1) of the union of those
windows and the template. Whenever the minimum hash of that union belongs to a shared shingle, it is
the minimum of both its window and the template. A single-hash band therefore collides with at least
that probability, regardless of the template's length or how it was edited, which determines the
number of bands required. Multi-hash bands have no such bound.
"""

import json
from collections.abc import Sequence
from random import Random

import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skymart.llm.expressions import sanitise_text
from skymart.llm.license_templates import TEMPLATES, LicenseTemplate
from skymart.llm.weighted_minhash import bands_needed

SHINGLE_WORDS = 3
WINDOW_SHINGLES = 8
_WINDOW_STRIDE = 6
_WORD_PATTERN = r"[\p{L}\p{N}]+"

# Limits the size of the broadcast index, which repeats each template's shingles for every band.
_MAX_TEMPLATE_WORDS = 250_000


def compute_num_bands(containment: float, miss_rate: float) -> int:
    """Return the number of bands needed for a false negative rate of at most `miss_rate`."""
    return bands_needed(1 / (1 / containment + WINDOW_SHINGLES - 1), miss_rate)


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0)


def _hash_shingle(words: Column, start: Column) -> Column:
    return F.xxhash64(
        *(F.get(words, start + offset) for offset in range(SHINGLE_WORDS))
    )


def _distinct_shingles(words: Column) -> Column:
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0)))
    return F.array_distinct(
        F.transform(starts, lambda start: _hash_shingle(words, start))
    )


def _explode_bands(rows: DataFrame, bands: int) -> DataFrame:
    """Emit one row per band, keyed by the odd multiplier that permutes 32-bit shingle hashes."""
    multipliers = Random(0).sample(range(2**30 + 1, 2**31, 2), bands)
    return rows.withColumn("band", F.explode(F.lit(multipliers).cast("array<long>")))


def _permute_hash(shingle: Column) -> Column:
    return (shingle.bitwiseAND(2**32 - 1) * F.col("band")).bitwiseAND(2**32 - 1)


def _band_key(min_hash: Column) -> Column:
    return F.shiftleft("band", 32).bitwiseOR(min_hash)


def _build_template_index(
    spark: SparkSession, templates: Sequence[LicenseTemplate], bands: int
) -> DataFrame:
    """Return each template's `minhash` per band, with its `shingles` and `length` in words."""
    word_counts = [
        len(regex.findall(_WORD_PATTERN, template.text)) for template in templates
    ]
    if min(word_counts, default=SHINGLE_WORDS) < SHINGLE_WORDS:
        raise ValueError(f"A template needs {SHINGLE_WORDS} words at least.")
    if sum(word_counts) > _MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"Scan for at most {_MAX_TEMPLATE_WORDS} words of templates at a time."
        )
    template_array = F.from_json(
        F.lit(json.dumps([template._asdict() for template in templates])),
        "array<struct<license: string, family: string, terms: string, text: string>>",
    )
    words = F.col("words")
    shingled_df = (
        spark.tvf.inline(template_array)
        .withColumn("words", _words(F.col("text")))
        .withColumns({"shingles": _distinct_shingles(words), "length": F.size(words)})
    )
    minhash = _band_key(F.array_min(F.transform("shingles", _permute_hash)))
    return (
        _explode_bands(shingled_df, bands)
        .withColumn("minhash", minhash)
        .drop("text", "words", "band")
    )


def _compute_window_minhashes(tokenised_df: DataFrame, bands: int) -> DataFrame:
    """Return each window's `minhash` per band. `first` is the window's starting word offset."""
    last_start = F.greatest(F.size("words") - SHINGLE_WORDS, F.lit(0))
    windows_df = tokenised_df.withColumn(
        "first", F.explode(F.sequence(F.lit(0), last_start, F.lit(_WINDOW_STRIDE)))
    )
    shingles = {
        f"shingle_{offset}": _hash_shingle(F.col("words"), F.col("first") + offset)
        for offset in range(WINDOW_SHINGLES)
    }
    minhash = _band_key(F.least(*(_permute_hash(F.col(name)) for name in shingles)))
    return _explode_bands(windows_df.withColumns(shingles), bands).withColumn(
        "minhash", minhash
    )


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_containment: float = 0.8,
    miss_rate: float = 1e-3,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document and detected `license`, with its `terms` and `containment`.

    Containment is the fraction of a template's word trigrams found around a single window, within
    twice the template's length on either side. Matching ignores case and punctuation. For each
    document and license family, only the highest-containment license is reported, including ties.

    Only matches are shuffled. Null and empty texts produce no rows. Rows with the same id, including
    a null id, are treated as one document. Other columns are not read.
    """
    bands = compute_num_bands(min_containment, miss_rate)
    tokenised_df = docs.select(
        F.col(doc_id).alias("doc"), _words(sanitise_text(text)).alias("words")
    )
    start = F.greatest(F.col("first") - 2 * F.col("length"), F.lit(0))
    end = F.col("first") + WINDOW_SHINGLES + 2 * F.col("length")
    context_words = F.slice("words", start + 1, end - start).alias("around")
    containment = F.size(
        F.array_intersect("shingles", _distinct_shingles(F.col("around")))
    ) / F.size("shingles")
    return (
        _compute_window_minhashes(tokenised_df, bands)
        .join(
            F.broadcast(_build_template_index(docs.sparkSession, templates, bands)),
            "minhash",
        )
        .select("doc", "license", "family", "terms", "shingles", context_words)
        .groupBy("doc", "family", "license", "terms")
        .agg(F.max(containment).alias("containment"))
        .filter(F.col("containment") >= min_containment)
        .withColumn(
            "best", F.max("containment").over(Window.partitionBy("doc", "family"))
        )
        .filter("containment = best")
        .select(F.col("doc").alias(doc_id), "license", "terms", "containment")
    )
