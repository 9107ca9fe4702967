"""Detect and redact personal data (PII), using only built-in Spark functions and no shuffle.

Well-formed email addresses, IP addresses, card numbers and international phone numbers are always
detected. Looser patterns generate additional candidate spans, which may overlap. Boosted trees score
each candidate on its format and context, and a calibrated threshold for its kind determines whether
it is also redacted.
"""

import codecs
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymart.llm.boosting import BoostedTrees, find_best_threshold, sigmoid
from skymart.llm.expressions import exclusive_scan, let, sanitise_text
from skymart.llm.personal_spans import (
    KINDS,
    find_candidate_spans,
    features,
    is_valid_base_span,
)


@dataclass(frozen=True)
class SpanModel:
    """Calibrated boosted trees and per-kind probability thresholds for classifying spans as PII."""

    trees: BoostedTrees
    thresholds: Mapping[str, float]


def fit_span_model(
    examples: DataFrame, max_candidates: int = 50_000, recall_weight: float = 1.0
) -> SpanModel:
    """Train on at most `max_candidates` candidate spans from `text`, labelled using `spans`.

    `spans` holds the ground-truth `kind`, `start` and `end`. A quarter of the texts is held out to
    calibrate the trees and select the thresholds, weighting recall `recall_weight` times as much as
    precision. Raises `ValueError` if the training or holdout split has no candidates.
    """
    span = F.col("span")
    is_positive = F.exists(
        "spans",
        lambda gold: (gold.kind == span.kind)
        & (gold.start == span.start)
        & (gold.end == span.end),
    )
    candidates = (
        examples.select(
            "text",
            "spans",
            F.explode(find_candidate_spans(sanitise_text("text"))).alias("span"),
        )
        .filter(~span.base)
        .select(
            F.xxhash64("text").alias("draw"),
            features(span).alias("features"),
            F.coalesce(is_positive, F.lit(False)).alias("label"),
        )
        .orderBy("draw", "features", "label")
        .limit(max_candidates)
        .collect()
    )
    is_holdout = np.array([row.draw % 4 == 0 for row in candidates], bool)
    if is_holdout.all() or not is_holdout.any():
        raise ValueError("The examples hold too few candidate spans to learn from.")
    feature_matrix = np.array([row.features for row in candidates])
    labels = np.array([row.label for row in candidates], float)
    trees = BoostedTrees.fit(feature_matrix[~is_holdout], labels[~is_holdout])
    trees = trees.calibrated(feature_matrix[is_holdout], labels[is_holdout])

    def select_threshold(mask: np.ndarray) -> float:
        return find_best_threshold(
            sigmoid(trees.logits(feature_matrix[mask])), labels[mask], recall_weight
        )

    # The leading features are a one-hot encoding of the span's kind.
    thresholds = {
        kind: select_threshold(is_holdout & (feature_matrix[:, i] == 1))
        for i, kind in enumerate(KINDS)
    }
    return SpanModel(trees, thresholds)


def _score_span(model: SpanModel, span: Column) -> Column:
    """Return a struct of sort keys followed by the scored span, or null if the span is not PII."""
    thresholds = F.map_from_arrays(
        F.lit(list(model.thresholds)), F.lit(list(model.thresholds.values()))
    )
    score = F.when(span.base, is_valid_base_span(span).cast("double"))
    score = score.otherwise(model.trees.probability(features(span)))

    def apply_threshold(score: Column) -> Column:
        fields = (span[name].alias(name) for name in ("kind", "start", "end", "base"))
        scored_span = F.struct(*fields, score.alias("score")).alias("span")
        sort_keys = span.start, -span.end, ~span.base, -score
        return F.when(score >= thresholds[span.kind], F.struct(*sort_keys, scored_span))

    return let(score, apply_threshold)


def _max_preceding_end(spans: Column) -> Column:
    return exclusive_scan(spans.end, F.greatest)


def _drop_covered_spans(spans: Column) -> Column:
    """Drop non-base spans that are fully covered by preceding spans."""

    def keep_if_base_or_uncovered(span: Column, covered_end: Column) -> Column:
        return F.when(span.base | (span.end > covered_end), span)

    return F.array_compact(
        F.zip_with(spans, _max_preceding_end(spans), keep_if_base_or_uncovered)
    )


def detect_pii_spans(text: Column, model: SpanModel) -> Column:
    """Return the PII spans of a non-null text, sorted by start and then by descending length."""
    accepted_spans = F.array_compact(
        F.transform(find_candidate_spans(text), lambda span: _score_span(model, span))
    )
    return let(F.sort_array(accepted_spans).span, _drop_covered_spans)


def _redact_spans(text: Column, spans: Column) -> Column:
    # Slicing UTF-8 by code point scans from the start of the string, so slice as UTF-32 instead.
    # Prepending a byte order mark stops the decoder from stripping one that is part of the text.
    bom = F.lit(codecs.BOM_UTF32_BE)

    def build_redacted_text(utf32_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(bom, segment), "UTF-32")

        def redact_segment(span: Column, covered_end: Column) -> Column:
            placeholder = F.concat(F.lit("<"), F.upper(span.kind), F.lit(">"))
            return F.when(
                span.end > covered_end,
                F.concat(slice_text(covered_end, span.start), placeholder),
            )

        redacted_prefix = F.array_join(
            F.zip_with(spans, _max_preceding_end(spans), redact_segment), ""
        )
        return F.concat(
            redacted_prefix, slice_text(F.array_max(spans.end), F.length(text))
        )

    return F.when(F.size(spans) > 0, let(F.encode(text, "UTF-32"), build_redacted_text))


def find_personal_data(
    docs: DataFrame, model: SpanModel, text: str = "text", output: str = "personal_data"
) -> DataFrame:
    """Add a column of PII spans, each with `kind`, `start`, exclusive `end`, `base` and `score`.

    The full text is scanned, and offsets are in code points. Base spans score 1 and are always kept,
    even if they overlap. Candidates contained in another span are dropped; among candidates with
    the same offsets, the highest-scoring one is kept.

    All rows are preserved, including duplicates. Null and empty texts have no spans. Runtime is
    roughly linear in text length. An existing column with the name given by `output` is overwritten.
    """
    return docs.withColumn(output, detect_pii_spans(sanitise_text(text), model))


def redact_personal_data(
    docs: DataFrame, model: SpanModel, text: str = "text"
) -> DataFrame:
    """Replace each span from `find_personal_data` with a placeholder for its kind, e.g. `<EMAIL>`.

    Texts without spans (including nulls) and all other columns are left unchanged.
    """
    redacted = let(
        detect_pii_spans(sanitise_text(text), model),
        partial(_redact_spans, sanitise_text(text)),
    )
    return docs.withColumn(text, F.coalesce(redacted, F.col(text)))
