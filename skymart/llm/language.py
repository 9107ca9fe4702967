"""Language identification with averaged, hashed subword embeddings (Joulin et al., 2017).

A text is represented by the mean of its character n-gram embeddings and classified by a linear
softmax layer. Both are trained by stochastic gradient descent on a bounded sample of passages.
Held-out passages are then used to calibrate the confidence scores and rejection thresholds.
"""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.llm.batches import map_values
from skymart.llm.expressions import sanitise_text
from skymart.llm.hashing import CharacterLookupTable
from skymart.llm.sampling import draw

UNDETERMINED = "und"

_MAX_SUBWORD_LENGTH = 5
_BUCKET_BITS = 18
_EMBEDDING_DIM = 16
_EPOCHS = 3
_LEARNING_RATE = 0.5
_PASSAGE_CHARS = 160
_CHUNK_LETTERS = 2**15
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = ord(" ")


def _normalise_letter(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _SPACE
    )


_letter_table = CharacterLookupTable(_normalise_letter)


def _normalise_text(text: str) -> np.ndarray:
    """Return the text's lowercased letters, with one space before, between and after words."""
    code_points = _letter_table(f" {text} ").view(np.uint32)
    keep_mask = code_points != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[0] = True
    return code_points[keep_mask]


def _hash_subwords(
    code_points: np.ndarray, max_starts: int = _CHUNK_LETTERS
) -> np.ndarray:
    """Return the hash buckets of the n-grams that start in the first `max_starts` positions."""
    hashes, hashes_by_length = np.uint32(1), []
    for offset in range(_MAX_SUBWORD_LENGTH):
        next_chars = code_points[offset : offset + max_starts]
        hashes = (
            (hashes[: len(next_chars)] if offset else hashes) ^ next_chars
        ) * _HASH_MULTIPLIER
        hashes_by_length.append(hashes)
    return (np.concatenate(hashes_by_length) >> np.uint32(32 - _BUCKET_BITS)).astype(
        np.intp
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """Per-bucket embeddings, per-language softmax weights and calibration parameters.

    Logits are scaled by `sharpness * subwords ** length_power`, since longer texts warrant higher
    confidence. A text is rejected if its score is below `min_score`, or if the fraction of its
    subwords seen in training is below `min_familiar`, which indicates an unknown language.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    familiar: np.ndarray
    sharpness: float = 1.0
    length_power: float = 0.0
    min_score: float = 0.0
    min_familiar: float = 0.0

    def evidence(self, text: str) -> tuple[np.ndarray, int, float]:
        """Return the full text's raw logits, subword count and fraction of in-vocabulary subwords."""
        code_points = _normalise_text(text)
        embedding_sum = np.zeros(self.embeddings.shape[1])
        subword_count = 0
        known_count = 0
        for start in range(0, len(code_points), _CHUNK_LETTERS):
            buckets = _hash_subwords(code_points[start:])
            embedding_sum += np.ones(len(buckets), np.float32) @ self.embeddings.take(
                buckets, axis=0
            )
            subword_count += len(buckets)
            known_count += np.count_nonzero(self.familiar.take(buckets))
        return (
            self.weights @ embedding_sum / subword_count,
            subword_count,
            known_count / subword_count,
        )

    def predict(self, text: str) -> tuple[str, str, float]:
        """Return the accepted language (`und` if rejected), the top language and its probability."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, UNDETERMINED, 0.0
        logits, subword_count, known_fraction = self.evidence(text)
        probabilities = _softmax(
            logits * self.sharpness * subword_count**self.length_power
        )
        top_language = self.languages[probabilities.argmax()]
        score = float(probabilities.max())
        accepted = score >= self.min_score and known_fraction >= self.min_familiar
        return top_language if accepted else UNDETERMINED, top_language, score


def _sample_excerpt(passage: str, rng: np.random.Generator) -> str:
    """Sample a random span of words, often a short one, so the model also learns short texts."""
    words = passage.split()
    count = round(len(words) ** rng.random() ** 0.5)
    start = rng.integers(len(words) - count + 1)
    return " ".join(words[start : start + count])


def _train_sgd(
    examples: Sequence[tuple[int, str]],
    languages: tuple[str, ...],
    rng: np.random.Generator,
) -> LanguageModel:
    # Zero-initialise the embeddings so that subwords unseen in training contribute nothing.
    embeddings = np.zeros((2**_BUCKET_BITS, _EMBEDDING_DIM), np.float32)
    weights = rng.normal(size=(len(languages), _EMBEDDING_DIM)).astype(np.float32)
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(_EPOCHS)])
    for step, example_index in enumerate(order):
        label, passage = examples[example_index]
        buckets = _hash_subwords(_normalise_text(_sample_excerpt(passage, rng)))
        unique_buckets, counts = np.unique(buckets, return_counts=True)
        frequencies = (counts / len(buckets)).astype(np.float32)
        vectors = embeddings[unique_buckets]
        mean_embedding = frequencies @ vectors
        gradient = _softmax(weights @ mean_embedding)
        gradient[label] -= 1
        gradient *= _LEARNING_RATE * (1 - step / len(order))
        embeddings[unique_buckets] = vectors - np.outer(frequencies, gradient @ weights)
        weights -= np.outer(gradient, mean_embedding)

    # Only the row space of the weights affects the logits, so project onto it. This reduces the
    # embedding dimension when there are few languages.
    basis = np.linalg.qr(weights.T).Q
    return LanguageModel(
        languages, embeddings @ basis, weights @ basis, embeddings.any(axis=1)
    )


def _calibrate(
    model: LanguageModel,
    examples: Sequence[tuple[int, str]],
    precision: float,
    rng: np.random.Generator,
) -> LanguageModel:
    labels = np.array([label for label, _ in examples])
    outputs = [model.evidence(_sample_excerpt(passage, rng)) for _, passage in examples]
    logits, subword_counts, known_fractions = map(np.array, zip(*outputs, strict=True))

    def compute_probabilities(scaling: tuple[float, float]) -> np.ndarray:
        return _softmax(logits * scaling[0] * subword_counts[:, None] ** scaling[1])

    def compute_log_loss(scaling: tuple[float, float]) -> float:
        # The epsilon stops a few passages quoted from other languages from lowering every score.
        return -np.log(
            compute_probabilities(scaling)[np.arange(len(labels)), labels] + 1e-3
        ).mean()

    scaling = min(
        product(np.geomspace(1 / 64, 8, 28), (0.0, 0.25, 0.5, 0.75)),
        key=compute_log_loss,
    )
    scores = compute_probabilities(scaling).max(axis=1)
    descending_order = np.argsort(-scores, kind="stable")
    cumulative_correct = np.cumsum((logits.argmax(axis=1) == labels)[descending_order])
    meets_precision = cumulative_correct >= precision * np.arange(1, len(labels) + 1)
    return replace(
        model,
        sharpness=float(scaling[0]),
        length_power=scaling[1],
        min_score=float(
            scores[descending_order][meets_precision].min(initial=precision)
        ),
        min_familiar=float(np.quantile(known_fractions, 1 - precision, method="lower")),
    )


def _sample_passages(labelled: DataFrame, max_passages: int, seed: int) -> list:
    """Sample up to `max_passages` distinct passages from the full texts, balanced by language."""
    passage_count = F.ceil(F.length("text") / _PASSAGE_CHARS)
    counts_df = labelled.groupBy("language").agg(F.sum(passage_count).alias("passages"))
    counts = (
        counts_df.orderBy(F.desc("passages"), "language").limit(max_passages).collect()
    )
    if not counts:
        return []
    sampling_rates = F.map_from_arrays(
        F.lit([language for language, _ in counts]),
        F.lit([max_passages / len(counts) / count for _, count in counts]),
    )
    passages = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{_PASSAGE_CHARS}}}"), 0)
    return (
        labelled.withColumn("rate", sampling_rates[F.col("language")])
        .withColumn("passage", F.explode(passages))
        .select(
            (draw("passage", seed) / F.col("rate")).alias("turn"), "language", "passage"
        )
        .filter(F.col("turn") < 1)
        .distinct()
        .orderBy("turn", "language", "passage")
        .limit(max_passages)
        .collect()
    )


def fit_language_model(
    docs: DataFrame,
    label: str = "lang",
    text: str = "text",
    max_passages: int = 20_000,
    precision: float = 0.99,
    seed: int = 0,
) -> LanguageModel:
    """Train on at most `max_passages` passages of 160 characters, sampled from all labelled rows.

    Every tenth passage per language is held out for calibration: `min_score` is the lowest threshold
    at which held-out excerpts reach the given `precision`. Rows with no label or no letters are
    ignored; if no rows remain, the model has no languages. Duplicate passages count once.
    """
    labelled = docs.select(
        F.col(label).alias("language"), sanitise_text(text).alias("text")
    )
    labelled = labelled.filter(F.col("language").isNotNull() & (F.col("text") != ""))
    passages_by_language = {}
    for _, language, passage in _sample_passages(labelled, max_passages, seed):
        if any(map(str.isalpha, passage)):
            passages_by_language.setdefault(language, []).append(passage)

    languages = tuple(sorted(passages_by_language))
    training = []
    holdout = []
    for language_index, language in enumerate(languages):
        for position, passage in enumerate(passages_by_language[language], 1):
            (training if position % 10 else holdout).append((language_index, passage))
    rng = np.random.default_rng(seed)
    model = _train_sgd(training, languages, rng)
    return _calibrate(model, holdout, precision, rng) if holdout else model


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text", output: str = "language"
) -> DataFrame:
    """Add a struct with each text's `likeliest` language, its `score` and the accepted `code`.

    Rejected texts get the code `und`. If a text is null or has no letters, or the model has no
    languages, both `code` and `likeliest` are `und` and the score is 0. Ties go to the first
    language in sort order. All rows are preserved, including duplicates, and there is no shuffle.
    Long texts are processed in full, in chunks. An existing `output` column is overwritten.
    """
    schema = "struct<code: string, likeliest: string, score: double>"
    return docs.withColumn(
        output, map_values(sanitise_text(text), model.predict, schema)
    )
