"""Text quality classifier trained with positive-unlabelled (PU) learning.

Training uses trusted (positive) texts and unlabelled texts, with no negative examples. Given the
class prior, the fraction of positives in the unlabelled data, the negative risk is estimated as the
loss on unlabelled data minus the prior-weighted loss on positives. Training minimises the
non-negative PU (nnPU) risk, which clamps that term at zero to prevent overfitting (Kiryo et al.,
2017). The prior is estimated from the same two samples by best bin estimation (Garg et al., 2021).
"""

import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymart.llm.batches import map_slices
from skymart.llm.expressions import sanitise_text
from skymart.llm.hashing import CharacterLookupTable, Words, splitmix64, find_runs
from skymart.llm.sampling import draw

_LOWER, _UPPER, _DIGIT, _SPACE, _NEWLINE, _STOP, _COMMA, _EXCLAMATION, _OTHER = range(9)
_PUNCTUATION_CLASSES = {
    "\n": _NEWLINE,
    ".": _STOP,
    "。": _STOP,
    ",": _COMMA,
    "，": _COMMA,
    "!": _EXCLAMATION,
}
_CHAR_CLASS_COUNT = _OTHER + 1
_FEATURE_COUNT = _CHAR_CLASS_COUNT + 6

_HIDDEN_UNITS = 16
_TRAINING_STEPS = 800
_BATCH_SIZE = 256
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 3e-4


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if character in _PUNCTUATION_CLASSES:
        return _PUNCTUATION_CLASSES[character]
    if category[0] in "LM":
        return _UPPER if category == "Lu" else _LOWER
    return _DIGIT if category[0] == "N" else _SPACE if character.isspace() else _OTHER


_char_class_table = CharacterLookupTable(_classify_character)


def extract_text_features(texts: Sequence[str]) -> np.ndarray:
    """Return one row per text of character class, word count, word length and repetition features."""
    words = Words.of(texts)
    text_lengths = np.array([len(text) for text in texts], int)
    word_counts = np.diff(words.bounds)

    def mean_per_word(
        text_indices: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, values, len(texts)) / np.maximum(
            word_counts, 1
        )

    def duplicate_ngram_rate(n: int) -> np.ndarray:
        ngrams, first_word_indices = words.grams(n)
        text_indices = words.owners[first_word_indices].astype(np.uint64)
        keys = np.sort(
            text_indices << np.uint64(40) | splitmix64(ngrams) >> np.uint64(24)
        )
        run_starts, run_lengths = find_runs(keys)
        return mean_per_word(
            (keys[run_starts] >> np.uint64(40)).astype(int), run_lengths - 1
        )

    bin_indices = np.repeat(
        np.arange(len(texts)) * _CHAR_CLASS_COUNT, text_lengths
    ) + _char_class_table("".join(texts))
    class_counts = np.bincount(
        bin_indices, minlength=len(texts) * _CHAR_CLASS_COUNT
    ).reshape(-1, _CHAR_CLASS_COUNT)
    word_lengths = words.ends - words.starts
    repeats_previous = (words.hashes[1:] == words.hashes[:-1]) & (
        words.owners[1:] == words.owners[:-1]
    )
    return np.column_stack(
        [
            np.sqrt(class_counts / np.maximum(text_lengths, 1)[:, None]),
            np.log1p(word_counts),
            np.log1p(mean_per_word(words.owners, word_lengths)),
            mean_per_word(words.owners[word_lengths <= 3]),
            mean_per_word(words.owners[1:][repeats_previous]),
            duplicate_ngram_rate(1),
            duplicate_ngram_rate(3),
        ]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class _MLP:
    """Multilayer perceptron with one hidden layer. The last row of each weight array is the bias."""

    inner: np.ndarray
    outer: np.ndarray

    def hidden(self, rows: np.ndarray) -> np.ndarray:
        return np.maximum(rows @ self.inner[:-1] + self.inner[-1], 0)

    def logits(self, rows: np.ndarray) -> np.ndarray:
        return self.hidden(rows) @ self.outer[:-1] + self.outer[-1]

    def gradients(
        self, rows: np.ndarray, logit_grads: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate per-row logit gradients and return the weight gradients of both layers."""
        hidden = self.hidden(rows)
        hidden_grads = np.outer(logit_grads, self.outer[:-1]) * (hidden > 0)
        inner_grads = np.vstack([rows.T @ hidden_grads, hidden_grads.sum(axis=0)])
        return inner_grads, np.append(logit_grads @ hidden, logit_grads.sum())


GradientFn = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def _train(
    good: np.ndarray,
    mixed: np.ndarray,
    gradient_fn: GradientFn,
    rng: np.random.Generator,
) -> _MLP:
    """Train an MLP with Adam. `gradient_fn` takes a minibatch's positive and unlabelled logits."""
    network = _MLP(
        rng.normal(0, 0.3, (good.shape[1] + 1, _HIDDEN_UNITS)),
        rng.normal(0, 0.1, _HIDDEN_UNITS + 1),
    )
    adam_state = [
        (layer, 0 * layer, 0 * layer) for layer in (network.inner, network.outer)
    ]
    for step in range(1, _TRAINING_STEPS + 1):
        batch = np.vstack(
            [
                sample[rng.integers(len(sample), size=_BATCH_SIZE)]
                for sample in (good, mixed)
            ]
        )
        logit_grads = (
            np.concatenate(gradient_fn(*np.split(network.logits(batch), 2)))
            / _BATCH_SIZE
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for (weights, moment1, moment2), loss_grad in zip(
            adam_state, network.gradients(batch, logit_grads), strict=True
        ):
            gradient = loss_grad + _WEIGHT_DECAY * weights
            moment1 += 0.1 * (gradient - moment1)
            moment2 += 0.001 * (gradient**2 - moment2)
            weights -= step_size * moment1 / (np.sqrt(moment2) + 1e-8)
    return network


def _logistic_loss_gradients(
    good: np.ndarray, mixed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return _sigmoid(good) - 1, _sigmoid(mixed)


def _make_nnpu_gradient_fn(prior: float) -> GradientFn:
    """Build the gradient function for the nnPU risk.

    The risk is prior * (1 - P) + max(0, U - prior * P), where P and U are the mean sigmoid outputs
    on positive and unlabelled rows. The second term estimates the risk from false positives.
    """

    def gradient_fn(
        good: np.ndarray, mixed: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        good, mixed = _sigmoid(good), _sigmoid(mixed)
        is_unclamped = mixed.mean() > prior * good.mean()
        return -(1 + is_unclamped) * prior * good * (1 - good), is_unclamped * mixed * (
            1 - mixed
        )

    return gradient_fn


def estimate_prior(
    good: np.ndarray, mixed: np.ndarray, rng: np.random.Generator
) -> float:
    """Estimate the class prior: the fraction of positives among the unlabelled (`mixed`) rows.

    Above a threshold that only positives reach, the fraction of unlabelled rows equals the prior
    times the fraction of positive (`good`) rows. The threshold with the lowest upper confidence
    bound is used. Scores come from two-fold cross-fitting of a positive-vs-unlabelled classifier.
    """
    if min(len(good), len(mixed)) < 2:
        return 1.0
    scores = [[], []]
    for fold in (0, 1):
        network = _train(good[fold::2], mixed[fold::2], _logistic_loss_gradients, rng)
        for sample_scores, rows in zip(scores, (good, mixed), strict=True):
            sample_scores.extend(network.logits(rows[1 - fold :: 2]))
    thresholds = np.sort(scores[0])
    good_above, mixed_above = (
        1 - np.searchsorted(np.sort(x), thresholds) / len(x) for x in scores
    )
    confidence_margin = sum(
        np.sqrt(np.log(40) / (2 * len(rows))) for rows in (good, mixed)
    )
    best_index = np.argmin((mixed_above + confidence_margin) / good_above)
    return float(np.clip(mixed_above[best_index] / good_above[best_index], 0.01, 1))


@dataclass(frozen=True)
class QualityModel:
    """An estimated class prior and an MLP classifier over standardised features."""

    prior: float
    centre: np.ndarray
    spread: np.ndarray
    network: _MLP | None

    @classmethod
    def of(cls, good: np.ndarray, mixed: np.ndarray, seed: int = 0) -> "QualityModel":
        """Fit on pre-shuffled feature rows. If either sample is empty, all scores are 0.5."""
        if not len(good) or not len(mixed):
            return cls(0.5, np.zeros(good.shape[1]), np.ones(good.shape[1]), None)
        rng = np.random.default_rng(seed)
        mean = mixed.mean(axis=0)
        std = mixed.std(axis=0) + 0.02
        good = (good - mean) / std
        mixed = (mixed - mean) / std
        prior = estimate_prior(good, mixed, rng)
        return cls(
            prior, mean, std, _train(good, mixed, _make_nnpu_gradient_fn(prior), rng)
        )

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        """Return the probability that each text is high quality."""
        if self.network is None:
            return np.full(len(texts), self.prior)
        return _sigmoid(
            self.network.logits(
                (extract_text_features(texts) - self.centre) / self.spread
            )
        )


def _sample_features(
    docs: DataFrame, text: str, max_examples: int, seed: int
) -> np.ndarray:
    """Sample up to `max_examples` distinct texts, extracting features only after sampling."""
    fraction = min(1.0, 1.1 * max_examples / max(docs.count(), 1))
    texts_df = docs.select(sanitise_text(text).alias("text")).withColumn(
        "draw", draw("text", seed)
    )
    features = map_slices(
        F.col("text"), lambda texts: list(extract_text_features(texts)), "array<double>"
    )
    rows = (
        texts_df.filter(F.col("draw") < fraction)
        .select("draw", features.alias("features"))
        .distinct()
        .orderBy("draw")
        .limit(max_examples)
        .collect()
    )
    return np.array([row.features for row in rows]).reshape(-1, _FEATURE_COUNT)


def fit_quality_model(
    trusted: DataFrame,
    unlabelled: DataFrame,
    text: str = "text",
    max_examples: int = 10_000,
    seed: int = 0,
) -> QualityModel:
    """Fit on up to `max_examples` distinct, untruncated texts sampled from all rows of each input."""
    positive_features = _sample_features(trusted, text, max_examples, seed)
    unlabelled_features = _sample_features(unlabelled, text, max_examples, seed)
    return QualityModel.of(positive_features, unlabelled_features, seed)


def quality_score(model: QualityModel, text: str = "text") -> Column:
    """Return the probability that the full text is high quality. Null, empty or blank texts score 0."""

    def score_batch(texts: Sequence[str]) -> np.ndarray:
        return model.scores(texts) * [
            bool(value) and not value.isspace() for value in texts
        ]

    return map_slices(sanitise_text(text), score_batch, "double")


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    text: str = "text",
    output: str = "quality_score",
) -> DataFrame:
    """Add a quality score to every row, including duplicates, without a shuffle.

    Memory usage grows only with the longest text. An existing `output` column is overwritten.
    """
    return docs.withColumn(output, quality_score(model, text))
