"""Weighted MinHash using improved consistent weighted sampling (Ioffe, 2010).

The probability that two vectors produce the same sample equals their weighted Jaccard similarity:
the sum of element-wise minimum weights divided by the sum of element-wise maximum weights.
"""

import math

import numpy as np

from skymart.llm.hashing import ngram_hashes, splitmix64

_FEATURES_PER_CHUNK = 128


def bands_needed(collision_probability: float, miss_rate: float) -> int:
    """Return the fewest LSH bands for which the probability of no collision is at most `miss_rate`."""
    if collision_probability >= 1:
        return 1
    return math.ceil(math.log(miss_rate) / math.log1p(-collision_probability))


def _bits_to_uniforms(bits: np.ndarray) -> list[np.ndarray]:
    """Convert each random 64-bit value into three independent uniform values in (0, 1)."""
    fields = (
        (bits >> np.uint64(shift)).astype(np.int32) & (2**21 - 1)
        for shift in (0, 21, 42)
    )
    return [(field.astype(np.float32) + 0.5) / 2**21 for field in fields]


def compute_minhash_samples(
    features: np.ndarray, weights: np.ndarray, num_samples: int
) -> np.ndarray:
    """Compute `num_samples` independent samples, each a hash of a feature and its quantised weight.

    The random values depend only on the feature and the sample index, so they are consistent across
    vectors and tasks.
    """
    features = features[weights > 0].view(np.uint64)
    weights = weights[weights > 0]
    sample_indices = np.arange(num_samples)
    salts = splitmix64(sample_indices.view(np.uint64))
    min_log_hash = np.full(num_samples, np.inf)
    signature = np.zeros(num_samples, np.uint64)
    for start in range(0, len(features), _FEATURES_PER_CHUNK):
        chunk = slice(start, start + _FEATURES_PER_CHUNK)
        bits = splitmix64(features[chunk, None] ^ salts)
        u1, u2, u3, u4, offset, _ = *_bits_to_uniforms(bits), *_bits_to_uniforms(
            splitmix64(bits)
        )
        # Both are Gamma(2, 1): the log-weight quantisation width and the scale of the hash value.
        width, scale = -np.log(u1 * u2), -np.log(u3 * u4)
        quantised_weight = np.floor(np.log(weights[chunk, None]) / width + offset)
        log_hash = np.log(scale) - width * (quantised_weight - offset + 1)
        min_index = log_hash.argmin(axis=0), sample_indices
        is_new_min = log_hash[min_index] < min_log_hash
        min_log_hash[is_new_min] = log_hash[min_index][is_new_min]
        signature[is_new_min] = (
            bits[min_index]
            + quantised_weight[min_index].astype(np.int64).view(np.uint64)
        )[is_new_min]
    return signature


def band_keys(vector: dict, bands: int, rows: int) -> np.ndarray:
    """Return one LSH key per band of `rows` samples for a vector of `features` and `weights`."""
    signature = compute_minhash_samples(
        vector["features"], vector["weights"], bands * rows
    )
    return ngram_hashes(signature, rows)[::rows].astype(np.int64)
