"""Logistic regression trained with FTRL-Proximal on hashed word n-grams and skip-grams.

Based on McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). Features are scaled
by their log-count ratios, following Wang and Manning, "Baselines and Bigrams" (2012).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallymart.llm.arrays import offsets_to_parent_indices, run_start_mask
from tallymart.llm.words import normalise_texts, tokenize_alphanumeric

# Each template is (relative word positions, maximum bytes per word, feature scale).
# Word pairs far outnumber unigrams and are mostly noise, so they need more evidence for a weight.
_FEATURE_TEMPLATES = (
    ((0,), None, 1.0),
    ((0,), 5, 1.0),
    ((0, 1), None, 0.5),
    ((0, 2), None, 0.35),
    ((0, 3), None, 0.35),
)
_HASH_BITS = 28
_INTERCEPT_SCALE = 3.0
# Pseudo-count used to smooth each feature's positive rate towards the overall rate.
_PRIOR_EXAMPLES = 20


def hashed_features(
    texts: pa.Array, feature_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashed features of each text as a flat array with offsets.

    If given, `feature_mask` is indexed by each hash's low bits, and only features that map to true
    are kept. Its length must be a power of two.
    """
    normalised = normalise_texts(texts)
    tokens = {
        max_bytes: tokenize_alphanumeric(normalised, max_bytes)
        for max_bytes in {template[1] for template in _FEATURE_TEMPLATES}
    }
    row_bits = offsets_to_parent_indices(tokens[None].offsets) << 32
    remaining = tokens[None].remaining()
    pair_arrays = []
    for template_id, (positions, max_bytes, _) in enumerate(_FEATURE_TEMPLATES):
        hashes = (
            tokens[max_bytes].grams(positions) >> np.uint64(64 - _HASH_BITS)
        ).view(np.int64)
        is_valid = remaining > positions[-1]
        if feature_mask is not None:
            is_valid &= feature_mask[hashes & len(feature_mask) - 1]
        pair_arrays.append(
            row_bits[is_valid] | template_id << _HASH_BITS | hashes[is_valid]
        )
    pairs = np.sort(np.concatenate(pair_arrays))
    pairs = pairs[run_start_mask(pairs)]
    return pairs.astype(np.int32), np.searchsorted(
        pairs, np.arange(len(texts) + 1) << 32
    )


def sigmoid(margin: np.ndarray | float) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


def log_odds(positives: float, negatives: float) -> float:
    """Return the log-odds of two counts, smoothed so that either may be zero."""
    return float(np.log((positives + 0.5) / (negatives + 0.5)))


def _feature_indices(
    examples: Sequence[np.ndarray], features: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each example's indices into `features`, followed by the intercept index."""
    padded = np.append(features, np.int32(-1))
    for example in examples:
        indices = np.searchsorted(features, example)
        yield np.append(indices[padded[indices] == example], len(features)).astype(
            np.int32
        )


def _feature_scales(
    examples: Sequence[np.ndarray], labels: Sequence[int], features: np.ndarray
):
    counts = np.zeros((2, len(features) + 1), np.float32)
    for example, label in zip(examples, labels):
        counts[label, example] += 1
    prior = log_odds(sum(labels), len(labels) - sum(labels))
    negatives, positives = counts[:, :-1] + _PRIOR_EXAMPLES * sigmoid(
        np.c_[[-prior, prior]]
    )
    log_ratios = np.log(positives / negatives) - prior
    # The positive class is defined by what a text contains, so down-weight negative evidence.
    strengths = np.maximum(log_ratios, -log_ratios / 2)
    template_scales = np.array([template[2] for template in _FEATURE_TEMPLATES])[
        features >> _HASH_BITS
    ]
    return np.append(strengths * template_scales, _INTERCEPT_SCALE).astype(np.float32)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal trainer and its hyperparameters.

    The per-coordinate learning rate is `alpha / (beta + sqrt(sum of squared gradients))`. A weight
    stays exactly zero while the magnitude of its accumulated gradient is at most `l1`.
    """

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.0
    epochs: int = 10

    def _weights(self, z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        soft_thresholded = z.clip(-self.l1, self.l1) - z
        return soft_thresholded / ((self.beta + sqrt_n) / self.alpha + self.l2)

    def fit(
        self, examples: Sequence[np.ndarray], labels: Sequence[int]
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Fit the model and return (intercept, sorted features with non-zero weights, weights).

        Features that occur in only one example are dropped because they do not generalize.
        """
        features = np.concatenate([np.empty(0, np.int32), *examples])
        features.sort()
        features = features[~run_start_mask(features)]
        features = features[run_start_mask(features)]
        examples = list(_feature_indices(examples, features))
        scales = _feature_scales(examples, labels, features)

        z_state, sqrt_n_state = np.zeros((2, len(scales)), np.float32)
        permute = np.random.default_rng(0).permutation
        for _ in range(self.epochs):
            for example_idx in permute(len(examples)):
                indices = examples[example_idx].astype(np.intp)
                values = scales[indices]
                z = z_state[indices]
                sqrt_n = sqrt_n_state[indices]
                weights = self._weights(z, sqrt_n)
                gradients = (
                    sigmoid((weights * values).sum()) - labels[example_idx]
                ) * values
                sqrt_n_state[indices] = new_sqrt_n = np.sqrt(
                    sqrt_n * sqrt_n + gradients * gradients
                )
                z_state[indices] = (
                    z + gradients - (new_sqrt_n - sqrt_n) / self.alpha * weights
                )
        weights = self._weights(z_state, sqrt_n_state) * scales
        nonzero_indices = np.flatnonzero(weights[:-1])
        return float(weights[-1]), features[nonzero_indices], weights[nonzero_indices]
