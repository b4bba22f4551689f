"""A linear-chain conditional random field (CRF) with binary tags, 0 and 1."""

from typing import NamedTuple

import numpy as np

# Clip scores to this magnitude to keep exp() finite. Probabilities saturate well before this.
_MAX_SCORE = 50.0

# Row of ``transitions`` used for the first token of a sequence.
_START = 2


class Crf(NamedTuple):
    """CRF parameters. ``weights`` holds each feature's score for tag 1.

    The last weight is 0, so that index -1 means "no feature". ``transitions[a, b]`` scores tag
    ``b`` following tag ``a``, and its third row scores the initial tag.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Return the emission score of tag 1 for each column of feature indices."""
        return self.weights[features].sum(axis=0)

    def marginals(self, emissions: np.ndarray, is_first: np.ndarray) -> np.ndarray:
        """Return P(tag = 1) for each token of concatenated sequences, using forward-backward."""
        forward, backward = _forward_backward(self._steps(emissions, is_first))
        unnormalised = forward * backward
        return unnormalised[1] / (unnormalised[0] + unnormalised[1])

    def pair_marginals(self, emissions: np.ndarray, is_first: np.ndarray) -> np.ndarray:
        """Return P(previous tag = ``a``, tag = ``b``) at token ``i``, indexed as ``[a, b, i]``."""
        potentials = self._steps(emissions, is_first)
        forward, backward = _forward_backward(potentials)
        unnormalised = np.roll(forward, 1, axis=1)[:, None] * potentials * backward
        return unnormalised / unnormalised.sum(axis=(0, 1))

    def _steps(self, emissions: np.ndarray, is_first: np.ndarray) -> np.ndarray:
        """Build a 2 x 2 potential matrix per token. Sequence starts ignore the previous tag."""
        exp_transitions = np.exp(self.transitions)
        potentials = np.repeat(
            exp_transitions[:_START, :, None], len(emissions), axis=2
        )
        potentials[:, :, np.flatnonzero(is_first)] = exp_transitions[_START, :, None]
        potentials[:, 1] *= np.exp(np.clip(emissions, -_MAX_SCORE, _MAX_SCORE))
        return potentials


def fit_crf(
    features: np.ndarray,
    n_features: int,
    is_first: np.ndarray,
    tags: np.ndarray,
    l2_penalty: float = 0.05,
    iterations: int = 50,
) -> Crf:
    """Maximise the L2-regularised log-likelihood of ``tags`` with resilient propagation (Rprop).

    ``features`` has one column of feature indices per token.
    """
    tags = tags.astype(np.int64)
    observed = np.zeros((3, 2))
    np.add.at(observed, (np.where(is_first, _START, np.roll(tags, 1)), tags), 1)
    feature_types, tokens = np.nonzero(features >= 0)

    def build_model(params: np.ndarray) -> Crf:
        return Crf(np.append(params[:n_features], 0), params[n_features:].reshape(3, 2))

    def compute_gradient(crf: Crf) -> np.ndarray:
        pair_probs = crf.pair_marginals(crf.emissions(features), is_first)
        start_counts = pair_probs[:, :, is_first].sum(axis=2)
        expected = np.vstack(
            [pair_probs.sum(axis=2) - start_counts, start_counts.sum(axis=0)]
        )
        residuals = tags - pair_probs[:, 1].sum(axis=0)
        weight_grad = np.bincount(
            features[feature_types, tokens], residuals[tokens], n_features
        )
        return np.concatenate([weight_grad, (observed - expected).ravel()])

    params = np.zeros(n_features + observed.size)
    step_sizes = np.full_like(params, 0.3)
    prev_direction = np.zeros_like(params)
    for _ in range(iterations):
        direction = np.sign(compute_gradient(build_model(params)) - l2_penalty * params)
        agreement = direction * prev_direction
        step_sizes = np.minimum(
            step_sizes * np.select([agreement > 0, agreement < 0], [1.2, 0.5], 1), 1
        )
        prev_direction = np.where(agreement < 0, 0, direction)
        params += step_sizes * prev_direction
    return build_model(params)


def _forward_backward(potentials: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the forward and backward messages at each token, up to a scale factor."""
    backward_reversed = _prefix_products(potentials[:, :, :0:-1].transpose(1, 0, 2))
    last_message = np.ones((2, min(potentials.shape[2], 1)))
    return _prefix_products(potentials), np.hstack(
        [backward_reversed[:, ::-1], last_message]
    )


def _prefix_products(matrices: np.ndarray) -> np.ndarray:
    """Multiply the vector (1, 1) by each prefix of ``matrices``, normalising results to sum to 1.

    This is a parallel prefix scan: multiplying adjacent matrices halves the problem, so a sequence
    takes O(log n) array operations instead of one per token.
    """
    size = matrices.shape[2]
    vectors = np.empty((2, size))
    vectors[:, :1] = matrices[:, :, :1].sum(axis=0)
    if size > 1:
        even = matrices[:, :, : size - 1 : 2]
        odd = matrices[:, :, 1::2]
        products = even[:, :1] * odd[0] + even[:, 1:] * odd[1]
        vectors[:, 1::2] = _prefix_products(
            products / (products[0, 0] + products[1, 1])
        )
        prev = vectors[:, 1:-1:2]
        vectors[:, 2::2] = (
            prev[0] * matrices[0, :, 2::2] + prev[1] * matrices[1, :, 2::2]
        )
    return vectors / (vectors[0] + vectors[1])
