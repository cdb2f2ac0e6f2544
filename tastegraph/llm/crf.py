"""A linear-chain conditional random field with boolean labels (Lafferty et al., 2001)."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Stopping criteria: maximum passes over the training lines, and minimum predicted improvement per step in nats.
MAX_PASSES, MIN_PROMISE = 40, 1e-3
LONGEST_STEP, NUDGE = 10.0, 1e-5
# Precision of the Gaussian prior, which is centred on the initial parameters.
PRIOR_STRENGTH = 0.1


@dataclass(frozen=True)
class LinearChainCRF:
    """CRF that scores a labelling as ``features @ weights`` at each true item, plus ``transitions[previous, next]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> list[bool]:
        """Viterbi-decode the most likely labels for concatenated sequences of the given lengths. Ties favour true."""
        emissions = np.split(
            (features * self.weights).sum(axis=1), np.cumsum(lengths)[:-1]
        )
        return [
            label
            for sequence in emissions
            if len(sequence)
            for label in self._viterbi(sequence.tolist())
        ]

    def fit(self, evaluate: Callable[[LinearChainCRF], np.ndarray]) -> LinearChainCRF:
        """Maximise the conditional likelihood by Newton's method. ``evaluate`` sums :meth:`expansion` over all data."""
        initial_params = np.append(self.weights, self.transitions)
        n_params = len(initial_params)
        best_params = initial_params
        best_value = -np.inf
        step = np.zeros_like(initial_params)
        for _ in range(MAX_PASSES):
            offset = best_params + step - initial_params
            (value,), gradient, hessian = np.split(
                evaluate(self._of(initial_params + offset)), [1, 1 + n_params]
            )
            value = value - PRIOR_STRENGTH * (offset @ offset) / 2
            gradient = gradient - PRIOR_STRENGTH * offset
            if value < best_value:
                step /= 4
                continue
            best_params = initial_params + offset
            best_value = value
            step = np.linalg.solve(
                PRIOR_STRENGTH * np.eye(n_params) - hessian.reshape(n_params, n_params),
                gradient,
            )
            if step @ gradient / 2 < MIN_PROMISE:
                break
            step *= min(1, LONGEST_STEP / np.linalg.norm(step))
        # Round to remove floating-point differences caused by summation order.
        return self._of(best_params.round(4))

    def expansion(
        self, features: np.ndarray, labels: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the sequences' log-likelihood, gradient and finite-difference Hessian as one flat array."""
        params = np.append(self.weights, self.transitions)
        log_likelihood, gradient = self.likelihood(features, labels, lengths)
        perturbed_models = (
            self._of(params + delta) for delta in NUDGE * np.eye(len(params))
        )
        perturbed_gradients = np.array(
            [
                model.likelihood(features, labels, lengths)[1]
                for model in perturbed_models
            ]
        )
        return np.concatenate(
            [
                [log_likelihood],
                gradient,
                (perturbed_gradients - gradient).ravel() / NUDGE,
            ]
        )

    def likelihood(
        self, features: np.ndarray, labels: np.ndarray, lengths: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Compute the log-likelihood and gradient of concatenated, non-empty sequences using forward-backward."""
        labels, positions = labels.astype(np.intp), np.arange(len(labels))
        has_previous = np.ones(len(labels), bool)
        has_previous[np.cumsum(lengths) - lengths] = False
        # Mask the transition into each sequence's first item, so all sequences can be processed as one chain.
        log_potentials = self.transitions[..., None] * has_previous + np.outer(
            [0, 1], features @ self.weights
        )
        forward = np.pad(
            _log_prefix_products(log_potentials)[0, :, :-1], [(0, 0), (1, 0)]
        )
        backward = _log_prefix_products(log_potentials.swapaxes(0, 1)[..., ::-1])[
            ..., ::-1
        ]
        suffix_scores = log_potentials + np.pad(
            np.logaddexp(*backward)[:, 1:], [(0, 0), (0, 1)]
        )

        conditional_scores = suffix_scores[np.roll(labels, 1), :, positions]
        log_likelihood = (
            conditional_scores[positions, labels] - np.logaddexp(*conditional_scores.T)
        ).sum()
        pair_marginals = forward[:, None] + suffix_scores
        pair_marginals = np.exp(pair_marginals - pair_marginals.max(axis=(0, 1)))
        pair_marginals /= pair_marginals.sum(axis=(0, 1))
        observed_pairs = np.bincount(
            (2 * np.roll(labels, 1) + labels)[has_previous], minlength=4
        )
        residuals = labels - pair_marginals[:, 1].sum(axis=0)
        return log_likelihood, np.append(
            residuals @ features,
            observed_pairs - (pair_marginals @ has_previous).ravel(),
        )

    @staticmethod
    def _of(params: np.ndarray) -> LinearChainCRF:
        return LinearChainCRF(params[:-4], params[-4:].reshape(2, 2))

    def _viterbi(self, emissions: list[float]) -> list[bool]:
        (false_to_false, false_to_true), (true_to_false, true_to_true) = (
            self.transitions.tolist()
        )
        false_score, true_score = 0.0, emissions[0]
        backpointers = []
        for emission in emissions[1:]:
            false_candidates = false_score + false_to_false, true_score + true_to_false
            true_candidates = false_score + false_to_true, true_score + true_to_true
            backpointers.append(
                (
                    false_candidates[1] >= false_candidates[0],
                    true_candidates[1] >= true_candidates[0],
                )
            )
            false_score = max(false_candidates)
            true_score = max(true_candidates) + emission
        labels = [true_score >= false_score]
        for pointers in reversed(backpointers):
            labels.append(pointers[labels[-1]])
        return labels[::-1]


def _log_prefix_products(matrices: np.ndarray) -> np.ndarray:
    """Compute the prefix products of 2 x 2 matrices in log space, each up to a scale factor."""

    def log_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        product = np.logaddexp(left[:, :1] + right[:1], left[:, 1:] + right[1:])
        return product - product[0, 0]

    products = matrices.copy()
    if (n := matrices.shape[-1]) > 1:
        products[..., 1::2] = _log_prefix_products(
            log_matmul(matrices[..., : n - 1 : 2], matrices[..., 1::2])
        )
        products[..., 2::2] = log_matmul(
            products[..., 1 : n - 1 : 2], matrices[..., 2::2]
        )
    return products
