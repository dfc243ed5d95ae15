"""Numerical routines for the small models: Adam, L-BFGS, a two-layer network and binary linear-chain CRF inference."""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def run_adam(
    weights: list[np.ndarray],
    gradient_fn: Callable[[], list[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Update ``weights`` in place with Adam. The learning rate decays linearly towards zero over the second half."""
    first_moments, second_moments = (
        [np.zeros_like(w) for w in weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        step_size = rate * min(1, 2 - 2 * (step - 1) / steps)
        for weight, gradient, m, v in zip(
            weights, gradient_fn(), first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            weight -= (
                step_size * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
            )


def minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Minimise a convex ``objective`` that returns (value, gradient), using L-BFGS with backtracking line search."""
    (value, gradient), history = objective(x), deque(maxlen=5)
    for _ in range(steps):
        if np.abs(gradient).max() < 1e-3:
            break
        direction, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ direction / (delta_x @ delta_grad))
            direction -= alphas[-1] * delta_grad
        delta_x, delta_grad = (
            history[-1] if history else (gradient / np.linalg.norm(gradient), gradient)
        )
        direction *= delta_x @ delta_grad / (delta_grad @ delta_grad)
        for delta_x, delta_grad in history:
            direction += (
                alphas.pop() - delta_grad @ direction / (delta_x @ delta_grad)
            ) * delta_x
        while (trial := objective(x + direction))[0] > value + 1e-4 * (
            gradient @ direction
        ):
            direction /= 3
        if trial[0] >= value:
            break
        history.append((direction, trial[1] - gradient))
        x, (value, gradient) = x + direction, trial
    return x


@dataclass
class Network:
    """A binary classifier with one ReLU hidden layer and a temperature-scaled sigmoid output."""

    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    @classmethod
    def fit(
        cls,
        inputs: np.ndarray,
        labels: np.ndarray,
        sample_weight: np.ndarray,
        hidden: int,
    ) -> Network:
        """Train the network, holding out every fifth row to calibrate the temperature.

        Rows are weighted by ``sample_weight``. If there are no rows, the model always predicts 0.5.
        """
        rng = np.random.default_rng(0)
        n_features = inputs.shape[1]
        weights = [
            rng.normal(0, n_features**-0.5, (n_features, hidden)),
            np.zeros(hidden),
            np.zeros(hidden),
            np.zeros(1),
        ]
        if not len(inputs):
            return cls(np.zeros(n_features), np.ones(n_features), weights)
        network = cls(inputs.mean(axis=0), inputs.std(axis=0) + 1e-3, weights)
        is_holdout = np.arange(len(inputs)) % 5 == 4
        train_indices = np.flatnonzero(~is_holdout)

        def compute_batch_gradients() -> list[np.ndarray]:
            batch = rng.choice(train_indices, 256)
            return network.gradients(inputs[batch], labels[batch], sample_weight[batch])

        run_adam(weights, compute_batch_gradients, steps=1500, rate=0.01)
        network.calibrate(
            inputs[is_holdout], labels[is_holdout], sample_weight[is_holdout]
        )
        return network

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        return sigmoid(self._layers(inputs)[-1] / self.temperature)

    def gradients(
        self,
        inputs: np.ndarray,
        labels: np.ndarray,
        sample_weight: np.ndarray,
        decay: float = 1e-3,
    ) -> list[np.ndarray]:
        """Return the gradients of the weighted mean log loss with an L2 penalty of ``decay`` / 2, excluding biases."""
        w1, _, w2, _ = self.weights
        standardised, hidden, logits = self._layers(inputs)
        errors = (sigmoid(logits) - labels) * sample_weight / sample_weight.sum()
        hidden_errors = np.outer(errors, w2) * (hidden > 0)
        return [
            standardised.T @ hidden_errors + decay * w1,
            hidden_errors.sum(axis=0),
            hidden.T @ errors + decay * w2,
            errors.sum(keepdims=True),
        ]

    def calibrate(
        self, inputs: np.ndarray, labels: np.ndarray, sample_weight: np.ndarray
    ) -> None:
        """Set the temperature by grid search to minimise log loss on held-out rows."""
        if not len(inputs):
            return
        # Platt's smoothed targets prevent overconfidence when the held-out rows happen to be separable.
        n_positive = labels.sum()
        n_negative = len(labels) - labels.sum()
        targets = np.where(
            labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        temperatures = np.geomspace(0.1, 10, 101)
        logits = self._layers(inputs)[-1] / temperatures[:, None]
        self.temperature = float(
            temperatures[
                ((np.logaddexp(0, logits) - targets * logits) @ sample_weight).argmin()
            ]
        )

    def _layers(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        w1, b1, w2, b2 = self.weights
        standardised = (inputs - self.centre) / self.scale
        # Unlike matmul, einsum gives each row the same floating-point result regardless of batching.
        hidden = np.maximum(np.einsum("ri,ih->rh", standardised, w1) + b1, 0)
        return standardised, hidden, (hidden * w2).sum(axis=1) + b2


def chain_marginals(
    scores: np.ndarray, coupling: float
) -> tuple[np.ndarray, np.ndarray, float]:
    """Run the forward-backward algorithm on a linear chain of binary tags.

    Returns the marginals P(y[i] = 1) and P(y[i] = y[i + 1] = 1), and the log partition function. A tag sequence y
    has unnormalised probability exp(sum(``scores`` * y) + ``coupling`` * the number of adjacent pairs of ones).
    With binary tags, any transition matrix reduces to this form.
    """
    odds = np.exp(np.minimum(scores, 50))
    transition_factor = math.exp(coupling)
    forward = _forward_messages(odds, transition_factor)
    backward = _forward_messages(odds[::-1], transition_factor)[::-1]
    posterior_odds = forward * odds * backward
    marginals = posterior_odds / (1 + posterior_odds)
    conditional_odds = transition_factor * odds[1:] * backward[1:]
    return (
        marginals,
        marginals[:-1] * conditional_odds / (1 + conditional_odds),
        np.log1p(forward * odds).sum(),
    )


def _forward_messages(odds: np.ndarray, transition_factor: float) -> np.ndarray:
    """Return each tag's forward message: the factor that the preceding tags contribute to its odds.

    Uses a two-pass scan, vectorised across blocks of the chain. The first pass computes each block's transfer matrix.
    These are chained to get each block's initial state, from which the second pass computes the messages.
    """
    block_size = math.isqrt(len(odds)) + 1
    blocked_odds = np.ascontiguousarray(
        np.pad(odds, (0, block_size * block_size - len(odds)))
        .reshape(block_size, block_size)
        .T
    )
    alpha0 = np.repeat([[1.0], [0.0]], block_size, axis=1)
    alpha1 = np.repeat([[0.0], [1.0]], block_size, axis=1)
    for step_odds in blocked_odds:
        alpha0, alpha1 = (
            alpha0 + alpha1,
            (alpha0 + transition_factor * alpha1) * step_odds,
        )
        normaliser = alpha0[0] + alpha0[1]
        alpha0 = alpha0 / normaliser
        alpha1 = alpha1 / normaliser
    state = np.zeros(block_size)
    for block in range(block_size - 1):
        prev_state = state[block]
        state[block + 1] = (alpha1[0, block] + alpha1[1, block] * prev_state) / (
            alpha0[0, block] + alpha0[1, block] * prev_state
        )
    messages = np.empty_like(blocked_odds)
    for i, step_odds in enumerate(blocked_odds):
        messages[i] = (1 + transition_factor * state) / (1 + state)
        state = messages[i] * step_odds
    return messages.T.ravel()[: len(odds)]
