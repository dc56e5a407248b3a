"""Sparse multinomial logistic regression trained with FTRL and calibrated by temperature scaling."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_TEMPERATURE_GRID = np.geomspace(0.02, 20, 121)


@dataclass(frozen=True)
class FtrlProximal:
    """Follow-the-regularised-leader (FTRL-Proximal) optimiser (McMahan et al., 2013).

    Uses per-coordinate learning rates and elastic net regularisation. The accumulators ``z``
    (adjusted gradient sum) and ``n`` (squared gradient sum) follow the paper's notation.
    """

    rate: float = 2.0
    smoothing: float = 0.1
    l1: float = 0.05
    l2: float = 0.01
    n_epochs: int = 2
    seed: int = 42

    def fit(
        self,
        examples: Sequence[tuple[np.ndarray, np.ndarray, int]],
        shape: tuple[int, int],
    ) -> np.ndarray:
        """Fit a feature-by-class weight matrix on (feature indices, values, class index) examples."""
        z = np.zeros(shape, np.float32)
        n = np.zeros(shape, np.float32)
        rng = np.random.default_rng(self.seed)
        for _ in range(self.n_epochs):
            for example_idx in rng.permutation(len(examples)):
                features, values, class_idx = examples[example_idx]
                z_old = z.take(features, axis=0)
                n_old = n.take(features, axis=0)
                weights = self._leader(z_old, n_old)
                errors = softmax(values @ weights)
                errors[class_idx] -= 1
                gradient = np.outer(values, errors)
                n[features] = n_new = n_old + gradient * gradient
                sigma = (np.sqrt(n_new) - np.sqrt(n_old)) / self.rate
                z[features] = z_old + gradient - sigma * weights
        return self._leader(z, n)

    def _leader(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the current weights in closed form. A weight is exactly 0 if ``|z| <= l1``."""
        curvature = (self.smoothing + np.sqrt(n)) / self.rate + self.l2
        return (np.clip(z, -self.l1, self.l1) - z) / curvature


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, class_indices: np.ndarray) -> float:
    """Return the temperature that minimises log loss on held-out logits.

    Targets are label-smoothed with one pseudo-example, so that a perfectly classified held-out set
    does not drive the temperature to zero.
    """
    n_examples, n_classes = logits.shape
    targets = (n_examples * np.eye(n_classes)[class_indices] + 1 / n_classes) / (
        n_examples + 1
    )

    def loss(temperature: float) -> float:
        scaled = logits / temperature
        return np.logaddexp.reduce(scaled, axis=1).sum() - (targets * scaled).sum()

    return float(min(_TEMPERATURE_GRID, key=loss))
