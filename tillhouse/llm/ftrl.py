"""FTRL-proximal logistic regression on sparse examples.

See McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tillhouse.llm.numeric import sigmoid


@dataclass(frozen=True)
class FtrlTrainer:
    """FTRL-proximal trainer with per-coordinate learning rates.

    Each rate is `alpha / (beta + sqrt(sum of squared gradients))`. The `l1` penalty is applied once
    per epoch, so additional epochs refine the weights without reducing sparsity.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 0.2
    l2: float = 0.0
    epochs: int = 8

    def fit(
        self,
        examples: Sequence[tuple[np.ndarray, np.ndarray]],
        labels: np.ndarray,
        n_features: int,
    ) -> np.ndarray:
        """Fit the model and return `n_features` weights, most of them zero.

        Each example is a pair of distinct feature indices and their values. Index 0 is the
        intercept, which must come first in every example and is exempt from the L1 penalty.
        """
        z = np.zeros(n_features)
        sqrt_n = np.zeros(n_features)
        rng = np.random.default_rng(0)
        for epoch in range(self.epochs):
            for step, i in enumerate(rng.permutation(len(examples))):
                indices, values = examples[i]
                old_z, old_sqrt_n = z[indices], sqrt_n[indices]
                weights = self._weights(old_z, old_sqrt_n, epoch + step / len(examples))
                gradient = (sigmoid(weights @ values) - labels[i]) * values
                sqrt_n[indices] = new_sqrt_n = np.sqrt(old_sqrt_n**2 + gradient**2)
                z[indices] = (
                    old_z + gradient - (new_sqrt_n - old_sqrt_n) / self.alpha * weights
                )
        return self._weights(z, sqrt_n, self.epochs)

    def _weights(
        self, z: np.ndarray, sqrt_n: np.ndarray, epochs_done: float
    ) -> np.ndarray:
        l1 = self.l1 * (1 + epochs_done)
        thresholded_z = z - z.clip(-l1, l1)
        thresholded_z[0] = z[0]
        return -thresholded_z / ((self.beta + sqrt_n) / self.alpha + self.l2)
