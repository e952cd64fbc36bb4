"""A two-layer MLP for binary classification, calibrated with temperature scaling.

See Guo et al., "On Calibration of Modern Neural Networks" (2017).
"""

from dataclasses import dataclass, replace

import numpy as np

from tillhouse.llm.numeric import sigmoid

_TEMPERATURES = np.geomspace(0.25, 16, 61)


@dataclass(frozen=True)
class MlpClassifier:
    """An MLP with standardized inputs, one ReLU hidden layer and a single output logit."""

    centre: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated log-odds of label 1 for each row."""
        return (
            _forward(self.layers, (features - self.centre) / self.scale)[1]
            / self.temperature
        )


@dataclass(frozen=True)
class MlpTrainer:
    """An AdamW trainer that holds out every `calibration_every`-th example for calibration."""

    hidden: int = 64
    steps: int = 3000
    batch: int = 128
    rate: float = 3e-3
    decay: float = 0.1
    input_noise: float = 0.3
    calibration_every: int = 6

    def fit(self, features: np.ndarray, labels: np.ndarray) -> MlpClassifier:
        """Train on examples that are already shuffled. With no examples, every logit is 0."""
        held_out = np.arange(1, len(labels) + 1) % self.calibration_every == 0
        network = self._descend(features[~held_out], labels[~held_out])
        if not held_out.any():
            return network
        temperature = fit_temperature(
            network.logits(features[held_out]), labels[held_out]
        )
        return replace(network, temperature=temperature)

    def _descend(self, features: np.ndarray, labels: np.ndarray) -> MlpClassifier:
        rng = np.random.default_rng(0)
        n_features = features.shape[1]
        hidden_weights = rng.normal(0, n_features**-0.5, (n_features, self.hidden))
        params = (
            hidden_weights,
            np.zeros(self.hidden),
            np.zeros(self.hidden),
            np.zeros(1),
        )
        if not len(labels):
            return MlpClassifier(np.zeros(n_features), np.ones(n_features), params)

        mean = features.mean(axis=0)
        scale = features.std(axis=0).clip(1e-2)
        moments = [np.zeros((2, *param.shape)) for param in params]
        for step in range(1, self.steps + 1):
            batch_indices = rng.integers(len(labels), size=self.batch)
            inputs = rng.normal(
                (features[batch_indices] - mean) / scale, self.input_noise
            )
            learning_rate = self.rate * (1 - step / self.steps)
            gradients = _compute_gradients(params, inputs, labels[batch_indices])
            for param, gradient, (exp_avg, exp_avg_sq) in zip(
                params, gradients, moments
            ):
                exp_avg += 0.1 * (gradient - exp_avg)
                exp_avg_sq += 0.001 * (gradient**2 - exp_avg_sq)
                denom = np.sqrt(exp_avg_sq / (1 - 0.999**step)) + 1e-8
                param -= learning_rate * (
                    exp_avg / (1 - 0.9**step) / denom + self.decay * param
                )
        return MlpClassifier(mean, scale, params)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature (logit divisor) that minimizes log loss.

    Weak regularization towards 1 prevents overconfidence on small, separable samples.
    """
    scaled = logits / _TEMPERATURES[:, None]
    losses = (np.logaddexp(0, scaled) - labels * scaled).sum(axis=1) + np.log(
        _TEMPERATURES
    ) ** 2
    return float(_TEMPERATURES[losses.argmin()])


def _forward(
    params: tuple[np.ndarray, ...], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = params
    hidden = (inputs @ hidden_weights + hidden_bias).clip(0)
    return hidden, hidden @ output_weights + output_bias


def _compute_gradients(
    params: tuple[np.ndarray, ...], inputs: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, ...]:
    hidden, logits = _forward(params, inputs)
    errors = (sigmoid(logits) - labels) / len(labels)
    hidden_errors = np.outer(errors, params[2]) * (hidden > 0)
    return (
        inputs.T @ hidden_errors,
        hidden_errors.sum(axis=0),
        errors @ hidden,
        errors.sum(),
    )
