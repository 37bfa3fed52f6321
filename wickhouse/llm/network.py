"""A two-layer binary classifier, calibrated with temperature scaling (Guo et al., 2017)."""

from dataclasses import dataclass, replace

import numpy as np

_HIDDEN_UNITS = 32
_STEPS = 1500
_BATCH_ROWS = 128
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-3
_MOMENT_DECAYS = (0.9, 0.999)
# Hold out every fifth example of each class to fit the temperature.
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.2, 20, 201)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class MLPClassifier:
    """A multilayer perceptron with standardized inputs, a ReLU layer and a sigmoid output."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def activations(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the standardized inputs, hidden activations and uncalibrated logits per row."""
        inputs = (features - self.centre) / self.scale
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        return inputs, hidden, hidden @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of the positive class for each row."""
        return _sigmoid(self.activations(features)[-1] / self.temperature)


def _compute_gradients(
    network: MLPClassifier, features: np.ndarray, labels: np.ndarray
) -> dict[str, np.ndarray]:
    inputs, hidden, logits = network.activations(features)
    output_error = (_sigmoid(logits) - labels) / len(labels)
    hidden_error = np.outer(output_error, network.output_weights) * (hidden > 0)
    return {
        "hidden_weights": inputs.T @ hidden_error
        + _WEIGHT_DECAY * network.hidden_weights,
        "hidden_bias": hidden_error.sum(axis=0),
        "output_weights": hidden.T @ output_error
        + _WEIGHT_DECAY * network.output_weights,
        "output_bias": output_error.sum(keepdims=True),
    }


def _train(
    network: MLPClassifier,
    features: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> MLPClassifier:
    """Minimize cross-entropy with Adam, decaying the learning rate linearly to zero."""
    beta1, beta2 = _MOMENT_DECAYS
    first_moments, second_moments = {}, {}
    for step in range(1, _STEPS + 1):
        batch = rng.integers(len(labels), size=_BATCH_ROWS)
        step_size = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * np.sqrt(1 - beta2**step)
            / (1 - beta1**step)
        )
        updated_params = {}
        for name, gradient in _compute_gradients(
            network, features[batch], labels[batch]
        ).items():
            first_moments[name] = (
                beta1 * first_moments.get(name, 0) + (1 - beta1) * gradient
            )
            second_moments[name] = (
                beta2 * second_moments.get(name, 0) + (1 - beta2) * gradient**2
            )
            direction = first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            updated_params[name] = getattr(network, name) - step_size * direction
        network = replace(network, **updated_params)
    return network


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes cross-entropy, or 1 if there are no examples.

    Label smoothing equivalent to one example prevents overconfidence when the sample happens to
    be perfectly separated.
    """
    if not len(labels):
        return 1.0
    targets = (labels * len(labels) + 0.5) / (len(labels) + 1)
    losses = [
        np.mean(np.logaddexp(0, logits / t) - targets * logits / t)
        for t in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def fit_network(
    features: np.ndarray, labels: np.ndarray, seed: int = 0
) -> MLPClassifier:
    """Train and calibrate a network. The examples must already be shuffled reproducibly.

    Unless both classes are present, the network predicts the smoothed positive rate for every row,
    which is 0.5 if there are no examples.
    """
    rng = np.random.default_rng(seed)
    n_features = features.shape[1]
    n_positive = int(labels.sum())
    network = MLPClassifier(
        centre=np.zeros(n_features),
        scale=np.ones(n_features),
        hidden_weights=rng.normal(
            scale=n_features**-0.5, size=(n_features, _HIDDEN_UNITS)
        ),
        hidden_bias=np.zeros(_HIDDEN_UNITS),
        output_weights=np.zeros(_HIDDEN_UNITS),
        output_bias=np.log([(n_positive + 1) / (len(labels) - n_positive + 1)]),
    )
    if not 0 < n_positive < len(labels):
        return network
    holdout_mask = np.zeros(len(labels), bool)
    for label in (0, 1):
        class_indices = np.flatnonzero(labels == label)
        holdout_mask[class_indices[_CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE]] = (
            True
        )
    train_features = features[~holdout_mask]
    network = replace(
        network,
        centre=train_features.mean(axis=0),
        scale=train_features.std(axis=0) + 1e-3,
    )
    network = _train(network, train_features, labels[~holdout_mask], rng)
    logits = network.activations(features[holdout_mask])[-1]
    return replace(network, temperature=fit_temperature(logits, labels[holdout_mask]))
