"""NumPy implementation of the classifier: two ReLU layers and a sigmoid output, on matrices of scaled flow features.

All weights and biases are stored in one flat vector for broadcasting, summing and averaging.
"""

from math import prod

import numpy as np

from flowwarden.features import FEATURE_COUNT

# Parameter shapes, in flat vector order. Each weight matrix has one row per unit.
PARAMETER_SHAPES = {
    "w1": (100, FEATURE_COUNT),
    "b1": (100,),
    "w2": (50, 100),
    "b2": (50,),
    "w3": (50,),
    "b3": (),
}
PARAMETER_COUNT = sum(prod(shape) for shape in PARAMETER_SHAPES.values())

# Adam's decay rates, and the epsilon that prevents division by zero.
_BETA_1, _BETA_2, _EPSILON = 0.9, 0.999, 1e-7


def unpack_weights(weights: np.ndarray) -> list[np.ndarray]:
    """Split a flat vector into writable views of each parameter, in `PARAMETER_SHAPES` order."""
    params, offset = [], 0
    for shape in PARAMETER_SHAPES.values():
        params.append(weights[offset : offset + prod(shape)].reshape(shape))
        offset += prod(shape)
    return params


def init_weights(seed: int) -> np.ndarray:
    """Return a parameter vector with Glorot-uniform weights and zero biases."""
    rng = np.random.default_rng(seed)
    weights = np.zeros(PARAMETER_COUNT)
    for matrix in unpack_weights(weights)[::2]:
        bound = np.sqrt(6 / sum(np.atleast_2d(matrix).shape))
        matrix[...] = rng.uniform(-bound, bound, matrix.shape)
    return weights


def make_zero_score_weights() -> np.ndarray:
    """Return weights that give every flow a score of 0."""
    weights = np.zeros(PARAMETER_COUNT)
    unpack_weights(weights)[-1][...] = -100
    return weights


def _apply_relu_layer(
    inputs: np.ndarray, matrix: np.ndarray, biases: np.ndarray
) -> np.ndarray:
    """Apply a dense ReLU layer. In-place operations avoid allocating two extra output-sized arrays."""
    outputs = inputs @ matrix.T
    outputs += biases
    return np.maximum(outputs, 0, out=outputs)


def _forward(
    weights: np.ndarray, inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    w1, b1, w2, b2, w3, b3 = unpack_weights(weights)
    hidden1 = _apply_relu_layer(inputs, w1, b1)
    hidden2 = _apply_relu_layer(hidden1, w2, b2)
    return hidden1, hidden2, hidden2 @ w3 + b3


def compute_logits(weights: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Return the logit for each row of a matrix or a stack of matrices."""
    return _forward(weights, inputs)[2]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def predict(weights: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Score each row from 0 (benign) to 1 (attack)."""
    return sigmoid(compute_logits(weights, inputs))


def _compute_metric_sums(logits: np.ndarray, y: np.ndarray) -> np.ndarray:
    loss = np.logaddexp(0, np.where(y == 1, -logits, logits)).sum(dtype=float)
    return np.array([loss, np.count_nonzero((logits >= 0) == (y == 1)), len(y)])


def evaluate(weights: np.ndarray, inputs: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return additive metrics: summed cross-entropy, number of correct predictions, and row count."""
    return _compute_metric_sums(compute_logits(weights, inputs), y)


def backpropagate(
    weights: np.ndarray, inputs: np.ndarray, y: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient of the summed cross-entropy, and the logits."""
    _, _, w2, _, w3, _ = unpack_weights(weights)
    hidden1, hidden2, logits = _forward(weights, inputs)
    delta_out = sigmoid(logits) - y
    delta2 = np.outer(delta_out, w3)
    delta2 *= hidden2 > 0
    delta1 = delta2 @ w2
    delta1 *= hidden1 > 0
    gradients = []
    for delta, layer_inputs in (
        (delta1, inputs),
        (delta2, hidden1),
        (delta_out, hidden2),
    ):
        gradients += [delta.T @ layer_inputs, delta.sum(axis=0)]
    return np.concatenate(gradients, axis=None), logits


def compute_gradient(
    weights: np.ndarray, inputs: np.ndarray, y: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient of the summed cross-entropy, and the same metrics as `evaluate`."""
    gradient, logits = backpropagate(weights, inputs, y)
    return gradient, _compute_metric_sums(logits, y)


def adam_update(
    state: np.ndarray, gradient: np.ndarray, step: int, learning_rate: float
) -> None:
    """Apply Adam update `step` (1-based) in place. The rows of `state` are weights, first moment and second moment."""
    weights, m, v = state
    m += (1 - _BETA_1) * (gradient - m)
    v += (1 - _BETA_2) * (gradient * gradient - v)
    weights -= (
        learning_rate
        / (1 - _BETA_1**step)
        * m
        / (np.sqrt(v / (1 - _BETA_2**step)) + _EPSILON)
    )


def init_adam_state(weights: np.ndarray) -> np.ndarray:
    """Return the initial Adam state: the weights, with both moments set to zero."""
    return np.stack([weights, np.zeros_like(weights), np.zeros_like(weights)])
