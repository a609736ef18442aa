"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

A *bag* is a non-empty group of instances with one label. Bags are stored contiguously in an
instance matrix, and ``offsets`` holds the start of each bag followed by the end of the last.
"""

from typing import NamedTuple

import numpy as np

from wakeline.llm.batches import lengths_to_offsets, concatenate_ranges

N_HIDDEN, N_ATTENTION = 32, 16
N_STEPS, BAGS_PER_STEP = 600, 128
LEARNING_RATE, WEIGHT_DECAY = 0.01, 1e-4

_MOMENTUM, _SQUARE_MOMENTUM = 0.9, 0.999


class AttentionNetwork(NamedTuple):
    """Weights of the instance encoder, gated attention layers and logistic output layer.

    The last row of each matrix is its bias.
    """

    encoder: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray

    def encode(self, instances: np.ndarray) -> np.ndarray:
        """Return the learned representation of each instance."""
        return np.tanh(_apply_linear_layer(self.encoder, instances))

    def score(self, encoded: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each bag's probability of label 1, given its attention-pooled representation."""
        pooled = np.add.reduceat(self.weigh(encoded, offsets) * encoded, offsets[:-1])
        return _sigmoid(_apply_linear_layer(self.output, pooled))[:, 0]

    def weigh(self, encoded: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a column vector of attention weights that sum to 1 within each bag."""
        starts, sizes = offsets[:-1], np.diff(offsets)
        logits = _apply_linear_layer(
            self.attention, np.multiply(*self._branches(encoded))
        )
        exp_logits = np.exp(
            logits - np.maximum.reduceat(logits, starts).repeat(sizes, axis=0)
        )
        return exp_logits / np.add.reduceat(exp_logits, starts).repeat(sizes, axis=0)

    def gradient(
        self, instances: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> "AttentionNetwork":
        """Compute the gradient of the bags' mean cross-entropy with respect to every weight."""
        encoded = self.encode(instances)
        sizes = np.diff(offsets)
        (content, gate), weights = self._branches(encoded), self.weigh(encoded, offsets)
        pooled = np.add.reduceat(weights * encoded, offsets[:-1])

        d_output = (
            _sigmoid(_apply_linear_layer(self.output, pooled)) - labels[:, None]
        ) / len(labels)
        d_pooled = (d_output @ self.output[:-1].T).repeat(sizes, axis=0)
        centred = encoded - pooled.repeat(sizes, axis=0)
        d_logits = weights * (centred * d_pooled).sum(axis=1, keepdims=True)
        d_gated = d_logits @ self.attention[:-1].T
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_encoded = (
            weights * d_pooled
            + d_content @ self.content[:-1].T
            + d_gate @ self.gate[:-1].T
        )
        return AttentionNetwork(
            _layer_gradient(instances, d_encoded * (1 - encoded**2)),
            _layer_gradient(encoded, d_content),
            _layer_gradient(encoded, d_gate),
            _layer_gradient(content * gate, d_logits),
            _layer_gradient(pooled, d_output),
        )

    def _branches(self, encoded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.tanh(_apply_linear_layer(self.content, encoded)), _sigmoid(
            _apply_linear_layer(self.gate, encoded)
        )


def init_network(n_features: int, seed: int = 0) -> AttentionNetwork:
    """Initialise random weights with a zeroed output layer, so every bag initially scores 0.5."""
    rng = np.random.default_rng(seed)
    shapes = [(n_features, N_HIDDEN), *[(N_HIDDEN, N_ATTENTION)] * 2, (N_ATTENTION, 1)]
    layers = [rng.normal(0, n_in**-0.5, (n_in + 1, n_out)) for n_in, n_out in shapes]
    return AttentionNetwork(*layers, np.zeros((N_HIDDEN + 1, 1)))


def train_network(
    instances: np.ndarray, offsets: np.ndarray, labels: np.ndarray, seed: int = 0
) -> AttentionNetwork:
    """Train the network on bag labels with Adam. Deterministic for the same inputs and seed."""
    network = init_network(instances.shape[1], seed)
    rng = np.random.default_rng(seed)
    first_moments, second_moments = (
        [np.zeros_like(layer) for layer in network] for _ in range(2)
    )
    sizes = np.diff(offsets)
    for step in range(1, N_STEPS + 1):
        bags = rng.choice(len(labels), min(BAGS_PER_STEP, len(labels)), replace=False)
        batch = instances[concatenate_ranges(offsets[bags], sizes[bags])].astype(float)
        gradients = network.gradient(
            batch, lengths_to_offsets(sizes[bags]), labels[bags]
        )
        step_size = LEARNING_RATE * (1 - (step - 1) / N_STEPS)
        step_size *= (1 - _SQUARE_MOMENTUM**step) ** 0.5 / (1 - _MOMENTUM**step)
        for layer, grad, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments
        ):
            grad[:-1] += WEIGHT_DECAY * layer[:-1]
            first_moment += (1 - _MOMENTUM) * (grad - first_moment)
            second_moment += (1 - _SQUARE_MOMENTUM) * (grad**2 - second_moment)
            layer -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def _apply_linear_layer(layer: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    return inputs @ layer[:-1] + layer[-1]


def _layer_gradient(inputs: np.ndarray, d_outputs: np.ndarray) -> np.ndarray:
    return np.vstack([inputs.T @ d_outputs, d_outputs.sum(axis=0)])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
