"""A gated attention network for multiple instance learning, trained on bag-level labels.

See Ilse, Tomczak and Welling, "Attention-based deep multiple instance learning", 2018. Bags are passed
as a matrix with one row per instance, plus offsets marking the bag boundaries. Bags must be non-empty.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import parent_indices

_ENCODING, _ATTENTION = 32, 16


class Weights(NamedTuple):
    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


class Activations(NamedTuple):
    """Outputs of a forward pass. The first four fields are per instance and the last two are per bag."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    score: np.ndarray


def init_weights(num_features: int, rng: np.random.Generator) -> Weights:
    def init_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.3 / np.sqrt(shape[0]), shape)

    return Weights(
        encoder=init_normal(num_features, _ENCODING),
        encoder_bias=np.zeros(_ENCODING),
        content=init_normal(_ENCODING, _ATTENTION),
        gate=init_normal(_ENCODING, _ATTENTION),
        attention=init_normal(_ATTENTION),
        output=np.zeros(_ENCODING),
        output_bias=np.zeros(1),
    )


def forward(
    weights: Weights, instances: np.ndarray, offsets: np.ndarray
) -> Activations:
    bag_idx = parent_indices(offsets)
    bag_starts = offsets[:-1]
    encoded = np.tanh(instances @ weights.encoder + weights.encoder_bias)
    content = np.tanh(encoded @ weights.content)
    gate = _sigmoid(encoded @ weights.gate)
    attention_logits = (content * gate) @ weights.attention
    attention = np.exp(
        attention_logits - np.maximum.reduceat(attention_logits, bag_starts)[bag_idx]
    )
    attention /= np.add.reduceat(attention, bag_starts)[bag_idx]
    pooled = np.add.reduceat(attention[:, None] * encoded, bag_starts)
    score = _sigmoid(pooled @ weights.output + weights.output_bias)
    return Activations(encoded, content, gate, attention, pooled, score)


def gradient(
    weights: Weights, instances: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> Weights:
    """Return the gradient of the mean log loss over the bags with respect to the weights."""
    bag_idx = parent_indices(offsets)
    encoded, content, gate, attention, pooled, score = forward(
        weights, instances, offsets
    )
    error = (score - labels) / len(labels)
    weighted_error = attention * error[bag_idx]
    grad_attention_logits = weighted_error * (
        encoded @ weights.output - (pooled @ weights.output)[bag_idx]
    )
    grad_product = np.outer(grad_attention_logits, weights.attention)
    grad_content = grad_product * gate * (1 - content**2)
    grad_gate = grad_product * content * gate * (1 - gate)
    grad_encoded = (
        np.outer(weighted_error, weights.output)
        + grad_content @ weights.content.T
        + grad_gate @ weights.gate.T
    )
    grad_preactivation = grad_encoded * (1 - encoded**2)
    return Weights(
        encoder=instances.T @ grad_preactivation,
        encoder_bias=grad_preactivation.sum(axis=0),
        content=encoded.T @ grad_content,
        gate=encoded.T @ grad_gate,
        attention=grad_attention_logits @ (content * gate),
        output=error @ pooled,
        output_bias=error.sum(keepdims=True),
    )


def train(
    weights: Weights,
    batches: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]],
    learning_rates: np.ndarray,
    weight_decay: float,
) -> Weights:
    """Run one Adam step per (instances, offsets, labels) batch and learning rate, and return the new weights."""
    weights = Weights(*[param.copy() for param in weights])
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step, (batch, lr) in enumerate(zip(batches, learning_rates), start=1):
        for param, grad, first_moment, second_moment in zip(
            weights, gradient(weights, *batch), first_moments, second_moments
        ):
            grad = grad + weight_decay * param
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            param -= (
                lr
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
            )
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
