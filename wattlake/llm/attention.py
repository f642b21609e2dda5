"""A small gated attention network for classifying bags of instances.

See Ilse, Tomczak and Welling, "Attention-based Deep Multiple Instance Learning" (ICML 2018).
"""

from typing import NamedTuple, Self

import numpy as np

from wattlake.llm.arrays import RaggedArray, sigmoid
from wattlake.session import register_module_by_value

register_module_by_value(__name__)

STEPS = 800
BAGS_PER_STEP = 64
LEARNING_RATE = 0.01
WEIGHT_DECAY = 1e-3
# Decay rates for Adam's moment estimates (beta1 and beta2).
FIRST_MOMENT, SECOND_MOMENT = 0.9, 0.999


class Activations(NamedTuple):
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


class GatedAttention(NamedTuple):
    """Weights of a gated attention network. Input bags must be non-empty."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    focus: np.ndarray
    classifier: np.ndarray
    classifier_bias: np.ndarray

    @classmethod
    def untrained(
        cls,
        n_features: int,
        rng: np.random.Generator,
        hidden_dim: int = 32,
        attention_dim: int = 16,
    ) -> Self:
        """Initialize an untrained network, which scores every bag 0.5."""

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(size=shape) / np.sqrt(shape[0])

        attention = (
            init_weights(hidden_dim, attention_dim),
            init_weights(hidden_dim, attention_dim),
            init_weights(attention_dim),
        )
        return cls(
            init_weights(n_features, hidden_dim),
            np.zeros(hidden_dim),
            *attention,
            np.zeros(hidden_dim),
            np.zeros(1)
        )

    def forward(self, bags: RaggedArray) -> Activations:
        bag_ids = bags.owners
        encoded = np.tanh(bags.values @ self.encoder + self.encoder_bias)
        content = np.tanh(encoded @ self.content)
        gate = sigmoid(encoded @ self.gate)
        attn_logits = (content * gate) @ self.focus
        exp_logits = np.exp(
            attn_logits
            - RaggedArray(attn_logits, bags.bounds).reduced(np.maximum)[bag_ids]
        )
        attention = (
            exp_logits / RaggedArray(exp_logits, bags.bounds).reduced(np.add)[bag_ids]
        )
        pooled = RaggedArray(attention[:, None] * encoded, bags.bounds).reduced(np.add)
        scores = sigmoid(pooled @ self.classifier + self.classifier_bias)
        return Activations(encoded, content, gate, attention, pooled, scores)

    def gradient(self, bags: RaggedArray, labels: np.ndarray) -> Self:
        """Compute the gradient of the mean cross-entropy loss over the bags."""
        bag_ids = bags.owners
        activations = self.forward(bags)
        d_logits = (activations.scores - labels) / len(labels)
        d_pooled = np.outer(d_logits, self.classifier)[bag_ids]
        d_attn_logits = activations.attention * (
            d_pooled * (activations.encoded - activations.pooled[bag_ids])
        ).sum(axis=1)
        d_product = np.outer(d_attn_logits, self.focus)
        d_content = d_product * activations.gate * (1 - activations.content**2)
        d_gate = (
            d_product * activations.content * activations.gate * (1 - activations.gate)
        )
        d_encoded = (
            activations.attention[:, None] * d_pooled
            + d_content @ self.content.T
            + d_gate @ self.gate.T
        )
        d_preactivation = d_encoded * (1 - activations.encoded**2)
        return type(self)(
            encoder=bags.values.T @ d_preactivation,
            encoder_bias=d_preactivation.sum(axis=0),
            content=activations.encoded.T @ d_content,
            gate=activations.encoded.T @ d_gate,
            focus=d_attn_logits @ (activations.content * activations.gate),
            classifier=d_logits @ activations.pooled,
            classifier_bias=d_logits.sum(keepdims=True),
        )


def fit_attention(bags: RaggedArray, labels: np.ndarray, seed: int) -> GatedAttention:
    """Train the network on bag-level labels using Adam with seeded mini-batch sampling."""
    rng = np.random.default_rng(seed)
    model = GatedAttention.untrained(bags.values.shape[1], rng)
    if not len(labels):
        return model
    moments = [(np.zeros_like(weights), np.zeros_like(weights)) for weights in model]
    for step in range(1, STEPS + 1):
        batch = rng.integers(len(labels), size=BAGS_PER_STEP)
        step_size = (
            LEARNING_RATE
            * (1 - step / STEPS)
            * np.sqrt(1 - SECOND_MOMENT**step)
            / (1 - FIRST_MOMENT**step)
        )
        for weights, grad, (exp_avg, exp_avg_sq) in zip(
            model, model.gradient(bags.take(batch), labels[batch]), moments
        ):
            grad = grad + WEIGHT_DECAY * weights
            exp_avg += (1 - FIRST_MOMENT) * (grad - exp_avg)
            exp_avg_sq += (1 - SECOND_MOMENT) * (grad**2 - exp_avg_sq)
            weights -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
    return model
