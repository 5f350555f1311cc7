"""A small causal self-attention network in NumPy, with manual backpropagation.

A single masked attention head with a learned relative position bias attends over a window of token embeddings.
A hidden layer combines the context vector with the current token, and a softmax predicts the next class. All
weights are stored in one flat vector, so that optimizer updates and averaging across tasks handle them uniformly.
"""

import math
from dataclasses import dataclass

import numpy as np

# Clipping scores and output weights to respect these bounds prevents overflow, so softmax need not subtract the max.
MAX_ATTENTION_SCORE = 30.0
MAX_LOGIT = 96.0


@dataclass(frozen=True)
class ModelShape:
    inputs: int = 2048
    classes: int = 64
    window: int = 32
    width: int = 16
    hidden: int = 32

    def layout(self) -> dict[str, tuple[int, ...]]:
        return {
            "embedding": (self.inputs, self.width),
            "query": (self.width, self.width),
            "key": (self.width, self.width),
            "distance_bias": (self.window,),
            "value": (self.width, self.hidden),
            "current": (self.width, self.hidden),
            "output": (self.hidden, self.classes),
            "output_bias": (self.classes,),
        }

    def split(self, vector: np.ndarray) -> dict[str, np.ndarray]:
        """Split a flat vector into named, reshaped views."""
        layout = self.layout()
        chunks = np.split(
            vector, np.cumsum([math.prod(shape) for shape in layout.values()])
        )
        return {
            name: chunk.reshape(shape)
            for (name, shape), chunk in zip(layout.items(), chunks)
        }

    def initial_weights(self, class_priors: np.ndarray) -> np.ndarray:
        """Return seeded random weights that predict the class priors and attend mostly to recent tokens."""
        flat_weights = np.random.default_rng(0).standard_normal(
            sum(map(math.prod, self.layout().values())), np.float32
        )
        flat_weights /= math.sqrt(self.width)
        weights = self.split(flat_weights)
        weights["distance_bias"][:] = -np.log(1 + np.abs(np.arange(self.window) - 1))
        weights["output"][:] = 0
        weights["output_bias"][:] = np.log2(class_priors)
        return flat_weights


class AttentionNetwork:
    """An attention network backed by ``flat_weights``, which may be updated in place between calls.

    Arrays have shape (batch, position, feature). Each matmul is therefore a batch of small matrices,
    which BLAS multiplies in cache without packing them. Logits are base 2.
    """

    def __init__(self, shape: ModelShape, flat_weights: np.ndarray) -> None:
        self.shape = shape
        self.weights = shape.split(flat_weights)
        self.slope_vector = np.zeros_like(flat_weights)
        self.slopes = shape.split(self.slope_vector)
        self.distances = np.abs(
            np.subtract.outer(np.arange(shape.window), np.arange(shape.window))
        )
        self.causal_mask = np.tri(shape.window, dtype=flat_weights.dtype)
        self.embedding_cells = np.arange(shape.inputs * shape.width).reshape(
            shape.inputs, -1
        )

    def log2_chances(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the log2 probabilities of the ``targets`` that follow the last positions of each input window."""
        self._forward(inputs, first=inputs.shape[1] - targets.shape[1])
        logits = (
            np.log2(self.odds.take(self._cells(targets)))
            + self.weights["output_bias"][targets]
        )
        return logits - np.log2(self.totals)

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, loss_mask: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the mean cross-entropy in bits over ``loss_mask``, laid out like the weights."""
        self._forward(inputs, first=0)
        weights, grads = self.weights, self.slopes

        # The logit gradient is ``scale * errors * priors``. Both factors are cheaper to apply to adjacent tensors.
        errors = self.odds
        scale = (loss_mask / (self.totals * int(loss_mask.sum())))[..., None]
        errors.ravel()[self._cells(targets)] -= self.totals / self.priors[targets]
        scaled_hidden = self.hidden * scale
        grads["output"][:] = _sum_outer_products(scaled_hidden, errors) * self.priors
        grads["output_bias"][:] = (
            scale.ravel() @ errors.reshape(scale.size, -1) * self.priors
        )

        d_hidden = errors @ (self.output * self.priors).T.copy()
        scaled_hidden *= self.hidden
        d_hidden *= np.subtract(scale, scaled_hidden, out=scaled_hidden)
        grads["current"][:] = _sum_outer_products(self.embedded, d_hidden)
        grads["value"][:] = _sum_outer_products(self.gathered, d_hidden)

        d_context = d_hidden @ weights["value"].T.copy()
        d_context *= self.spread
        d_scores = d_context @ self.keys
        d_scores -= _weighted_sums(
            d_context * self.gathered, np.ones_like(self.product[0])
        )[..., None]
        d_scores *= self.attention
        grads["distance_bias"][:] = np.bincount(
            self.distances.ravel(), d_scores.sum(axis=0).ravel()
        )
        d_queries = d_scores @ self.embedded
        d_product = _sum_outer_products(self.embedded, d_queries) / self.shape.width
        grads["query"][:], grads["key"][:] = (
            d_product @ weights["key"],
            d_product.T @ weights["query"],
        )

        d_embedded = d_hidden @ weights["current"].T.copy()
        d_embedded += d_queries @ self.product.T.copy()
        d_embedded += self.attention.mT @ d_context
        d_embedded += d_scores.mT @ self.queries
        grads["embedding"][:] = 0
        np.add.at(
            grads["embedding"].ravel(),
            self.embedding_cells.take(inputs, axis=0).ravel(),
            d_embedded.ravel(),
        )
        return self.slope_vector

    def _forward(self, inputs: np.ndarray, first: int) -> None:
        """Run the forward pass. Positions before ``first`` serve only as attention context."""
        weights = self.weights
        max_weight = MAX_LOGIT / self.shape.hidden
        self.embedded = weights["embedding"].take(inputs, axis=0)
        # With one head, applying both projections to the queries gives the same scores for half the work.
        # Dividing by the width, not its square root, keeps the scores from saturating before the values are learned.
        self.product = weights["query"] @ weights["key"].T / self.shape.width
        self.queries = self.embedded[:, first:] @ self.product
        self.keys = self.embedded.mT.copy()
        scores = self.queries @ self.keys
        self.attention = np.exp(
            scores.clip(-MAX_ATTENTION_SCORE, MAX_ATTENTION_SCORE, out=scores),
            out=scores,
        )
        self.attention *= (
            np.exp(weights["distance_bias"])[self.distances[first:]]
            * self.causal_mask[first:]
        )
        self.spread = (
            1 / _weighted_sums(self.attention, self.causal_mask[-1])[..., None]
        )
        self.gathered = self.attention @ self.embedded
        self.gathered *= self.spread

        hidden = self.gathered @ weights["value"]
        hidden += self.embedded[:, first:] @ weights["current"]
        self.hidden = np.tanh(hidden, out=hidden)
        self.output, self.priors = weights["output"].clip(
            -max_weight, max_weight
        ), np.exp2(weights["output_bias"])
        logits = self.hidden @ self.output
        self.odds = np.exp2(logits, out=logits)
        self.totals = _weighted_sums(self.odds, self.priors)

    def _cells(self, targets: np.ndarray) -> np.ndarray:
        return targets + np.arange(0, self.odds.size, self.shape.classes).reshape(
            targets.shape
        )


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015) with beta1=0.9 and beta2=0.99. Updates ``weights`` in place."""

    def __init__(self, weights: np.ndarray) -> None:
        self.weights, self.steps = weights, 0
        self.sums = np.zeros_like(weights)
        self.squares = np.zeros_like(weights)

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        self.steps += 1
        # The epsilon keeps the moment estimates of unused weights from decaying into slow subnormal floats.
        buffer = gradient + 1e-12
        self.sums *= 0.9
        self.sums += buffer
        self.squares *= 0.99
        self.squares += np.square(buffer, out=buffer)
        np.sqrt(self.squares, out=buffer)
        buffer += 1e-5
        np.divide(self.sums, buffer, out=buffer)
        buffer *= (
            learning_rate * math.sqrt(1 - 0.99**self.steps) / (1 - 0.9**self.steps)
        )
        self.weights -= buffer


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sum the outer products of the ``left`` and ``right`` feature vectors over all positions."""
    num_tiles = len(left) // math.gcd(len(left), 8)
    return (
        left.reshape(num_tiles, -1, left.shape[-1]).mT
        @ right.reshape(num_tiles, -1, right.shape[-1])
    ).sum(axis=0)


def _weighted_sums(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return (values.reshape(-1, len(weights)) @ weights).reshape(values.shape[:-1])
