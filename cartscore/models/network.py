"""The propensity network's weights and forward pass, run inside Spark tasks.

The inputs are the standardised features and a learned region embedding. Each hidden layer applies
a linear transform, batch normalisation and ReLU; the output is a single logit.
"""

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from typing import Any, Self

import numpy as np

NORM_EPSILON = 1e-5

# Matrix products round differently for different shapes. A fixed block size gives identical
# profiles identical logits at any position in a batch, and keeps the activations in the CPU cache.
_BLOCK_SIZE = 384


@dataclass(frozen=True)
class Layer:
    """A hidden layer. `weight` has one row per unit; the other arrays have one entry per unit."""

    weight: np.ndarray
    bias: np.ndarray
    norm_mean: np.ndarray
    norm_var: np.ndarray
    norm_gamma: np.ndarray
    norm_beta: np.ndarray

    def folded(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the weight matrix and bias column with batch normalisation folded in."""
        scale = self.norm_gamma / np.sqrt(self.norm_var + NORM_EPSILON)
        folded_bias = (self.bias - self.norm_mean) * scale + self.norm_beta
        return scale[:, np.newaxis] * self.weight, folded_bias[:, np.newaxis]


@dataclass(frozen=True)
class Network:
    """All network weights. Field names match the checkpoint columns."""

    region_embedding: np.ndarray
    hidden_layers: list[Layer]
    output_weight: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def from_record(cls, record: Mapping[str, Any]) -> Self:
        """Deserialise the network from a checkpoint row."""
        layers = [
            Layer(**{name: np.array(values) for name, values in layer.items()})
            for layer in record["hidden_layers"]
        ]
        return cls(
            np.array(record["region_embedding"]),
            layers,
            np.array(record["output_weight"]),
            np.array(record["output_bias"]),
        )

    def to_record(self) -> dict[str, Any]:
        """Serialise the network to its columns in a checkpoint row."""

        def serialise_fields(fields: list[tuple[str, Any]]) -> dict[str, Any]:
            return {
                k: v.tolist() if isinstance(v, np.ndarray) else v for k, v in fields
            }

        return asdict(self, dict_factory=serialise_fields)

    def flat(self) -> np.ndarray:
        """Flatten all weights into one vector for optimiser updates and model averaging."""
        return np.concatenate([array.ravel() for array in self._arrays()])

    def over(self, vector: np.ndarray) -> Self:
        """Return a network of the same shape whose arrays are views into the flat `vector`."""
        arrays = self._arrays()
        chunks = np.split(vector, np.cumsum([array.size for array in arrays[:-1]]))
        views = (chunk.reshape(array.shape) for chunk, array in zip(chunks, arrays))
        embedding = next(views)
        layers = [
            Layer(*(next(views) for _ in vars(layer))) for layer in self.hidden_layers
        ]
        return type(self)(embedding, layers, *views)

    def logits(self, features: np.ndarray, regions: np.ndarray) -> np.ndarray:
        """Compute logits in float64 with dropout disabled. `features` has one row per feature."""
        network_f64 = self.over(self.flat().astype(np.float64))
        num_samples = len(regions)
        folded_layers = [layer.folded() for layer in network_f64.hidden_layers]
        embeddings = network_f64.region_embedding.T
        logits = np.empty(num_samples + -num_samples % _BLOCK_SIZE)
        inputs = np.zeros((len(features) + len(embeddings), len(logits)))
        np.concatenate([features, embeddings[:, regions]], out=inputs[:, :num_samples])
        for start in range(0, num_samples, _BLOCK_SIZE):
            activations = inputs[:, start : start + _BLOCK_SIZE]
            for weight, bias in folded_layers:
                activations = weight @ activations
                activations += bias
                np.maximum(activations, 0, out=activations)
            activations *= network_f64.output_weight[:, np.newaxis]
            logits[start : start + _BLOCK_SIZE] = activations.sum(axis=0)
        return logits[:num_samples] + network_f64.output_bias

    def _arrays(self) -> list[np.ndarray]:
        hidden = [
            array for layer in self.hidden_layers for array in vars(layer).values()
        ]
        return [self.region_embedding, *hidden, self.output_weight, self.output_bias]
