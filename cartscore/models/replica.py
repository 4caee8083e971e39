"""Local training between averaging rounds: each task samples its shard and takes Adam steps."""

from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from cartscore.models.network import NORM_EPSILON, Network

_NORM_MOMENTUM = 0.1
_ADAM_BETA1 = 0.9
_ADAM_BETA2 = 0.999
_ADAM_EPSILON = 1e-8

# Weight decay drives unused weights towards subnormal values, where arithmetic is many times slower.
_ZERO_THRESHOLD = 1e-15

# Maximum number of batches prepared at once, regardless of how heavily a block is oversampled.
_BATCHES_PER_CHUNK = 32


@dataclass(slots=True)
class Batch:
    """The inputs to a training step that don't depend on the model weights.

    `signs` is -1 for positives and 1 for negatives, `weights` holds the per-row loss weights, and
    `spared` holds each layer's dropout keep mask. `constants` are scalars stored as arrays, because
    NumPy takes longer to convert a scalar than to apply it to a layer's activations.
    """

    features: np.ndarray
    regions: np.ndarray
    labels: np.ndarray
    signs: np.ndarray
    weights: np.ndarray
    spared: Sequence[np.ndarray]
    ones: np.ndarray
    constants: Sequence[np.ndarray]

    def __len__(self) -> int:
        return len(self.labels)


@dataclass(frozen=True)
class Replica:
    """A model replica's hyperparameters and initial `state`.

    The rows of `state` are the weights and Adam's two moments. `batch_size` is the global batch
    size, which is split across `shards` tasks.
    """

    shape: Network
    state: np.ndarray
    steps: float
    learning_rate: float
    weight_decay: float
    batch_size: int
    dropout: Sequence[float]
    pos_weight: float
    draw_rates: Sequence[float]
    seed: Sequence[int]
    shards: int = 1

    def train(
        self, shard_id: int, blocks: Iterable[np.ndarray]
    ) -> Iterator[np.ndarray]:
        """Train on a class-balanced sample of rows holding features, region code and label.

        Yields [1, mean loss, steps, state] multiplied by the sample count, so the weighted average
        can be computed from the sum over all shards.
        """
        rng = np.random.default_rng([*self.seed, shard_id])
        state = self.state.copy()
        steps = self.steps
        num_samples = 0
        loss = 0.0
        gradient = np.zeros_like(state[0])
        network = self.shape.over(state[0])
        grads = self.shape.over(gradient)
        optimiser = Adam(state, self._decay(), self.learning_rate, self.shards)
        for batch in self.batches(blocks, rng):
            loss += self._loss_and_slopes(network, grads, batch) * len(batch)
            steps = steps + 1
            num_samples = num_samples + len(batch)
            optimiser.step(gradient, steps)
        if num_samples:
            yield num_samples * np.concatenate(
                [[1, loss / num_samples, steps], state.ravel()]
            )

    def batches(
        self, blocks: Iterable[np.ndarray], rng: np.random.Generator
    ) -> Iterator[Batch]:
        """Yield this shard's part of each batch, sampling one block of rows at a time.

        Training steps are sequential, so upcoming batches are prefetched in a background thread.
        """
        chunks = (self._prepared(stack, rng) for stack in self._stacks(blocks, rng))
        with ThreadPoolExecutor(1) as pool:
            future = pool.submit(next, chunks, None)
            while chunk := future.result():
                future = pool.submit(next, chunks, None)
                yield from chunk

    def backpropagate(
        self,
        network: Network,
        grads: Network,
        batch: np.ndarray,
        rng: np.random.Generator,
    ) -> float:
        """Return a batch's mean weighted log loss and write its gradient into `grads`.

        Also updates the network's running batch normalisation statistics in place.
        """
        [prepared] = self._prepared(batch[np.newaxis], rng)
        return self._loss_and_slopes(network, grads, prepared)

    def _stacks(
        self, blocks: Iterable[np.ndarray], rng: np.random.Generator
    ) -> Iterator[np.ndarray]:
        """Poisson-sample and shuffle the rows, yielding stacks of equally sized batches."""
        size, pending = self.batch_size // self.shards, []
        chunk_size = size * _BATCHES_PER_CHUNK
        for block in blocks:
            repeats = rng.poisson(np.take(self.draw_rates, block[:, -1].astype(int)))
            indices = rng.permutation(np.repeat(np.arange(len(block)), repeats))
            for start in range(0, len(indices), chunk_size):
                rows = np.concatenate(
                    [*pending, block.take(indices[start : start + chunk_size], axis=0)]
                )
                num_batches = max((len(rows) - 1) // size - 1, 0)
                if num_batches:
                    yield rows[: num_batches * size].reshape(num_batches, size, -1)
                pending = [rows[num_batches * size :]]
        # A tiny final batch would have noisy statistics, so split the last two batches evenly.
        for rows in pending:
            yield from np.array_split(rows[np.newaxis], -(-len(rows) // size), axis=1)

    def _prepared(self, stack: np.ndarray, rng: np.random.Generator) -> list[Batch]:
        num_batches, size, _ = stack.shape
        regions = stack[..., -2].astype(int)
        labels = stack[..., -1].copy()
        signs = np.where(labels == 1, -1, 1).astype(stack.dtype)
        weights = np.where(labels == 1, self.pos_weight, 1.0) / size
        keep_masks = self._survivors(num_batches, size, rng)
        ones = np.ones(size, stack.dtype)
        dropout_scales = (1 / (1 - rate) for rate in self.dropout)
        scalars = (
            size,
            max(size - 1, 1),
            _NORM_MOMENTUM,
            NORM_EPSILON,
            *dropout_scales,
        )
        constants = [np.array(scalar, stack.dtype) for scalar in scalars]
        batch_fields = zip(stack[..., :-2], regions, labels, signs, weights, keep_masks)
        return [Batch(*fields, ones, constants) for fields in batch_fields]

    def _survivors(
        self, num_batches: int, size: int, rng: np.random.Generator
    ) -> list[list[np.ndarray]]:
        """Generate dropout keep masks by batch and layer. Each 64-bit draw covers four units."""
        mask_sizes = [
            size * len(self.shape.hidden_layers[i].bias)
            for i in range(len(self.dropout))
        ]
        offsets = np.cumsum([0, *(length // 4 + 1 for length in mask_sizes)])
        draws = rng.bit_generator.random_raw((num_batches, offsets[-1])).view(np.uint16)
        layer_masks = [
            (draws[:, start : start + length] >= int(rate * 2**16)).reshape(
                num_batches, size, -1
            )
            for start, length, rate in zip(4 * offsets, mask_sizes, self.dropout)
        ]
        return [[masks[i] for masks in layer_masks] for i in range(num_batches)]

    def _loss_and_slopes(self, network: Network, grads: Network, batch: Batch) -> float:
        size, dof, momentum, epsilon, *dropout_scales = batch.constants
        ones = batch.ones
        num_features = batch.features.shape[1]
        embeddings = network.region_embedding.take(batch.regions, axis=0)
        hidden = np.concatenate([batch.features, embeddings], axis=1)
        cache = []
        for layer, dropout_scale, keep_mask in zip(
            network.hidden_layers, dropout_scales, batch.spared, strict=True
        ):
            inputs = hidden
            centred = hidden.dot(layer.weight.T)
            mean = ones.dot(centred) / size
            centred -= mean
            sum_squares = np.einsum("ij,ij->j", centred, centred)
            running_mean = layer.norm_mean
            running_var = layer.norm_var
            running_mean += momentum * (mean + layer.bias - running_mean)
            running_var += momentum * (sum_squares / dof - running_var)
            std = np.sqrt(sum_squares / size + epsilon)
            scale = dropout_scale * layer.norm_gamma / std
            hidden = centred * scale
            hidden += dropout_scale * layer.norm_beta
            active_mask = ((hidden > 0) & keep_mask).astype(hidden.dtype)
            hidden *= active_mask
            cache.append(
                (inputs, centred, std, dropout_scale, scale[:, np.newaxis], active_mask)
            )
        logits = hidden.dot(network.output_weight) + network.output_bias

        loss = batch.weights.dot(np.logaddexp(0, batch.signs * logits))
        delta = (batch.weights * ((1 + np.tanh(logits / 2)) / 2 - batch.labels)).astype(
            hidden.dtype
        )

        grads.output_weight[:] = delta.dot(hidden)
        grads.output_bias[...] = np.add.reduce(delta)
        delta = delta[:, np.newaxis] * network.output_weight
        for layer, grad in zip(
            reversed(network.hidden_layers), reversed(grads.hidden_layers)
        ):
            inputs, centred, std, dropout_scale, scale, active_mask = cache.pop()
            delta *= active_mask
            d_beta = ones.dot(delta)
            d_gamma = np.einsum("ij,ij->j", delta, centred) / std
            np.multiply(dropout_scale, d_beta, out=grad.norm_beta)
            np.multiply(dropout_scale, d_gamma, out=grad.norm_gamma)
            centred *= d_gamma / (std * size)
            delta -= centred
            delta -= d_beta / size
            np.multiply(scale, delta.T.dot(inputs), out=grad.weight)
            # The region embedding is the only trainable input to the first layer.
            delta = delta.dot(
                scale * (layer.weight if cache else layer.weight[:, num_features:])
            )
        grads.region_embedding.fill(0)
        flat_indices = self._embedding_places.take(batch.regions, axis=0)
        delta = delta[:, delta.shape[1] - embeddings.shape[1] :]
        np.add.at(grads.region_embedding.ravel(), flat_indices.ravel(), delta.ravel())
        return float(loss)

    @cached_property
    def _embedding_places(self) -> np.ndarray:
        """Each region's indices into the flattened embedding table."""
        embedding = self.shape.region_embedding
        return np.arange(embedding.size).reshape(embedding.shape)

    def _decay(self) -> np.ndarray:
        """Return the per-parameter weight decay, which is zero for non-trainable running stats."""
        decay = np.full_like(self.state[0], self.weight_decay)
        for layer in self.shape.over(decay).hidden_layers:
            layer.norm_mean[:] = layer.norm_var[:] = 0
        return decay


class Adam:
    """Adam optimiser that updates `state` (weight and moment rows) in place, without copies."""

    def __init__(
        self, state: np.ndarray, decay: np.ndarray, learning_rate: float, shards: int
    ) -> None:
        self._decay = decay
        self._learning_rate = learning_rate
        self._shards = shards
        self._signed = state[:2]
        self._scratch = np.empty_like(state[:2])
        self._rows = (*state, *self._scratch)

    def step(self, gradient: np.ndarray, step: float) -> None:
        """Apply one update. `step` is 1-based, and `gradient` must not include weight decay."""
        weights, first_moment, second_moment, total_grad, update = self._rows
        np.multiply(self._decay, weights, out=total_grad)
        total_grad += gradient
        np.subtract(total_grad, first_moment, out=update)
        update *= 1 - _ADAM_BETA1
        first_moment += update

        # Gradient noise shrinks Adam's steps, and a shard's gradient is noisier than the global
        # batch's. Without this variance correction, each additional shard would slow convergence.
        np.multiply(self._shards - 1, first_moment, out=update)
        update *= first_moment
        grad_sq = np.multiply(total_grad, total_grad, out=total_grad)
        grad_sq += update
        grad_sq /= self._shards
        grad_sq += _ZERO_THRESHOLD**2
        grad_sq -= second_moment
        grad_sq *= 1 - _ADAM_BETA2
        second_moment += grad_sq

        denominator = np.divide(second_moment, 1 - _ADAM_BETA2**step, out=grad_sq)
        np.sqrt(denominator, out=denominator)
        denominator += _ADAM_EPSILON
        np.multiply(
            self._learning_rate / (1 - _ADAM_BETA1**step), first_moment, out=update
        )
        update /= denominator
        weights -= update

        self._signed *= np.abs(self._signed, out=self._scratch) > _ZERO_THRESHOLD
