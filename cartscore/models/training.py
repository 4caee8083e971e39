"""Data-parallel network training with local updates and model averaging.

The training rows and every batch are split across shards: each shard's task takes one step per
batch on its own part of it. An epoch therefore has as many steps as on a single machine.
The shards' weights are averaged several times per epoch (McMahan et al. 2017, "Communication-
Efficient Learning of Deep Networks from Decentralized Data"). Averaging shuffles no rows, and tasks
are deterministic, so retrying a failed task gives the same result.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame

from cartscore.models.blocks import MatrixBlocks, in_blocks
from cartscore.models.checkpoint import Checkpoint
from cartscore.models.feature_space import FeatureSpace
from cartscore.models.network import Layer, Network
from cartscore.models.replica import Replica
from cartscore.operators.sampling import SEED, TEST_FRACTION, LabelCounts
from cartscore.schemas import LABEL_COL, CUSTOMER_KEY


@dataclass(frozen=True)
class TrainingSettings:
    """Network architecture and training hyperparameters.

    `shards` tasks train in parallel regardless of data size. For a very large store, increase it
    together with `batch_size`, so that each shard still gets a few dozen rows per batch.
    """

    epochs: int = 20
    batch_size: int = 512
    learning_rate: float = 0.001
    weight_decay: float = 0.0001
    halve_rate_after: int = 4
    embedding_dim: int = 4
    widths: tuple[int, ...] = (128, 64, 32)
    dropout: tuple[float, ...] = (0.4, 0.3, 0.2)
    test_share: float = TEST_FRACTION
    seed: int = SEED
    shards: int = 4
    merges_per_epoch: int = 3

    def __post_init__(self) -> None:
        if not 1 <= self.shards <= self.batch_size // 2 or self.merges_per_epoch < 1:
            raise ValueError(
                "Each shard needs two rows of a batch, and each epoch a merge."
            )

    def rate_after(self, losses: Sequence[float | None]) -> float:
        """Return the learning rate after the given epoch losses, halving it on each plateau."""
        rate = self.learning_rate
        best_loss = math.inf
        stalled_epochs = 0
        for loss in losses:
            if loss is not None and loss < best_loss:
                best_loss, stalled_epochs = loss, 0
            elif (stalled_epochs := stalled_epochs + 1) == self.halve_rate_after:
                rate, stalled_epochs = rate / 2, 0
        return rate


@dataclass(frozen=True)
class TrainingState:
    """The per-epoch loss history and optimiser state needed to resume training.

    `state` packs the weights and Adam's two moments as three float32 rows.
    """

    losses: list[float | None]
    steps: float
    state: bytes

    @property
    def epochs_done(self) -> int:
        """The number of completed epochs."""
        return len(self.losses)

    def unpacked(self) -> np.ndarray:
        """Deserialise `state` into a three-row array."""
        return np.frombuffer(self.state, np.float32).reshape(3, -1)


class Trainer:
    """Trains the network on unscaled feature rows whose class distribution is `counts`."""

    def __init__(
        self,
        space: FeatureSpace,
        settings: TrainingSettings,
        counts: LabelCounts,
        pos_weight: int,
    ) -> None:
        self._space = space
        self._settings = settings
        self._pos_weight = pos_weight
        self._untrained = initialise_network(space, settings)
        self._rates = [
            rate / settings.merges_per_epoch for rate in counts.draw_rates(pos_weight)
        ]

    def initial_state(self) -> TrainingState:
        """Return a state with randomly initialised weights and zeroed optimiser moments."""
        weights = self._untrained.flat()
        state = np.stack([weights, np.zeros_like(weights), np.zeros_like(weights)])
        return TrainingState([], 0.0, state.astype(np.float32).tobytes())

    def checkpoint(self, state: TrainingState) -> Checkpoint:
        """Build a checkpoint from a training state, for scoring or saving."""
        network = self._untrained.over(state.unpacked()[0])
        return Checkpoint(state.epochs_done - 1, self._space, network)

    def epochs(
        self, train_df: DataFrame, state: TrainingState, until: int
    ) -> Iterator[TrainingState]:
        """Train from `state` up to a total of `until` epochs, yielding the state after each."""
        with in_blocks(self._shards(train_df), np.float32) as shards:
            while state.epochs_done < until:
                state = self._run_epoch(shards, state)
                yield state

    def _shards(self, train_df: DataFrame) -> DataFrame:
        """Hash-partition and sort rows so shard contents and order depend only on customer ids."""
        scaled = (
            f"float({expr}) AS {name}"
            for name, expr in self._space.standardised().items()
        )
        encoded_df = self._space.with_region_code(train_df)
        inputs_df = encoded_df.selectExpr(
            f"xxhash64({CUSTOMER_KEY}) AS key", *scaled, "code", LABEL_COL
        )
        sharded_df = inputs_df.repartition(self._settings.shards, "key")
        return sharded_df.sortWithinPartitions(*inputs_df.columns).drop("key")

    def _run_epoch(self, shards: MatrixBlocks, state: TrainingState) -> TrainingState:
        settings = self._settings
        replica_state = state.unpacked()
        steps = state.steps
        num_samples = 0.0
        loss = 0.0
        for round_idx in range(settings.merges_per_epoch):
            replica = Replica(
                shape=self._untrained,
                state=replica_state,
                steps=steps,
                learning_rate=settings.rate_after(state.losses),
                weight_decay=settings.weight_decay,
                batch_size=settings.batch_size,
                dropout=settings.dropout,
                pos_weight=self._pos_weight,
                draw_rates=self._rates,
                seed=(settings.seed, state.epochs_done, round_idx),
                shards=settings.shards,
            )
            if (sums := shards.add_up(replica.train)) is not None:
                num_samples = num_samples + float(sums[0])
                loss = loss + float(sums[1])
                steps = float(sums[2] / sums[0])
                replica_state = (sums[3:] / sums[0]).astype(np.float32).reshape(3, -1)
        mean_loss = loss / num_samples if num_samples else None
        return TrainingState([*state.losses, mean_loss], steps, replica_state.tobytes())


def initialise_network(space: FeatureSpace, settings: TrainingSettings) -> Network:
    """Build a randomly initialised network using the architecture and seed in `settings`."""
    rng = np.random.default_rng(settings.seed)

    def init_uniform(fan_in: int, *shape: int) -> np.ndarray:
        return np.asarray(rng.uniform(-1, 1, shape) / math.sqrt(fan_in))

    sizes = [len(space.feature_names) + settings.embedding_dim, *settings.widths]
    layers = [
        Layer(
            weight=init_uniform(fan_in, fan_out, fan_in),
            bias=init_uniform(fan_in, fan_out),
            norm_mean=np.zeros(fan_out),
            norm_var=np.ones(fan_out),
            norm_gamma=np.ones(fan_out),
            norm_beta=np.zeros(fan_out),
        )
        for fan_in, fan_out in pairwise(sizes)
    ]
    # Start region embeddings near zero, so their distances reflect training, not initialisation.
    embedding = rng.normal(0, 0.001, (len(space.region_names), settings.embedding_dim))
    return Network(
        embedding, layers, init_uniform(sizes[-1], sizes[-1]), init_uniform(sizes[-1])
    )
