"""Test prefetching of a shard's training batches."""

import tracemalloc
from threading import Event

import numpy as np

from cartscore.models.feature_space import FeatureSpace
from cartscore.models.replica import Replica
from cartscore.models.training import TrainingSettings, initialise_network

SETTINGS = TrainingSettings(widths=(65, 7, 3))


def make_replica(batch_size: int, rate: float) -> Replica:
    network = initialise_network(FeatureSpace(["a"], [0.0], [1.0], ["north"]), SETTINGS)
    return Replica(
        network, None, 0, 0.001, 0, batch_size, SETTINGS.dropout, 7, (rate, rate), [0]
    )


def test_batches_are_prefetched_during_training_step():
    second_block_requested = Event()

    def generate_blocks():
        yield np.zeros((1000, 3))
        second_block_requested.set()
        yield np.zeros((1000, 3))

    batches = make_replica(128, rate=1).batches(
        generate_blocks(), np.random.default_rng(0)
    )
    next(batches)
    assert second_block_requested.wait(timeout=5)


def test_prefetched_batches_match_sequential_random_draws():
    block = np.column_stack([np.arange(900), np.zeros((900, 2))])
    rng = np.random.default_rng(3)
    expected_indices = rng.permutation(
        np.repeat(np.arange(900), rng.poisson(np.ones(900)))
    )
    batches = list(make_replica(9, rate=1).batches([block], np.random.default_rng(3)))
    assert np.array_equal(
        np.concatenate([batch.features[:, 0] for batch in batches]), expected_indices
    )
    for batch in batches:
        for keep_mask, width, dropout in zip(
            batch.spared, SETTINGS.widths, SETTINGS.dropout
        ):
            mask_size = len(batch) * width
            bits = rng.bit_generator.random_raw(mask_size // 4 + 1).view(np.uint16)[
                :mask_size
            ]
            assert np.array_equal(
                keep_mask, bits.reshape(-1, width) >= int(dropout * 2**16)
            )


def test_memory_stays_bounded_for_heavily_oversampled_row():
    batches = make_replica(128, rate=200_000).batches(
        [np.zeros((1, 3))], np.random.default_rng(0)
    )
    tracemalloc.start()
    try:
        assert sum(map(len, batches)) > 190_000
        assert tracemalloc.get_traced_memory()[1] < 10_000_000
    finally:
        tracemalloc.stop()
