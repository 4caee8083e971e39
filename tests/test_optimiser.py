"""Tests for the numerical correctness and memory usage of Adam optimiser steps."""

import tracemalloc

import numpy as np
import pytest

from cartscore.models.replica import Adam


@pytest.mark.parametrize("shards", [1, 3, 4])
def test_steps_match_reference_formula_exactly_across_restart(shards):
    rng = np.random.default_rng(0)
    state = np.zeros((3, 500), np.float32)
    weight_decay = np.full(500, 0.0001, np.float32)
    magnitudes = np.logspace(-18, 0, 500)
    state[0] = magnitudes * rng.normal(size=500)
    weights, first_moment, second_moment = state.copy()
    for attempt_steps in (range(1, 11), range(11, 21)):
        state = state.copy()
        optimiser = Adam(state, weight_decay, 0.001, shards)
        for step in attempt_steps:
            gradient = (magnitudes * rng.normal(size=500)).astype(np.float32)
            optimiser.step(gradient, step)
            total_grad = gradient + weight_decay * weights
            first_moment = first_moment + (1 - 0.9) * (total_grad - first_moment)
            squared_grad = (
                total_grad * total_grad + (shards - 1) * first_moment * first_moment
            ) / shards
            second_moment = second_moment + (1 - 0.999) * (
                squared_grad + 1e-30 - second_moment
            )
            denominator = np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8
            weights = weights - 0.001 / (1 - 0.9**step) * first_moment / denominator
            weights, first_moment = (
                row * (np.abs(row) > 1e-15) for row in (weights, first_moment)
            )
            assert np.array_equal(state, [weights, first_moment, second_moment])


def test_step_does_not_copy_weights():
    state = np.ones((3, 200_000), np.float32)
    gradient = np.ones(200_000, np.float32)
    optimiser = Adam(state, np.zeros_like(gradient), 0.001, shards=4)
    tracemalloc.start()
    try:
        optimiser.step(gradient, 1)
        assert tracemalloc.get_traced_memory()[1] < gradient.nbytes
    finally:
        tracemalloc.stop()
