"""Scaled forward-backward algorithm for hidden Markov models, vectorized across sequences."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from maltlake.llm.arrays import lengths_to_offsets, offsets_to_segment_ids, sum_segments


class HmmParams(NamedTuple):
    """HMM probabilities or counts: ``start[state]``, ``transition[state, next]`` and ``emission[symbol, state]``."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def from_rows(cls, matrix: np.ndarray) -> HmmParams:
        """Split a stacked matrix with one column per state into start, transition and emission views."""
        return cls(
            matrix[0], matrix[1 : 1 + matrix.shape[1]], matrix[1 + matrix.shape[1] :]
        )


def compute_log10_likelihoods(
    model: HmmParams, symbols: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Compute the exact log10 likelihood of each sequence, marginalized over all state paths.

    Forward probabilities are normalized after each symbol to prevent underflow on long sequences. The likelihood
    is the product of the scaling factors.
    """
    positions, steps = _order_by_time_step(offsets)
    observations = symbols[positions]
    scales = np.empty(len(symbols))
    prior = model.start[None]
    ones = np.ones_like(model.start)
    for step in steps:
        forward = model.emission.take(observations[step], axis=0)
        forward *= prior[: len(forward)]
        scales[positions[step]] = scale = forward @ ones
        prior = (forward / scale[:, None]) @ model.transition
    return sum_segments(np.log10(scales), offsets)


def add_expected_counts(
    counts: HmmParams, model: HmmParams, symbols: np.ndarray, offsets: np.ndarray
) -> None:
    """Add the expected start, transition and emission counts to ``counts`` in place (Baum-Welch E-step)."""
    positions, steps = _order_by_time_step(offsets)
    observations = symbols[positions]
    prior = model.start[None]
    ones = np.ones_like(model.start)
    posterior = model.emission.take(observations, axis=0)
    scales = np.empty((len(symbols), 1), model.start.dtype)
    for step in steps:
        forward = posterior[step]
        forward *= prior[: len(forward)]
        scales[step, 0] = 1 / (forward @ ones)
        forward *= scales[step]
        prior = forward @ model.transition
    weighted_backward = posterior[:0]
    transition_sums = np.zeros_like(counts.transition)
    emission_counts = np.zeros(model.emission.size, ones.dtype)
    row_offsets = observations[:, None].astype(np.intp) * len(ones)
    states = np.arange(len(ones))
    for step in reversed(steps):
        active_posterior = posterior[step][: len(weighted_backward)]
        backward = weighted_backward @ model.transition.T
        transition_sums += active_posterior.T @ weighted_backward
        active_posterior *= backward
        np.add.at(
            emission_counts,
            (row_offsets[step] + states).ravel(),
            posterior[step].ravel(),
        )
        weighted_backward = model.emission.take(observations[step], axis=0)
        weighted_backward *= scales[step]
        weighted_backward[: len(backward)] *= backward
    counts.start[:] += posterior[steps[0]].sum(axis=0)
    counts.transition[:] += transition_sums * model.transition
    counts.emission[:] += emission_counts.reshape(counts.emission.shape)


def _order_by_time_step(offsets: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Return the symbol positions in time-major order and a slice into them for each time step.

    Sequences are sorted by descending length, so those active at each step are a prefix of the previous step's.
    """
    lengths = np.diff(offsets)
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    bounds = lengths_to_offsets(active_counts)
    starts = offsets[np.argsort(-lengths, kind="stable")]
    step_ids = offsets_to_segment_ids(bounds)
    return starts[np.arange(len(step_ids)) - bounds[step_ids]] + step_ids, [
        slice(*pair) for pair in pairwise(bounds.tolist())
    ]
