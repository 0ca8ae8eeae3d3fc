"""Viterbi decoding with a constant label-switching cost, vectorised along sequences of any length."""

from __future__ import annotations

import numpy as np


def viterbi(
    scores: np.ndarray, bounds: np.ndarray, switch_cost: float, block_size: int = 256
) -> np.ndarray:
    """Return the labels that maximise each sequence's total score minus ``switch_cost`` per label change.

    Backtracking jumps directly from each label change to the previous one, for all sequences at once.
    """
    path_scores = _forward_pass(scores, bounds, switch_cost, block_size)
    best_labels = path_scores.argmax(axis=0)
    positions = np.arange(len(scores), dtype=np.int32)
    backpointers = np.maximum.accumulate(
        np.where(path_scores < -switch_cost, positions, -1), axis=1
    )

    is_span_end = np.zeros(len(scores), bool)
    starts, ends = bounds[:-1], bounds[1:] - 1
    while (active := ends >= starts).any():
        starts, ends = starts[active], ends[active]
        is_span_end[ends] = True
        ends = backpointers[best_labels[ends], ends]
    span_ends = np.flatnonzero(is_span_end)
    return np.repeat(best_labels[span_ends], np.diff(span_ends, prepend=-1))


def _forward_pass(
    scores: np.ndarray, bounds: np.ndarray, switch_cost: float, block_size: int
) -> np.ndarray:
    """Return the score of the best path ending at each (label, row), relative to the best label for that row.

    Rows are split into blocks that are processed in lockstep. A block is recomputed whenever its assumed initial state
    differs from the previous block's final state. Path scores quickly become independent of the initial state, so
    this rarely happens more than once.
    """
    n_rows, n_labels = scores.shape
    n_blocks = n_rows // block_size + 1
    steps = (
        np.pad(scores, ((0, n_blocks * block_size - n_rows), (0, 0)))
        .reshape(n_blocks, block_size, n_labels)
        .transpose(1, 2, 0)
    )
    costs = np.full(n_blocks * block_size, switch_cost, scores.dtype)
    costs[bounds] = 0
    switch_scores = -costs.reshape(n_blocks, block_size).T

    path_scores = np.empty(steps.shape, scores.dtype)
    initial_states = np.zeros((n_labels, n_blocks), scores.dtype)
    stale_blocks = np.arange(n_blocks)
    while len(stale_blocks):
        states = steps.take(stale_blocks, axis=2)
        prev_state = initial_states[:, stale_blocks]
        for state, switch_score in zip(
            states, switch_scores.take(stale_blocks, axis=1), strict=True
        ):
            state += np.maximum(prev_state, switch_score)
            state -= state.max(axis=0)
            prev_state = state
        path_scores[:, :, stale_blocks] = states
        incoming_states = np.roll(path_scores[-1], 1, axis=1)
        initial_states, stale_blocks = incoming_states, np.flatnonzero(
            (incoming_states != initial_states).any(axis=0)
        )
    return path_scores.transpose(1, 2, 0).reshape(n_labels, -1)[:, :n_rows]
