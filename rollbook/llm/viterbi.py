"""Batched Viterbi decoding with a uniform penalty for switching state.

A sequential pass over one long sequence cannot be vectorised in NumPy, so all sequences are
concatenated and split into fixed-length lanes that are processed in parallel. A lane is recomputed
whenever its initial scores change. Their influence fades quickly along a path, so two iterations
usually suffice. The result is identical to that of a single left-to-right pass.
"""

from __future__ import annotations

import numpy as np

LANE_STEPS = 128


def _reshape_to_lanes(values: np.ndarray) -> np.ndarray:
    """Reshape ``(row, position)`` to ``(step, row, lane)``, padding with zeros."""
    padded = np.pad(values, [(0, 0), (0, -values.shape[1] % LANE_STEPS)])
    return np.ascontiguousarray(
        padded.reshape(len(values), -1, LANE_STEPS).transpose(2, 0, 1)
    )


def _path_scores(
    scores: np.ndarray, is_sequence_start: np.ndarray, penalty: int
) -> np.ndarray:
    """Return the best path score per state and position, relative to that position's maximum."""
    emissions = _reshape_to_lanes(scores)
    switch_scores = _reshape_to_lanes(
        np.where(is_sequence_start, 0, -penalty).astype(scores.dtype)[None]
    )
    path_scores = np.empty_like(emissions)
    initial_scores = np.zeros_like(emissions[0])
    active_lanes = np.arange(emissions.shape[2])
    while active_lanes.size:
        lane_scores = emissions.take(active_lanes, axis=2)
        prev_scores = initial_scores[:, active_lanes]
        for step_scores, switch_score in zip(
            lane_scores, switch_scores.take(active_lanes, axis=2)
        ):
            step_scores += np.maximum(prev_scores, switch_score)
            step_scores -= step_scores.max(axis=0)
            prev_scores = step_scores
        path_scores[:, :, active_lanes] = lane_scores
        active_lanes = (
            np.flatnonzero(
                (initial_scores[:, 1:] != path_scores[-1, :, :-1]).any(axis=0)
            )
            + 1
        )
        initial_scores[:, 1:] = path_scores[-1, :, :-1]
    return path_scores.transpose(1, 2, 0).reshape(len(scores), -1)[:, : scores.shape[1]]


def decode_best_runs(
    scores: np.ndarray, offsets: np.ndarray, penalty: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sequence's best path, run-length encoded as run offsets and states.

    ``scores`` is an integer array of shape ``(states, positions)``, and ``offsets`` delimits the
    sequences. Ties are broken by staying in the current state, then by the lowest state index.
    """
    num_positions = scores.shape[1]
    if not num_positions:
        return np.zeros(1, np.int64), np.zeros(0, np.int64)
    non_empty = np.diff(offsets) > 0
    is_sequence_start = np.zeros(num_positions, bool)
    is_sequence_start[offsets[:-1][non_empty]] = True
    path_scores = _path_scores(scores, is_sequence_start, penalty)
    is_run_start = is_sequence_start | (np.roll(path_scores, 1, axis=1) < -penalty)
    last_run_start = np.maximum.accumulate(
        is_run_start * np.arange(num_positions, dtype=np.int32), axis=1
    )

    state_by_start = np.full(num_positions, -1)
    ends = offsets[1:][non_empty] - 1
    while ends.size:
        states = path_scores[:, ends].argmax(axis=0)
        starts = last_run_start[states, ends]
        state_by_start[starts] = states
        ends = starts[~is_sequence_start[starts]] - 1
    starts = np.flatnonzero(state_by_start >= 0)
    return np.append(starts, num_positions), state_by_start[starts]
