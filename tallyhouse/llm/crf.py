"""Numerical routines for a linear-chain conditional random field, vectorised over many sequences.

Sequences are concatenated. Each position has an emission score per label, and each label pair has a transition score;
a labelling's probability is proportional to the exponential of its total score (Lafferty, McCallum and Pereira, 2001).
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.batches import offsets, places


@dataclass(frozen=True)
class Posterior:
    """The result of the forward-backward algorithm."""

    marginals: np.ndarray
    """The marginal probability of each label at each position."""
    steps: np.ndarray
    """The expected transition count for each pair of labels."""
    log_partition: float
    """The log partition function, summed over all sequences."""


def forward_backward(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> Posterior:
    """Compute the posterior for sequences of the given ``lengths``, from one row of label ``scores`` per position.

    Positions are packed in time-major order, longest sequence first, so one matrix multiplication
    advances all sequences still active at a time step.
    """
    time_steps = places(lengths)
    starts = offsets(np.bincount(time_steps))
    packed_indices = starts[time_steps] + np.repeat(
        np.argsort(np.argsort(-lengths, kind="stable")), lengths
    )
    starts = starts.tolist()
    ones = np.ones((len(transitions), 1))
    max_scores = scores.max(axis=1, keepdims=True)
    emissions = np.empty(scores.shape)
    exp_transitions = np.exp(transitions)
    emissions[packed_indices] = np.exp(scores - max_scores)

    forward = emissions.copy()
    norms = np.empty((len(scores), 1))
    for prev_start, start, end in zip([None, *starts], starts, starts[1:]):
        current = forward[start:end]
        if prev_start is not None:
            current *= forward[prev_start : prev_start + end - start] @ exp_transitions
        current /= np.matmul(current, ones, out=norms[start:end])

    emissions /= norms
    backward = np.ones(scores.shape)
    pair_sums = np.zeros(exp_transitions.shape)
    for prev_start, start, end in reversed(list(zip(starts, starts[1:], starts[2:]))):
        prev_slice = slice(prev_start, prev_start + end - start)
        message = emissions[start:end] * backward[start:end]
        np.matmul(message, exp_transitions.T, out=backward[prev_slice])
        pair_sums += forward[prev_slice].T @ message
    forward *= backward
    return Posterior(
        forward[packed_indices],
        pair_sums * exp_transitions,
        float(np.log(norms).sum() + max_scores.sum()),
    )


def minimize(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_point: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimise a convex ``loss`` that returns ``(value, gradient)``, using L-BFGS with a backtracking line search."""
    point, history = initial_point, deque(maxlen=8)
    value, gradient = loss(point)
    for _ in range(max_iter):
        if np.abs(gradient).max(initial=0) < 1e-4:
            break
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        direction *= (
            history[-1][0] @ history[-1][1] / (history[-1][1] @ history[-1][1])
            if history
            else 1e-3
        )
        for step, grad_diff in history:
            direction = (
                direction
                + (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
            )
        while (trial := loss(point + direction))[0] > value + 1e-4 * (
            gradient @ direction
        ):
            direction /= 2
        if trial[0] >= value:
            break
        history.append((direction, trial[1] - gradient))
        point, (value, gradient) = point + direction, trial
    return point
