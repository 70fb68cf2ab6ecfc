"""The cube method of balanced sampling (Deville and Tillé, 2004), for the units of one block.

Each unit has a size and an inclusion probability. A random walk moves the probabilities to 0 or 1
while preserving each unit's expectation. It only follows directions that preserve both the
expected sample count and the expected total size.
"""

import math
from collections.abc import Sequence
from itertools import product
from random import Random

# The number of balancing constraints. The flight phase leaves at most this many units undecided.
CONSTRAINTS = 2
_TOLERANCE = 1e-9


def run_flight_phase(
    probs: Sequence[float], sizes: Sequence[int], rng: Random
) -> list[float]:
    """Round all but at most two probabilities to 0 or 1, preserving both totals exactly.

    Any three units have a feasible direction, and each step decides one (Chauvet and Tillé,
    2006). Pass large units first, so that those left for the landing phase tend to be small.
    """
    probs, undecided = list(probs), []
    for unit in range(len(probs)):
        undecided.append(unit)
        undecided = [i for i in undecided if 0 < probs[i] < 1]
        if len(undecided) > CONSTRAINTS:
            direction = _null_direction(*(sizes[i] for i in undecided))
            _take_random_step(probs, dict(zip(undecided, direction)), rng)
    return probs


def run_landing_phase(probs: Sequence[float], sizes: Sequence[int]) -> list[float]:
    """Round the remaining probabilities to 0 or 1, minimizing size error and then count error."""
    probs = list(probs)
    undecided = [unit for unit, prob in enumerate(probs) if 0 < prob < 1]

    def compute_imbalance(outcome: tuple[float, ...]) -> tuple[float, float]:
        deltas = [
            (selected - probs[unit], sizes[unit])
            for unit, selected in zip(undecided, outcome)
        ]
        size_error = abs(sum(delta * size for delta, size in deltas))
        return round(size_error, 6), abs(sum(delta for delta, _ in deltas))

    best_outcome = min(
        product((0.0, 1.0), repeat=len(undecided)), key=compute_imbalance
    )
    for unit, selected in zip(undecided, best_outcome):
        probs[unit] = selected
    return probs


def _null_direction(size_a: int, size_b: int, size_c: int) -> tuple[int, int, int]:
    """Return a direction orthogonal to both (1, 1, 1) and the sizes, using their cross product."""
    if size_a == size_b == size_c:
        return 1, -1, 0
    return size_c - size_b, size_a - size_c, size_b - size_a


def _take_random_step(
    probs: list[float], direction: dict[int, int], rng: Random
) -> None:
    """Randomly step ``probs`` forward or backward to a cube face, preserving each expectation."""
    max_forward = max_backward = math.inf
    for unit, slope in direction.items():
        if slope:
            step_to_one = (1 - probs[unit]) / slope
            step_to_zero = -probs[unit] / slope
            max_forward = min(max_forward, max(step_to_one, step_to_zero))
            max_backward = min(max_backward, -min(step_to_one, step_to_zero))
    step = (
        max_forward
        if rng.random() * (max_forward + max_backward) < max_backward
        else -max_backward
    )
    for unit, slope in direction.items():
        updated = probs[unit] + step * slope
        probs[unit] = (
            0.0
            if updated < _TOLERANCE
            else 1.0 if updated > 1 - _TOLERANCE else updated
        )
