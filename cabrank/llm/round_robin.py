"""Deficit round-robin over token queues (after Shreedhar and Varghese, 1996) that can start at any window.

Each window is one round over all queues. A queue adds its quantum, a fixed share of the remaining
capacity, to its deficit counter, emits as many whole tokens as the counter allows, and carries the remainder
to the next window. Queues are served in the order in which they are exhausted, so an empty queue's capacity
is redistributed proportionally to the others, and every window is filled exactly.

The counters depend only on the number of tokens packed so far. A partition can therefore compute
the exact deficits left by the preceding partitions without waiting for them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

# Fixed-point scale for shares and deficits, small enough that products fit in 64 bits.
WEIGHT_SCALE = 1 << 31


@dataclass(frozen=True)
class Queue:
    number: int
    share: int
    tokens: int
    tokens_behind: int

    def served(self, quota, capacity):
        """Return the tokens served: ``quota``, raised to cover what later queues cannot and capped at the queue size."""
        return np.minimum(np.maximum(quota, capacity - self.tokens_behind), self.tokens)


@dataclass(frozen=True)
class RoundRobinScheduler:
    queues: tuple[Queue, ...]

    @classmethod
    def of(
        cls, queue_sizes: Mapping[int, int], weights: Mapping[int, float]
    ) -> RoundRobinScheduler:
        """Build a scheduler from token counts per queue. Unweighted queues are served once the others are empty."""
        exact_weights = {
            queue_id: Fraction(weights.get(queue_id, 0)) for queue_id in queue_sizes
        }
        finish_times = {
            queue_id: queue_sizes[queue_id] / weight if weight else math.inf
            for queue_id, weight in exact_weights.items()
        }
        queues = []
        remaining_weight = sum(exact_weights.values())
        remaining_tokens = sum(queue_sizes.values())
        for queue_id in sorted(sorted(queue_sizes), key=finish_times.get):
            remaining_tokens -= queue_sizes[queue_id]
            share = (
                math.ceil(WEIGHT_SCALE * exact_weights[queue_id] / remaining_weight)
                if remaining_weight
                else WEIGHT_SCALE
            )
            queues.append(
                Queue(queue_id, share, queue_sizes[queue_id], remaining_tokens)
            )
            remaining_weight -= exact_weights[queue_id]
        return cls(tuple(queues))

    @property
    def tokens(self) -> int:
        return sum(queue.tokens for queue in self.queues)

    def _carried(self, num_packed) -> Iterator[tuple]:
        """Yield each queue with its cumulative capacity, cumulative quota and deficit after ``num_packed`` tokens."""
        capacity = np.minimum(num_packed, self.tokens)
        for queue in self.queues:
            quotient, remainder = np.divmod(capacity, WEIGHT_SCALE)
            quota, deficit = np.divmod(remainder * queue.share, WEIGHT_SCALE)
            quota = quota + quotient * queue.share
            yield queue, capacity, quota, deficit
            capacity = capacity - queue.served(quota, capacity)

    def positions(self, queue_ids: np.ndarray, num_packed: np.ndarray) -> np.ndarray:
        """Return how many tokens queue ``queue_ids[i]`` has emitted once ``num_packed[i]`` are packed in total."""
        positions = np.zeros(len(queue_ids), np.int64)
        for queue, capacity, quota, _ in self._carried(num_packed):
            np.copyto(
                positions,
                queue.served(quota, capacity),
                where=queue_ids == queue.number,
            )
        return positions

    def turns(
        self, num_packed: int, window_capacities: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each queue's id and its token count in each window following the first ``num_packed`` tokens."""
        for queue, capacity, quota, deficit in self._carried(num_packed):
            counters = deficit + np.cumsum(window_capacities * queue.share)
            served = queue.served(
                quota + counters // WEIGHT_SCALE,
                capacity + np.cumsum(window_capacities),
            )
            token_counts = np.diff(served, prepend=queue.served(quota, capacity))
            yield queue.number, token_counts
            window_capacities = window_capacities - token_counts
