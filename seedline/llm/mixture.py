"""Deficit round-robin scheduling of tokens from queues into training windows."""

from collections.abc import Iterator, Sequence


class Mixture:
    """Scheduler that serves queues of known token ``sizes`` in proportion to positive ``weights``.

    Each window credits every queue with its share, and credit not served as whole tokens carries
    over as its deficit. When a queue is exhausted, its share is redistributed among the others.

    The state at any token offset depends only on the sizes and weights, so a task can compute its
    initial deficits without waiting for the preceding task.
    """

    def __init__(self, sizes: Sequence[int], weights: Sequence[int]):
        self.sizes = list(sizes)
        self.weights = list(weights)
        self.total = sum(sizes)
        self._dry_first = sorted(
            range(len(sizes)), key=lambda q: (sizes[q] << 128) // weights[q]
        )

    def served(self, n_tokens: int) -> list[int]:
        """Return each queue's integer share of the first ``n_tokens``, monotonic in ``n_tokens``."""
        return self._divide(n_tokens, lambda num, denom: (num + denom // 2) // denom)

    def credited(self, n_tokens: int) -> list[float]:
        """Return each queue's unrounded share of the first ``n_tokens``."""
        return self._divide(n_tokens, lambda num, denom: num / denom)

    def rounds(self, start: int, end: int, window: int) -> Iterator[list[int]]:
        """Yield per-queue token allocations for each window between two token offsets."""
        end = min(end, self.total)
        served, credit = self.served(start), self.credited(start)
        pending = [
            at_end - at_start for at_start, at_end in zip(served, self.served(end))
        ]
        deficits = [target - actual for target, actual in zip(credit, served)]
        for window_start in range(start, end, window):
            capacity = min(window, end - window_start)
            prev_credit, credit = credit, self.credited(window_start + capacity)
            deficits = [
                deficit + curr - prev
                for deficit, curr, prev in zip(deficits, credit, prev_credit)
            ]
            allocations = _allocate_round(deficits, pending, capacity)
            deficits = [
                deficit - allocated for deficit, allocated in zip(deficits, allocations)
            ]
            pending = [
                count - allocated for count, allocated in zip(pending, allocations)
            ]
            yield allocations

    def _divide(self, n_tokens: int, divide_fn) -> list:
        shares = [0] * len(self.sizes)
        remaining_tokens = min(n_tokens, self.total)
        remaining_weight = sum(self.weights)
        for queue in self._dry_first:
            shares[queue] = min(
                self.sizes[queue],
                divide_fn(remaining_tokens * self.weights[queue], remaining_weight),
            )
            remaining_tokens -= shares[queue]
            remaining_weight -= self.weights[queue]
        return shares


def _allocate_round(
    deficits: list[float], pending: list[int], capacity: int
) -> list[int]:
    """Allocate the integer part of each deficit, then assign leftover slots by largest remainder."""
    allocations = []
    for deficit, count in zip(deficits, pending):
        allocations.append(max(0, min(int(deficit), count, capacity)))
        capacity -= allocations[-1]
    while capacity:
        eligible = [
            queue for queue, count in enumerate(pending) if count > allocations[queue]
        ]
        for queue in sorted(eligible, key=lambda q: allocations[q] - deficits[q])[
            :capacity
        ]:
            allocations[queue] += 1
            capacity -= 1
    return allocations
