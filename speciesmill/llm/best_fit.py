"""Best-fit-decreasing bin packing, with a segment tree over the remaining capacities (Ding et al., 2024)."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence


class BinCapacityTree:
    """Max segment tree of bins by remaining capacity. Leaf r holds r if any bin has that capacity left, else 0."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.tree = [0] * (2 * self.leaves)
        self.with_room: dict[int, list[int]] = defaultdict(list)

    def add(self, bin_id: int, remaining: int) -> None:
        self.with_room[remaining].append(bin_id)
        self._set_leaf(remaining, remaining)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove the best-fit bin for `size` and return (bin id, remaining capacity), or None if no bin fits."""
        if self.tree[1] < size:
            return None
        node = 1
        while node < self.leaves:
            node = 2 * node + (self.tree[2 * node] < size)
        remaining = node - self.leaves
        bin_id = self.with_room[remaining].pop()
        if not self.with_room[remaining]:
            self._set_leaf(remaining, 0)
        return bin_id, remaining

    def _set_leaf(self, remaining: int, value: int) -> None:
        node = self.leaves + remaining
        self.tree[node] = value
        while node := node // 2:
            self.tree[node] = max(self.tree[2 * node], self.tree[2 * node + 1])


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items and return each bin's item indices. Sizes must be from 1 to `capacity`; ties keep input order."""
    bins: list[list[int]] = []
    open_bins = BinCapacityTree(capacity)
    for index in sorted(range(len(sizes)), key=lambda index: -sizes[index]):
        bin_id, remaining = open_bins.take_tightest(sizes[index]) or (
            len(bins),
            capacity,
        )
        if bin_id == len(bins):
            bins.append([])
        bins[bin_id].append(index)
        if remaining > sizes[index]:
            open_bins.add(bin_id, remaining - sizes[index])
    return bins
