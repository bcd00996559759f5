"""Minimal perfect hashing of byte strings using hash-and-displace (Belazzougui et al., 2009)."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import count

from xxhash import xxh3_64_intdigest


class PerfectHash:
    """A static mapping that stores n keys in exactly n slots, so a lookup needs one key comparison and no probing.

    The first hash selects a bucket. A multi-key bucket stores the seed of a second hash that maps all its keys to free
    slots. A single-key bucket stores the bitwise complement of its slot index.
    """

    def __init__(self, mapping: Mapping[bytes, int]):
        self.size = size = len(mapping)
        buckets: list[list[bytes]] = [[] for _ in range(size)]
        for key in mapping:
            buckets[xxh3_64_intdigest(key) % size].append(key)

        self.displacements = [0] * size
        self.keys = [None] * size
        free_slots = (slot for slot in range(size) if self.keys[slot] is None)
        for bucket_idx in sorted(range(size), key=lambda idx: -len(buckets[idx])):
            bucket = buckets[bucket_idx]
            if len(bucket) == 1:
                self.displacements[bucket_idx] = ~next(free_slots)
            elif bucket:
                self.displacements[bucket_idx] = next(
                    seed for seed in count(1) if self._places_all(bucket, seed)
                )
            for key in bucket:
                self.keys[self.slot(key)] = key
        self.values = [mapping[key] for key in self.keys]

    def _places_all(self, bucket: list[bytes], seed: int) -> bool:
        slots = {xxh3_64_intdigest(key, seed) % self.size for key in bucket}
        return len(slots) == len(bucket) and all(
            self.keys[slot] is None for slot in slots
        )

    def slot(self, key: bytes) -> int:
        displacement = self.displacements[xxh3_64_intdigest(key) % self.size]
        return (
            ~displacement
            if displacement < 0
            else xxh3_64_intdigest(key, displacement) % self.size
        )

    def get(self, key: bytes) -> int | None:
        slot = self.slot(key)
        return self.values[slot] if self.keys[slot] == key else None
