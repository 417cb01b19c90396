"""Minimal perfect hashing of byte strings with the hash-and-displace algorithm (Belazzougui et al., 2009)."""

from collections.abc import Sequence
from itertools import count

from xxhash import xxh3_64_intdigest

from forecourt.shipping import register_module_by_value

register_module_by_value(__name__)


class MinimalPerfectHash:
    """Maps n distinct keys to slots 0 to n - 1 without collisions. Unknown keys map to an arbitrary slot.

    Keys are hashed into small buckets. Each bucket stores a seed that hashes its keys to free slots.
    A single-key bucket instead stores the slot directly, encoded as a negative number.
    """

    def __init__(self, keys: Sequence[bytes]):
        if not keys or len(set(keys)) != len(keys):
            raise ValueError("A perfect hash needs distinct keys, and at least one.")
        self._n_slots = len(keys)
        self._seeds = [0] * (len(keys) // 2 + 1)
        buckets = [[] for _ in self._seeds]
        for key in keys:
            buckets[xxh3_64_intdigest(key) % len(buckets)].append(key)

        free_slots = set(range(len(keys)))
        for bucket_index, bucket in sorted(
            enumerate(buckets), key=lambda entry: -len(entry[1])
        ):
            if len(bucket) == 1:
                self._seeds[bucket_index] = ~free_slots.pop()
            elif bucket:
                self._seeds[bucket_index] = self._displace(bucket, free_slots)

    def slot(self, key: bytes) -> int:
        seed = self._seeds[xxh3_64_intdigest(key) % len(self._seeds)]
        return ~seed if seed < 0 else xxh3_64_intdigest(key, seed) % self._n_slots

    def _displace(self, bucket: list[bytes], free_slots: set[int]) -> int:
        for seed in count(1):
            slots = {xxh3_64_intdigest(key, seed) % self._n_slots for key in bucket}
            if len(slots) == len(bucket) and slots <= free_slots:
                free_slots -= slots
                return seed
