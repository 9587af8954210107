"""A cuckoo filter: a set of 128-bit digests that allows deletion, in two bytes per digest and slot."""

from __future__ import annotations

import numpy as np

SLOTS = 4
FULL = 0.8
ROUNDS = 500


class CuckooFilter:
    """Each digest leaves a tag in one of two buckets; a bucket has four slots, 0 is empty."""

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def for_digests(cls, count: int) -> CuckooFilter:
        buckets = 1 << max(2, int(np.ceil(np.log2(max(1, count) / SLOTS / FULL))))
        return cls(np.zeros((buckets, SLOTS), np.uint16))

    @classmethod
    def from_bytes(cls, data) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def _places(self, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        tag = (digests[:, 1] >> np.uint64(48)).astype(np.uint16)
        return (digests[:, 0] & np.uint64(len(self.table) - 1)).astype(np.int64), np.maximum(tag, 1)

    def _other(self, bucket: np.ndarray, tag: np.ndarray) -> np.ndarray:
        return bucket ^ ((tag.astype(np.int64) * 0x5BD1E995) & (len(self.table) - 1))

    def contains(self, digests: np.ndarray) -> np.ndarray:
        bucket, tag = self._places(digests)
        return ((self.table[bucket] == tag[:, None]) | (self.table[self._other(bucket, tag)] == tag[:, None])).any(1)

    def _put(self, bucket: np.ndarray, tag: np.ndarray) -> np.ndarray:
        """Fill free slots; returns which tags found none.  Tags must be sorted by bucket."""
        rank = np.arange(len(bucket)) - np.searchsorted(bucket, bucket)
        free = self.table[bucket] == 0
        slot = free & (free.cumsum(1) == rank[:, None] + 1)
        placed = slot.any(1)
        self.table[bucket[placed], slot[placed].argmax(1)] = tag[placed]
        return ~placed

    def insert(self, digests: np.ndarray) -> None:
        """Add distinct digests; tags without a free slot push others to their second bucket."""
        bucket, tag = self._places(digests)
        rng = np.random.default_rng(len(tag))
        for turn in range(ROUNDS):
            order = np.argsort(bucket, kind="stable")
            bucket, tag = bucket[order], tag[order]
            left = self._put(bucket, tag)
            bucket, tag = bucket[left], tag[left]
            if not len(tag):
                return
            if turn:
                first = np.unique(bucket, return_index=True)[1]
                slot = rng.integers(0, SLOTS, len(first))
                pushed = self.table[bucket[first], slot]
                self.table[bucket[first], slot] = tag[first]
                tag[first] = pushed
            bucket = self._other(bucket, tag)
        raise OverflowError("the cuckoo filter is too full")

    def delete(self, digests: np.ndarray) -> np.ndarray:
        """Take out digests that were inserted; returns which were found."""
        bucket, tag = self._places(digests)
        found = np.zeros(len(tag), bool)
        for place in (bucket, self._other(bucket, tag)):
            for i in np.flatnonzero(~found & (self.table[place] == tag[:, None]).any(1)):
                slots = np.flatnonzero(self.table[place[i]] == tag[i])
                if len(slots):
                    self.table[place[i], slots[0]] = 0
                    found[i] = True
        return found
