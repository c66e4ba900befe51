"""A cuckoo filter (Fan, Andersen, Kaminsky and Mitzenmacher, 2014) for 64-bit hashes.

It has no false negatives and a false positive rate of about 1 in 10,000. Unlike a Bloom
filter, it supports deletion.
"""

import random
from typing import Self

import numpy as np

BUCKET_SLOTS = 4
INITIAL_LOAD_FACTOR = 0.7
MAX_EVICTIONS = 500
EMPTY_SLOT = 0
HASH_MULTIPLIER = 0x5BD1E995


class FilterFullError(Exception):
    """Raised when an insert finds no free slot. The filter has lost a key and must be rebuilt with more capacity."""


class CuckooFilter:
    """Stores 16-bit fingerprints in a power-of-two number of buckets. Each key has two candidate buckets."""

    def __init__(self, content: bytes):
        self.slots = np.frombuffer(content, np.uint16).reshape(-1, BUCKET_SLOTS).copy()

    @classmethod
    def of(cls, keys: np.ndarray) -> Self:
        num_buckets = (
            1 << int(len(keys) / INITIAL_LOAD_FACTOR / BUCKET_SLOTS).bit_length()
        )
        while True:
            cuckoo_filter = cls(
                np.zeros((num_buckets, BUCKET_SLOTS), np.uint16).tobytes()
            )
            try:
                cuckoo_filter.insert(keys)
                return cuckoo_filter
            except FilterFullError:
                num_buckets *= 2

    def to_bytes(self) -> bytes:
        return self.slots.tobytes()

    def contains(self, keys: np.ndarray) -> np.ndarray:
        fingerprints, buckets, alt_buckets = self._places(keys)
        return (
            (self.slots[buckets] == fingerprints[:, None])
            | (self.slots[alt_buckets] == fingerprints[:, None])
        ).any(axis=1)

    def insert(self, keys: np.ndarray) -> None:
        rng = random.Random(0)
        for fingerprint, bucket, alt_bucket in self._places(np.sort(keys)).T.tolist():
            if not self._replace(bucket, EMPTY_SLOT, fingerprint):
                self._push(alt_bucket, fingerprint, rng)

    def delete(self, keys: np.ndarray) -> None:
        """Delete previously inserted keys. Deleting any other key may remove a colliding key's fingerprint."""
        for fingerprint, bucket, alt_bucket in self._places(keys).T.tolist():
            if not (
                self._replace(bucket, fingerprint, EMPTY_SLOT)
                or self._replace(alt_bucket, fingerprint, EMPTY_SLOT)
            ):
                raise KeyError("the filter does not hold this key")

    def _push(self, bucket: int, fingerprint: int, rng: random.Random) -> None:
        for _ in range(MAX_EVICTIONS):
            if self._replace(bucket, EMPTY_SLOT, fingerprint):
                return
            slot = rng.randrange(BUCKET_SLOTS)
            fingerprint, self.slots[bucket, slot] = (
                int(self.slots[bucket, slot]),
                fingerprint,
            )
            bucket = self._other_bucket(bucket, fingerprint)
        raise FilterFullError

    def _replace(self, bucket: int, old: int, new: int) -> bool:
        entries = self.slots[bucket].tolist()
        if old in entries:
            self.slots[bucket, entries.index(old)] = new
        return old in entries

    def _places(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's non-zero fingerprint and its two candidate buckets."""
        fingerprints = (keys >> 32) % np.iinfo(np.uint16).max + 1
        buckets = keys & (len(self.slots) - 1)
        return np.stack(
            [fingerprints, buckets, self._other_bucket(buckets, fingerprints)]
        )

    def _other_bucket(
        self, bucket: int | np.ndarray, fingerprint: int | np.ndarray
    ) -> int | np.ndarray:
        return (bucket ^ fingerprint * HASH_MULTIPLIER) & (len(self.slots) - 1)
