"""Cuckoo filters (Fan et al., 2014): approximate sets of 64-bit hashes that, unlike Bloom filters, support deletion.

Each key is stored as a 16-bit fingerprint in one of two buckets. Either bucket can be derived from the other and the
fingerprint, so fingerprints can be relocated without knowing their keys. There are no false negatives, and the false
positive rate is about 1 in 8,000.
"""

import random
from collections.abc import Sequence

import numpy as np

from orderlens.llm.kernels.arrays import lengths_to_offsets

FINGERPRINT_DTYPE = "<u2"
SLOTS_PER_BUCKET = 4
EMPTY_SLOT = 0
MAX_EVICTIONS = 500
INITIAL_LOAD_FACTOR = 0.8


def _alternate_bucket(
    bucket: np.ndarray | int, fp: np.ndarray | int, n_buckets: np.ndarray | int
) -> np.ndarray | int:
    return (bucket ^ fp * 0x5BD1E995) & (n_buckets - 1)


def _fingerprints_and_buckets(
    keys: np.ndarray, n_buckets: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the fingerprint and the two candidate buckets of each key."""
    fingerprints = (keys >> 40) % 0xFFFF + 1
    first = keys & (n_buckets - 1)
    return fingerprints, first, _alternate_bucket(first, fingerprints, n_buckets)


class CuckooFilter:
    def __init__(self, serialized: bytes = bytes(2 * SLOTS_PER_BUCKET)):
        self._buckets = (
            np.frombuffer(serialized, FINGERPRINT_DTYPE)
            .reshape(-1, SLOTS_PER_BUCKET)
            .copy()
        )

    @classmethod
    def holding(cls, keys: np.ndarray) -> "CuckooFilter":
        """Build a filter containing ``keys``, with spare capacity for later inserts."""
        n_buckets = (
            1 << int(len(keys) / SLOTS_PER_BUCKET / INITIAL_LOAD_FACTOR).bit_length()
        )
        while not (
            cuckoo_filter := cls(bytes(2 * SLOTS_PER_BUCKET * n_buckets))
        ).insert(keys):
            n_buckets *= 2
        return cuckoo_filter

    def to_bytes(self) -> bytes:
        return self._buckets.tobytes()

    def insert(self, keys: np.ndarray) -> bool:
        """Insert keys. Return False on overflow: a fingerprint was lost and the filter must be rebuilt larger."""
        rng = random.Random(0)
        entries = zip(
            *(
                column.tolist()
                for column in _fingerprints_and_buckets(keys, len(self._buckets))
            ),
            strict=True,
        )
        return all(
            self._swap(first, EMPTY_SLOT, fp) or self._evict(second, fp, rng)
            for fp, first, second in entries
        )

    def delete(self, keys: np.ndarray) -> None:
        """Delete keys, each of which must have been inserted."""
        for fp, first, second in zip(
            *_fingerprints_and_buckets(keys, len(self._buckets)), strict=True
        ):
            if not (
                self._swap(first, fp, EMPTY_SLOT) or self._swap(second, fp, EMPTY_SLOT)
            ):
                raise KeyError("the filter does not hold a key that is to be deleted")

    def _swap(self, bucket: int, old: int, new: int) -> bool:
        fingerprints = self._buckets[bucket].tolist()
        if old in fingerprints:
            self._buckets[bucket, fingerprints.index(old)] = new
        return old in fingerprints

    def _evict(self, bucket: int, fp: int, rng: random.Random) -> bool:
        for _ in range(MAX_EVICTIONS):
            if self._swap(bucket, EMPTY_SLOT, fp):
                return True
            slot = rng.randrange(SLOTS_PER_BUCKET)
            fp, self._buckets[bucket, slot] = int(self._buckets[bucket, slot]), fp
            bucket = _alternate_bucket(bucket, fp, len(self._buckets))
        return False


class ShardedFilter:
    """Serialized per-shard filters, concatenated so that keys from all shards can be probed in one lookup."""

    def __init__(self, serialized: Sequence[bytes]):
        self._buckets = np.frombuffer(b"".join(serialized), FINGERPRINT_DTYPE).reshape(
            -1, SLOTS_PER_BUCKET
        )
        self._sizes = np.array(
            [len(table) // (2 * SLOTS_PER_BUCKET) for table in serialized]
        )
        self._origins = lengths_to_offsets(self._sizes)

    def may_hold(self, shards: np.ndarray | int, keys: np.ndarray) -> np.ndarray:
        fingerprints, first, second = _fingerprints_and_buckets(
            keys, self._sizes[shards]
        )
        shard_offsets = self._origins[shards]
        slots = np.hstack(
            [
                self._buckets[shard_offsets + first],
                self._buckets[shard_offsets + second],
            ]
        )
        return (slots == fingerprints[:, None]).any(axis=1)
