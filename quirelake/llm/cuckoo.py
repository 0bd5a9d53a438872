"""Cuckoo filter: a compact approximate set that supports deletion and has no false negatives.

Based on Fan et al. 2014, "Cuckoo filter: practically better than Bloom".
"""

import numpy as np

from quirelake.llm.arrays import GOLDEN_GAMMA, mix

SLOTS = 4
MAX_KICKS = 500
INITIAL_LOAD = 0.7


class CuckooFilter:
    """Cuckoo filter for unsigned 64-bit keys, with four 16-bit tags (fingerprints) per bucket.

    The false positive rate is about 1 in 10,000.
    """

    def __init__(self, tags: np.ndarray):
        self._tags = tags.reshape(-1, SLOTS)
        self._mask = len(self._tags) - 1

    @classmethod
    def of(cls, keys: np.ndarray) -> "CuckooFilter":
        """Build a filter from distinct keys, leaving spare capacity for later inserts."""
        n_buckets = 1 << int(len(keys) / SLOTS / INITIAL_LOAD).bit_length()
        while not (cuckoo_filter := cls(np.zeros(n_buckets * SLOTS, "<u2"))).add(keys):
            n_buckets *= 2
        return cuckoo_filter

    @classmethod
    def from_bytes(cls, data: bytes) -> "CuckooFilter":
        """Deserialize a filter from the output of `to_bytes`."""
        return cls(np.frombuffer(data, "<u2").copy())

    def to_bytes(self) -> bytes:
        """Serialize the tags in bucket order."""
        return self._tags.tobytes()

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may be in the set."""
        tag, primary, alternate = self._places(keys)
        return (
            (self._tags[primary] == tag[:, None])
            | (self._tags[alternate] == tag[:, None])
        ).any(axis=1)

    def add(self, keys: np.ndarray) -> bool:
        """Insert keys not yet in the set. Return False on overflow, which leaves it unusable."""
        return all(
            self._add(*entry)
            for entry in zip(*(a.tolist() for a in self._places(keys)))
        )

    def remove(self, keys: np.ndarray) -> None:
        """Remove previously added keys. Removing any other key may delete one with the same tag."""
        for tag, primary, alternate in zip(*(a.tolist() for a in self._places(keys))):
            if not (self._swap(primary, tag, 0) or self._swap(alternate, tag, 0)):
                raise KeyError("a key to remove is not in the filter")

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes = mix(keys)
        tag = np.maximum(hashes >> 48, 1)
        bucket = hashes & self._mask
        return tag, bucket, self._other(bucket, tag)

    def _other[T: (int, np.ndarray)](self, bucket: T, tag: T) -> T:
        return (bucket ^ (tag * int(GOLDEN_GAMMA) >> 32)) & self._mask

    def _swap(self, bucket: int, old_tag: int, new_tag: int) -> bool:
        tags = self._tags[bucket].tolist()
        if old_tag in tags:
            self._tags[bucket, tags.index(old_tag)] = new_tag
        return old_tag in tags

    def _add(self, tag: int, primary: int, bucket: int) -> bool:
        if self._swap(primary, 0, tag):
            return True
        for kick in range(MAX_KICKS):
            if self._swap(bucket, 0, tag):
                return True
            slot = (tag + kick) % SLOTS
            tag, self._tags[bucket, slot] = int(self._tags[bucket, slot]), tag
            bucket = self._other(bucket, tag)
        return False
