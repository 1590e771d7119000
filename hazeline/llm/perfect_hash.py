"""Minimal perfect hashing of byte strings using hash and displace (Belazzougui, Botelho and Dietzfelbinger, 2009)."""

from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hazeline.llm.words import hash_spans

_HASH_MULTIPLIER = 0xD6E8FEB86659FD93
_UINT64_MASK = (1 << 64) - 1


def key_hashes(keys: pa.LargeBinaryArray) -> np.ndarray:
    """Return a 64-bit hash of each byte string."""
    _, offsets, data = keys.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        keys.offset : keys.offset + len(keys) + 1
    ]
    return hash_spans(
        np.frombuffer(data, np.uint8)[: offsets[-1]] + np.uint16(1),
        offsets[:-1],
        offsets[1:],
    )


def _displaced_slots(
    hashes: np.ndarray | int, displacement: np.ndarray | int, n_slots: int
) -> np.ndarray | int:
    return (
        (hashes * (2 * displacement + 1) * _HASH_MULTIPLIER & _UINT64_MASK) >> 32
    ) % n_slots


class PerfectHash:
    """Maps ``n`` distinct keys to exactly ``n`` slots, so a lookup reads one slot without probing.

    Keys are hashed into small buckets. Each bucket stores a displacement that maps its keys to free slots. A
    single-key bucket instead stores the bitwise complement of that key's slot.
    """

    def __init__(self, keys: list[bytes]):
        n_slots = len(keys)
        hashes = key_hashes(pa.array(keys, pa.large_binary()))
        if not keys or len(np.unique(hashes)) < n_slots:
            raise ValueError(
                "Needs at least one key, and no two keys with the same hash."
            )
        self._displacements = np.zeros(n_slots // 2 + 1, np.int32)
        buckets = defaultdict(list)
        for key_hash in hashes.tolist():
            buckets[key_hash % len(self._displacements)].append(key_hash)
        free_slots = set(range(n_slots))
        for bucket, bucket_hashes in sorted(
            buckets.items(), key=lambda entry: -len(entry[1])
        ):
            if len(bucket_hashes) == 1:
                self._displacements[bucket] = ~free_slots.pop()
                continue
            for displacement in count():
                bucket_slots = {
                    _displaced_slots(key_hash, displacement, n_slots)
                    for key_hash in bucket_hashes
                }
                if (
                    len(bucket_slots) == len(bucket_hashes)
                    and bucket_slots <= free_slots
                ):
                    break
            self._displacements[bucket] = displacement
            free_slots -= bucket_slots
        self._keys = pa.array(keys, pa.large_binary())
        self._key_in_slot = np.argsort(self.slots(self._keys)).astype(np.int32)

    def slots(self, keys: pa.LargeBinaryArray) -> np.ndarray:
        """Return the slot of each key. Unknown keys map to an arbitrary slot."""
        hashes = key_hashes(keys)
        displacements = self._displacements[hashes % len(self._displacements)]
        displaced_slots = _displaced_slots(
            hashes, displacements.astype(np.uint64), len(self._keys)
        )
        return np.where(
            displacements < 0, ~displacements, displaced_slots.astype(np.int32)
        )

    def find(self, strings: pa.LargeBinaryArray) -> np.ndarray:
        """Return each string's key index, or -1 if absent. The stored key is compared to rule out false positives."""
        indices = self._key_in_slot[self.slots(strings)]
        return np.where(pc.equal(self._keys.take(indices), strings), indices, -1)
