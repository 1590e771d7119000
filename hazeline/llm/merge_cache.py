"""A per-worker cache of pre-token merge results, stored in flat arrays instead of one object per entry."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hazeline.llm.perfect_hash import key_hashes

CACHE_BYTES = 32 << 20

_TOKEN_LIST_TYPE = pa.list_(pa.int32())


class MergeCache:
    """Apply ``merge`` to batches of pre-tokens, calling it only on cache misses.

    Lookups binary-search the hashes and then compare bytes, so hash collisions cannot cause false hits. Between calls,
    cached pre-tokens and token IDs use at most ``max_bytes``. The limit affects performance but never results.
    """

    def __init__(
        self, merge: Callable[[bytes], list[int]], max_bytes: int = CACHE_BYTES
    ):
        self._merge, self._max_bytes = merge, max_bytes
        # The empty pre-token is a sentinel that is never evicted, so lookups always have an entry to compare against.
        self._pieces = pa.array([b""], pa.large_binary())
        self._tokens = pa.array([[]], _TOKEN_LIST_TYPE)
        self._hashes = key_hashes(self._pieces)
        self._entries = np.zeros(1, np.int32)

    @property
    def nbytes(self) -> int:
        """The size in bytes of the cached pre-tokens and their token IDs."""
        return self._pieces.nbytes + self._tokens.nbytes

    def tokens(self, pre_tokens: pa.LargeBinaryArray) -> pa.ListArray:
        """Return the token IDs for each element of an array of distinct pre-tokens."""
        hashes = key_hashes(pre_tokens)
        order = hashes.argsort()
        positions = self._hashes.searchsorted(hashes[order])
        entry_indices = np.empty(len(pre_tokens), np.int32)
        entry_indices[order] = self._entries.take(positions, mode="clip")
        is_miss = pc.not_equal(self._pieces.take(entry_indices), pre_tokens).to_numpy(
            zero_copy_only=False
        )[order]
        if is_miss.any():
            miss_indices = order[is_miss]
            positions = positions[is_miss]
            entry_indices[miss_indices] = len(self._pieces) + np.arange(
                len(miss_indices)
            )
            self._append(pre_tokens.take(miss_indices), hashes[miss_indices], positions)
        token_ids = self._tokens.take(entry_indices)
        self._make_room()
        return token_ids

    def _append(
        self, pre_tokens: pa.LargeBinaryArray, hashes: np.ndarray, positions: np.ndarray
    ) -> None:
        token_ids = pa.array(
            list(map(self._merge, pre_tokens.to_numpy(zero_copy_only=False))),
            _TOKEN_LIST_TYPE,
        )
        self._hashes = np.insert(self._hashes, positions, hashes)
        self._entries = np.insert(
            self._entries, positions, len(self._pieces) + np.arange(len(pre_tokens))
        )
        self._pieces = pa.concat_arrays([self._pieces, pre_tokens])
        self._tokens = pa.concat_arrays([self._tokens, token_ids])

    def _make_room(self) -> None:
        """Evict the newest quarter of entries until the cache fits, since frequent pre-tokens tend to appear early."""
        while self.nbytes > self._max_bytes and len(self._pieces) > 1:
            num_retained = len(self._pieces) * 3 // 4
            is_retained = self._entries < num_retained
            self._hashes, self._entries = (
                self._hashes[is_retained],
                self._entries[is_retained],
            )
            self._pieces, self._tokens = (
                self._pieces[:num_retained],
                self._tokens[:num_retained],
            )
