"""Locality-sensitive hashing for edit distance.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence. Each step emits the
current symbol, and a random bit derived from the step and symbol decides whether the pointer advances. Two walks
misaligned by an edit tend to realign, so a small edit distance gives a small Hamming distance. Sampled bits of
the embedding serve as hash keys, as in Zhang and Zhang, "EmbedJoin" (2017).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np

from hazeline.llm.frames import offsets

_TABLES_PER_WALK = 4
_STEPS_PER_KEY = 3
_WALKS_PER_BATCH = 4
_CELLS_PER_BATCH = 1 << 21


def _random_uint64(
    rng: np.random.Generator, shape: int | tuple[int, ...]
) -> np.ndarray:
    return rng.integers(1 << 64, size=shape, dtype=np.uint64)


@dataclass(frozen=True)
class WindowHashes:
    """LSH functions for windows of ``size`` symbols, using several random walks with several bit samples each.

    ``coins`` holds one multiplier per walk and step. For each walk and hash table, ``steps`` holds the sampled steps,
    ``masks`` selects bits from their symbols, and ``weights`` combines those bits into one key.
    """

    size: int
    coins: np.ndarray
    steps: np.ndarray
    masks: np.ndarray
    weights: np.ndarray

    @classmethod
    def draw(cls, size: int, walk_ids: range, seed: int) -> "WindowHashes":
        """Sample hash functions for ``walk_ids``. Each walk is seeded separately, so the others don't affect it."""
        # The pointer advances every second step on average, so further steps would emit mostly padding.
        num_steps = 2 * size
        shape = (_TABLES_PER_WALK, _STEPS_PER_KEY)
        walk_params = []
        for walk_id in walk_ids:
            rng = np.random.default_rng([seed, size, walk_id])
            multipliers = _random_uint64(rng, num_steps) | 1
            steps = rng.integers(num_steps, size=shape)
            walk_params.append(
                (
                    multipliers,
                    steps,
                    _random_uint64(rng, shape),
                    _random_uint64(rng, shape) | 1,
                )
            )
        return cls(size, *map(np.stack, zip(*walk_params, strict=True)))

    @classmethod
    def for_recall(
        cls, size: int, num_edits: int, recall: float, seed: int
    ) -> "WindowHashes":
        """Sample enough walks to reach the target ``recall`` on copies with ``num_edits`` random edits.

        The theoretical bounds are too loose for sizing an index, so walks are added until enough simulated copies share
        a key with their original. The simulation may use only half the allowed miss rate, to absorb sampling error.
        """
        num_trials = ceil(10 / (1 - recall))
        originals, copies, copy_starts = _simulate_edits(
            size, num_edits, num_trials, np.random.default_rng([size, num_edits, seed])
        )
        missed, num_walks = np.arange(num_trials), 0
        while len(missed) > num_trials * (1 - recall) / 2:
            batch_hashes = cls.draw(
                size, range(num_walks, num_walks + _WALKS_PER_BATCH), seed
            )
            original_keys = batch_hashes.keys(originals, missed * size, len(originals))
            missed = missed[
                (
                    original_keys
                    != batch_hashes.keys(copies, copy_starts[missed], len(copies))
                ).all(axis=1)
            ]
            num_walks += _WALKS_PER_BATCH
        return cls.draw(size, range(num_walks), seed)

    @property
    def windows_at_once(self) -> int:
        """The number of windows per :meth:`keys` call that limits the embeddings to a few megabytes."""
        return max(1, _CELLS_PER_BATCH // self.coins.size)

    def embed(
        self, symbols: np.ndarray, starts: np.ndarray, text_ends: np.ndarray | int
    ) -> np.ndarray:
        """Return zero-padded embeddings of the windows at ``starts``, indexed by step, walk and window."""
        num_walks, num_steps = self.coins.shape
        positions = starts[:, None] + np.arange(num_steps)
        in_window = positions < np.minimum(starts + self.size, text_ends)[:, None]
        windows = (symbols.take(positions, mode="clip") * in_window).ravel()
        pointers = np.tile(np.arange(len(starts)) * num_steps, (num_walks, 1))
        embeddings = np.empty((num_steps, *pointers.shape), np.uint64)
        for step in range(num_steps):
            current_symbols = windows.take(pointers, out=embeddings[step], mode="clip")
            pointers += ((current_symbols * self.coins[:, step, None]) >> 63).view(
                np.int64
            )
        return embeddings

    def keys(
        self, symbols: np.ndarray, starts: np.ndarray, text_ends: np.ndarray | int
    ) -> np.ndarray:
        """Return one row of hash keys per window."""
        num_walks = len(self.coins)
        sampled = self.embed(symbols, starts, text_ends)[
            self.steps, np.arange(num_walks)[:, None, None]
        ]
        keys = (((sampled & self.masks[..., None]) + 1) * self.weights[..., None]).sum(
            axis=2
        )
        return keys.reshape(num_walks * _TABLES_PER_WALK, len(starts)).T


def _simulate_edits(
    size: int, num_edits: int, num_trials: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return random sequences, copies with deletions, substitutions or insertions, and each copy's start offset."""
    originals = _random_uint64(rng, num_trials * size)
    edit_positions = np.flatnonzero(
        rng.random((num_trials, size)).argsort(axis=1) < num_edits
    )
    repeat_counts = np.ones(len(originals), np.int64)
    repeat_counts[edit_positions] = rng.integers(3, size=len(edit_positions))
    copies = np.repeat(originals, repeat_counts)
    copy_offsets = offsets(repeat_counts)
    new_symbol_positions = copy_offsets[
        edit_positions[repeat_counts[edit_positions] > 0]
    ]
    copies[new_symbol_positions] = _random_uint64(rng, len(new_symbol_positions))
    return originals, copies, copy_offsets[:-1:size]


def _edit_distances_by_end(
    pattern: Sequence[str], text: Sequence[str]
) -> Iterator[int]:
    """Yield the minimum edit distance from the pattern to a passage ending at each word of the text (Myers, 1999)."""
    position_masks: dict[str, int] = {}
    for position, word in enumerate(pattern):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vertical_pos = full_mask
    vertical_neg = 0
    distance = len(pattern)
    for word in text:
        match_mask = position_masks.get(word, 0) | vertical_neg
        diagonal_zero = (
            ((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos
        ) | match_mask
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        distance += (horizontal_pos >> last_bit & 1) - (horizontal_neg >> last_bit & 1)
        vertical_pos = (
            horizontal_neg << 1 | ~(diagonal_zero | horizontal_pos << 1)
        ) & full_mask
        vertical_neg = horizontal_pos << 1 & diagonal_zero & full_mask
        yield distance


def find_closest_passage(
    pattern: Sequence[str], text: Sequence[str], max_edits: int
) -> tuple[int, int, int] | None:
    """Return ``(edits, start, end)`` of the first passage with the fewest word edits, or None if over ``max_edits``."""
    distances = list(_edit_distances_by_end(pattern, text))
    edits = min(distances)
    if edits > max_edits:
        return None
    end = distances.index(edits) + 1
    reverse_distances = _edit_distances_by_end(pattern[::-1], text[end - 1 :: -1])
    return (
        edits,
        end
        - next(
            length
            for length, distance in enumerate(reverse_distances, 1)
            if distance == edits
        ),
        end,
    )
