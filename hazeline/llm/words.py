"""Vectorised word tokenisation and hashing for batches of texts."""

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from hazeline.llm.frames import offsets

_HASH_BASE = 0x9E3779B97F4A7C15
_VALUES_PER_BATCH = 1 << 15


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def _hash_base_power(exponent: int) -> np.uint64:
    return np.uint64(pow(_HASH_BASE, exponent, 1 << 64))


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a position-independent 64-bit polynomial hash of each ``values[start:end]``. Values must be non-zero.

    ``starts`` and ``ends`` must be in ascending order, and ``ends`` may have several rows. Each hash is the difference
    of two prefix sums, computed block by block so that memory scales with the number of spans rather than their length.
    """
    block_size = min(len(values), _VALUES_PER_BATCH) + 1
    powers, inverses = (
        np.full(block_size, _hash_base_power(sign)).cumprod() for sign in (1, -1)
    )
    hashes = np.zeros(ends.shape, np.uint64)
    scales = np.empty(len(starts), np.uint64)
    sums = np.zeros(1, np.uint64)
    for offset in range(0, len(values) + 1, block_size):
        block = values[offset : offset + block_size]
        block_bounds = (offset, offset + block_size)
        sums = np.concatenate(
            [sums[-1:], block * powers[: len(block)] * _hash_base_power(offset)]
        ).cumsum()
        start_slice = slice(*starts.searchsorted(block_bounds))
        hashes[..., start_slice] -= sums[starts[start_slice] - offset]
        scales[start_slice] = inverses[starts[start_slice] - offset] * _hash_base_power(
            2 - offset
        )
        for row_ends, row_hashes in zip(*np.atleast_2d(ends, hashes), strict=True):
            end_slice = slice(*row_ends.searchsorted(block_bounds))
            row_hashes[end_slice] += sums[row_ends[end_slice] - offset]
    return mix64(hashes * scales)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts, with a newline after each text, and the text offsets."""
    strings = texts.to_pylist()
    codes = np.frombuffer("\n".join([*strings, ""]).encode("utf-32-le"), "<u4")
    return codes, offsets([len(string) + 1 for string in strings])


def map_characters(
    codes: np.ndarray, func: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Map ``func`` over all characters, calling it only once per distinct character."""
    lookup = np.zeros(codes.max(initial=0) + 1, dtype)
    lookup[codes] = 1
    unique_codes = np.flatnonzero(lookup)
    lookup[unique_codes] = [func(chr(code)) for code in unique_codes]
    return lookup[codes]


def _normalize_character(character: str) -> int:
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LMN" else 0
    )


@dataclass(frozen=True)
class Words:
    """A batch of tokenised texts. Words are lower-cased alphanumeric runs or single Chinese or Japanese characters.

    Word ``w`` is ``letters[starts[w]:ends[w]]``. Text ``t`` begins at character ``text_starts[t]`` and contains the
    words from ``bounds[t]`` to ``bounds[t + 1]`` (exclusive).
    """

    letters: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        return cls.of_code_points(*to_code_points(texts))

    @classmethod
    def of_code_points(cls, codes: np.ndarray, text_starts: np.ndarray) -> "Words":
        letters = map_characters(codes, _normalize_character, np.uint32)
        in_word = letters != 0
        is_joinable = in_word & ((letters < 0x2E80) | (letters > 0x9FFF))
        continues_word = np.zeros(len(letters) + 1, bool)
        continues_word[1:-1] = is_joinable[1:] & is_joinable[:-1]
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(
            letters, starts, ends, text_starts, np.searchsorted(starts, text_starts)
        )

    def hashes(self) -> np.ndarray:
        return hash_spans(self.letters, self.starts, self.ends)

    def spelled(self, first: int, end: int) -> list[str]:
        """Decode the words from ``first`` to ``end`` (exclusive) as strings. The range must not be empty."""
        offset = self.starts[first]
        text = (
            self.letters[offset : self.ends[end - 1]]
            .astype("<u4")
            .tobytes()
            .decode("utf-32-le")
        )
        spans = zip(
            (self.starts[first:end] - offset).tolist(),
            (self.ends[first:end] - offset).tolist(),
            strict=True,
        )
        return [text[start:stop] for start, stop in spans]
