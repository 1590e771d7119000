"""Detect exact and fuzzy copies of benchmark items in documents.

Texts are compared word by word, ignoring case, punctuation and whitespace. Item-sized windows of each document are
embedded and hashed by :mod:`hazeline.llm.cgk`. Items that share a key with a window are candidates, which are verified
by exact edit distance. Short items must match exactly and are looked up by a hash of all their words. The benchmark is
broadcast in blocks, so the corpus is never shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.llm.cgk import WindowHashes, find_closest_passage
from hazeline.llm.frames import (
    column,
    apply_text_kernel,
    concat_ranges,
    broadcast_model,
    sanitize_text,
)
from hazeline.llm.words import Words, mix64
from hazeline.sources.tables import stage_table

# Longer items are indexed in chunks, since random walks diverge over long distances. If an item is within the allowed
# edit ratio, so is at least one of its chunks.
_MAX_WINDOW_SIZE = 64
_NGRAM_SIZE = 3


@dataclass(frozen=True)
class MatchSettings:
    """Match thresholds and target recall for contamination detection.

    A passage matches if its word edit distance is at most ``edit_share`` times the item's word count. Exact copies are
    always found; ``recall`` is the fraction found at the maximum edit distance. Items shorter than ``min_words`` must
    match exactly, since edited copies would be indistinguishable from ordinary prose. The benchmark is indexed and
    broadcast in blocks of ``block_bytes`` of text, and each block requires one pass over the corpus.
    """

    edit_share: float = 0.2
    recall: float = 0.99
    min_words: int = 8
    block_bytes: int = 4 << 20
    seed: int = 42

    def __post_init__(self):
        if not (
            0 <= self.edit_share <= 0.5 and 0 < self.recall < 1 and self.min_words >= 1
        ):
            raise ValueError(
                "Needs 0 <= edit_share <= 0.5, 0 < recall < 1 and min_words >= 1."
            )

    def max_edits(self, words: int) -> int:
        return int(self.edit_share * words + 1e-9)


def _ngram_slots(symbols: np.ndarray, num_slots: int) -> np.ndarray:
    """Hash each trigram to a table slot. ``num_slots`` must be a power of two."""
    ngram_hashes = (
        symbols[:-2] * 0x9FB21C651E98DF25
        + symbols[1:-1] * 0xC2B2AE3D27D4EB4F
        + symbols[2:]
    )
    return (mix64(ngram_hashes) & (num_slots - 1)).view(np.int64)


def _find_candidate_windows(hits: np.ndarray, size: int, min_hits: int) -> np.ndarray:
    """Return the start offsets of ``size``-word windows with at least ``min_hits`` of the trigrams at ``hits``."""
    if len(hits) < min_hits:
        return hits[:0]
    min_starts = hits[min_hits - 1 :] + _NGRAM_SIZE - size
    max_starts = hits[: len(hits) - min_hits + 1]
    min_starts, max_starts = (
        min_starts[min_starts <= max_starts],
        max_starts[min_starts <= max_starts],
    )
    min_starts = np.maximum(min_starts, np.concatenate([[0], max_starts + 1])[:-1])
    return concat_ranges(min_starts, max_starts + 1 - min_starts)


class _FuzzyIndex:
    """LSH index over all item chunks of a given size."""

    def __init__(
        self,
        size: int,
        chunk_starts: np.ndarray,
        words: Words,
        symbols: np.ndarray,
        settings: MatchSettings,
    ):
        max_edits = settings.max_edits(size)
        self.size = size
        self.shared_grams = size - _NGRAM_SIZE + 1 - _NGRAM_SIZE * max_edits
        self.hashes = WindowHashes.for_recall(
            size, max_edits, settings.recall, settings.seed
        )
        self.items = np.searchsorted(words.bounds, chunk_starts, "right") - 1
        self.places_in_item = chunk_starts - words.bounds[self.items]
        keys = np.concatenate(
            [
                self.hashes.keys(symbols, batch, len(symbols))
                for batch in self._portions(chunk_starts)
            ]
        )
        order = keys.ravel().argsort()
        self.keys = keys.ravel()[order]
        self.pieces = (order // keys.shape[1]).astype(np.int32)

    def _portions(self, starts: np.ndarray) -> Iterator[np.ndarray]:
        batch_size = self.hashes.windows_at_once
        return (
            starts[offset : offset + batch_size]
            for offset in range(0, len(starts), batch_size)
        )

    def candidates(
        self, words: Words, symbols: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, estimated item start) for each window that shares a key with a chunk."""
        for batch in self._portions(starts):
            text_indices = np.searchsorted(words.bounds, batch, "right") - 1
            keys = self.hashes.keys(symbols, batch, words.bounds[text_indices + 1])
            bucket_starts = np.searchsorted(self.keys, keys)
            windows, tables = np.nonzero(
                self.keys.take(bucket_starts, mode="clip") == keys
            )
            bucket_starts = bucket_starts[windows, tables]
            counts = (
                np.searchsorted(self.keys, keys[windows, tables], "right")
                - bucket_starts
            )
            pairs = np.unique(
                np.repeat(windows, counts) * len(self.items)
                + self.pieces[concat_ranges(bucket_starts, counts)]
            )
            windows, chunks = np.divmod(pairs, len(self.items))
            item_starts = batch[windows] - self.places_in_item[chunks]
            yield from zip(
                text_indices[windows].tolist(),
                self.items[chunks].tolist(),
                item_starts.tolist(),
                strict=True,
            )


class _ExactIndex:
    """Exact-match hash index over all short items of a given size."""

    def __init__(
        self, size: int, item_indices: np.ndarray, words: Words, symbols: np.ndarray
    ):
        self.size = size
        keys = self._keys(symbols)[words.bounds[item_indices]]
        order = keys.argsort()
        self.keys = keys[order]
        self.items = item_indices[order]

    def _keys(self, symbols: np.ndarray) -> np.ndarray:
        """Hash each sliding window of ``size`` symbols."""
        keys = symbols
        for offset in range(1, self.size):
            keys = keys[:-1] * 0x9FB21C651E98DF25 + symbols[offset:]
        return keys

    def candidates(
        self, words: Words, symbols: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Return (text index, item index, item start) for each window whose hash matches an item."""
        keys = self._keys(symbols)
        bucket_starts = np.searchsorted(self.keys, keys)
        starts = np.flatnonzero(self.keys.take(bucket_starts, mode="clip") == keys)
        counts = (
            np.searchsorted(self.keys, keys[starts], "right") - bucket_starts[starts]
        )
        item_indices = self.items[concat_ranges(bucket_starts[starts], counts)]
        item_starts = np.repeat(starts, counts)
        text_indices = np.searchsorted(words.bounds, item_starts, "right") - 1
        return zip(
            text_indices.tolist(),
            item_indices.tolist(),
            item_starts.tolist(),
            strict=True,
        )


class _BenchmarkIndex:
    """Search index for one block of benchmark items."""

    def __init__(self, item_ids: list, texts: pa.Array, settings: MatchSettings):
        self.item_ids = item_ids
        self.settings = settings
        self.words = Words.of(texts)
        symbols = self.words.hashes()
        chunks_by_size = defaultdict(list)
        short_items_by_size = defaultdict(list)
        for item_idx, (start, end) in enumerate(pairwise(self.words.bounds.tolist())):
            if end - start >= settings.min_words:
                num_chunks = ceil((end - start) / _MAX_WINDOW_SIZE)
                for chunk_start, chunk_end in pairwise(
                    start + (end - start) * i // num_chunks
                    for i in range(num_chunks + 1)
                ):
                    chunks_by_size[chunk_end - chunk_start].append(chunk_start)
            elif end > start:
                short_items_by_size[end - start].append(item_idx)
        self.exact = [
            _ExactIndex(size, np.array(items), self.words, symbols)
            for size, items in short_items_by_size.items()
        ]
        self.sizes = [
            _FuzzyIndex(size, np.array(starts), self.words, symbols, settings)
            for size, starts in chunks_by_size.items()
        ]
        # Each slot holds a bitmask of the chunk sizes that have a trigram hashing to it.
        self.gram_sizes = np.zeros(
            1 << max(17, len(symbols).bit_length() + 1), np.uint64
        )
        slots = _ngram_slots(symbols, len(self.gram_sizes))
        for size, starts in chunks_by_size.items():
            self.gram_sizes[
                slots[np.add.outer(starts, np.arange(size - _NGRAM_SIZE + 1))]
            ] |= 1 << (size - 1)

    def _candidates(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """Yield candidate matches, pruning windows by trigram count before the fuzzy lookup.

        An edit changes at most three of a window's trigrams (Ukkonen, 1992), so a match must share a minimum number of
        them with the benchmark. Windows below that bound can be skipped without losing recall.
        """
        symbols = words.hashes()
        size_masks = self.gram_sizes[_ngram_slots(symbols, len(self.gram_sizes))]
        hits = np.flatnonzero(size_masks)
        size_masks = size_masks[hits]
        for index in self.sizes:
            if index.shared_grams > 0:
                starts = _find_candidate_windows(
                    hits[size_masks & (1 << (index.size - 1)) != 0],
                    index.size,
                    index.shared_grams,
                )
            else:
                starts = np.arange(len(symbols))
            yield from index.candidates(words, symbols, starts)
        for index in self.exact:
            yield from index.candidates(words, symbols)

    def _verify(
        self, words: Words, text_idx: int, item_idx: int, candidate_starts: set[int]
    ) -> tuple | None:
        """Return the best match near the candidate start offsets, or None if none is within the edit limit."""
        pattern = self.words.spelled(*self.words.bounds[item_idx : item_idx + 2])
        max_edits = (
            self.settings.max_edits(len(pattern))
            if len(pattern) >= self.settings.min_words
            else 0
        )
        margin = min(len(pattern), _MAX_WINDOW_SIZE) + max_edits
        sorted_starts = np.array(sorted(candidate_starts))
        passages = []
        for cluster in np.split(
            sorted_starts,
            np.flatnonzero(np.diff(sorted_starts) > len(pattern) + 2 * margin) + 1,
        ):
            search_start = max(words.bounds[text_idx], cluster[0] - margin)
            end = min(words.bounds[text_idx + 1], cluster[-1] + len(pattern) + margin)
            if match := find_closest_passage(
                pattern, words.spelled(search_start, end), max_edits
            ):
                passages.append(
                    (
                        match[0],
                        words.starts[search_start + match[1]],
                        words.ends[search_start + match[2] - 1],
                    )
                )
        if not passages:
            return None
        (edits, start, end), text_offset = min(passages), words.text_starts[text_idx]
        return (
            self.item_ids[item_idx],
            len(pattern),
            edits,
            start - text_offset,
            end - text_offset,
        )

    def search(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the benchmark matches for each text."""
        words = Words.of(texts)
        candidate_starts = defaultdict(set)
        for text_idx, item_idx, start in self._candidates(words):
            candidate_starts[text_idx, item_idx].add(start)
        matches = [[] for _ in range(len(texts))]
        for (text_idx, item_idx), starts in candidate_starts.items():
            if match := self._verify(words, text_idx, item_idx, starts):
                matches[text_idx].append(match)
        return matches


def _partition_benchmark(
    benchmark_df: DataFrame, settings: MatchSettings
) -> list[DataFrame]:
    """Deduplicate the benchmark items and hash-partition them into one or more blocks."""
    items_df = benchmark_df.select(
        "item_id", sanitize_text("text").alias("text")
    ).distinct()
    total_bytes = items_df.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 1
    num_blocks = ceil(total_bytes / settings.block_bytes)
    return [
        items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_idx
        )
        for block_idx in range(num_blocks)
    ]


def _match_block(
    block_df: DataFrame, settings: MatchSettings, text_column: str
) -> Column:
    """Index and broadcast a benchmark block, and return an array column of each text's matches."""
    items = block_df.toArrow()
    index = _BenchmarkIndex(
        items["item_id"].to_pylist(), items["text"].combine_chunks(), settings
    )
    broadcast_index = broadcast_model(block_df.sparkSession, index)
    int_fields = dict.fromkeys(("item_words", "edits", "start", "end"), pa.int32())
    matches_type = pa.list_(pa.struct({"item_id": items["item_id"].type, **int_fields}))
    return apply_text_kernel(
        lambda texts: pa.array(broadcast_index.value.search(texts), matches_type),
        matches_type,
        text_column,
    )


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    settings: MatchSettings = MatchSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document and matching item from ``benchmark_df`` (``item_id``, ``text``).

    The output columns are the document id, ``item_id``, ``item_words``, ``edits`` (word edit distance of the closest
    passage found), and that passage's ``start`` and exclusive ``end`` in code points. Ties go to the earliest passage.

    Texts are searched without truncation. Texts and items with no words never match, and the result is empty if either
    input is empty. Benchmark rows are deduplicated, while duplicate document rows produce duplicate matches. Other
    columns are ignored.
    """
    match_columns = (
        _match_block(block_df, settings, text_column)
        for block_df in _partition_benchmark(benchmark_df, settings)
    )
    return reduce(
        DataFrame.union,
        (
            stage_table(docs_df.select(column(id_column), F.inline(matches)))
            for matches in match_columns
        ),
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    settings: MatchSettings = MatchSettings(),
    text_column: str = "text",
) -> DataFrame:
    """Filter out the rows that :func:`find_contamination` would report, leaving the rest unchanged.

    Filtering happens during the scan. Remaining rows are staged between blocks, so a task needs only one block's index.
    """
    for block_idx, block_df in enumerate(_partition_benchmark(benchmark_df, settings)):
        docs_df = (stage_table(docs_df) if block_idx else docs_df).filter(
            F.size(_match_block(block_df, settings, text_column)) == 0
        )
    return docs_df
