"""Near-duplicate fingerprint search using a pivot distance table (Micó, Oncina and Vidal, 1994).

By the triangle inequality, the difference between two fingerprints' distances to any pivot is a lower bound on their
Hamming distance.
"""

from collections.abc import Iterator

import numpy as np

_PAIRS_PER_BATCH = 1 << 16


def compute_pivot_distances(fingerprints: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Hamming distance matrix, with one row per fingerprint and one column per pivot."""
    return np.bitwise_count(fingerprints[:, None] ^ pivots).view(np.int8)


def _union_components(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Merge the components connected by ``edges``, using each component's smallest index as its root."""
    while (edges := roots[edges[:, roots[edges[0]] != roots[edges[1]]]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _iter_close_pairs(
    tile_sizes: np.ndarray,
    fingerprints: np.ndarray,
    pivots: np.ndarray,
    max_distance: int,
) -> Iterator[np.ndarray]:
    """For each lag, yield the index pairs ``(i, i + lag)`` that share a tile and are within ``max_distance``.

    Tiles must be contiguous and sorted by descending size. Tiles longer than the lag then form a prefix, so each
    iteration compares two contiguous slices of the distance table.
    """
    distances = np.ascontiguousarray(compute_pivot_distances(fingerprints, pivots).T)
    tile_ends = tile_sizes.cumsum()
    remaining_in_tile = (
        np.repeat(tile_ends, tile_sizes) - np.arange(len(fingerprints)) - 1
    )
    lags = np.arange(1, tile_sizes.max(initial=0))
    for lag, end in zip(
        lags, tile_ends[np.searchsorted(-tile_sizes, -lags) - 1], strict=True
    ):
        differences = distances[:, lag:end] - distances[:, : end - lag]
        lower_bounds = np.abs(differences, out=differences).max(axis=0)
        candidates = np.flatnonzero(
            (lower_bounds <= max_distance) & (remaining_in_tile[: end - lag] >= lag)
        )
        matches = candidates[
            np.bitwise_count(fingerprints[candidates] ^ fingerprints[lag:][candidates])
            <= max_distance
        ]
        yield np.stack([matches, matches + lag])


def find_spanning_edges(
    tiles: np.ndarray, fingerprints: np.ndarray, pivots: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges spanning each tile's near-duplicate components, at most one per input fingerprint.

    A pair is pruned if its distances to any pivot differ by more than ``max_distance``. The remaining candidates are
    verified by exact Hamming distance.
    """
    _, tiles, tile_sizes = np.unique(tiles, return_inverse=True, return_counts=True)
    fingerprints = fingerprints[np.lexsort((fingerprints, tiles, -tile_sizes[tiles]))]
    roots = np.arange(len(tiles))
    edge_buffer = []
    n_buffered = 0
    for pairs in _iter_close_pairs(
        np.sort(tile_sizes)[::-1], fingerprints, pivots, max_distance
    ):
        edge_buffer.append(pairs)
        n_buffered += pairs.shape[1]
        if n_buffered > _PAIRS_PER_BATCH:
            roots = _union_components(roots, np.hstack(edge_buffer))
            edge_buffer = []
            n_buffered = 0
    if edge_buffer:
        roots = _union_components(roots, np.hstack(edge_buffer))
    is_non_root = fingerprints != fingerprints[roots]
    return fingerprints[is_non_root], fingerprints[roots][is_non_root]
